"""Date and time parsing and calendar-week arithmetic.

Parsing is strict and never raises: text is first matched against an exact
pattern, then turned into a date or timestamp with ``try_make_timestamp_ntz``
which yields null for impossible values such as 31 February or hour 24.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns end in \z: $ would also match before a final line break.

# Day, month and four-digit year separated by single spaces: "1 2 2024",
# "01 02 2024".
_DAY_MONTH_YEAR = r"^([0-9]{1,2}) ([0-9]{1,2}) ([0-9]{4})\z"

# Event times, day first: d/M/yyyy, d M yyyy, d-M-yyyy (same separator twice)
# or yyyy-MM-dd, each optionally followed by one space and H:mm or H:mm:ss.
_EVENT_TIME = (
    r"^(?:([0-9]{1,2})([/ -])([0-9]{1,2})\2([0-9]{4})"
    r"|([0-9]{4})-([0-9]{2})-([0-9]{2}))"
    r"(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?\z"
)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _digit_runs(text: Column) -> Column:
    """The runs of digits in ``text``, in order (one regex pass)."""
    return F.regexp_extract_all(text, F.lit("[0-9]+"), 0)


def _part(runs: Column, i: int) -> Column:
    return F.get(runs, i).try_cast("int")


def _make_ts(y, m, d, hh, mi, ss) -> Column:
    return F.try_make_timestamp_ntz(y, m, d, hh, mi, ss.cast("decimal(8,6)"))


def parse_day_month_year(col: Column | str) -> Column:
    """Date from ``d M yyyy`` text (one or two digit day and month, single
    spaces, no surrounding blanks); anything else, or a date that does not
    exist, is null."""
    c = _col(col)
    runs = F.split(c, " ")
    ts = _make_ts(_part(runs, 2), _part(runs, 1), _part(runs, 0), F.lit(0), F.lit(0), F.lit(0))
    return F.when(c.rlike(_DAY_MONTH_YEAR), ts.cast("date"))


def _event_time_from_runs(text: Column, runs: Column) -> Column:
    year_first = F.length(F.get(runs, 0)) == 4
    year = F.when(year_first, _part(runs, 0)).otherwise(_part(runs, 2))
    month = _part(runs, 1)
    day = F.when(year_first, _part(runs, 2)).otherwise(_part(runs, 0))
    hour = F.coalesce(_part(runs, 3), F.lit(0))
    minute = F.coalesce(_part(runs, 4), F.lit(0))
    second = F.coalesce(_part(runs, 5), F.lit(0))
    # make_timestamp rolls second 60 into the next minute; it is invalid here.
    return F.when(text.rlike(_EVENT_TIME) & (second < 60), _make_ts(year, month, day, hour, minute, second))


def parse_event_time(col: Column | str) -> Column:
    """Day-first event timestamp (``timestamp_ntz``) from text; outer spaces
    are ignored, missing time parts are zero and unreadable text is null.
    Month-first reading is never used.

    The layout is validated by one regex; the numbers are then taken from the
    digit runs in order (year first only in the ``yyyy-MM-dd`` layout). The
    trimmed text and its digit runs are bound once through a one-element
    ``transform``, so the regex work happens once per row even where the
    optimizer inlines this expression into a pushed-down filter."""
    c = F.trim(_col(col))
    bound = F.array(F.struct(c.alias("text"), _digit_runs(c).alias("runs")))
    parsed = F.transform(bound, lambda x: _event_time_from_runs(x["text"], x["runs"]))
    return F.element_at(parsed, 1)


def with_event_time(df: DataFrame, source: str, name: str = "event_time") -> DataFrame:
    """``df`` plus ``name`` = :func:`parse_event_time` of ``source``."""
    return df.withColumn(name, parse_event_time(source))


def week_start(col: Column | str) -> Column:
    """Monday on or before the date (or timestamp) ``col``."""
    d = _col(col).cast("date")
    return F.date_sub(d, F.weekday(d))


def week_end(col: Column | str) -> Column:
    """Sunday on or after ``col``; a Sunday ends its own week."""
    return F.date_add(week_start(col), 6)


def yyyymmdd(col: Column | str) -> Column:
    """Date rendered as eight digits, e.g. ``20250720``."""
    return F.date_format(_col(col), "yyyyMMdd")
