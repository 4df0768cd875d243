"""Usage events: stack the exports, clean every event and total usage per
subscriber per Monday-to-Sunday week.

Both exports are read whole -- repeats and re-sent events included -- because
every delivered copy counts toward weekly revenue. Weekly totals are a single
``groupBy`` whose partial aggregation collapses hot numbers (such as a bulk
messaging gateway) on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcomart.config import (
    DEFAULT_THRESHOLD,
    REVENUE_PRECISION,
    REVENUE_SCALE,
    USAGE_COLUMN_KEYWORDS,
    USAGE_EVENT_ID_COLUMN,
    ExportSpec,
)
from telcomart.functions.dates import week_end, week_start, with_event_time
from telcomart.functions.headers import clean_header_names, resolve_column
from telcomart.functions.labels import is_call, is_sms
from telcomart.functions.numbers import EVENT_DECIMAL, coerce_revenue, parse_type_id, revenue_readable
from telcomart.functions.phone import normalize_msisdn
from telcomart.operators.sequence import number_rows

UNION_COLUMNS = (
    "export",
    "usage_event_id",
    "msisdn_raw",
    "type_id_raw",
    "revenue_raw",
    "date_time_raw",
)

_RAW_NAME = {
    "cell_phone_number": "msisdn_raw",
    "usage_event_type_id": "type_id_raw",
    "usage_event_revenue": "revenue_raw",
    "usage_event_date_time": "date_time_raw",
}

CLEAN_COLUMNS = (
    "export",
    "usage_event_id",
    "cell_phone_number",
    "usage_event_type_id",
    "usage_type",
    "usage_event_revenue",
    "event_time",
    "week_start_date",
    "week_end_date",
    "is_call",
    "is_sms",
)

WEEKLY_COLUMNS = (
    "cell_phone_number",
    "week_start_date",
    "week_end_date",
    "total_revenue",
    "event_count",
    "call_count",
    "sms_count",
)

FACT_COLUMNS = (
    "fact_id",
    "cell_phone_number_fk",
    "reporting_date",
    "total_revenue",
    "total_call_count",
    "total_sms_count",
    "region",
)

REVENUE_TYPE = f"decimal({REVENUE_PRECISION},{REVENUE_SCALE})"
# Rounded revenue before it is narrowed to the stored type; wide enough that
# an out-of-range total is reported by the limit check instead of failing.
WIDE_REVENUE_TYPE = f"decimal(28,{REVENUE_SCALE})"


def resolve_usage_columns(columns: Sequence[str], table: str = "") -> dict[str, str]:
    """Canonical field -> the table's column, chosen by keyword on cleaned
    names (first match in column order). Raises when a field is missing."""
    cleaned = clean_header_names(list(columns), table)
    chosen = {}
    for canonical, keyword in USAGE_COLUMN_KEYWORDS:
        clean = resolve_column(cleaned, keyword, table)
        chosen[canonical] = columns[cleaned.index(clean)]
    return chosen


def event_id_column(columns: Sequence[str], table: str = "") -> str:
    for c in columns:
        if c.upper() == USAGE_EVENT_ID_COLUMN.upper():
            return c
    raise ValueError(f"no {USAGE_EVENT_ID_COLUMN} column in {table or 'usage export'}")


def export_rows(df: DataFrame, export: str, table: str = "", carry: Sequence[str] = ()) -> DataFrame:
    """One export in the canonical text layout; values copied exactly. The
    ``carry`` columns are kept beside it."""
    chosen = resolve_usage_columns(df.columns, table)
    return df.select(
        F.lit(export).alias("export"),
        F.col(f"`{event_id_column(df.columns, table)}`").cast("string").alias("usage_event_id"),
        *(F.col(f"`{src}`").cast("string").alias(_RAW_NAME[c]) for c, src in chosen.items()),
        *carry,
    )


def usage_event_union(frames: Sequence[tuple[ExportSpec, DataFrame]]) -> DataFrame:
    """All exports stacked; nothing de-duplicated."""
    parts = [export_rows(df, spec.name, spec.table) for spec, df in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def event_types(lookup: DataFrame) -> DataFrame:
    """The type lookup keyed for the numeric join, with call/SMS flags."""
    return lookup.select(
        F.col("type_id").try_cast(EVENT_DECIMAL).alias("lookup_type_id"),
        F.col("type_description").alias("usage_type"),
    )


def classify_event_types(lookup: DataFrame) -> DataFrame:
    """Each lookup row marked as call, SMS, both or neither from its label."""
    return lookup.select(
        F.col("type_id").cast("bigint").alias("type_id"),
        "type_description",
        is_call("type_description").alias("is_call"),
        is_sms("type_description").alias("is_sms"),
    )


def unlabelled_usage_events(union: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every event with its standard number, revenue, time and week, plus the
    ``carry`` columns of the union: for work that needs no type label, so the
    type lookup is not read."""
    return with_event_time(union, "date_time_raw").select(
        "export",
        "usage_event_id",
        normalize_msisdn("msisdn_raw").alias("cell_phone_number"),
        parse_type_id("type_id_raw").alias("usage_event_type_id"),
        coerce_revenue("revenue_raw").alias("usage_event_revenue"),
        "event_time",
        week_end("event_time").alias("week_end_date"),
        *carry,
    )


def clean_usage_events(
    union: DataFrame, lookup: DataFrame, with_readable: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Every event cleaned: standard number, numeric type and revenue, parsed
    time, week bounds, type label and call/SMS flags.

    The lookup is a small reference table, which Spark broadcasts, so events
    are not shuffled for the label join. The ``carry`` columns are kept.
    """
    parsed = with_event_time(union, "date_time_raw").select(
        "export",
        "usage_event_id",
        normalize_msisdn("msisdn_raw").alias("cell_phone_number"),
        parse_type_id("type_id_raw").alias("usage_event_type_id"),
        coerce_revenue("revenue_raw").alias("usage_event_revenue"),
        "event_time",
        *([revenue_readable("revenue_raw").alias("revenue_readable")] if with_readable else []),
        *carry,
    )
    types = event_types(lookup)
    labelled = parsed.join(
        types, parsed["usage_event_type_id"] == types["lookup_type_id"], "left"
    ).drop("lookup_type_id")
    return labelled.select(
        *CLEAN_COLUMNS[:7],
        week_start("event_time").alias("week_start_date"),
        week_end("event_time").alias("week_end_date"),
        is_call("usage_type").alias("is_call"),
        is_sms("usage_type").alias("is_sms"),
        *(["revenue_readable"] if with_readable else []),
        *carry,
    )


def dated_groups(grouped, *aggs) -> DataFrame:
    """Aggregate ``grouped`` (whose keys include ``week_end_date``) and drop
    the group of events with no readable time.

    The undated events form their own group (week null), removed after the
    aggregation by its dated-event count. Filtering events by their week
    before grouping would be pushed down into the scan, where it re-parses
    every time stamp before the rows are spread over the cluster."""
    out = grouped.agg(*aggs, F.count("week_end_date").alias("_dated"))
    return out.where(F.col("_dated") > 0).drop("_dated")


def weekly_usage_totals(events: DataFrame) -> DataFrame:
    """Revenue, events, calls and SMS per number per week, exact and
    unrounded; events with no readable time are left out."""
    totals = dated_groups(
        events.groupBy("cell_phone_number", "week_end_date"),
        F.sum("usage_event_revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("is_call")).alias("call_count"),
        F.count_if(F.col("is_sms")).alias("sms_count"),
    )
    return totals.select(
        "cell_phone_number",
        F.date_sub("week_end_date", 6).alias("week_start_date"),
        "week_end_date",
        F.col("total_revenue").cast("decimal(28,6)").alias("total_revenue"),
        "event_count",
        "call_count",
        "sms_count",
    )


def threshold_literal(threshold: Decimal | float | str) -> F.Column:
    return F.lit(Decimal(str(threshold))).cast("decimal(20,6)")


def qualifying_weeks(weekly: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Subscriber-weeks whose unrounded revenue reaches ``threshold``."""
    return weekly.where(F.col("total_revenue") >= threshold_literal(threshold))


def round_revenue(col) -> F.Column:
    """Two decimals, half away from zero, in a type wide enough to check."""
    return F.round(col, REVENUE_SCALE).cast(WIDE_REVENUE_TYPE)


def qualifying_with_masters(qualifying: DataFrame, dimension: DataFrame) -> DataFrame:
    """Qualifying weeks of numbers that have a master, with the master's
    region and names and the rounded (wide) revenue."""
    dim = dimension.select(
        F.col("cell_phone_number"), "region", "first_name", "last_name"
    )
    joined = qualifying.join(dim, "cell_phone_number", "inner")
    return joined.select(
        F.col("cell_phone_number").alias("cell_phone_number_fk"),
        F.col("week_end_date").alias("reporting_date"),
        round_revenue("total_revenue").alias("total_revenue"),
        F.col("call_count").cast("int").alias("total_call_count"),
        F.col("sms_count").cast("int").alias("total_sms_count"),
        "region",
        "first_name",
        "last_name",
    )


def number_fact(fact_rows: DataFrame) -> DataFrame:
    """Add ``fact_id`` 1..N by number then reporting date."""
    return number_rows(fact_rows, ["cell_phone_number_fk", "reporting_date"], "fact_id")


def stored_fact(fact_rows: DataFrame) -> DataFrame:
    """The fact in its stored layout; revenue narrowed to ``decimal(10,2)``
    (fails loudly if a value does not fit -- run the limit check first)."""
    return fact_rows.select(
        "fact_id",
        "cell_phone_number_fk",
        "reporting_date",
        F.col("total_revenue").cast(REVENUE_TYPE).alias("total_revenue"),
        "total_call_count",
        "total_sms_count",
        "region",
    )


def unmatched_qualifying(qualifying: DataFrame, dimension: DataFrame) -> DataFrame:
    """Qualifying weeks whose number has no master record."""
    keys = dimension.select("cell_phone_number")
    return qualifying.join(keys, "cell_phone_number", "left_anti").select(
        "cell_phone_number", "week_end_date", "total_revenue", "event_count"
    )
