"""Numeric text coercion.

Only plain decimal text is read: optional sign, digits with an optional
decimal point and fraction, optional exponent, with outer spaces ignored.
Decimal commas, currency prefixes, ``n/a``, ``inf`` and ``nan`` are not
numbers. Values are exact decimals, never doubles, so sums and threshold
comparisons do not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# In-flight type of revenue and type ids: six decimals, half away from zero.
EVENT_DECIMAL = "decimal(18,6)"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_decimal_text(col: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number; null input is
    false."""
    return F.coalesce(F.trim(_col(col)).rlike(_DECIMAL_TEXT), F.lit(False))


def decimal_or_null(col: Column | str, decimal_type: str = EVENT_DECIMAL) -> Column:
    """The text as an exact decimal (rounded half away from zero to the
    type's scale), or null when it is not a plain decimal number."""
    t = F.trim(_col(col))
    return F.when(is_decimal_text(t), t.try_cast(decimal_type))


def revenue_readable(col: Column | str) -> Column:
    """Whether revenue text can be read; unreadable revenue counts as 0."""
    return is_decimal_text(col)


def coerce_revenue(col: Column | str) -> Column:
    """Revenue as ``decimal(18,6)``; unreadable text becomes 0 so the event
    still counts. A readable amount beyond that type stops the job: it must
    not vanish from the totals."""
    beyond = F.raise_error(F.concat(F.lit("revenue does not fit decimal(18,6): "), _col(col)))
    return F.coalesce(
        decimal_or_null(col),
        F.when(is_decimal_text(col), beyond.cast(EVENT_DECIMAL)).otherwise(F.lit(0).cast(EVENT_DECIMAL)),
    )


def parse_type_id(col: Column | str) -> Column:
    """Event type id read as a decimal number (``'4.0'`` is 4), else null."""
    return decimal_or_null(col)
