"""Column-level helpers: every function takes and returns a ``Column`` (or
plain column names), so they run inside whole-stage codegen with no Python
UDFs."""

from telcomart.functions.dates import (
    parse_day_month_year,
    parse_event_time,
    week_end,
    week_start,
    yyyymmdd,
)
from telcomart.functions.headers import clean_header, clean_headers, resolve_column
from telcomart.functions.labels import is_call, is_sms, label_contains
from telcomart.functions.numbers import (
    coerce_revenue,
    decimal_or_null,
    is_decimal_text,
    parse_type_id,
    revenue_readable,
)
from telcomart.functions.phone import digits_only, normalize_msisdn

__all__ = [
    "clean_header",
    "clean_headers",
    "coerce_revenue",
    "decimal_or_null",
    "digits_only",
    "is_call",
    "is_decimal_text",
    "is_sms",
    "label_contains",
    "normalize_msisdn",
    "parse_day_month_year",
    "parse_event_time",
    "parse_type_id",
    "resolve_column",
    "revenue_readable",
    "week_end",
    "week_start",
    "yyyymmdd",
]
