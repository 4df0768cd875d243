"""Event classification from lookup labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_contains(col: Column | str, word: str) -> Column:
    """True when the label contains ``word`` ignoring case; null is false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(c).contains(word.lower()), F.lit(False))


def is_call(col: Column | str) -> Column:
    return label_contains(col, "call")


def is_sms(col: Column | str) -> Column:
    return label_contains(col, "sms")
