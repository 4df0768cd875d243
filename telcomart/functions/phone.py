"""Mobile number standardisation.

Numbers arrive as ``27xxxxxxxxx``, ``0xxxxxxxxx``, bare nine digits, with
spaces, dashes, brackets or a ``+``. The rule is by length only: strip every
non-digit, drop the first two digits of an 11-digit value (the country code),
then prefix a 9-digit value with the trunk ``0``. Other lengths pass through,
and blank or missing numbers all become ``''`` so they share one key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_only(col: Column | str) -> Column:
    """ASCII digits of ``col``; null becomes ``''``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.coalesce(c.cast("string"), F.lit("")), "[^0-9]", "")


def normalize_msisdn(
    col: Column | str,
    international_length: int = 11,
    country_code_length: int = 2,
    national_length_without_trunk: int = 9,
    trunk_prefix: str = "0",
) -> Column:
    """Ten-digit national form of a raw mobile number (see module doc).

    Idempotent: a normalised value is unchanged by a second application.
    """
    d = digits_only(col)
    without_country = F.when(
        F.length(d) == international_length,
        F.substring(d, country_code_length + 1, international_length),
    ).otherwise(d)
    return F.when(
        F.length(without_country) == national_length_without_trunk,
        F.concat(F.lit(trunk_prefix), without_country),
    ).otherwise(without_country)


def is_standard_msisdn(col: Column | str) -> Column:
    """True for a normalised number of exactly ten digits starting with 0."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike("^0[0-9]{9}$")
