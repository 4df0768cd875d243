"""Column-name hygiene.

These work on ``df.columns`` (driver-side metadata, never data), so they are
plain Python on strings.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def clean_header(name: str) -> str:
    """SQL-safe column name that keeps its case.

    Every character that is not a letter or digit (of any script) or an
    underscore becomes ``_``; each ``__`` then becomes ``_`` in one
    left-to-right pass, so four underscores become two; outer underscores are
    removed. ``' Cell Number '`` -> ``Cell_Number``, ``'a - b'`` -> ``a__b``.
    """
    safe = re.sub(r"\W", "_", name)
    paired = re.sub(r"_(_?)", "_", safe)
    return re.fullmatch(r"_*(.*?)_*", paired)[1]


def clean_header_names(names: list[str], table: str = "") -> list[str]:
    """Cleaned names for a table's columns; raises ``ValueError`` when two
    clean names are equal ignoring case."""
    cleaned = [clean_header(n) for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, cleaned):
        key = new.lower()
        if key in seen:
            where = f" in {table}" if table else ""
            raise ValueError(
                f"columns {seen[key]!r} and {raw!r}{where} both clean to {new!r}"
            )
        seen[key] = raw
    return cleaned


def clean_headers(df: DataFrame, table: str = "") -> DataFrame:
    """``df`` with every column renamed by :func:`clean_header`."""
    return df.toDF(*clean_header_names(df.columns, table))


def resolve_column(columns: list[str], keyword: str, table: str = "") -> str:
    """First column whose name contains ``keyword`` ignoring case.

    Raises ``ValueError`` naming the table and keyword when none does.
    """
    k = keyword.upper()
    for c in columns:
        if k in c.upper():
            return c
    where = f" in {table}" if table else ""
    raise ValueError(f"no column containing {keyword!r}{where}; columns: {columns}")
