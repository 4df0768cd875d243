"""Helpers comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import os
from collections import Counter
from decimal import Decimal

import duckdb

from tests.conftest import RAW_TABLES


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in (*RAW_TABLES, "usage_deliveries"):
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, sql: str, source_dir: str):
    """The DataFrame equals the SQL result as a multiset, with equal column
    names in the same order."""
    cols, expected = duckdb_rows(sql, source_dir)
    assert df.columns == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    a, e = as_multiset(actual), as_multiset(expected)
    if a != e:
        extra = list((a - e).elements())[:5]
        missing = list((e - a).elements())[:5]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected; "
            f"unexpected {extra}; missing {missing}"
        )
