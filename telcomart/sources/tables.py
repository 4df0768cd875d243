"""Raw input tables stored as Parquet under one folder.

Each table is read lazily with ``spark.read.parquet``; callers select only
the columns they need so Catalyst prunes the scan (``ReadSchema``) and pushes
filters down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telcomart.config import DEFAULT_EXPORTS, DEFAULT_FEEDS, LOOKUP_TABLE, ExportSpec, FeedSpec


class RawTables:
    """The raw feeds, usage exports and lookup under ``base_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        feeds: tuple[FeedSpec, ...] = DEFAULT_FEEDS,
        exports: tuple[ExportSpec, ...] = DEFAULT_EXPORTS,
        lookup_table: str = LOOKUP_TABLE,
    ):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.feeds = tuple(feeds)
        self.exports = tuple(exports)
        self.lookup_table = lookup_table

    def path(self, table: str) -> str:
        return f"{self.base_dir}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def feed(self, spec: FeedSpec) -> DataFrame:
        return self.table(spec.table)

    def export(self, spec: ExportSpec) -> DataFrame:
        return self.table(spec.table)

    def lookup(self) -> DataFrame:
        return self.table(self.lookup_table)

    def feed_frames(self) -> list[tuple[FeedSpec, DataFrame]]:
        return [(spec, self.feed(spec)) for spec in self.feeds]

    def export_frames(self) -> list[tuple[ExportSpec, DataFrame]]:
        return [(spec, self.export(spec)) for spec in self.exports]
