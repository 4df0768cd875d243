"""Delimited text sources: subscriber feeds, usage exports and the event-type
lookup delivered as CSV-like files.

Values stay text exactly as written; empty fields read as ``''``. Files of one
feed or export may differ in column order, and usage files in delimiter. Each
file's header line is read first; files are grouped by it and each group is one
scan, so columns bind by name. A feed row's position (files in name order, then
line order) becomes ``line_no``.

A quoted field may hold line breaks. Large files are split all the same (see
:mod:`telcomart.sources.records`). Pass ``quoted_line_breaks=False`` for sources
without them, which saves the pass that looks for quotes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcomart.config import DEFAULT_EXPORTS, DEFAULT_FEEDS, LOOKUP_TABLE, FeedSpec
from telcomart.functions.headers import clean_headers
from telcomart.operators import usage
from telcomart.operators.sequence import number_rows
from telcomart.operators.subscribers import raw_feed_rows
from telcomart.sources.records import read_records
from telcomart.sources.tables import RawTables

QUOTING = {"quote": '"', "escape": '"', "encoding": "UTF-8"}


def _fs_files(spark: SparkSession, pattern: str) -> list[str]:
    """Data files matching a path or glob (folders are listed; names
    starting with ``_`` or ``.`` are skipped), sorted by name."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(conf)
    statuses = fs.globStatus(path) or []
    files = []
    for st in statuses:
        children = fs.listStatus(st.getPath()) if st.isDirectory() else [st]
        for c in children:
            name = c.getPath().getName()
            if c.isFile() and not name.startswith(("_", ".")):
                files.append(c.getPath().toString())
    return sorted(files)


def _header_line(spark: SparkSession, file: str) -> str:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = fs.open(path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return (line or "").lstrip("﻿")


def detect_delimiter(header: str, preferred: str = ";", fallback: str = ",") -> str:
    """``preferred`` when the header splits into more than one column on
    it, else ``fallback``."""
    return preferred if len(header.split(preferred)) > 1 else fallback


def _by_header(spark: SparkSession, files: Sequence[str]) -> dict[str, list[str]]:
    """Files grouped by header line; many small reads wait at the same time."""
    with ThreadPoolExecutor(32) as pool:
        headers = list(pool.map(lambda f: _header_line(spark, f), files))
    groups = defaultdict(list)
    for file, header in zip(files, headers):
        groups[header].append(file)
    return groups


def _read_text_csv(
    spark: SparkSession, paths: Sequence[str], sep: str, quoted_line_breaks: bool
) -> tuple[DataFrame, list[str]]:
    """Rows of files with one header, and their columns. ``_file`` and ``_row``
    (with quoted line breaks, its number among the file's rows) say where each
    row stood."""
    options = {"header": True, "sep": sep, "mode": "PERMISSIVE", **QUOTING}
    raw = spark.read.options(**options).csv(list(paths))
    if not quoted_line_breaks:
        place = F.struct(F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("n"))
        return raw.select("*", F.col("_metadata.file_path").alias("_file"), place.alias("_row")), raw.columns
    layout = ", ".join(f"`{c.replace('`', '``')}` string" for c in raw.columns)
    parsed = F.from_csv("record", layout, {"sep": sep, "multiLine": "true", "mode": "PERMISSIVE", **QUOTING})
    rows = read_records(spark, paths).where("number > 1")
    return rows.select(parsed.alias("r"), F.col("file").alias("_file"), (F.col("number") - 1).alias("_row")).select(
        "r.*", "_file", "_row"
    ), raw.columns


# -- subscriber feeds ----------------------------------------------------------

def read_feed_files(
    spark: SparkSession, pattern: str, sep: str = ";", quoted_line_breaks: bool = True
) -> DataFrame:
    """One feed's files as text rows plus ``line_no`` (1-based position over
    the files in name order); empty fields read as ``''``. Columns are in the
    order of the first file; a file that lacks one is an error."""
    files = _fs_files(spark, pattern)
    if not files:
        raise FileNotFoundError(f"no feed files match {pattern}")
    parts = []
    for group in _by_header(spark, files).values():
        raw, columns = _read_text_csv(spark, group, sep, quoted_line_breaks)
        texts = [F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns]
        parts.append(raw.select(*texts, "_file", "_row"))
    tagged = reduce(DataFrame.unionByName, parts)
    columns = [c for c in tagged.columns if c not in ("_file", "_row")]
    if not quoted_line_breaks:
        return number_rows(tagged, ["_file", "_row"], "line_no").select("line_no", *columns)
    # Rows are numbered within their files already. One row for each file:
    sizes = tagged.groupBy("_file").agg(F.count("*").alias("n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    return tagged.join(F.broadcast(offsets), "_file").select((F.col("_before") + F.col("_row")).alias("line_no"), *columns)


def landed_feed(spec: FeedSpec, rows: DataFrame, source_order: int = 0) -> DataFrame:
    """Feed rows read from files in the staged raw layout; the feed's
    position column is the file position."""
    cleaned = clean_headers(rows, spec.table)
    spec_files = FeedSpec(spec.name, spec.table, spec.priority, spec.columns, "line_no")
    return raw_feed_rows(cleaned, spec_files, source_order).withColumn(
        "uniqueid", F.col("line_no")
    )


# -- usage exports -------------------------------------------------------------

def read_usage_files(
    spark: SparkSession, exports: Mapping[str, str], quoted_line_breaks: bool = True
) -> DataFrame:
    """Usage export files in the canonical text layout.

    ``exports`` maps an export label to the path or glob of its files. The
    columns of each group of files are resolved by keyword from their own
    header. Empty fields read as ``''``."""
    parts = []
    for label, pattern in exports.items():
        files = _fs_files(spark, pattern)
        if not files:
            raise FileNotFoundError(f"no usage files match {pattern}")
        for header, group in _by_header(spark, files).items():
            raw, columns = _read_text_csv(spark, group, detect_delimiter(header), quoted_line_breaks)
            parts.append(usage.export_rows(raw.select(*[f"`{c}`" for c in columns]), label, group[0]).fillna(""))
    return reduce(DataFrame.unionByName, parts)


# -- event-type lookup ---------------------------------------------------------

def read_lookup_file(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """A two-column type lookup file with a header, columns named by
    position as ``type_id`` (bigint) and ``type_description``. Any other
    width is an error."""
    raw = spark.read.option("header", True).option("sep", sep).options(**QUOTING).csv(path)
    if len(raw.columns) != 2:
        raise ValueError(f"lookup {path} has {len(raw.columns)} columns, expected 2: {raw.columns}")
    first, second = raw.columns
    return raw.select(
        F.trim(F.col(f"`{first}`")).try_cast("bigint").alias("type_id"),
        F.col(f"`{second}`").alias("type_description"),
    )


# -- a whole delivery ----------------------------------------------------------

class TextTables(RawTables):
    """The raw tables of a delivery of text files.

    ``files`` names the path or glob of every feed's, export's and the
    lookup's files by table name."""

    def __init__(
        self,
        spark: SparkSession,
        files: Mapping[str, str],
        feeds=DEFAULT_FEEDS,
        exports=DEFAULT_EXPORTS,
        lookup_table: str = LOOKUP_TABLE,
        quoted_line_breaks: bool = True,
    ):
        super().__init__(spark, "", feeds, exports, lookup_table)
        self.files = dict(files)
        self.quoted_line_breaks = quoted_line_breaks

    def path(self, table: str) -> str:
        return self.files[table]

    def table(self, table: str) -> DataFrame:
        if table == self.lookup_table:
            return read_lookup_file(self.spark, self.path(table))
        if table in [spec.table for spec in self.exports]:
            rows = read_usage_files(self.spark, {table: self.path(table)}, self.quoted_line_breaks)
            return rows.select(
                "usage_event_id",
                F.col("msisdn_raw").alias("msisdn"),
                F.col("type_id_raw").alias("usage_event_type_id"),
                F.col("revenue_raw").alias("usage_event_revenue"),
                F.col("date_time_raw").alias("usage_event_date_time"),
            )
        return read_feed_files(self.spark, self.path(table), quoted_line_breaks=self.quoted_line_breaks)
