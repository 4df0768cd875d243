"""Usage exports as streams.

Each export is a file stream with its declared text schema (no inference),
read from the folder where its files arrive. Events are cleaned with exactly
the batch operators, so streaming and batch results agree.

Progress lives in the checkpoint folder: the file source logs which files
each micro-batch read, so a restarted query resumes where it stopped and
never reads a file twice. Sinks are exactly-once:

* the silver landing appends through the Parquet file sink, whose commit log
  makes each batch visible exactly once;
* weekly totals are a stateful aggregation with no watermark (late events
  must still update their week), emitted in ``update`` mode. Every emitted
  row carries the key's complete totals. Each batch is stored in a folder of
  its own, named by the batch id, and a key's latest row is the current one.
  Every tenth batch takes in what the nine before it stored, every hundredth
  the hundred up to it, and so on: however many batches there were, a read opens
  at most nine folders for each digit of their number. A batch repeated after a
  stop replaces its own first attempt. Folders that a later one takes in are no
  longer read and can be removed between runs.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telcomart.config import DEFAULT_EXPORTS, DEFAULT_THRESHOLD, ExportSpec
from telcomart.operators import usage
from telcomart.plans.warehouse import Warehouse
from telcomart.schemas import EXPORT_SCHEMAS

log = logging.getLogger("telcomart")

_KEY = ["cell_phone_number", "week_end_date"]
_FACT_KEY = ["cell_phone_number_fk", "reporting_date"]


@dataclass(frozen=True)
class ExportStream:
    """Where one export's files arrive: a folder (or one file) and a file-name glob, and
    how many new files one micro-batch takes at most. Larger batches mean
    fewer rewrites of the weeks they touch."""

    spec: ExportSpec
    folder: str
    glob: str = "*.parquet"
    files_per_batch: int = 100


def default_streams(folder: str, exports: Sequence[ExportSpec] = DEFAULT_EXPORTS) -> list[ExportStream]:
    """Streams over the exports stored as ``<table>.parquet`` in ``folder``,
    each a single file or a folder to which files are added."""
    return [ExportStream(spec, table_pattern(folder, spec.table), "*") for spec in exports]


def table_pattern(folder: str, table: str) -> str:
    """Where a stream finds a stored table. As a pattern the path may be a file
    or a folder; a stream takes a plain path for a folder."""
    return f"{folder}/{table}.{{parquet}}"


def read_export_stream(spark: SparkSession, stream: ExportStream) -> DataFrame:
    return (
        spark.readStream.format("parquet")
        .schema(EXPORT_SCHEMAS[stream.spec.table])
        .option("pathGlobFilter", stream.glob)
        .option("maxFilesPerTrigger", stream.files_per_batch)
        .load(stream.folder)
    )


def clean_event_stream(spark: SparkSession, streams: Sequence[ExportStream], lookup: DataFrame) -> DataFrame:
    """All export streams stacked and cleaned (stream-static lookup join)."""
    parts = [
        usage.export_rows(read_export_stream(spark, s), s.spec.name, s.spec.table) for s in streams
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return usage.clean_usage_events(union, lookup)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything that has arrived, from where ``checkpoint`` stopped."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- silver landing ------------------------------------------------------------

def land_events(spark: SparkSession, streams, lookup: DataFrame, wh: Warehouse, table: str = "usage_events") -> DataFrame:
    """Append every arriving row, cleaned, to the silver table; returns the
    table."""
    events = clean_event_stream(spark, streams, lookup)
    writer = events.writeStream.format("parquet").outputMode("append").option("path", wh.path(table))
    run_to_end(writer, wh.path(f"_checkpoints/{table}"))
    return wh.read(table, events.schema).select(*usage.CLEAN_COLUMNS)


# -- weekly totals -------------------------------------------------------------

def weekly_totals_stream(events: DataFrame) -> DataFrame:
    """Running totals per (number, week); every event counts, however late."""
    dated = events.where(F.col("week_end_date").isNotNull())
    return dated.groupBy(*_KEY).agg(
        F.sum("usage_event_revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("is_call")).alias("call_count"),
        F.count_if(F.col("is_sms")).alias("sms_count"),
    )


def _as_weekly(updates: DataFrame) -> DataFrame:
    return updates.select(
        "cell_phone_number",
        F.date_sub("week_end_date", 6).alias("week_start_date"),
        "week_end_date",
        F.col("total_revenue").cast("decimal(28,6)").alias("total_revenue"),
        F.col("event_count").cast("bigint").alias("event_count"),
        F.col("call_count").cast("bigint").alias("call_count"),
        F.col("sms_count").cast("bigint").alias("sms_count"),
    )


#: So many folders of changes become one, and so many of these again.
MERGED = 10
_CHANGES = re.compile(r"(?:batch_id=|batches=(\d+)-)(\d+)")


@dataclass(frozen=True)
class ChangeFolder:
    """What the batches ``first`` to ``last`` changed, each key once."""

    first: int
    last: int
    path: str


def change_folders(wh: Warehouse, table: str, before: int | None = None) -> list[ChangeFolder]:
    """The folders that together hold every batch (below ``before``) once."""
    names = [(name, _CHANGES.fullmatch(name)) for name in wh.child_names(wh.path(table))]
    stored = [ChangeFolder(int(m[1] or m[2]), int(m[2]), f"{wh.path(table)}/{name}") for name, m in names if m]
    current: list[ChangeFolder] = []
    for folder in sorted(stored, key=lambda f: (-f.last, f.first)):
        if (before is None or folder.last < before) and (not current or folder.last < current[-1].first):
            current.append(folder)
    return current


def _latest(parts: Sequence[tuple[int, DataFrame]], key: Sequence[str]) -> DataFrame:
    """Every key's row from the part with the highest number."""
    names = parts[0][1].columns
    row = F.struct(*[c for c in names if c not in key]).alias("row")
    numbered = [df.select(*key, row, F.lit(number).alias("number")) for number, df in parts]
    newest = reduce(DataFrame.unionByName, numbered).groupBy(*key).agg(F.max_by("row", "number").alias("row"))
    return newest.select(*key, "row.*").select(*names)


def _stored_parts(wh: Warehouse, folders: Sequence[ChangeFolder], layout: T.StructType) -> list[tuple[int, DataFrame]]:
    return [(f.last, wh.spark.read.schema(layout).parquet(f.path)) for f in folders]


def store_changes(wh: Warehouse, table: str, rows: DataFrame, batch_id: int, key: Sequence[str]) -> None:
    """Store the rows that one micro-batch changed, with those of the batches
    before it where it is their turn to be merged."""
    span = 1
    while (batch_id + 1) % (span * MERGED) == 0:
        span *= MERGED
    first = batch_id + 1 - span
    earlier = [f for f in change_folders(wh, table, batch_id) if f.first >= first]
    name = f"batch_id={batch_id}"
    if earlier:
        name = f"batches={first}-{batch_id}"
        rows = _latest([(batch_id, rows), *_stored_parts(wh, earlier, rows.schema)], key)
    rows.write.mode("overwrite").parquet(f"{wh.path(table)}/{name}")


def latest_rows(wh: Warehouse, table: str, layout: T.StructType, key: Sequence[str]) -> DataFrame:
    """Every key's row as the latest batch that changed it left it. Without
    any batch yet there are no rows."""
    folders = change_folders(wh, table)
    if not folders:
        return wh.spark.createDataFrame([], layout)
    return _latest(_stored_parts(wh, folders, layout), key)


def maintain_weekly_totals(spark: SparkSession, streams, lookup: DataFrame, wh: Warehouse, table: str = "weekly_totals") -> DataFrame:
    """Keep the stored weekly totals current; returns the stored table."""
    totals = weekly_totals_stream(clean_event_stream(spark, streams, lookup))

    def apply(batch: DataFrame, batch_id: int) -> None:
        store_changes(wh, table, _as_weekly(batch), batch_id, _KEY)

    run_to_end(totals.writeStream.outputMode("update").foreachBatch(apply), wh.path(f"_checkpoints/{table}"))
    return latest_rows(wh, table, _as_weekly(totals).schema, _KEY)


# -- qualifying fact -----------------------------------------------------------

FACT_STREAM_COLUMNS = (
    "cell_phone_number_fk",
    "reporting_date",
    "total_revenue",
    "total_call_count",
    "total_sms_count",
    "region",
)


def maintain_qualifying_fact(
    spark: SparkSession,
    streams,
    lookup: DataFrame,
    dimension: DataFrame,
    wh: Warehouse,
    threshold=DEFAULT_THRESHOLD,
    table: str = "fact_stream",
) -> DataFrame:
    """Keep the qualifying subscriber-weeks current as usage arrives.

    The stored table holds every subscriber-week of a master with a
    ``qualifies`` flag, so a week whose revenue falls back below the
    threshold (a reversal) leaves the fact by its flag turning false. The fact
    is the rows that qualify."""
    totals = weekly_totals_stream(clean_event_stream(spark, streams, lookup))
    dim = dimension.select("cell_phone_number", "region")
    limit = usage.threshold_literal(threshold)

    def fact_rows(updates: DataFrame) -> DataFrame:
        return updates.join(dim, "cell_phone_number", "inner").select(
            F.col("cell_phone_number").alias("cell_phone_number_fk"),
            F.col("week_end_date").alias("reporting_date"),
            usage.round_revenue(F.col("total_revenue")).cast(usage.REVENUE_TYPE).alias("total_revenue"),
            F.col("call_count").cast("int").alias("total_call_count"),
            F.col("sms_count").cast("int").alias("total_sms_count"),
            "region",
            (F.col("total_revenue") >= limit).alias("qualifies"),
        )

    def apply(batch: DataFrame, batch_id: int) -> None:
        store_changes(wh, table, fact_rows(batch), batch_id, _FACT_KEY)

    run_to_end(totals.writeStream.outputMode("update").foreachBatch(apply), wh.path(f"_checkpoints/{table}"))
    stored = latest_rows(wh, table, fact_rows(totals).schema, _FACT_KEY)
    return stored.where(F.col("qualifies")).select(*FACT_STREAM_COLUMNS)
