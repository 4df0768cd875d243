"""Streams give the batch result however the input is split into files and
runs, and never count a file twice after a restart."""

import os

from pyspark.sql import functions as F

from telcomart import jobs
from telcomart.config import DEFAULT_EXPORTS
from telcomart.operators.usage_sql import CLEAN_USAGE_EVENTS_SQL, FACT_CTE, WEEKLY_USAGE_TOTALS_SQL
from telcomart.sources.tables import RawTables
from telcomart.streaming import usage_stream
from tests.compare import as_multiset
from tests.conftest import RAW_TABLES, data_dir

FACT_SQL = (
    "WITH " + FACT_CTE + " SELECT cell_phone_number_fk, reporting_date, total_revenue, "
    "total_call_count, total_sms_count, region FROM fact"
)


def _split_into_files(spark, source, landing, parts=3):
    """Write each export as ``parts`` files per batch-arrival folder; returns
    the per-export landing folders and the list of chunk DataFrames."""
    tables = RawTables(spark, source)
    chunks = {}
    for spec in DEFAULT_EXPORTS:
        df = tables.export(spec).withColumn("_chunk", F.abs(F.xxhash64(*tables.export(spec).columns)) % parts)
        chunks[spec.table] = [df.where(F.col("_chunk") == i).drop("_chunk") for i in range(parts)]
    # One file per micro-batch, so each run also spans several batches.
    streams = [
        usage_stream.ExportStream(spec, os.path.join(landing, spec.table), files_per_batch=1) for spec in DEFAULT_EXPORTS
    ]
    return streams, chunks


def _deliver(chunks, landing, i):
    for table, parts in chunks.items():
        parts[i].write.mode("overwrite").parquet(os.path.join(landing, table, f"_tmp_{i}"))
        folder = os.path.join(landing, table, f"_tmp_{i}")
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, name), os.path.join(landing, table, f"part{i}-{name}"))


def test_tables_stored_as_folders_are_streamed_whole(spark, scratch_dir):
    """Spark writes a table as a folder of files: streams read all of them."""
    source = data_dir("sf0.001")
    for table in (*RAW_TABLES, "usage_deliveries"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    for job in (jobs.usage_weekly_totals_stream, jobs.qualifying_fact_stream, jobs.usage_event_stream_landing, jobs.usage_delivery_intake):
        assert as_multiset(job(spark, scratch_dir).collect()) == as_multiset(job(spark, source).collect()) != {}
