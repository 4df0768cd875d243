"""Later usage as a stream of numbered deliveries.

A delivery can arrive more than once; only its latest arrival counts. Rows are
landed exactly once per micro-batch by the Parquet file sink and never
changed. What counts is then decided from all landed rows, so neither the order
of arrival nor a row received again can change the result, and a run that
stopped anywhere is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcomart.config import DEFAULT_THRESHOLD, REVENUE_PRECISION, REVENUE_SCALE
from telcomart.operators import quality, usage
from telcomart.operators.deliveries import current_arrivals
from telcomart.plans.warehouse import Warehouse, require_empty
from telcomart.schemas import USAGE_DELIVERIES_SCHEMA
from telcomart.session import checkpoint_dir
from telcomart.streaming.usage_stream import FACT_STREAM_COLUMNS, run_to_end

EVENTS, ARRIVALS, FACT = "delivered_events", "applied_arrivals", "current_fact"
EXPORT_TOTALS, EXPORT_FACT, DIMENSION = "export_totals", "export_fact", "dimension"

_ROW = ["record_no", "delivery_id", "arrival_no"]
_FACT_KEY = ["cell_phone_number_fk", "reporting_date"]


def land_deliveries(
    spark: SparkSession, folder: str, lookup: DataFrame, wh: Warehouse, files_per_batch: int = 100
) -> DataFrame:
    """Land every delivery row that has arrived in ``folder`` (or a pattern)
    since the last run, cleaned; returns all landed rows, each record once."""
    arriving = (
        spark.readStream.schema(USAGE_DELIVERIES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
    events = usage.clean_usage_events(usage.export_rows(arriving, "delivery", carry=_ROW), lookup, carry=_ROW)
    run_to_end(
        events.writeStream.format("parquet").outputMode("append").option("path", wh.path(EVENTS)),
        wh.path(f"_checkpoints/{EVENTS}"),
    )
    return wh.read(EVENTS, events.schema).dropDuplicates(["record_no"])


def apply_deliveries(landed: DataFrame, wh: Warehouse, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Bring the stored fact up to date with the landed deliveries.

    Starts from the stored totals and fact of the exports. Only the
    subscriber-weeks that deliveries touch are totalled and judged again; all
    other fact rows are copied."""
    checkpoint_dir(landed.sparkSession)
    current = current_arrivals(landed)
    wh.overwrite(ARRIVALS, current)
    counting = landed.join(wh.read(ARRIVALS), ["delivery_id", "arrival_no"])
    delivered = usage.weekly_usage_totals(counting).checkpoint()

    key = ["cell_phone_number", "week_end_date"]
    stored = wh.read(EXPORT_TOTALS).join(delivered.select(*key), key, "left_semi")
    totals = (
        stored.select(*usage.WEEKLY_COLUMNS)
        .unionByName(delivered)
        .groupBy(*key)
        .agg(*[F.sum(c).alias(c) for c in ("total_revenue", "call_count", "sms_count")])
    )
    changed = usage.qualifying_with_masters(usage.qualifying_weeks(totals, threshold), wh.read(DIMENSION)).checkpoint()
    row = F.concat_ws(" ", *_FACT_KEY)
    require_empty(
        "fact revenue precision",
        quality.precision_violations(changed, FACT, row, "total_revenue", REVENUE_PRECISION, REVENUE_SCALE),
    )
    touched = delivered.select(
        F.col("cell_phone_number").alias("cell_phone_number_fk"), F.col("week_end_date").alias("reporting_date")
    )
    untouched = wh.read(EXPORT_FACT).join(touched, _FACT_KEY, "left_anti").select(*FACT_STREAM_COLUMNS)
    changed = changed.withColumn("total_revenue", F.col("total_revenue").cast(usage.REVENUE_TYPE))
    return wh.overwrite(FACT, untouched.unionByName(changed.select(*FACT_STREAM_COLUMNS)))
