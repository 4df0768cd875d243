"""Explaining the weekly fact: which events and feed rows stand behind it, what
late usage changed in it, and which rows owe their place to repeated events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcomart.config import DEFAULT_THRESHOLD
from telcomart.operators.usage import number_fact, threshold_literal

LINEAGE_COLUMNS = (
    "fact_id",
    "cell_phone_number_fk",
    "reporting_date",
    "export",
    "usage_event_id",
    "revenue_raw",
    "usage_event_revenue",
    "source_system_name",
    "uniqueid",
)

_FACT_KEY = ["cell_phone_number_fk", "reporting_date"]


def fact_with_masters(qualifying: DataFrame, masters: DataFrame, staged: DataFrame) -> DataFrame:
    """Fact keys and ids with each row's event count and its master's feed row.

    ``masters`` and ``staged`` carry (``source_order``, ``line_no``), which
    identifies a feed row."""
    chosen = masters.select("cell_phone_number", "source_system_name", "source_order", "line_no")
    landed = staged.select("source_order", "line_no", "uniqueid")
    rows = qualifying.join(chosen, "cell_phone_number").join(landed, ["source_order", "line_no"])
    return number_fact(
        rows.select(
            F.col("cell_phone_number").alias("cell_phone_number_fk"),
            F.col("week_end_date").alias("reporting_date"),
            "event_count",
            "source_system_name",
            "uniqueid",
        )
    )


def fact_event_lineage(fact: DataFrame, events: DataFrame) -> DataFrame:
    """One row per usage row behind each row of :func:`fact_with_masters`.

    A subscriber-week with more than twice the average number of events per
    partition is split: its events are spread over slices, and its fact row is
    repeated once per slice. At most half as many subscriber-weeks as there
    are partitions can be that large, so their list is broadcast."""
    partitions = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    average = (fact.agg(F.sum("event_count")).first()[0] or 0) / partitions
    count = F.col("event_count")
    sliced = fact.withColumn(
        "slices", F.when(count > 2 * average, F.ceil(count / F.lit(average))).otherwise(1).cast("int")
    )
    large = sliced.where(F.col("slices") > 1).select(*_FACT_KEY, "slices")
    spread = (
        events.withColumnsRenamed({"cell_phone_number": "cell_phone_number_fk", "week_end_date": "reporting_date"})
        .join(F.broadcast(large), _FACT_KEY, "left")
        .withColumn("slice", F.pmod(F.xxhash64("usage_event_id"), F.coalesce("slices", F.lit(1))).cast("int"))
        .drop("slices")
    )
    repeated = sliced.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    return spread.join(repeated, [*_FACT_KEY, "slice"]).select(*LINEAGE_COLUMNS)


def events_counted_once(events: DataFrame, exports: Sequence[str]) -> DataFrame:
    """One row per event id: a dated copy before an undated one, then the
    earlier of ``exports``, the larger revenue, the later time and the smaller
    number. The choice is a partial aggregate, so an id with many copies
    collapses before the shuffle."""
    best = F.struct(
        F.col("event_time").isNull().alias("undated"),
        F.array_position(F.array(*map(F.lit, exports)), F.col("export")).alias("export_order"),
        (-F.col("usage_event_revenue")).alias("less_revenue"),
        (F.lit("1970-01-01").cast("timestamp_ntz") - F.col("event_time")).alias("less_time"),
        "cell_phone_number",
        "week_end_date",
        "usage_event_revenue",
    )
    return events.groupBy("usage_event_id").agg(F.min(best).alias("e")).select("usage_event_id", "e.*")


def qualified_by_repeats(
    fact: DataFrame, events: DataFrame, exports: Sequence[str], threshold=DEFAULT_THRESHOLD
) -> DataFrame:
    """Fact rows that stay below the threshold when each event id counts once."""
    once = (
        events_counted_once(events, exports)
        .groupBy("cell_phone_number", "week_end_date")
        .agg(F.sum("usage_event_revenue").cast("decimal(28,6)").alias("once"))
        .withColumnsRenamed({"cell_phone_number": "cell_phone_number_fk", "week_end_date": "reporting_date"})
    )
    counted = F.coalesce("once", F.lit(0)).cast("decimal(28,6)")
    return fact.join(once, _FACT_KEY, "left").where(counted < threshold_literal(threshold)).select(
        F.col("cell_phone_number_fk").alias("cell_phone_number"),
        "reporting_date",
        "total_revenue",
        counted.alias("once_revenue"),
        "region",
    )


def report_corrections(published: DataFrame, current: DataFrame, dimension: DataFrame) -> DataFrame:
    """Subscriber-weeks that differ between the fact as handed out and as it
    stands now: added, removed or restated, with both sides' values."""
    measures = {"total_revenue": "revenue", "total_call_count": "call_count", "total_sms_count": "sms_count"}

    def side(fact: DataFrame, name: str) -> DataFrame:
        return fact.select(*_FACT_KEY, *[F.col(c).alias(f"{name}_{short}") for c, short in measures.items()],
                           F.lit(True).alias(f"in_{name}"))

    both = side(published, "published").join(side(current, "current"), _FACT_KEY, "full_outer")
    same = F.lit(True)
    for short in measures.values():
        same = same & F.col(f"published_{short}").eqNullSafe(F.col(f"current_{short}"))
    change = (
        F.when(F.col("in_published").isNull(), "added").when(F.col("in_current").isNull(), "removed").otherwise("restated")
    )
    names = dimension.select("cell_phone_number", "first_name", "last_name", "region")
    return (
        both.where(~same)
        .withColumnRenamed("cell_phone_number_fk", "cell_phone_number")
        .join(names, "cell_phone_number")
        .select(
            "cell_phone_number",
            "reporting_date",
            change.alias("change"),
            "first_name",
            "last_name",
            "region",
            *[f"{name}_{short}" for short in measures.values() for name in ("published", "current")],
        )
    )
