"""Integrity checks and data-quality counts.

Checks return the violating rows (empty means pass), so a job can both stop
on them and store them for review. Counts are single aggregations with
conditional counters, one pass over the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcomart.functions.phone import is_standard_msisdn
from telcomart.operators.usage import dated_groups


def duplicate_or_null_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are null or occur more than once (primary-key check).
    The count is a partial aggregate, so a hot key costs nothing extra."""
    counted = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counted.where(F.col("_key").isNull() | (F.col("occurrences") > 1))
    return bad.select(
        F.lit(table_name).alias("table_name"),
        F.col("_key").cast("string").alias("key_value"),
        "occurrences",
    )


def missing_foreign_keys(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Fact rows whose non-null number is absent from the dimension."""
    keys = dimension.select(F.col("cell_phone_number").alias("cell_phone_number_fk"))
    return (
        fact.where(F.col("cell_phone_number_fk").isNotNull())
        .join(keys, "cell_phone_number_fk", "left_anti")
        .select("fact_id", "cell_phone_number_fk", "reporting_date")
    )


def text_limit_violations(
    df: DataFrame, table_name: str, row_key: Column, limits: Mapping[str, int]
) -> DataFrame:
    """One row per (row, column) whose text is longer than its limit.

    All columns are checked in one pass: an array of (column, length) pairs
    is filtered and exploded, so rows within their limits produce nothing.
    """
    checks = F.array(
        *[
            F.when(
                F.length(F.col(c)) > n,
                F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("value_length")),
            )
            for c, n in limits.items()
        ]
    )
    exploded = df.select(
        row_key.cast("string").alias("row_key"),
        F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("v"),
    )
    return exploded.select(
        F.lit(table_name).alias("table_name"),
        "row_key",
        F.col("v.column_name").alias("column_name"),
        F.col("v.value_length").cast("int").alias("value_length"),
    )


def precision_violations(
    df: DataFrame, table_name: str, row_key: Column, column: str, precision: int, scale: int
) -> DataFrame:
    """Rows whose decimal value does not fit ``decimal(precision, scale)``."""
    bound = F.lit(10 ** (precision - scale)).cast(f"decimal({precision + 8},0)")
    bad = df.where(F.col(column).isNotNull() & (F.abs(F.col(column)) >= bound))
    return bad.select(
        F.lit(table_name).alias("table_name"),
        row_key.cast("string").alias("row_key"),
        F.lit(column).alias("column_name"),
        F.lit(None).cast("int").alias("value_length"),
    )


def feed_quality_counts(standard: DataFrame, source_names: Sequence[str]) -> DataFrame:
    """Per feed: rows, blank and non-standard numbers, unreadable dates and
    rows whose number repeats inside the same feed.

    Repeats are found with a (feed, number) count -- a partial aggregate --
    then summed per feed, instead of a window over the number.
    """
    per_number = standard.groupBy("source_system_name", "cell_phone_number").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("sim_activation_date").isNull()).alias("null_activation"),
        F.count_if(F.col("date_of_birth").isNull()).alias("null_birth"),
    )
    per_feed = per_number.groupBy("source_system_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.sum(F.when(F.col("cell_phone_number") == "", F.col("n")).otherwise(0)).cast("bigint").alias("blank_numbers"),
        F.sum(
            F.when(
                (F.col("cell_phone_number") != "") & ~is_standard_msisdn("cell_phone_number"), F.col("n")
            ).otherwise(0)
        ).cast("bigint").alias("nonstandard_numbers"),
        F.sum("null_activation").cast("bigint").alias("null_activation"),
        F.sum("null_birth").cast("bigint").alias("null_birth"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).cast("bigint").alias("repeated_number_rows"),
    )
    sources = standard.sparkSession.createDataFrame(
        [(s,) for s in source_names], "source_system_name string"
    )
    counts = ["row_count", "blank_numbers", "nonstandard_numbers", "null_activation", "null_birth", "repeated_number_rows"]
    return sources.join(per_feed, "source_system_name", "left").select(
        "source_system_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def stage_row_counts(standard: DataFrame, masters: DataFrame, source_names: Sequence[str]) -> DataFrame:
    """Rows received and masters chosen per source, plus a ``total`` row
    (input rows = audit rows, masters = distinct numbers).

    Masters carry their source, so both counts are plain aggregates: no
    join back to the rows."""
    inputs = standard.groupBy("source_system_name").agg(F.count(F.lit(1)).alias("input_rows"))
    chosen = masters.groupBy("source_system_name").agg(F.count(F.lit(1)).alias("master_rows"))
    sources = standard.sparkSession.createDataFrame(
        [(s,) for s in source_names], "source_system_name string"
    )
    rows = (
        sources.join(inputs, "source_system_name", "left")
        .join(chosen, "source_system_name", "left")
        .select(
            "source_system_name",
            F.coalesce("input_rows", F.lit(0)).cast("bigint").alias("input_rows"),
            F.coalesce("master_rows", F.lit(0)).cast("bigint").alias("master_rows"),
        )
    )
    total = rows.agg(
        F.sum("input_rows").cast("bigint").alias("input_rows"),
        F.sum("master_rows").cast("bigint").alias("master_rows"),
    ).select(F.lit("total").alias("source_system_name"), "input_rows", "master_rows")
    return rows.unionByName(total)


def _usage_conditions() -> dict[str, Column]:
    n = F.col("cell_phone_number")
    return {
        "row_count": F.lit(True),
        "blank_numbers": n == "",
        "nonstandard_numbers": (n != "") & ~is_standard_msisdn(n),
        "null_time": F.col("event_time").isNull(),
        "coerced_revenue": ~F.col("revenue_readable"),
        "unknown_type": F.col("usage_type").isNull(),
        "negative_revenue": F.col("usage_event_revenue") < 0,
    }


def usage_quality_counts(events: DataFrame, export_names: Sequence[str]) -> DataFrame:
    """Per export and in total: blank and non-standard numbers, unreadable
    times, coerced revenue, unknown types, reversals and rows whose event id
    occurs more than once across all exports.

    The conditions are counted per export where the events are read. Only the
    event ids travel, with one counter per export, to find the repeated ones."""
    conditions = _usage_conditions()
    counted = events.groupBy("export").agg(*[F.count_if(cond).alias(check) for check, cond in conditions.items()])
    copies = events.groupBy("usage_event_id").agg(
        *[F.count_if(F.col("export") == e).alias(f"copies_{i}") for i, e in enumerate(export_names)]
    )
    total = sum((F.col(f"copies_{i}") for i in range(len(export_names))), F.lit(0))
    repeated = (
        copies.where(total > 1)
        .agg(*[F.sum(f"copies_{i}").alias(f"copies_{i}") for i in range(len(export_names))])
        .select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(e).alias("export"), F.col(f"copies_{i}").alias("repeated_id_rows"))
                        for i, e in enumerate(export_names)
                    ]
                )
            )
        )
    )
    # ``repeated`` has a row for every export, also for one without events.
    rows = repeated.join(counted, "export", "left")
    return rows.rollup("export").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in (*conditions, "repeated_id_rows")]
    ).withColumn("export", F.coalesce("export", F.lit("total")))


def usage_key_skew(events: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` numbers with most events and their share of all events.

    Counts per number are a partial aggregate; the top-k is a global
    ``orderBy().limit()`` which Spark runs as a per-partition top-k followed
    by one small merge (TakeOrderedAndProject), never a full sort.
    """
    per_number = events.groupBy("cell_phone_number").agg(F.count(F.lit(1)).alias("event_count"))
    total = events.select(F.count(F.lit(1))).scalar()
    order = [F.col("event_count").desc(), F.col("cell_phone_number").asc()]
    top_rows = per_number.orderBy(*order).limit(top)
    # The window runs over the top rows only (at most ``top``).
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("skew_rank"),
        "cell_phone_number",
        "event_count",
        (F.col("event_count") / total).cast("double").alias("share"),
    )


def usage_week_coverage(events: DataFrame) -> DataFrame:
    """Events, revenue and distinct numbers per export and week (null week
    for unreadable times)."""
    return events.groupBy("export", "week_end_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("usage_event_revenue").cast("decimal(28,6)").alias("revenue"),
        F.count_distinct("cell_phone_number").alias("numbers"),
    )


def repeated_usage_events(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once, with copies per export and the
    number of distinct cleaned versions (nulls equal to each other)."""
    per_version = events.groupBy(
        "usage_event_id", "cell_phone_number", "usage_event_type_id", "usage_event_revenue", "event_time"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("export") == "main").alias("m"),
        F.count_if(F.col("export") == "late").alias("l"),
    )
    per_id = per_version.groupBy("usage_event_id").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.sum("m").cast("bigint").alias("in_main"),
        F.sum("l").cast("bigint").alias("in_late"),
        F.count(F.lit(1)).cast("int").alias("versions"),
    )
    return per_id.where(F.col("copies") > 1)


def weekly_usage_by_type(events: DataFrame) -> DataFrame:
    """Events, revenue and distinct numbers per week and type label."""
    return dated_groups(
        events.groupBy("week_end_date", "usage_type"),
        F.count(F.lit(1)).alias("events"),
        F.sum("usage_event_revenue").cast("decimal(28,6)").alias("revenue"),
        F.count_distinct("cell_phone_number").alias("subscribers"),
    )


def approx_weekly_active_subscribers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct numbers per week (relative standard
    deviation ``rsd``) with the exact event count; one pass, fixed memory per
    week."""
    return dated_groups(
        events.groupBy("week_end_date"),
        F.approx_count_distinct("cell_phone_number", rsd).cast("double").alias("active_numbers"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_weekly_revenue_quantiles(weekly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile of subscriber weekly revenue
    per week (Greenwald-Khanna sketches, mergeable across partitions)."""
    q = F.percentile_approx(F.col("total_revenue").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per_week = weekly.groupBy("week_end_date").agg(
        q.alias("_q"), F.count(F.lit(1)).alias("subscriber_weeks")
    )
    return per_week.select(
        "week_end_date",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
        "subscriber_weeks",
    )
