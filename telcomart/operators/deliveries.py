"""Usage deliveries: numbered files of which a later one replaces an earlier
one of the same delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telcomart.config import DEFAULT_THRESHOLD
from telcomart.functions.numbers import coerce_revenue
from telcomart.operators import usage

_ARRIVAL = ["delivery_id", "arrival_no"]


def current_arrivals(rows: DataFrame) -> DataFrame:
    """The arrival that counts of every delivery: its latest."""
    return rows.groupBy("delivery_id").agg(F.max("arrival_no").alias("arrival_no"))


def _following_arrivals(rows: DataFrame) -> DataFrame:
    """Every arrival with the one that replaced it (``next_no``, else null)."""
    in_order = Window.partitionBy("delivery_id").orderBy("arrival_no")  # a row per arrived file
    return rows.select(*_ARRIVAL).distinct().withColumn("next_no", F.lead("arrival_no").over(in_order))


def fact_history(
    export_totals: DataFrame, deliveries: DataFrame, lookup: DataFrame, dimension: DataFrame, threshold=DEFAULT_THRESHOLD
) -> DataFrame:
    """Every state that a row of the weekly fact had, and from which arrival to
    which it lasted (null: from the exports on, and until now).

    An arrival adds its own weekly totals and takes away those of the arrival
    that it replaces. Running sums of these changes give all states at once, so
    no event is totalled again for a later state."""
    week, sums = ["cell_phone_number", "week_end_date"], ["total_revenue", "call_count", "sms_count"]
    events = usage.clean_usage_events(usage.export_rows(deliveries, "delivery", carry=_ARRIVAL), lookup, carry=_ARRIVAL)
    arrived = events.where(F.col("week_end_date").isNotNull()).groupBy(*week, *_ARRIVAL).agg(
        F.sum("usage_event_revenue").alias("total_revenue"),
        F.count_if("is_call").alias("call_count"),
        F.count_if("is_sms").alias("sms_count"),
    )
    signed = lambda at, sign: F.struct(F.col(at).alias("arrival"), *[(sign * F.col(c)).cast("decimal(28,6)").alias(c) for c in sums])
    changes = (
        arrived.join(_following_arrivals(deliveries), _ARRIVAL)
        .select(*week, F.explode(F.array(signed("arrival_no", 1), signed("next_no", -1))).alias("change"))
        .select(*week, "change.*")
        .where(F.col("arrival").isNotNull())
    )
    exported = export_totals.select(
        *week, F.lit(None).cast("bigint").alias("arrival"), *[F.col(c).cast("decimal(28,6)").alias(c) for c in sums]
    )
    # At most one row per arrival and subscriber-week from here on.
    points = exported.unionByName(changes).groupBy(*week, "arrival").agg(*[F.sum(c).alias(c) for c in sums])
    in_order = Window.partitionBy(*week).orderBy(F.asc_nulls_first("arrival"))
    totals = points.select(*week, "arrival", *[F.sum(c).over(in_order).alias(c) for c in sums])
    state = F.when(
        F.col("total_revenue") >= usage.threshold_literal(threshold),
        F.struct(
            usage.round_revenue("total_revenue").alias("total_revenue"),
            F.col("call_count").cast("int").alias("total_call_count"),
            F.col("sms_count").cast("int").alias("total_sms_count"),
        ),
    )
    states = totals.select(*week, "arrival", state.alias("state")).withColumn("before", F.lag("state").over(in_order))
    turns = states.where(~F.col("state").eqNullSafe(F.col("before")))
    runs = turns.withColumn("until", F.lead("arrival").over(in_order)).where(F.col("state").isNotNull())
    return runs.join(dimension.select("cell_phone_number", "region"), "cell_phone_number").select(
        F.col("cell_phone_number").alias("cell_phone_number_fk"),
        F.col("week_end_date").alias("reporting_date"),
        F.col("arrival").alias("valid_from_arrival"),
        F.col("until").alias("valid_to_arrival"),
        "state.*",
        "region",
    )


def delivery_reconciliation(deliveries: DataFrame) -> DataFrame:
    """What every arrival changed against the one before it.

    Rows are first reduced to one per arrival and event id. Each of these is
    then counted for its own arrival and, as known before, for the next one,
    so arrivals are compared by one grouping instead of a join of events."""
    ids = deliveries.groupBy(*_ARRIVAL, "usage_event_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(coerce_revenue("usage_event_revenue")).alias("revenue"),
    )
    in_order = Window.partitionBy("delivery_id").orderBy("arrival_no")  # a row per arrived file
    following = _following_arrivals(deliveries)
    nothing = F.lit(0).cast("decimal(28,6)")
    own = F.struct(
        F.col("arrival_no"), F.col("row_count"), F.col("revenue").cast("decimal(28,6)").alias("revenue"),
        F.lit(1).alias("here"), F.lit(0).alias("before"),
    )
    known = F.struct(
        F.col("next_no").alias("arrival_no"), F.lit(0).cast("bigint").alias("row_count"), nothing.alias("revenue"),
        F.lit(0).alias("here"), F.lit(1).alias("before"),
    )
    counted = (
        ids.join(following, _ARRIVAL)
        .select("delivery_id", "usage_event_id", F.explode(F.array(own, known)).alias("r"))
        .select("delivery_id", "usage_event_id", "r.*")
        .where(F.col("arrival_no").isNotNull())
        .groupBy(*_ARRIVAL, "usage_event_id")
        .agg(*[F.sum(c).alias(c) for c in ("row_count", "revenue", "here", "before")])
    )
    arrivals = counted.groupBy(*_ARRIVAL).agg(
        F.sum("row_count").alias("row_count"),
        (F.sum("row_count") - F.sum("here")).alias("exported_twice"),
        F.count_if((F.col("here") == 1) & (F.col("before") == 0)).alias("added_events"),
        F.count_if(F.col("here") == 0).alias("withdrawn_events"),
        F.sum("revenue").cast("decimal(28,6)").alias("revenue"),
    )
    return arrivals.select(
        *_ARRIVAL,
        F.lead("arrival_no").over(in_order).isNull().alias("is_current"),
        "row_count",
        "exported_twice",
        "added_events",
        "withdrawn_events",
        "revenue",
        (F.col("revenue") - F.coalesce(F.lag("revenue").over(in_order), nothing)).cast("decimal(28,6)").alias("revenue_change"),
    )
