"""What the campaign rule does: its effect on the week after, periods compared,
and subscriber-weeks that unreadable revenue decides."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcomart.config import DEFAULT_THRESHOLD
from telcomart.functions.numbers import EVENT_DECIMAL, decimal_or_null, is_decimal_text
from telcomart.operators.usage import dated_groups, threshold_literal


def campaign_effect(weekly: DataFrame, dimension: DataFrame, threshold=DEFAULT_THRESHOLD, band=10) -> DataFrame:
    """Per week, how subscribers who just reached the threshold used their next
    week, against those who just missed it.

    Both groups lie within ``band`` of the threshold. A subscriber without usage
    in the next week counts as 0. Weeks without both groups, or without any
    usage in the week after, are left out."""
    low, high = (threshold_literal(Decimal(str(threshold)) + Decimal(str(s * band))) for s in (-1, 1))
    revenue = F.col("total_revenue")
    near = weekly.where((revenue >= low) & (revenue < high) & (F.col("cell_phone_number") != "")).select(
        "cell_phone_number", "week_end_date", (revenue >= threshold_literal(threshold)).alias("above")
    )
    known = near.join(dimension.select("cell_phone_number"), "cell_phone_number", "left_semi")
    following = weekly.select(
        "cell_phone_number",
        F.date_sub("week_end_date", 7).alias("week_end_date"),
        F.col("call_count").alias("next_calls"),
        F.col("total_revenue").alias("next_revenue"),
    )
    rows = known.join(following, ["cell_phone_number", "week_end_date"], "left")
    groups = {"above": F.col("above"), "below": ~F.col("above")}
    sums = [F.count_if(c).alias(f"{g}_subscribers") for g, c in groups.items()]
    for value in ("next_calls", "next_revenue"):
        for g, c in groups.items():
            total = F.sum(F.when(c, F.coalesce(value, F.lit(0)))).cast("double")
            sums.append((total / F.nullif(F.count_if(c), F.lit(0))).alias(f"{g}_{value}"))
    weeks = following.select("week_end_date").distinct()
    compared = rows.groupBy("week_end_date").agg(*sums)
    return compared.where("above_subscribers > 0 AND below_subscribers > 0").join(weeks, "week_end_date", "left_semi")


def restored_revenue(text: str) -> Column:
    """Revenue as its writer meant it: also with blanks, a currency prefix or a
    decimal comma. Other unreadable text is 0, as everywhere."""
    bare = F.regexp_replace(F.regexp_replace(text, r"\s+", ""), "^[Rr]", "")
    one_comma = bare.rlike(r"^[^,.]*,[^,.]*$")
    meant = decimal_or_null(F.when(one_comma, F.replace(bare, F.lit(","), F.lit("."))).otherwise(bare))
    return F.coalesce(meant, F.lit(0).cast(EVENT_DECIMAL))


def unreadable_revenue_effect(events: DataFrame, dimension: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Subscriber-weeks that qualify, or fail to, only because revenue text
    that could not be read was counted as 0. ``events`` carry ``revenue_raw``."""
    counted = F.col("usage_event_revenue")
    amount = F.when(is_decimal_text("revenue_raw"), counted).otherwise(restored_revenue("revenue_raw"))
    weeks = dated_groups(
        events.withColumn("restored", amount).groupBy("cell_phone_number", "week_end_date"),
        F.sum(counted).cast("decimal(28,6)").alias("counted_revenue"),
        F.sum("restored").cast("decimal(28,6)").alias("restored_revenue"),
        F.count_if(F.col("restored") != counted).alias("restored_events"),
    )
    limit = threshold_literal(threshold)
    missed = F.col("restored_revenue") >= limit
    changed = weeks.where(missed != (F.col("counted_revenue") >= limit))
    return changed.join(dimension.select("cell_phone_number", "region"), "cell_phone_number").select(
        "cell_phone_number",
        "week_end_date",
        F.when(missed, "missed").otherwise("undeserved").alias("change"),
        "counted_revenue",
        "restored_revenue",
        "restored_events",
        "region",
    )


#: Regions of two facts side by side; ``first`` and ``second`` are databases.
PERIODS_SQL = """
WITH usage AS (
    SELECT 1 AS period, cell_phone_number_fk, region, total_revenue FROM {first}.fact
    UNION ALL
    SELECT 2, cell_phone_number_fk, region, total_revenue FROM {second}.fact
),
subscribers AS (
    SELECT region, cell_phone_number_fk,
           bool_or(period = 1) AS in_first, bool_or(period = 2) AS in_second,
           sum(CASE WHEN period = 1 THEN total_revenue ELSE 0 END) AS first_revenue,
           sum(CASE WHEN period = 2 THEN total_revenue ELSE 0 END) AS second_revenue
    FROM usage GROUP BY region, cell_phone_number_fk
)
SELECT region, count_if(in_first) AS first_subscribers, count_if(in_second) AS second_subscribers,
       count_if(in_first AND in_second) AS both_subscribers,
       CAST(sum(first_revenue) AS DECIMAL(20,2)) AS first_revenue,
       CAST(sum(second_revenue) AS DECIMAL(20,2)) AS second_revenue
FROM subscribers GROUP BY region
"""
