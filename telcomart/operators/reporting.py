"""The weekly marketing report and the summaries built on the fact."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcomart.config import DEFAULT_THRESHOLD
from telcomart.functions.dates import yyyymmdd
from telcomart.operators.sequence import number_rows
from telcomart.operators.usage import round_revenue

REPORT_COLUMNS = (
    "reporting_date",
    "week_start_date",
    "week_end_date",
    "region",
    "cell_phone_number",
    "first_name",
    "last_name",
    "total_revenue",
    "total_sms_count",
    "total_call_count",
)

# Header names of the exported report file, in column order.
REPORT_HEADERS = (
    "Reporting Date",
    "Week Start Date",
    "Week End Date",
    "Region",
    "Cell_Phone_Number",
    "First_Name",
    "Last_Name",
    "Total_Revenue",
    "Total_SMS_Count",
    "Total_Call_Count",
)


def report_order():
    """Export order: newest week first, then highest revenue, then number."""
    return [
        F.col("reporting_date").desc(),
        F.col("total_revenue").desc(),
        F.col("cell_phone_number").asc(),
    ]


def _report_projection(df: DataFrame) -> DataFrame:
    d = F.col("_reporting_date")
    return df.select(
        yyyymmdd(d).alias("reporting_date"),
        yyyymmdd(F.date_sub(d, 6)).alias("week_start_date"),
        yyyymmdd(d).alias("week_end_date"),
        "region",
        "cell_phone_number",
        "first_name",
        "last_name",
        F.col("total_revenue").cast("decimal(10,2)").alias("total_revenue"),
        "total_sms_count",
        "total_call_count",
    )


def weekly_report(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Fact joined to the dimension for names and region (the dimension's)."""
    dim = dimension.select(
        F.col("cell_phone_number"), "first_name", "last_name", F.col("region")
    )
    joined = fact.select(
        F.col("cell_phone_number_fk").alias("cell_phone_number"),
        F.col("reporting_date").alias("_reporting_date"),
        "total_revenue",
        "total_sms_count",
        "total_call_count",
    ).join(dim, "cell_phone_number", "inner")
    return _report_projection(joined)


def weekly_report_from_enriched(enriched: DataFrame) -> DataFrame:
    """The report from fact rows that already carry the master's names and
    region (one join with the dimension instead of two)."""
    return _report_projection(
        enriched.withColumnRenamed("reporting_date", "_reporting_date").withColumnRenamed(
            "cell_phone_number_fk", "cell_phone_number"
        )
    )


def report_positions(report: DataFrame) -> DataFrame:
    """Each report row's 1-based position in export order."""
    keys = report.select("reporting_date", "total_revenue", "cell_phone_number")
    ranked = number_rows(keys, report_order(), "report_rank")
    return ranked.select(
        "cell_phone_number", "reporting_date", F.col("report_rank").cast("int").alias("report_rank")
    )


def weekly_qualification_summary(fact: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Per week: qualifying subscribers, revenue, calls, SMS and how many sit
    exactly on the threshold."""
    t = F.lit(Decimal(str(threshold))).cast("decimal(20,2)")
    return fact.groupBy("reporting_date").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.sum("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("total_call_count").cast("bigint").alias("total_calls"),
        F.sum("total_sms_count").cast("bigint").alias("total_sms"),
        F.count_if(F.col("total_revenue") == t).alias("at_threshold"),
    )


def revenue_by_date_region(fact: DataFrame) -> DataFrame:
    """Cells of the week x region pivot: one row per (week, exact region)."""
    return fact.groupBy("reporting_date", "region").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.sum("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("total_call_count").cast("bigint").alias("total_calls"),
        F.sum("total_sms_count").cast("bigint").alias("total_sms"),
    )


def revenue_pivot(cells: DataFrame, weeks: Sequence) -> DataFrame:
    """The marketing pivot: regions as rows, weeks as columns. ``weeks`` is
    the (small, known) list of reporting dates, so Spark needs no extra pass
    to discover the pivot values."""
    return cells.groupBy("region").pivot("reporting_date", list(weeks)).agg(F.first("total_revenue"))


def subscriber_campaign_summary(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per qualifying subscriber: weeks qualified, first/last week, revenue,
    calls and SMS, with names and region from the dimension."""
    per_number = fact.groupBy("cell_phone_number_fk").agg(
        F.count(F.lit(1)).alias("weeks_qualified"),
        F.min("reporting_date").alias("first_week"),
        F.max("reporting_date").alias("last_week"),
        F.sum("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("total_call_count").cast("bigint").alias("total_calls"),
        F.sum("total_sms_count").cast("bigint").alias("total_sms"),
    )
    dim = dimension.select("cell_phone_number", "first_name", "last_name", "region")
    joined = per_number.join(
        dim, per_number["cell_phone_number_fk"] == dim["cell_phone_number"], "inner"
    )
    return joined.select(
        "cell_phone_number",
        "first_name",
        "last_name",
        "region",
        "weeks_qualified",
        "first_week",
        "last_week",
        "total_revenue",
        "total_calls",
        "total_sms",
    )


def threshold_sweep(weekly_with_masters: DataFrame, thresholds: Sequence) -> DataFrame:
    """Per candidate threshold and week: qualifying subscriber-weeks and
    their rounded revenue.

    ``weekly_with_masters`` holds every subscriber-week of a number with a
    master, with its unrounded revenue. Thresholds are a short literal list,
    exploded per row, so the weekly totals are computed once for all of
    them."""
    ts = F.array(*[F.lit(Decimal(str(t))).cast("decimal(10,2)") for t in thresholds])
    lowest = F.lit(min(Decimal(str(t)) for t in thresholds)).cast("decimal(10,2)")
    exploded = weekly_with_masters.where(F.col("total_revenue") >= lowest).select(
        "reporting_date", "total_revenue", F.explode(ts).alias("threshold")
    )
    kept = exploded.where(F.col("total_revenue") >= F.col("threshold"))
    return kept.groupBy("threshold", "reporting_date").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.sum(round_revenue(F.col("total_revenue"))).cast("decimal(20,2)").alias("total_revenue"),
    )


def weekly_qualification_flow(fact: DataFrame) -> DataFrame:
    """Week-over-week movement of qualifying subscribers: per reporting
    week, how many qualified, how many of those also qualified the week
    before (returning) or not (new), and how many who qualified the week
    before did not qualify this week (lapsed).

    The fact is joined with itself shifted by one week on (number, week),
    a key unique on both sides, so no group concentrates in one task.
    Only weeks that occur in the fact are reported."""
    current = fact.select(
        F.col("cell_phone_number_fk").alias("number"), F.col("reporting_date").alias("week"), F.lit(True).alias("now")
    )
    previous = fact.select(
        F.col("cell_phone_number_fk").alias("number"),
        F.date_add("reporting_date", 7).alias("week"),
        F.lit(True).alias("before"),
    )
    weeks = current.select("week").distinct()
    moves = current.join(previous, ["number", "week"], "full_outer").join(weeks, "week", "left_semi")
    now, before = F.coalesce(F.col("now"), F.lit(False)), F.coalesce(F.col("before"), F.lit(False))
    return moves.groupBy(F.col("week").alias("reporting_date")).agg(
        F.count_if(now).alias("qualified"),
        F.count_if(now & ~before).alias("new_qualifiers"),
        F.count_if(now & before).alias("returning"),
        F.count_if(~now & before).alias("lapsed"),
    )


def weekly_campaign_cohorts(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per SIM-activation month (the cohort, null when unknown) and
    reporting week: the cohort's masters, how many qualified that week and
    their share.

    Both inputs have at most one row per number (per week for the fact), so
    the join and the groupings carry no hot key; cohort sizes are a grouped
    count of the dimension joined on the (short) list of months."""
    cohort = F.date_trunc("month", F.col("sim_activation_date")).cast("date")
    masters = dimension.select("cell_phone_number", cohort.alias("cohort_month"))
    sizes = masters.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_masters"))
    qualified = (
        fact.select(F.col("cell_phone_number_fk").alias("cell_phone_number"), "reporting_date")
        .join(masters, "cell_phone_number")
        .groupBy("cohort_month", "reporting_date")
        .agg(F.count(F.lit(1)).alias("qualified"))
    )
    # One row per cohort and week of the fact, also where nobody qualified.
    weeks = [F.lit(r[0]) for r in fact.select("reporting_date").distinct().collect()]
    cells = sizes.select("*", F.explode(F.array(*weeks).cast("array<date>")).alias("week"))
    same = cells["cohort_month"].eqNullSafe(qualified["cohort_month"]) & (cells["week"] == qualified["reporting_date"])
    found = F.coalesce(qualified["qualified"], F.lit(0))
    return cells.join(qualified, same, "left").select(
        cells["cohort_month"],
        cells["week"].alias("reporting_date"),
        "cohort_masters",
        found.alias("qualified"),
        (found / F.col("cohort_masters")).cast("double").alias("share"),
    )
