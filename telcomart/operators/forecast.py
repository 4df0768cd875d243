"""Chance of qualifying in a coming week, learned from earlier weeks."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcomart.config import DEFAULT_THRESHOLD
from telcomart.operators.usage import threshold_literal
from telcomart.session import checkpoint_dir

#: Weeks of usage that describe a subscriber before the week in question.
HISTORY_WEEKS = 4
#: Earlier weeks, each with its own history, that the model learns from.
TRAINING_WEEKS = 3


def subscriber_histories(numbers: DataFrame, weekly: DataFrame, target_week: date, threshold) -> DataFrame:
    """One row per number for the target week (``weeks_back`` 0) and for each
    training week before it: usage of the weeks before that week and, for
    training weeks, whether the number reached the threshold in it."""
    backs = F.explode(F.sequence(F.lit(0), F.lit(TRAINING_WEEKS)))
    age = (F.datediff(F.lit(target_week), F.col("week_end_date")) / 7).cast("int") - F.col("weeks_back")
    revenue = F.greatest(F.col("total_revenue").cast("double"), F.lit(0.0))
    reached = F.col("total_revenue") >= threshold_literal(threshold)
    features = []
    for week in range(1, HISTORY_WEEKS + 1):
        there = F.col("age") == week
        features += [
            F.max(F.when(there, F.log1p(revenue))).alias(f"revenue_{week}"),
            F.max(F.when(there, F.log1p("event_count"))).alias(f"events_{week}"),
            F.max(F.when(there, reached.cast("double"))).alias(f"reached_{week}"),
        ]
    known = (
        weekly.where(F.col("week_end_date") < F.lit(target_week))
        .where(F.col("week_end_date") >= F.lit(target_week - timedelta(weeks=HISTORY_WEEKS + TRAINING_WEEKS)))
        .select("*", backs.alias("weeks_back"))
        .withColumn("age", age)
        .where(F.col("age").between(0, HISTORY_WEEKS))
        .groupBy("cell_phone_number", "weeks_back")
        .agg(*features, F.max(F.when(F.col("age") == 0, reached.cast("double"))).alias("label"))
    )
    return (
        numbers.select("cell_phone_number", backs.alias("weeks_back"))
        .join(known, ["cell_phone_number", "weeks_back"], "left")
        .fillna(0.0)
    )


def next_week_scores(
    dimension: DataFrame, weekly: DataFrame, fact: DataFrame, target_week: date, threshold=DEFAULT_THRESHOLD
) -> DataFrame:
    """Every subscriber with a number: the estimated chance of qualifying in
    ``target_week``, from usage before it, and whether they did qualify.

    Subscribers without usage are scored too. Usage in or after the target week
    affects only ``qualified``."""
    checkpoint_dir(dimension.sparkSession)
    numbers = dimension.where(F.col("cell_phone_number") != "").select("cell_phone_number")
    histories = subscriber_histories(numbers, weekly, target_week, threshold)
    inputs = [c for c in histories.columns if c not in ("cell_phone_number", "weeks_back", "label")]
    # Fitting reads the rows once per iteration.
    rows = VectorAssembler(inputCols=inputs, outputCol="features").transform(histories).checkpoint()
    qualified = fact.where(F.col("reporting_date") == F.lit(target_week)).select(
        F.col("cell_phone_number_fk").alias("cell_phone_number"), F.lit(True).alias("qualified")
    )
    wanted = rows.where(F.col("weeks_back") == 0)
    if wanted.isEmpty():
        scored = wanted.withColumn("score", F.lit(0.0))
    else:
        model = LogisticRegression(regParam=0.001).fit(rows.where(F.col("weeks_back") > 0))
        # As an expression, so that tasks get the coefficients alone, not the model
        # with all that it keeps of its fitting.
        terms = [F.lit(float(c)) * F.col(name) for c, name in zip(model.coefficients, inputs)]
        scored = wanted.withColumn("score", 1 / (1 + F.exp(-reduce(add, terms, F.lit(model.intercept)))))
    return scored.join(qualified, "cell_phone_number", "left").select(
        "cell_phone_number", "score", F.coalesce("qualified", F.lit(False)).alias("qualified")
    )
