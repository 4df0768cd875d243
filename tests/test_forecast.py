"""Scores of the coming week: they rank subscribers well, match the share that
qualifies, and do not see the week they are about."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import functions as F

from telcomart.operators import forecast
from telcomart.workload import Workload
from tests.conftest import data_dir

WEEK = date(2026, 4, 26)


def test_scores_rank_and_match_the_share(spark):
    w = Workload(spark, data_dir("sf0.01"))
    rows = forecast.next_week_scores(w.dimension, w.weekly, w.fact_rows(), WEEK).collect()
    assert len(rows) == w.dimension.where("cell_phone_number != ''").count()
    yes = [r.score for r in rows if r.qualified]
    no = [r.score for r in rows if not r.qualified]
    assert len(yes) >= 100
    better = sum((a > b) + 0.5 * (a == b) for a in yes for b in no)
    assert better / (len(yes) * len(no)) >= 0.75
    mean, share = sum(r.score for r in rows) / len(rows), len(yes) / len(rows)
    assert share / 2 <= mean <= share * 2


def test_scores_ignore_the_target_week(spark):
    w = Workload(spark, data_dir("sf0.001"))
    earlier = w.weekly.where(F.col("week_end_date") < F.lit(WEEK))
    seen = forecast.next_week_scores(w.dimension, w.weekly, w.fact_rows(), WEEK)
    unseen = forecast.next_week_scores(w.dimension, earlier, w.fact_rows().limit(0), WEEK)
    scores = {r.cell_phone_number: round(r.score, 6) for r in seen.collect()}
    assert scores == {r.cell_phone_number: round(r.score, 6) for r in unseen.collect()}


def test_scores_while_other_jobs_run(spark):
    w = Workload(spark, data_dir("sf0.001"))

    def scored(_) -> int:
        return len(forecast.next_week_scores(w.dimension, w.weekly, w.fact_rows(), WEEK).collect())

    with ThreadPoolExecutor(3) as pool:
        assert len(set(pool.map(scored, range(3)))) == 1
