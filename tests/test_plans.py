"""Plan properties: no Python UDFs, pruned scans, results independent of the
number of shuffle partitions."""

import pytest

from telcomart import jobs
from tests.compare import as_multiset
from tests.conftest import data_dir

ANALYSES = [
    jobs.standardize_subscribers,
    jobs.survivorship_rank,
    jobs.duplicate_number_conflicts,
    jobs.clean_usage_events,
    jobs.weekly_usage_totals,
    jobs.qualifying_subscriber_fact_rows,
    jobs.weekly_subscriber_report_rows,
    jobs.usage_quality_counts,
    jobs.usage_key_skew,
    jobs.repeated_usage_events,
    jobs.threshold_sweep,
    jobs.approx_weekly_revenue_quantiles,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ANALYSES, ids=lambda j: j.__name__)
def test_no_python_udfs(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_usage_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.weekly_usage_totals(spark, data_dir("sf0.001")))
    assert "USAGE_EVENT_DURATION" not in plan
    assert "CELL_SITE" not in plan
    assert "USAGE_EVENT_REVENUE" in plan


@pytest.mark.parametrize("job", [jobs.qualifying_subscriber_fact_rows, jobs.survivorship_rank, jobs.master_audit_rows])
def test_results_do_not_depend_on_partitioning(spark, job):
    source = data_dir("odd")
    results = []
    for n in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(as_multiset(job(spark, source).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
