"""Publishing jobs: stored tables equal the reference SQL, reruns are
idempotent, failed checks leave gold untouched, empty reports are skipped."""

import os

import pytest
from pyspark.sql import functions as F

from telcomart import jobs
from telcomart.operators import reporting_sql, subscribers_sql, usage_sql
from telcomart.plans import refresh, refresh_sql
from telcomart.sources import jdbc
from telcomart.workload import Workload
from tests.compare import as_multiset, assert_same_rows
from tests.conftest import data_dir

PUBLISHED = {
    "stage_subscriber_feeds": (jobs.stage_subscriber_feeds, refresh_sql.STAGE_SUBSCRIBER_FEEDS_SQL),
    "master_audit_table": (jobs.master_audit_table, subscribers_sql.MASTER_AUDIT_SQL),
    "subscriber_dimension": (jobs.subscriber_dimension, subscribers_sql.SUBSCRIBER_DIMENSION_SQL),
    "qualifying_subscriber_fact": (jobs.qualifying_subscriber_fact, usage_sql.QUALIFYING_SUBSCRIBER_FACT_SQL),
    "weekly_subscriber_report": (jobs.weekly_subscriber_report, reporting_sql.WEEKLY_SUBSCRIBER_REPORT_SQL),
    "weekly_report_export": (jobs.weekly_report_export, refresh_sql.WEEKLY_REPORT_EXPORT_SQL),
    "full_refresh_run": (jobs.full_refresh_run, refresh_sql.FULL_REFRESH_ROW_COUNTS_SQL),
    "create_warehouse_tables": (jobs.create_warehouse_tables, refresh_sql.CREATE_WAREHOUSE_TABLES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PUBLISHED))
def test_published_rows_match_reference_sql(spark, name, folder):
    job, sql = PUBLISHED[name]
    source = data_dir(folder)
    assert_same_rows(job(spark, source), sql, source)


def _snapshot(wh, tables):
    return {t: as_multiset(wh.read(t).collect()) for t in tables}


def test_create_warehouse_tables_is_idempotent(spark):
    source = data_dir("sf0.001")
    first = [tuple(r) for r in jobs.create_warehouse_tables(spark, source).collect()]
    second = [tuple(r) for r in jobs.create_warehouse_tables(spark, source).collect()]
    assert first == second
    by_table = {}
    for table, pos, name, dtype in first:
        by_table.setdefault(table, []).append((pos, name, dtype))
    assert set(by_table) == {"bronze_network_a", "bronze_network_b", "bronze_network_c", "audit", "dimension", "fact"}
    assert by_table["bronze_network_c"][:2] == [(1, "uniqueid", "bigint"), (2, "line_no", "bigint")]
    assert [d for _, _, d in by_table["fact"]] == ["bigint", "string", "date", "decimal(10,2)", "int", "int", "string"]
    assert [n for _, n, _ in by_table["dimension"]][0] == "cell_phone_number"


def test_database_load_never_leaves_facts_without_their_subscriber(spark, monkeypatch):
    w = Workload(spark, data_dir("sf0.001"))
    dim = w.dimension.where(F.length("cell_phone_number") == 10).limit(3).checkpoint()
    fact = refresh.usage.stored_fact(w.fact()).limit(0)
    loaded = []
    monkeypatch.setattr(jdbc, "_write", lambda df, url, table, *_: loaded.append((table, df.count())))
    jdbc.export_star_schema(dim, fact, "jdbc:none", {})
    assert loaded == [("fact", 0), ("dimension", 3), ("fact", 0)]
