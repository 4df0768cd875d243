"""Approximate weekly queries stay within 5% of the exact values."""

import pytest

from telcomart import jobs
from telcomart.operators.usage_sql import CLEAN_USAGE_EVENTS_CTE
from tests.compare import duckdb_rows
from tests.conftest import data_dir

EXACT_ACTIVE = f"""
WITH {CLEAN_USAGE_EVENTS_CTE}
SELECT week_end_date, count(DISTINCT cell_phone_number), count(*) FROM events
WHERE event_time IS NOT NULL GROUP BY week_end_date
"""

# Exact quantile q: smallest value v with at least q of the week's values <= v.
EXACT_QUANTILES = f"""
WITH {CLEAN_USAGE_EVENTS_CTE},
ranked AS (
    SELECT week_end_date, total_revenue,
           row_number() OVER (PARTITION BY week_end_date ORDER BY total_revenue) AS r,
           count(*) OVER (PARTITION BY week_end_date) AS n
    FROM weekly
)
SELECT week_end_date, q, min(total_revenue), max(n)
FROM ranked, (VALUES (0.5), (0.9), (0.99)) v(q)
WHERE r >= ceil(q * n)
GROUP BY week_end_date, q
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_numbers_within_five_percent(spark, folder):
    source = data_dir(folder)
    _, exact = duckdb_rows(EXACT_ACTIVE, source)
    expected = {w: (d, n) for w, d, n in exact}
    got = {r.week_end_date: r for r in jobs.approx_weekly_active_subscribers(spark, source).collect()}
    assert set(got) == set(expected)
    for week, (distinct, events) in expected.items():
        assert got[week].events == events
        assert abs(got[week].active_numbers - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revenue_quantiles_within_five_percent(spark, folder):
    source = data_dir(folder)
    _, exact = duckdb_rows(EXACT_QUANTILES, source)
    got = {r.week_end_date: r for r in jobs.approx_weekly_revenue_quantiles(spark, source).collect()}
    assert len(got) == len({w for w, *_ in exact})
    for week, q, value, n in exact:
        row = got[week]
        estimate = {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}[float(q)]
        assert row.subscriber_weeks == n
        if value == 0:
            assert abs(estimate) <= 0.01
        else:
            assert abs(estimate - float(value)) <= 0.05 * abs(float(value)), (week, q, estimate, value)
