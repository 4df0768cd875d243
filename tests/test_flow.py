"""Week-over-week flow against a brute-force count over the fact."""

import datetime as dt

from telcomart import jobs
from tests.conftest import data_dir


def test_flow_matches_brute_force(spark):
    source = data_dir("sf0.01")
    fact = {(r.cell_phone_number_fk, r.reporting_date) for r in jobs.qualifying_subscriber_fact_rows(spark, source).collect()}
    weeks = sorted({w for _, w in fact})
    expected = {}
    for w in weeks:
        now = {n for n, x in fact if x == w}
        before = {n for n, x in fact if x == w - dt.timedelta(days=7)}
        expected[w] = (len(now), len(now - before), len(now & before), len(before - now))
    got = {r.reporting_date: (r.qualified, r.new_qualifiers, r.returning, r.lapsed)
           for r in jobs.weekly_qualification_flow(spark, source).collect()}
    assert got == expected
