"""Properties of the rules over generated and real inputs."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telcomart import jobs
from telcomart.functions import normalize_msisdn
from tests.conftest import data_dir

digits = st.text(alphabet="0123456789", min_size=0, max_size=14)
noise = st.text(alphabet=" -()+", min_size=0, max_size=3)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(digits, noise, noise), min_size=50, max_size=50))
def test_normalisation_ignores_punctuation_and_is_idempotent(spark, cases):
    rows = []
    for d, a, b in cases:
        cut = len(d) // 2
        rows.append((d, a + d[:cut] + b + d[cut:]))
    df = spark.createDataFrame(rows, "plain string, decorated string")
    out = df.select(
        normalize_msisdn("plain").alias("p"),
        normalize_msisdn("decorated").alias("d"),
        normalize_msisdn(normalize_msisdn("plain")).alias("twice"),
    ).collect()
    for r in out:
        assert r.p == r.d == r.twice


def test_every_fact_row_qualifies_on_a_sunday(spark):
    for folder in ("sf0.01", "odd"):
        fact = jobs.qualifying_subscriber_fact_rows(spark, data_dir(folder))
        bad = fact.where((F.col("total_revenue") < Decimal("30.00")) | (F.dayofweek("reporting_date") != 1))
        assert bad.count() == 0
        assert fact.select("fact_id").distinct().count() == fact.count()


def test_audit_rows_equal_input_rows_with_one_master_each(spark):
    source = data_dir("odd")
    audit = jobs.master_audit_rows(spark, source)
    feeds = sum(spark.read.parquet(f"{source}/{t}.parquet").count() for t in (
        "network_a_subscribers", "network_b_subscribers", "network_c_subscribers"))
    assert audit.count() == feeds
    masters = audit.groupBy("cell_phone_number").agg(F.count_if("is_master_record").alias("m"))
    assert masters.where(F.col("m") != 1).count() == 0
    weeks = jobs.weekly_usage_totals(spark, source).select("week_start_date", "week_end_date").distinct().collect()
    for r in weeks:
        assert r.week_end_date - r.week_start_date == dt.timedelta(days=6)
        assert r.week_start_date.weekday() == 0


def _python_event_time(text):
    """The event-time rule in plain Python, for comparison."""
    import re

    if text is None:
        return None
    t = text.strip(" ")
    time_part = r"(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?"
    m = re.fullmatch(r"(\d{1,2})([/ -])(\d{1,2})\2(\d{4})" + time_part, t, flags=re.ASCII)
    if m:
        d, mo, y, hh, mi, ss = int(m[1]), int(m[3]), int(m[4]), m[5], m[6], m[7]
    else:
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})" + time_part, t, flags=re.ASCII)
        if not m:
            return None
        y, mo, d, hh, mi, ss = int(m[1]), int(m[2]), int(m[3]), m[4], m[5], m[6]
    try:
        return dt.datetime(y, mo, d, int(hh or 0), int(mi or 0), int(ss or 0))
    except ValueError:
        return None


def _python_day_month_year(text):
    import re

    if text is None:
        return None
    m = re.fullmatch(r"(\d{1,2}) (\d{1,2}) (\d{4})", text, flags=re.ASCII)
    if not m:
        return None
    try:
        return dt.date(int(m[3]), int(m[2]), int(m[1]))
    except ValueError:
        return None


num = st.integers(min_value=0, max_value=99).map(str)
pad = st.integers(min_value=0, max_value=99).map(lambda v: f"{v:02d}")
year = st.sampled_from(["0001", "1999", "2024", "2026", "2062", "9999"])
sep = st.sampled_from(["/", " ", "-", ".", "//"])
clock = st.one_of(st.just(""), st.builds(lambda h, m: f" {h}:{m}", num, pad), st.builds(lambda h, m, s: f" {h}:{m}:{s}", num, pad, pad))
day_first = st.builds(lambda d, s1, m, s2, y, c: f"{d}{s1}{m}{s2}{y}{c}", num, sep, num, sep, year, clock)
year_first = st.builds(lambda y, m, d, c: f"{y}-{m}-{d}{c}", year, st.one_of(pad, num), st.one_of(pad, num), clock)
texts = st.one_of(day_first, year_first, st.text(max_size=12), st.builds(lambda t: f"  {t} ", day_first))


@settings(max_examples=1, deadline=None)
@given(st.lists(texts, min_size=300, max_size=300))
def test_event_time_parse_matches_python_rule(spark, values):
    from telcomart.functions import parse_event_time

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_event_time("v")).collect()]
    assert got == [_python_event_time(v) for v in values]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(st.builds(lambda d, m, y: f"{d} {m} {y}", num, num, year), st.text(max_size=10)), min_size=300, max_size=300))
def test_day_month_year_matches_python_rule(spark, values):
    from telcomart.functions import parse_day_month_year

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_day_month_year("v")).collect()]
    assert got == [_python_day_month_year(v) for v in values]
