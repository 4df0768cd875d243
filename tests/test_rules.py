"""Survivorship and qualification rules on small made-up inputs, checked
against brute-force Python versions of the rules."""

import datetime as dt
import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from telcomart.config import FeedSpec
from telcomart.operators import subscribers as subs, usage
from telcomart.operators.sequence import number_rows, rank_within_groups

FEEDS = (
    FeedSpec("a", "a", 1, {"cell_phone_number": "phone", "first_name": "name", "last_name": "name",
                           "date_of_birth": "born", "sim_activation_date": "active", "region": "area"}),
    FeedSpec("b", "b", 0, {"cell_phone_number": "phone", "first_name": "name", "last_name": "name",
                           "date_of_birth": "born", "sim_activation_date": "active", "region": "area"}),
    FeedSpec("c", "c", 0, {"cell_phone_number": "phone", "first_name": "name", "last_name": "name",
                           "date_of_birth": None, "sim_activation_date": "active", "region": "area"}),
)
SCHEMA = "line_no bigint, phone string, name string, born string, active string, area string"


def _frames(spark, rows_by_feed):
    return [(spec, spark.createDataFrame(rows_by_feed.get(spec.name, []), SCHEMA)) for spec in FEEDS]


def _masters(spark, rows_by_feed):
    std = subs.standardize_subscribers(_frames(spark, rows_by_feed))
    return {r.cell_phone_number: (r.source_system_name, r.first_name) for r in subs.subscriber_dimension(std).collect()}


def test_master_selection_cases(spark):
    # Made-up subscribers for the test.
    cases = [
        ({"a": [(1, "0701", "A", "", "01 01 2020", "x")], "b": [(1, "701", "B", "", "01 01 2025", "y")]}, ("a", "A")),
        ({"a": [(1, "0701", "A", "", "", "x")], "b": [(1, "701", "B", "", "01 01 2025", "y")]}, ("a", "A")),
        ({"b": [(1, "0701", "B", "", "01 01 2023", "y")], "c": [(1, "0701", "C", "", "01 01 2024", "z")]}, ("c", "C")),
        ({"b": [(1, "0701", "B", "", "01 01 2023", "y")], "c": [(1, "0701", "C", "", "01 01 2023", "z")]}, ("b", "B")),
        ({"b": [(7, "0701", "late", "", "5 5 2023", "y"), (3, "0701", "early", "", "05 05 2023", "y")]}, ("b", "early")),
        ({"b": [(1, "0701", "B", "", "", "y")], "c": [(1, "0701", "C", "", "01 01 2020", "z")]}, ("c", "C")),
    ]
    for rows, expected in cases:
        assert _masters(spark, rows)["0701"] == expected, rows


def _brute_force_rank(rows):
    """rank_in_number by sorting each number's rows in Python."""
    def key(r):
        src, line, phone, prio, act = r
        return (-prio, act is None, -(act.toordinal() if act else 0), "abc".index(src), line)

    ranks = {}
    for phone, group in itertools.groupby(sorted(rows, key=lambda r: r[2]), key=lambda r: r[2]):
        group = sorted(group, key=key)
        for i, r in enumerate(group, start=1):
            ranks[(r[0], r[1])] = (i, len(group))
    return ranks


def test_ranks_match_brute_force_with_a_hot_number(spark):
    rnd = random.Random(7)
    rows_by_feed = {"a": [], "b": [], "c": []}
    for feed in rows_by_feed:
        for line in range(1, 301):
            # A third of the rows share the blank number: a hot group.
            phone = "" if rnd.random() < 0.33 else f"07{rnd.randint(0, 40):08d}"
            active = rnd.choice(["", "1 1 2020", "2 2 2021", "31 02 2021", f"{rnd.randint(1, 28)} 3 2022"])
            rows_by_feed[feed].append((line, phone, "n", "", active, "r"))
    std = subs.standardize_subscribers(_frames(spark, rows_by_feed))
    got = {(r.source_system_name, r.line_no): (r.rank_in_number, r.group_size) for r in subs.survivorship_rank(std).collect()}
    plain = [
        (r.source_system_name, r.line_no, r.cell_phone_number, r.source_priority, r.sim_activation_date)
        for r in std.collect()
    ]
    assert got == _brute_force_rank(plain)
    audit = subs.master_audit(std)
    flags = {(r.source_system_name, r.unique_id): r.is_master_record for r in audit.collect()}
    assert sum(flags.values()) == len({p[2] for p in plain})
    assert sorted(r.unique_id for r in audit.collect()) == list(range(1, 901))


def test_number_rows_is_dense_across_partitions(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5000).repartition(13)
    got = number_rows(df, ["k"], "n", num_partitions=7).select("k", "n").collect()
    assert sorted((r.k + 1) == r.n for r in got) == [True] * 5000
    ranked = rank_within_groups(df.withColumn("g", F.col("k") % 3), ["g"], ["k"], "r", "s").collect()
    for r in ranked:
        assert r.r == r.k // 3 + 1


def _events(spark, rows):
    schema = "export string, usage_event_id string, msisdn_raw string, type_id_raw string, revenue_raw string, date_time_raw string"
    lookup = spark.createDataFrame([(1, "On-net Call"), (3, "SMS"), (4, "Data")], "type_id bigint, type_description string")
    return usage.clean_usage_events(spark.createDataFrame(rows, schema), lookup)


def test_qualification_cases(spark):
    # Made-up usage for the test; one number per case.
    d = "10/03/2026 10:00"
    cases = {
        "0700000001": ([("1", "10.00", d), ("1", "20.00", "11/03/2026 12:00")], (Decimal("30.00"), 2, 0)),
        "0700000002": ([("1", "29.99", d)], None),
        "0700000003": ([("1", "29.996", d)], None),
        "0700000004": ([("1", "20.00", "15/03/2026 23:59"), ("1", "20.00", "16/03/2026 00:00")], None),
        "0700000005": ([("1", "40.00", d), ("1", "-15.00", d)], None),
        "0700000006": ([("9", "30.00", d)], (Decimal("30.00"), 0, 0)),
        "0700000007": ([("1", "30.00", d), ("1", "n/a", d)], (Decimal("30.00"), 2, 0)),
        "0700000008": ([("3", "15.00", d), ("3", "15.00", d)], (Decimal("30.00"), 0, 2)),
        "0700000009": ([("1", "99.00", "bad")], None),
    }
    rows = []
    for number, (events, _) in cases.items():
        for i, (t, rev, when) in enumerate(events):
            raw = "27" + number[1:] if i % 2 else number
            rows.append(("main", f"E{number}{i}", raw, t, rev, when))
    weekly = usage.weekly_usage_totals(_events(spark, rows))
    qualifying = {r.cell_phone_number: r for r in usage.qualifying_weeks(weekly).collect()}
    for number, (_, expected) in cases.items():
        if expected is None:
            assert number not in qualifying, number
        else:
            r = qualifying[number]
            assert (r.total_revenue, r.call_count, r.sms_count) == expected, number
            assert r.week_end_date == dt.date(2026, 3, 15)


def test_number_by_unique_key_both_paths(spark):
    from telcomart.operators.sequence import number_by_unique_key

    for step in (1, 3):  # dense keys 1..n, then keys with gaps
        rows = [(g, k * step) for g in (2, 0, 1) for k in range(1, 41 + g)]
        df = spark.createDataFrame(rows, "g int, k bigint")
        got = {(r.g, r.k): r.n for r in number_by_unique_key(df, "k", "n", group="g", group_order=[0, 1, 2]).collect()}
        expected = {key: i for i, key in enumerate(sorted(got), start=1)}
        assert got == expected
        single = number_by_unique_key(df.where("g = 1"), "k", "n").collect()
        assert sorted(r.n for r in single) == list(range(1, 42))
