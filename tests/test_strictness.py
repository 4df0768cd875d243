"""Values and keys that must be refused instead of changing totals unseen."""

import shutil
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from telcomart.functions.dates import parse_day_month_year, parse_event_time
from telcomart.functions.headers import clean_header
from telcomart.functions.numbers import coerce_revenue, revenue_readable
from telcomart.operators import reporting
from telcomart.plans import refresh


def test_trailing_line_breaks_are_not_read(spark):
    # Text with a line break after it, made up for this test.
    df = spark.createDataFrame([("1 2 2024\n", "03/07/2025 9:05\n", "12.5\n")], "d string, t string, r string")
    row = df.select(parse_day_month_year("d"), parse_event_time("t"), coerce_revenue("r"), revenue_readable("r")).first()
    assert tuple(row) == (None, None, Decimal(0), False)


def test_large_amounts_are_never_zero(spark):
    df = spark.createDataFrame([("1e20",)], "r string")
    assert df.select(revenue_readable("r")).first()[0]
    with pytest.raises(Exception, match="does not fit"):
        df.select(coerce_revenue("r")).collect()


def test_headers():
    names = {" Cell Number ": "Cell_Number", "Revenue (R)": "Revenue_R", "a - b": "a__b", "____x_": "x", "É-1": "É_1"}
    assert {n: clean_header(n) for n in names} == names


def test_report_keeps_text_that_looks_like_null(spark, scratch_dir):
    headers = refresh.empty_report(spark).schema
    row = lambda name, region: ("20260405", "0821234567", name, None, region, "", "x", Decimal("40.00"), 1, 2)
    rows = spark.createDataFrame([row("NULL", ""), row(None, " b ")], headers)
    refresh.export_report(rows, f"{scratch_dir}/report")
    back = refresh.read_report_export(spark, f"{scratch_dir}/report")
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))


def test_cohorts_include_weeks_without_qualifiers(spark):
    masters = spark.createDataFrame(
        [("1", date(2024, 1, 5)), ("2", date(2024, 2, 5)), ("3", None)], "cell_phone_number string, sim_activation_date date"
    )
    fact = spark.createDataFrame(
        [("1", date(2026, 3, 8)), ("1", date(2062, 3, 5))], "cell_phone_number_fk string, reporting_date date"
    )
    cohorts = reporting.weekly_campaign_cohorts(fact, masters)
    assert cohorts.count() == 6 and cohorts.where(F.col("qualified") == 0).count() == 4
    # A mistyped year does not report the weeks after the last real one.
    assert {r.reporting_date for r in reporting.weekly_qualification_flow(fact).collect()} == {
        date(2026, 3, 8),
        date(2062, 3, 5),
    }
