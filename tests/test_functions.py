"""Scalar rules on hand-written values, including odd ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from telcomart.functions import (
    clean_header,
    coerce_revenue,
    is_call,
    is_sms,
    normalize_msisdn,
    parse_day_month_year,
    parse_event_time,
    parse_type_id,
    resolve_column,
    revenue_readable,
    week_end,
    week_start,
    yyyymmdd,
)
from telcomart.functions.headers import clean_header_names
from telcomart.sources.delimited import detect_delimiter


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_msisdn(spark):
    values = [
        "27701234567", "+27 70 123 4567", "701234567", "070-123-4567", "(070) 123 4567",
        "44701234567", "0027701234567", "12345", "", "n/a", None, "0701234567", "٠٧٠١٢٣٤٥٦٧",
    ]
    expected = [
        "0701234567", "0701234567", "0701234567", "0701234567", "0701234567",
        "0701234567", "0027701234567", "12345", "", "", "", "0701234567", "",
    ]
    assert _apply(spark, values, normalize_msisdn) == expected
    # Applying the rule twice changes nothing.
    assert _apply(spark, expected, normalize_msisdn) == expected


def test_clean_header():
    assert clean_header(" Cell Number ") == "Cell_Number"
    assert clean_header("Revenue (R)") == "Revenue_R"
    assert clean_header("a - b") == "a__b"
    assert clean_header("a____b") == "a__b"
    assert clean_header("Área_Código") == "Área_Código"
    with pytest.raises(ValueError):
        clean_header_names(["Cell No", "cell_no"], "t")


def test_resolve_column():
    assert resolve_column(["other_msisdn", "MSISDN"], "msisdn") == "other_msisdn"
    with pytest.raises(ValueError, match="USAGE_EVENT_REVENUE"):
        resolve_column(["a", "b"], "USAGE_EVENT_REVENUE", "usage_records")


def test_parse_day_month_year(spark):
    values = ["1 2 2024", "29 02 2004", "31 02 2024", "2024-02-01", "01/02/2024", "", None, " 1 2 2024", "1  2 2024"]
    expected = [dt.date(2024, 2, 1), dt.date(2004, 2, 29), None, None, None, None, None, None, None]
    assert _apply(spark, values, parse_day_month_year) == expected


def test_parse_event_time(spark):
    values = [
        "03/07/2025 9:05", "03/07/2025 09:05:07", "3/7/2025", "03 07 2025 10:00", "03-07-2025 23:59",
        "2025-07-03 10:11:12", " 2025-07-03 ", "31/02/2026 10:00", "03/07/2025 24:00", "03/07/2025 10:60",
        "03/07-2025", "2025-7-3", "bad", "", None, "03/07/2025 10:00:60",
    ]
    expected = [
        dt.datetime(2025, 7, 3, 9, 5), dt.datetime(2025, 7, 3, 9, 5, 7), dt.datetime(2025, 7, 3),
        dt.datetime(2025, 7, 3, 10, 0), dt.datetime(2025, 7, 3, 23, 59), dt.datetime(2025, 7, 3, 10, 11, 12),
        dt.datetime(2025, 7, 3), None, None, None, None, None, None, None, None, None,
    ]
    assert _apply(spark, values, parse_event_time) == expected


def test_revenue_and_type_id(spark):
    values = [" 12.5 ", "1e2", "-3", "12,50", "R5", "", None, "n/a", "inf", "nan", "0.1234565", ".5", "4."]
    revenue = _apply(spark, values, coerce_revenue)
    assert revenue == [
        Decimal("12.5"), Decimal("100"), Decimal("-3"), 0, 0, 0, 0, 0, 0, 0,
        Decimal("0.123457"), Decimal("0.5"), Decimal("4"),
    ]
    readable = _apply(spark, values, revenue_readable)
    assert readable == [True, True, True, False, False, False, False, False, False, False, True, True, True]
    assert _apply(spark, ["4.0", " 4", "", "x", "99", None], parse_type_id) == [
        Decimal("4"), Decimal("4"), None, None, Decimal("99"), None,
    ]


def test_call_and_sms_labels(spark):
    values = ["On-net CALL", "sms", "Missed Call Alert SMS", "Data", None]
    assert _apply(spark, values, is_call) == [True, False, True, False, False]
    assert _apply(spark, values, is_sms) == [False, True, True, False, False]


def test_week_bounds(spark):
    values = [dt.date(2025, 7, 20), dt.date(2025, 7, 21), dt.date(2024, 12, 31)]
    assert _apply(spark, values, week_end, "date") == [dt.date(2025, 7, 20), dt.date(2025, 7, 27), dt.date(2025, 1, 5)]
    assert _apply(spark, values, week_start, "date") == [dt.date(2025, 7, 14), dt.date(2025, 7, 21), dt.date(2024, 12, 30)]
    assert _apply(spark, [dt.date(2025, 7, 20)], yyyymmdd, "date") == ["20250720"]


def test_detect_delimiter():
    assert detect_delimiter("USAGE_EVENT_ID;MSISDN") == ";"
    assert detect_delimiter("usage_event_id,subscriber_msisdn") == ","
    assert detect_delimiter("single") == ","


def test_clean_headers_and_resolution_over_the_tables(spark):
    import pyarrow.parquet as pq

    from telcomart import jobs
    from tests.conftest import RAW_TABLES, data_dir

    source = data_dir("sf0.001")
    got = {(r.table_name, r.position): (r.raw_name, r.clean_name) for r in jobs.clean_headers(spark, source).collect()}
    expected = {}
    for t in RAW_TABLES:
        names = pq.read_schema(f"{source}/{t}.parquet").names
        for i, n in enumerate(names, start=1):
            expected[(t, i)] = (n, clean_header(n))
    assert got == expected
    resolved = {(r.table_name, r.canonical_name): r.source_column for r in jobs.resolve_usage_columns(spark, source).collect()}
    assert resolved == {
        ("usage_records", "cell_phone_number"): "MSISDN",
        ("usage_records", "usage_event_type_id"): "USAGE_EVENT_TYPE_ID",
        ("usage_records", "usage_event_revenue"): "USAGE_EVENT_REVENUE",
        ("usage_records", "usage_event_date_time"): "USAGE_EVENT_DATE_TIME",
        ("usage_records_late", "cell_phone_number"): "subscriber_msisdn",
        ("usage_records_late", "usage_event_type_id"): "usage_event_type_id",
        ("usage_records_late", "usage_event_revenue"): "usage_event_revenue",
        ("usage_records_late", "usage_event_date_time"): "usage_event_date_time",
    }


def test_missing_usage_column_fails(spark):
    from telcomart.operators.usage import export_rows

    # Made-up export lacking a revenue column.
    df = spark.createDataFrame([("E1", "0701", "1", "01/03/2026 10:00")], "USAGE_EVENT_ID string, MSISDN string, USAGE_EVENT_TYPE_ID string, USAGE_EVENT_DATE_TIME string")
    with pytest.raises(ValueError, match="USAGE_EVENT_REVENUE"):
        export_rows(df, "main", "usage_records")


def test_revenue_sign_and_exponent_forms(spark):
    values = ["+5", "5e-3", "-0.0000004", "1E2", "+.5", "- 5", "5-", "0x10", "１２"]
    assert _apply(spark, values, coerce_revenue) == [
        Decimal("5"), Decimal("0.005"), Decimal("0"), Decimal("100"), Decimal("0.5"), 0, 0, 0, 0,
    ]
    assert _apply(spark, values, revenue_readable) == [True, True, True, True, True, False, False, False, False]
