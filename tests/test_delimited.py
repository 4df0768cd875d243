"""Delimited readers on hand-built files: quoting, line breaks, blanks,
file order, per-file delimiters and reordered headers."""

import os

import pytest

from telcomart.sources import delimited


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_feed_files_keep_values_and_file_order(spark, scratch_dir):
    # Made-up subscriber rows for the test, split over two files.
    folder = os.path.join(scratch_dir, "feed")
    _write(
        os.path.join(folder, "part-0.csv"),
        'Cell;Name;City\n'
        '0701;"Smith; Jr";Riverside\n'
        '0702;"The ""Boss""";\n',
    )
    _write(
        os.path.join(folder, "part-1.csv"),
        'Name;Cell;City\n'
        '"two\nlines";0703;  Pt Elara \n'
        ';;\n',
    )
    rows = delimited.read_feed_files(spark, folder).orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [
        (1, "0701", "Smith; Jr", "Riverside"),
        (2, "0702", 'The "Boss"', ""),
        (3, "0703", "two\nlines", "  Pt Elara "),
        (4, "", "", ""),
    ]


def test_usage_files_group_by_delimiter_and_header(spark, scratch_dir):
    # Made-up usage rows for the test: three files, two layouts.
    main = os.path.join(scratch_dir, "main")
    _write(os.path.join(main, "a.csv"), "USAGE_EVENT_ID;MSISDN;USAGE_EVENT_TYPE_ID;USAGE_EVENT_DATE_TIME;USAGE_EVENT_REVENUE\nE1;0701;1;01/03/2026 10:00;1,50\n")
    _write(os.path.join(main, "b.csv"), "usage_event_revenue,usage_event_id,usage_event_date_time,subscriber_msisdn,usage_event_type_id\n2.00,E2,2026-03-02 11:00:00,0702,4\n")
    _write(os.path.join(main, "c.csv"), "USAGE_EVENT_ID;MSISDN;USAGE_EVENT_TYPE_ID;USAGE_EVENT_DATE_TIME;USAGE_EVENT_REVENUE\nE3;;;bad;\n")
    rows = sorted(tuple(r) for r in delimited.read_usage_files(spark, {"main": main}).collect())
    assert rows == [
        ("main", "E1", "0701", "1", "1,50", "01/03/2026 10:00"),
        ("main", "E2", "0702", "4", "2.00", "2026-03-02 11:00:00"),
        ("main", "E3", "", "", "", "bad"),
    ]


def test_missing_files_and_bad_lookup_fail(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        delimited.read_usage_files(spark, {"main": os.path.join(scratch_dir, "nothing-here")})
    path = os.path.join(scratch_dir, "lookup.csv")
    _write(path, "id;label;extra\n1;Call;x\n")
    with pytest.raises(ValueError):
        delimited.read_lookup_file(spark, path)
    _write(path, "id;label\n1;On-net CALL\n 4 ;SMS\n")
    assert sorted(tuple(r) for r in delimited.read_lookup_file(spark, path).collect()) == [(1, "On-net CALL"), (4, "SMS")]
