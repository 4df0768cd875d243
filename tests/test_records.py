"""Text files cut into many blocks: the same records as a parser that reads
the file from its beginning."""

import csv
import random

import pytest

from telcomart.sources import delimited, records

SPLIT = "spark.sql.files.maxPartitionBytes"


@pytest.fixture()
def small_blocks(spark):
    before = spark.conf.get(SPLIT)
    yield lambda size: spark.conf.set(SPLIT, str(size))
    spark.conf.set(SPLIT, before)


def made_up_rows(rng, n):
    """Fields with every character that matters to a delimited file."""
    parts = ["a", "é", ";", ",", '"', "\n", "\r\n", " ", "\n\n", "'", "word" * 9]
    return [[str(i), "".join(rng.choices(parts, k=rng.randint(0, 9))), rng.choice(["", "x"])] for i in range(n)]


@pytest.mark.parametrize("size", [300, 1 << 20])
def test_rows_and_numbers_do_not_depend_on_blocks(spark, scratch_dir, small_blocks, size):
    rng = random.Random(size)
    expected = []
    for k, end in enumerate(["\n", "\r\n"]):
        rows = made_up_rows(rng, 100)
        expected += rows
        with open(f"{scratch_dir}/{k}.csv", "w", newline="", encoding="utf-8") as f:
            f.write(f"id;text;more{end}{end}")
            csv.writer(f, delimiter=";", lineterminator=end).writerows(rows)
    small_blocks(size)
    found = delimited.read_feed_files(spark, scratch_dir)
    assert found.columns == ["line_no", "id", "text", "more"]
    assert [list(r) for r in found.orderBy("line_no").collect()] == [[i, *r] for i, r in enumerate(expected, 1)]
    blocks = records.read_records(spark, [f"{scratch_dir}/0.csv"]).rdd.getNumPartitions()
    assert blocks > 5 or size > 1000


def test_quote_without_end_stays_in_its_file(spark, scratch_dir, small_blocks):
    for name, text in {"a": 'h\n1\n"2\n3\n', "b": "h\n4", "c": "", "d": "h\n"}.items():
        with open(f"{scratch_dir}/{name}.csv", "w") as f:
            f.write(text)
    small_blocks(3)
    files = [f"{scratch_dir}/{name}.csv" for name in "abcd"]
    found = records.read_records(spark, files).orderBy("file", "number").collect()
    assert [(r.number, r.record) for r in found] == [(1, "h"), (2, "1"), (3, '"2\n3'), (1, "h"), (2, "4"), (1, "h")]
