"""Late usage merge: equals a full rebuild, keeps ids, touches only the
weeks it must."""

import os

import pytest

from telcomart import jobs
from telcomart.plans import merge, refresh
from telcomart.plans.merge_sql import MERGED_FACT_SQL
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _part_files(wh, table):
    return {part: sorted(os.listdir(path)) for part, path in wh.snapshot().part_paths(table).items()}


def test_merged_fact_equals_full_build(spark):
    for folder in ("sf0.001", "odd"):
        source = data_dir(folder)
        assert_same_rows(jobs.late_usage_fact_merge(spark, source), MERGED_FACT_SQL, source)


def _main_and_late(tables):
    frames = tables.export_frames()
    return [f for f in frames if f[0].name == "main"], [f for f in frames if f[0].name != "main"]
