"""Line removal against plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from telcomart.llm import line_dedup
from telcomart.session import checkpoint_dir
from tests.llm.texts import LOWER, documents, prose

SHARED = "All of this is shared by many pages"
TEXTS = [
    None,
    "",
    "\n\n",
    f"{SHARED}\nfirst",
    f"a\n  {SHARED.upper()}\t\nb\n{SHARED}",
    f"{SHARED}",
    "short line\nshort line",
    "short line\nÉcole et Église de la ville",
    "short line\nécole et église de la ville",
    "École et Église de la ville\n" + "\n".join(prose(k, 5) for k in range(200)) + f"\n{SHARED}",
    f"{SHARED} ",
]


def expected(texts):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders = defaultdict(set)
    for d, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(d)
    gone = lambda d, k: len(k) >= 20 and len(holders[k]) >= 3 and d != max(holders[k])
    return {d: "\n".join(x for x in (t or "").split("\n") if not gone(d, key(x))) for d, t in enumerate(texts)}


def test_kept_lines_equal_plain_python(spark):
    checkpoint_dir(spark)
    docs = documents(spark, TEXTS, columns=[F.lit("x").alias("keeper")])
    found = line_dedup.deduplicate_lines(docs)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == expected(TEXTS)
    digests = line_dedup.mark_lines(docs).select("doc_id", F.sha2(line_dedup.kept_text().cast("binary"), 256), line_dedup.dropped_lines())
    for d, digest, dropped in digests.collect():
        assert digest == hashlib.sha256(expected(TEXTS)[d].encode()).hexdigest()
        assert dropped == (TEXTS[d] or "").count("\n") - expected(TEXTS)[d].count("\n") or not expected(TEXTS)[d]


def test_repeated_rows_are_one_document(spark):
    checkpoint_dir(spark)
    docs = documents(spark, [SHARED, SHARED])
    assert [r.text for r in line_dedup.deduplicate_lines(docs.union(docs)).collect()] == [SHARED] * 4
    assert line_dedup.deduplicate_lines(docs.limit(0)).collect() == []


@pytest.mark.parametrize("frequent", [0.001, 0.2, 0.9])
def test_frequent_lines_are_treated_like_others(spark, frequent):
    checkpoint_dir(spark)
    shared = [SHARED] * 30 + ["another line that a few share"] * 2 + ["yet another line that a few share"] * 4
    texts = [f"{line}\n{prose(k, 6)}\n{shared[-k]}\n{line}" for k, line in enumerate(shared)]
    marked = line_dedup.mark_lines(documents(spark, texts), frequent=frequent)
    assert {r[0]: r[1] for r in marked.select("doc_id", line_dedup.kept_text()).collect()} == expected(texts)


def test_lines_are_shuffled_once_by_range(spark):
    checkpoint_dir(spark)
    lines = line_dedup.long_lines(documents(spark, TEXTS))
    plan = line_dedup._later_occurrences(lines, 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "rangepartitioning(h1" in plan
