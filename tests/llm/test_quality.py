"""Rule counts against plain Python, host verdicts, and the learned score."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from telcomart.llm import quality_model, quality_rules
from telcomart.session import checkpoint_dir
from tests.llm.texts import documents, prose

TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "a b c d e a b c d e",
    "x y x y x y x y x y x y",
    "Same line here\nSame line here\n\n  \nother # $ <b>|",
    " leading and trailing blanks, nine words in all here ",
    prose(1, 300) + "\n" + prose(2, 40) + "\n" + prose(2, 40),
    "ß é 漢 " * 7,
]


def expected(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    counts = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if counts[w] > 1 for k in range(i, i + 5)}
    failed = len(found) < 10 or 100 * len(repeated) > 20 * len(found)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_counts_equal_plain_python(spark):
    checkpoint_dir(spark)
    # A column that clashes with a result's name is ignored.
    docs = documents(spark, TEXTS, columns=[F.lit(7).alias("n_words")])
    rows = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert {i: tuple(r[1:7]) for i, r in rows.items()} == {i: expected(t) for i, t in enumerate(TEXTS)}
    assert quality_rules.judge_documents(docs.limit(0)).collect() == []


def test_only_a_host_full_of_failures_is_condemned(spark):
    checkpoint_dir(spark)
    good, bad = prose(3, 30), "too short"
    hosts = [documents(spark, [good] * 40, f"good{k}") for k in range(4)]
    hosts += [documents(spark, [bad] * 38 + [good] * 2, "farm"), documents(spark, [bad, good], "small")]
    hosts += [documents(spark, [good], None)]
    every = hosts[0]
    for more in hosts[1:]:
        every = every.unionByName(more)
    kept = quality_rules.judge_documents(every).where("NOT base_failed").groupBy("source").agg(F.every("kept")).collect()
    assert {s: k for s, k in kept} == {**{f"good{k}": True for k in range(4)}, "farm": False, "small": True, None: True}


def test_score_on_held_out_documents(spark):
    good = [prose(k, 60) for k in range(150)]
    junk = [" ".join([w.upper() + "!!" for w in prose(k, 12).split()] * 5) for k in range(150)]
    docs = documents(spark, [*good, *junk, None, ""])
    labels = docs.where("doc_id < 300").select("doc_id", F.when(F.col("doc_id") < 150, 1).otherwise(0).alias("quality"))
    trees = quality_model.fit(docs, labels)
    rows = docs.select("doc_id", quality_model.held_out().alias("held"), quality_model.score_column(trees).alias("s"))
    right = [(r.s >= 0.5) == (r.doc_id < 150) for r in rows.collect() if r.held and r.doc_id < 300]
    assert len(right) > 50 and np.mean(right) > 0.95
    assert all(0 <= r.s <= 1 for r in rows.collect())
    empty = quality_model.fit(docs, labels.limit(0))
    assert docs.select(quality_model.score_column(empty)).distinct().count() == 1
