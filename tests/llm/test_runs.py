"""Runs of repeated words against a search over all periods."""

import random

import numpy as np
from pyspark.sql import functions as F

from telcomart.llm import periodic_runs, queries
from tests.llm.texts import documents, prose


def every_run(words, min_length=12):
    """(start, length, period) of all runs, from comparing at every lag."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(min_length, 2 * q):
                found.setdefault((start, i + q - start), q)
            i += i == start
    return sorted((s, length, q) for (s, length), q in found.items())


def loops(rng):
    """Words of a made-up text that repeats itself in several ways."""
    letters, out = "abcdefghijklmnop"[: rng.choice([1, 2, 3, 5, 16])], []
    while len(out) < rng.randint(0, 150):
        out += (rng.choices(letters, k=rng.randint(1, 30)) * rng.randint(1, 6))[: rng.randint(1, 120)]
        out += out[-rng.randint(1, 60) :] if rng.random() < 0.3 else []
    return out


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(5)
    for _ in range(400):
        texts, least = [loops(rng) for _ in range(rng.randint(1, 5))], rng.choice([2, 7, 12, 20])
        flat = np.array([ord(w) for t in texts for w in t], np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        before = np.cumsum([0] + [len(t) for t in texts])
        expected = [(s + b, s + b + n, q) for t, b in zip(texts, before) for s, n, q in every_run(t, least)]
        found = [tuple(r) for r in periodic_runs.find_runs(flat, owner, least).tolist()]
        assert found == sorted(expected, key=lambda r: (r[0], r[2]))


def test_one_word_repeated_very_often():
    words = np.zeros(300_000, np.int64)
    assert periodic_runs.find_runs(words, words).tolist() == [[0, 300_000, 1]]


def test_documents_with_odd_texts(spark):
    rng = random.Random(6)
    texts = [None, "", " \t\n", "word", "a b " * 6, "é ß\n" * 12, prose(1, 3000)]
    texts += [" ".join(loops(rng)) for _ in range(20)]
    docs = documents(spark, texts, columns=[F.lit(1).alias("runs"), F.lit(2).alias("found")])
    rows = docs.union(docs.limit(3)).select("doc_id", periodic_runs.runs_column().alias("r")).select("doc_id", "r.*").collect()
    assert len(rows) == len(texts) + 3
    for doc, n, runs, collapsed in rows:
        words = (texts[doc] or "").encode().split()
        expected = every_run(words)
        gone = {i for s, length, q in expected for i in range(s + q, s + length)}
        assert (n, [tuple(r) for r in runs]) == (len(words), expected)
        assert collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    assert queries.repeated_run_digests(docs.limit(0)).collect() == []
