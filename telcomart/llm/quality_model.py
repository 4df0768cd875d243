"""A learned quality score: gradient-boosted trees over text statistics.

Training uses histograms of a bounded sample of labelled documents. The
fitted trees are complete binary trees in flat arrays, so a batch of
documents walks all trees together with numpy indexing.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcomart.llm.text import byte_groups

#: Labelled documents used for fitting, taken in the order of a hash.
SAMPLE_ROWS = 20_000
TREES, DEPTH, BINS, RATE, MIN_WEIGHT, RIDGE = 60, 4, 32, 0.15, 2.0, 1.0

_CLASSES = [
    list(range(97, 123)),  # lower case
    list(range(65, 91)),  # upper case
    list(range(48, 58)),  # digits
    [32, 9, 10, 11, 12, 13],  # blanks
    [44, 46, 59, 58, 63, 45],  # sentence marks
    [33],  # exclamation marks
    [35, 42, 36, 37, 38, 124, 60, 62],  # symbols
    list(range(128, 256)),  # beyond ASCII
]
_CLASS_OF = np.zeros((256, len(_CLASSES)))
for _k, _members in enumerate(_CLASSES):
    _CLASS_OF[_members, _k] = 1


def text_statistics(text: bytes) -> list[float]:
    """Character shares, word lengths and repetition of one whole text."""
    size = max(1, len(text))
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF / size
    found = text.split()
    n = max(1, len(found))
    lines = text.split(b"\n")
    return [
        *shares.tolist(),
        float(np.log1p(len(found))),
        size / n,
        len(set(found)) / n,
        len(set(zip(found, found[1:]))) / n,
        sum(map(eq, found, found[1:])) / n,
        len(set(lines)) / len(lines),
        len(lines) / n,
        max(map(len, found), default=0) / size,
    ]


def statistics_matrix(texts: list[bytes]) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], np.float64).reshape(len(texts), -1)


@dataclass
class Trees:
    """``feature`` and ``limit`` by tree and inner node, ``leaf`` by tree and leaf."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.limit[trees, node])
        total = self.start + self.leaf[trees, node - (2**DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost logistic loss; without both labels the score is constant."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    feature, limit = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    leaf = np.zeros((TREES, leaves))
    if len(y) == 0 or y.min() == y.max():
        return Trees(start, feature, limit, leaf)
    n, width = x.shape
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f], "left") for f in range(width)], axis=1)
    total = np.full(n, start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for depth in range(DEPTH):
            base, level = 2**depth - 1, 2**depth
            # Histograms of slope and curvature by node, feature and bin.
            cell = ((node - base)[:, None] * width + np.arange(width)) * BINS + binned
            shape = (level, width, BINS)
            g, h = (
                np.bincount(cell.ravel(), np.repeat(v, width), level * width * BINS).reshape(shape)
                for v in (slope, curve)
            )
            left_g, left_h = g.cumsum(axis=2)[:, :, :-1], h.cumsum(axis=2)[:, :, :-1]
            all_g, all_h = g.sum(axis=2, keepdims=True), h.sum(axis=2, keepdims=True)
            right_g, right_h = all_g - left_g, all_h - left_h
            gain = left_g**2 / (left_h + RIDGE) + right_g**2 / (right_h + RIDGE) - all_g**2 / (all_h + RIDGE)
            gain[(left_h < MIN_WEIGHT) | (right_h < MIN_WEIGHT)] = 0
            best = gain.reshape(level, -1).argmax(axis=1)
            split = gain.reshape(level, -1)[np.arange(level), best] > 1e-9
            f, b = best // (BINS - 1), best % (BINS - 1)
            feature[t, base : base + level] = f
            limit[t, base : base + level] = np.where(split, cuts[b, f], np.inf)
            at = node - base
            node = 2 * node + 1 + (x[np.arange(n), f[at]] > limit[t, node])
        at = node - inner
        g, h = np.bincount(at, slope, leaves), np.bincount(at, curve, leaves)
        leaf[t] = RATE * g / (h + RIDGE)
        total += leaf[t][at]
    return Trees(start, feature, limit, leaf)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are never used for fitting."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit on at most ``sample_rows`` labelled documents that are not held out.

    The sample's ids are chosen first, so only its texts are read to the end.
    Null labels are left out; of repeated labels of a document, each counts.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample_rows)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("quality", statistics_column("text").alias("x"))
        .collect()
    )
    if not rows:
        return fit_trees(np.zeros((0, 1)), np.zeros(0))
    # In a fixed order, so that sums and with them the trees are repeatable.
    data = np.array(sorted([*r["x"], float(r["quality"])] for r in rows))
    return fit_trees(data[:, :-1], data[:, -1])


def statistics_column(text: str) -> Column:
    def statistics(column: pa.Array) -> pa.Array:
        rows = [r for group in byte_groups(column) for r in statistics_matrix(group).tolist()]
        return pa.array(rows, pa.list_(pa.float64()))

    return F.arrow_udf(statistics, "array<double>")(text)


def score_column(trees: Trees, text: str = "text") -> Column:
    """Score of each text; a null text scores as an empty one."""

    def score(column: pa.Array) -> pa.Array:
        parts = [trees.score(statistics_matrix(group)) for group in byte_groups(column)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return F.arrow_udf(score, "double")(text)
