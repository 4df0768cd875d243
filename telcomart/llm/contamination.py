"""Passages of benchmark items inside training documents.

Each group of documents in a task becomes a suffix array over word hashes.
Every window of every benchmark item is binary-searched in it, which gives
all places where the window occurs word for word. Benchmarks travel to the
tasks in blocks of bounded size; documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcomart.llm.text import byte_groups, word_hashes, words

WINDOW = 13
#: Contaminated from one hit word in so many words on.
HIT_SHARE = 20
#: Benchmark text sent to the tasks at once.
BLOCK_BYTES = 32 << 20

_BITS = 21  # of each word in a sort key, three words to a key
_MASK = (1 << _BITS) - 1
_OVERLAPS = "struct<n_words: bigint, spans: array<struct<first: bigint, end: bigint>>, items: array<string>>"
_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


@dataclass
class Windows:
    """Distinct windows of a block of items, and the items holding each."""

    texts: list[tuple[bytes, ...]]
    items: list[list[str]]

    @classmethod
    def of(cls, rows: list[tuple], window: int) -> Windows:
        holders: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item_id, text in rows:
            found = words((text or "").encode())
            for i in range(max(1, len(found) - window + 1) if found else 0):
                holders[tuple(found[i : i + window])].add("" if item_id is None else str(item_id))
        return cls(list(holders), [sorted(v) for v in holders.values()])

    def hashed(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes by window, padded with zeros, and the windows' lengths."""
        lengths = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        out = np.zeros((len(self.texts), window), np.int64)
        for i, w in enumerate(self.texts):
            out[i, : len(w)] = [hash(x) for x in w]
        return out, lengths


class SuffixArray:
    """Positions of a row of word hashes in the order of what follows them.

    Words are ordered by the low bits of their hash; ``depth`` words decide
    the order, which is enough to search windows of that length.
    """

    def __init__(self, hashes: np.ndarray, depth: int):
        self.hashes, self.steps = hashes, math.ceil(depth / 3)
        n = len(hashes)
        short = np.zeros(n + 3 * self.steps, np.int64)
        short[:n] = hashes & _MASK
        self.keys = (short[:-2] << 2 * _BITS) | (short[1:-1] << _BITS) | short[2:]
        first = self.keys[:n]
        self.order = np.argsort(first)
        self.first = first[self.order]
        same = self.first[1:] == self.first[:-1]
        tied = np.flatnonzero(np.r_[same, False] | np.r_[False, same])
        if len(tied):
            at = self.order[tied]
            self.order[tied] = at[np.lexsort([self.keys[at + 3 * k] for k in reversed(range(self.steps))])]

    def _insertion(self, wanted: np.ndarray, right: bool) -> np.ndarray:
        """For each row of keys, how many suffixes sort before it (or are equal)."""
        low = np.searchsorted(self.first, wanted[:, 0], "left")
        high = np.searchsorted(self.first, wanted[:, 0], "right")
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            at, before = self.order[middle], np.zeros(len(open_), bool)
            equal = np.ones(len(open_), bool)
            for k in range(1, self.steps):
                key = self.keys[at + 3 * k]
                before |= equal & (key < wanted[open_, k])
                equal &= key == wanted[open_, k]
            if right:
                before |= equal
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        return low

    def find(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of all windows: (index of the window, position)."""
        width = 3 * self.steps
        inside = np.arange(width) < lengths[:, None]
        short = np.zeros((len(windows), width), np.int64)
        short[:, : windows.shape[1]] = windows & _MASK

        def packed(filler: int) -> np.ndarray:
            w = np.where(inside, short, filler).reshape(len(windows), self.steps, 3)
            return (w[:, :, 0] << 2 * _BITS) | (w[:, :, 1] << _BITS) | w[:, :, 2]

        # A window is a prefix: it spans from its words followed by the least
        # to its words followed by the greatest of keys.
        least, greatest = packed(0), packed(_MASK)
        low = self._insertion(least, False)
        one_key = lengths < 3
        low[one_key] = np.searchsorted(self.first, least[one_key, 0], "left")
        high = self._insertion(greatest, True)
        high[one_key] = np.searchsorted(self.first, greatest[one_key, 0], "right")
        counts = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(windows)), counts)
        at = self.order[np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts - low, counts)]
        # The keys hold parts of the hashes; whole hashes decide.
        right = at + lengths[which] <= len(self.hashes)
        for k in range(windows.shape[1]):
            more = right & (lengths[which] > k)
            right[more] = self.hashes[at[more] + k] == windows[which[more], k]
        return which[right], at[right]


def _overlaps_of(texts: list[bytes], windows: Windows, hashed: np.ndarray, lengths: np.ndarray) -> list[dict]:
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    out = [{"n_words": int(n), "spans": [], "items": []} for n in counts]
    if not len(hashes) or not len(lengths):
        return out
    which, at = SuffixArray(hashes, hashed.shape[1]).find(hashed, lengths)
    doc = np.searchsorted(ends, at, "right")
    inside = at + lengths[which] <= ends[doc]
    order = np.flatnonzero(inside)[np.argsort(at[inside], kind="stable")]
    items: dict[int, set[int]] = defaultdict(set)
    for d, w, p in zip(doc[order].tolist(), which[order].tolist(), at[order].tolist()):
        first = p - int(ends[d] - counts[d])
        end, spans = first + int(lengths[w]), out[d]["spans"]
        if spans and first <= spans[-1]["end"]:
            spans[-1]["end"] = max(end, spans[-1]["end"])
        else:
            spans.append({"first": first, "end": end})
        items[d].add(w)
    for d, found in items.items():
        out[d]["items"] = sorted({i for w in found for i in windows.items[w]})
    return out


def _overlap_function(block, window: int):
    """Arrow function from texts to their overlaps with one broadcast block."""
    hashed: list = []

    def overlaps(text: pa.Array) -> pa.Array:
        if not hashed:
            hashed.extend(block.value.hashed(window))
        rows = [r for group in byte_groups(text) for r in _overlaps_of(group, block.value, *hashed)]
        return pa.array(rows, _ARROW)

    return F.arrow_udf(overlaps, _OVERLAPS)


def _window_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> list:
    """The benchmark's windows as broadcasts of about ``block_bytes`` of text."""
    spark = benchmark.sparkSession
    items = benchmark.select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    rows = lambda b: [tuple(r) for r in items.where(block == b).collect()]
    return [spark.sparkContext.broadcast(Windows.of(rows(b), window)) for b in range(blocks)]


def _hit_words(spans: Column) -> Column:
    """Words in the union of the spans."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    step = lambda acc, s: F.struct(
        (acc["n"] + F.greatest(s["end"] - F.greatest(s["first"], acc["end"]), F.lit(0))).alias("n"),
        F.greatest(acc["end"], s["end"]).alias("end"),
    )
    return F.aggregate(F.sort_array(spans), zero, step, lambda acc: acc["n"])


def overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` with ``overlap``: n_words, spans of hit words, and item ids.

    A window is ``window`` consecutive words of an item; an item of fewer
    words is one window. Null texts have no words; a null item_id counts as
    ''. A benchmark above ``block_bytes`` is searched block by block, and the
    blocks' spans are brought together in each row.
    """
    found = docs.drop("overlap")
    blocks = _window_blocks(benchmark, window, block_bytes)
    names = [f"overlap_{b}" for b in range(len(blocks))]
    found = found.select("*", *(_overlap_function(b, window)("text").alias(n) for b, n in zip(blocks, names)))
    merged = F.struct(
        F.col(names[0])["n_words"].alias("n_words"),
        F.flatten(F.array(*(F.col(n)["spans"] for n in names))).alias("spans"),
        F.array_distinct(F.flatten(F.array(*(F.col(n)["items"] for n in names)))).alias("items"),
    )
    return found.withColumn("overlap", merged).drop(*names)


def contamination_columns() -> dict[str, Column]:
    """Counts and verdict from ``overlap``."""
    n_words, n_hit = F.col("overlap")["n_words"], _hit_words(F.col("overlap")["spans"])
    items = F.col("overlap")["items"]
    return {
        "n_words": n_words,
        "n_hit": n_hit,
        "n_items": F.size(items).cast("long"),
        "items_sha256": F.sha2(F.array_join(F.sort_array(items), ",").cast("binary"), 256),
        "contaminated": (n_hit > 0) & (HIT_SHARE * n_hit >= n_words),
    }


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those whose hit words reach one in ``HIT_SHARE``.

    All columns stay as they are, whatever their names."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return overlaps(rows, benchmark).where(~contamination_columns()["contaminated"]).select("row.*")
