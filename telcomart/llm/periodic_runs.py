"""Stretches of a text that repeat themselves, such as looping model output.

A run is a stretch of consecutive words with smallest period q (words q apart
are equal) that spans at least two periods and that no neighbouring word
extends. Two copies of the stretch, q words apart, then overlap word for word
in at least max(q, length - q) places. So for the periods from k up to 2k it is
enough to index k-grams and to extend pairs of equal ones within a document:

* k doubles from level to level. Grams that occur once are dropped, which in
  ordinary prose leaves almost nothing after the first levels.
* A gram with a period of at most k/2 lies inside a run that an earlier level
  found. It is paired only with its first occurrence beyond that run, so a
  text of one word repeated forever costs no more than any other.
* Seeds are sorted by lag and place; those that continue the seed before them
  are covered by its extension and are not extended again.

The work grows with n log n for n words, whatever the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from telcomart.llm.text import byte_groups

#: Words that a run has at least.
MIN_LENGTH = 12

RESULT = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _pair_ids(ids: np.ndarray, shift: int) -> np.ndarray:
    """Ids of the grams made of the gram at each place and the one ``shift``
    further on; -1 where a part, or the whole, occurs only once."""
    out = np.full(len(ids), -1, np.int64)
    at = np.flatnonzero((ids[:-shift] >= 0) & (ids[shift:] >= 0)) if shift < len(ids) else np.zeros(0, np.int64)
    if len(at):
        _, number, counts = np.unique(ids[at] * len(ids) + ids[at + shift], return_inverse=True, return_counts=True)
        renumbered = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)
        out[at] = renumbered[number]
    return out


def _common(levels: list[np.ndarray], i: np.ndarray, j: np.ndarray, step: int) -> np.ndarray:
    """How many words from i and j on (step 1), or before them (-1), are equal.

    No gram longer than the top level repeats, so each level is used once."""
    done = np.zeros(len(i), np.int64)
    n = len(levels[0])
    for level in range(len(levels) - 1, -1, -1):
        size, ids = 1 << level, levels[level]
        a, b = (i + done, j + done) if step > 0 else (i - done - size, j - done - size)
        inside = (a >= 0) & (b < n)
        a, b = np.where(inside, a, 0), np.where(inside, b, 0)
        done += size * (inside & (ids[a] >= 0) & (ids[a] == ids[b]))
    return done


def _close_pairs(ids: np.ndarray, places: np.ndarray, below: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of equal grams less than ``below`` words apart."""
    order = places[np.argsort(ids[places], kind="stable")]
    found = [(order[:0], order[:0])]
    for m in range(1, below):
        i, j = order[:-m], order[m:]
        near = (ids[i] == ids[j]) & (j - i < below)
        if not near.any():
            break
        found.append((i[near], j[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _far_pairs(ids, places, size: int, start, end, period) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal grams ``size`` to twice that apart, past the run that
    holds the first one. Such grams are more than size/2 apart: two at most."""
    n = len(ids)
    low = places + size
    holds = (period <= size // 2) & (end - start >= size)
    if holds.any():
        past = np.zeros(n, np.int64)
        counts = (end - start - size + 1)[holds]
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        past[np.repeat(start[holds], counts) + inner] = np.repeat(end[holds], counts) - size + 1
        low = np.maximum(low, past[places])
    keys = np.sort(ids[places] * n + places)
    first = np.searchsorted(keys, ids[places] * n + np.minimum(low, n - 1))
    found = []
    for at in (first, first + 1):
        key = keys[np.minimum(at, len(keys) - 1)]
        j = key % n
        fits = (at < len(keys)) & (key // n == ids[places]) & (j >= low) & (j < places + 2 * size)
        found.append((places[fits], j[fits]))
    return tuple(np.concatenate(x) for x in zip(*found))


def find_runs(words: np.ndarray, owner: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Runs of all documents in a row: start, end and period, one per row.

    ``words`` numbers the words and ``owner``, ascending, their documents. The
    rows are in order of start and period; starts count over all words."""
    nothing = np.zeros((0, 3), np.int64)
    if len(words) < min_length:
        return nothing
    _, number, counts = np.unique(owner * (words.max() + 1) + words, return_inverse=True, return_counts=True)
    levels = [np.where(counts > 1, np.arange(len(counts)), -1)[number]]
    while (levels[-1] >= 0).any():
        levels.append(_pair_ids(levels[-1], 1 << (len(levels) - 1)))
    base = max(min_length // 2, 1).bit_length() - 1
    runs = nothing
    for level in range(base, len(levels)):
        size, ids = 1 << level, levels[level]
        places = np.flatnonzero(ids >= 0)
        if not len(places):
            break
        i, j = _close_pairs(ids, places, 2 * size) if level == base else _far_pairs(ids, places, size, *runs.T)
        order = np.lexsort((i, j - i))
        i, j = i[order], j[order]
        covered = np.zeros(len(i), bool)
        covered[1:] = (np.diff(i) == 1) & (np.diff(j) == 1)
        i, j = i[~covered], j[~covered]
        before, after = _common(levels, i, j, -1), _common(levels, i, j, 1)
        found = np.stack([i - before, j + after, j - i], axis=1)
        found = found[found[:, 1] - found[:, 0] >= np.maximum(2 * found[:, 2], 2 << base)]
        runs = np.concatenate([runs, found])
        # A stretch found under several lags has the smallest as its period.
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        again = np.zeros(len(runs), bool)
        again[1:] = (np.diff(runs[:, 0]) == 0) & (np.diff(runs[:, 1]) == 0)
        runs = runs[~again]
    runs = runs[runs[:, 1] - runs[:, 0] >= min_length]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[bytes], min_length: int) -> list[dict]:
    split = [t.split() for t in texts]
    counts = np.array([len(s) for s in split], np.int64)
    flat = np.empty(counts.sum(), object)
    flat[:] = [w for s in split for w in s]
    runs = find_runs(pd.factorize(flat)[0].astype(np.int64), np.repeat(np.arange(len(texts)), counts), min_length)
    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    begins = np.cumsum(counts) - counts
    first = np.searchsorted(runs[:, 0], np.append(begins, len(flat)))
    out = []
    for d, words in enumerate(split):
        own = runs[first[d] : first[d + 1]] if counts[d] else runs[:0]
        if len(own):
            words = flat[begins[d] : begins[d] + counts[d]][kept[begins[d] : begins[d] + counts[d]]]
        spans = [{"start": s - begins[d], "length": e - s, "period": q} for s, e, q in own]
        out.append({"n_words": counts[d], "runs": spans, "collapsed": b" ".join(words).decode()})
    return out


def runs_column(text: str = "text", min_length: int = MIN_LENGTH) -> Column:
    """Each text's number of words, its runs by start and period (in words from
    0), and its words, joined by one space, without the repeats: of every run
    the first period stays.

    Words are parted by ASCII blanks. A null or blank text has no words, no
    runs and an empty ``collapsed``. Equal texts get equal results.
    """

    def find(column: pa.Array) -> pa.Array:
        rows = [r for group in byte_groups(column) for r in _collapse(group, min_length)]
        return pa.array(rows, _ARROW)

    return F.arrow_udf(find, RESULT)(text)


_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
        ("collapsed", pa.string()),
    ]
)
