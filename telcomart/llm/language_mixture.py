"""Languages of a text, as a mixture.

Every word has a likelihood in each language, from how often the language's
texts use its byte n-grams. Expectation-maximisation finds the shares of the
languages that explain a text best. A further language always explains a little
more, so each costs a penalty that grows with the logarithm of the text's
length; the set with the best penalised likelihood stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcomart.llm.text import GROUP_BYTES, byte_groups, words

#: Texts of each language used for fitting, taken in the order of a hash.
SAMPLE_PER_LANGUAGE = 5_000
#: Lengths of the byte n-grams, and how many cells their hashes share.
LENGTHS, CELLS = (2, 3, 4), 1 << 17
#: Added to every cell's count, so that an unknown n-gram rules nothing out.
SMOOTHING = 0.1
#: Passes of expectation-maximisation, and what a language costs, in units of
#: the logarithm of the text's number of words.
PASSES, PENALTY = 12, 4.0
UNKNOWN = "und"

RESULT = "struct<lang:string,score:double,languages:array<struct<lang:string,share:double>>>"


def _cells(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all n-grams of words with a blank at both ends, and the number
    of the word that each belongs to."""
    data = np.frombuffer(b" " + b" ".join(found) + b"   ", np.uint8).astype(np.uint64)
    size = len(data) - 3
    owner = np.cumsum(data[:size] == 32) - 1  # the blank before a word is its own
    cells, owners = [], []
    code = data[:size].copy()
    inside = np.ones(size, bool)
    for n in range(2, max(LENGTHS) + 1):
        inside = inside & ((data[n - 2 : n - 2 + size] != 32) | (n == 2))
        code = code << np.uint64(8) | data[n - 1 : n - 1 + size]
        if n in LENGTHS:
            mixed = (code[inside] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            cells.append((mixed >> np.uint64(40)) % np.uint64(CELLS))
            owners.append(owner[inside])
    own = np.concatenate(owners)
    real = own < len(found)
    return np.concatenate(cells).astype(np.int64)[real], own[real]


@dataclass
class LanguageModel:
    """``weights`` by cell and language: logarithms of n-gram frequencies."""

    languages: list[str]
    weights: np.ndarray

    def word_scores(self, found: list[bytes]) -> np.ndarray:
        """Log-likelihood of each word in each language: the mean over its
        n-gram lengths, so that an n-gram's letters are not counted twice."""
        cells, owner = _cells(found)
        scores = [np.bincount(owner, self.weights[cells, k], len(found)) for k in range(len(self.languages))]
        return np.stack(scores, axis=1) / len(LENGTHS)

    def mixtures(self, texts: list[bytes]) -> list[tuple[np.ndarray, int]]:
        """Shares of the chosen languages in each text, and its words."""
        split = [words(t) for t in texts]
        counts = np.array([len(s) for s in split], np.int64)
        out = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(counts)
        if len(full):
            flat = np.empty(counts.sum(), object)
            flat[:] = [w for s in split for w in s]
            number, distinct = pd.factorize(flat)
            out[full] = _choose(self.word_scores(list(distinct))[number], counts[full])
        return list(zip(out, counts))


def _maximise(likely: np.ndarray, counts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares by text and language, zero where not ``allowed``, and the
    logarithm of what they explain."""
    begins = np.cumsum(counts) - counts
    every = np.ones(likely.shape[1])
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(PASSES):
        joint = np.repeat(share, counts, axis=0) * likely
        joint /= (joint @ every)[:, None]
        share = np.add.reduceat(joint, begins, axis=0) / counts[:, None]
    total = (np.repeat(share, counts, axis=0) * likely) @ every
    return share, np.add.reduceat(np.log(total), begins)


def _choose(scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Shares of the languages whose penalised likelihood is best, for texts
    with ``counts`` words in a row, one at least.

    Sets are tried in order of the shares that all languages together get."""
    scores = scores - scores.max(axis=1, keepdims=True)
    likely = np.exp(np.maximum(scores, -300))
    n, languages = len(counts), scores.shape[1]
    alone = np.add.reduceat(scores, np.cumsum(counts) - counts, axis=0)
    best = np.eye(languages)[alone.argmax(axis=1)]
    reached = alone.max(axis=1)
    cost = PENALTY * np.log(counts + 1)
    share, most = _maximise(likely, counts, np.ones((n, languages)))
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    open_ = np.arange(n)
    for size in range(2, languages + 1):
        # All languages together explain most: where even that is not worth
        # the cost of one more, the search ends.
        open_ = open_[most[open_] - (size - 1) * cost[open_] > reached[open_]]
        if not len(open_):
            break
        chosen = np.zeros(n, bool)
        chosen[open_] = True
        tried, explained = _maximise(likely[np.repeat(chosen, counts)], counts[open_], (rank[open_] < size) * 1.0)
        value = explained - (size - 1) * cost[open_]
        better = value > reached[open_]
        best[open_[better]], reached[open_[better]] = tried[better], value[better]
    return best


def fit(docs: DataFrame, chosen_rows: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` whole texts of every value of ``lang``
    among the rows where ``chosen_rows`` holds.

    Rows without a language or an id are left out. Without any other row there
    are no languages, and every text is of unknown language."""
    known = docs.where(chosen_rows & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    # Of a language with many texts only the lowest hashes are ranked, about
    # twice as many as are wanted.
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    low = (place < (1 << 40) * (2 * per_language + 100) / F.col("size")) | (F.col("size") <= per_language)
    order = Window.partitionBy("lang").orderBy(place, "doc_id")
    sample = (
        known.join(F.broadcast(sizes), "lang")
        .where(low)
        .select("doc_id", "lang", F.row_number().over(order).alias("rank"))
        .where(F.col("rank") <= per_language)
        .select("doc_id", "lang")
        .distinct()
    )
    rows = docs.select("doc_id", "lang", "text").join(F.broadcast(sample), ["doc_id", "lang"], "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = iter(batch.column("lang").to_pylist())
            for group in byte_groups(batch.column("text")):
                by_lang: dict[str, list[bytes]] = {}
                for text, lang in zip(group, names):
                    by_lang.setdefault(lang, []).extend(words(text))
                for lang, found in by_lang.items():
                    sums[lang] = sums.get(lang, 0) + np.bincount(_cells(found)[0], minlength=CELLS)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            columns = [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "cell", "n"])

    counts = rows.select("lang", "text").mapInArrow(count, "lang string, cell long, n long")
    # At most CELLS numbers for each language.
    found = counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    table = np.full((CELLS, len(languages)), SMOOTHING)
    np.add.at(table, (found["cell"].to_numpy(np.int64), np.searchsorted(languages, found["lang"])), found["n"])
    return LanguageModel(languages, np.log(table / table.sum(axis=0)))


def language_column(model: LanguageModel, text: str = "text") -> Column:
    """``lang``, the language with the largest share of each text, its
    ``score``, and all its ``languages`` with their shares.

    The score is the share, drawn towards even shares the fewer words there
    are. A null text, or one without a letter, is ``und`` with score 0."""
    group_bytes = GROUP_BYTES * 4 // max(4, len(model.languages))

    def identify(column: pa.Array) -> pa.Array:
        rows = []
        for group in byte_groups(column, group_bytes):
            for share, n in model.mixtures(group):
                order = [k for k in np.argsort(-share, kind="stable") if share[k] > 0]
                if not order:
                    rows.append(nothing)
                    continue
                parts = [{"lang": model.languages[k], "share": float(share[k])} for k in order]
                score = (share[order[0]] * n + 1 / len(model.languages)) / (n + 1)
                rows.append({"lang": parts[0]["lang"], "score": min(1.0, float(score)), "languages": parts})
        return pa.array(rows, _ARROW)

    nothing = {"lang": UNKNOWN, "score": 0.0, "languages": []}
    unknown = F.struct(
        F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.array().cast("array<struct<lang:string,share:double>>").alias("languages")
    )
    if not model.languages:
        return unknown
    # Texts without a letter go to the task as null and are told apart there.
    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    return F.arrow_udf(identify, RESULT)(lettered)


_ARROW = pa.struct(
    [
        ("lang", pa.string()),
        ("score", pa.float64()),
        ("languages", pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))),
    ]
)
