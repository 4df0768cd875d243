"""Segmentation of texts into the pieces of a SentencePiece model.

The best segmentation has the highest sum of piece scores. Pieces hold a
space only at their start and never a line break, so a text falls into units
(spaces and the word after them) that are segmented on their own; each
distinct unit of a group of texts is done once, all short ones together. The
next-best segmentations of a text change only the units that lose least, and
those are searched with A-star from the end of the unit, guided by the exact
forward scores.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from telcomart.llm.text import byte_groups

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Segmentations of each text that are told apart.
N_BEST = 3
#: Longer units are segmented one by one.
SHORT = 32

_UNITS = re.compile(r"\n+| *[^ \n]+| +")
_CHANGE = pa.struct([("at", pa.int32()), ("removed", pa.int32()), ("pieces", pa.list_(pa.int32()))])
_RESULT = pa.struct(
    [
        ("pieces", pa.list_(pa.int32())),
        ("score", pa.float64()),
        ("alternatives", pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(_CHANGE))]))),
        ("exact", pa.bool_()),
    ]
)
_SCHEMA = (
    "struct<pieces: array<int>, score: double, alternatives: array<struct<score: double,"
    " changes: array<struct<at: int, removed: int, pieces: array<int>>>>>, exact: boolean>"
)


@dataclass
class PieceModel:
    """Pieces with their scores, and the ids of single bytes."""

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.vocab_size())
        pieces = ["" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i) for i in every]
        byte_ids = [i for i in every if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError("the model needs a piece for every byte")
        for i in byte_ids:
            pieces[i] = ""
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces may hold spaces only at their start, and no line break")
        return cls(pieces, [model.get_score(i) for i in every], byte_ids)


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` least values; of equal ones the first, on every machine."""
    if not 0 < n < len(values):
        return np.arange(len(values))[:n]
    within = np.flatnonzero(values <= np.partition(values, n - 1)[n - 1])
    return within[np.argsort(values[within], kind="stable")][:n]


@dataclass
class Segmented:
    """Of each unit: score, what its second-best segmentation loses, and where
    in ``store`` its pieces lie."""

    score: np.ndarray
    loss: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    store: np.ndarray

    def pieces_of(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of these units in a row, and where each unit's start."""
        sizes = self.counts[units]
        starts = np.cumsum(sizes) - sizes
        return self.store[np.arange(int(sizes.sum())) + np.repeat(self.starts[units] - starts, sizes)], starts


class Segmenter:
    def __init__(self, model: PieceModel):
        self.model = model
        # A space is a space here, and the model's sign for it an unknown character.
        self.ids = {p.replace(SPACE, " "): i for i, p in enumerate(model.pieces) if p}
        self.longest = max(map(len, self.ids))
        self.unknown = min(model.scores[i] for i in self.ids.values() if model.scores[i] > -1e6) - 10
        self.bytes = [p.replace(SPACE, " ").encode() for p in model.pieces]
        for value, i in enumerate(model.byte_ids):
            self.bytes[i] = bytes([value])
        self._index()
        self.n_best = lru_cache(10_000)(self._n_best)

    # One unit at a time -------------------------------------------------

    def _ending(self, unit: str, end: int):
        """(start, score, ids) of the pieces that can end at ``end``."""
        for start in range(max(0, end - self.longest), end):
            i = self.ids.get(unit[start:end])
            if i is not None:
                yield start, self.model.scores[i], (i,)
            elif start == end - 1:
                yield start, self.unknown, tuple(self.model.byte_ids[b] for b in unit[start].encode())

    def _forward(self, unit: str, n: int) -> list[list[float]]:
        """The ``n`` best scores up to every place of the unit."""
        best = [[0.0]]
        for end in range(1, len(unit) + 1):
            best.append(heapq.nlargest(n, [b + x for s, x, _ in self._ending(unit, end) for b in best[s]]))
        return best

    def _n_best(self, unit: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a unit, best first.

        A-star from the end: the forward scores are exactly what is still to
        come, so segmentations leave the queue in the order of their score,
        and what can only end below the n-th best score never enters it. The n
        best pass through no place with more than its n best ways onward, so
        later visits to a place are skipped: many equal ways cost no more.
        """
        best = self._forward(unit, n)
        least = best[-1][-1] - 1e-9 * abs(best[-1][-1])
        queue, found, number = [(-best[-1][0], 0, len(unit), 0.0, None)], [], 0
        visits = [0] * (len(unit) + 1)
        while queue and len(found) < n:
            _, _, end, behind, later = heapq.heappop(queue)
            if end == 0:
                ids = []
                while later:
                    ids.extend(later[0])
                    later = later[1]
                found.append((behind, ids))
                continue
            visits[end] += 1
            if visits[end] > n:
                continue
            for start, score, more in self._ending(unit, end):
                total = best[start][0] + behind + score
                if total >= least:
                    number += 1
                    heapq.heappush(queue, (-total, number, start, behind + score, (more, later)))
        return found

    # Many short units together ------------------------------------------

    def _index(self) -> None:
        """Piece ids by a polynomial hash of their characters.

        What shares a slot in one table goes into the next."""
        keys = np.zeros(len(self.model.pieces), np.uint64)
        for piece, i in self.ids.items():
            h = 0
            for c in piece:
                h = (h * self._BASE + ord(c) + 1) % 2**64
            keys[i] = h
        self.keys, self.tables = keys, []
        rest = np.array(sorted(self.ids.values()))
        if len(np.unique(keys[rest])) < len(rest):
            raise ValueError("piece hashes collide")
        factor = self._BASE
        while len(rest):
            factor = factor * self._BASE % 2**64
            table = np.zeros(1 << 20, np.int32)
            slot = self._slot(keys[rest], factor)
            table[slot] = rest
            rest = rest[table[slot] != rest]
            self.tables.append((factor, table))
        self.piece_scores = np.array(self.model.scores)

    _BASE = 0x9E3779B97F4A7C15 | 1

    @staticmethod
    def _slot(h: np.ndarray, factor: int) -> np.ndarray:
        return (h * np.uint64(factor)) >> np.uint64(44)

    def _lookup(self, h: np.ndarray) -> np.ndarray:
        """Piece id of each hash, 0 (no piece) where there is none."""
        out = np.zeros(len(h), np.int32)
        for factor, table in self.tables:
            i = table[self._slot(h, factor)]
            out = np.where((self.keys[i] == h) & (i > 0), i, out)
        return out

    def _short_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For units of one length: (known, best score, second score, number
        of pieces, pieces in a row). Units with unknown characters are not known."""
        n, length = len(units), len(units[0])
        chars = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32)
        chars = chars.reshape(n, length).astype(np.uint64) + np.uint64(1)
        hashes = np.zeros((length + 1, n), np.uint64)
        for j in range(length):
            hashes[j + 1] = hashes[j] * np.uint64(self._BASE) + chars[:, j]
        powers = [np.uint64(pow(self._BASE, k, 2**64)) for k in range(self.longest + 1)]
        first, second = np.full((length + 1, n), -np.inf), np.full((length + 1, n), -np.inf)
        first[0] = 0
        size, piece = np.zeros((length + 1, n), np.int64), np.zeros((length + 1, n), np.int32)
        for end in range(1, length + 1):
            for k in range(1, min(end, self.longest) + 1):
                i = self._lookup(hashes[end] - hashes[end - k] * powers[k])
                at = np.flatnonzero(i)
                if not len(at):
                    continue
                x, i = self.piece_scores[i[at]], i[at]
                a, b = first[end - k, at] + x, second[end - k, at] + x
                old, other = first[end, at], second[end, at]
                better = a > old
                second[end, at] = np.where(better, np.maximum(old, b), np.maximum(other, a))
                first[end, at[better]] = a[better]
                size[end, at[better]], piece[end, at[better]] = k, i[better]
        known = np.isfinite(first[length])
        place, rows, steps = np.full(n, length), np.flatnonzero(known), []
        while len(rows):
            steps.append((rows, piece[place[rows], rows]))
            place[rows] -= size[place[rows], rows]
            rows = rows[place[rows] > 0]
        counts = np.zeros(n, np.int64)
        for rows, _ in steps:
            counts[rows] += 1
        ends = np.cumsum(counts)
        flat = np.zeros(int(ends[-1]), np.int32)
        for back, (rows, ids) in enumerate(steps, 1):
            flat[ends[rows] - back] = ids
        return known, first[length], second[length], counts, flat

    def best(self, units: list[str]) -> Segmented:
        """The best segmentation of each unit."""
        n = len(units)
        score, loss = np.zeros(n), np.full(n, np.inf)
        starts, counts = np.zeros(n, np.int64), np.zeros(n, np.int64)
        lengths = np.fromiter(map(len, units), np.int64, n)
        store, used = [np.zeros(0, np.int32)], 0
        alone = np.flatnonzero(lengths > SHORT).tolist()
        for length in np.unique(lengths[lengths <= SHORT]).tolist():
            rows = np.flatnonzero(lengths == length)
            known, first, second, size, flat = self._short_units([units[r] for r in rows])
            score[rows], loss[rows] = first, np.where(known, first, 0) - second
            starts[rows], counts[rows] = used + np.cumsum(size) - size, size
            store.append(flat)
            used += len(flat)
            alone += rows[~known].tolist()
        for r in alone:
            found = self._n_best(units[r], 2)
            score[r], ids = found[0]
            loss[r] = score[r] - found[1][0] if len(found) > 1 else np.inf
            starts[r], counts[r] = used, len(ids)
            store.append(np.array(ids, np.int32))
            used += len(ids)
        return Segmented(score, loss, starts, counts, np.concatenate(store))

    # Whole texts --------------------------------------------------------

    def encode(self, texts: list[bytes], n_best: int = N_BEST) -> pa.Array:
        """Pieces, score and next-best segmentations of each text.

        As the model expects, a text is read with a space before it; an empty
        text has no pieces. ``exact`` tells that decoding gives the texts back.
        """
        lists = [_UNITS.findall(" " + t.decode()) if t else [] for t in texts]
        bounds = np.r_[0, np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))]
        number: dict[str, int] = defaultdict(count().__next__)
        units = np.fromiter(map(number.__getitem__, chain.from_iterable(lists)), np.int64, int(bounds[-1]))
        names = list(number)
        done = self.best(names)
        pieces, starts = done.pieces_of(units)
        offsets = np.r_[starts, len(pieces)][bounds]
        # A text is its units in a row, so it decodes exactly if they do.
        exact = b"".join(map(self.bytes.__getitem__, done.pieces_of(np.arange(len(names)))[0].tolist()))
        exact = exact == "".join(names).encode()
        scores, alternatives = [], []
        for k in range(len(texts)):
            own = units[bounds[k] : bounds[k + 1]]
            at = starts[bounds[k] : bounds[k + 1]] - offsets[k]
            scores.append(float(done.score[own].sum()))
            alternatives.append(self._alternatives(scores[-1], own, at, done, names, n_best))
        return pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(offsets.astype(np.int32), pieces),
                pa.array(scores, pa.float64()),
                pa.array(alternatives, _RESULT.field("alternatives").type),
                pa.array([exact] * len(texts), pa.bool_()),
            ],
            fields=list(_RESULT),
        )

    def _alternatives(self, score, units, at, done, names, n_best) -> list[dict]:
        """The segmentations of a text after the best one, as changes to it.

        Each of the n best changes nothing but the n - 1 units that lose
        least, since changing one of those alone is never worse.
        """
        loss = done.loss[units]
        cheapest = _least(loss, n_best - 1)
        options: list[tuple[float, list]] = [(0.0, [])]
        for i in sorted(cheapest[np.isfinite(loss[cheapest])].tolist()):
            others = self.n_best(names[units[i]], n_best)
            change = lambda ids: {"at": int(at[i]), "removed": int(done.counts[units[i]]), "pieces": ids}
            ways = [(others[0][0] - s, [change(ids)]) for s, ids in others[1:]]
            merged = options + [(a + b, x + y) for a, x in options for b, y in ways]
            options = heapq.nsmallest(n_best, merged, key=lambda o: o[0])
        return [{"score": score - lost, "changes": changes} for lost, changes in options[1:]]

    def decode(self, pieces: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, pieces))[1:]


def model_path(folder: str | None = None) -> str:
    """The piece model in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceCodec:
    """Encoding and decoding columns for one model, which is read on the
    machine that builds the query and sent to the tasks once."""

    def __init__(self, spark: SparkSession, path: str | None = None, n_best: int = N_BEST):
        self._model = spark.sparkContext.broadcast(PieceModel.load(path or model_path()))
        self._n_best = n_best

    def encode(self, text: str = "text") -> Column:
        """Struct of pieces, score, alternatives and exact; null texts are empty."""
        model, n_best, ready = self._model, self._n_best, []

        def encode(column: pa.Array) -> pa.Array:
            if not ready:
                ready.append(Segmenter(model.value))
            parts = [ready[0].encode(group, n_best) for group in byte_groups(column)]
            return pa.concat_arrays(parts) if parts else pa.array([], _RESULT)

        return F.arrow_udf(encode, _SCHEMA)(text)

    def decode(self, pieces: str) -> Column:
        """The text of a column of piece ids; null stays null."""
        model, ready = self._model, []

        def decode(column: pa.Array) -> pa.Array:
            if not ready:
                ready.append(Segmenter(model.value))
            return pa.array(
                [None if p is None else ready[0].decode(p).decode("utf-8", "replace") for p in column.to_pylist()],
                pa.string(),
            )

        return F.arrow_udf(decode, "string")(pieces)
