"""Groups of documents whose texts are nearly the same.

Texts are sets of five-word shingles. Documents are grouped by identical text
first, so copies cost one row. The others meet in bands of their DartMinHash
signature; every link is checked on the whole texts before it counts.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcomart.llm.components import components
from telcomart.llm.dart_minhash import mix, signatures
from telcomart.llm.text import byte_groups, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
#: With bands of 5 values, 24 bands miss a pair of similarity 0.8 once in 10,000.
BANDS, ROWS = 24, 5
SIZE = BANDS * ROWS


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle hash) of all shingles of all texts, repeats included.

    A text of one to four words is one shingle; one without words has none.
    """
    hashes, counts = word_hashes(texts, zlib.crc32)
    gap = SHINGLE - 1
    ends = np.cumsum(counts + gap)
    padded = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    text = np.repeat(np.arange(len(texts)), counts)
    padded[np.arange(len(hashes)) + gap * text] = hashes.astype(np.uint64) + np.uint64(1)
    n = np.where(counts > 0, np.maximum(counts - gap, 1), 0)
    owner = np.repeat(np.arange(len(texts)), n)
    at = np.arange(len(owner)) + np.repeat(ends - counts - gap - (np.cumsum(n) - n), n)
    out = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        out = mix(out + padded[at + k] * np.uint64(2 * k + 3))
    return owner, out


def bands_column(text: str = "text") -> Column:
    """One key for each band of the text's signature; none without words."""

    def sign(column: pa.Array) -> pa.Array:
        parts = []
        for group in byte_groups(column):
            owner, found = shingles(group)
            values = signatures(owner, found, len(group), SIZE)
            keys = np.tile(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), (len(group), 1))
            for k in range(ROWS):
                keys = mix(keys + values[:, k::ROWS].astype(np.uint64) + np.uint64(k))
            full = np.bincount(owner, minlength=len(group)) > 0
            offsets = np.r_[0, np.cumsum(full * BANDS)].astype(np.int32)
            parts.append(pa.ListArray.from_arrays(offsets, keys.view(np.int64)[full].ravel()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    return F.arrow_udf(sign, "array<bigint>")(text)


def shingle_set_column(text: str = "text") -> Column:
    """The distinct shingle hashes of each text."""

    def distinct(column: pa.Array) -> pa.Array:
        sets = (np.unique(shingles([t])[1]).view(np.int64) for group in byte_groups(column) for t in group)
        return pa.array(sets, pa.list_(pa.int64()))

    return F.arrow_udf(distinct, "array<bigint>")(text)


def similarity_column(left: str, right: str) -> Column:
    """Jaccard similarity of the shingle sets of two texts."""

    def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            owner, found = shingles([(t.as_py() or "").encode() for t in (x, y)])
            one, other = np.unique(found[owner == 0]), np.unique(found[owner == 1])
            common = len(np.intersect1d(one, other, assume_unique=True))
            out.append(common / max(1, len(one) + len(other) - common))
        return pa.array(out, pa.float64())

    return F.arrow_udf(similarity, "double")(left, right)


def _similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar enough."""
    needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = docs.select("doc_id", "text").join(needed, "doc_id", "left_semi").checkpoint()
    both = (
        pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", similarity_column("text_a", "text_b").alias("similarity"))
    )
    return both.where(F.col("similarity") >= SIMILARITY).select("a", "b")


def _sharing_rare_shingles(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of different groups that can be similar at all.

    ``members`` has id and root. Similar texts share so much that the rarest
    shingles of the smaller, as many as the pair may lack, meet the rarest of
    the larger. Texts that only share a passage with many others do not meet.
    This finds every similar pair.
    """
    sets = docs.join(members.withColumnRenamed("id", "doc_id"), "doc_id").select(
        F.col("doc_id").alias("id"), "root", shingle_set_column().alias("set")
    )
    rows = sets.select("id", "root", F.size("set").alias("n"), F.explode("set").alias("shingle")).checkpoint()
    shared = rows.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1").checkpoint()
    # Shingles of one text alone come first and meet nothing: they only count.
    ordered = (
        rows.join(shared, "shingle")
        .groupBy("id", "root", "n")
        .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("common"))
        .select("id", "root", "n", (F.col("n") - F.size("common")).alias("alone"), F.posexplode("common"))
        .select("id", "root", "n", (F.col("alone") + F.col("pos")).alias("place"), "col.shingle")
    )
    spared = lambda share: F.col("n") - F.ceil(share * F.col("n") - 1e-9)
    probes = ordered.where(F.col("place") <= spared(SIMILARITY)).checkpoint()
    smaller = probes.where(F.col("place") <= spared(2 * SIMILARITY / (1 + SIMILARITY))).alias("smaller")
    larger = probes.alias("larger")
    met = (
        (F.col("smaller.shingle") == F.col("larger.shingle"))
        & (F.col("smaller.root") != F.col("larger.root"))
        & (F.struct("smaller.n", "smaller.id") < F.struct("larger.n", "larger.id"))
        # Nothing before the first common shingle is common; what follows must do.
        & (
            F.least(F.col("smaller.n") - F.col("smaller.place"), F.col("larger.n") - F.col("larger.place"))
            >= SIMILARITY / (1 + SIMILARITY) * (F.col("smaller.n") + F.col("larger.n")) - 1e-9
        )
    )
    return smaller.join(larger, met).select(
        F.least("smaller.id", "larger.id").alias("a"), F.greatest("smaller.id", "larger.id").alias("b")
    ).distinct()


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, group_id): group_id is the smallest doc_id of the group.

    Groups are the connected components of pairs with a Jaccard similarity of
    ``SIMILARITY`` or more. In a band, members are compared with two of them,
    not with each other. Where that leaves several groups in a band, their
    members are compared if they share rare shingles. Null and empty
    texts are copies of each other; texts without words only of equal texts.
    Rows that repeat a doc_id are one document. A null doc_id gets a null
    group.
    """
    signed = docs.select(
        "doc_id", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("copy"), bands_column().alias("bands")
    ).checkpoint()
    distinct = signed.where("doc_id IS NOT NULL").groupBy("copy").agg(
        F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands")
    ).checkpoint()
    members = distinct.select("id", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    met = members.join(sizes, "band").checkpoint()
    # The text that others were copied from shares bands with all of them, so
    # it is in more and fuller bands than they are. Everyone is compared with
    # that one, and with another that differs from band to band.
    known = met.groupBy("id").agg(F.sum("n").alias("known"))
    centres = (
        met.join(known, "id")
        .groupBy("band")
        .agg(
            F.max(F.struct("known", "id"))["id"].alias("source"),
            F.min(F.struct(F.xxhash64("band", "id").alias("turn"), "id"))["id"].alias("other"),
        )
        .checkpoint()
    )
    pairs = (
        met.join(centres, "band")
        .select("id", F.explode(F.array_distinct(F.array("source", "other"))).alias("centre"))
        .where("id <> centre")
        .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))
        .distinct()
        .checkpoint()
    )
    links = components(_similar(pairs, docs))

    # What different groups in a band still have to do with each other.
    grouped = (
        met.where("n > 2")
        .join(links.select(F.col("a").alias("id"), F.col("b").alias("root")), "id", "left")
        .select("band", "id", F.coalesce("root", "id").alias("root"))
    )
    mixed = grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    open_ = grouped.join(mixed, "band", "left_semi").select("id", "root").distinct()
    left = _sharing_rare_shingles(open_, docs).join(pairs, ["a", "b"], "left_anti").checkpoint()
    links = components(links.union(_similar(left, docs)))

    roots = distinct.join(links.select(F.col("a").alias("id"), F.col("b").alias("root")), "id", "left").select(
        "copy", F.coalesce("root", "id").alias("group_id")
    )
    group = F.when(F.col("doc_id").isNotNull(), F.col("group_id")).alias("group_id")
    return signed.select("doc_id", "copy").join(roots, "copy", "left").select("doc_id", group)


def remove_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest doc_id of each group only."""
    extra = duplicate_groups(docs).where("doc_id <> group_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
