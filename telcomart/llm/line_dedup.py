"""Removal of lines that many documents share.

Line keys are hashed, range-partitioned by hash and sorted by document and
position. Each task then streams through its lines: the first document of a
line keeps it, the later ones lose it. A line that makes up a noticeable share
of all lines would fill one task, so the few such lines are counted by partial
sums instead. What comes back per document is a sparse bitmap of the lines to
drop; texts never travel with the lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
MIN_LENGTH = 20
MIN_DOCUMENTS = 3
BITS = 64
#: Lines that make up a larger share of all lines are never sorted in one task.
#: At most 1 / FREQUENT of them exist, which bounds what the driver sees.
FREQUENT = 0.001


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def long_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Hash, document and position of every line whose key is long enough.

    The key is the line without blanks at its ends, A-Z in lower case.
    """
    lowered = F.translate(_text(), string.ascii_uppercase, string.ascii_lowercase)
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split(lowered, "\n")))
    keys = lines.select("doc_id", "text_hash", "pos", F.trim("col", F.lit(BLANKS)).alias("key"))
    # Two 64-bit hashes: one alone would meet by chance among 10^12 lines.
    return keys.where(F.length("key") >= min_length).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "text_hash", "pos"
    )


def _later_occurrences(lines: DataFrame, min_documents: int) -> DataFrame:
    """Lines to drop, found by streaming through each line's documents from
    the largest doc_id down."""
    line = Window.partitionBy("h1", "h2")
    ranged = lines.repartitionByRange("h1", "h2")
    nth = F.dense_rank().over(line.orderBy(F.desc_nulls_last("doc_id")))
    # The documents of a line follow each other; its last one tells how many.
    ranked = ranged.withColumn("nth", nth).withColumn("documents", F.max("nth").over(line))
    return ranked.where((F.col("nth") > 1) & (F.col("documents") >= min_documents)).drop("nth", "documents")


def _frequent_occurrences(lines: DataFrame, min_documents: int) -> DataFrame:
    """Lines to drop among the few frequent ones: their documents are counted by
    partial sums, and the counts, a row for each line, go to where the lines are."""
    per_document = lines.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
    counts = per_document.groupBy("h1", "h2").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
    shared = F.broadcast(counts.where(F.col("documents") >= min_documents))
    return lines.join(shared, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper"))).drop("documents", "keeper")


def drop_bitmaps(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS, frequent: float = FREQUENT
) -> DataFrame:
    """Per document with lines to drop: map of 64-line block to its bits.

    Bit b of block k stands for line 64 * k + b. A line key held by at least
    ``min_documents`` documents stays only in the largest doc_id holding it.
    """
    lines = long_lines(docs, min_length).checkpoint()
    often = lines.stat.freqItems(["h1"], frequent).first()[0] or []
    is_frequent = F.col("h1").isin(often)
    dropped = _later_occurrences(lines.where(~is_frequent), min_documents)
    if often:
        dropped = dropped.unionByName(_frequent_occurrences(lines.where(is_frequent), min_documents))
    block = F.floor(F.col("pos") / BITS).cast("int").alias("block")
    bit = F.expr(f"shiftleft(1L, pos % {BITS})")
    blocks = dropped.groupBy("doc_id", "text_hash", block).agg(F.bit_or(bit).alias("bits"))
    return blocks.groupBy("doc_id", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("drop")
    )


def mark_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS, frequent: float = FREQUENT
) -> DataFrame:
    """``docs`` with ``drop_map``, null where every line stays.

    A null or empty text is one empty line. Rows repeated in full are one
    document and share their bitmap; a null doc_id sorts below all others.
    """
    drops = drop_bitmaps(docs, min_length, min_documents, frequent).select(
        F.col("doc_id").alias("drop_doc"), F.col("text_hash").alias("drop_hash"), F.col("drop").alias("drop_map")
    )
    same = F.col("doc_id").eqNullSafe(F.col("drop_doc")) & (F.xxhash64("text") == F.col("drop_hash"))
    return docs.drop("drop_map", "drop_doc", "drop_hash").join(drops, same, "left").drop("drop_doc", "drop_hash")


def kept_text() -> Column:
    """The text of a marked row without its dropped lines."""
    bits = lambda i: F.coalesce(F.element_at("drop_map", F.floor(i / BITS).cast("int")), F.lit(0))
    stays = lambda line, i: F.getbit(bits(i), i % BITS) == 0
    return F.when(F.col("drop_map").isNull(), _text()).otherwise(
        F.array_join(F.filter(F.split(_text(), "\n"), stays), "\n")
    )


def dropped_lines() -> Column:
    """Number of lines that a marked row loses."""
    counts = F.aggregate(F.map_values("drop_map"), F.lit(0).cast("long"), lambda n, b: n + F.bit_count(b))
    return F.coalesce(counts, F.lit(0)).cast("long")


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, n_chars to match.

    All other columns stay as they are, whatever their names."""
    marked = mark_lines(docs.select("doc_id", "text", F.struct("*").alias("row"))).withColumn("text", kept_text())
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return marked.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
