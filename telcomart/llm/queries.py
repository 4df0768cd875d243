"""One function ``(spark, source_dir)`` per operator, over whole tables.

``source_dir`` holds the tables as Parquet folders or files:
documents(doc_id, text, lang, source, n_chars), labels(doc_id, quality),
pages(page_id, url, html) and benchmark(item_id, text).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcomart.llm import (
    contamination,
    language_mixture,
    licences,
    line_dedup,
    near_duplicates,
    pages,
    periodic_runs,
    quality_model,
    quality_rules,
    sentence_pieces,
    token_counts,
    web_archive,
)
from telcomart.session import checkpoint_dir


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the tables; also makes sure that checkpoints have a folder."""
    checkpoint_dir(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def host_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    return quality_rules.judge_documents(table(spark, source_dir, "documents"))


def shared_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, dropped lines and the hash of the kept text of every document."""
    marked = line_dedup.mark_lines(table(spark, source_dir, "documents").select("doc_id", "text"))
    return marked.select(
        "doc_id",
        F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines"),
        line_dedup.dropped_lines().alias("n_dropped"),
        F.sha2(line_dedup.kept_text().cast("binary"), 256).alias("kept_sha256"),
    )


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learned quality score of every document."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    trees = quality_model.fit(docs, table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", quality_model.held_out().alias("held_out"), quality_model.score_column(trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def licence_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    found = table(spark, source_dir, "documents").select("doc_id", licences.licence_column().alias("found"))
    return found.select("doc_id", "found.*")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark items."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = contamination.overlaps(docs, table(spark, source_dir, "benchmark"))
    return found.select("doc_id", *(c.alias(n) for n, c in contamination.contamination_columns().items()))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of every document, and whether it is the one to keep."""
    groups = near_duplicates.duplicate_groups(table(spark, source_dir, "documents").select("doc_id", "text"))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(True)))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return pages.main_text(table(spark, source_dir, "pages"))


def archived_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to an archive and read back from it.

    The archive is a new folder beside the checkpoints."""
    captured = table(spark, source_dir, "pages")
    path = f"{checkpoint_dir(spark)}/archive-{uuid.uuid4()}"
    web_archive.write_archive(captured, path)
    return web_archive.capture_payloads(web_archive.assemble_captures(web_archive.read_records(spark, path)))


def totals_after(rollup: token_counts.TokenRollup, batches: Iterable[tuple[int, DataFrame]]) -> DataFrame:
    """Tokens by source, language and tokenizer after numbered batches of
    changes, of which any may come again."""
    for number, changes in batches:
        rollup.commit(number, changes, token_counts.token_counter(rollup.spark)("text"), token_counts.RANKS_FILE)
    return rollup.totals()


def token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of all documents, which a new rollup gets as its first batch."""
    rollup = token_counts.TokenRollup(spark, f"{checkpoint_dir(spark)}/token-rollup-{uuid.uuid4()}")
    return totals_after(rollup, [(0, table(spark, source_dir, "documents"))])


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pieces and next-best segmentations of every document."""
    return encode_documents(table(spark, source_dir, "documents"))


def encode_documents(docs: DataFrame) -> DataFrame:
    encoded = sentence_pieces.PieceCodec(docs.sparkSession).encode()
    return docs.select("doc_id", encoded.alias("e")).select("doc_id", F.size("e.pieces").alias("n_pieces"), "e.*")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = quality_model.held_out()
    model = language_mixture.fit(docs, ~held_out)
    found = docs.select("doc_id", held_out.alias("held_out"), language_mixture.language_column(model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages"
    )


def repeated_run_digests(docs: DataFrame) -> DataFrame:
    """Runs of every document: how many, the longest, and digests of all of
    them and of the text without its repeats."""
    found = docs.select("doc_id", periodic_runs.runs_column().alias("found")).select("doc_id", "found.*")
    ranked = F.transform("runs", lambda r: F.struct((-r.length).alias("l"), r.start.alias("s"), r.period.alias("p")))
    longest = F.array_min(ranked)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.s").alias("start"),
        (-F.col("longest.l")).alias("length"),
        F.col("longest.p").alias("period"),
        F.floor(F.lit(-1000) * F.col("longest.l") / F.col("longest.p")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
