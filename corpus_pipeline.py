"""From raw documents to training tokens, stage by stage.

Every stage takes (spark, docs, sf_dir), where sf_dir holds the side tables,
and returns the documents that the next stage works on; the last returns their
pieces. :func:`run` stores the documents after each stage, so that a stage is
never computed again for a later one.

In every stage a null text counts as an empty one, texts are used whole however
long they are, further columns pass through whatever their names, and no
documents give no documents. What else a stage does with unusual rows is said
below.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from telcomart.llm import contamination, line_dedup, near_duplicates, quality_model
from telcomart.llm.queries import encode_documents, table
from telcomart.session import checkpoint_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned quality score does not reject.

    The score depends on the text alone, so repeated rows share their fate. With
    no labels, or labels of one kind, all documents get the same score."""
    trees = quality_model.fit(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality_model.score_column(trees) >= 0.5)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that other documents hold too.

    A line stays in the largest doc_id that holds it; a null doc_id is the
    smallest. Rows repeated in full are one document and keep the same lines."""
    checkpoint_dir(spark)
    return line_dedup.deduplicate_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id.

    Empty texts are copies of each other. Rows without a doc_id all stay, and
    so do rows that repeat the doc_id that is kept."""
    checkpoint_dir(spark)
    return near_duplicates.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark items do not make up a twentieth of.

    Each row is judged by its own text; documents without words stay."""
    return contamination.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of each document, one row for each row; an empty text has none."""
    return encode_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; a new folder beside the checkpoints
    holds what each stage returns."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
