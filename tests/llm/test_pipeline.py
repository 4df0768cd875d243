"""The corpus pipeline on a small made-up corpus, stage by stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from telcomart.llm import queries, sentence_pieces
from tests.llm.texts import documents, prose

LINE = "This line stands at the end of every page"
CLASHING = ("drop_map", "overlap", "overlap_0", "row", "e", "score", "group_id")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents 0-29 are fine, 30-59 are junk, 60 copies 0 but for a word, 61
    holds a benchmark item, 62 has no text."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    fine = [f"{prose(k, 80)}\n{LINE if k < 5 else k}" for k in range(30)]
    junk = [" ".join([w.upper() + "!!" for w in prose(k, 12).split()] * 5) for k in range(30)]
    item = prose(99, 30)
    texts = [*fine, *junk, fine[0].replace(prose(0, 1), "other", 1), f"{prose(98, 70)} {item}", None]
    docs = documents(spark, texts, columns=[F.lit(7).alias(c) for c in CLASHING])
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = docs.where("doc_id < 60").select("doc_id", (F.col("doc_id") < 30).cast("int").alias("quality"))
    labels.write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect(spark, corpus):
    docs = queries.table(spark, corpus, "documents")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus).checkpoint()
        assert docs.columns == columns and docs.select(*CLASHING).distinct().collect() == [(7,) * len(CLASHING)]
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(left["quality"]) - {62} == {*range(30), 60, 61}
    assert [d for d, text in left["line_dedup"].items() if LINE in text] == [60]
    assert set(left["near_dedup"]) == set(left["line_dedup"]) - {60}
    assert set(left["decontamination"]) == set(left["near_dedup"]) - {61}
    segmenter = sentence_pieces.Segmenter(sentence_pieces.PieceModel.load(sentence_pieces.model_path()))
    encoded = {r.doc_id: segmenter.decode(r.pieces).decode() for r in corpus_pipeline.run(spark, corpus).collect()}
    assert encoded == left["decontamination"]


def test_no_documents_pass_through(spark, corpus):
    docs = queries.table(spark, corpus, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).count() == 0


def test_queries_return_every_document(spark, corpus):
    for query in (
        queries.host_quality_rules, queries.shared_line_removal, queries.document_quality_scores, queries.licence_scan,
        queries.benchmark_contamination, queries.near_duplicate_groups, queries.encoded_documents, queries.document_languages,
    ):
        assert sorted(r.doc_id for r in query(spark, corpus).select("doc_id").collect()) == list(range(63)), query
    assert queries.token_totals(spark, corpus).count() > 0
