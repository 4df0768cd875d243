"""Segmentations against all segmentations, exact round trips, and a rollup
against counting afresh."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from telcomart.llm import sentence_pieces, token_counts
from tests.llm.texts import documents, prose


@pytest.fixture(scope="module")
def segmenter():
    return sentence_pieces.Segmenter(sentence_pieces.PieceModel.load(sentence_pieces.model_path()))


def every_segmentation(segmenter, unit, end):
    if end == 0:
        return [0.0]
    return [s + x for start, x, _ in segmenter._ending(unit, end) for s in every_segmentation(segmenter, unit, start)]


@pytest.mark.parametrize("text", ["hello", "a b", "the 漢x", "x▁y", "\n\na", " a", "thing is"])
def test_n_best_scores(segmenter, text):
    found = segmenter.encode([text.encode()], 4)[0].as_py()
    scores = [found["score"], *(a["score"] for a in found["alternatives"])]
    every = sorted(every_segmentation(segmenter, " " + text, len(text) + 1), reverse=True)
    assert scores == pytest.approx(every[:4])
    for other in found["alternatives"]:
        pieces = list(found["pieces"])
        for change in sorted(other["changes"], key=lambda c: -c["at"]):
            pieces[change["at"] : change["at"] + change["removed"]] = change["pieces"]
        assert segmenter.decode(pieces) == text.encode()


@pytest.mark.parametrize("n_best", [1, 2, 3, 5])
def test_n_best_scores_of_long_texts(segmenter, n_best, monkeypatch):
    # numpy leaves open how the places before the partition are ordered, and
    # processors differ in it: here the largest comes first.
    whole = np.argpartition

    def largest_first(values, kth):
        places = whole(values, kth)
        places[: kth + 1] = sorted(places[: kth + 1], key=lambda k: -values[k])
        return places

    monkeypatch.setattr(np, "argpartition", largest_first)
    for seed in range(5):
        text = prose(seed, 300)
        found = segmenter.encode([text.encode()], n_best)[0].as_py()
        scores = [found["score"], *(a["score"] for a in found["alternatives"])]
        assert scores == pytest.approx(segmenter._forward(" " + text, n_best)[-1], rel=1e-12)


def test_n_best_of_words_with_many_equal_segmentations(segmenter):
    for unit in ("x" * 11, "abab" * 3, "é漢é漢é"):
        found = [score for score, _ in segmenter._n_best(unit, 5)]
        every = sorted(every_segmentation(segmenter, unit, len(unit)), reverse=True)
        assert found == pytest.approx(every[:5])
    assert len(segmenter._n_best("x" * 20_000, 3)) == 3  # seconds, where the ways are without number


def test_round_trip(spark):
    texts = ["", "  two  spaces \n\n and\ttabs ", "▁ sign", "é漢🙂\x00", "x" * 5000, prose(1, 2000)]
    codec = sentence_pieces.PieceCodec(spark)
    rows = documents(spark, [*texts, None]).select("doc_id", codec.encode().alias("e"))
    back = rows.select("doc_id", codec.decode("e.pieces").alias("text"), "e.exact").collect()
    assert {r.doc_id: (r.text, r.exact) for r in back} == {k: (t, True) for k, t in enumerate([*texts, ""])}


def test_rollup_equals_counting_afresh(spark, scratch_dir):
    rollup = token_counts.TokenRollup(spark, f"{scratch_dir}/rollup")
    tokens = F.coalesce(F.size(F.split("text", " ")), F.lit(0)).cast("long")
    first = documents(spark, ["a b", "c", "d e f", None])
    assert rollup.commit(1, first, tokens, "words")
    changes = spark.createDataFrame(
        [(0, "a b c d", "host", None, False), (1, "c", "host", None, True), (9, "new one", "other", None, False)],
        "doc_id long, text string, source string, lang string, deleted boolean",
    )
    assert rollup.commit(2, changes, tokens, "words")
    assert not rollup.commit(2, changes, tokens, "words")
    assert not rollup.commit(1, first, tokens, "words")
    got = {(r.source, r.documents) for r in rollup.totals().collect()}
    assert got == {("host", 3), ("other", 1)}
    now = {r.source: r.tokens for r in rollup.totals().collect()}
    unknown = documents(spark, [None]).select(tokens).first()[0]
    assert now == {"host": 4 + 3 + unknown, "other": 2}


def test_broken_batch_is_written_anew(spark, scratch_dir, monkeypatch):
    rollup = token_counts.TokenRollup(spark, f"{scratch_dir}/rollup")
    docs = documents(spark, ["a b", "c"])
    rollup.commit(1, docs, F.lit(2).cast("long"), "words")
    revised = docs.where("doc_id = 0")
    path = rollup._path

    def stop(table, batch=None):
        if table == "differences" and batch == 2 and stop.calls:
            raise RuntimeError("stopped between the two writes")
        stop.calls += table == "differences"
        return path(table, batch)

    stop.calls = 0
    monkeypatch.setattr(rollup, "_path", stop)
    with pytest.raises(RuntimeError):
        rollup.commit(2, revised, F.lit(5).cast("long"), "words")
    monkeypatch.setattr(rollup, "_path", path)
    assert rollup.commit(2, revised, F.lit(5).cast("long"), "words")
    assert [(r.documents, r.tokens) for r in rollup.totals().collect()] == [(2, 7)]


def test_repeated_rows_of_a_document_count_once(spark, scratch_dir):
    rollup = token_counts.TokenRollup(spark, f"{scratch_dir}/rollup")
    tokens = F.size(F.split("text", " ")).cast("long")
    docs = documents(spark, ["a b", "c"])
    numberless = documents(spark, ["x y z"]).withColumn("doc_id", F.lit(None).cast("long"))
    rollup.commit(1, docs.union(docs).union(numberless).union(numberless), tokens, "words")
    assert [(r.documents, r.tokens) for r in rollup.totals().collect()] == [(4, 9)]
    withdrawn = docs.withColumn("deleted", F.lit(True)).union(docs.withColumn("deleted", F.lit(False)))
    rollup.commit(2, withdrawn, tokens, "words")
    assert [(r.documents, r.tokens) for r in rollup.totals().collect()] == [(2, 6)]
