"""Languages of made-up texts, alone and mixed, held out from the fit."""

import random

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telcomart.llm import language_mixture
from telcomart.llm.text import words
from telcomart.session import checkpoint_dir

SYLLABLES = {"aa": "ka no mi ru to se ha", "bb": "ster ung lich kel ver ge", "cc": "ção é ria dos que mar"}
LAYOUT = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType())]
)


def text(lang, seed, n):
    rng = random.Random(seed)
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


def test_single_and_mixed_texts(spark):
    checkpoint_dir(spark)
    rows = [(i, text(lang, i, 40), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "ka no", None), (None, "ka", "bb")], LAYOUT)
    model = language_mixture.fit(docs, F.lit(True))
    assert model.languages == sorted(SYLLABLES)
    few = [("aa", 40), ("bb", 40), ("cc", 40), ("aa", 1), ("bb", 3000)]
    asked = [text(lang, 1000 + i, n) for i, (lang, n) in enumerate(few)]
    asked += [text("aa", 7, 60) + "\n" + text("cc", 8, 30), None, "", " 12 + 3!", "一"]
    new = spark.createDataFrame([(i, t, None) for i, t in enumerate(asked)], LAYOUT).withColumn("score", F.lit(9))
    found = [r.f for r in new.select("doc_id", language_mixture.language_column(model).alias("f")).orderBy("doc_id").collect()]
    assert [f.lang for f in found[:5]] == [lang for lang, _ in few]
    assert all(len(f.languages) == 1 for f in found[:5])
    assert found[3].score < found[0].score <= 1
    mixed = {p.lang: p.share for p in found[5].languages}
    assert set(mixed) == {"aa", "cc"} and abs(mixed["aa"] - 2 / 3) < 0.05 and found[5].lang == "aa"
    assert [(f.lang, f.score, f.languages) for f in found[6:9]] == [("und", 0, [])] * 3
    assert found[9].lang in SYLLABLES and 0 <= found[9].score <= 1
    nobody = language_mixture.fit(docs.limit(0), F.lit(True))
    assert {r[0] for r in new.select(language_mixture.language_column(nobody)["lang"]).collect()} == {"und"}


def test_likelihood_counts_the_ngrams_of_each_word():
    table = np.random.default_rng(1).random((language_mixture.CELLS, 2))
    model = language_mixture.LanguageModel(["x", "y"], np.log(table))
    found = words("One two, un 3 ñandú".encode())
    alone = np.concatenate([model.word_scores([w]) for w in found])
    assert np.allclose(model.word_scores(found), alone)
    for word, score in zip(found, alone):
        padded = b" " + word + b" "
        grams = [padded[i : i + n] for n in language_mixture.LENGTHS for i in range(len(padded) - n + 1)]
        hashed = [(int.from_bytes(g) + len(g)) * 0x9E3779B97F4A7C15 % 2**64 >> 40 for g in grams]
        cells = [h % language_mixture.CELLS for h in hashed]
        assert np.allclose(score, np.log(table[cells]).sum(axis=0) / len(language_mixture.LENGTHS))
