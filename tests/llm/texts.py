"""Small documents made up for these tests, with the odd cases of real ones."""

import random
import re

from pyspark.sql import types as T

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioubcdlmnrst", k=rng.randint(2, 8))) for _ in range(n))


def documents(spark, texts, source="host", columns=()):
    """One document per text, numbered from 0, in the documents' columns."""
    rows = [(i, t, None, source, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).select("*", *columns)
