"""Token totals that are kept up to date by adding signed changes.

Documents arrive in numbered batches of changes. Each batch adds signed rows
to a ledger of document counts and one small table of differences per source,
language and tokenizer; the totals are the sum of the differences, so no
earlier text is ever read again. A batch that was committed is skipped when it
comes again, and one that broke off is written anew.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcomart.llm.text import byte_groups

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ("source", "lang", "tokenizer")
_LEDGER = "doc_id bigint, source string, lang string, tokenizer string, tokens bigint, documents bigint, batch int"
_TOTALS = "source string, lang string, tokenizer string, documents bigint, tokens bigint, batch int"


@lru_cache(1)
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def token_counter(spark: SparkSession, path: str | None = None):
    """Function from a text column to its number of tokens (null: 0).

    ``path`` is a file of byte-pair ranks (default: in the folder that
    TOKENIZER_DIR names). It is read where the query is built.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def count(column: pa.Array) -> pa.Array:
        encode = _encoding(ranks.value).encode_ordinary
        return pa.array([len(encode(t.decode())) for group in byte_groups(column) for t in group], pa.int64())

    return F.arrow_udf(count, "bigint")


class TokenRollup:
    """Ledger and differences under the folder ``root`` on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, table: str, batch: int | None = None) -> str:
        return f"{self.root}/{table}" + (f"/batch={batch}" if batch is not None else "")

    def _exists(self, path: str) -> bool:
        file = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return file.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(file)

    def _read(self, table: str, schema: str) -> DataFrame:
        if not self._exists(self._path(table)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(table))

    def is_committed(self, batch: int) -> bool:
        """Spark marks the differences, which are written last, when whole."""
        return self._exists(self._path("differences", batch) + "/_SUCCESS")

    def commit(self, batch: int, changes: DataFrame, tokens: Column, tokenizer: str) -> bool:
        """Apply one batch of changes; False if it was applied before.

        ``changes`` holds doc_id, text, source, lang and optionally ``deleted``.
        A row replaces what is known of its document for this tokenizer, or
        withdraws it where ``deleted``. Of several rows of a document in one
        batch one counts: a deletion if there is any, else the one of most tokens.
        Rows without doc_id are plain additions.
        Batches are committed one after another, in ascending order.
        """
        if self.is_committed(batch):
            return False
        deleted = F.coalesce("deleted", F.lit(False)) if "deleted" in changes.columns else F.lit(False)
        new = changes.select(
            "doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), tokens.alias("tokens"), deleted.alias("deleted")
        )
        # Texts are counted where they are read; only the counts are grouped.
        row = F.max(F.struct("deleted", "tokens", *KEYS)).alias("row")
        once = new.where("doc_id IS NOT NULL").groupBy("doc_id").agg(row).select("doc_id", "row.*")
        new = once.unionByName(new.where("doc_id IS NULL"))
        earlier = self._read("ledger", _LEDGER).where((F.col("batch") < batch) & (F.col("tokenizer") == tokenizer))
        added = new.where(~F.col("deleted")).select(*_names(_LEDGER)[:5], F.lit(1).cast("long").alias("documents"))
        rows = added
        if not earlier.isEmpty():
            # What still stands of the documents that this batch touches.
            known = (
                earlier.join(changes.select("doc_id").distinct(), "doc_id", "left_semi")
                .groupBy("doc_id", *KEYS)
                .agg(F.sum("tokens").alias("tokens"), F.sum("documents").alias("documents"))
                .where("documents <> 0 OR tokens <> 0")
            )
            rows = added.unionByName(
                known.select("doc_id", *KEYS, (-F.col("tokens")).alias("tokens"), (-F.col("documents")).alias("documents"))
            )
        rows.write.mode("overwrite").parquet(self._path("ledger", batch))
        written = self.spark.read.schema(_LEDGER.rpartition(",")[0]).parquet(self._path("ledger", batch))
        differences = written.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        differences.write.mode("overwrite").parquet(self._path("differences", batch))
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer."""
        summed = self._read("differences", _TOTALS).groupBy(*KEYS).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
        )
        return summed.where("documents <> 0 OR tokens <> 0")


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]
