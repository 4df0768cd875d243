"""Connected components of links that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hook(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to its smallest one, then each
    node and its smaller neighbours to the smallest of those."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return small.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(a, b) for every linked node a but the smallest, b, of its component.

    ``links`` has columns a and b. Nodes hook onto smaller ones until every
    component is a star; the number of passes grows with the logarithm of the
    longest path. Each pass is checkpointed.
    """
    stars = (
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ).checkpoint()
    before = _fingerprint(stars)
    while before[0]:
        stars = _hook(stars).checkpoint()
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return stars
