"""Dense row numbering without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task,
and a window partitioned by a skewed key (for example the blank phone number
shared by every unreadable number) does the same for that key. Here rows are
range-partitioned on the full (total) sort key instead, so even one hot group
is split across many tasks; each task numbers its rows locally and a
per-partition offset table, one row per partition, turns local positions into
global ones.

Range partitioning samples its input to pick bounds, and the sample is seeded
per RDD, so two reads of the same plan can split rows differently. The ranged
rows are therefore materialised once with a reliable ``checkpoint()`` (in the
shared ``spark.checkpoint.dir``) and both the offsets and the numbering read
that one copy; a lost executor re-reads the checkpoint instead of re-sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcomart.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..N following ``order_by``.

    ``order_by`` must be a total order (end it with a unique key) so the
    numbering is deterministic and a recomputed partition after a lost
    executor gets the same numbers. The partition count is fixed explicitly
    so the offsets computed from one read of the shuffle match the other.
    """
    n = _partitions(df, num_partitions)
    checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = (
        ordered.withColumn("_seq_id", F.monotonically_increasing_id())
        .withColumn("_seq_part", F.shiftrightunsigned("_seq_id", _LOCAL_BITS))
        .withColumn("_seq_local", F.col("_seq_id").bitwiseAND(F.lit(_LOCAL_MASK)))
        .checkpoint(eager=True)
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    counts = tagged.groupBy("_seq_part").agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_seq_part", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_seq_part")
        .withColumn(name, (F.col("_seq_offset") + F.col("_seq_local") + 1).cast("bigint"))
        .drop("_seq_id", "_seq_part", "_seq_local", "_seq_offset")
    )


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    rank_name: str,
    size_name: str | None = None,
    groups_bounded: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_name`` = 1..group size within each group, following
    ``order_by`` (which with ``group_cols`` must be a total order), and
    optionally ``size_name`` = the group's row count.

    Group start positions come from a partial aggregate, so a hot group is
    pre-aggregated on the map side. ``groups_bounded`` marks a small, known
    number of groups (for example one per source feed), whose start table is
    then broadcast. Otherwise the start table is joined back with hot groups
    salted (see :func:`_join_starts`), so no group lands in one task.
    """
    n = _partitions(df, num_partitions)
    numbered = number_rows(df, [*group_cols, *order_by], "_grp_pos", n)
    starts = numbered.groupBy(*group_cols).agg(
        F.min("_grp_pos").alias("_grp_start"), F.count(F.lit(1)).alias("_grp_size")
    )
    if groups_bounded:
        out = numbered.join(F.broadcast(starts), list(group_cols))
    else:
        out = _join_starts(numbered, starts, list(group_cols), n)
    out = out.withColumn(rank_name, (F.col("_grp_pos") - F.col("_grp_start") + 1).cast("int"))
    if size_name:
        out = out.withColumn(size_name, F.col("_grp_size").cast("int"))
    return out.drop("_grp_pos", "_grp_start", "_grp_size")


def _join_starts(numbered: DataFrame, starts: DataFrame, group_cols: list[str], partitions: int) -> DataFrame:
    """Join each row to its group's start with hot groups split.

    A group is hot when it holds more than twice the average rows per
    partition, so there are at most ``partitions / 2`` hot groups and their
    table is safe to broadcast. A hot group's rows are spread over
    ``ceil(size / average)`` salt values (by position) and its single start
    row is repeated once per salt value -- at most ``partitions`` extra rows
    in all -- so the join splits the group across that many tasks.
    """
    total = starts.agg(F.sum("_grp_size")).first()[0] or 0
    average = max(total // partitions, 1)
    hot = F.broadcast(
        starts.where(F.col("_grp_size") > 2 * average).select(
            *group_cols, F.ceil(F.col("_grp_size") / F.lit(average)).cast("int").alias("_salts")
        )
    )
    left = numbered.join(hot, group_cols, "left").withColumn(
        "_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(F.col("_grp_pos"), F.col("_salts")))
    )
    right = starts.join(hot, group_cols, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col("_salts") - 1)
            )
        ),
    )
    return left.join(right.drop("_salts"), [*group_cols, "_salt"]).drop("_salts", "_salt")


def number_by_unique_key(
    df: DataFrame,
    key: str,
    name: str,
    group: str | None = None,
    group_order: Sequence | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``name`` = 1..N in the order (``group`` in ``group_order``, then
    ``key``), where ``key`` is a non-null integer unique within each group.

    When every group's keys are exactly 1..n (minimum 1 and maximum equal to
    the row count -- with unique keys nothing else fits), a row's position is
    its key plus the row counts of the groups before it: one small aggregate,
    no shuffle of the rows. Otherwise this falls back to :func:`number_rows`.
    ``group_order`` lists the group values in order (a short list).
    ``keys_from`` is a cheaper frame with the same (group, key) rows to take
    the statistics from, so the check does not compute ``df`` itself."""
    keys = [F.lit(0).alias("_g")] if group is None else [F.col(group).alias("_g")]
    stats = (df if keys_from is None else keys_from).groupBy(*keys).agg(
        F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(F.lit(1)).alias("n")
    ).collect()  # one row per group: a handful
    order = [0] if group is None else list(group_order or sorted(r._g for r in stats))
    by_group = {r._g: r for r in stats}
    dense = all(r.lo == 1 and r.hi == r.n for r in stats) and set(by_group) <= set(order)
    if not dense:
        return number_rows(df, ([group] if group else []) + [key], name)
    offsets, running = [], 0
    for g in order:
        offsets.append((g, running))
        running += by_group[g].n if g in by_group else 0
    if group is None:
        return df.withColumn(name, F.col(key).cast("bigint"))
    offset = F.create_map(*[F.lit(x) for g, o in offsets for x in (g, o)])
    return df.withColumn(name, (F.element_at(offset, F.col(group)) + F.col(key)).cast("bigint"))
