"""Incremental merges into stored tables.

Late usage: weekly totals are additive, so the stored state is one part per
delivery, each holding that delivery's own totals. A subscriber-week's total is
the sum over the parts. Applying a delivery again replaces its part, so a retry
or a corrected delivery never counts twice. Only the weeks a delivery touches
are rewritten in the fact. Rows that stay keep their ``fact_id``; new rows get
ids above the current maximum.

New subscriber rows: the audit table and the dimension are stored in buckets of
numbers. A delivery rewrites the buckets of the numbers it touches, and only
those numbers get a new master; all other buckets keep their files.

Each merge is one publication: a run that stops leaves the tables, ids
included, as they were, and running it again starts from there.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcomart.config import DEFAULT_THRESHOLD, FeedSpec
from telcomart.operators import subscribers as subs, usage
from telcomart.operators.sequence import number_rows
from telcomart.plans.warehouse import Warehouse
from telcomart.session import checkpoint_dir
from telcomart.sources.tables import RawTables

log = logging.getLogger("telcomart")

WEEKLY, FACT, AUDIT, DIMENSION = "weekly_totals", "fact", "audit", "dimension"
_KEY = ["cell_phone_number", "week_end_date"]
#: The part of the weekly totals that the initial load wrote.
INITIAL = "initial"


def _frozen(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _weekly_of(tables: RawTables, frames) -> DataFrame:
    events = usage.clean_usage_events(usage.usage_event_union(frames), tables.lookup())
    return usage.weekly_usage_totals(events)


def _sum_parts(parts: DataFrame) -> DataFrame:
    """Weekly totals over all deliveries."""
    sums = [F.sum(c).alias(c) for c in ("total_revenue", "event_count", "call_count", "sms_count")]
    return parts.groupBy(*_KEY).agg(*sums)


def _fact_of(weekly: DataFrame, dimension: DataFrame, threshold) -> DataFrame:
    qualifying = usage.qualifying_weeks(weekly, threshold)
    return usage.qualifying_with_masters(qualifying, dimension).drop("first_name", "last_name")


def load_usage(tables: RawTables, wh: Warehouse, dimension: DataFrame, frames, threshold=DEFAULT_THRESHOLD) -> None:
    """Initial load: totals and fact from ``frames``, replacing all earlier
    deliveries."""
    weekly = _frozen(_weekly_of(tables, frames))
    fact = usage.stored_fact(usage.number_fact(_fact_of(weekly, dimension, threshold)))
    with wh.publication() as new:
        new.overwrite(WEEKLY, weekly.withColumn("delivery", F.lit(INITIAL)), "delivery")
        new.overwrite(FACT, fact, "reporting_date")


def read_fact(wh: Warehouse) -> DataFrame:
    return wh.read(FACT).select(*usage.FACT_COLUMNS)


def merge_late_usage(
    tables: RawTables, wh: Warehouse, dimension: DataFrame, late_frames, delivery: str, threshold=DEFAULT_THRESHOLD
) -> dict:
    """Merge a late usage delivery into the stored weekly totals and fact.

    ``delivery`` identifies it: merging the same one again, after a stop or
    with corrected rows, replaces what it added before.

    Returns counts of the delivery's subscriber-weeks and of inserted and
    deleted fact rows."""
    late = _frozen(_weekly_of(tables, late_frames))
    parts = wh.read(WEEKLY)
    before = parts.where(F.col("delivery") == delivery)
    touched = late.select("week_end_date").union(before.select("week_end_date")).distinct()
    weeks = [r[0] for r in touched.collect()]  # the calendar weeks of one delivery
    others = parts.where((F.col("delivery") != delivery) & F.col("week_end_date").isin(weeks)).drop("delivery")
    rows = _fact_of(_sum_parts(others.unionByName(late)), dimension, threshold)

    fact_key = ["cell_phone_number_fk", "reporting_date"]
    old_fact = read_fact(wh).where(F.col("reporting_date").isin(weeks))
    ids = old_fact.select(*fact_key, "fact_id")
    kept = rows.join(ids, fact_key)
    last_id = read_fact(wh).agg(F.coalesce(F.max("fact_id"), F.lit(0))).first()[0]
    added = number_rows(rows.join(ids, fact_key, "left_anti"), fact_key, "fact_id").withColumn(
        "fact_id", F.col("fact_id") + last_id
    )
    new_fact = _frozen(usage.stored_fact(kept.unionByName(added)))
    counts = {
        "touched": late.count(),
        "inserted": new_fact.join(ids, fact_key, "left_anti").count(),
        "deleted": ids.join(new_fact, fact_key, "left_anti").count(),
    }
    with wh.publication() as new:
        new.replace_parts(FACT, new_fact, weeks)
        new.replace_parts(WEEKLY, late.withColumn("delivery", F.lit(delivery)), [delivery])
    log.info("late usage merge: %s", counts)
    return counts


# -- subscriber deliveries -----------------------------------------------------

#: Buckets of numbers. All rows without a number share one more, ``NUMBERLESS``.
BUCKETS, NUMBERLESS = 32, -1


def _bucketed(rows: DataFrame, spread_by: str) -> DataFrame:
    """``rows`` with their ``bucket``, dealt out so that each bucket is written
    by a few tasks and the one without numbers, which can be very large, by all."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.col("cell_phone_number")
    bucket = F.when(number == "", F.lit(NUMBERLESS)).otherwise(F.pmod(F.hash(number), F.lit(BUCKETS)))
    share = F.when(F.col("bucket") == NUMBERLESS, tasks).otherwise(-(-tasks // BUCKETS))
    slice_ = F.pmod(F.hash(spread_by), share)
    return rows.withColumn("bucket", bucket.cast("int")).repartition(F.col("bucket"), slice_)


def load_subscribers(wh: Warehouse, frames) -> None:
    """Initial load of the audit table and dimension."""
    standard = subs.standardize_subscribers(frames)
    audit = subs.master_audit(standard).withColumn("delivery", F.lit(INITIAL))
    with wh.publication() as new:
        stored = new.overwrite(AUDIT, _bucketed(audit, "unique_id"), "bucket")
        new.overwrite(DIMENSION, _bucketed(subs.masters_from_audit(stored), "cell_phone_number"), "bucket")


def read_dimension(wh: Warehouse) -> DataFrame:
    return wh.read(DIMENSION).select(*subs.DIMENSION_COLUMNS)


def _priorities(feeds: Sequence[FeedSpec]):
    names = [F.lit(x) for spec in feeds for x in (spec.name, spec.priority)]
    orders = [F.lit(x) for i, spec in enumerate(feeds) for x in (spec.name, i)]
    return F.create_map(*names), F.create_map(*orders)


def merge_subscriber_delivery(wh: Warehouse, delivery_frames, feeds: Sequence[FeedSpec], delivery: str) -> dict:
    """Add a feed delivery to the audit table and re-decide masters only for
    the numbers it touches.

    ``delivery`` identifies it: merging the same one again replaces the rows
    it added before.

    Within a source, ``unique_id`` follows arrival order (earlier loads
    first, then file order), so it stands in for the file position in the
    survivorship order."""
    now = wh.snapshot()
    stored = now.read(AUDIT)
    others = F.col("delivery") != delivery
    max_id = stored.where(others).agg(F.coalesce(F.max("unique_id"), F.lit(0))).first()[0]
    delivered = number_rows(
        subs.standardize_subscribers(delivery_frames), ["source_order", "line_no"], "_n"
    ).select(
        (F.col("_n") + F.lit(max_id)).alias("unique_id"),
        *[c for c in subs.AUDIT_COLUMNS if c not in ("unique_id", "is_master_record")],
        F.lit(False).alias("is_master_record"),
        F.lit(delivery).alias("delivery"),
    )
    delivered = _frozen(_bucketed(delivered, "unique_id"))
    replaced = stored.where(~others)
    keys = ["bucket", "cell_phone_number"]
    touched = _frozen(delivered.select(*keys).union(replaced.select(*keys)).distinct())
    buckets = [r[0] for r in touched.select("bucket").distinct().collect()]  # at most all buckets
    touched = touched.select("cell_phone_number")
    audit = stored.where(others & F.col("bucket").isin(buckets))
    affected = audit.join(touched, "cell_phone_number", "left_semi").unionByName(delivered)
    priority, order = _priorities(feeds)
    ranked = affected.select(
        "*",
        F.try_element_at(priority, F.col("source_system_name")).alias("source_priority"),
        F.try_element_at(order, F.col("source_system_name")).alias("source_order"),
        F.col("unique_id").alias("line_no"),
    )
    winners = subs.master_rows(ranked).select(F.col("line_no").alias("unique_id"), F.lit(True).alias("_win"))
    reflagged = affected.drop("is_master_record").join(winners, "unique_id", "left").select(
        *[c for c in stored.columns if c != "is_master_record"],
        F.coalesce(F.col("_win"), F.lit(False)).alias("is_master_record"),
    )
    untouched = audit.join(touched, "cell_phone_number", "left_anti")
    masters = now.read(DIMENSION).where(F.col("bucket").isin(buckets))
    kept = masters.join(touched, "cell_phone_number", "left_anti").select(*subs.DIMENSION_COLUMNS)
    with wh.publication() as new:
        rows = untouched.unionByName(reflagged)
        new.replace_parts(AUDIT, _bucketed(rows, "unique_id"), buckets)
        decided = new.read(AUDIT).where(F.col("bucket").isin(buckets)).join(touched, "cell_phone_number", "left_semi")
        changed = kept.unionByName(subs.masters_from_audit(decided))
        new.replace_parts(DIMENSION, _bucketed(changed, "cell_phone_number"), buckets)
    counts = {"delivered": delivered.count(), "touched_numbers": touched.count()}
    log.info("subscriber delivery merge: %s", counts)
    return counts
