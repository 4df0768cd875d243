"""The workload's composite DataFrames over one set of raw tables.

Every property builds a lazy plan; nothing runs until an action. Jobs and
analyses share these definitions, so each rule (normalisation, survivorship,
week assignment, threshold) has exactly one implementation.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from telcomart.config import DEFAULT_THRESHOLD
from telcomart.operators import subscribers as subs
from telcomart.operators import usage
from telcomart.sources.tables import RawTables


class Workload:
    """Lazily composed plans over the raw tables in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, threshold=DEFAULT_THRESHOLD, tables: RawTables | None = None):
        self.spark = spark
        self.tables = tables or RawTables(spark, source_dir)
        self.threshold = threshold

    # -- subscribers -------------------------------------------------------
    @cached_property
    def feed_frames(self):
        return self.tables.feed_frames()

    @cached_property
    def standard(self) -> DataFrame:
        """Conformed feed rows (with ``source_order``)."""
        return subs.standardize_subscribers(self.feed_frames)

    @cached_property
    def masters(self) -> DataFrame:
        return subs.master_rows(self.standard)

    @cached_property
    def dimension(self) -> DataFrame:
        return self.masters.select(*subs.DIMENSION_COLUMNS)

    @cached_property
    def audit(self) -> DataFrame:
        return subs.master_audit(self.standard)

    # -- usage -------------------------------------------------------------
    @cached_property
    def usage_union(self) -> DataFrame:
        return usage.usage_event_union(self.tables.export_frames())

    @cached_property
    def lookup(self) -> DataFrame:
        return self.tables.lookup()

    @cached_property
    def events(self) -> DataFrame:
        return usage.clean_usage_events(self.usage_union, self.lookup)

    @cached_property
    def unlabelled_events(self) -> DataFrame:
        """Events without type labels, for work that does not need them."""
        return usage.unlabelled_usage_events(self.usage_union)

    @cached_property
    def weekly(self) -> DataFrame:
        return usage.weekly_usage_totals(self.events)

    def qualifying(self, threshold=None) -> DataFrame:
        return usage.qualifying_weeks(self.weekly, self.threshold if threshold is None else threshold)

    def enriched_fact(self, threshold=None) -> DataFrame:
        """Qualifying weeks with a master: fact columns plus the master's
        names, without ``fact_id``; revenue still in the wide type."""
        return usage.qualifying_with_masters(self.qualifying(threshold), self.dimension)

    def fact(self, threshold=None) -> DataFrame:
        """The stored fact layout, numbered 1..N by number and week."""
        rows = self.enriched_fact(threshold).drop("first_name", "last_name")
        return usage.stored_fact(usage.number_fact(rows))

    def fact_rows(self, threshold=None) -> DataFrame:
        """Fact rows without ``fact_id`` (for aggregations that ignore it).

        Revenue is rounded to two decimals like the stored fact but kept in
        the wide type, so summaries never fail on a subscriber-week too
        large for the stored column (the stored fact's check reports those).
        """
        return self.enriched_fact(threshold).select(
            "cell_phone_number_fk",
            "reporting_date",
            "total_revenue",
            "total_call_count",
            "total_sms_count",
            "region",
        )
