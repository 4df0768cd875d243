"""Runnable jobs: each takes a session and the folder holding the raw tables
and returns a DataFrame.

Jobs that publish tables (bronze, audit, dimension, fact, report, exports)
write to the warehouse folder (see :mod:`telcomart.session`) and return what
they stored. Analyses return lazy DataFrames over the same shared plans.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcomart.config import (
    COLUMN_LIMITS,
    DEFAULT_SWEEP_THRESHOLDS,
    REVENUE_PRECISION,
    REVENUE_SCALE,
    USAGE_COLUMN_KEYWORDS,
    ExportSpec,
)
from telcomart.functions.dates import parse_day_month_year, week_end, week_start, with_event_time
from telcomart.functions.headers import clean_header_names
from telcomart.functions.numbers import coerce_revenue, revenue_readable
from telcomart.functions.phone import normalize_msisdn
from telcomart.operators import campaign, deliveries, forecast, quality, reporting, subscribers as subs, tracing, usage
from telcomart.plans import merge, refresh
from telcomart.plans.warehouse import Warehouse, require_empty
from telcomart.session import checkpoint_dir, run_folder
from telcomart.sources.tables import RawTables
from telcomart.streaming import delivery_stream, usage_stream
from telcomart.workload import Workload


def _distinct_values(frames: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Distinct values of the given columns of several tables, as
    ``raw_value`` (null included once)."""
    parts = [df.select(F.col(c).cast("string").alias("raw_value")) for df, cols in frames for c in cols]
    return reduce(DataFrame.unionByName, parts).distinct()


# -- scalar rules over the raw values ------------------------------------------

def normalize_msisdn_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw mobile number in the feeds and usage exports with
    its ten-digit national form."""
    w = Workload(spark, source_dir)
    frames = [(df, [spec.source("cell_phone_number")]) for spec, df in w.feed_frames]
    for spec, df in w.tables.export_frames():
        frames.append((df, [usage.resolve_usage_columns(df.columns, spec.table)["cell_phone_number"]]))
    values = _distinct_values(frames)
    return values.select("raw_value", normalize_msisdn("raw_value").alias("cell_phone_number"))


def parse_subscriber_date_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct birth and activation date text of the feeds, parsed."""
    w = Workload(spark, source_dir)
    frames = []
    for spec, df in w.feed_frames:
        cols = [spec.source(a) for a in ("date_of_birth", "sim_activation_date") if spec.source(a)]
        frames.append((df, cols))
    values = _distinct_values(frames)
    return values.select("raw_value", parse_day_month_year("raw_value").alias("parsed_date"))


def _usage_column_values(w: Workload, canonical: str) -> DataFrame:
    frames = []
    for spec, df in w.tables.export_frames():
        frames.append((df, [usage.resolve_usage_columns(df.columns, spec.table)[canonical]]))
    return _distinct_values(frames)


def parse_usage_timestamp_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct usage time text, parsed day first."""
    values = _usage_column_values(Workload(spark, source_dir), "usage_event_date_time")
    return with_event_time(values, "raw_value")


def coerce_usage_revenue_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct usage revenue text as an exact amount, and whether it
    was readable."""
    values = _usage_column_values(Workload(spark, source_dir), "usage_event_revenue")
    return values.select(
        "raw_value",
        coerce_revenue("raw_value").alias("revenue"),
        revenue_readable("raw_value").alias("readable"),
    )


def usage_week_bound_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calendar date with a readable usage event and its reporting
    week."""
    w = Workload(spark, source_dir)
    dates = (
        with_event_time(w.usage_union.select("date_time_raw"), "date_time_raw")
        .select(F.col("event_time").cast("date").alias("event_date"))
        .where(F.col("event_date").isNotNull())
        .distinct()
    )
    return dates.select(
        "event_date",
        week_start("event_date").alias("week_start_date"),
        week_end("event_date").alias("week_end_date"),
    )


def classify_event_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each event type marked as call, SMS, both or neither."""
    return usage.classify_event_types(Workload(spark, source_dir).lookup)


# -- subscribers ---------------------------------------------------------------

def standardize_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three feeds in one schema, before de-duplication."""
    return Workload(spark, source_dir).standard.select(*subs.STANDARD_COLUMNS)


def survivorship_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feed row's rank within its number in master-selection order."""
    return subs.survivorship_rank(Workload(spark, source_dir).standard)


def master_audit_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """All feed rows, standardised, with exactly one master per number."""
    return Workload(spark, source_dir).audit


def subscriber_dimension_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The master record of every number."""
    return Workload(spark, source_dir).dimension


def duplicate_number_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where rows sharing a number disagree."""
    return subs.duplicate_number_conflicts(Workload(spark, source_dir).standard)


def region_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw region spellings among masters and which fold together."""
    return subs.region_spelling_variants(Workload(spark, source_dir).dimension)


def region_alias_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region spellings that probably name one place, since the same
    subscribers use both; marketing decides what to merge."""
    pairs = refresh.materialize(subs.region_spelling_pairs(Workload(spark, source_dir).standard))
    return subs.region_alias_suggestions(pairs)


def numberless_subscriber_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows without a number and the subscriber they belong to."""
    return subs.numberless_subscriber_matches(Workload(spark, source_dir).standard)


# -- usage ---------------------------------------------------------------------

def usage_event_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both usage exports in one canonical text layout."""
    return Workload(spark, source_dir).usage_union


def clean_usage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usage event cleaned and labelled."""
    return Workload(spark, source_dir).events


def weekly_usage_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, events, calls and SMS per number per week."""
    return Workload(spark, source_dir).weekly


def qualifying_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriber-weeks reaching the threshold, before master matching."""
    return Workload(spark, source_dir).qualifying()


def unmatched_qualifying_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Qualifying weeks dropped from the fact for lack of a master."""
    w = Workload(spark, source_dir)
    return usage.unmatched_qualifying(w.qualifying(), w.dimension)


def qualifying_subscriber_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly fact of qualifying subscribers with a master."""
    return Workload(spark, source_dir).fact()


def weekly_subscriber_report_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten-column weekly report."""
    return reporting.weekly_report_from_enriched(Workload(spark, source_dir).enriched_fact())


def report_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each report row's position in the exported order."""
    report = reporting.weekly_report_from_enriched(Workload(spark, source_dir).enriched_fact())
    return reporting.report_positions(report)


def weekly_qualification_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week: subscribers qualified, revenue, calls, SMS."""
    w = Workload(spark, source_dir)
    return reporting.weekly_qualification_summary(w.fact_rows(), w.threshold)


def revenue_by_date_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Qualifying revenue by week and region (the pivot's cells)."""
    return reporting.revenue_by_date_region(Workload(spark, source_dir).fact_rows())


def subscriber_campaign_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per qualifying subscriber: weeks qualified and totals."""
    w = Workload(spark, source_dir)
    return reporting.subscriber_campaign_summary(w.fact_rows(), w.dimension)


def threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Qualifying subscriber-weeks and revenue per week at several
    thresholds."""
    w = Workload(spark, source_dir)
    dim = w.dimension.select("cell_phone_number")
    with_masters = w.weekly.join(dim, "cell_phone_number", "inner").select(
        F.col("week_end_date").alias("reporting_date"), "total_revenue"
    )
    return reporting.threshold_sweep(with_masters, DEFAULT_SWEEP_THRESHOLDS)


def masters_without_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Masters with no dated usage event in either export."""
    w = Workload(spark, source_dir)
    # One row per number with a dated event; the partial aggregate collapses
    # hot numbers before the join, and the filter on the aggregate is not
    # pushed into the scan.
    active = (
        w.unlabelled_events.groupBy("cell_phone_number")
        .agg(F.count("event_time").alias("_dated"))
        .where(F.col("_dated") > 0)
        .select("cell_phone_number")
    )
    return w.dimension.join(active, "cell_phone_number", "left_anti").select(
        "cell_phone_number", "source_system_name", "region", "sim_activation_date"
    )


def usage_delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every arrival of a usage delivery changed."""
    return deliveries.delivery_reconciliation(RawTables(spark, source_dir).table("usage_deliveries"))


# -- explaining the fact -------------------------------------------------------

def fact_event_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The usage events and the subscriber feed row behind every fact row."""
    w = Workload(spark, source_dir)
    fact = tracing.fact_with_masters(w.qualifying(), w.masters, subs.staged_feed_rows(w.feed_frames))
    return tracing.fact_event_lineage(fact, usage.unlabelled_usage_events(w.usage_union, carry=["revenue_raw"]))


def qualified_by_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriber-weeks that qualify only because events were sent again."""
    w = Workload(spark, source_dir)
    fact = w.fact_rows().withColumn("total_revenue", F.col("total_revenue").cast(usage.REVENUE_TYPE))
    exports = [spec.name for spec in w.tables.exports]
    return tracing.qualified_by_repeats(fact, w.unlabelled_events, exports, w.threshold)


def report_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the late export changes in the weekly fact published from the
    main export alone; both facts are checked and stored."""
    w = Workload(spark, source_dir)
    wh = _warehouse(spark, "report_corrections", source_dir)
    dim = refresh.checked_dimension(w.dimension, refresh.RunReport())
    main = [(spec, df) for spec, df in w.tables.export_frames() if spec.name == "main"]
    published = refresh.checked_fact(refresh.wide_fact(w.tables, dim, w.threshold, main), dim)
    wh.overwrite("published_fact", published)
    current = refresh.checked_fact(refresh.wide_fact(w.tables, dim, w.threshold), dim)
    wh.overwrite(refresh.FACT, current)
    return tracing.report_corrections(wh.read("published_fact"), wh.read(refresh.FACT), dim)


def next_week_qualifier_scores(
    spark: SparkSession, source_dir: str, target_week: date = date(2026, 4, 26)
) -> DataFrame:
    """Each subscriber's chance of qualifying in the week that ends on
    ``target_week``, a Sunday."""
    w = Workload(spark, source_dir)
    return forecast.next_week_scores(w.dimension, w.weekly, w.fact_rows(), target_week, w.threshold)


def campaign_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """The week after of subscribers just above and just below the threshold."""
    w = Workload(spark, source_dir)
    return campaign.campaign_effect(w.weekly, w.dimension, w.threshold)


def unreadable_revenue_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriber-weeks whose qualification unreadable revenue text decides."""
    w = Workload(spark, source_dir)
    events = usage.unlabelled_usage_events(w.usage_union, carry=["revenue_raw"])
    return campaign.unreadable_revenue_effect(events, w.dimension, w.threshold)


def campaign_period_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions in two campaign periods: the exports and the later deliveries.

    Each period has a warehouse of its own; SQL over both gives the result."""
    w = Workload(spark, source_dir)
    arrived = w.tables.table("usage_deliveries")
    counting = arrived.join(deliveries.current_arrivals(arrived), ["delivery_id", "arrival_no"], "left_semi")
    later = [(ExportSpec("deliveries", "usage_deliveries"), counting)]
    dim = refresh.checked_dimension(w.dimension, refresh.RunReport())
    databases = {}
    for period, frames in {"first": w.tables.export_frames(), "second": later}.items():
        wh = _warehouse(spark, f"campaign_periods/{period}", source_dir)
        fact = refresh.checked_fact(refresh.wide_fact(w.tables, dim, w.threshold, frames), dim)
        with wh.publication() as new:
            new.overwrite(refresh.DIMENSION, dim)
            new.overwrite(refresh.FACT, fact)
        wh.register()
        databases[period] = wh.database
    return spark.sql(campaign.PERIODS_SQL.format(**databases))


# -- headers -------------------------------------------------------------------

def clean_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """SQL-safe names for every column of every raw table (schema only)."""
    w = Workload(spark, source_dir)
    tables = [spec.table for spec in w.tables.feeds] + [spec.table for spec in w.tables.exports]
    tables.append(w.tables.lookup_table)
    rows = []
    for t in tables:
        names = w.tables.table(t).columns
        for i, (raw, clean) in enumerate(zip(names, clean_header_names(names, t)), start=1):
            rows.append((t, i, raw, clean))
    return spark.createDataFrame(
        rows, "table_name string, position int, raw_name string, clean_name string"
    )


def resolve_usage_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which column of each usage export supplies each required field."""
    w = Workload(spark, source_dir)
    rows = []
    for spec, df in w.tables.export_frames():
        chosen = usage.resolve_usage_columns(df.columns, spec.table)
        cleaned = dict(zip(df.columns, clean_header_names(df.columns, spec.table)))
        for canonical, _ in USAGE_COLUMN_KEYWORDS:
            rows.append((spec.table, canonical, cleaned[chosen[canonical]]))
    return spark.createDataFrame(rows, "table_name string, canonical_name string, source_column string")


# -- checks and quality --------------------------------------------------------

def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or repeated keys of the dimension and the type lookup."""
    w = Workload(spark, source_dir)
    return quality.duplicate_or_null_keys(w.dimension, "cell_phone_number", "dimension").unionByName(
        quality.duplicate_or_null_keys(w.lookup, "type_id", "usage_event_types")
    )


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose number is missing from the dimension."""
    w = Workload(spark, source_dir)
    return quality.missing_foreign_keys(w.fact(), w.dimension)


def column_limit_violations(audit: DataFrame, dimension: DataFrame, wide_fact: DataFrame) -> DataFrame:
    """Text-length and revenue-precision violations of the three stored
    tables; ``wide_fact`` carries revenue before it is narrowed."""
    return (
        quality.text_limit_violations(audit, "audit", F.col("unique_id"), COLUMN_LIMITS["audit"])
        .unionByName(
            quality.text_limit_violations(
                dimension, "dimension", F.col("cell_phone_number"), COLUMN_LIMITS["dimension"]
            )
        )
        .unionByName(quality.text_limit_violations(wide_fact, "fact", F.col("fact_id"), COLUMN_LIMITS["fact"]))
        .unionByName(
            quality.precision_violations(
                wide_fact, "fact", F.col("fact_id"), "total_revenue", REVENUE_PRECISION, REVENUE_SCALE
            )
        )
    )


def check_column_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored values longer than their declared lengths, or revenue beyond
    its precision, in the audit, dimension and fact tables."""
    w = Workload(spark, source_dir)
    wide_fact = usage.number_fact(w.enriched_fact().drop("first_name", "last_name"))
    return column_limit_violations(w.audit, w.dimension, wide_fact)


def feed_quality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: blank and non-standard numbers, unreadable dates, repeats."""
    w = Workload(spark, source_dir)
    return quality.feed_quality_counts(w.standard, [s.name for s in w.tables.feeds])


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows received and masters chosen per source, with a total row."""
    w = Workload(spark, source_dir)
    return quality.stage_row_counts(w.standard, w.masters, [s.name for s in w.tables.feeds])


def usage_quality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export and in total: counts of each kind of dirt in the usage."""
    w = Workload(spark, source_dir)
    events = usage.clean_usage_events(w.usage_union, w.lookup, with_readable=True)
    return quality.usage_quality_counts(events, [s.name for s in w.tables.exports])


def usage_key_skew(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten numbers with most usage events and their share."""
    return quality.usage_key_skew(Workload(spark, source_dir).unlabelled_events)


def usage_week_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events, revenue and numbers per export and week."""
    return quality.usage_week_coverage(Workload(spark, source_dir).unlabelled_events)


def repeated_usage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event ids delivered more than once and whether the copies agree."""
    return quality.repeated_usage_events(Workload(spark, source_dir).unlabelled_events)


def weekly_usage_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events, revenue and numbers per week and type label."""
    return quality.weekly_usage_by_type(Workload(spark, source_dir).events)


def approx_weekly_active_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active numbers per week."""
    return quality.approx_weekly_active_subscribers(Workload(spark, source_dir).unlabelled_events)


def approx_weekly_revenue_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 of subscriber weekly revenue per week."""
    return quality.approx_weekly_revenue_quantiles(Workload(spark, source_dir).weekly)


# -- publishing jobs -----------------------------------------------------------

#: The folder of the declared tables, which the publishing jobs share.
PUBLISHED = "warehouse"


def _warehouse(spark: SparkSession, job: str, source_dir: str) -> Warehouse:
    # Jobs over the published tables rebuild them from the raw ones.
    return Warehouse(spark, run_folder(spark, job, source_dir), rebuilt=job == PUBLISHED)


def stage_subscriber_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land each feed unchanged in its own bronze table (replacing the last
    load) and return the landed rows in the common raw layout."""
    w = Workload(spark, source_dir)
    wh = _warehouse(spark, PUBLISHED, source_dir)
    with wh.publication() as new:
        refresh.stage_feeds(w.tables, new)
    return refresh.staged_view(refresh.bronze_frames(w.tables, wh))


def master_audit_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the audit table (all rows, one master per number)."""
    w = Workload(spark, source_dir)
    wh = _warehouse(spark, PUBLISHED, source_dir)
    return refresh.store_audit(w.feed_frames, wh, refresh.RunReport())


def subscriber_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check and store the subscriber dimension; returns the stored rows."""
    w = Workload(spark, source_dir)
    wh = _warehouse(spark, PUBLISHED, source_dir)
    dim = refresh.checked_dimension(w.dimension, refresh.RunReport())
    return wh.overwrite(refresh.DIMENSION, dim)


def qualifying_subscriber_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check and store the weekly fact; returns the stored rows."""
    w = Workload(spark, source_dir)
    wh = _warehouse(spark, PUBLISHED, source_dir)
    dim = refresh.checked_dimension(w.dimension, refresh.RunReport())
    fact = refresh.checked_fact(refresh.wide_fact(w.tables, dim, w.threshold), dim)
    return wh.overwrite(refresh.FACT, fact)


def weekly_subscriber_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the weekly report (header row, report order; skipped when
    empty) and return the exported rows."""
    w = Workload(spark, source_dir)
    wh = _warehouse(spark, PUBLISHED, source_dir)
    return _exported_report(w, wh, refresh.REPORT)


def weekly_report_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the report with one sub-folder per reporting week, replacing
    the previous export, and return what was written (plus ``week``)."""
    w = Workload(spark, source_dir)
    wh = _warehouse(spark, PUBLISHED, source_dir)
    return _exported_report(w, wh, "report_by_week", by_week=True)


def _exported_report(w: Workload, wh: Warehouse, name: str, by_week: bool = False) -> DataFrame:
    rows = reporting.weekly_report_from_enriched(w.enriched_fact())
    with wh.publication() as new:
        if not refresh.publish_report(rows, new, refresh.RunReport(), name, by_week):
            return refresh.empty_report(w.spark, by_week)
    return refresh.read_report_export(w.spark, wh.path(name), by_week)


def full_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild bronze, audit, dimension, fact and report; returns each
    stored table's row count."""
    w = Workload(spark, source_dir)
    wh = _warehouse(spark, PUBLISHED, source_dir)
    result = refresh.full_refresh(w.tables, wh, w.threshold)
    return spark.createDataFrame(
        sorted(result.row_counts.items()), "table_name string, row_count bigint"
    )


def create_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the six warehouse tables when absent and list their columns."""
    w = Workload(spark, source_dir)
    wh = _warehouse(spark, PUBLISHED, source_dir)
    schemas = refresh.warehouse_schemas(w.tables)
    wh.create_tables(schemas)
    return spark.createDataFrame(
        wh.describe(list(schemas)), "table_name string, position int, column_name string, data_type string"
    )


# -- incremental merges --------------------------------------------------------

def late_usage_fact_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact from the main usage export, then merge the late export
    into it, rewriting only the weeks it touches; returns the merged fact
    (without ``fact_id``)."""
    w = Workload(spark, source_dir)
    wh = _warehouse(spark, "late_usage_fact_merge", source_dir)
    dim = refresh.checked_dimension(w.dimension, refresh.RunReport())
    frames = w.tables.export_frames()
    main = [(s, df) for s, df in frames if s.name == "main"]
    late = [(s, df) for s, df in frames if s.name != "main"]
    merge.load_usage(w.tables, wh, dim, main, w.threshold)
    merge.merge_late_usage(w.tables, wh, dim, late, "late export", w.threshold)
    return merge.read_fact(wh).drop("fact_id")


# -- streams -------------------------------------------------------------------

def usage_event_stream_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land both exports, as streams, into the cleaned silver event table."""
    w = Workload(spark, source_dir)
    wh = _warehouse(spark, "usage_event_stream_landing", source_dir)
    return usage_stream.land_events(spark, usage_stream.default_streams(source_dir), w.lookup, wh)


def usage_weekly_totals_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly usage totals kept current from the export streams."""
    w = Workload(spark, source_dir)
    wh = _warehouse(spark, "usage_weekly_totals_stream", source_dir)
    return usage_stream.maintain_weekly_totals(spark, usage_stream.default_streams(source_dir), w.lookup, wh)


def qualifying_fact_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Qualifying subscriber-weeks kept current from the export streams."""
    w = Workload(spark, source_dir)
    wh = _warehouse(spark, "qualifying_fact_stream", source_dir)
    checkpoint_dir(spark)
    dim = w.dimension.checkpoint(eager=True)
    return usage_stream.maintain_qualifying_fact(
        spark, usage_stream.default_streams(source_dir), w.lookup, dim, wh, w.threshold
    )


def usage_delivery_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact of both exports, kept current as usage deliveries arrive."""
    w = Workload(spark, source_dir)
    wh = _warehouse(spark, "usage_delivery_intake", source_dir)
    dim = wh.overwrite(delivery_stream.DIMENSION, refresh.checked_dimension(w.dimension, refresh.RunReport()))
    wh.overwrite(delivery_stream.EXPORT_TOTALS, w.weekly)
    wh.overwrite(delivery_stream.EXPORT_FACT, refresh.checked_fact(refresh.wide_fact(w.tables, dim, w.threshold), dim))
    arriving = usage_stream.table_pattern(source_dir, "usage_deliveries")
    landed = delivery_stream.land_deliveries(spark, arriving, w.lookup, wh)
    return delivery_stream.apply_deliveries(landed, wh, w.threshold)


def fact_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state of the weekly fact since the exports, to reproduce and
    explain reports that were handed out between usage deliveries."""
    w = Workload(spark, source_dir)
    wh = _warehouse(spark, "fact_history", source_dir)
    arrived = w.tables.table("usage_deliveries")
    history = refresh.materialize(deliveries.fact_history(w.weekly, arrived, w.lookup, w.dimension, w.threshold))
    row = F.concat_ws(" ", "cell_phone_number_fk", "reporting_date")
    require_empty(
        "fact revenue precision",
        quality.precision_violations(history, "fact_history", row, "total_revenue", REVENUE_PRECISION, REVENUE_SCALE),
    )
    return wh.overwrite("fact_history", history.withColumn("total_revenue", F.col("total_revenue").cast(usage.REVENUE_TYPE)))


def revenue_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The marketing pivot: one row per region, one column of qualifying
    revenue per reporting week (empty where a region had none)."""
    w = Workload(spark, source_dir)
    # Read for the weeks and again for the pivot: a row per week and region.
    cells = refresh.materialize(reporting.revenue_by_date_region(w.fact_rows()))
    # The pivot's columns: the fact's reporting weeks, a short list.
    weeks = [r[0] for r in cells.select("reporting_date").distinct().orderBy("reporting_date").collect()]
    return reporting.revenue_pivot(cells, weeks)


def weekly_qualification_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week: subscribers qualifying, newly qualifying, returning from
    the week before, and lapsing since the week before."""
    return reporting.weekly_qualification_flow(Workload(spark, source_dir).fact_rows())


def weekly_campaign_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per activation-month cohort and week: masters, qualifiers and share."""
    w = Workload(spark, source_dir)
    return reporting.weekly_campaign_cohorts(w.fact_rows(), w.dimension)
