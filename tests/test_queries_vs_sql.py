"""Each query against its reference SQL on the small and the odd tables."""

import pytest

from telcomart import jobs
from telcomart.functions import headers_sql
from telcomart.operators import campaign_sql, deliveries_sql, quality_sql, reporting_sql, subscribers_sql, tracing_sql, usage_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = {
    "normalize_msisdn": (jobs.normalize_msisdn_values, subscribers_sql.NORMALIZE_MSISDN_SQL),
    "parse_subscriber_dates": (jobs.parse_subscriber_date_values, subscribers_sql.PARSE_SUBSCRIBER_DATES_SQL),
    "standardize_subscribers": (jobs.standardize_subscribers, subscribers_sql.STANDARDIZE_SUBSCRIBERS_SQL),
    "master_audit_table": (jobs.master_audit_rows, subscribers_sql.MASTER_AUDIT_SQL),
    "subscriber_dimension": (jobs.subscriber_dimension_rows, subscribers_sql.SUBSCRIBER_DIMENSION_SQL),
    "survivorship_rank": (jobs.survivorship_rank, subscribers_sql.SURVIVORSHIP_RANK_SQL),
    "duplicate_number_conflicts": (jobs.duplicate_number_conflicts, subscribers_sql.DUPLICATE_NUMBER_CONFLICTS_SQL),
    "region_spelling_variants": (jobs.region_spelling_variants, subscribers_sql.REGION_SPELLING_VARIANTS_SQL),
    "region_alias_suggestions": (jobs.region_alias_suggestions, subscribers_sql.REGION_ALIAS_SUGGESTIONS_SQL),
    "usage_event_union": (jobs.usage_event_union, usage_sql.USAGE_EVENT_UNION_SQL),
    "clean_usage_events": (jobs.clean_usage_events, usage_sql.CLEAN_USAGE_EVENTS_SQL),
    "parse_usage_timestamps": (jobs.parse_usage_timestamp_values, usage_sql.PARSE_USAGE_TIMESTAMPS_SQL),
    "coerce_usage_revenue": (jobs.coerce_usage_revenue_values, usage_sql.COERCE_USAGE_REVENUE_SQL),
    "usage_week_bounds": (jobs.usage_week_bound_values, usage_sql.USAGE_WEEK_BOUNDS_SQL),
    "classify_event_types": (jobs.classify_event_types, usage_sql.CLASSIFY_EVENT_TYPES_SQL),
    "weekly_usage_totals": (jobs.weekly_usage_totals, usage_sql.WEEKLY_USAGE_TOTALS_SQL),
    "qualifying_weeks": (jobs.qualifying_weeks, usage_sql.QUALIFYING_WEEKS_SQL),
    "qualifying_subscriber_fact": (jobs.qualifying_subscriber_fact_rows, usage_sql.QUALIFYING_SUBSCRIBER_FACT_SQL),
    "unmatched_qualifying_numbers": (jobs.unmatched_qualifying_numbers, usage_sql.UNMATCHED_QUALIFYING_NUMBERS_SQL),
    "masters_without_usage": (jobs.masters_without_usage, usage_sql.MASTERS_WITHOUT_USAGE_SQL),
    "weekly_subscriber_report": (jobs.weekly_subscriber_report_rows, reporting_sql.WEEKLY_SUBSCRIBER_REPORT_SQL),
    "report_order": (jobs.report_order, reporting_sql.REPORT_ORDER_SQL),
    "weekly_qualification_summary": (jobs.weekly_qualification_summary, reporting_sql.WEEKLY_QUALIFICATION_SUMMARY_SQL),
    "revenue_by_date_region": (jobs.revenue_by_date_region, reporting_sql.REVENUE_BY_DATE_REGION_SQL),
    "subscriber_campaign_summary": (jobs.subscriber_campaign_summary, reporting_sql.SUBSCRIBER_CAMPAIGN_SUMMARY_SQL),
    "threshold_sweep": (jobs.threshold_sweep, reporting_sql.THRESHOLD_SWEEP_SQL),
    "weekly_qualification_flow": (jobs.weekly_qualification_flow, reporting_sql.WEEKLY_QUALIFICATION_FLOW_SQL),
    "weekly_campaign_cohorts": (jobs.weekly_campaign_cohorts, reporting_sql.WEEKLY_CAMPAIGN_COHORTS_SQL),
    "clean_headers": (jobs.clean_headers, headers_sql.CLEAN_HEADERS_SQL),
    "resolve_usage_columns": (jobs.resolve_usage_columns, headers_sql.RESOLVE_USAGE_COLUMNS_SQL),
    "check_primary_key": (jobs.check_primary_key, quality_sql.CHECK_PRIMARY_KEY_SQL),
    "check_foreign_key": (jobs.check_foreign_key, quality_sql.CHECK_FOREIGN_KEY_SQL),
    "check_column_limits": (jobs.check_column_limits, quality_sql.CHECK_COLUMN_LIMITS_SQL),
    "feed_quality_counts": (jobs.feed_quality_counts, quality_sql.FEED_QUALITY_COUNTS_SQL),
    "stage_row_counts": (jobs.stage_row_counts, quality_sql.STAGE_ROW_COUNTS_SQL),
    "usage_quality_counts": (jobs.usage_quality_counts, quality_sql.USAGE_QUALITY_COUNTS_SQL),
    "numberless_subscriber_matches": (jobs.numberless_subscriber_matches, subscribers_sql.NUMBERLESS_SUBSCRIBER_MATCHES_SQL),
    "usage_delivery_reconciliation": (jobs.usage_delivery_reconciliation, deliveries_sql.DELIVERY_RECONCILIATION_SQL),
    "usage_delivery_intake": (jobs.usage_delivery_intake, deliveries_sql.FACT_WITH_DELIVERIES_SQL),
    "fact_history": (jobs.fact_history, deliveries_sql.FACT_HISTORY_SQL),
    "fact_event_lineage": (jobs.fact_event_lineage, tracing_sql.FACT_EVENT_LINEAGE_SQL),
    "qualified_by_repeats": (jobs.qualified_by_repeats, tracing_sql.QUALIFIED_BY_REPEATS_SQL),
    "report_corrections": (jobs.report_corrections, tracing_sql.REPORT_CORRECTIONS_SQL),
    "campaign_effect": (jobs.campaign_effect, campaign_sql.CAMPAIGN_EFFECT_SQL),
    "unreadable_revenue_effect": (jobs.unreadable_revenue_effect, campaign_sql.UNREADABLE_REVENUE_EFFECT_SQL),
    "campaign_period_comparison": (jobs.campaign_period_comparison, campaign_sql.CAMPAIGN_PERIOD_COMPARISON_SQL),
    "usage_key_skew": (jobs.usage_key_skew, quality_sql.USAGE_KEY_SKEW_SQL),
    "usage_week_coverage": (jobs.usage_week_coverage, quality_sql.USAGE_WEEK_COVERAGE_SQL),
    "repeated_usage_events": (jobs.repeated_usage_events, quality_sql.REPEATED_USAGE_EVENTS_SQL),
    "weekly_usage_by_type": (jobs.weekly_usage_by_type, quality_sql.WEEKLY_USAGE_BY_TYPE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder):
    query, sql = CASES[name]
    source = data_dir(folder)
    assert_same_rows(query(spark, source), sql, source)


def test_history_ends_with_the_current_fact(spark):
    source = data_dir("sf0.001")
    history = jobs.fact_history(spark, source)
    assert history.where("valid_from_arrival IS NOT NULL").count() > 0
    assert history.where("valid_to_arrival IS NOT NULL").count() > 0
    current = history.where("valid_to_arrival IS NULL").drop("valid_from_arrival", "valid_to_arrival")
    assert_same_rows(current, deliveries_sql.FACT_WITH_DELIVERIES_SQL, source)


def test_revenue_pivot_shows_the_cells(spark):
    source = data_dir("sf0.001")
    cells = {(r.region, str(r.reporting_date)): r.total_revenue for r in jobs.revenue_by_date_region(spark, source).collect()}
    pivot = jobs.revenue_pivot(spark, source)
    weeks = [c for c in pivot.columns if c != "region"]
    seen = {}
    for row in pivot.collect():
        for week in weeks:
            if row[week] is not None:
                seen[(row.region, week)] = row[week]
    assert seen == cells
