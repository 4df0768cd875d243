"""Declared layouts of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

from telcomart.config import FeedSpec

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("unique_id", T.LongType()),
        T.StructField("cell_phone_number", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("sim_activation_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("source_system_name", T.StringType()),
        T.StructField("is_master_record", T.BooleanType()),
    ]
)

DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField("cell_phone_number", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("sim_activation_date", T.DateType()),
        T.StructField("region", T.StringType()),
        T.StructField("source_system_name", T.StringType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("fact_id", T.LongType()),
        T.StructField("cell_phone_number_fk", T.StringType()),
        T.StructField("reporting_date", T.DateType()),
        T.StructField("total_revenue", T.DecimalType(10, 2)),
        T.StructField("total_call_count", T.IntegerType()),
        T.StructField("total_sms_count", T.IntegerType()),
        T.StructField("region", T.StringType()),
    ]
)


def bronze_schema(feed_columns: T.StructType) -> T.StructType:
    """A feed's bronze layout: ``uniqueid`` then the feed's own columns, the
    position column as bigint and everything else as text."""
    fields = [T.StructField("uniqueid", T.LongType())]
    for f in feed_columns.fields:
        dtype = T.LongType() if f.name == "line_no" else T.StringType()
        fields.append(T.StructField(f.name, dtype))
    return T.StructType(fields)


def bronze_table(spec: FeedSpec) -> str:
    return f"bronze_{spec.name}"


# Declared text layouts of the usage exports, as delivered.
USAGE_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "USAGE_EVENT_ID",
            "MSISDN",
            "USAGE_EVENT_TYPE_ID",
            "USAGE_EVENT_DATE_TIME",
            "USAGE_EVENT_REVENUE",
            "USAGE_EVENT_DURATION",
            "CELL_SITE",
        )
    ]
)

USAGE_RECORDS_LATE_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "usage_event_id",
            "usage_event_date_time",
            "subscriber_msisdn",
            "usage_event_revenue",
            "usage_event_type_id",
        )
    ]
)

EXPORT_SCHEMAS = {
    "usage_records": USAGE_RECORDS_SCHEMA,
    "usage_records_late": USAGE_RECORDS_LATE_SCHEMA,
}

# Numbered deliveries of later usage.
USAGE_DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("record_no", T.LongType()),
        T.StructField("delivery_id", T.StringType()),
        T.StructField("arrival_no", T.LongType()),
        T.StructField("usage_event_id", T.StringType()),
        T.StructField("subscriber_msisdn", T.StringType()),
        T.StructField("usage_event_type_id", T.StringType()),
        T.StructField("usage_event_date_time", T.StringType()),
        T.StructField("usage_event_revenue", T.StringType()),
    ]
)
