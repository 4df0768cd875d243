"""Reference SQL (DuckDB dialect) for the usage operators; see
:mod:`telcomart.operators.subscribers_sql` for how it is used."""

from __future__ import annotations

from telcomart.operators.subscribers_sql import STANDARD_SUBSCRIBERS_CTE, normalize_msisdn_sql

_NUMBER = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"

_TIME = "(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?"
# (pattern, group of day, month, year) for each accepted date layout
_EVENT_LAYOUTS = (
    ("^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _TIME + "$", 1, 2, 3),
    ("^([0-9]{1,2}) ([0-9]{1,2}) ([0-9]{4})" + _TIME + "$", 1, 2, 3),
    ("^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})" + _TIME + "$", 1, 2, 3),
    ("^([0-9]{4})-([0-9]{2})-([0-9]{2})" + _TIME + "$", 3, 2, 1),
)


def decimal_sql(expr: str) -> str:
    """Plain decimal text as DECIMAL(18,6), else null."""
    t = f"trim({expr})"
    return f"(CASE WHEN regexp_matches({t}, '{_NUMBER}') THEN try_cast({t} AS DECIMAL(18,6)) END)"


def revenue_sql(expr: str) -> str:
    return f"coalesce({decimal_sql(expr)}, CAST(0 AS DECIMAL(18,6)))"


def event_time_sql(expr: str) -> str:
    """Day-first event time text as TIMESTAMP, else null."""
    t = f"trim({expr})"
    cases = []
    for pattern, d, m, y in _EVENT_LAYOUTS:
        def g(i: int) -> str:
            return f"CAST(nullif(regexp_extract({t}, '{pattern}', {i}), '') AS INTEGER)"

        stamp = (
            f"printf('%04d-%02d-%02d %02d:%02d:%02d', {g(y)}, {g(m)}, {g(d)}, "
            f"coalesce({g(4)}, 0), coalesce({g(5)}, 0), coalesce({g(6)}, 0))"
        )
        cases.append(
            f"WHEN regexp_matches({t}, '{pattern}') THEN try_strptime({stamp}, '%Y-%m-%d %H:%M:%S')"
        )
    return "(CASE " + " ".join(cases) + " END)"


CLEAN_USAGE_EVENTS_CTE = f"""
usage_union AS (
    SELECT 'main' AS export, USAGE_EVENT_ID AS usage_event_id, MSISDN AS msisdn_raw,
           USAGE_EVENT_TYPE_ID AS type_id_raw, USAGE_EVENT_REVENUE AS revenue_raw,
           USAGE_EVENT_DATE_TIME AS date_time_raw
    FROM usage_records
    UNION ALL
    SELECT 'late', usage_event_id, subscriber_msisdn, usage_event_type_id, usage_event_revenue,
           usage_event_date_time
    FROM usage_records_late
),
parsed_events AS (
    SELECT export, usage_event_id,
           {normalize_msisdn_sql('msisdn_raw')} AS cell_phone_number,
           {decimal_sql('type_id_raw')} AS usage_event_type_id,
           {revenue_sql('revenue_raw')} AS usage_event_revenue,
           {decimal_sql('revenue_raw')} IS NOT NULL AS revenue_readable,
           {event_time_sql('date_time_raw')} AS event_time
    FROM usage_union
),
events AS (
    SELECT p.export, p.usage_event_id, p.cell_phone_number, p.usage_event_type_id,
           l.type_description AS usage_type, p.usage_event_revenue, p.event_time,
           CAST(p.event_time AS DATE) - CAST(isodow(CAST(p.event_time AS DATE)) - 1 AS INTEGER) AS week_start_date,
           CAST(p.event_time AS DATE) - CAST(isodow(CAST(p.event_time AS DATE)) - 1 AS INTEGER) + 6 AS week_end_date,
           coalesce(lower(l.type_description) LIKE '%call%', false) AS is_call,
           coalesce(lower(l.type_description) LIKE '%sms%', false) AS is_sms,
           p.revenue_readable
    FROM parsed_events p LEFT JOIN usage_event_types l ON p.usage_event_type_id = l.type_id
),
weekly AS (
    SELECT cell_phone_number, week_end_date - 6 AS week_start_date, week_end_date,
           CAST(sum(usage_event_revenue) AS DECIMAL(28,6)) AS total_revenue,
           CAST(count(*) AS BIGINT) AS event_count,
           CAST(count_if(is_call) AS BIGINT) AS call_count,
           CAST(count_if(is_sms) AS BIGINT) AS sms_count
    FROM events WHERE event_time IS NOT NULL
    GROUP BY cell_phone_number, week_end_date
)"""

USAGE_EVENT_UNION_SQL = f"""
WITH {CLEAN_USAGE_EVENTS_CTE}
SELECT * FROM usage_union
"""

CLEAN_USAGE_EVENTS_SQL = f"""
WITH {CLEAN_USAGE_EVENTS_CTE}
SELECT export, usage_event_id, cell_phone_number, usage_event_type_id, usage_type,
       usage_event_revenue, event_time, week_start_date, week_end_date, is_call, is_sms
FROM events
"""

WEEKLY_USAGE_TOTALS_SQL = f"""
WITH {CLEAN_USAGE_EVENTS_CTE}
SELECT * FROM weekly
"""

QUALIFYING_WEEKS_SQL = f"""
WITH {CLEAN_USAGE_EVENTS_CTE}
SELECT * FROM weekly WHERE total_revenue >= 30.00
"""

# Qualifying weeks joined to masters, shared by the fact and its summaries.
FACT_CTE = f"""{STANDARD_SUBSCRIBERS_CTE},
{CLEAN_USAGE_EVENTS_CTE},
fact_rows AS (
    SELECT q.cell_phone_number AS cell_phone_number_fk, q.week_end_date AS reporting_date,
           CAST(round(q.total_revenue, 2) AS DECIMAL(10,2)) AS total_revenue,
           CAST(q.call_count AS INTEGER) AS total_call_count,
           CAST(q.sms_count AS INTEGER) AS total_sms_count,
           d.region
    FROM weekly q JOIN dimension d ON q.cell_phone_number = d.cell_phone_number
    WHERE q.total_revenue >= 30.00
),
fact AS (
    SELECT CAST(row_number() OVER (ORDER BY cell_phone_number_fk, reporting_date) AS BIGINT) AS fact_id,
           cell_phone_number_fk, reporting_date, total_revenue, total_call_count, total_sms_count, region
    FROM fact_rows
)"""

QUALIFYING_SUBSCRIBER_FACT_SQL = f"""
WITH {FACT_CTE}
SELECT * FROM fact
"""

FACT_WITHOUT_IDS_SQL = f"""
WITH {FACT_CTE}
SELECT cell_phone_number_fk, reporting_date, total_revenue, total_call_count, total_sms_count, region
FROM fact
"""

UNMATCHED_QUALIFYING_NUMBERS_SQL = f"""
WITH {FACT_CTE}
SELECT cell_phone_number, week_end_date, total_revenue, event_count
FROM weekly
WHERE total_revenue >= 30.00
  AND cell_phone_number NOT IN (SELECT cell_phone_number FROM dimension)
"""

MASTERS_WITHOUT_USAGE_SQL = f"""
WITH {FACT_CTE}
SELECT cell_phone_number, source_system_name, region, sim_activation_date
FROM dimension
WHERE cell_phone_number NOT IN (
    SELECT cell_phone_number FROM events WHERE event_time IS NOT NULL)
"""

PARSE_USAGE_TIMESTAMPS_SQL = f"""
WITH raw_values AS (
    SELECT USAGE_EVENT_DATE_TIME AS raw_value FROM usage_records
    UNION SELECT usage_event_date_time FROM usage_records_late
)
SELECT raw_value, {event_time_sql('raw_value')} AS event_time FROM raw_values
"""

COERCE_USAGE_REVENUE_SQL = f"""
WITH raw_values AS (
    SELECT USAGE_EVENT_REVENUE AS raw_value FROM usage_records
    UNION SELECT usage_event_revenue FROM usage_records_late
)
SELECT raw_value, {revenue_sql('raw_value')} AS revenue,
       {decimal_sql('raw_value')} IS NOT NULL AS readable
FROM raw_values
"""

USAGE_WEEK_BOUNDS_SQL = f"""
WITH {CLEAN_USAGE_EVENTS_CTE},
dates AS (SELECT DISTINCT CAST(event_time AS DATE) AS event_date FROM parsed_events
          WHERE event_time IS NOT NULL)
SELECT event_date, event_date - CAST(isodow(event_date) - 1 AS INTEGER) AS week_start_date,
       event_date - CAST(isodow(event_date) - 1 AS INTEGER) + 6 AS week_end_date
FROM dates
"""

CLASSIFY_EVENT_TYPES_SQL = """
SELECT type_id, type_description,
       coalesce(lower(type_description) LIKE '%call%', false) AS is_call,
       coalesce(lower(type_description) LIKE '%sms%', false) AS is_sms
FROM usage_event_types
"""
