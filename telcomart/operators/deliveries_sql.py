"""Reference SQL (DuckDB dialect) for usage deliveries."""

from __future__ import annotations

from telcomart.operators.subscribers_sql import STANDARD_SUBSCRIBERS_CTE, normalize_msisdn_sql
from telcomart.operators.usage_sql import CLEAN_USAGE_EVENTS_CTE, event_time_sql, decimal_sql, revenue_sql

DELIVERY_RECONCILIATION_SQL = f"""
WITH arrivals AS (
    SELECT delivery_id, arrival_no, count(*) AS row_count, count(DISTINCT usage_event_id) AS ids,
           sum({revenue_sql('usage_event_revenue')}) AS revenue
    FROM usage_deliveries GROUP BY delivery_id, arrival_no
),
ordered AS (
    SELECT *, lag(arrival_no) OVER w AS before_no, lag(revenue) OVER w AS before_revenue,
           lead(arrival_no) OVER w IS NULL AS is_current
    FROM arrivals WINDOW w AS (PARTITION BY delivery_id ORDER BY arrival_no)
)
SELECT delivery_id, arrival_no, is_current, row_count, row_count - ids AS exported_twice,
       (SELECT count(DISTINCT u.usage_event_id) FROM usage_deliveries u
        WHERE u.delivery_id = o.delivery_id AND u.arrival_no = o.arrival_no
          AND NOT EXISTS (SELECT 1 FROM usage_deliveries b WHERE b.delivery_id = o.delivery_id
                          AND b.arrival_no = o.before_no AND b.usage_event_id = u.usage_event_id)) AS added_events,
       (SELECT count(DISTINCT b.usage_event_id) FROM usage_deliveries b
        WHERE b.delivery_id = o.delivery_id AND b.arrival_no = o.before_no
          AND NOT EXISTS (SELECT 1 FROM usage_deliveries u WHERE u.delivery_id = o.delivery_id
                          AND u.arrival_no = o.arrival_no AND u.usage_event_id = b.usage_event_id)) AS withdrawn_events,
       CAST(revenue AS DECIMAL(28,6)) AS revenue,
       CAST(revenue - coalesce(before_revenue, 0) AS DECIMAL(28,6)) AS revenue_change
FROM ordered o
"""

#: Cleaned events of the delivery rows in ``counting``.
DELIVERED_CTE = f"""delivered AS (
    SELECT counting.*, {normalize_msisdn_sql('subscriber_msisdn')} AS cell_phone_number,
           {revenue_sql('usage_event_revenue')} AS event_revenue,
           CAST({event_time_sql('usage_event_date_time')} AS DATE) AS day,
           coalesce(lower(l.type_description) LIKE '%call%', false) AS is_call,
           coalesce(lower(l.type_description) LIKE '%sms%', false) AS is_sms
    FROM counting LEFT JOIN usage_event_types l ON {decimal_sql('usage_event_type_id')} = l.type_id
)"""

#: Cleaned events of each delivery's latest arrival.
COUNTING_DELIVERIES_CTE = f"""counting AS (
    SELECT u.* FROM usage_deliveries u
    JOIN (SELECT delivery_id, max(arrival_no) AS arrival_no FROM usage_deliveries GROUP BY delivery_id)
    USING (delivery_id, arrival_no)
),
{DELIVERED_CTE}"""

FACT_WITH_DELIVERIES_SQL = f"""
WITH {STANDARD_SUBSCRIBERS_CTE},
{CLEAN_USAGE_EVENTS_CTE},
{COUNTING_DELIVERIES_CTE},
everything AS (
    SELECT cell_phone_number, week_end_date, usage_event_revenue, is_call, is_sms
    FROM events WHERE event_time IS NOT NULL
    UNION ALL
    SELECT cell_phone_number, day - CAST(isodow(day) - 1 AS INTEGER) + 6, event_revenue, is_call, is_sms
    FROM delivered WHERE day IS NOT NULL
),
totals AS (
    SELECT cell_phone_number, week_end_date, sum(usage_event_revenue) AS revenue,
           count_if(is_call) AS calls, count_if(is_sms) AS sms
    FROM everything GROUP BY cell_phone_number, week_end_date
)
SELECT t.cell_phone_number AS cell_phone_number_fk, week_end_date AS reporting_date,
       CAST(round(revenue, 2) AS DECIMAL(10,2)) AS total_revenue, CAST(calls AS INTEGER) AS total_call_count,
       CAST(sms AS INTEGER) AS total_sms_count, d.region
FROM totals t JOIN dimension d ON d.cell_phone_number = t.cell_phone_number
WHERE revenue >= 30
"""

#: Every state is totalled anew from the arrivals that had come by then.
FACT_HISTORY_SQL = f"""
WITH {STANDARD_SUBSCRIBERS_CTE},
{CLEAN_USAGE_EVENTS_CTE},
states AS (
    SELECT 0 AS state, CAST(NULL AS BIGINT) AS arrival
    UNION ALL
    SELECT row_number() OVER (ORDER BY arrival_no), arrival_no FROM (SELECT DISTINCT arrival_no FROM usage_deliveries)
),
latest AS (
    SELECT state, delivery_id, max(arrival_no) AS arrival_no
    FROM states JOIN usage_deliveries ON arrival_no <= arrival GROUP BY state, delivery_id
),
counting AS (SELECT * FROM usage_deliveries),
{DELIVERED_CTE},
everything AS (
    SELECT state, cell_phone_number, week_end_date, usage_event_revenue AS revenue, is_call, is_sms
    FROM events, states WHERE event_time IS NOT NULL
    UNION ALL
    SELECT state, cell_phone_number, day - CAST(isodow(day) - 1 AS INTEGER) + 6, event_revenue, is_call, is_sms
    FROM delivered JOIN latest USING (delivery_id, arrival_no) WHERE day IS NOT NULL
),
facts AS (
    SELECT state, cell_phone_number, week_end_date, CAST(round(sum(revenue), 2) AS DECIMAL(10,2)) AS revenue,
           CAST(count_if(is_call) AS INTEGER) AS calls, CAST(count_if(is_sms) AS INTEGER) AS sms
    FROM everything GROUP BY state, cell_phone_number, week_end_date HAVING sum(revenue) >= 30
),
runs AS (
    SELECT *, state - row_number() OVER (
        PARTITION BY cell_phone_number, week_end_date, revenue, calls, sms ORDER BY state) AS run
    FROM facts
),
ends AS (
    SELECT cell_phone_number, week_end_date, revenue, calls, sms, min(state) AS first, max(state) AS last
    FROM runs GROUP BY cell_phone_number, week_end_date, revenue, calls, sms, run
)
SELECT e.cell_phone_number AS cell_phone_number_fk, week_end_date AS reporting_date, f.arrival AS valid_from_arrival,
       t.arrival AS valid_to_arrival, revenue AS total_revenue, calls AS total_call_count, sms AS total_sms_count, d.region
FROM ends e JOIN dimension d ON d.cell_phone_number = e.cell_phone_number
JOIN states f ON f.state = e.first LEFT JOIN states t ON t.state = e.last + 1
"""
