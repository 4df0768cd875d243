"""Reference SQL (DuckDB dialect) for the operators that explain the fact."""

from __future__ import annotations

from telcomart.operators.subscribers_sql import normalize_msisdn_sql
from telcomart.operators.usage_sql import FACT_CTE, event_time_sql, revenue_sql

FACT_EVENT_LINEAGE_SQL = f"""
WITH {FACT_CTE},
raw_events AS (
    SELECT export, usage_event_id, revenue_raw, {revenue_sql('revenue_raw')} AS usage_event_revenue,
           {normalize_msisdn_sql('msisdn_raw')} AS number,
           CAST({event_time_sql('date_time_raw')} AS DATE) AS day
    FROM usage_union
),
landed AS (
    SELECT cell_phone_number, source_system_name, rank_in_number,
           row_number() OVER (PARTITION BY source_system_name ORDER BY line_no) AS uniqueid
    FROM ranked
)
SELECT f.fact_id, f.cell_phone_number_fk, f.reporting_date, e.export, e.usage_event_id, e.revenue_raw,
       e.usage_event_revenue, l.source_system_name, l.uniqueid
FROM fact f
JOIN raw_events e ON e.number = f.cell_phone_number_fk AND e.day BETWEEN f.reporting_date - 6 AND f.reporting_date
JOIN landed l ON l.cell_phone_number = f.cell_phone_number_fk AND l.rank_in_number = 1
"""

QUALIFIED_BY_REPEATS_SQL = f"""
WITH {FACT_CTE},
copies AS (
    SELECT *, row_number() OVER (PARTITION BY usage_event_id
                                 ORDER BY event_time IS NULL, export = 'late', usage_event_revenue DESC,
                                          event_time DESC, cell_phone_number) AS copy
    FROM events
),
once AS (
    SELECT cell_phone_number, week_end_date, sum(usage_event_revenue) AS revenue
    FROM copies WHERE copy = 1 GROUP BY ALL
)
SELECT f.cell_phone_number_fk AS cell_phone_number, f.reporting_date, f.total_revenue,
       CAST(coalesce(o.revenue, 0) AS DECIMAL(28,6)) AS once_revenue, f.region
FROM fact f
LEFT JOIN once o ON o.cell_phone_number = f.cell_phone_number_fk AND o.week_end_date = f.reporting_date
WHERE coalesce(o.revenue, 0) < 30
"""

REPORT_CORRECTIONS_SQL = f"""
WITH {FACT_CTE},
main_weekly AS (
    SELECT cell_phone_number, week_end_date, sum(usage_event_revenue) AS revenue,
           CAST(count_if(is_call) AS INTEGER) AS calls, CAST(count_if(is_sms) AS INTEGER) AS sms
    FROM events WHERE export = 'main' AND event_time IS NOT NULL
    GROUP BY cell_phone_number, week_end_date
),
published AS (
    SELECT cell_phone_number AS number, week_end_date AS week, CAST(round(revenue, 2) AS DECIMAL(10,2)) AS revenue,
           calls, sms
    FROM main_weekly WHERE revenue >= 30 AND cell_phone_number IN (SELECT cell_phone_number FROM dimension)
),
compared AS (
    SELECT coalesce(p.number, c.cell_phone_number_fk) AS number, coalesce(p.week, c.reporting_date) AS week,
           CASE WHEN p.number IS NULL THEN 'added' WHEN c.fact_id IS NULL THEN 'removed'
                WHEN (p.revenue, p.calls, p.sms) <> (c.total_revenue, c.total_call_count, c.total_sms_count)
                THEN 'restated' END AS change,
           p.revenue AS published_revenue, c.total_revenue AS current_revenue,
           p.calls AS published_call_count, c.total_call_count AS current_call_count,
           p.sms AS published_sms_count, c.total_sms_count AS current_sms_count
    FROM published p
    FULL JOIN fact c ON c.cell_phone_number_fk = p.number AND c.reporting_date = p.week
)
SELECT d.cell_phone_number, week AS reporting_date, change, d.first_name, d.last_name, d.region,
       published_revenue, current_revenue, published_call_count, current_call_count,
       published_sms_count, current_sms_count
FROM compared JOIN dimension d ON d.cell_phone_number = compared.number
WHERE change IS NOT NULL
"""
