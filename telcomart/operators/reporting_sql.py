"""Reference SQL (DuckDB dialect) for the report and fact summaries."""

from __future__ import annotations

from telcomart.operators.usage_sql import FACT_CTE

WEEKLY_SUBSCRIBER_REPORT_SQL = f"""
WITH {FACT_CTE}
SELECT strftime(f.reporting_date, '%Y%m%d') AS reporting_date,
       strftime(f.reporting_date - 6, '%Y%m%d') AS week_start_date,
       strftime(f.reporting_date, '%Y%m%d') AS week_end_date,
       d.region, f.cell_phone_number_fk AS cell_phone_number, d.first_name, d.last_name,
       f.total_revenue, f.total_sms_count, f.total_call_count
FROM fact f JOIN dimension d ON f.cell_phone_number_fk = d.cell_phone_number
"""

REPORT_ORDER_SQL = f"""
WITH {FACT_CTE}
SELECT cell_phone_number_fk AS cell_phone_number, strftime(reporting_date, '%Y%m%d') AS reporting_date,
       CAST(row_number() OVER (ORDER BY reporting_date DESC, total_revenue DESC,
                               cell_phone_number_fk) AS INTEGER) AS report_rank
FROM fact
"""

WEEKLY_QUALIFICATION_SUMMARY_SQL = f"""
WITH {FACT_CTE}
SELECT reporting_date, CAST(count(*) AS BIGINT) AS subscribers,
       CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(total_call_count) AS BIGINT) AS total_calls,
       CAST(sum(total_sms_count) AS BIGINT) AS total_sms,
       CAST(count_if(total_revenue = 30.00) AS BIGINT) AS at_threshold
FROM fact GROUP BY reporting_date
"""

REVENUE_BY_DATE_REGION_SQL = f"""
WITH {FACT_CTE}
SELECT reporting_date, region, CAST(count(*) AS BIGINT) AS subscribers,
       CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(total_call_count) AS BIGINT) AS total_calls,
       CAST(sum(total_sms_count) AS BIGINT) AS total_sms
FROM fact GROUP BY reporting_date, region
"""

SUBSCRIBER_CAMPAIGN_SUMMARY_SQL = f"""
WITH {FACT_CTE}
SELECT f.cell_phone_number_fk AS cell_phone_number, d.first_name, d.last_name, d.region,
       CAST(count(*) AS BIGINT) AS weeks_qualified, min(f.reporting_date) AS first_week,
       max(f.reporting_date) AS last_week,
       CAST(sum(f.total_revenue) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(f.total_call_count) AS BIGINT) AS total_calls,
       CAST(sum(f.total_sms_count) AS BIGINT) AS total_sms
FROM fact f JOIN dimension d ON f.cell_phone_number_fk = d.cell_phone_number
GROUP BY f.cell_phone_number_fk, d.first_name, d.last_name, d.region
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {FACT_CTE},
thresholds AS (
    SELECT CAST(t AS DECIMAL(10,2)) AS threshold
    FROM (VALUES (10.00), (30.00), (50.00), (100.00), (500.00)) v(t)
)
SELECT t.threshold, w.week_end_date AS reporting_date, CAST(count(*) AS BIGINT) AS subscribers,
       CAST(sum(CAST(round(w.total_revenue, 2) AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_revenue
FROM weekly w
JOIN dimension d ON w.cell_phone_number = d.cell_phone_number
JOIN thresholds t ON w.total_revenue >= t.threshold
GROUP BY t.threshold, w.week_end_date
"""

WEEKLY_QUALIFICATION_FLOW_SQL = f"""
WITH {FACT_CTE},
cur AS (SELECT cell_phone_number_fk AS number, reporting_date AS week FROM fact),
prev AS (SELECT cell_phone_number_fk AS number, reporting_date + 7 AS week FROM fact),
moves AS (
    SELECT coalesce(cur.week, prev.week) AS week, cur.number IS NOT NULL AS now, prev.number IS NOT NULL AS before
    FROM cur FULL OUTER JOIN prev ON cur.number = prev.number AND cur.week = prev.week
)
SELECT week AS reporting_date,
       CAST(count_if(now) AS BIGINT) AS qualified,
       CAST(count_if(now AND NOT before) AS BIGINT) AS new_qualifiers,
       CAST(count_if(now AND before) AS BIGINT) AS returning,
       CAST(count_if(NOT now AND before) AS BIGINT) AS lapsed
FROM moves WHERE week IN (SELECT reporting_date FROM fact)
GROUP BY week
"""

WEEKLY_CAMPAIGN_COHORTS_SQL = f"""
WITH {FACT_CTE},
masters AS (SELECT cell_phone_number, CAST(date_trunc('month', sim_activation_date) AS DATE) AS cohort_month
            FROM dimension),
sizes AS (SELECT cohort_month, count(*) AS cohort_masters FROM masters GROUP BY cohort_month),
qualified AS (
    SELECT m.cohort_month, f.reporting_date, count(*) AS qualified
    FROM fact f JOIN masters m ON f.cell_phone_number_fk = m.cell_phone_number
    GROUP BY m.cohort_month, f.reporting_date
)
SELECT s.cohort_month, w.reporting_date, CAST(s.cohort_masters AS BIGINT) AS cohort_masters,
       CAST(coalesce(q.qualified, 0) AS BIGINT) AS qualified,
       CAST(coalesce(q.qualified, 0) AS DOUBLE) / s.cohort_masters AS share
FROM sizes s CROSS JOIN (SELECT DISTINCT reporting_date FROM fact) w
LEFT JOIN qualified q
  ON q.cohort_month IS NOT DISTINCT FROM s.cohort_month AND q.reporting_date = w.reporting_date
"""
