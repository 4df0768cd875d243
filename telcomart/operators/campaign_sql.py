"""Reference SQL (DuckDB dialect) for the campaign reports; see
:mod:`telcomart.operators.subscribers_sql` for how it is used."""

from __future__ import annotations

from telcomart.operators.deliveries_sql import COUNTING_DELIVERIES_CTE
from telcomart.operators.usage_sql import FACT_CTE, decimal_sql

CAMPAIGN_EFFECT_SQL = f"""
WITH {FACT_CTE},
near AS (
    SELECT w.week_end_date, w.total_revenue >= 30 AS above,
           coalesce(n.call_count, 0) AS calls, coalesce(n.total_revenue, 0) AS revenue
    FROM weekly w
    LEFT JOIN weekly n ON n.cell_phone_number = w.cell_phone_number AND n.week_end_date = w.week_end_date + 7
    WHERE w.total_revenue >= 20 AND w.total_revenue < 40 AND w.cell_phone_number <> ''
      AND w.cell_phone_number IN (SELECT cell_phone_number FROM dimension)
      AND w.week_end_date + 7 IN (SELECT week_end_date FROM weekly)
)
SELECT week_end_date, CAST(count_if(above) AS BIGINT) AS above_subscribers,
       CAST(count_if(NOT above) AS BIGINT) AS below_subscribers,
       CAST(avg(calls) FILTER (above) AS DOUBLE) AS above_next_calls,
       CAST(avg(calls) FILTER (NOT above) AS DOUBLE) AS below_next_calls,
       CAST(avg(revenue) FILTER (above) AS DOUBLE) AS above_next_revenue,
       CAST(avg(revenue) FILTER (NOT above) AS DOUBLE) AS below_next_revenue
FROM near GROUP BY week_end_date HAVING bool_or(above) AND bool_or(NOT above)
"""

_BARE = "regexp_replace(regexp_replace(revenue_raw, '\\s+', '', 'g'), '^[Rr]', '')"
_POINTED = f"CASE WHEN regexp_matches({_BARE}, '^[^,.]*,[^,.]*$') THEN replace({_BARE}, ',', '.') ELSE {_BARE} END"

UNREADABLE_REVENUE_EFFECT_SQL = f"""
WITH {FACT_CTE},
amounts AS (
    SELECT normalised.cell_phone_number, normalised.week_end_date, normalised.usage_event_revenue AS counted,
           coalesce({decimal_sql('revenue_raw')}, {decimal_sql(_POINTED)}, 0) AS restored
    FROM (SELECT *, row_number() OVER () AS n FROM usage_union) raw
    JOIN (SELECT *, row_number() OVER () AS n FROM (
        SELECT p.cell_phone_number, p.usage_event_revenue, p.event_time,
               CAST(p.event_time AS DATE) - CAST(isodow(CAST(p.event_time AS DATE)) - 1 AS INTEGER) + 6 AS week_end_date
        FROM parsed_events p)) normalised USING (n)
    WHERE normalised.event_time IS NOT NULL
),
weeks AS (
    SELECT cell_phone_number, week_end_date, sum(counted) AS counted, sum(restored) AS restored,
           count_if(counted <> restored) AS events
    FROM amounts GROUP BY cell_phone_number, week_end_date
)
SELECT cell_phone_number, week_end_date, CASE WHEN restored >= 30 THEN 'missed' ELSE 'undeserved' END AS change,
       CAST(counted AS DECIMAL(28,6)) AS counted_revenue, CAST(restored AS DECIMAL(28,6)) AS restored_revenue,
       CAST(events AS BIGINT) AS restored_events, region
FROM weeks JOIN dimension USING (cell_phone_number)
WHERE (counted >= 30) <> (restored >= 30)
"""

CAMPAIGN_PERIOD_COMPARISON_SQL = f"""
WITH {FACT_CTE},
{COUNTING_DELIVERIES_CTE},
second AS (
    SELECT cell_phone_number, round(sum(event_revenue), 2) AS revenue
    FROM delivered WHERE day IS NOT NULL
    GROUP BY cell_phone_number, day - CAST(isodow(day) - 1 AS INTEGER)
    HAVING sum(event_revenue) >= 30
),
one AS (SELECT cell_phone_number_fk AS number, sum(total_revenue) AS revenue FROM fact GROUP BY 1),
two AS (SELECT cell_phone_number AS number, sum(revenue) AS revenue FROM second GROUP BY 1)
SELECT d.region, count(one.number) AS first_subscribers, count(two.number) AS second_subscribers,
       CAST(count_if(one.number IS NOT NULL AND two.number IS NOT NULL) AS BIGINT) AS both_subscribers,
       CAST(coalesce(sum(one.revenue), 0) AS DECIMAL(20,2)) AS first_revenue,
       CAST(coalesce(sum(two.revenue), 0) AS DECIMAL(20,2)) AS second_revenue
FROM dimension d LEFT JOIN one ON one.number = d.cell_phone_number LEFT JOIN two ON two.number = d.cell_phone_number
WHERE one.number IS NOT NULL OR two.number IS NOT NULL
GROUP BY d.region
"""
