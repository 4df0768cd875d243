"""Reference SQL (DuckDB dialect) for the checks and quality counts."""

from __future__ import annotations

from telcomart.operators.usage_sql import FACT_CTE

_STANDARD_NUMBER = "regexp_full_match(cell_phone_number, '0[0-9]{9}')"

CHECK_PRIMARY_KEY_SQL = f"""
WITH {FACT_CTE}
SELECT 'dimension' AS table_name, CAST(cell_phone_number AS VARCHAR) AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM dimension GROUP BY cell_phone_number
HAVING cell_phone_number IS NULL OR count(*) > 1
UNION ALL
SELECT 'usage_event_types', CAST(type_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM usage_event_types GROUP BY type_id
HAVING type_id IS NULL OR count(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = f"""
WITH {FACT_CTE}
SELECT fact_id, cell_phone_number_fk, reporting_date FROM fact
WHERE cell_phone_number_fk IS NOT NULL
  AND cell_phone_number_fk NOT IN (SELECT cell_phone_number FROM dimension)
"""

CHECK_COLUMN_LIMITS_SQL = f"""
WITH {FACT_CTE},
audit AS (
    SELECT row_number() OVER (ORDER BY source_order, line_no) AS unique_id, *
    FROM ranked
),
checks AS (
    SELECT 'audit' AS table_name, CAST(unique_id AS VARCHAR) AS row_key, c.column_name, c.value_length
    FROM audit, (VALUES
        ('cell_phone_number', length(cell_phone_number), 10),
        ('first_name', length(first_name), 255),
        ('last_name', length(last_name), 255),
        ('region', length(region), 50),
        ('source_system_name', length(source_system_name), 50)) c(column_name, value_length, lim)
    WHERE c.value_length > c.lim
    UNION ALL
    SELECT 'dimension', cell_phone_number, c.column_name, c.value_length
    FROM dimension, (VALUES
        ('cell_phone_number', length(cell_phone_number), 10),
        ('first_name', length(first_name), 100),
        ('last_name', length(last_name), 100),
        ('region', length(region), 50),
        ('source_system_name', length(source_system_name), 50)) c(column_name, value_length, lim)
    WHERE c.value_length > c.lim
    UNION ALL
    SELECT 'fact', CAST(fact_id AS VARCHAR), c.column_name, c.value_length
    FROM fact, (VALUES
        ('cell_phone_number_fk', length(cell_phone_number_fk), 10),
        ('region', length(region), 50)) c(column_name, value_length, lim)
    WHERE c.value_length > c.lim
    UNION ALL
    SELECT 'fact', CAST(fact_id AS VARCHAR), 'total_revenue', NULL
    FROM fact WHERE abs(total_revenue) >= 100000000
)
SELECT table_name, row_key, column_name, CAST(value_length AS INTEGER) AS value_length FROM checks
"""

FEED_QUALITY_COUNTS_SQL = f"""
WITH {FACT_CTE},
per_feed_number AS (
    SELECT source_system_name, cell_phone_number, count(*) AS n FROM standard
    GROUP BY source_system_name, cell_phone_number
),
flagged AS (
    SELECT s.*, p.n FROM standard s
    JOIN per_feed_number p USING (source_system_name, cell_phone_number)
),
sources AS (SELECT * FROM (VALUES ('network_a'), ('network_b'), ('network_c')) v(source_system_name))
SELECT src.source_system_name,
       CAST(count(f.source_system_name) AS BIGINT) AS row_count,
       CAST(count_if(f.cell_phone_number = '') AS BIGINT) AS blank_numbers,
       CAST(count_if(f.cell_phone_number <> '' AND NOT {_STANDARD_NUMBER.replace('cell_phone_number', 'f.cell_phone_number')}) AS BIGINT) AS nonstandard_numbers,
       CAST(count_if(f.source_system_name IS NOT NULL AND f.sim_activation_date IS NULL) AS BIGINT) AS null_activation,
       CAST(count_if(f.source_system_name IS NOT NULL AND f.date_of_birth IS NULL) AS BIGINT) AS null_birth,
       CAST(count_if(f.n > 1) AS BIGINT) AS repeated_number_rows
FROM sources src LEFT JOIN flagged f ON f.source_system_name = src.source_system_name
GROUP BY src.source_system_name
"""

STAGE_ROW_COUNTS_SQL = f"""
WITH {FACT_CTE},
sources AS (SELECT * FROM (VALUES ('network_a'), ('network_b'), ('network_c')) v(source_system_name))
SELECT src.source_system_name, CAST(count(r.source_system_name) AS BIGINT) AS input_rows,
       CAST(count_if(r.rank_in_number = 1) AS BIGINT) AS master_rows
FROM sources src LEFT JOIN ranked r ON r.source_system_name = src.source_system_name
GROUP BY src.source_system_name
UNION ALL
SELECT 'total', CAST(count(*) AS BIGINT), CAST(count(DISTINCT cell_phone_number) AS BIGINT) FROM ranked
"""

USAGE_QUALITY_COUNTS_SQL = f"""
WITH {FACT_CTE},
id_counts AS (SELECT usage_event_id, count(*) AS copies FROM events GROUP BY usage_event_id),
flagged AS (SELECT e.*, i.copies > 1 AS repeated FROM events e JOIN id_counts i USING (usage_event_id)),
per_export AS (
    SELECT export,
           CAST(count(*) AS BIGINT) AS row_count,
           CAST(count_if(cell_phone_number = '') AS BIGINT) AS blank_numbers,
           CAST(count_if(cell_phone_number <> '' AND NOT {_STANDARD_NUMBER}) AS BIGINT) AS nonstandard_numbers,
           CAST(count_if(event_time IS NULL) AS BIGINT) AS null_time,
           CAST(count_if(NOT revenue_readable) AS BIGINT) AS coerced_revenue,
           CAST(count_if(usage_type IS NULL) AS BIGINT) AS unknown_type,
           CAST(count_if(usage_event_revenue < 0) AS BIGINT) AS negative_revenue,
           CAST(count_if(repeated) AS BIGINT) AS repeated_id_rows
    FROM flagged GROUP BY export
)
SELECT * FROM per_export
UNION ALL
SELECT 'total', CAST(sum(row_count) AS BIGINT), CAST(sum(blank_numbers) AS BIGINT),
       CAST(sum(nonstandard_numbers) AS BIGINT), CAST(sum(null_time) AS BIGINT),
       CAST(sum(coerced_revenue) AS BIGINT), CAST(sum(unknown_type) AS BIGINT),
       CAST(sum(negative_revenue) AS BIGINT), CAST(sum(repeated_id_rows) AS BIGINT)
FROM per_export
"""

USAGE_KEY_SKEW_SQL = f"""
WITH {FACT_CTE},
per_number AS (SELECT cell_phone_number, count(*) AS event_count FROM events GROUP BY cell_phone_number)
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, cell_phone_number) AS INTEGER) AS skew_rank,
       cell_phone_number, CAST(event_count AS BIGINT) AS event_count,
       CAST(event_count AS DOUBLE) / (SELECT count(*) FROM events) AS share
FROM per_number ORDER BY event_count DESC, cell_phone_number LIMIT 10
"""

USAGE_WEEK_COVERAGE_SQL = f"""
WITH {FACT_CTE}
SELECT export, week_end_date, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(usage_event_revenue) AS DECIMAL(28,6)) AS revenue,
       CAST(count(DISTINCT cell_phone_number) AS BIGINT) AS numbers
FROM events GROUP BY export, week_end_date
"""

REPEATED_USAGE_EVENTS_SQL = f"""
WITH {FACT_CTE}
SELECT usage_event_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count_if(export = 'main') AS BIGINT) AS in_main,
       CAST(count_if(export = 'late') AS BIGINT) AS in_late,
       CAST(count(DISTINCT (cell_phone_number, usage_event_type_id, usage_event_revenue, event_time)) AS INTEGER) AS versions
FROM events GROUP BY usage_event_id HAVING count(*) > 1
"""

WEEKLY_USAGE_BY_TYPE_SQL = f"""
WITH {FACT_CTE}
SELECT week_end_date, usage_type, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(usage_event_revenue) AS DECIMAL(28,6)) AS revenue,
       CAST(count(DISTINCT cell_phone_number) AS BIGINT) AS subscribers
FROM events WHERE event_time IS NOT NULL GROUP BY week_end_date, usage_type
"""
