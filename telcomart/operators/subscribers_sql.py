"""Reference SQL (DuckDB dialect) for the subscriber operators.

Written independently of the DataFrame code as plain window-function SQL over
the raw tables registered as views under their own names; tests compare the
DataFrame results with these on small inputs.
"""

from __future__ import annotations


def normalize_msisdn_sql(expr: str) -> str:
    """SQL for the mobile-number rule over ``expr``."""
    d = f"regexp_replace(coalesce(CAST({expr} AS VARCHAR), ''), '[^0-9]', '', 'g')"
    d2 = f"(CASE WHEN length({d}) = 11 THEN substring({d}, 3) ELSE {d} END)"
    return f"(CASE WHEN length({d2}) = 9 THEN '0' || {d2} ELSE {d2} END)"


_DMY = "^([0-9]{1,2}) ([0-9]{1,2}) ([0-9]{4})$"


def day_month_year_sql(expr: str) -> str:
    """SQL parsing ``d M yyyy`` text into a date, null when unreadable."""
    def part(i: int) -> str:
        return f"CAST(regexp_extract({expr}, '{_DMY}', {i}) AS INTEGER)"

    return (
        f"(CASE WHEN regexp_full_match({expr}, '{_DMY[1:-1]}') "
        f"THEN try(make_date({part(3)}, {part(2)}, {part(1)})) END)"
    )


STANDARD_SUBSCRIBERS_CTE = f"""
raw_feeds AS (
    SELECT 'network_a' AS source_system_name, 0 AS source_order, 1 AS source_priority, line_no,
           Cell_Number AS raw_phone, First_Name AS first_name, Last_Name AS last_name,
           Birthday AS raw_birth, SIM_Activation_Date AS raw_activation, Location AS region
    FROM network_a_subscribers
    UNION ALL
    SELECT 'network_b', 1, 0, line_no, Cell, Name, Surname, "Date", Activate, City
    FROM network_b_subscribers
    UNION ALL
    SELECT 'network_c', 2, 0, line_no, CellNo, FirstName, LastName, NULL, SIMDate, Area
    FROM network_c_subscribers
),
standard AS (
    SELECT source_system_name, source_order, source_priority, CAST(line_no AS BIGINT) AS line_no,
           {normalize_msisdn_sql('raw_phone')} AS cell_phone_number,
           first_name, last_name,
           {day_month_year_sql('raw_birth')} AS date_of_birth,
           {day_month_year_sql('raw_activation')} AS sim_activation_date,
           region
    FROM raw_feeds
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY cell_phone_number
                              ORDER BY source_priority DESC, sim_activation_date DESC NULLS LAST,
                                       source_order, line_no) AS rank_in_number,
           count(*) OVER (PARTITION BY cell_phone_number) AS group_size
    FROM standard
),
dimension AS (
    SELECT cell_phone_number, first_name, last_name, date_of_birth, sim_activation_date,
           region, source_system_name
    FROM ranked WHERE rank_in_number = 1
)"""

STANDARDIZE_SUBSCRIBERS_SQL = f"""
WITH {STANDARD_SUBSCRIBERS_CTE}
SELECT source_system_name, line_no, cell_phone_number, first_name, last_name,
       date_of_birth, sim_activation_date, region, CAST(source_priority AS INTEGER) AS source_priority
FROM standard
"""

MASTER_AUDIT_SQL = f"""
WITH {STANDARD_SUBSCRIBERS_CTE}
SELECT CAST(row_number() OVER (ORDER BY source_order, line_no) AS BIGINT) AS unique_id,
       cell_phone_number, first_name, last_name, date_of_birth, sim_activation_date, region,
       source_system_name, rank_in_number = 1 AS is_master_record
FROM ranked
"""

SUBSCRIBER_DIMENSION_SQL = f"""
WITH {STANDARD_SUBSCRIBERS_CTE}
SELECT * FROM dimension
"""

SURVIVORSHIP_RANK_SQL = f"""
WITH {STANDARD_SUBSCRIBERS_CTE}
SELECT source_system_name, line_no, cell_phone_number,
       CAST(rank_in_number AS INTEGER) AS rank_in_number, CAST(group_size AS INTEGER) AS group_size
FROM ranked
"""

DUPLICATE_NUMBER_CONFLICTS_SQL = f"""
WITH {STANDARD_SUBSCRIBERS_CTE}
SELECT cell_phone_number, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT source_system_name) AS INTEGER) AS source_count,
       CAST(count(DISTINCT first_name) AS INTEGER) AS first_name_values,
       CAST(count(DISTINCT last_name) AS INTEGER) AS last_name_values,
       CAST(count(DISTINCT date_of_birth) AS INTEGER) AS birth_values,
       CAST(count(DISTINCT sim_activation_date) AS INTEGER) AS activation_values,
       CAST(count(DISTINCT region) AS INTEGER) AS region_values
FROM standard GROUP BY cell_phone_number HAVING count(*) >= 2
"""

REGION_SPELLING_VARIANTS_SQL = f"""
WITH {STANDARD_SUBSCRIBERS_CTE},
per_value AS (
    SELECT region, CAST(count(*) AS BIGINT) AS masters FROM dimension GROUP BY region
),
folded AS (
    SELECT region, lower(regexp_replace(region, '^\\s+|\\s+$', '', 'g')) AS folded, masters
    FROM per_value
)
SELECT region, folded, masters,
       CAST(count(*) OVER (PARTITION BY folded) AS INTEGER) AS variants_of_folded
FROM folded
"""

REGION_ALIAS_SUGGESTIONS_SQL = f"""
WITH {STANDARD_SUBSCRIBERS_CTE},
named AS (
    SELECT cell_phone_number AS number, lower(regexp_replace(region, '^\\s+|\\s+$', '', 'g')) AS spelling
    FROM standard WHERE cell_phone_number <> '' AND regexp_replace(region, '\\s+', '', 'g') <> ''
),
held AS (
    SELECT DISTINCT number, spelling FROM named
    WHERE number IN (SELECT number FROM named GROUP BY number HAVING count(*) >= 2)
),
totals AS (SELECT spelling, count(*) AS numbers FROM held GROUP BY spelling),
shared AS (
    SELECT a.spelling AS region_a, b.spelling AS region_b, count(*) AS numbers
    FROM held a JOIN held b ON a.number = b.number AND a.spelling < b.spelling GROUP BY ALL
)
SELECT region_a, region_b, a.numbers AS a_numbers, b.numbers AS b_numbers, s.numbers AS shared_numbers,
       CAST(s.numbers * (SELECT count(DISTINCT number) FROM held) AS DOUBLE) / (a.numbers * b.numbers) AS lift
FROM shared s JOIN totals a ON a.spelling = region_a JOIN totals b ON b.spelling = region_b
"""

NORMALIZE_MSISDN_SQL = f"""
WITH raw_values AS (
    SELECT Cell_Number AS raw_value FROM network_a_subscribers
    UNION SELECT Cell FROM network_b_subscribers
    UNION SELECT CellNo FROM network_c_subscribers
    UNION SELECT MSISDN FROM usage_records
    UNION SELECT subscriber_msisdn FROM usage_records_late
)
SELECT raw_value, {normalize_msisdn_sql('raw_value')} AS cell_phone_number FROM raw_values
"""

PARSE_SUBSCRIBER_DATES_SQL = f"""
WITH raw_values AS (
    SELECT Birthday AS raw_value FROM network_a_subscribers
    UNION SELECT SIM_Activation_Date FROM network_a_subscribers
    UNION SELECT Activate FROM network_b_subscribers
    UNION SELECT "Date" FROM network_b_subscribers
    UNION SELECT SIMDate FROM network_c_subscribers
)
SELECT raw_value, {day_month_year_sql('raw_value')} AS parsed_date FROM raw_values
"""

NUMBERLESS_SUBSCRIBER_MATCHES_SQL = f"""
WITH {STANDARD_SUBSCRIBERS_CTE},
folded AS (
    SELECT *, nullif(lower(regexp_replace(first_name, '^\\s+|\\s+$', '', 'g')), '') AS first,
           nullif(lower(regexp_replace(last_name, '^\\s+|\\s+$', '', 'g')), '') AS last
    FROM standard
),
matches AS (
    SELECT r.source_system_name, r.line_no,
           CAST(count(DISTINCT c.cell_phone_number) AS INTEGER) AS matching_numbers,
           min(c.cell_phone_number) AS number
    FROM folded r LEFT JOIN folded c
      ON regexp_full_match(c.cell_phone_number, '0[0-9]{{9}}') AND r.first = c.first AND r.last = c.last
     AND (r.date_of_birth = c.date_of_birth OR r.sim_activation_date = c.sim_activation_date)
    WHERE r.cell_phone_number = ''
    GROUP BY r.source_system_name, r.line_no
)
SELECT source_system_name, line_no, matching_numbers,
       CASE WHEN matching_numbers = 1 THEN number END AS matched_number
FROM matches
"""
