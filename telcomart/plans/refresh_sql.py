"""Reference SQL (DuckDB dialect) for the publishing jobs' stored results."""

from __future__ import annotations

from telcomart.operators.reporting_sql import WEEKLY_SUBSCRIBER_REPORT_SQL
from telcomart.operators.usage_sql import FACT_CTE

STAGE_SUBSCRIBER_FEEDS_SQL = """
SELECT 'network_a' AS source_system_name,
       CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS uniqueid, CAST(line_no AS BIGINT) AS line_no,
       Cell_Number AS raw_phone, First_Name AS raw_first_name, Last_Name AS raw_last_name,
       Birthday AS raw_birth_date, SIM_Activation_Date AS raw_activation_date, Location AS raw_region
FROM network_a_subscribers
UNION ALL
SELECT 'network_b', CAST(row_number() OVER (ORDER BY line_no) AS BIGINT), CAST(line_no AS BIGINT),
       Cell, Name, Surname, "Date", Activate, City
FROM network_b_subscribers
UNION ALL
SELECT 'network_c', CAST(row_number() OVER (ORDER BY line_no) AS BIGINT), CAST(line_no AS BIGINT),
       CellNo, FirstName, LastName, CAST(NULL AS VARCHAR), SIMDate, Area
FROM network_c_subscribers
"""

FULL_REFRESH_ROW_COUNTS_SQL = f"""
WITH {FACT_CTE}
SELECT 'bronze_network_a' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM network_a_subscribers
UNION ALL SELECT 'bronze_network_b', CAST(count(*) AS BIGINT) FROM network_b_subscribers
UNION ALL SELECT 'bronze_network_c', CAST(count(*) AS BIGINT) FROM network_c_subscribers
UNION ALL SELECT 'audit', CAST(count(*) AS BIGINT) FROM ranked
UNION ALL SELECT 'dimension', CAST(count(*) AS BIGINT) FROM dimension
UNION ALL SELECT 'fact', CAST(count(*) AS BIGINT) FROM fact
UNION ALL SELECT 'report', CAST(count(*) AS BIGINT)
          FROM fact f JOIN dimension d ON f.cell_phone_number_fk = d.cell_phone_number
"""

WEEKLY_REPORT_EXPORT_SQL = f"""
WITH report AS ({WEEKLY_SUBSCRIBER_REPORT_SQL})
SELECT CAST(strptime(reporting_date, '%Y%m%d') AS DATE) AS week, * FROM report
"""


def _bronze_columns(table: str, feed: str) -> str:
    return f"""
    SELECT '{feed}' AS table_name, CAST(row_number() OVER () + 1 AS INTEGER) AS position, column_name,
           CASE WHEN column_name = 'line_no' THEN 'bigint' ELSE 'string' END AS data_type
    FROM (DESCRIBE SELECT * FROM {table})"""


# Bronze tables: uniqueid, then each feed's own columns in order; the
# declared audit, dimension and fact layouts.
CREATE_WAREHOUSE_TABLES_SQL = f"""
{_bronze_columns('network_a_subscribers', 'bronze_network_a')}
UNION ALL {_bronze_columns('network_b_subscribers', 'bronze_network_b')}
UNION ALL {_bronze_columns('network_c_subscribers', 'bronze_network_c')}
UNION ALL
SELECT table_name, CAST(position AS INTEGER), column_name, data_type FROM (VALUES
    ('bronze_network_a', 1, 'uniqueid', 'bigint'),
    ('bronze_network_b', 1, 'uniqueid', 'bigint'),
    ('bronze_network_c', 1, 'uniqueid', 'bigint'),
    ('audit', 1, 'unique_id', 'bigint'),
    ('audit', 2, 'cell_phone_number', 'string'),
    ('audit', 3, 'first_name', 'string'),
    ('audit', 4, 'last_name', 'string'),
    ('audit', 5, 'date_of_birth', 'date'),
    ('audit', 6, 'sim_activation_date', 'date'),
    ('audit', 7, 'region', 'string'),
    ('audit', 8, 'source_system_name', 'string'),
    ('audit', 9, 'is_master_record', 'boolean'),
    ('dimension', 1, 'cell_phone_number', 'string'),
    ('dimension', 2, 'first_name', 'string'),
    ('dimension', 3, 'last_name', 'string'),
    ('dimension', 4, 'date_of_birth', 'date'),
    ('dimension', 5, 'sim_activation_date', 'date'),
    ('dimension', 6, 'region', 'string'),
    ('dimension', 7, 'source_system_name', 'string'),
    ('fact', 1, 'fact_id', 'bigint'),
    ('fact', 2, 'cell_phone_number_fk', 'string'),
    ('fact', 3, 'reporting_date', 'date'),
    ('fact', 4, 'total_revenue', 'decimal(10,2)'),
    ('fact', 5, 'total_call_count', 'int'),
    ('fact', 6, 'total_sms_count', 'int'),
    ('fact', 7, 'region', 'string')
) v(table_name, position, column_name, data_type)
"""
