"""Reference SQL (DuckDB dialect) for header cleaning and usage column
resolution, over the raw tables' own column lists."""

from __future__ import annotations

_TABLES = (
    "network_a_subscribers",
    "network_b_subscribers",
    "network_c_subscribers",
    "usage_records",
    "usage_records_late",
    "usage_event_types",
)


def _columns(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, CAST(row_number() OVER () AS INTEGER) AS position, "
        f"column_name AS raw_name FROM (DESCRIBE SELECT * FROM {table})"
    )


_CLEAN = "trim(replace(regexp_replace(raw_name, '[^\\p{L}\\p{N}_]', '_', 'g'), '__', '_'), '_')"

COLUMNS_CTE = "columns AS (" + " UNION ALL ".join(_columns(t) for t in _TABLES) + ")"

CLEAN_HEADERS_SQL = f"""
WITH {COLUMNS_CTE}
SELECT table_name, position, raw_name, {_CLEAN} AS clean_name FROM columns
"""

# First column (after cleaning) containing each keyword, ignoring case.
RESOLVE_USAGE_COLUMNS_SQL = f"""
WITH {COLUMNS_CTE},
cleaned AS (SELECT table_name, position, {_CLEAN} AS clean_name FROM columns
            WHERE table_name IN ('usage_records', 'usage_records_late')),
wanted AS (SELECT * FROM (VALUES
    ('cell_phone_number', 'MSISDN'),
    ('usage_event_type_id', 'USAGE_EVENT_TYPE_ID'),
    ('usage_event_revenue', 'USAGE_EVENT_REVENUE'),
    ('usage_event_date_time', 'USAGE_EVENT_DATE_TIME')) v(canonical_name, keyword)),
matches AS (
    SELECT c.table_name, w.canonical_name, c.clean_name,
           row_number() OVER (PARTITION BY c.table_name, w.canonical_name ORDER BY c.position) AS rn
    FROM cleaned c JOIN wanted w ON strpos(upper(c.clean_name), w.keyword) > 0
)
SELECT table_name, canonical_name, clean_name AS source_column FROM matches WHERE rn = 1
"""
