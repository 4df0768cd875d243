"""Reference SQL (DuckDB dialect) for the merged fact: after the merge it
equals the fact built from both exports at once, ignoring ``fact_id``."""

from __future__ import annotations

from telcomart.operators.usage_sql import FACT_WITHOUT_IDS_SQL

MERGED_FACT_SQL = FACT_WITHOUT_IDS_SQL
