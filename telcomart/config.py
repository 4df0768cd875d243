"""Source layouts and run parameters.

A feed or export is described by a small spec object rather than by code, so
new partner feeds or export layouts are configuration, not new logic.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

# Canonical subscriber attributes, in the order the conformed schema uses.
SUBSCRIBER_ATTRIBUTES = (
    "cell_phone_number",
    "first_name",
    "last_name",
    "date_of_birth",
    "sim_activation_date",
    "region",
)


@dataclass(frozen=True)
class FeedSpec:
    """One subscriber feed.

    name      -- source system name written on every row (also the bronze suffix)
    table     -- raw table name under the input folder
    priority  -- survivorship priority; higher wins
    columns   -- canonical attribute -> the feed's own column (None when the
                 feed lacks that attribute)
    order_col -- column giving the row's position in the landed file
    """

    name: str
    table: str
    priority: int
    columns: dict = field(default_factory=dict)
    order_col: str = "line_no"

    def source(self, attribute: str) -> str | None:
        return self.columns.get(attribute)


@dataclass(frozen=True)
class ExportSpec:
    """One usage export: its label and raw table name."""

    name: str
    table: str


# The three partner feeds, in source order (the order breaks survivorship
# ties). Column names are the feeds' own headers.
DEFAULT_FEEDS = (
    FeedSpec(
        name="network_a",
        table="network_a_subscribers",
        priority=1,
        columns={
            "cell_phone_number": "Cell_Number",
            "first_name": "First_Name",
            "last_name": "Last_Name",
            "date_of_birth": "Birthday",
            "sim_activation_date": "SIM_Activation_Date",
            "region": "Location",
        },
    ),
    FeedSpec(
        name="network_b",
        table="network_b_subscribers",
        priority=0,
        columns={
            "cell_phone_number": "Cell",
            "first_name": "Name",
            "last_name": "Surname",
            "date_of_birth": "Date",
            "sim_activation_date": "Activate",
            "region": "City",
        },
    ),
    FeedSpec(
        name="network_c",
        table="network_c_subscribers",
        priority=0,
        columns={
            "cell_phone_number": "CellNo",
            "first_name": "FirstName",
            "last_name": "LastName",
            "date_of_birth": None,
            "sim_activation_date": "SIMDate",
            "region": "Area",
        },
    ),
)

# Usage exports: the main export and a later export in another layout.
DEFAULT_EXPORTS = (
    ExportSpec(name="main", table="usage_records"),
    ExportSpec(name="late", table="usage_records_late"),
)

LOOKUP_TABLE = "usage_event_types"

# Keywords that locate each required usage column in an export's cleaned
# header (first column containing the keyword, ignoring case).
USAGE_COLUMN_KEYWORDS = (
    ("cell_phone_number", "MSISDN"),
    ("usage_event_type_id", "USAGE_EVENT_TYPE_ID"),
    ("usage_event_revenue", "USAGE_EVENT_REVENUE"),
    ("usage_event_date_time", "USAGE_EVENT_DATE_TIME"),
)
USAGE_EVENT_ID_COLUMN = "USAGE_EVENT_ID"

# Weekly revenue a subscriber must reach to qualify, in rand.
DEFAULT_THRESHOLD = Decimal("30.00")

# Candidate thresholds reviewed by the threshold sweep.
DEFAULT_SWEEP_THRESHOLDS = (
    Decimal("10.00"),
    Decimal("30.00"),
    Decimal("50.00"),
    Decimal("100.00"),
    Decimal("500.00"),
)

# Declared text lengths of the stored tables (characters).
COLUMN_LIMITS = {
    "audit": {
        "cell_phone_number": 10,
        "first_name": 255,
        "last_name": 255,
        "region": 50,
        "source_system_name": 50,
    },
    "dimension": {
        "cell_phone_number": 10,
        "first_name": 100,
        "last_name": 100,
        "region": 50,
        "source_system_name": 50,
    },
    "fact": {
        "cell_phone_number_fk": 10,
        "region": 50,
    },
}

# The stored revenue type; values must fit it.
REVENUE_PRECISION = 10
REVENUE_SCALE = 2
