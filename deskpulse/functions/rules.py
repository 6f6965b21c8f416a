"""Business rules of the help-desk data, as plain values.

Every operator takes these as defaults of its parameters, so a team with other
rules passes its own lists instead of editing code.
"""

from __future__ import annotations

# Text values that the raw exports use for "no value"; together with the empty
# string they become NULL when rows are cleaned.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Raw ticket columns, in export order.
RAW_TEXT_COLUMNS = (
    "ticket_id", "status", "priority", "source", "topic", "agent_group", "agent_name",
    "created_time", "expected_sla_to_resolve", "expected_sla_to_first_response",
    "first_response_time", "sla_for_first_response", "resolution_time",
    "sla_for_resolution", "close_time", "agent_interactions", "survey_results",
    "product_group", "support_level", "country", "latitude", "longitude",
)

# The six lifecycle and deadline time columns.
TIME_COLUMNS = (
    "created_time", "expected_sla_to_resolve", "expected_sla_to_first_response",
    "first_response_time", "resolution_time", "close_time",
)

# Statuses that keep a ticket in the backlog.
BACKLOG_STATUSES = ("New", "Open", "In Progress")

# Statuses that mean the work is done (resolved technically or closed).
COMPLETED_STATUSES = ("Resolved", "Closed")

# Every status the status-change log may carry, in canonical spelling.
CANONICAL_STATUSES = ("New", "Open", "In Progress", "Pending", "Resolved", "Closed")

# Survey answer to satisfaction score.
SATISFACTION_SCORES = {"Satisfied": 3, "Neutral": 2, "Dissatisfied": 1}
SATISFIED_SCORE = 3

# The label a met SLA carries.
SLA_MET_LABEL = "Met"

# Warehouse dimensions: name, source column and the longest name the warehouse accepts.
DIMENSIONS = (
    ("priority", "priority", 50),
    ("status", "status", 50),
    ("agent_group", "agent_group", 100),
    ("topic", "topic", 100),
    ("country", "country", 100),
    ("support_level", "support_level", 50),
)
DIMENSION_NAMES = tuple(d for d, _, _ in DIMENSIONS)

# Members each dimension is expected to hold once loaded.
EXPECTED_DIMENSION_SIZES = {
    "priority": 4, "status": 5, "agent_group": 5, "topic": 5, "country": 6, "support_level": 3,
}

# Longest text the fact table accepts per column.
FACT_TEXT_LIMITS = (
    ("ticket_id", 50), ("source", 50), ("agent_name", 100),
    ("product_group", 100), ("survey_results", 50),
)

# Upper bounds (inclusive) of the backlog age buckets in days; older goes to "over N".
AGE_BUCKET_EDGES = (2, 7, 14, 30)

# Valid coordinate ranges.
LATITUDE_RANGE = (-90.0, 90.0)
LONGITUDE_RANGE = (-180.0, 180.0)
