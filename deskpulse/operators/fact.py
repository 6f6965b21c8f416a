"""The ticket fact: latest state per ticket, with dimension names swapped for member ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.rules import DIMENSIONS
from deskpulse.functions.text import trim_to_null
from deskpulse.operators.dimensions import dimension_table

# Text columns of the clean rows that the warehouse trims.
FACT_TEXT_COLUMNS = (
    "status", "priority", "source", "topic", "agent_group", "agent_name",
    "product_group", "survey_results", "support_level", "country",
)

FACT_COLUMNS = (
    "ticket_id", "priority_id", "status_id", "agent_group_id", "topic_id", "country_id",
    "support_level_id", "source", "agent_name", "product_group", "created_time",
    "first_response_time", "resolution_time", "close_time", "expected_sla_first_response",
    "expected_sla_resolution", "first_response_minutes", "resolution_minutes",
    "response_sla_flag_bool", "resolution_sla_flag_bool", "backlog_flag", "satisfaction_score",
    "agent_interactions", "survey_results", "latitude", "longitude",
)

# Fact columns that the clean rows hold under another name.
_CLEAN_NAMES = {
    "expected_sla_first_response": "expected_sla_to_first_response",
    "expected_sla_resolution": "expected_sla_to_resolve",
}

# Rows of one ticket extracted at the same moment that still tie on status and
# agent name are ordered by every other column in export order, NULLs first, so
# the choice never depends on how rows happen to be partitioned.
_TIE_BREAK_COLUMNS = (
    "priority", "source", "topic", "agent_group", "created_time", "expected_sla_to_resolve",
    "expected_sla_to_first_response", "first_response_time", "sla_for_first_response", "resolution_time",
    "sla_for_resolution", "close_time", "agent_interactions", "survey_results", "product_group",
    "support_level", "country", "latitude", "longitude", "satisfaction_score",
)


def latest_ticket_rows(clean: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per space-trimmed ticket id (and value of ``per``): the latest extract of that ticket.

    Order: latest ``extracted_at``, then highest ``batch_id``, then smallest
    status and agent name (NULLs first); identical rows are interchangeable. Rows
    without an id are dropped before the shuffle. ``row_number() = 1`` lets Spark
    cut each partition to its best row per ticket before exchanging rows.
    """
    trimmed = clean.select(
        *[trim_to_null(c).alias(c) if c in ("ticket_id",) + FACT_TEXT_COLUMNS else F.col(c)
          for c in clean.columns]
    ).where(F.col("ticket_id").isNotNull())
    order = Window.partitionBy("ticket_id", *per).orderBy(
        F.col("extracted_at").desc_nulls_last(), F.col("batch_id").desc_nulls_last(),
        F.col("status").asc_nulls_first(), F.col("agent_name").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in _TIE_BREAK_COLUMNS],
    )
    return trimmed.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")


def complete_rows(latest: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """The tickets that have a creation time and a name in each dimension."""
    return latest.dropna(subset=["created_time", *[src for _, src, _ in dimensions]])


def backlog_details(clean: DataFrame) -> DataFrame:
    """Clean rows in which only backlog rows keep their details, for facts of which only the backlog is read.

    A row outside the backlog still stands for its ticket if it is the latest: extract and status say so,
    for rows that differ in ``backlog_flag`` differ in status. So its other columns are neither
    parsed nor sorted nor shuffled, and the fact leaves such tickets out as incomplete.
    """
    order = ("ticket_id", "status", "backlog_flag", "extracted_at", "batch_id")
    return clean.select(*[F.col(c) if c in order else F.when(F.col("backlog_flag"), F.col(c)).alias(c) for c in clean.columns])


def build_named_fact(clean: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """The fact with ``<dim>_name`` columns in place of member ids, for reports.

    Every name has exactly one member once the dimensions are upserted, so grouping by
    name gives what grouping by id would, without building members or joining them.
    """
    names = {f"{dim}_id": F.col(src).alias(f"{dim}_name") for dim, src, _ in dimensions}
    return complete_rows(latest_ticket_rows(clean), dimensions).select(
        *[names[c] if c in names else F.col(_CLEAN_NAMES.get(c, c)).alias(c) for c in FACT_COLUMNS])


def build_fact(clean: DataFrame, members: DataFrame, dimensions=DIMENSIONS, broadcast_dims: bool = True) -> DataFrame:
    """The fact table from clean rows (with batch_id, extracted_at) and upserted members.

    Tickets without creation time or without any of the six dimension names are
    dropped; the names become member ids through broadcast joins on the
    dimension tables, whose size the caller has bounded.
    """
    return fact_of_latest(latest_ticket_rows(clean), members, dimensions, broadcast_dims)


def fact_of_latest(latest: DataFrame, members: DataFrame, dimensions=DIMENSIONS, broadcast_dims: bool = True,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """``build_fact`` for rows already chosen among each ticket's extracts, with the columns of ``keep`` behind the fact's own."""
    fact = complete_rows(latest, dimensions)
    for dim, src, _ in dimensions:
        table = dimension_table(members, dim)
        table = F.broadcast(table) if broadcast_dims else table
        fact = fact.join(table, fact[src] == table[f"{dim}_name"], "inner").drop(f"{dim}_name")
    return fact.select(*[F.col(_CLEAN_NAMES.get(c, c)).alias(c) for c in FACT_COLUMNS], *keep)
