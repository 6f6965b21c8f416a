"""The warehouse KPI result sets, each a function of (spark, tables_dir).

They read the fact (and one dimension at most) of the star schema built from
the tables in ``tables_dir``. Passing ``warehouse`` shares one materialised set
of members and one fact between several reports, as the scheduled refresh does.
``KPI_SCRIPT`` lists them in the order of that refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.rates import flag_pct
from deskpulse.operators import kpis
from deskpulse.plans.warehouse import BacklogWarehouse, ReportWarehouse, TicketWarehouse


def _wh(spark: SparkSession, tables_dir: str, warehouse: TicketWarehouse | None) -> TicketWarehouse:
    return warehouse or ReportWarehouse(spark, tables_dir)


def sla_compliance_by_priority(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Response and resolution SLA compliance per priority: does each priority meet its SLAs?"""
    wh = _wh(spark, tables_dir, warehouse)
    return (kpis.with_dimension(wh.fact, wh.members, "priority", wh.broadcast_dims)
            .groupBy("priority_name")
            .agg(flag_pct("response_sla_flag_bool").alias("response_sla_compliance_pct"),
                 flag_pct("resolution_sla_flag_bool").alias("resolution_sla_compliance_pct"))
            .orderBy(F.col("priority_name").asc()))


def fact_row_count(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Rows loaded in the fact, under both names the KPI script uses."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.fact_row_count(wh.fact)


def created_range(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Earliest and latest creation time."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.created_range(wh.fact)


def total_tickets(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Ticket count of the fact as the volume section of the KPI script reports it."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.fact_row_count(wh.fact).select("total_tickets")


def volume_by_day(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Tickets created per calendar day, oldest first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.volume_by_period(wh.fact, "day")


def volume_by_week(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Tickets created per Monday week, oldest first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.volume_by_period(wh.fact, "week")


def volume_by_month(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Tickets created per month, oldest first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.volume_by_period(wh.fact, "month")


def volume_by_source(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Tickets per intake channel, largest first, with no dimension join."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.volume_by_column(wh.fact, "source")


def volume_by_priority(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Tickets per priority, largest first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.volume_by_dimension(wh.fact, wh.members, "priority", broadcast=wh.broadcast_dims)


def volume_by_topic(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Tickets per topic, largest first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.volume_by_dimension(wh.fact, wh.members, "topic", broadcast=wh.broadcast_dims)


def volume_by_agent_group(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Tickets per team, largest first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.volume_by_dimension(wh.fact, wh.members, "agent_group", broadcast=wh.broadcast_dims)


def volume_by_support_level(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Tickets per support level, largest first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.volume_by_dimension(wh.fact, wh.members, "support_level", broadcast=wh.broadcast_dims)


def volume_by_country(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Tickets per country, largest first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.volume_by_dimension(wh.fact, wh.members, "country", broadcast=wh.broadcast_dims)


def backlog_count(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Tickets now in the backlog."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.backlog_count(wh.fact)


def backlog_by_priority(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Backlog per priority, largest first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.volume_by_dimension(wh.fact, wh.members, "priority", backlog_only=True, broadcast=wh.broadcast_dims)


def backlog_by_agent_group(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Backlog per team, largest first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.volume_by_dimension(wh.fact, wh.members, "agent_group", backlog_only=True, broadcast=wh.broadcast_dims)


def backlog_by_topic(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Backlog per topic, largest first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.volume_by_dimension(wh.fact, wh.members, "topic", backlog_only=True, broadcast=wh.broadcast_dims)


def backlog_by_created_day(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Today's backlog split by creation day (not the backlog as it stood each day)."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.volume_by_period(wh.fact, "day", backlog_only=True, count_name="backlog_tickets")


def response_sla_rate(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Percent of tickets whose response label says met."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.sla_rate(wh.fact, "response")


def resolution_sla_rate(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Percent of tickets whose resolution label says met."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.sla_rate(wh.fact, "resolution")


def response_sla_by_priority(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Response compliance per priority, by name."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.sla_rate_by_dimension(wh.fact, wh.members, "priority", "response", broadcast=wh.broadcast_dims)


def resolution_sla_by_priority(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Resolution compliance per priority, by name."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.sla_rate_by_dimension(wh.fact, wh.members, "priority", "resolution", broadcast=wh.broadcast_dims)


def response_sla_by_agent_group(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Response compliance per team, worst first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.sla_rate_by_dimension(wh.fact, wh.members, "agent_group", "response", order="rate", broadcast=wh.broadcast_dims)


def resolution_sla_by_agent_group(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Resolution compliance per team, worst first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.sla_rate_by_dimension(wh.fact, wh.members, "agent_group", "resolution", order="rate", broadcast=wh.broadcast_dims)


def median_first_response(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Median minutes to first response over all tickets."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.median_minutes(wh.fact, "first_response_minutes")


def median_resolution(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Median minutes to resolution over all tickets."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.median_minutes(wh.fact, "resolution_minutes")


def resolution_percentiles_by_priority(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Median and p90 resolution minutes per priority, fastest first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.percentiles_by_dimension(wh.fact, wh.members, "priority", "resolution_minutes", broadcast=wh.broadcast_dims)


def response_percentiles_by_priority(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Median and p90 response minutes per priority, fastest first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.percentiles_by_dimension(wh.fact, wh.members, "priority", "first_response_minutes", broadcast=wh.broadcast_dims)


def median_resolution_by_agent_group(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Median resolution minutes per team, fastest first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.percentiles_by_dimension(wh.fact, wh.members, "agent_group", "resolution_minutes", with_p90=False, broadcast=wh.broadcast_dims)


def median_resolution_by_topic(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Median resolution minutes per topic, fastest first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.percentiles_by_dimension(wh.fact, wh.members, "topic", "resolution_minutes", with_p90=False, broadcast=wh.broadcast_dims)


def satisfaction_distribution(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Count and share per satisfaction score, unsurveyed included."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.satisfaction_distribution(wh.fact)


def satisfaction_rate(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Percent of surveyed tickets that were satisfied."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.satisfaction_rate(wh.fact)


def satisfaction_by_priority(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Satisfied percent per priority, lowest first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.satisfaction_by_dimension(wh.fact, wh.members, "priority", broadcast=wh.broadcast_dims)


def satisfaction_by_agent_group(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Satisfied percent per team, lowest first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.satisfaction_by_dimension(wh.fact, wh.members, "agent_group", broadcast=wh.broadcast_dims)


def satisfaction_by_topic(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Satisfied percent per topic, lowest first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.satisfaction_by_dimension(wh.fact, wh.members, "topic", broadcast=wh.broadcast_dims)


def avg_interactions(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Mean agent interactions per ticket."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.avg_interactions(wh.fact)


def avg_interactions_by_priority(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Mean agent interactions per priority, highest first."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.avg_interactions_by_dimension(wh.fact, wh.members, "priority", broadcast=wh.broadcast_dims)


def interactions_vs_resolution(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Tickets and mean resolution minutes per interaction count."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.interactions_vs_resolution(wh.fact)


def top_topics(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """The ten topics with the most tickets."""
    wh = _wh(spark, tables_dir, warehouse)
    return kpis.volume_by_dimension(wh.fact, wh.members, "topic", top=10, broadcast=wh.broadcast_dims)


def top_backlog_groups(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """The ten teams carrying the most backlog."""
    wh = warehouse or BacklogWarehouse(spark, tables_dir)
    return kpis.volume_by_dimension(wh.fact, wh.members, "agent_group", backlog_only=True, top=10, broadcast=wh.broadcast_dims)


# The thirty-nine result sets of the KPI script, in script order.
KPI_SCRIPT = (
    ("fact_row_count", fact_row_count),
    ("created_range", created_range),
    ("total_tickets", total_tickets),
    ("volume_by_day", volume_by_day),
    ("volume_by_week", volume_by_week),
    ("volume_by_month", volume_by_month),
    ("volume_by_source", volume_by_source),
    ("volume_by_priority", volume_by_priority),
    ("volume_by_topic", volume_by_topic),
    ("volume_by_agent_group", volume_by_agent_group),
    ("volume_by_support_level", volume_by_support_level),
    ("volume_by_country", volume_by_country),
    ("backlog_count", backlog_count),
    ("backlog_by_priority", backlog_by_priority),
    ("backlog_by_agent_group", backlog_by_agent_group),
    ("backlog_by_topic", backlog_by_topic),
    ("backlog_by_created_day", backlog_by_created_day),
    ("response_sla_rate", response_sla_rate),
    ("resolution_sla_rate", resolution_sla_rate),
    ("response_sla_by_priority", response_sla_by_priority),
    ("resolution_sla_by_priority", resolution_sla_by_priority),
    ("response_sla_by_agent_group", response_sla_by_agent_group),
    ("resolution_sla_by_agent_group", resolution_sla_by_agent_group),
    ("median_first_response", median_first_response),
    ("median_resolution", median_resolution),
    ("resolution_percentiles_by_priority", resolution_percentiles_by_priority),
    ("response_percentiles_by_priority", response_percentiles_by_priority),
    ("median_resolution_by_agent_group", median_resolution_by_agent_group),
    ("median_resolution_by_topic", median_resolution_by_topic),
    ("satisfaction_distribution", satisfaction_distribution),
    ("satisfaction_rate", satisfaction_rate),
    ("satisfaction_by_priority", satisfaction_by_priority),
    ("satisfaction_by_agent_group", satisfaction_by_agent_group),
    ("satisfaction_by_topic", satisfaction_by_topic),
    ("avg_interactions", avg_interactions),
    ("avg_interactions_by_priority", avg_interactions_by_priority),
    ("interactions_vs_resolution", interactions_vs_resolution),
    ("top_topics", top_topics),
    ("top_backlog_groups", top_backlog_groups),
)
