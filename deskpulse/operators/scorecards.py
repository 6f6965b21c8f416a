"""Scorecards: the core KPIs side by side per queue, category, segment, agent and week.

Every scorecard is one grouped aggregate whose functions all combine map-side
(count, count_if, exact sums), so a hot key such as the dispatch pool is
pre-aggregated on every partition before the exchange, plus exact medians
from ``exact_percentiles``, which spreads even a hot group's values over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.rates import exact_mean2, flag_pct, score_pct
from deskpulse.functions.rules import SATISFIED_SCORE
from deskpulse.functions.timecols import week_start
from deskpulse.operators.kpis import dimension_key, with_dimension
from deskpulse.operators.quantiles import exact_percentiles, with_percentiles


CORE_COLUMNS = ("tickets", "median_resolution_minutes", "response_sla_compliance_pct",
                "resolution_sla_compliance_pct")


def core_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("tickets"),
        flag_pct("response_sla_flag_bool").alias("response_sla_compliance_pct"),
        flag_pct("resolution_sla_flag_bool").alias("resolution_sla_compliance_pct"),
    ]


def core_kpis_by(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Tickets, exact median resolution and both SLA rates per group of ``keys``."""
    counted = rows.groupBy(*keys).agg(*core_counts())
    out = with_percentiles(counted, rows, keys, "resolution_minutes", (0.5,), ["median_resolution_minutes"])
    return out.select(*keys, *CORE_COLUMNS)


def dimension_scorecard(fact: DataFrame, members: DataFrame, dim: str, broadcast: bool = True) -> DataFrame:
    """<dim>_name, tickets, median_resolution_minutes and both SLA rates, busiest first."""
    name = f"{dim}_name"
    rows = with_dimension(fact, members, dim, broadcast)
    return core_kpis_by(rows, [name]).orderBy(F.col("tickets").desc(), F.col(name))


def segment_scorecard(fact: DataFrame, members: DataFrame, broadcast: bool = True) -> DataFrame:
    """segment_kind, segment_value and the core KPIs for product group, support level and country.

    Each ticket is counted once per segment kind: the rows are unfolded into
    (kind, value) pairs, which is what grouping sets do internally, and one
    grouped aggregate serves all three blocks.
    """
    rows = with_dimension(with_dimension(fact, members, "support_level", broadcast), members, "country", broadcast)
    pairs = F.array(*[F.struct(F.lit(k).alias("segment_kind"), F.col(c).alias("segment_value"))
                      for k, c in (("product_group", "product_group"), ("support_level", "support_level_name"),
                                   ("country", "country_name"))])
    long = rows.select(F.inline(pairs), "resolution_minutes", "response_sla_flag_bool", "resolution_sla_flag_bool")
    return core_kpis_by(long, ["segment_kind", "segment_value"]).orderBy(
        "segment_kind", F.col("tickets").desc(), F.col("segment_value").asc_nulls_last())


def agent_scorecard(fact: DataFrame, members: DataFrame, broadcast: bool = True) -> DataFrame:
    """Per team and agent: workload, backlog, resolution time, SLA, interactions and satisfaction."""
    rows = with_dimension(fact, members, "agent_group", broadcast)
    keys = ["agent_group_name", "agent_name"]
    counted = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if("backlog_flag").alias("backlog_tickets"),
        flag_pct("resolution_sla_flag_bool").alias("resolution_sla_compliance_pct"),
        exact_mean2("agent_interactions").alias("avg_agent_interactions"),
        score_pct("satisfaction_score", SATISFIED_SCORE).alias("satisfaction_rate_pct"),
    )
    out = with_percentiles(counted, rows, keys, "resolution_minutes", (0.5,), ["median_resolution_minutes"])
    return out.select(*keys, "tickets", "backlog_tickets", "median_resolution_minutes",
                      "resolution_sla_compliance_pct", "avg_agent_interactions", "satisfaction_rate_pct").orderBy(
        "agent_group_name", F.col("tickets").desc(), F.col("agent_name").asc_nulls_last())


def weekly_sla_trend(fact: DataFrame) -> DataFrame:
    """week_start, tickets and both SLA compliance rates per Monday week."""
    return (fact.groupBy(week_start("created_time").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("tickets"),
                 flag_pct("response_sla_flag_bool").alias("response_sla_compliance_pct"),
                 flag_pct("resolution_sla_flag_bool").alias("resolution_sla_compliance_pct"))
            .orderBy("week_start"))


def duration_in_units(fact: DataFrame, members: DataFrame, dim: str = "priority", broadcast: bool = True) -> DataFrame:
    """Median response in hours and median resolution in hours and days, per member name."""
    name = f"{dim}_name"
    rows = with_dimension(fact.select(dimension_key(fact, dim), "first_response_minutes", "resolution_minutes"), members, dim,
                          broadcast)
    out = exact_percentiles(rows, [name], "first_response_minutes", (0.5,), ["_r"])
    out = with_percentiles(out, rows, [name], "resolution_minutes", (0.5,), ["_s"])
    return out.select(name, (F.col("_r") / 60).alias("median_first_response_hours"),
                      (F.col("_s") / 60).alias("median_resolution_hours"),
                      (F.col("_s") / 1440).alias("median_resolution_days")).orderBy(name)
