"""Warehouse KPIs over the ticket fact.

Each KPI is a grouped aggregate. A dimension's name stands in the fact itself or, in
a loaded warehouse, comes from a broadcast join of the member table (tiny,
size-checked by the caller) on the member id. Then follow a partial aggregate, one
small exchange and a final aggregate. Groups with no rows are
absent, never zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.rates import exact_mean2, exact_mean2_minutes, flag_pct, round_ratio, score_pct
from deskpulse.functions.rules import SATISFIED_SCORE
from deskpulse.functions.timecols import month_start, week_start
from deskpulse.operators.dimensions import dimension_table
from deskpulse.operators.quantiles import exact_percentiles, with_percentiles

SLA_FLAGS = {"response": "response_sla_flag_bool", "resolution": "resolution_sla_flag_bool"}


def dimension_key(fact: DataFrame, dim: str) -> str:
    """The fact's column for a dimension: the member's name where the fact holds it, else its id."""
    return f"{dim}_name" if f"{dim}_name" in fact.columns else f"{dim}_id"


def with_dimension(fact: DataFrame, members: DataFrame | None, dim: str, broadcast: bool = True) -> DataFrame:
    """The fact with ``<dim>_name``: as it is where it holds the name, else from an inner join on ``<dim>_id``."""
    if f"{dim}_name" in fact.columns:
        return fact
    table = dimension_table(members, dim)
    table = F.broadcast(table) if broadcast else table
    return fact.join(table, f"{dim}_id", "inner")


def _n() -> Column:
    return F.count(F.lit(1))


# ---- sanity and volume -----------------------------------------------------

def fact_row_count(fact: DataFrame) -> DataFrame:
    return fact.agg(_n().alias("fact_ticket_rows")).select(
        "fact_ticket_rows", F.col("fact_ticket_rows").alias("total_tickets"))


def created_range(fact: DataFrame) -> DataFrame:
    return fact.agg(F.min("created_time").alias("min_created_time"),
                    F.max("created_time").alias("max_created_time"))


_GRAINS = {
    "day": ("created_date", lambda c: F.to_date(c)),
    "week": ("week_start", week_start),
    "month": ("month_start", month_start),
}


def volume_by_period(fact: DataFrame, grain: str = "day", backlog_only: bool = False,
                     count_name: str = "tickets") -> DataFrame:
    """Tickets per creation day, Monday week or month, oldest first."""
    name, fn = _GRAINS[grain]
    rows = fact.where("backlog_flag") if backlog_only else fact
    return rows.groupBy(fn(F.col("created_time")).alias(name)).agg(_n().alias(count_name)).orderBy(name)


def volume_by_column(fact: DataFrame, column: str) -> DataFrame:
    """Tickets per value of a fact column (NULL its own group), largest first."""
    return fact.groupBy(column).agg(_n().alias("tickets")).orderBy(
        F.col("tickets").desc(), F.col(column).asc_nulls_last())


def volume_by_dimension(fact: DataFrame, members: DataFrame, dim: str, backlog_only: bool = False,
                        top: int | None = None, broadcast: bool = True) -> DataFrame:
    """Tickets (or backlog tickets) per dimension member name, largest first."""
    count_name = "backlog_tickets" if backlog_only else "tickets"
    rows = fact.where("backlog_flag") if backlog_only else fact
    name = f"{dim}_name"
    out = with_dimension(rows.select(dimension_key(rows, dim)), members, dim, broadcast).groupBy(name).agg(
        _n().alias(count_name)).orderBy(F.col(count_name).desc(), F.col(name).asc())
    return out.limit(top) if top else out


# ---- backlog -----------------------------------------------------------------

def backlog_count(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_if("backlog_flag").alias("backlog_tickets"))


# ---- SLA compliance (label flags) -----------------------------------------------

def sla_rate(fact: DataFrame, sla: str) -> DataFrame:
    return fact.agg(flag_pct(SLA_FLAGS[sla]).alias(f"{sla}_sla_compliance_pct"))


def sla_rate_by_dimension(fact: DataFrame, members: DataFrame, dim: str, sla: str,
                          order: str = "name", broadcast: bool = True) -> DataFrame:
    """Compliance per member name; ``order`` is ``name`` or ``rate`` (worst first)."""
    name, rate = f"{dim}_name", f"{sla}_sla_compliance_pct"
    out = with_dimension(fact, members, dim, broadcast).groupBy(name).agg(flag_pct(SLA_FLAGS[sla]).alias(rate))
    if order == "rate":
        return out.orderBy(F.col(rate).asc_nulls_last(), F.col(name).asc())
    return out.orderBy(F.col(name).asc())


# ---- time to respond and resolve -------------------------------------------------

_DURATION_LABEL = {"first_response_minutes": "first_response", "resolution_minutes": "resolution"}


def median_minutes(fact: DataFrame, column: str) -> DataFrame:
    return exact_percentiles(fact, [], column, (0.5,), [f"median_{column}"])


def percentiles_by_dimension(fact: DataFrame, members: DataFrame, dim: str, column: str,
                             with_p90: bool = True, broadcast: bool = True) -> DataFrame:
    """Exact median (and p90) of a duration per member name, fastest median first."""
    name = f"{dim}_name"
    label = _DURATION_LABEL[column]
    rows = with_dimension(fact.select(dimension_key(fact, dim), column), members, dim, broadcast)
    qs, names = ((0.5, 0.9), [f"median_{label}_minutes", f"p90_{label}_minutes"]) if with_p90 else \
        ((0.5,), [f"median_{label}_minutes"])
    out = exact_percentiles(rows, [name], column, qs, names)
    return out.orderBy(F.col(f"median_{label}_minutes").asc_nulls_last(), F.col(name).asc())


# ---- satisfaction, workload and top lists -------------------------------------------

def satisfaction_distribution(fact: DataFrame) -> DataFrame:
    """Count and share per score, NULL its own group.

    The total is a window over the (at most four) grouped rows, never over tickets.
    """
    counts = fact.groupBy("satisfaction_score").agg(_n().alias("tickets"))
    total = F.sum("tickets").over(Window.partitionBy())
    return (counts.select("satisfaction_score", "tickets", round_ratio(F.col("tickets") * 100, total).alias("pct"))
            .orderBy(F.col("satisfaction_score").desc_nulls_first()))


def satisfaction_rate(fact: DataFrame) -> DataFrame:
    return fact.agg(score_pct("satisfaction_score", SATISFIED_SCORE).alias("satisfaction_rate_pct"))


def satisfaction_by_dimension(fact: DataFrame, members: DataFrame, dim: str, broadcast: bool = True) -> DataFrame:
    name = f"{dim}_name"
    return (with_dimension(fact.select(dimension_key(fact, dim), "satisfaction_score"), members, dim, broadcast)
            .groupBy(name).agg(score_pct("satisfaction_score", SATISFIED_SCORE).alias("satisfaction_rate_pct"))
            .orderBy(F.col("satisfaction_rate_pct").asc_nulls_last(), F.col(name).asc()))


def avg_interactions(fact: DataFrame) -> DataFrame:
    return fact.agg(exact_mean2("agent_interactions").alias("avg_agent_interactions"))


def avg_interactions_by_dimension(fact: DataFrame, members: DataFrame, dim: str, broadcast: bool = True) -> DataFrame:
    name = f"{dim}_name"
    return (with_dimension(fact.select(dimension_key(fact, dim), "agent_interactions"), members, dim, broadcast)
            .groupBy(name).agg(exact_mean2("agent_interactions").alias("avg_agent_interactions"))
            .orderBy(F.col("avg_agent_interactions").desc_nulls_first(), F.col(name).asc()))


def interactions_vs_resolution(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("agent_interactions")
            .agg(_n().alias("tickets"), exact_mean2_minutes("resolution_minutes").alias("avg_resolution_minutes"))
            .orderBy(F.col("agent_interactions").asc_nulls_last()))


# ---- cleaning-run snapshot --------------------------------------------------------------

def kpi_snapshot(clean: DataFrame) -> DataFrame:
    """One unrounded summary row of the clean rows; SLA rates use the recalculated flags, 0-1."""
    n = _n()
    counts = clean.agg(
        n.alias("tickets_total"),
        F.count_if("backlog_flag").alias("backlog_open_tickets"),
        F.avg("satisfaction_score").alias("satisfaction_avg_score"),
        F.when(n > 0, F.count_if("response_sla_met_recalc") / n).alias("response_sla_rate"),
        F.when(n > 0, F.count_if("resolution_sla_met_recalc") / n).alias("resolution_sla_rate"),
    )
    out = with_percentiles(counts, clean, [], "first_response_minutes", (0.5,), ["first_response_median_min"])
    out = with_percentiles(out, clean, [], "resolution_minutes", (0.5,), ["resolution_median_min"])
    return out.select("tickets_total", "first_response_median_min", "resolution_median_min", "backlog_open_tickets",
                      "satisfaction_avg_score", "response_sla_rate", "resolution_sla_rate")
