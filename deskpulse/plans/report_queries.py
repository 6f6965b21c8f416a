"""Reports beyond the KPI script, each a function of (spark, tables_dir).

Report parameters (reporting date, period, slice) are keyword arguments with
the defaults the dashboard uses.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.rates import round_ratio
from deskpulse.operators import history, kpis, lifecycle, profiling, scorecards, sla_policy
from deskpulse.operators.cleaning import quality_gate_report
from deskpulse.operators.quantiles import with_percentiles
from deskpulse.plans.warehouse import ReportWarehouse
from deskpulse.sources import tables

REPORT_DATE = dt.date(2025, 6, 30)
PERIOD = (dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 1))


def _wh(spark, tables_dir) -> ReportWarehouse:
    return ReportWarehouse(spark, tables_dir)


# ---- status history -----------------------------------------------------------------

def reopen_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of resolved tickets reopened at least once, from the status history."""
    return history.reopen_rate(tables.read_status_log(spark, tables_dir))


def first_response_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First response per fact ticket from its earliest non-creation event, beside the stored value."""
    wh = _wh(spark, tables_dir)
    return history.first_response_from_history(tables.read_status_log(spark, tables_dir), wh.fact)


def status_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-to-status transition counts with their median time."""
    return history.transition_matrix(tables.read_status_log(spark, tables_dir))


def time_in_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long tickets stay in each status."""
    return history.time_in_status(tables.read_status_log(spark, tables_dir))


def reopen_rate_by_agent_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reopen share of resolved tickets per team, worst first: which queues close tickets too early."""
    wh = _wh(spark, tables_dir)
    flags = history.reopen_flags(tables.read_status_log(spark, tables_dir))
    teams = wh.fact.select("ticket_id", "agent_group_name")
    return (flags.join(teams, "ticket_id", "inner").groupBy("agent_group_name")
            .agg(F.count(F.lit(1)).alias("resolved_tickets"), F.count_if("reopened").alias("reopened_tickets"))
            .select("agent_group_name", "resolved_tickets", "reopened_tickets",
                    round_ratio(F.col("reopened_tickets") * 100, F.col("resolved_tickets")).alias("reopen_rate_pct"))
            .orderBy(F.col("reopen_rate_pct").desc_nulls_last(), "agent_group_name"))


def time_in_status_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and p90 minutes spent in each status per priority: where urgent tickets wait."""
    wh = _wh(spark, tables_dir)
    stays = history.status_stays(tables.read_status_log(spark, tables_dir))
    prio = wh.fact.select("ticket_id", "priority_name")
    rows = stays.join(prio, "ticket_id", "inner")
    keys = ["priority_name", "status"]
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("stays"))
    return (with_percentiles(counted, rows, keys, "minutes", (0.5, 0.9), ["median_minutes", "p90_minutes"])
            .select(*keys, "stays", "median_minutes", "p90_minutes").orderBy(*keys))


def backlog_by_day_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-day backlog for every day, from the status history rather than creation and resolution times."""
    return history.backlog_by_day_from_history(tables.read_status_log(spark, tables_dir))


def approx_active_tickets_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tickets touched per day."""
    return history.approx_active_tickets_by_day(tables.read_status_log(spark, tables_dir))


def approx_resolution_quantiles_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and p90 resolution minutes per agent, exact ticket counts."""
    q = history.approx_quantiles_by(_wh(spark, tables_dir).fact, "agent_name", "resolution_minutes")
    return q.select("agent_name", "tickets", F.col("_q")[0].alias("p50_resolution_minutes"),
                    F.col("_q")[1].alias("p90_resolution_minutes")).orderBy(F.col("agent_name").asc_nulls_last())


# ---- profiling ------------------------------------------------------------------------

def column_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns, types and row count of the raw extract."""
    return profiling.column_overview(tables.read_ticket_export(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per raw column, most first."""
    return profiling.null_counts(tables.read_ticket_export(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of status, priority, survey and the top ten agent groups."""
    return profiling.value_counts(tables.read_ticket_export(spark, tables_dir))


def duration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution summary of both durations over the clean rows."""
    return profiling.duration_summary(_wh(spark, tables_dir).clean)


def sla_match_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of SLA labels with the SLA recalculated from timestamps."""
    return profiling.sla_match_distribution(_wh(spark, tables_dir).clean)


def values_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column catalog of the raw extract."""
    return profiling.values_catalog(tables.read_ticket_export(spark, tables_dir))


def allowed_values_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unexpected category values and allowed values never seen."""
    raw = tables.read_ticket_export(spark, tables_dir)
    domains = tables.read_value_domains(spark, tables_dir)
    # The domain table is a short configuration list; only its column names reach the driver.
    names = {r.column_name for r in domains.select("column_name").distinct().collect()}
    checked = [c for c in raw.columns if c in names and c not in ("batch_id", "extracted_at")]
    return profiling.allowed_values_check(raw, domains, checked)


def coordinate_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates outside valid latitude and longitude ranges."""
    return profiling.coordinate_range_check(_wh(spark, tables_dir).fact)


# ---- lifecycle --------------------------------------------------------------------------

def open_by_missing_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open-by-missing-resolution flag beside the status-based backlog flag."""
    return lifecycle.open_by_missing_resolution(_wh(spark, tables_dir).fact)


def slice_tickets(spark: SparkSession, tables_dir: str, priorities=("Critical", "High"),
                  sources=("Email",)) -> DataFrame:
    """Fact rows of a dashboard slice (priority names and sources)."""
    wh = _wh(spark, tables_dir)
    rows = lifecycle.slice_tickets(wh.fact, wh.members, {"priority": list(priorities)}, list(sources),
                                   broadcast=wh.broadcast_dims)
    return kpis.with_dimension(rows, wh.members, "priority", wh.broadcast_dims).select(
        "ticket_id", "priority_name", "source", "created_time")


def created_in_period(spark: SparkSession, tables_dir: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    """Tickets created in a reporting period (start included, end excluded)."""
    return lifecycle.created_in_period(_wh(spark, tables_dir).fact, start, end)


def created_vs_resolved(spark: SparkSession, tables_dir: str, grain: str = "month") -> DataFrame:
    """Tickets created and completed per month."""
    wh = _wh(spark, tables_dir)
    return lifecycle.created_vs_resolved(wh.fact, wh.members, grain, wh.broadcast_dims)


def backlog_aging(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Backlog by age bucket at a reporting date."""
    return lifecycle.backlog_aging(_wh(spark, tables_dir).fact, as_of)


def backlog_aging_by_agent_group(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Backlog age buckets per team."""
    wh = _wh(spark, tables_dir)
    return lifecycle.backlog_aging_by_dimension(wh.fact, wh.members, "agent_group", as_of, broadcast=wh.broadcast_dims)


def backlog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-day backlog for every day."""
    wh = _wh(spark, tables_dir)
    return lifecycle.backlog_history(wh.fact, wh.members, wh.broadcast_dims)


# ---- SLA policy ----------------------------------------------------------------------------

def sla_by_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticket, response and resolution outcome against the priority's policy targets."""
    wh = _wh(spark, tables_dir)
    return sla_policy.sla_by_policy(wh.fact, wh.members, wh.sla_targets, wh.broadcast_dims)


def sla_compliance_eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy compliance among eligible tickets, response and resolution."""
    wh = _wh(spark, tables_dir)
    return sla_policy.sla_compliance_eligible(wh.fact, wh.members, wh.sla_targets, wh.broadcast_dims)


def sla_breaches_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy breaches per team and SLA, most breaches first."""
    wh = _wh(spark, tables_dir)
    return sla_policy.sla_breaches_by_group(wh.fact, wh.members, wh.sla_targets, wh.broadcast_dims)


def sla_deadline_policy_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deadlines that differ from creation plus the policy target, per priority."""
    wh = _wh(spark, tables_dir)
    return sla_policy.sla_deadline_policy_audit(wh.fact, wh.members, wh.sla_targets, wh.broadcast_dims)


def resolve_to_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from resolution to closure per priority, closed tickets only."""
    wh = _wh(spark, tables_dir)
    return sla_policy.resolve_to_close(wh.shared_fact, wh.members, "priority", wh.broadcast_dims)


def satisfaction_by_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Satisfied share per combination of SLA label outcomes."""
    return sla_policy.satisfaction_by_sla(_wh(spark, tables_dir).fact)


# ---- scorecards --------------------------------------------------------------------------------

def queue_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core KPIs per agent group."""
    wh = _wh(spark, tables_dir)
    return scorecards.dimension_scorecard(wh.shared_fact, wh.members, "agent_group", wh.broadcast_dims)


def category_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core KPIs per topic."""
    wh = _wh(spark, tables_dir)
    return scorecards.dimension_scorecard(wh.shared_fact, wh.members, "topic", wh.broadcast_dims)


def segment_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core KPIs per product group, support level and country."""
    wh = _wh(spark, tables_dir)
    return scorecards.segment_scorecard(wh.shared_fact, wh.members, wh.broadcast_dims)


def agent_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agent drill-down within each team."""
    wh = _wh(spark, tables_dir)
    return scorecards.agent_scorecard(wh.shared_fact, wh.members, wh.broadcast_dims)


def weekly_sla_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly volume with both SLA compliance rates."""
    return scorecards.weekly_sla_trend(_wh(spark, tables_dir).fact)


def duration_in_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median response and resolution per priority in hours and days."""
    wh = _wh(spark, tables_dir)
    return scorecards.duration_in_units(wh.shared_fact, wh.members, "priority", wh.broadcast_dims)


# ---- dashboard ------------------------------------------------------------------------------------

def _long(df: DataFrame, page: str, metric: str, label, value: str) -> DataFrame:
    lab = F.lit(None).cast("string") if label is None else F.col(label).cast("string")
    return df.select(F.lit(page).alias("page"), F.lit(metric).alias("metric"), lab.alias("label"),
                     F.col(value).cast("double").alias("value"))


def dashboard_datasets(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """page, metric, label, value: the numbers behind the overview, drivers and data-quality pages."""
    wh = _wh(spark, tables_dir)
    fact, members, b = wh.shared_fact, wh.members, wh.broadcast_dims
    cvr = lifecycle.created_vs_resolved(fact, members, "month", b)
    parts = [
        _long(kpis.backlog_count(fact), "overview", "backlog_tickets", None, "backlog_tickets"),
        _long(kpis.sla_rate(fact, "response"), "overview", "response_sla_compliance_pct", None,
              "response_sla_compliance_pct"),
        _long(kpis.sla_rate(fact, "resolution"), "overview", "resolution_sla_compliance_pct", None,
              "resolution_sla_compliance_pct"),
        _long(cvr, "overview", "created", "month_start", "created"),
        _long(cvr, "overview", "resolved", "month_start", "resolved"),
        _long(lifecycle.backlog_aging(fact, as_of), "overview", "backlog_by_age", "age_bucket", "backlog_tickets"),
        _long(kpis.volume_by_dimension(fact, members, "topic", broadcast=b), "drivers", "tickets_by_topic",
              "topic_name", "tickets"),
        _long(kpis.sla_rate_by_dimension(fact, members, "priority", "response", broadcast=b), "drivers",
              "response_sla_by_priority", "priority_name", "response_sla_compliance_pct"),
        _long(kpis.sla_rate_by_dimension(fact, members, "priority", "resolution", broadcast=b), "drivers",
              "resolution_sla_by_priority", "priority_name", "resolution_sla_compliance_pct"),
        _long(kpis.percentiles_by_dimension(fact, members, "agent_group", "resolution_minutes", False, b),
              "drivers", "median_resolution_by_agent_group", "agent_group_name", "median_resolution_minutes"),
        _long(kpis.percentiles_by_dimension(fact, members, "topic", "resolution_minutes", False, b),
              "drivers", "median_resolution_by_topic", "topic_name", "median_resolution_minutes"),
    ]
    gate = quality_gate_report(wh.clean).where(
        F.col("check_name").isin("duplicate_id", "negative_duration", "chronology", "sla_mismatch"))
    parts.append(gate.select(F.lit("data_quality").alias("page"), F.col("check_name").alias("metric"),
                             F.col("column_name").alias("label"), F.col("violations").cast("double").alias("value")))
    return reduce(DataFrame.unionByName, parts)
