"""SLA against the fixed policy targets of each priority, and related reports.

Targets are wall-clock minutes per priority name (no business calendar); a
priority without a target gives NULL outcomes and is not eligible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.rates import round_ratio, score_pct
from deskpulse.functions.rules import SATISFIED_SCORE
from deskpulse.functions.timecols import add_minutes, minutes_between
from deskpulse.operators.kpis import dimension_key, with_dimension
from deskpulse.operators.lifecycle import completed
from deskpulse.operators.quantiles import with_percentiles


def _with_targets(fact: DataFrame, members: DataFrame, targets: DataFrame, how: str = "left",
                  broadcast: bool = True) -> DataFrame:
    rows = with_dimension(fact, members, "priority", broadcast)
    t = targets.select("priority_name", "response_target_minutes", "resolution_target_minutes")
    return rows.join(t, "priority_name", how)


def sla_by_policy(fact: DataFrame, members: DataFrame, targets: DataFrame, broadcast: bool = True) -> DataFrame:
    """ticket_id, priority_name, response_met, resolution_met against the policy targets."""
    rows = _with_targets(fact, members, targets, broadcast=broadcast)
    return rows.select(
        "ticket_id", "priority_name",
        (F.col("first_response_minutes") <= F.col("response_target_minutes")).alias("response_met"),
        (F.col("resolution_minutes") <= F.col("resolution_target_minutes")).alias("resolution_met"),
    )


def _eligible_outcomes(fact, members, targets, broadcast):
    """Per ticket and sla: eligible and met flags (resolution needs a completed ticket)."""
    rows = with_dimension(_with_targets(fact, members, targets, broadcast=broadcast), members, "status", broadcast)
    resp_ok = F.col("response_target_minutes").isNotNull() & F.col("first_response_minutes").isNotNull()
    reso_ok = (F.col("resolution_target_minutes").isNotNull() & F.col("resolution_minutes").isNotNull()
               & completed())
    return rows.select(
        dimension_key(fact, "agent_group"),
        F.inline(F.array(
            F.struct(F.lit("response").alias("sla"), resp_ok.alias("eligible"),
                     (resp_ok & (F.col("first_response_minutes") <= F.col("response_target_minutes"))).alias("met")),
            F.struct(F.lit("resolution").alias("sla"), reso_ok.alias("eligible"),
                     (reso_ok & (F.col("resolution_minutes") <= F.col("resolution_target_minutes"))).alias("met")),
        )),
    )


def sla_compliance_eligible(fact: DataFrame, members: DataFrame, targets: DataFrame,
                            broadcast: bool = True) -> DataFrame:
    """sla, eligible, met, compliance_pct among tickets with a target and a finished measurement."""
    out = _eligible_outcomes(fact, members, targets, broadcast).groupBy("sla").agg(
        F.count_if("eligible").alias("eligible"), F.count_if("met").alias("met"))
    return out.select("sla", "eligible", "met", round_ratio(F.col("met") * 100, F.col("eligible")).alias(
        "compliance_pct")).orderBy(F.col("sla").desc())


def sla_breaches_by_group(fact: DataFrame, members: DataFrame, targets: DataFrame,
                          broadcast: bool = True) -> DataFrame:
    """agent_group_name, sla, eligible, breaches, breach_rate_pct; most breaches first."""
    outcomes = _eligible_outcomes(fact, members, targets, broadcast).where("eligible")
    named = with_dimension(outcomes, members, "agent_group", broadcast)
    out = named.groupBy("agent_group_name", "sla").agg(
        F.count(F.lit(1)).alias("eligible"), F.count_if(~F.col("met")).alias("breaches"))
    return out.select("agent_group_name", "sla", "eligible", "breaches",
                      round_ratio(F.col("breaches") * 100, F.col("eligible")).alias("breach_rate_pct")) \
        .orderBy(F.col("breaches").desc(), F.col("agent_group_name"), F.col("sla"))


def sla_deadline_policy_audit(fact: DataFrame, members: DataFrame, targets: DataFrame,
                              broadcast: bool = True) -> DataFrame:
    """Per priority with a target: tickets and deadlines that differ from creation plus the target."""
    rows = _with_targets(fact, members, targets, how="inner", broadcast=broadcast)
    resp = add_minutes("created_time", "response_target_minutes")
    reso = add_minutes("created_time", "resolution_target_minutes")
    return (rows.groupBy("priority_name").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("expected_sla_first_response").isNotNull()
                   & (F.col("expected_sla_first_response") != resp)).alias("response_deadline_mismatches"),
        F.count_if(F.col("expected_sla_resolution").isNotNull()
                   & (F.col("expected_sla_resolution") != reso)).alias("resolution_deadline_mismatches"),
    ).orderBy("priority_name"))


def resolve_to_close(fact: DataFrame, members: DataFrame, dim: str = "priority", broadcast: bool = True) -> DataFrame:
    """Per member name: closed tickets and median / p90 minutes from resolution to closure."""
    rows = with_dimension(fact, members, "status", broadcast).where(
        (F.col("status_name") == "Closed") & F.col("resolution_time").isNotNull() & F.col("close_time").isNotNull())
    name = f"{dim}_name"
    rows = with_dimension(rows, members, dim, broadcast).withColumn(
        "m", minutes_between("resolution_time", "close_time"))
    counted = rows.groupBy(name).agg(F.count(F.lit(1)).alias("tickets"))
    return (with_percentiles(counted, rows, [name], "m", (0.5, 0.9), ["median_minutes", "p90_minutes"])
            .select(name, "tickets", "median_minutes", "p90_minutes").orderBy(name))


def satisfaction_by_sla(fact: DataFrame) -> DataFrame:
    """response_met, resolution_met, tickets, satisfaction_rate_pct per combination of label flags."""
    return (fact.groupBy(F.col("response_sla_flag_bool").alias("response_met"),
                         F.col("resolution_sla_flag_bool").alias("resolution_met"))
            .agg(F.count(F.lit(1)).alias("tickets"),
                 score_pct("satisfaction_score", SATISFIED_SCORE).alias("satisfaction_rate_pct"))
            .orderBy("response_met", "resolution_met"))
