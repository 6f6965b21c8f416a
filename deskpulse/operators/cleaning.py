"""Cleaning: raw ticket extract rows to typed clean rows, and the cleaning gate.

Cleaning is one projection with no shuffle; it runs map-side on any number of
partitions. The gate is one aggregate pass (plus one distinct count for the
duplicate check) and only its counts reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.rules import (
    BACKLOG_STATUSES,
    MISSING_TOKENS,
    RAW_TEXT_COLUMNS,
    SATISFACTION_SCORES,
    SLA_MET_LABEL,
    TIME_COLUMNS,
)
from deskpulse.functions.text import null_if_missing, strip_whitespace
from deskpulse.functions.timecols import minutes_between, parse_ticket_time

CLEAN_COLUMNS = RAW_TEXT_COLUMNS + (
    "first_response_minutes", "resolution_minutes",
    "response_sla_met_recalc", "resolution_sla_met_recalc",
    "response_sla_flag_bool", "resolution_sla_flag_bool",
    "backlog_flag", "satisfaction_score",
)

# Ends are \z: a plain $ would also accept a trailing line break.
_DIGITS = r"^[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _met_on_time(actual: Column, deadline: Column) -> Column:
    return F.coalesce(actual <= deadline, F.lit(False))


def _label_is_met(label: Column) -> Column:
    return F.coalesce(strip_whitespace(label) == F.lit(SLA_MET_LABEL), F.lit(False))


def clean_tickets(
    raw: DataFrame,
    keep: tuple[str, ...] = (),
    missing_tokens=MISSING_TOKENS,
    backlog_statuses=BACKLOG_STATUSES,
    satisfaction_scores=SATISFACTION_SCORES,
) -> DataFrame:
    """Typed clean rows, one per raw row, repeats kept.

    Missing-value tokens become NULL; the six time columns are parsed; durations,
    recalculated SLA flags, label flags, the backlog flag and the satisfaction
    score are derived. ``keep`` names extra raw columns (such as ``batch_id``) to
    carry along after the 30 clean columns.
    """
    text = {c: null_if_missing(c, missing_tokens) for c in RAW_TEXT_COLUMNS}
    typed = dict(text)
    for c in TIME_COLUMNS:
        typed[c] = parse_ticket_time(text[c])
    typed["agent_interactions"] = F.when(
        text["agent_interactions"].rlike(_DIGITS), text["agent_interactions"].try_cast("int")
    )
    for c in ("latitude", "longitude"):
        typed[c] = F.when(text[c].rlike(_DECIMAL), text[c].try_cast("double"))

    score_map = F.create_map(*[x for k, v in satisfaction_scores.items() for x in (F.lit(k), F.lit(v))])
    base = raw.select(*[typed[c].alias(c) for c in RAW_TEXT_COLUMNS], *keep)
    return base.select(
        *RAW_TEXT_COLUMNS,
        minutes_between("created_time", "first_response_time").alias("first_response_minutes"),
        minutes_between("created_time", "resolution_time").alias("resolution_minutes"),
        _met_on_time(F.col("first_response_time"), F.col("expected_sla_to_first_response")).alias(
            "response_sla_met_recalc"),
        _met_on_time(F.col("resolution_time"), F.col("expected_sla_to_resolve")).alias(
            "resolution_sla_met_recalc"),
        _label_is_met(F.col("sla_for_first_response")).alias("response_sla_flag_bool"),
        _label_is_met(F.col("sla_for_resolution")).alias("resolution_sla_flag_bool"),
        F.coalesce(strip_whitespace("status").isin(*backlog_statuses), F.lit(False)).alias("backlog_flag"),
        F.try_element_at(score_map, F.col("survey_results")).cast("int").alias("satisfaction_score"),
        *keep,
    )


def quality_gate_report(clean: DataFrame) -> DataFrame:
    """Every cleaning-gate count in one report: check_name, column_name, violations, passed.

    One scan computes all row-level counts; the duplicate-id check adds a
    distinct count over ``ticket_id`` (untrimmed, NULL counted as one value).
    """
    checks: list[tuple[str, str, Column]] = []
    for c in TIME_COLUMNS:
        checks.append(("missing_timestamp", c, F.count_if(F.col(c).isNull())))
    checks.append(("unmapped_survey", "satisfaction_score", F.count_if(F.col("satisfaction_score").isNull())))
    # Rows minus distinct ids; wrapping the id in a struct makes NULL one distinct value.
    checks.append(("duplicate_id", "ticket_id",
                   F.count(F.lit(1)) - F.count_distinct(F.struct(F.col("ticket_id")))))
    for c in ("first_response_minutes", "resolution_minutes"):
        checks.append(("negative_duration", c, F.count_if(F.col(c) < 0)))
    for later, earlier in (("first_response_time", "created_time"),
                           ("resolution_time", "first_response_time"),
                           ("close_time", "resolution_time")):
        checks.append(("chronology", later, F.count_if(F.col(later) < F.col(earlier))))
    for sla in ("response", "resolution"):
        checks.append(("sla_mismatch", sla,
                       F.count_if(F.col(f"{sla}_sla_met_recalc") != F.col(f"{sla}_sla_flag_bool"))))

    counts = clean.agg(*[expr.cast("long").alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
    stack = ", ".join(f"'{name}', '{col}', c{i}" for i, (name, col, _) in enumerate(checks))
    report = counts.selectExpr(f"stack({len(checks)}, {stack}) as (check_name, column_name, violations)")
    return report.withColumn("passed", F.col("violations") == F.lit(0))


class QualityGateError(RuntimeError):
    """Raised when the cleaning gate finds violations; carries every count."""

    def __init__(self, failures: list[tuple[str, str, int]]):
        self.failures = failures
        lines = ", ".join(f"{n}({c})={v}" for n, c, v in failures)
        super().__init__(f"cleaning gate failed: {lines}")


def enforce_quality_gate(report: DataFrame) -> list[tuple[str, str, int]]:
    """Collect the (fifteen-row) report and raise when any count is non-zero."""
    rows = report.collect()
    failures = [(r.check_name, r.column_name, r.violations) for r in rows if not r.passed]
    if failures:
        raise QualityGateError(failures)
    return [(r.check_name, r.column_name, r.violations) for r in rows]
