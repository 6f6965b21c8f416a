"""Lists of tickets for people to work through: overdue ones, and rows that the cleaning gate rejects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.rules import RAW_TEXT_COLUMNS, TIME_COLUMNS
from deskpulse.functions.timecols import minutes_between
from deskpulse.operators.cleaning import clean_tickets
from deskpulse.operators.positions import with_positions


def risk_worklist(fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Open tickets with the minutes left to their deadline and their place in the team's queue, earliest deadline first."""
    now = F.lit(as_of).cast("timestamp_ntz")
    deadline = F.col("expected_sla_resolution")
    tickets = fact.where(F.col("backlog_flag") & (F.col("created_time") <= now)).select(
        "ticket_id", "agent_group_name", "priority_name", deadline.alias("deadline"), minutes_between(now, deadline).alias("minutes_left"),
        (now > deadline).alias("overdue"))
    return with_positions(tickets, "agent_group_name", [F.col("deadline").asc_nulls_last(), F.col("ticket_id").asc()], "queue_position")


def gate_violations(raw: DataFrame) -> DataFrame:
    """ticket_id, check_name, column_name, value, violations: every breach of the cleaning gate, with the raw text at fault.

    Per check and column the violations add up to the gate's own count.
    """
    rows = clean_tickets(raw.withColumn("_raw", F.struct(*RAW_TEXT_COLUMNS)), keep=("_raw",))

    def breach(check: str, column: str, broken: Column, raw_column: str | None = None) -> Column:
        value = F.col("_raw")[raw_column] if raw_column else F.lit(None).cast("string")
        return F.when(broken, F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), value.alias("value")))

    found = [breach("missing_timestamp", c, F.col(c).isNull(), c) for c in TIME_COLUMNS]
    found.append(breach("unmapped_survey", "satisfaction_score", F.col("satisfaction_score").isNull(), "survey_results"))
    found += [breach("negative_duration", c, F.col(c) < 0) for c in ("first_response_minutes", "resolution_minutes")]
    steps = ("created_time", "first_response_time", "resolution_time", "close_time")
    found += [breach("chronology", later, F.col(later) < F.col(earlier)) for earlier, later in zip(steps, steps[1:])]
    found += [breach("sla_mismatch", sla, F.col(f"{sla}_sla_met_recalc") != F.col(f"{sla}_sla_flag_bool"), label)
              for sla, label in (("response", "sla_for_first_response"), ("resolution", "sla_for_resolution"))]
    by_row = (rows.select("ticket_id", F.inline(F.array_compact(F.array(*found))))
              .groupBy("ticket_id", "check_name", "column_name", "value").agg(F.count("*").alias("violations")))
    repeated = rows.groupBy("ticket_id").agg((F.count("*") - 1).alias("violations")).where("violations > 0").select(
        "ticket_id", F.lit("duplicate_id").alias("check_name"), F.lit("ticket_id").alias("column_name"), F.lit(None).cast("string").alias("value"), "violations")
    return by_row.unionByName(repeated)
