"""Whole status paths of tickets, and where the log disagrees with the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.rates import round_ratio
from deskpulse.functions.rules import CANONICAL_STATUSES
from deskpulse.functions.text import canonical_status, strip_whitespace
from deskpulse.functions.timecols import minutes_between
from deskpulse.operators.history import unique_events, unique_events_by_ticket
from deskpulse.operators.quantiles import with_percentiles
from deskpulse.session import materialize


def ticket_paths(log: DataFrame, statuses=CANONICAL_STATUSES) -> DataFrame:
    """(ticket_id, path, minutes): all statuses of each ticket in order, and the time from first to last event."""
    events = unique_events_by_ticket(log).withColumn("status", canonical_status("status", statuses))
    steps = F.array_sort(F.collect_list(F.struct("event_time", "seq", "event_id", "status")))
    return events.groupBy("ticket_id").agg(steps.alias("steps")).select(
        "ticket_id", F.array_join(F.col("steps.status"), " > ").alias("path"),
        minutes_between(F.col("steps")[0]["event_time"], F.element_at("steps", -1)["event_time"]).alias("minutes"))


def path_variants(log: DataFrame, statuses=CANONICAL_STATUSES) -> DataFrame:
    """path, tickets, share_pct, median_minutes: every path that occurs, its tickets, their share and typical duration."""
    paths = materialize(ticket_paths(log, statuses).select("path", "minutes"), "status-paths")
    counted = paths.groupBy("path").agg(F.count("*").alias("tickets"))
    counted = counted.withColumn("share_pct", round_ratio(F.col("tickets") * 100, F.lit(paths.count())))
    return with_percentiles(counted, paths, ["path"], "minutes", (0.5,), ["median_minutes"])


def log_state(log: DataFrame) -> DataFrame:
    """(ticket_id, status, resolution_time, close_time) as the log has them: last status, last resolution and last close.

    Every column is a maximum, so a ticket's events are summed up before they are shuffled.
    """
    events = unique_events(log).withColumn("status", F.lower(strip_whitespace("status")))
    last = F.max_by("status", F.struct("event_time", "seq", "event_id"))
    return events.groupBy("ticket_id").agg(
        last.alias("status"), F.max(F.when(F.col("status") == "resolved", F.col("event_time"))).alias("resolution_time"),
        F.max(F.when(F.col("status") == "closed", F.col("event_time"))).alias("close_time"))


def reconcile_log(fact: DataFrame, log: DataFrame) -> DataFrame:
    """ticket_id, problem, fact_value, log_value: every field in which a ticket's fact row and its log differ.

    ``fact`` has the column status_name. A ticket that only one side knows has one row, with
    the problem missing_in_log or missing_in_fact. NULL against a value is a difference.
    """
    fields = ("status", "resolution_time", "close_time")
    loaded = fact.select("ticket_id", F.lower(strip_whitespace("status_name")).alias("status"), "resolution_time", "close_time")

    def side(rows: DataFrame, name: str) -> DataFrame:
        times = [F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss").alias(c) for c in fields[1:]]
        return rows.select("ticket_id", F.struct("status", *times, *[F.col(c).alias(f"exact_{c}") for c in fields[1:]]).alias(name))

    both = side(loaded, "fact").join(side(log_state(log), "log"), "ticket_id", "full_outer")
    none = F.lit(None).cast("string")

    def problem(name, differs, fact_value=none, log_value=none):
        return F.when(differs, F.struct(F.lit(name).alias("problem"), fact_value.alias("fact_value"), log_value.alias("log_value")))

    known = F.col("fact").isNotNull() & F.col("log").isNotNull()
    exact = {"status": "status", "resolution_time": "exact_resolution_time", "close_time": "exact_close_time"}
    found = [problem("missing_in_log", F.col("log").isNull()), problem("missing_in_fact", F.col("fact").isNull())]
    found += [problem(c, known & ~F.col("fact")[exact[c]].eqNullSafe(F.col("log")[exact[c]]), F.col("fact")[c], F.col("log")[c]) for c in fields]
    return both.select("ticket_id", F.inline(F.array_compact(F.array(*found))))
