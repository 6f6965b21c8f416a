"""Status-change history: unique events, transitions, stays, reopens and first responses.

The log is delivered at least once, so operators that pair consecutive events
start from one row per ``event_id``; deduplication and the window share one
exchange by ticket. A ticket's events are ordered by (event_time, seq,
event_id); consecutive pairs come from a ``lead`` window partitioned by ticket,
which sorts each ticket's few events within a task and spills when a ticket is
unusually long. Per-ticket flags (resolved, reopened, first response) are
minima and maxima that repeats cannot change, so they skip deduplication and
run as hash aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.rates import round_ratio
from deskpulse.functions.rules import BACKLOG_STATUSES, CANONICAL_STATUSES, COMPLETED_STATUSES
from deskpulse.functions.text import canonical_status, strip_whitespace
from deskpulse.functions.timecols import minutes_between
from deskpulse.operators.quantiles import with_percentiles
from deskpulse.session import materialize

_ORDER = ("event_time", "seq", "event_id")

#: Events that one task sorts by ticket, on average; a longer log is dealt to more tasks.
TASK_EVENTS = 200_000


def unique_events(log: DataFrame) -> DataFrame:
    """One row per event_id among events with an event time (repeats are identical copies)."""
    return log.where(F.col("event_time").isNotNull()).dropDuplicates(["event_id"])


def unique_events_by_ticket(log: DataFrame) -> DataFrame:
    """``unique_events`` laid out by ticket: one exchange serves the deduplication and any
    later window or aggregate per ticket (copies share their ticket id). The number of tasks
    follows the log's length, so what one of them holds does not grow with the log."""
    tasks = max(log.sparkSession.sparkContext.defaultParallelism, -(-log.count() // TASK_EVENTS))
    return (log.where(F.col("event_time").isNotNull()).repartition(tasks, "ticket_id")
            .dropDuplicates(["ticket_id", "event_id"]))


def with_canonical_status(events: DataFrame, statuses=CANONICAL_STATUSES) -> DataFrame:
    """Status in canonical spelling (others stripped and lower-cased)."""
    return events.withColumn("status", canonical_status("status", statuses))


def consecutive_pairs(events: DataFrame) -> DataFrame:
    """Each event with the ticket's next event: next_status, next_time (NULL for the last)."""
    w = Window.partitionBy("ticket_id").orderBy(*[F.col(c).asc() for c in _ORDER])
    return events.select(
        "ticket_id", "status", "event_time",
        F.lead("status").over(w).alias("next_status"),
        F.lead("event_time").over(w).alias("next_time"),
    )


def timed_pairs(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """The keys and ``minutes`` of each pair, and ``new_ticket``: true once for each ticket and combination of keys.

    Pairs lie by ticket, so tickets are told apart where they are; summing the marks then counts
    distinct tickets without a table of all of them. Written once, as reports read the rows twice.
    """
    nth = F.row_number().over(Window.partitionBy("ticket_id", *keys).orderBy("event_time"))
    return materialize(pairs.select(*keys, "minutes", ((nth == 1) & F.col("ticket_id").isNotNull()).alias("new_ticket")), "status-pairs")


def transition_matrix(log: DataFrame, statuses=CANONICAL_STATUSES) -> DataFrame:
    """from_status, to_status, transitions, tickets, median_minutes over consecutive events."""
    pairs = (consecutive_pairs(with_canonical_status(unique_events_by_ticket(log), statuses))
             .where(F.col("next_time").isNotNull())
             .select("ticket_id", "event_time", F.col("status").alias("from_status"), F.col("next_status").alias("to_status"),
                     minutes_between("event_time", "next_time").alias("minutes")))
    keys = ["from_status", "to_status"]
    pairs = timed_pairs(pairs, keys)
    counted = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("transitions"),
                                       F.count_if("new_ticket").alias("tickets"))
    return (with_percentiles(counted, pairs, keys, "minutes", (0.5,), ["median_minutes"])
            .select(*keys, "transitions", "tickets", "median_minutes").orderBy(*keys))


def status_stays(log: DataFrame, statuses=CANONICAL_STATUSES) -> DataFrame:
    """One row per stay: ticket_id, status and minutes until the ticket's next event."""
    return consecutive_pairs(with_canonical_status(unique_events_by_ticket(log), statuses)).where(
        F.col("next_time").isNotNull()).withColumn("minutes", minutes_between("event_time", "next_time"))


def time_in_status(log: DataFrame, statuses=CANONICAL_STATUSES) -> DataFrame:
    """Per status: stays, tickets, total, median and p90 minutes until the ticket's next event."""
    stays = timed_pairs(status_stays(log, statuses), ["status"])
    counted = stays.groupBy("status").agg(F.count(F.lit(1)).alias("stays"),
                                          F.count_if("new_ticket").alias("tickets"),
                                          F.sum("minutes").alias("total_minutes"))
    return (with_percentiles(counted, stays, ["status"], "minutes", (0.5, 0.9), ["median_minutes", "p90_minutes"])
            .select("status", "stays", "tickets", "total_minutes", "median_minutes", "p90_minutes")
            .orderBy("status"))


def reopen_flags(log: DataFrame, completed=COMPLETED_STATUSES, backlog=BACKLOG_STATUSES) -> DataFrame:
    """One row per resolved ticket: ticket_id and whether it was reopened afterwards.

    Repeated deliveries cannot change a minimum or maximum, so no deduplication is needed.
    """
    ev = log.where(F.col("event_time").isNotNull()).withColumn("_s", F.lower(strip_whitespace("status")))
    pos = F.struct(*[F.col(c) for c in _ORDER])
    done = F.col("_s").isin(*[s.lower() for s in completed])
    open_again = F.col("_s").isin(*[s.lower() for s in backlog])
    return (ev.groupBy("ticket_id")
            .agg(F.min(F.when(done, pos)).alias("first_done"), F.max(F.when(open_again, pos)).alias("last_open"))
            .where(F.col("first_done").isNotNull())
            .select("ticket_id", F.coalesce(F.col("last_open") > F.col("first_done"), F.lit(False)).alias("reopened")))


def reopen_rate(log: DataFrame, completed=COMPLETED_STATUSES, backlog=BACKLOG_STATUSES) -> DataFrame:
    """resolved_tickets, reopened_tickets, reopen_rate_pct.

    A ticket is reopened when a backlog-status event comes after its first
    completed event; comparing the first completed position with the last
    backlog position per ticket needs only a grouped min and max.
    """
    return reopen_flags(log, completed, backlog).agg(
        F.count(F.lit(1)).alias("resolved_tickets"),
        F.count_if("reopened").alias("reopened_tickets"),
    ).select("resolved_tickets", "reopened_tickets",
             round_ratio(F.col("reopened_tickets") * 100, F.col("resolved_tickets")).alias("reopen_rate_pct"))


def first_response_from_history(log: DataFrame, fact: DataFrame) -> DataFrame:
    """Per fact ticket: the earliest non-creation event, minutes from creation, and the stored value."""
    # A repeated delivery cannot change the earliest time, so the log needs no deduplication here.
    first = (log.where(F.col("event_time").isNotNull() & (F.col("seq") != 0))
             .groupBy("ticket_id").agg(F.min("event_time").alias("first_event_time")))
    return (fact.select("ticket_id", "created_time", "first_response_minutes")
            .join(first, "ticket_id", "left")
            .select("ticket_id", "first_event_time",
                    minutes_between("created_time", "first_event_time").alias("first_response_minutes"),
                    F.col("first_response_minutes").alias("fact_first_response_minutes")))


def approx_active_tickets_by_day(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tickets with an event per day (HyperLogLog++, relative std. error ``rsd``)."""
    return (log.where(F.col("event_time").isNotNull())
            .groupBy(F.to_date("event_time").alias("event_date"))
            .agg(F.approx_count_distinct("ticket_id", rsd).alias("active_tickets"))
            .orderBy("event_date"))


def approx_quantiles_by(fact: DataFrame, key: str, column: str, qs=(0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles of ``column`` per ``key``.

    ``percentile_approx`` keeps a bounded sketch per group that merges across
    partitions, so a key holding a third of all rows costs no more memory than
    any other; the rank error is at most 1/accuracy.
    """
    return (fact.groupBy(key)
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.percentile_approx(column, list(qs), accuracy).alias("_q")))


def backlog_by_day_from_history(log: DataFrame, statuses=CANONICAL_STATUSES, backlog=BACKLOG_STATUSES) -> DataFrame:
    """day, backlog_tickets: tickets whose status at the end of each day is a backlog status.

    A ticket's status at the end of a day is that of its last event before
    midnight. Each stay in a backlog status adds +1 on its first day and -1 on
    the first day whose end it no longer covers; a running sum over the days
    gives the count. Only day markers are aggregated, so the cost follows the
    number of stays, not stays times days. Days run from the first to the last
    event date.
    """
    ev = with_canonical_status(unique_events_by_ticket(log), statuses)
    stays = consecutive_pairs(ev).where(F.col("status").isin(*backlog))
    start = F.to_date("event_time")
    # The stay covers the end of day d while the next event is not before the midnight after d,
    # so the first day it no longer covers is the date of the next event.
    stop = F.to_date("next_time")
    marks = stays.select(F.explode(F.array(
        F.struct(start.alias("day"), F.lit(1).alias("delta")),
        F.when(F.col("next_time").isNotNull(), F.struct(stop.alias("day"), F.lit(-1).alias("delta"))),
    )).alias("m")).where(F.col("m").isNotNull()).select("m.*")
    daily = marks.groupBy("day").agg(F.sum("delta").alias("delta"))
    bounds = (log.where(F.col("event_time").isNotNull())
              .agg(F.min(F.to_date("event_time")).alias("lo"), F.max(F.to_date("event_time")).alias("hi")))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Markers after the last event day cannot change a day in the calendar; earlier ones all count.
    return (calendar.join(daily, "day", "full_outer")
            .withColumn("backlog_tickets", F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("long"))
            .join(calendar.select(F.col("day").alias("_d")), F.col("day") == F.col("_d"), "left_semi")
            .select("day", "backlog_tickets").orderBy("day"))
