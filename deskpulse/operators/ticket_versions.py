"""Dated versions of tickets from successive extracts, and the backlog as it stood in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.rules import AGE_BUCKET_EDGES, BACKLOG_STATUSES
from deskpulse.functions.text import strip_whitespace
from deskpulse.functions.timecols import week_start
from deskpulse.operators.fact import latest_ticket_rows
from deskpulse.operators.history import unique_events_by_ticket
from deskpulse.operators.lifecycle import age_bucket

TRACKED_COLUMNS = ("status", "priority", "agent_group", "agent_name", "topic", "support_level", "country")


def ticket_versions(clean: DataFrame, tracked=TRACKED_COLUMNS) -> DataFrame:
    """One row per change of a ticket: version, the tracked values, valid_from, valid_to and is_current.

    ``clean`` are clean rows with batch_id and extracted_at. A version holds from its extract up
    to, but not including, the extract that shows other values; the last one has no end. So a
    ticket's versions leave no gap and never overlap, and repeated rows change nothing.
    """
    of_ticket = Window.partitionBy("ticket_id").orderBy("extracted_at")
    values = F.struct(*tracked)
    seen = latest_ticket_rows(clean, per=("extracted_at",)).select("ticket_id", *tracked, "extracted_at", F.lag(values).over(of_ticket).alias("_before"))
    changes = seen.where(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))
    until = F.lead("extracted_at").over(of_ticket)
    return changes.select("ticket_id", F.row_number().over(of_ticket).alias("version"), *tracked,
                          F.col("extracted_at").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))


def open_by_week(log: DataFrame, statuses=BACKLOG_STATUSES) -> DataFrame:
    """(ticket_id, as_of, first_event): every Monday midnight at which a ticket was open by its last event before.

    Each event covers the Mondays up to the ticket's next event, the last one those up to the
    end of the log.
    """
    events = unique_events_by_ticket(log)
    end = events.agg(F.max("event_time")).first()[0]
    of_ticket = Window.partitionBy("ticket_id")
    following = F.lead("event_time").over(of_ticket.orderBy("event_time", "seq", "event_id"))
    stays = events.select("ticket_id", "status", "event_time", F.coalesce(following, F.lit(end).cast("timestamp_ntz")).alias("until"),
                          F.min("event_time").over(of_ticket).alias("first_event"))
    week = F.expr("interval 7 days")
    stays = (stays.where(F.lower(strip_whitespace("status")).isin(*[s.lower() for s in statuses]))
             .withColumn("first", week_start("event_time") + week).withColumn("last", week_start("until")).where("first <= last"))
    return stays.select("ticket_id", F.explode(F.sequence("first", "last", week)).alias("as_of"), "first_event")


def weekly_backlog(log: DataFrame, versions: DataFrame, edges=AGE_BUCKET_EDGES) -> DataFrame:
    """as_of, agent_group, age_bucket, backlog_tickets: the backlog of each Monday with the teams of that time.

    Before a ticket's first version its first team counts; without any version the team is NULL.
    """
    teams = versions.select(F.col("ticket_id").alias("_id"), "agent_group", "version", "valid_from", "valid_to")
    valid = ((F.col("version") == 1) | (F.col("valid_from") <= F.col("as_of"))) & F.coalesce(F.col("as_of") < F.col("valid_to"), F.lit(True))
    held = open_by_week(log).join(teams, (F.col("ticket_id") == F.col("_id")) & valid, "left")
    bucket = age_bucket(F.datediff("as_of", F.to_date("first_event")), edges)[0]
    return held.groupBy("as_of", "agent_group", bucket.alias("age_bucket")).agg(F.count("*").alias("backlog_tickets"))
