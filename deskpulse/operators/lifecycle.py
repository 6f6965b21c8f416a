"""Ticket lifecycle reports: periods, backlog aging and history, slices.

"Completed" means the ticket's status member is Resolved or Closed; only
completed tickets count as resolved, whatever their resolution time says.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.rules import AGE_BUCKET_EDGES, COMPLETED_STATUSES
from deskpulse.functions.timecols import month_start, week_start
from deskpulse.operators.kpis import dimension_key, with_dimension

_PERIOD = {
    "day": lambda c: F.to_date(c),
    "week": week_start,
    "month": month_start,
}


def completed(status_name: Column | str = "status_name", statuses=COMPLETED_STATUSES) -> Column:
    c = F.col(status_name) if isinstance(status_name, str) else status_name
    return F.coalesce(c.isin(*statuses), F.lit(False))


def open_by_missing_resolution(fact: DataFrame) -> DataFrame:
    """ticket_id, is_open (no resolution time), backlog_flag, disagrees."""
    is_open = F.col("resolution_time").isNull()
    return fact.select("ticket_id", is_open.alias("is_open"), "backlog_flag",
                       (is_open != F.col("backlog_flag")).alias("disagrees"))


def slice_tickets(fact: DataFrame, members: DataFrame, filters: dict[str, list[str]] | None = None,
                  sources: list[str] | None = None, broadcast: bool = True) -> DataFrame:
    """Fact rows in a dashboard slice: member names per dimension (exact) and sources.

    The fact is filtered map-side, before any KPI runs on it; the names stay in the result.
    """
    rows = fact
    for dim, names in (filters or {}).items():
        rows = with_dimension(rows, members, dim, broadcast).where(F.col(f"{dim}_name").isin(*names))
    if sources is not None:
        rows = rows.where(F.col("source").isin(*sources))
    return rows


def created_in_period(fact: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """period_start, period_end, tickets created in [start, end)."""
    s, e = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    return fact.agg(F.count_if((F.col("created_time") >= s) & (F.col("created_time") < e)).alias("tickets")) \
        .select(s.alias("period_start"), e.alias("period_end"), "tickets")


def _opened_and_resolved(fact: DataFrame, members: DataFrame, grain: str, broadcast: bool) -> DataFrame:
    """(period, opened, resolved) from one scan: each ticket yields up to two events."""
    period = _PERIOD[grain]
    rows = with_dimension(fact.select(dimension_key(fact, "status"), "created_time", "resolution_time"), members, "status", broadcast)
    done = completed() & F.col("resolution_time").isNotNull()
    events = rows.select(F.explode(F.array(
        F.struct(period(F.col("created_time")).alias("period"), F.lit(1).alias("o"), F.lit(0).alias("r")),
        F.when(done, F.struct(period(F.col("resolution_time")).alias("period"), F.lit(0).alias("o"),
                              F.lit(1).alias("r"))),
    )).alias("e")).where(F.col("e").isNotNull()).select("e.*")
    return events.groupBy("period").agg(F.sum("o").cast("long").alias("opened"),
                                        F.sum("r").cast("long").alias("resolved"))


def created_vs_resolved(fact: DataFrame, members: DataFrame, grain: str = "month", broadcast: bool = True) -> DataFrame:
    """Tickets created and completed tickets resolved per period, side by side."""
    name = {"day": "day", "week": "week_start", "month": "month_start"}[grain]
    return (_opened_and_resolved(fact, members, grain, broadcast)
            .select(F.col("period").alias(name), F.col("opened").alias("created"), "resolved")
            .orderBy(name))


def backlog_history(fact: DataFrame, members: DataFrame, broadcast: bool = True) -> DataFrame:
    """day, opened, resolved, backlog: end-of-day backlog for every calendar day.

    Daily counts are aggregated first; the calendar and the running sum then
    work on one row per day, never on tickets.
    """
    daily = _opened_and_resolved(fact, members, "day", broadcast)
    # Rows start at the first creation day; a resolution dated earlier still counts in the running total.
    bounds = daily.agg(F.min("period").alias("lo"), F.max("period").alias("hi"),
                       F.min(F.when(F.col("opened") > 0, F.col("period"))).alias("first_created"))
    calendar = bounds.where(F.col("first_created").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("period"), "first_created")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (calendar.join(daily, "period", "left")
            .select(F.col("period").alias("day"), "first_created",
                    F.coalesce("opened", F.lit(0)).cast("long").alias("opened"),
                    F.coalesce("resolved", F.lit(0)).cast("long").alias("resolved"))
            .withColumn("backlog", F.sum(F.col("opened") - F.col("resolved")).over(w).cast("long"))
            .where(F.col("day") >= F.col("first_created")).drop("first_created")
            .orderBy("day"))


def age_bucket(age: Column, edges=AGE_BUCKET_EDGES) -> tuple[Column, list[str]]:
    labels, lo, expr = [], 0, None
    for hi in edges:
        label = f"{lo}-{hi}"
        labels.append(label)
        cond = age <= hi
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        lo = hi + 1
    labels.append(f"over {edges[-1]}")
    return expr.otherwise(F.lit(labels[-1])), labels


def _aged_backlog(fact: DataFrame, as_of: dt.date) -> DataFrame:
    day = F.to_date("created_time")
    return fact.where(F.col("backlog_flag") & (day <= F.lit(as_of))).withColumn(
        "age_days", F.datediff(F.lit(as_of), day))


def backlog_aging(fact: DataFrame, as_of: dt.date, edges=AGE_BUCKET_EDGES) -> DataFrame:
    """bucket_order, age_bucket, backlog_tickets: every bucket, zeros included."""
    bucket, labels = age_bucket(F.col("age_days"), edges)
    aged = _aged_backlog(fact, as_of).select(bucket.alias("b"))
    counts = aged.agg(*[F.count_if(F.col("b") == lab).cast("long").alias(f"c{i}") for i, lab in enumerate(labels)])
    entries = ", ".join(f"{i + 1}, '{lab}', c{i}" for i, lab in enumerate(labels))
    return counts.selectExpr(f"stack({len(labels)}, {entries}) as (bucket_order, age_bucket, backlog_tickets)") \
        .select(F.col("bucket_order").cast("int"), "age_bucket", "backlog_tickets").orderBy("bucket_order")


def backlog_aging_by_dimension(fact: DataFrame, members: DataFrame, dim: str, as_of: dt.date,
                               edges=AGE_BUCKET_EDGES, broadcast: bool = True) -> DataFrame:
    """<dim>_name, age_bucket, backlog_tickets for each pair with backlog."""
    bucket, labels = age_bucket(F.col("age_days"), edges)
    order = reduce(lambda acc, il: acc.when(F.col("age_bucket") == il[1], F.lit(il[0])),
                   enumerate(labels[1:], start=2), F.when(F.col("age_bucket") == labels[0], F.lit(1)))
    name = f"{dim}_name"
    aged = with_dimension(_aged_backlog(fact, as_of), members, dim, broadcast)
    return (aged.groupBy(name, bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("backlog_tickets"))
            .orderBy(F.col(name), order))
