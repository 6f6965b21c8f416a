"""Structured Streaming jobs over the status-change log.

The log is delivered at least once and partly late. Repeats are removed by
streaming deduplication on ``event_id`` (Spark's state store keeps the ids seen,
partitioned across executors and checkpointed with the query), so each
micro-batch carries only events never seen before, whatever their arrival
order. Each micro-batch is summed up and written to a folder of its own, named
by its epoch; a replayed epoch overwrites its own folder, so a restart neither
loses nor double counts events. Summing up all epochs gives the result.
Everything runs in the JVM; no Python runs per ticket or per row.

The hourly job instead uses an event-time watermark: each hour is emitted once
the watermark passes it and events later than the watermark are dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.functions.rules import CANONICAL_STATUSES
from deskpulse.functions.text import canonical_status, strip_whitespace
from deskpulse.functions.timecols import instant_wall_clock, wall_clock_instant
from deskpulse.session import new_work_dir, path_exists
from deskpulse.sources.tables import STATUS_LOG_SCHEMA, table_path


def log_files(tables_dir: str) -> str:
    """A glob naming the status-log file(s) of a tables folder; file streams read folders or globs."""
    return table_path(tables_dir, "ticket_status_log") + "*"


def read_status_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The status log (a Parquet folder or glob) as a stream with the declared schema."""
    reader = spark.readStream.schema(STATUS_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_path)


def new_events(events: DataFrame) -> DataFrame:
    """Events with an event time, each event_id passed on once for the life of the query."""
    return events.where(F.col("event_time").isNotNull()).dropDuplicates(["event_id"])


def _run(stream: DataFrame, sum_up, table: str, checkpoint: str) -> DataFrame:
    """Write ``sum_up(micro-batch)`` of every epoch, then return ``sum_up`` of all epochs so far."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        sum_up(batch).write.mode("overwrite").parquet(f"{table}/epoch={epoch_id}")

    query = (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
             .foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()
    spark = stream.sparkSession
    written = spark.read.schema(stream.schema).parquet(table) if path_exists(spark, table) else spark.createDataFrame([], stream.schema)
    return sum_up(written.select(stream.columns))


# ---- current status per ticket ------------------------------------------------------------

CURRENT_STATUS_COLUMNS = ("ticket_id", "status", "status_time", "changed_by", "events")


def _latest_per_ticket(rows: DataFrame) -> DataFrame:
    """Per ticket: the event with the latest (time, seq, event_id) and the summed event count."""
    order = F.struct("status_time", "best_seq", "best_event_id")
    best = F.max_by(F.struct("status", "status_time", "changed_by", "best_seq", "best_event_id"), order)
    return (rows.groupBy("ticket_id").agg(best.alias("b"), F.sum("events").cast("long").alias("events"))
            .select("ticket_id", "b.status", "b.status_time", "b.changed_by", "events", "b.best_seq", "b.best_event_id"))


def current_status_stream(events: DataFrame, statuses=CANONICAL_STATUSES) -> DataFrame:
    """Never-seen events with their canonical status, ready to merge."""
    return new_events(events).select("ticket_id", canonical_status("status", statuses).alias("status"), F.col("event_time").alias("status_time"),
                                     "changed_by", F.lit(1).cast("long").alias("events"), F.col("seq").alias("best_seq"),
                                     F.col("event_id").alias("best_event_id"))


def run_current_status(spark: SparkSession, source_path: str, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available log files into the current-status table and return it."""
    stream = current_status_stream(read_status_stream(spark, source_path, max_files_per_trigger))
    return _run(stream, _latest_per_ticket, os.path.join(work_dir, "current_status"),
                os.path.join(work_dir, "checkpoint_current_status")).select(*CURRENT_STATUS_COLUMNS)


# ---- daily flow counts -------------------------------------------------------------------------

_FLOW_COLUMNS = ("opened", "resolved", "closed", "reopened")


def daily_flow_stream(events: DataFrame) -> DataFrame:
    """Per-day increments: one row per never-seen event, plus one per first New of a ticket on a day.

    Opened counts distinct tickets, so New events go through their own
    deduplication on (day, ticket); the two deduplications run side by side.
    """
    kept = events.where(F.col("event_time").isNotNull()).select(
        "event_id", "ticket_id", "seq", F.to_date("event_time").alias("event_date"),
        F.lower(strip_whitespace("status")).alias("s"))
    counted = kept.dropDuplicates(["event_id"]).select(
        "event_date", F.lit(0).cast("long").alias("opened"),
        (F.col("s") == "resolved").cast("long").alias("resolved"),
        (F.col("s") == "closed").cast("long").alias("closed"),
        (F.col("seq") == 3).cast("long").alias("reopened"))
    opened = kept.where(F.col("s") == "new").dropDuplicates(["event_date", "ticket_id"]).select(
        "event_date", F.lit(1).cast("long").alias("opened"), *[F.lit(0).cast("long").alias(c) for c in _FLOW_COLUMNS[1:]])
    return counted.unionByName(opened)


def _counts_per_day(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("event_date")
            .agg(*[F.sum(c).cast("long").alias(c) for c in _FLOW_COLUMNS]))


def run_daily_flow(spark: SparkSession, source_path: str, work_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available log files into the daily flow table and return it."""
    stream = daily_flow_stream(read_status_stream(spark, source_path, max_files_per_trigger))
    return _run(stream, _counts_per_day, os.path.join(work_dir, "daily_flow"), os.path.join(work_dir, "checkpoint_daily_flow")).orderBy("event_date")


# ---- hourly flow with a watermark -------------------------------------------------------------------

HOURLY_COLUMNS = ("hour_start", "hour_end", "opened", "resolved", "closed", "reopened", "net_open_change")


def hourly_open_stream(events: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Hourly opened, resolved, closed and reopened events with the net change in open tickets.

    Events are deduplicated within the watermark; an hour is final (and
    emitted) once the watermark passes its end. Spark judges lateness against
    the watermark of the previous micro-batch, so an event is dropped once it
    arrives behind a watermark that a completed batch has already reached.
    """
    s = F.lower(strip_whitespace("status"))
    kept = (events.where(F.col("event_time").isNotNull())
            .withColumn("event_instant", wall_clock_instant("event_time"))
            .withWatermark("event_instant", lateness)
            .dropDuplicatesWithinWatermark(["event_id"]))
    hourly = kept.groupBy(F.window("event_instant", "1 hour").alias("w")).agg(
        F.count_if(s == "new").alias("opened"),
        F.count_if(s == "resolved").alias("resolved"),
        F.count_if(s == "closed").alias("closed"),
        F.count_if(F.col("seq") == 3).alias("reopened"),
    )
    return hourly.select(
        instant_wall_clock("w.start").alias("hour_start"), instant_wall_clock("w.end").alias("hour_end"),
        "opened", "resolved",
        "closed", "reopened", (F.col("opened") + F.col("reopened") - F.col("resolved")).alias("net_open_change"))


def run_hourly_open(spark: SparkSession, source_path: str, work_dir: str, lateness: str = "1 hour",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Append finished hours to a Parquet file sink (exactly-once by its own log) and return them.

    ``open_tickets`` carries the changes on from hour to hour, over all finished hours.
    """
    sink = os.path.join(work_dir, "hourly_open")
    hours = hourly_open_stream(read_status_stream(spark, source_path, max_files_per_trigger), lateness)
    query = (hours.writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", os.path.join(work_dir, "checkpoint_hourly_open"))
             .option("path", sink).trigger(availableNow=True).start())
    query.awaitTermination()
    # One row per hour, so a single task can add them up.
    so_far = F.sum("net_open_change").over(Window.orderBy("hour_start"))
    return spark.read.schema(hours.schema).parquet(sink).select(*HOURLY_COLUMNS, so_far.alias("open_tickets")).orderBy("hour_start")


# ---- jobs over a folder of tables -------------------------------------------------------------------

def stream_current_ticket_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status per ticket, maintained from the status log read as a stream."""
    return run_current_status(spark, log_files(tables_dir),
                              new_work_dir(spark, "stream-current-status"))


def stream_daily_flow_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets opened, resolved, closed and reopened per day, from the log read as a stream."""
    return run_daily_flow(spark, log_files(tables_dir),
                          new_work_dir(spark, "stream-daily-flow"))


def stream_backlog_with_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly open-ticket flow from the streamed log, emitted once the watermark passes each hour."""
    return run_hourly_open(spark, log_files(tables_dir),
                           new_work_dir(spark, "stream-hourly-open"))
