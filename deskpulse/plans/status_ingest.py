"""Ingest the at-least-once status-change log into a clean, date-partitioned event table.

Valid events (an event time and a known status) are deduplicated by
``event_id``, get their canonical status, their event date and an orphan flag
(no extract row carries the ticket), and are merged into the event table by
dynamic partition overwrite: only the event dates a run touches are rewritten,
each with the union of its stored and new events, deduplicated again. A rerun
or a resumed run therefore never duplicates an event, and late events land in
their own (older) date. Invalid events go to a quarantine table, with the
reason, partitioned by the date they were logged, merged the same way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.rules import CANONICAL_STATUSES
from deskpulse.functions.text import canonical_status, trim_to_null
from deskpulse.session import folder_names, materialize

EVENT_COLUMNS = ("event_id", "ticket_id", "seq", "event_time", "status", "changed_by", "logged_at",
                 "comment", "event_date", "is_orphan")


def classify_events(log: DataFrame, statuses=CANONICAL_STATUSES) -> DataFrame:
    """The log with canonical ``status_name`` (NULL when unknown) and a quarantine ``reason``."""
    canon = canonical_status("status", statuses)
    known = F.when(canon.isin(*statuses), canon)
    reason = (F.when(F.col("event_time").isNull(), F.lit("missing_event_time"))
              .when(known.isNull(), F.lit("unknown_status")))
    return log.withColumn("status_name", known).withColumn("reason", reason)


def clean_events(classified: DataFrame, export: DataFrame) -> DataFrame:
    """One row per valid event_id with canonical status, event date and orphan flag."""
    valid = classified.where(F.col("reason").isNull()).dropDuplicates(["event_id"])
    known_tickets = export.select(trim_to_null("ticket_id").alias("_tid")).where("_tid IS NOT NULL").distinct()
    return (valid.join(known_tickets, valid["ticket_id"] == known_tickets["_tid"], "left")
            .select("event_id", "ticket_id", "seq", "event_time", F.col("status_name").alias("status"),
                    "changed_by", "logged_at", "comment", F.to_date("event_time").alias("event_date"),
                    F.col("_tid").isNull().alias("is_orphan")))


def _merge_partitions(spark: SparkSession, new_rows: DataFrame, path: str, part_col: str, key_cols) -> None:
    """Rewrite the partitions ``new_rows`` touches with stored plus new rows; ``new_rows`` holds each key once.

    A table without partitions has nothing to merge with, so its rows go straight from their source
    to the files. Otherwise new rows are materialised once (in the checkpoint folder): the touched
    partition values are read from that copy, and it also cuts the lineage to the stored files before
    they are overwritten. For the write each partition value is gathered in one task, and adaptive
    execution splits a very busy day over several.
    """
    merged = new_rows
    # Counting partitions, not looking for the folder: a first load that stopped leaves an empty one.
    if any(name.startswith(f"{part_col}=") for name in folder_names(spark, path)):
        new_rows = materialize(new_rows, "new-rows")
        touched = [r[0] for r in new_rows.select(part_col).distinct().collect()]
        stored = spark.read.parquet(path).where(F.col(part_col).isin(*touched))
        merged = new_rows.unionByName(stored, allowMissingColumns=True).dropDuplicates(list(key_cols))
        merged = materialize(merged, "merged-rows")
    (merged.hint("rebalance", part_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_col).parquet(path))


def ingest_status_log(spark: SparkSession, log: DataFrame, export: DataFrame, target_dir: str) -> None:
    """Merge ``log`` rows into ``target_dir``/events and ``target_dir``/quarantine."""
    classified = classify_events(log)
    events = clean_events(classified, export)
    _merge_partitions(spark, events, os.path.join(target_dir, "events"), "event_date", ["event_id"])
    quarantined = (classified.where(F.col("reason").isNotNull())
                   .select(*log.columns, "reason", F.to_date("logged_at").alias("logged_date")).dropDuplicates())
    _merge_partitions(spark, quarantined, os.path.join(target_dir, "quarantine"), "logged_date",
                      quarantined.columns)


def read_events(spark: SparkSession, target_dir: str) -> DataFrame:
    """The ingested event table in its published column order."""
    return spark.read.parquet(os.path.join(target_dir, "events")).select(*EVENT_COLUMNS)
