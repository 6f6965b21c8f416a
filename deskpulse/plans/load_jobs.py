"""Writing jobs: cleaning run, CSV staging, warehouse load, KPI refresh, snapshot merge, log ingest.

Each job computes, checks, then writes; a failed check raises before any
write. Functions named after a published result take (spark, tables_dir) and
write into a new folder under the shared checkpoint root, returning what they
wrote, read back.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators.cleaning import CLEAN_COLUMNS, enforce_quality_gate, quality_gate_report
from deskpulse.plans import kpi_reports, snapshots, status_ingest, warehouse_loads
from deskpulse.plans.warehouse import LoadedWarehouse, ReportWarehouse, TicketWarehouse
from deskpulse.plans.warehouse_loads import (LoadRejected, by_creation_time, dimension_tables, newest_load, reject_violations,
                                             write_load)
from deskpulse.session import new_work_dir
from deskpulse.sources import tables
from deskpulse.sources.csv_staging import read_staging, write_clean_csv


def run_cleaning(spark: SparkSession, tables_dir: str, clean_path: str) -> list:
    """Clean the raw extract, gate it, and only then overwrite the clean table."""
    wh = TicketWarehouse(spark, tables_dir)
    counts = enforce_quality_gate(quality_gate_report(wh.clean))
    wh.clean.write.mode("overwrite").parquet(clean_path)
    return counts


def load_warehouse(spark: SparkSession, tables_dir: str, target: str,
                   warehouse: TicketWarehouse | None = None) -> dict[str, str]:
    """Upsert dimensions, build and check the fact, then write all seven tables and publish them at once.

    Returns the path of each table. The load before stays in place and readable.
    """
    wh = warehouse or TicketWarehouse(spark, tables_dir)
    if newest_load(spark, target):
        # Members loaded before keep their ids, whether or not this extract still names them.
        wh.existing_members = LoadedWarehouse(spark, target).members
    # The fact is materialised once in the checkpoint folder (not the warehouse), then
    # checked, and only then written.
    wh.fact = wh.shared_fact
    reject_violations(wh.members, wh.fact, wh.broadcast_dims)
    return write_load(spark, target, "full", {**dimension_tables(wh.members), "fact_ticket": by_creation_time(wh.fact)})


# ---- published results of writing jobs ------------------------------------------------------

def stage_clean_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows written as a CSV folder with header, read back as all-text staging rows."""
    path = os.path.join(new_work_dir(spark, "staging"), "clean_tickets_csv")
    write_clean_csv(TicketWarehouse(spark, tables_dir).clean, path)
    return read_staging(spark, path, CLEAN_COLUMNS)


def merge_ticket_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state per ticket after merging every extract batch in order."""
    state = new_work_dir(spark, "ticket-snapshots")
    return snapshots.merge_ticket_snapshots(spark, tables.read_ticket_export(spark, tables_dir), state)


def ingest_status_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean status-event table after ingesting the whole log."""
    target = new_work_dir(spark, "status-events")
    status_ingest.ingest_status_log(spark, tables.read_status_log(spark, tables_dir),
                                    tables.read_ticket_export(spark, tables_dir), target)
    return status_ingest.read_events(spark, target)


def kpi_script_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       parallel_jobs: int = 4) -> DataFrame:
    """Recompute and write every KPI result set of the script in one run.

    The fact is materialised once (reliable checkpoint) and shared by all
    result sets. Returns result_set, position and rows, counted by Spark from
    the written files.
    """
    out_dir = out_dir or new_work_dir(spark, "kpi-refresh")
    wh = ReportWarehouse(spark, tables_dir)
    wh.fact = wh.shared_fact

    def write(item):
        position, (name, fn) = item
        path = os.path.join(out_dir, name)
        # Every result set is an aggregate of at most a few thousand rows: one file each.
        fn(spark, tables_dir, warehouse=wh).coalesce(1).write.mode("overwrite").parquet(path)
        return position, name, path

    # The result sets are small, independent jobs; submitting a few at once keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        written = list(pool.map(write, enumerate(kpi_reports.KPI_SCRIPT, start=1)))
    summaries = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("result_set"), F.lit(position).alias("position"), "rows")
        for position, name, path in written]
    return reduce(DataFrame.unionByName, summaries).orderBy("position")


def repeated_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The members of a warehouse loaded after every extract batch, with the tickets that have each."""
    target = new_work_dir(spark, "warehouse")
    loads = warehouse_loads.load_batches(spark, TicketWarehouse(spark, tables_dir).clean_with_batch,
                                         tables.read_dimension_members(spark, tables_dir), target, check=False)
    return warehouse_loads.members_in_use(spark, loads[-1].folder)


def kpi_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which published daily figures each extract batch changed."""
    loads = warehouse_loads.load_batches(spark, TicketWarehouse(spark, tables_dir).clean_with_batch,
                                         tables.read_dimension_members(spark, tables_dir), new_work_dir(spark, "warehouse"), check=False)
    return warehouse_loads.restated_figures(spark, loads)
