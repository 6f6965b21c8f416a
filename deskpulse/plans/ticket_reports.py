"""Reports on how tickets changed over time, worklists and audits, each a function of (spark, tables_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from deskpulse.operators import cube, status_paths, ticket_versions, worklists
from deskpulse.plans.warehouse import ReportWarehouse
from deskpulse.sources import tables

AS_OF = dt.datetime(2025, 6, 30)


def ticket_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated versions of every ticket, from successive extracts."""
    return ticket_versions.ticket_versions(ReportWarehouse(spark, tables_dir).clean_with_batch)


def weekly_backlog_as_it_stood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backlog of every Monday by the team and age of that time."""
    return ticket_versions.weekly_backlog(tables.read_status_log(spark, tables_dir), ticket_change_history(spark, tables_dir))


def status_path_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete status path with its tickets, share and typical duration."""
    return status_paths.path_variants(tables.read_status_log(spark, tables_dir))


def reconcile_log_with_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets whose status, resolution or close differs between fact and status log."""
    return status_paths.reconcile_log(ReportWarehouse(spark, tables_dir).fact, tables.read_status_log(spark, tables_dir))


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures per month and combination of dashboard filters, to be added up over any slice."""
    return cube.kpi_cube(ReportWarehouse(spark, tables_dir).fact)


def median_resolution_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and approximate median resolution time per team and month, rolled up from the cube's sketches."""
    return cube.slice_cube(cube.kpi_cube(ReportWarehouse(spark, tables_dir).fact, sketches=True), ("month_start", "agent_group_name"))


def sla_risk_worklist(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Each team's open tickets in the order of their resolution deadlines."""
    return worklists.risk_worklist(ReportWarehouse(spark, tables_dir).fact, as_of)


def gate_violation_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation of the cleaning gate per ticket, with the text at fault."""
    return worklists.gate_violations(ReportWarehouse(spark, tables_dir).raw)
