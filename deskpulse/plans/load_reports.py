"""Jobs of the cleaning and loading stage, each a function of (spark, tables_dir).

These return the DataFrame a job produces; the writing runs live in
``deskpulse.plans.load_jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.operators import kpis
from deskpulse.operators.cleaning import quality_gate_report
from deskpulse.operators.warehouse_checks import constraint_violations, quality_suite, reconcile
from deskpulse.plans.warehouse import ReportWarehouse, TicketWarehouse


def clean_ticket_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed clean rows of the raw extract, one per raw row."""
    return TicketWarehouse(spark, tables_dir).clean


def ticket_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen cleaning-gate counts over the clean rows."""
    return quality_gate_report(TicketWarehouse(spark, tables_dir).clean)


def upsert_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing dimension members plus every unseen name, ids unchanged."""
    return TicketWarehouse(spark, tables_dir).members


def load_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticket fact: one row per ticket with member ids."""
    return TicketWarehouse(spark, tables_dir).fact


def warehouse_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, uniqueness, not-null, foreign-key and length violations before a load."""
    wh = TicketWarehouse(spark, tables_dir)
    return constraint_violations(wh.members, wh.shared_fact, broadcast=wh.broadcast_dims)


def warehouse_quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against expected values of the warehouse data-quality checks."""
    wh = TicketWarehouse(spark, tables_dir)
    return quality_suite(wh.shared_fact, wh.members, wh.raw, broadcast=wh.broadcast_dims)


def kpi_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline metrics on the clean rows against the same metrics on the fact."""
    wh = ReportWarehouse(spark, tables_dir)
    return reconcile(wh.clean, wh.shared_fact)


def kpi_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row summary a cleaning run logs."""
    return kpis.kpi_snapshot(TicketWarehouse(spark, tables_dir).clean)
