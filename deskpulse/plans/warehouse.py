"""The star schema derived from a folder of help-desk tables.

``TicketWarehouse`` wires the operators together lazily: raw extract -> clean
rows -> upserted dimension members -> fact. Members are materialised once
(reliable checkpoint in the shared checkpoint folder) and counted, so the
broadcast joins that swap names for ids only happen behind a proven size bound.
"""

from __future__ import annotations

import os
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.rules import DIMENSION_NAMES

from deskpulse.operators.cleaning import clean_tickets
from deskpulse.operators.dimensions import candidate_members, upsert_members
from deskpulse.operators.fact import backlog_details, build_fact, build_named_fact
from deskpulse.plans.warehouse_loads import newest_load
from deskpulse.session import materialize
from deskpulse.sources import tables

# Most dimension members a broadcast join may ship to every executor. Past it the
# joins fall back to shuffles; real dimensions hold a handful of members.
MAX_BROADCAST_MEMBERS = 200_000


class TicketWarehouse:
    """Clean rows, dimension members and the fact for one folder of tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @cached_property
    def raw(self) -> DataFrame:
        return tables.spread_small_input(tables.read_ticket_export(self.spark, self.tables_dir))

    @cached_property
    def clean(self) -> DataFrame:
        """Clean rows, one per raw row, 30 columns."""
        return clean_tickets(self.raw)

    @cached_property
    def clean_with_batch(self) -> DataFrame:
        """Clean rows that keep ``batch_id`` and ``extracted_at`` for picking the latest state."""
        return clean_tickets(self.raw, keep=("batch_id", "extracted_at"))

    @cached_property
    def existing_members(self) -> DataFrame:
        return tables.read_dimension_members(self.spark, self.tables_dir)

    @cached_property
    def members(self) -> DataFrame:
        """Upserted members, materialised and counted once."""
        upserted = upsert_members(self.existing_members, candidate_members(self.clean))
        materialised = materialize(upserted, "members")
        self.member_count = materialised.count()
        return materialised

    @property
    def broadcast_dims(self) -> bool:
        self.members
        return self.member_count <= MAX_BROADCAST_MEMBERS

    @cached_property
    def fact(self) -> DataFrame:
        return build_fact(self.clean_with_batch, self.members, broadcast_dims=self.broadcast_dims)

    @cached_property
    def shared_fact(self) -> DataFrame:
        """The fact materialised once (in the checkpoint folder) for jobs that read it in several passes."""
        return materialize(self.fact, "fact")

    @cached_property
    def sla_targets(self) -> DataFrame:
        return tables.read_sla_targets(self.spark, self.tables_dir)


class ReportWarehouse(TicketWarehouse):
    """The same tickets for reports: member names stand in the fact, so no members are built or joined."""

    members = None
    broadcast_dims = True

    @cached_property
    def fact(self) -> DataFrame:
        return build_named_fact(self.clean_with_batch)


class BacklogWarehouse(ReportWarehouse):
    """The tickets in the backlog, for reports that read no others."""

    @cached_property
    def fact(self) -> DataFrame:
        return build_named_fact(backlog_details(self.clean_with_batch))


class LoadedWarehouse:
    """The dimension members and fact that the last published load wrote, read back from storage.

    Pass it as ``warehouse=`` to the KPI jobs so they scan the stored fact (pruned
    to the columns each KPI needs) instead of rebuilding it from the extract.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self.spark = spark
        # A folder without loads holds the tables themselves.
        self.folder = newest_load(spark, warehouse_dir) or warehouse_dir
        self.fact = spark.read.parquet(os.path.join(self.folder, "fact_ticket"))
        parts = [spark.read.parquet(os.path.join(self.folder, f"dim_{d}")).select(
            F.lit(d).alias("dimension"), F.col(f"{d}_id").alias("member_id"), F.col(f"{d}_name").alias("member_name"))
            for d in DIMENSION_NAMES]
        self.members = reduce(DataFrame.unionByName, parts)
        self.member_count = self.members.count()

    @property
    def broadcast_dims(self) -> bool:
        return self.member_count <= MAX_BROADCAST_MEMBERS

    @property
    def shared_fact(self) -> DataFrame:
        return self.fact
