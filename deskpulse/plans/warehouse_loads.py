"""Warehouse loads that are published whole, one after every extract batch.

A load writes its tables into a new folder of the warehouse and then creates one empty marker
file there. Readers take the last folder with a marker, so new members and the new fact appear
together, and a load that stops midway leaves the warehouse as it was.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.functions.rules import DIMENSION_NAMES, DIMENSIONS
from deskpulse.operators.dimensions import candidate_members, upsert_members
from deskpulse.operators.fact import fact_of_latest, latest_ticket_rows
from deskpulse.operators.warehouse_checks import constraint_violations
from deskpulse.session import create_marker, folder_names, materialize, remove_folder

PUBLISHED = "_PUBLISHED"
#: Most members that are sent to every executor; with more, the joins shuffle.
MAX_SENT_MEMBERS = 200_000
#: Daily figures that each batch load publishes beside the tables: the condition of the tickets counted.
DAILY_FIGURES = {
    "tickets": "true",
    "backlog_tickets": "backlog_flag",
    "resolution_sla_met": "resolution_sla_flag_bool",
}


class LoadRejected(RuntimeError):
    """Raised when the warehouse constraints are violated; nothing was written."""


class Load(NamedTuple):
    """A published load: its place in the order of loads, what it was made from, and its folder."""

    number: int
    label: str
    folder: str


def published_loads(spark: SparkSession, target: str) -> list[Load]:
    """All published loads of a warehouse, oldest first."""
    found = []
    for name in folder_names(spark, target):
        if name.startswith("load=") and PUBLISHED in folder_names(spark, f"{target}/{name}"):
            number, label = name.removeprefix("load=").split("_", 1)
            found.append(Load(int(number), label, f"{target}/{name}"))
    return sorted(found)


def newest_load(spark: SparkSession, target: str) -> str | None:
    """The folder of the last published load."""
    loads = published_loads(spark, target)
    return loads[-1].folder if loads else None


def write_table(table: DataFrame, path: str) -> None:
    """Write one table of a load, over what a stopped load may have left there."""
    table.write.mode("overwrite").parquet(path)


def write_load(spark: SparkSession, target: str, label: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write all tables of a load, then publish them together; returns the path of each."""
    loads = published_loads(spark, target)
    folder = f"{target}/load={loads[-1].number + 1 if loads else 1:06d}_{label}"
    paths = {name: f"{folder}/{name}" for name in tables}
    # Most tables are tiny; writing them side by side keeps the cluster busy.
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(lambda name: write_table(tables[name], paths[name]), tables))
    create_marker(spark, f"{folder}/{PUBLISHED}")
    return paths


def dimension_tables(members: DataFrame) -> dict[str, DataFrame]:
    """One table per dimension, (<dimension>_id, <dimension>_name) and any further member columns."""
    others = [c for c in members.columns if c not in ("dimension", "member_id", "member_name")]
    return {f"dim_{d}": members.where(F.col("dimension") == d).select(
        F.col("member_id").alias(f"{d}_id"), F.col("member_name").alias(f"{d}_name"), *others).coalesce(1) for d in DIMENSION_NAMES}


def by_creation_time(fact: DataFrame) -> DataFrame:
    """The fact laid out by creation time, so that Parquet statistics skip files for time-bounded queries."""
    return fact.repartitionByRange("created_time").sortWithinPartitions("created_time")


def reject_violations(members: DataFrame, fact: DataFrame, broadcast: bool) -> None:
    """Raise ``LoadRejected`` if members or fact break a warehouse constraint."""
    found = constraint_violations(members, fact, broadcast=broadcast).where("violations > 0").collect()
    if found:
        raise LoadRejected(", ".join(f"{r.table_name}.{r.constraint_name}={r.violations}" for r in found))


def counts_by_day(tickets: DataFrame) -> DataFrame:
    """What DAILY_FIGURES counts, by day of creation and by the loads that hold the tickets."""
    return tickets.groupBy(F.to_date("created_time").alias("created_date"), "_from", "_until").agg(
        *[F.count_if(F.expr(rule)).cast("long").alias(name) for name, rule in DAILY_FIGURES.items()])


def held_after(rows: DataFrame, batch_id: int) -> DataFrame:
    """The rows that hold after a batch, of those with the batches ``_from`` and (exclusive) ``_until``."""
    return rows.where((F.col("_from") <= batch_id) & F.coalesce(F.col("_until") > batch_id, F.lit(True)))


def daily_figures(counts: DataFrame, batch_id: int) -> DataFrame:
    """(batch_id, created_date, metric, value): the figures that a load publishes for every day of creation."""
    days = held_after(counts, batch_id).groupBy("created_date").agg(*[F.sum(name).alias(name) for name in DAILY_FIGURES])
    return days.unpivot("created_date", list(DAILY_FIGURES), "metric", "value").select(F.lit(batch_id).cast("long").alias("batch_id"), "*")


def members_by_batch(known: DataFrame, clean: DataFrame) -> DataFrame:
    """The members so far and every name that the clean rows add, with the first batch that has it.

    New ids of a dimension follow its highest one, by batch and then by name: those that
    loading one batch after the other gives.
    """
    by_batch = candidate_members(clean, extra=("batch_id",)).groupBy("dimension", "member_name").agg(F.min("batch_id").alias("first_batch_id"))
    return upsert_members(known, by_batch, order=("first_batch_id", "member_name"), keep=("first_batch_id",))


def rows_by_batch(clean: DataFrame) -> DataFrame:
    """Every row that was its ticket's latest after some batch, with the batches ``_from`` and (exclusive) ``_until``.

    A later batch replaces a ticket's row unless an earlier one was extracted after it. So one
    shuffle by ticket serves the facts of all batches.
    """
    of_ticket = Window.partitionBy("ticket_id").orderBy("batch_id")
    earlier = F.max("extracted_at").over(of_ticket.rowsBetween(Window.unboundedPreceding, -1))
    best = latest_ticket_rows(clean, per=("batch_id",)).withColumn("_earlier", earlier)
    chosen = best.where(F.coalesce(F.col("extracted_at") >= F.col("_earlier"), F.col("_earlier").isNull())).drop("_earlier")
    return chosen.withColumn("_from", F.col("batch_id")).withColumn("_until", F.lead("batch_id").over(of_ticket))


def load_batches(spark: SparkSession, clean: DataFrame, first_members: DataFrame, target: str, check: bool = True) -> list[Load]:
    """Load the warehouse once for every batch that it hasn't loaded yet, by ascending id.

    ``clean`` are clean rows with batch_id and extracted_at: a cleaned extract or staged CSV rows.
    Each load starts from the members of the one before and holds the tickets as known from its
    own and all lower batches. Running it again, or after a stop, goes on behind the last
    published load. Of the loads made by this run the last two keep their tables; all keep
    their daily figures.
    """
    before = published_loads(spark, target)
    done = {x.label for x in before}
    if "full" in done:
        raise ValueError("this warehouse was loaded from a whole extract; batch loads need one of their own")
    batches = sorted(r.batch_id for r in clean.select("batch_id").distinct().collect())
    pending = [x for x in batches if str(x) not in done]
    if not pending:
        return before
    known = read_members(spark, before[-1].folder) if before else first_members.withColumn("first_batch_id", F.lit(None).cast("long"))
    members = materialize(members_by_batch(known, clean), "load-members")
    sent = members.count() <= MAX_SENT_MEMBERS
    rows = rows_by_batch(clean)
    # Laid out once by creation time; the fact of every load is then a part of it. Within a file the
    # rows of early batches come first, so a load skips what only later ones hold.
    tickets = fact_of_latest(rows, members, broadcast_dims=sent, keep=("_from", "_until"))
    tickets = materialize(tickets.repartitionByRange("created_time").sortWithinPartitions("_from", "created_time"), "load-tickets")
    counts = materialize(counts_by_day(tickets), "load-days")
    made: list[Load] = []
    for batch_id in pending:
        now = members.where(F.coalesce(F.col("first_batch_id") <= batch_id, F.lit(True)))
        fact = held_after(tickets, batch_id).drop("_from", "_until")
        if check:
            reject_violations(now, fact, sent)
        write_load(spark, target, str(batch_id), {
            **dimension_tables(now), "fact_ticket": fact, "daily_figures": daily_figures(counts, batch_id).coalesce(1)})
        made.append(published_loads(spark, target)[-1])
        if len(made) > 2:
            for name in ("fact_ticket", *[f"dim_{d}" for d in DIMENSION_NAMES]):
                remove_folder(spark, f"{made[-3].folder}/{name}")
    return published_loads(spark, target)


def read_members(spark: SparkSession, folder: str) -> DataFrame:
    """(dimension, member_id, member_name, first_batch_id) of a batch load."""
    parts = [spark.read.parquet(f"{folder}/dim_{d}").select(
        F.lit(d).alias("dimension"), F.col(f"{d}_id").alias("member_id"), F.col(f"{d}_name").alias("member_name"), "first_batch_id") for d in DIMENSION_NAMES]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def members_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """All members of a batch load with the batch that added each, and how many tickets of its fact have it."""
    ids = [F.col(f"{d}_id").alias(d) for d, _, _ in DIMENSIONS]
    used = (spark.read.parquet(f"{folder}/fact_ticket").select(*ids).unpivot([], list(DIMENSION_NAMES), "dimension", "member_id")
            .groupBy("dimension", "member_id").agg(F.count("*").alias("tickets")))
    return read_members(spark, folder).join(used, ["dimension", "member_id"], "left").select(
        "dimension", "member_id", "member_name", "first_batch_id", F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"))


def restated_figures(spark: SparkSession, loads: list[Load]) -> DataFrame:
    """(batch_id, created_date, metric, old_value, new_value): the daily figures that each load changed.

    A day that a load doesn't report counts as 0, as does every day before the first load.
    """
    batches = [int(x.label) for x in loads]
    following = spark.createDataFrame(list(zip(batches, batches[1:] + [None])), "batch_id long, next_id long")
    figures = spark.read.parquet(*[f"{x.folder}/daily_figures" for x in loads]).join(F.broadcast(following), "batch_id")
    # A figure is the new value of its own load and the old value of the next one.
    sides = F.inline(F.array(
        F.struct(F.col("batch_id").alias("at"), F.lit(0).cast("long").alias("old"), F.col("value").alias("new")),
        F.struct(F.col("next_id").alias("at"), F.col("value").alias("old"), F.lit(0).cast("long").alias("new"))))
    both = figures.select("created_date", "metric", sides).where("at is not null")
    return (both.groupBy(F.col("at").alias("batch_id"), "created_date", "metric").agg(F.sum("old").alias("old_value"), F.sum("new").alias("new_value"))
            .where("old_value <> new_value"))
