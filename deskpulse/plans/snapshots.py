"""Merge ticket extract batches into a current-state table, one row per ticket.

Every batch is summed up into a partition of its own: the best row per ticket within the batch
and its number of distinct rows, beside the rows set aside because they lack a ticket id. A
partition appears whole or not at all, so the batches that have one are done: a stopped run
resumes with the others, and merging a done batch again changes nothing. The current table is
one aggregation over all partitions; the best row is chosen by extraction time and the counts
add up, so neither the order nor the grouping of batches matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.functions.rules import RAW_TEXT_COLUMNS
from deskpulse.functions.text import trim_to_null
from deskpulse.session import folder_names

SNAPSHOT_COLUMNS = RAW_TEXT_COLUMNS + ("batch_id", "extracted_at", "versions")


def best_rows(candidates: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per ``keys``: the latest extract of a ticket, with the summed version count.

    Ties keep the smallest status, then agent name, then every other column in export order,
    NULLs first. Rank and sum share one exchange.
    """
    others = [c for c in (*RAW_TEXT_COLUMNS, "batch_id") if c not in ("ticket_id", "status", "agent_name")]
    order = [F.col("extracted_at").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in ("status", "agent_name", *others)]]
    group = Window.partitionBy(*keys)
    ranked = candidates.withColumn("_rank", F.row_number().over(group.orderBy(*order))).withColumn("versions", F.sum("versions").over(group))
    return ranked.where("_rank = 1").select(*SNAPSHOT_COLUMNS)


def summed_up(raw: DataFrame) -> DataFrame:
    """The partitions' rows: per batch and ticket the best row, and every row without a ticket id as it came."""
    key = trim_to_null("ticket_id")
    counted = raw.select(*RAW_TEXT_COLUMNS, "batch_id", "extracted_at").withColumn("versions", F.lit(1).cast("long"))
    distinct = counted.where(key.isNotNull()).dropDuplicates().withColumn("ticket_id", key)
    return best_rows(distinct, ("batch_id", "ticket_id")).withColumn("quarantined", F.lit(False)).unionByName(
        counted.where(key.isNull()).withColumn("quarantined", F.lit(True)))


def merged_batches(spark: SparkSession, state_dir: str) -> set[int]:
    """Ids of the batches merged so far."""
    return {int(name.removeprefix("batch=")) for name in folder_names(spark, state_dir) if name.startswith("batch=")}


def merge_ticket_snapshots(spark: SparkSession, raw: DataFrame, state_dir: str, max_batches: int | None = None) -> DataFrame:
    """Merge the batches of ``raw`` not merged yet, lowest ids first and at most ``max_batches``, and return the current table.

    Only the batch ids reach the driver. A batch that arrives after higher ids is merged all the same.
    """
    done = merged_batches(spark, state_dir)
    pending = sorted(r.batch_id for r in raw.select("batch_id").distinct().collect() if r.batch_id not in done)[:max_batches]
    if pending:
        (summed_up(raw.where(F.col("batch_id").isin(*pending))).withColumn("batch", F.col("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(state_dir))
    elif not done:
        return best_rows(summed_up(raw), ("ticket_id",))
    return best_rows(spark.read.parquet(state_dir).where("not quarantined"), ("ticket_id",))


def quarantined_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """The rows of all merged batches that lack a ticket id, as they came."""
    return spark.read.parquet(state_dir).where("quarantined").select(*RAW_TEXT_COLUMNS, "batch_id", "extracted_at")
