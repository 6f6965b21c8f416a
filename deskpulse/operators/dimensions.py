"""Warehouse dimensions: insert-only upsert of member names with stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.rules import DIMENSIONS
from deskpulse.functions.text import trim_to_null


def candidate_members(clean: DataFrame, dimensions=DIMENSIONS, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (dimension, member_name) pairs seen in the clean rows, for each value of the ``extra`` columns.

    Names lose leading and trailing U+0020 spaces only; NULL and empty names are
    skipped. One scan, unpivoted, with a map-side partial distinct before the shuffle.
    """
    cols = [trim_to_null(src).alias(dim) for dim, src, _ in dimensions]
    names = [dim for dim, _, _ in dimensions]
    return (
        clean.select(*extra, *cols)
        .unpivot(list(extra), names, "dimension", "member_name")
        .where(F.col("member_name").isNotNull())
        .distinct()
    )


def upsert_members(existing: DataFrame, candidates: DataFrame, order: tuple[str, ...] = ("member_name",),
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Existing members unchanged plus every unseen candidate name.

    New names of a dimension get consecutive ids above that dimension's highest
    id, in ``order`` (code-point order of name). ``keep`` names further columns of both. A rerun with the output as ``existing``
    adds nothing. Only the (small) set of new names is numbered by a window.
    """
    columns = ("dimension", "member_id", "member_name", *keep)
    existing = existing.select(*columns).distinct()
    new_names = candidates.join(existing.select("dimension", "member_name"),
                                ["dimension", "member_name"], "left_anti")
    top_ids = existing.groupBy("dimension").agg(F.max("member_id").alias("top_id"))
    numbered = (
        new_names.join(top_ids, "dimension", "left")
        .withColumn("member_id", (F.coalesce(F.col("top_id"), F.lit(0)) + F.row_number().over(
            Window.partitionBy("dimension").orderBy(*order))).cast("int"))
        .select(*columns)
    )
    return existing.unionByName(numbered)


def dimension_table(members: DataFrame, dimension: str) -> DataFrame:
    """One dimension as ``(<dim>_id, <dim>_name)``."""
    return members.where(F.col("dimension") == F.lit(dimension)).select(
        F.col("member_id").alias(f"{dimension}_id"), F.col("member_name").alias(f"{dimension}_name"))
