"""Positions within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.session import materialize

#: Most group slices whose offsets are sent to every executor; with more, the join shuffles.
MAX_SENT_SLICES = 200_000


def with_positions(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """``df`` with a column ``name``: 1, 2, ... within each value of ``group``, in ``order``.

    All rows are sorted over all partitions at once, so a hot group is spread over many. Each
    slice of a group is then moved on by the length of its earlier slices. ``order`` must
    leave no ties, or tied rows get their positions in any order. A NULL group is one too.
    """
    order = [F.col(group).asc_nulls_first(), *order]
    # Row ids count up within a partition, whose number stands in the bits above the 33rd.
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id())
    rows = materialize(rows, "positions").withColumn("_slice", F.shiftright("_row", 33))
    slices = rows.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_at")).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_group", "_at", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    slices = F.broadcast(slices) if slices.count() <= MAX_SENT_SLICES else slices
    placed = rows.join(slices, (F.col("_slice") == F.col("_at")) & F.col(group).eqNullSafe(F.col("_group")))
    return placed.select(*df.columns, (F.col("_row") + F.col("_shift")).alias(name))
