"""Joins of wide tables with lists that are usually, but not always, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.session import materialize

#: Rows of a few numbers that every executor may be sent; with more, both sides are shuffled.
MOST_SENT_ROWS = 1_000_000


def join_listed(wide: DataFrame, listed: DataFrame, on, how: str = "inner", weight: str = "1") -> DataFrame:
    """``wide.join(listed, on, how)`` that leaves the wide rows where they are if the list is short enough.

    The list is written once and its size measured: rows, or the sum of the SQL expression
    ``weight`` where rows hold arrays.
    """
    listed = materialize(listed, "listed")
    size = listed.agg(F.sum(F.expr(weight))).first()[0] or 0
    return wide.join(F.broadcast(listed) if size <= MOST_SENT_ROWS else listed, on, how)
