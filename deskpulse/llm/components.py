"""Connected components of a link table by distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.session import materialize


def _join_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over one partition's links: every node seen, with its smallest local partner."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for batch in batches:
        for a, b in zip(batch["node"].tolist(), batch["parent"].tolist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    yield pd.DataFrame({"node": nodes, "parent": [root(x) for x in nodes]}, dtype="int64")


def _to_smallest(links: DataFrame) -> DataFrame:
    """Tie each node's larger partners to the smallest partner around it."""
    both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    least = both.groupBy("node").agg(F.least(F.min("parent"), F.first("node")).alias("least"))
    return (both.join(least, "node").where(F.col("parent") > F.col("node"))
            .select(F.col("parent").alias("node"), F.col("least").alias("parent")).distinct())


def _to_one_parent(links: DataFrame) -> DataFrame:
    """Leave each node its smallest parent and tie its other parents to that one."""
    least = links.groupBy("node").agg(F.min("parent").alias("least"))
    others = (links.join(least, "node").where(F.col("parent") != F.col("least"))
              .select(F.col("parent").alias("node"), F.col("least").alias("parent")))
    return least.withColumnRenamed("least", "parent").unionByName(others).distinct()


def connected_components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """(node, component) for every node that is not the smallest of its component.

    ``links`` has two bigint columns; links with a null end or to itself say nothing.
    Each partition first joins its own links, which leaves at most one link per node and
    partition. Then nodes are tied to ever smaller partners until nothing changes; a hub
    with very many partners is summed up before any shuffle and its join can be split.
    """
    a, b = F.col(first).cast("bigint"), F.col(second).cast("bigint")
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).where(a.isNotNull() & b.isNotNull() & (a != b))
    links = materialize(links.mapInPandas(_join_locally, "node bigint, parent bigint"), "components")
    while True:
        # Finished when every node has one parent and no parent has a parent itself.
        once = links.groupBy("node").agg(F.count("*").alias("parents"))
        again = once.where("parents > 1").select("node").unionByName(links.select(F.col("parent").alias("node")).distinct().join(once, "node", "left_semi"))
        if again.isEmpty():
            return links.select("node", F.col("parent").alias("component"))
        links = materialize(_to_one_parent(_to_smallest(links)), "components")
