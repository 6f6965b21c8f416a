"""Exact top-k search by inner product over k-d trees, one per shard of the vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per tree, vectors per leaf, and queries that search a tree together: what one task holds.
SHARD_ROWS = 16_384
LEAF_ROWS = 256
QUERY_ROWS = 2_048


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _leaves(points: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers of each leaf: halves at the median of the widest side, again and again."""
    open_nodes = [np.arange(len(points))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= LEAF_ROWS:
            yield rows
            continue
        box = points[rows]
        order = np.argpartition(box[:, np.argmax(np.ptp(box, axis=0))], half := len(rows) // 2)
        open_nodes += [rows[order[:half]], rows[order[half:]]]


def _search(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (scores, ids) of each query, best first; places left open score minus infinity.

    Every query takes the leaves in the order of the best score their tight box allows and
    stops where that falls below its k-th score so far.
    """
    leaves = list(_leaves(points))
    low, high = (np.stack([f(points[x], axis=0) for x in leaves]) for f in (np.min, np.max))
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1)
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    for turn in range(len(leaves)):
        leaf = order[:, turn]
        going = np.flatnonzero(bounds[np.arange(len(queries)), leaf] >= scores[:, -1])
        if not len(going):
            break
        for which in np.unique(leaf[going]):
            rows, asked = leaves[which], going[leaf[going] == which]
            new = queries[asked] @ points[rows].T
            new[query_ids[asked][:, None] == ids[rows][None, :]] = -np.inf
            all_scores = np.hstack([scores[asked], new])
            all_ids = np.hstack([found[asked], np.broadcast_to(ids[rows], new.shape)])
            best = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
            scores[asked], found[asked] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
    return scores, found


def top_k_inner_product(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                        vector_column: str = "embedding", scale: float = 256.0) -> DataFrame:
    """(query_id, rank from 1, id, score): each query's k highest integer inner products over all other rows.

    Components x count as floor(scale * x). Ties go to the smaller id. A vector that is null
    or holds a null or non-finite component takes no part, nor does a row without an id; a
    query meets only vectors of its own length, and never rows with its own id. Scores are
    exact while they stay below 2^53. An empty table gives no rows.

    Every block of queries meets every shard in a task of its own, so no task's input grows
    with the table, and only k rows per query and shard are shuffled back.
    """
    whole = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * F.lit(scale)).cast("double"))
    rows = (vectors.where(F.col(id_column).isNotNull() & usable(F.col(vector_column)))
            .select(F.col(id_column).cast("bigint").alias("id"), whole.alias("vector"), F.size(vector_column).alias("width"),
                    F.coalesce(is_query, F.lit(False)).alias("asks")))
    total, asking = rows.agg(F.count("*"), F.coalesce(F.count_if("asks"), F.lit(0))).first()
    shards, blocks = max(1, math.ceil(total / SHARD_ROWS)), max(1, math.ceil(asking / QUERY_ROWS))
    place, every = F.xxhash64("id"), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    points = rows.select("id", "vector", "width", F.pmod(place, F.lit(shards)).alias("shard"), every(blocks).alias("block"))
    queries = rows.where("asks").select("id", "vector", "width", every(shards).alias("shard"), F.pmod(place, F.lit(blocks)).alias("block"))

    def search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if points.empty or queries.empty or not len(points["vector"].iloc[0]):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        scores, found = _search(np.stack(points["vector"]), points["id"].to_numpy(), np.stack(queries["vector"]), queries["id"].to_numpy(), k)
        keep = np.isfinite(scores)
        return pd.DataFrame({"query_id": np.repeat(queries["id"].to_numpy(), keep.sum(axis=1)), "id": found[keep], "score": scores[keep].astype("int64")})

    key = ["width", "shard", "block"]
    found = points.groupBy(*key).cogroup(queries.groupBy(*key)).applyInPandas(search, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
