"""Exact near-duplicate vectors: a metric range join over cells around pivots."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.components import connected_components
from deskpulse.llm.vector_topk import usable
from deskpulse.session import materialize

#: One vector in so many becomes a pivot, up to this many pivots in all, which every task holds.
VECTORS_PER_PIVOT = 8_192
MAX_PIVOTS = 8_192
#: A cell with more vectors than this is compared in tiles of so many rows a side.
TILE_ROWS = 2_048
#: Vectors whose distances to all pivots are held at once.
STEP_ROWS = 512
#: Slack for rounding when a vector lies right on the border of a cell.
SLACK = 1e-9


def _units(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of length one; first scaled by their largest component, so no square overflows."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(left: np.ndarray, right: np.ndarray | None, threshold: float, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows of left, then right (or left with itself): weight of linked partners, and local component.

    Components spread as labels until they settle, so pairs are never listed.
    """
    n = len(left)
    rows = left if right is None else np.vstack([left, right])
    label, links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    first = True
    while True:
        before = label.copy()
        for at in range(0, n, 512):
            part = slice(at, min(n, at + 512))
            near = left[part] @ (left if right is None else right).T >= threshold
            others = slice(0, n) if right is None else slice(n, None)
            if right is None:
                near[np.arange(near.shape[0]), np.arange(part.start, part.stop)] = False
            if first:
                links[part] += near @ weights[others]
                if right is not None:
                    links[others] += weights[part] @ near
            if near.any():
                label[part] = np.minimum(label[part], np.where(near, label[others], len(rows)).min(axis=1))
                label[others] = np.minimum(label[others], np.where(near, label[part][:, None], len(rows)).min(axis=0))
        label = label[label]
        first = False
        if (label == before).all():
            return links, label


def _cells(units: np.ndarray, centers: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, whether it is the row's own) for all cells whose border lies within ``radius`` of a row."""
    squares = 2 - 2 * units @ centers.T
    home = squares.argmin(axis=1)
    homes, at = np.unique(home, return_inverse=True)
    # A little more than the pivots' distances, as rounding may lower their squares.
    apart = np.sqrt(np.maximum(2 - 2 * centers[homes] @ centers.T, 0) + 1e-14)[at]
    over = squares - squares[np.arange(len(units)), home][:, None]
    row, cell = np.nonzero(over <= 2 * apart * (radius + SLACK) + SLACK)
    return row, cell, home[row] == cell


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_column: str = "vec_id",
                           vector_column: str = "embedding", group_column: str = "label") -> DataFrame:
    """One row per input row: id, ``n_links``, ``component_id`` and ``kept`` (it is its component's smallest id).

    Two rows link when their groups are equal and not null and their cosine is at least
    ``threshold``. Vectors that are null, empty, all zero, of other lengths or hold null or
    non-finite components link with nothing. Equal vectors are compared once, as one class.
    Rows that share an id share its component; a row without an id links with nothing.

    Each vector belongs to the cell of its nearest pivot and is copied to every cell whose
    border lies within the link radius, so all partners of a vector meet it in its own cell.
    """
    v = F.transform(vector_column, lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(group_column).alias("group"), v.alias("vector"))
    fit = F.col("id").isNotNull() & F.col("group").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    classes = materialize(rows.where(fit).groupBy("group", "vector").agg(F.min("id").cast("bigint").alias("rep"), F.count("*").alias("copies"))
                          .withColumn("width", F.size("vector")), "vector-classes")
    one_in = max(VECTORS_PER_PIVOT, math.ceil(2 * classes.count() / MAX_PIVOTS))
    chosen: dict[tuple, list] = {}
    for x in classes.where(F.pmod(F.xxhash64("rep"), F.lit(one_in)) == 0).select("group", "width", "vector").limit(MAX_PIVOTS).toLocalIterator():
        chosen.setdefault((x["group"], x["width"]), []).append(x["vector"])
    pivots = {key: _units(pd.Series(found)) for key, found in chosen.items()}
    radius = math.sqrt(2 - 2 * threshold)

    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, part in batch.groupby(["group", "width"]):
                centers = pivots.get(key)
                if centers is None:
                    yield part.assign(cell=0, home=True)
                    continue
                for at in range(0, len(part), STEP_ROWS):
                    step = part.iloc[at : at + STEP_ROWS]
                    row, cell, home = _cells(_units(step["vector"]), centers, radius)
                    yield step.iloc[row].assign(cell=cell, home=home)

    group_type = classes.schema["group"].dataType.simpleString()
    schema = f"`group` {group_type}, vector array<double>, rep bigint, copies bigint, width int, cell bigint, home boolean"
    placed = materialize(classes.mapInPandas(to_cells, schema), "vector-cells")
    cell = ["group", "width", "cell"]
    blocks = placed.groupBy(*cell).agg(F.ceil(F.count("*") / TILE_ROWS).alias("blocks"))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks"))
    tiles = (placed.join(blocks, cell).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        low, high = tile["low"].iloc[0], tile["high"].iloc[0]
        tile = tile.sort_values("block", kind="stable")
        units, weights = _units(tile["vector"]), tile["copies"].to_numpy()
        n = int((tile["block"] == low).sum())
        if low != high and n in (0, len(tile)):
            return pd.DataFrame({"rep": [], "links": [], "partner": []}, dtype="int64")
        links, label = _compare(units[:n], None if low == high else units[n:], threshold, weights)
        reps = tile["rep"].to_numpy()
        return pd.DataFrame({"rep": reps, "links": np.where(tile["home"], links, 0), "partner": reps[label]})

    compared = materialize(tiles.select("rep", "copies", "home", "vector", "block", "low", "high", *cell)
                           .groupBy(*cell, "low", "high").applyInPandas(compare, "rep bigint, links bigint, partner bigint"), "vector-links")
    component = connected_components(compared, "rep", "partner")
    found = (compared.groupBy("rep").agg(F.sum("links").alias("links")).join(component, F.col("rep") == F.col("node"), "left")
             .select("rep", "links", "component"))
    found = classes.select("group", "vector", "rep", "copies").join(found, "rep")
    return (rows.join(found, ["group", "vector"], "left")
            .select(F.col("id").alias(id_column), F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
                    F.coalesce("component", "rep", F.col("id").cast("bigint")).alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))
