"""Vector operators against brute force, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskpulse.llm import vector_dedup, vector_topk
from deskpulse.llm.components import connected_components
from deskpulse.session import ship_package

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    rows = [(k, [float(x) for x in np.float32(centres[k % 12] + rng.normal(size=8) * 0.25)], k % 3, "i", "v") for k in range(400)]
    rows += [(k + 400, rows[5][1], 2, "i", "v") for k in range(40)]
    rows += [(500, None, 1, "i", "v"), (550, [0.0] * 8, 1, "i", "v"), (600, [float("nan")] * 8, 1, "i", "v"), (650, rows[0][1], None, "i", "v"), (700, [1.0, None], 1, "i", "v")]
    return rows


def _finite(row):
    return row[1] is not None and all(x is not None and np.isfinite(x) for x in row[1])


def test_top_k_equals_brute_force(spark, vectors, monkeypatch):
    ship_package(spark)
    monkeypatch.setattr(vector_topk, "SHARD_ROWS", 100)
    monkeypatch.setattr(vector_topk, "QUERY_ROWS", 8)
    whole = {row[0]: np.floor(np.array(row[1], float) * 256) for row in vectors if _finite(row)}
    want = set()
    for q in (x for x in whole if x % 50 == 0):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        want |= {(q, rank + 1, k, -score) for rank, (score, k) in enumerate(best)}
    frame = spark.createDataFrame(vectors, SCHEMA)
    assert {tuple(r) for r in vector_topk.top_k_inner_product(frame, F.col("vec_id") % 50 == 0).collect()} == want
    assert vector_topk.top_k_inner_product(frame.limit(0), F.lit(True)).count() == 0


def test_near_duplicates_equal_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_dedup, "VECTORS_PER_PIVOT", 40)
    monkeypatch.setattr(vector_dedup, "TILE_ROWS", 30)
    fit = [row for row in vectors if _finite(row) and any(row[1]) and row[2] is not None]
    units = np.array([row[1] for row in fit], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([row[2] for row in fit])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    smallest = np.arange(len(fit))
    for _ in range(len(fit)):
        smallest = np.minimum(smallest, np.where(near, smallest, len(fit)).min(axis=1))
    want = {row[0]: (0, row[0]) for row in vectors} | {row[0]: (int(near[k].sum()), fit[smallest[k]][0]) for k, row in enumerate(fit)}
    frame = spark.createDataFrame(vectors, SCHEMA)
    got = vector_dedup.near_duplicate_vectors(frame).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want and all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert vector_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_components_of_chains_hubs_and_nulls(spark):
    links = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 160)] + [(None, 3), (7, 7), (200, 201), (201, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect())
    assert found == {k: 0 for k in range(1, 61)} | {k: 100 for k in range(101, 160)} | {201: 200}
