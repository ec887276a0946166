"""The search returns what comparing every pair returns."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm import top_k as module
from gridlens.llm.top_k import BallTree, embedding_neighbours, top_k


def brute_force(vectors, queries, k):
    """Rows (query, rank, id, score) with Python's integers."""
    rows = []
    for q in queries:
        scores = sorted((-sum(map(int.__mul__, vectors[q], v)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        rows += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])]
    return sorted(rows)


def test_same_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD_ROWS", 150)
    monkeypatch.setattr(module, "BLOCK_QUERIES", 20)
    random = np.random.default_rng(5)
    centres = random.integers(-200, 200, (4, 6))
    vectors = {i: (centres[i % 4] + random.integers(-9, 9, 6)).tolist() for i in range(500)}
    vectors |= {i: [1, 2, 3, 4, 5, 6] for i in range(500, 800)}  # one vector very often
    vectors |= {900: [2**27] * 6, 901: [-(2**27)] * 6, 902: [1, 2], 903: [3, 4], 904: [7]}
    rows = [*vectors.items(), (None, [1] * 6), (905, None), (906, []), (7, vectors[7])]
    found = top_k(spark.createDataFrame(rows, "id long, vector array<long>"), F.col("id") % 10 == 2, k=4)
    assert sorted(map(tuple, found.collect())) == brute_force(vectors, [i for i in vectors if i % 10 == 2], 4)


def test_empty_table(spark):
    assert top_k(spark.createDataFrame([], "id long, vector array<long>"), F.lit(True)).count() == 0


def test_bounds_spare_most_nodes():
    random = np.random.default_rng(1)
    points = np.repeat(random.integers(-1000, 1000, (50, 8)), 100, axis=0) + random.integers(-5, 5, (5000, 8))
    tree = BallTree(points.astype(float), np.arange(5000))
    rows = [0]

    class Counted(np.ndarray):
        def __matmul__(self, other):
            rows[0] += len(self)
            return np.asarray(self) @ other

    tree.vectors = tree.vectors.view(Counted)
    best = tree.search(points[7].astype(float), 7, 5, module.LOWEST)
    scores = points @ points[7]
    assert sorted(s for s, _ in best) == sorted(scores[np.arange(5000) != 7])[-5:]
    assert rows[0] < 1500


def test_job(spark, root):
    table = {r.vec_id: r.embedding for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()}
    vectors = {i: np.floor(256 * np.array(v, float)).astype(int).tolist() for i, v in table.items() if v and None not in v and np.isfinite(v).all()}
    found = sorted(map(tuple, embedding_neighbours(spark, root).collect()))
    assert found == brute_force(vectors, [i for i in vectors if i % 50 == 0], 5)
