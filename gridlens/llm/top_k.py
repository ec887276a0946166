"""Exact inner-product search with ball trees.

Vectors are dealt into shards of bounded size, and queries into blocks, so that every task compares one
block with one shard. In a shard, a ball tree bounds the inner product of a query with all vectors of a
node by ``q . centre + |q| radius``. Nodes are visited by falling bound until none can beat the current
k-th best score. The scores are shared: each query first searches a single shard, and takes the k-th
score found there to all others as the least score worth looking for.
"""

from __future__ import annotations

from heapq import heappop, heappush, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .inputs import read_corpus
from .storage import stored

SHARD_ROWS = 8192
BLOCK_QUERIES = 4096
LEAF_ROWS = 64
LOWEST = -(1 << 63)


class BallTree:
    """Vectors in an order that keeps neighbours together, and the balls around every node's vectors."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.order = np.arange(len(vectors))
        self.centres, self.radii, self.nodes = [], [], []  # nodes: first row, row after the last, children or None
        self._points = vectors.astype(float)
        self._add(0, len(vectors))
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)
        self.vectors, self.ids = vectors[self.order], ids[self.order]

    def _add(self, start: int, end: int) -> int:
        points = self._points[self.order[start:end]]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        node = len(self.nodes)
        self.centres.append(centre)
        self.radii.append(distances.max())
        self.nodes.append((start, end, None))
        if end - start > LEAF_ROWS:
            far = points[distances.argmax()]
            across = points[np.linalg.norm(points - far, axis=1).argmax()] - far
            middle = (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(points @ across, middle)]
            self.nodes[node] = start, end, (self._add(start, start + middle), self._add(start + middle, end))
        return node

    def search(self, query: np.ndarray, own_id: int, k: int, least: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, -id) of at least ``least``, ties to smaller ids, without ``own_id``."""
        exact = query.astype(float)
        bounds = self.centres @ exact + np.linalg.norm(exact) * self.radii
        bounds += 1 + 1e-9 * np.abs(bounds)  # rounding must not hide a tie
        waiting, best = [(-bounds[0], 0)], []
        while waiting and -waiting[0][0] >= least:
            start, end, children = self.nodes[heappop(waiting)[1]]
            if children:
                for child in children:
                    heappush(waiting, (-bounds[child], child))
                continue
            scores = self.vectors[start:end] @ query
            for row in np.flatnonzero(scores >= least):
                found = int(scores[row]), -int(self.ids[start + row])
                if found[1] == -own_id:
                    continue
                if len(best) < k:
                    heappush(best, found)
                elif found > best[0]:
                    heapreplace(best, found)
                if len(best) == k:
                    least = max(least, best[0][0])
        return best


def without_spare_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows but for those of equal vectors beyond the k + 1 smallest ids, which no query can return."""
    _, group = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, group.ravel()))
    sorted_groups = group.ravel()[order]
    place = np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups)
    return order[place <= k]


def search_shards(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best candidates of every query in every cell (length, shard, block) that both tables name."""
    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(held) and len(asked):
            ids, points = held["id"].to_numpy(), np.stack(held["vector"]).astype(np.int64)
            wanted = np.stack(asked["vector"]).astype(np.int64)
            # Sums below 2^53 are exact in floating point, which is fastest; others use Python's integers.
            largest = float(np.abs(points).max()) * float(np.abs(wanted).max()) * points.shape[1]
            kind = float if largest < 2**53 else object
            kept = without_spare_copies(ids, points, k)
            tree = BallTree(points[kept].astype(kind), ids[kept])
            for query, vector, least in zip(asked["id"], wanted.astype(kind), asked["least"]):
                rows += [(query, -other, score) for score, other in tree.search(vector, query, k, least)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    cell = ["length", "shard", "block"]
    return vectors.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInPandas(search, "query_id long, vec_id long, score long")


def best_of(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: query_id, rank, vec_id, score.

    ``vectors`` has id and vector (array of integers, at most 2^28 in size); ``is_query`` marks the rows to
    search for. A query's own row is no candidate, and ties go to smaller ids. Only vectors of equal length
    are compared. Null ids and null or empty vectors take no part. Rows that repeat an id count once,
    with the smallest vector. A query without any candidate gives no row.
    """
    usable = vectors.where("id is not null and size(vector) > 0").groupBy("id").agg(F.min("vector").alias("vector"))
    usable = stored(usable.withColumn("length", F.size("vector")))
    n_shards = -(-usable.count() // SHARD_ROWS) or 1
    n_blocks = -(-usable.where(is_query).count() // BLOCK_QUERIES) or 1
    shard = F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int")
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_blocks)).cast("int")
    held = usable.withColumn("shard", shard).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    asked = usable.where(is_query).withColumn("block", block)
    asked = asked.select(*(F.col(c).alias(c) for c in asked.columns))  # columns of their own, as both tables meet again

    first = stored(best_of(search_shards(held, asked.withColumn("shard", shard).withColumn("least", F.lit(LOWEST)), k), k))
    reached = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    others = (asked.join(reached, "id", "left").withColumn("least", F.coalesce("least", F.lit(LOWEST)))
              .withColumn("home", shard).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
              .where("shard != home").drop("home"))
    found = first.drop("rank").union(search_shards(held, others, k))
    return best_of(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th one by inner product: query_id, rank, vec_id, score.

    Components are scaled by 256 and rounded down, so scores are exact integers. Embeddings with a missing or
    non-finite component take no part.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_corpus(spark, root, "embeddings").where(finite).select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    return top_k(vectors, F.col("id") % 50 == 0)
