"""Approximate nearest neighbours by inner product with vantage-point trees.

Vectors are dealt into shards of bounded size. Each task builds the tree of one
shard and runs one block of queries against it; the best of all shards are merged
per query. Inner products become distances by one extra coordinate that gives
every vector of a shard the same length, so the triangle inequality can prune.
``relax`` above 1 prunes more than is safe; 1 gives the exact result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 256
FOUND = "query_id long, vec_id long, score double"


class VantageTree:
    """A vantage-point tree over the rows of ``points``; leaves keep rows in index order."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.points, self.leaf = points, leaf
        self.root = self._build(np.arange(len(points)), np.random.default_rng(1))

    def _build(self, rows: np.ndarray, rng: np.random.Generator):
        if len(rows) <= self.leaf:
            return rows
        vantage = self.points[rng.choice(rows)]
        distance = np.linalg.norm(self.points[rows] - vantage, axis=1)
        radius = np.median(distance)
        inside = distance <= radius
        if inside.all():  # mostly copies of one vector: more than half lie on the radius
            inside = distance < radius
            if not inside.any():
                return rows
            radius = distance[inside].max()
        return vantage, radius, self._build(rows[inside], rng), self._build(rows[~inside], rng)


class Search:
    """The ``k`` best rows of one shard for a block of queries, kept as a tree is walked."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray,
                 query_ids: np.ndarray, k: int, relax: float):
        self.vectors, self.ids, self.queries, self.query_ids = vectors, ids, queries, query_ids
        self.k, self.relax = k, relax
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.top = norms.max()
        self.query_norms = np.einsum("ij,ij->i", queries, queries)
        self.tree = VantageTree(np.column_stack([vectors, np.sqrt(self.top - norms)]))
        self.points = np.column_stack([queries, np.zeros(len(queries))])
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self._walk(self.tree.root, np.arange(len(queries)))

    def _reach(self, rows: np.ndarray) -> np.ndarray:
        """Distance of each query's k-th best so far, with room for rounding."""
        squared = self.query_norms[rows] + self.top - 2 * self.scores[rows, -1]
        return np.sqrt(np.maximum(squared, 0)) / self.relax + 1e-6 * np.sqrt(self.top + self.query_norms[rows])

    def _walk(self, node, rows: np.ndarray) -> None:
        if not len(rows):
            return
        if not isinstance(node, tuple):
            return self._open(node, rows)
        vantage, radius, inner, outer = node
        distance = np.linalg.norm(self.points[rows] - vantage, axis=1)
        near = distance <= radius
        self._walk(inner, rows[near])
        self._walk(outer, rows[~near])
        reachable = np.abs(distance - radius) <= self._reach(rows)
        self._walk(outer, rows[near & reachable])
        self._walk(inner, rows[~near & reachable])

    def _open(self, leaf: np.ndarray, rows: np.ndarray) -> None:
        scores = self.queries[rows] @ self.vectors[leaf].T
        ids = self.ids[leaf]
        scores[self.query_ids[rows][:, None] == ids[None, :]] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, :self.k]  # ids rise within a leaf
        scores = np.concatenate([self.scores[rows], np.take_along_axis(scores, best, 1)], axis=1)
        ids = np.concatenate([self.found[rows], ids[best]], axis=1)
        best = np.lexsort((ids, -scores), axis=-1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, best, 1)
        self.found[rows] = np.take_along_axis(ids, best, 1)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, v)`` in double precision, without null, zero or non-finite vectors or null ids."""
    v = F.col(f"`{vector_col}`").cast("array<double>")
    infinity = float("inf")
    return (vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), v.alias("v"))
            .where("vec_id is not null and v is not null")
            .where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinity)))
            .where(F.exists("v", lambda x: x != 0)))


def _each(n: int) -> Column:
    """One row for every number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0,
            id_col: str = "vec_id", vector_col: str = "embedding",
            shard_rows: int = 16_384, block_rows: int = 8_192) -> DataFrame:
    """Each query's ``k`` vectors of largest inner product: ``query_id, rank, vec_id, score``.

    ``queries`` has the same columns as ``vectors``; a vector with the query's own id
    is no candidate. Ties go to the smaller id. Unusable vectors (null, zero, with
    null or non-finite components) take no part; repeated rows of an id count once.
    ``shard_rows`` and ``block_rows`` bound what a task holds.
    """
    base = usable_vectors(vectors, id_col, vector_col).dropDuplicates(["vec_id"])
    asked = usable_vectors(queries, id_col, vector_col).dropDuplicates(["vec_id"])
    shards = -(-base.count() // shard_rows) or 1
    blocks = -(-asked.count() // block_rows) or 1
    shard, block = F.pmod(F.xxhash64("vec_id"), F.lit(shards)), F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    members = base.select("vec_id", "v", shard.alias("shard"), _each(blocks).alias("block"))
    searches = asked.select("vec_id", "v", _each(shards).alias("shard"), block.alias("block"))

    def search(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if own.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        own = own.sort_values("vec_id")
        ids, query_ids = own.vec_id.to_numpy(), wanted.vec_id.to_numpy()
        found = Search(np.stack(own.v.to_numpy()), ids, np.stack(wanted.v.to_numpy()), query_ids, k, relax)
        real = np.isfinite(found.scores)
        return pd.DataFrame({"query_id": np.repeat(query_ids, real.sum(1)), "vec_id": found.found[real],
                             "score": found.scores[real]})

    found = (members.groupBy("shard", "block").cogroup(searches.groupBy("shard", "block"))
             .applyInPandas(search, FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
