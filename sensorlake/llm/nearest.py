"""Approximate nearest neighbours by stable projections and a kd-tree.

Vectors are projected onto a few random normal directions. The squared projected distance of two
vectors, divided by their true one, follows a chi-squared distribution whatever the vectors are.
So a kd-tree over the projections is walked outwards from a query, and vectors are verified in
full until the test holds: one further out could only be nearer than the current result with a
small, known probability. The test is put to leaves, and to each vector of a leaf.

Largest inner products become smallest distances by one more dimension that gives all candidates
the same norm.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Projected dimensions; the distribution's closed form needs an even number.
DIRECTIONS = 32
#: Least probability with which each true neighbour is found.
CERTAINTY = 0.95
LEAF = 128
#: Queries that are compared with a leaf at a time.
ASKING = 256
#: Candidates per tree, and queries that a task puts to one tree, on average.
TREE_VECTORS, QUERY_VECTORS = 50_000, 10_000


def chi_squared(x: float) -> float:
    """Distribution function for ``DIRECTIONS`` degrees of freedom."""
    term = total = 1.0
    for i in range(1, DIRECTIONS // 2):
        term *= x / 2 / i
        total += term
    return 1 - math.exp(-x / 2) * total


def furthest() -> float:
    """The squared projected distance, for a true one of 1, that ``CERTAINTY`` of vectors keep below."""
    low, high = 0.0, 10.0 * DIRECTIONS
    while high - low > 1e-9 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if chi_squared(middle) < CERTAINTY else (low, middle)
    return high


class Tree:
    """A kd-tree over projections: the order of the points by leaf, and each leaf's box."""

    def __init__(self, points: np.ndarray) -> None:
        leaves, todo = [], [np.arange(len(points))]
        while todo:
            own = todo.pop()
            if len(own) <= LEAF:
                leaves.append(own)
                continue
            axis = np.ptp(points[own], axis=0).argmax()
            own = own[np.argpartition(points[own, axis], len(own) // 2)]
            todo += [own[: len(own) // 2], own[len(own) // 2 :]]
        self.leaves = leaves
        self.low = np.array([points[x].min(0) for x in leaves])
        self.high = np.array([points[x].max(0) for x in leaves])

    def outwards(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per query, the leaves by their squared distance, and these distances."""
        distance = np.zeros((len(queries), len(self.leaves)))
        for low, high, x in zip(self.low.T, self.high.T, queries.T, strict=True):
            gap = np.maximum(0, np.maximum(low - x[:, None], x[:, None] - high))
            distance += gap * gap
        order = np.argsort(distance, axis=1, kind="stable")
        return order, np.take_along_axis(distance, order, 1)


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
           norm: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Query ids, the ids and inner products of the best ``k`` other vectors found for each, and how
    many pairs were verified.

    All queries take their next leaves together. Products are compared to twelve places, so that
    equal vectors tie whatever their order in the tree.
    """
    directions = np.random.default_rng(11).standard_normal((vectors.shape[1] + 1, DIRECTIONS))
    rest = np.sqrt(np.maximum(0, norm * norm - (vectors * vectors).sum(1)))
    points = vectors @ directions[:-1] + rest[:, None] * directions[-1]
    tree = Tree(points)
    lengths = np.sqrt((queries * queries).sum(1))
    # A query's length doesn't change the order of its inner products.
    asked = (queries * (norm / lengths)[:, None]) @ directions[:-1]
    order, distance = tree.outwards(asked)
    point_squares, asked_squares = (points * points).sum(1), (asked * asked).sum(1)
    place = np.full((len(queries), k), -1)
    score = np.full((len(queries), k), -np.inf)
    limit = np.full(len(queries), np.inf)  # squared projected distance at which the test holds
    per_true, verified = furthest(), 0
    active, at, step = np.arange(len(queries)), 0, 2
    while len(active) and at < len(tree.leaves):
        wanted = order[active, at : at + step]
        by_leaf = np.argsort(wanted, axis=None, kind="stable")
        bounds = np.searchsorted(wanted.ravel()[by_leaf], np.arange(len(tree.leaves) + 1))
        for leaf in np.flatnonzero(np.diff(bounds)):
            own = tree.leaves[leaf]
            all_asking = active[by_leaf[bounds[leaf] : bounds[leaf + 1]] // wanted.shape[1]]
            for first in range(0, len(all_asking), ASKING):
                asking = all_asking[first : first + ASKING]
                apart = asked_squares[asking, None] + point_squares[own] - 2 * asked[asking] @ points[own].T
                near = (apart < limit[asking, None]) & (ids[own] != query_ids[asking, None])
                row, column = np.nonzero(near)
                verified += len(row)
                new = np.full(near.shape, -np.inf)
                products = np.einsum("ij,ij->i", queries[asking[row]], vectors[own[column]])
                new[row, column] = np.round(products / lengths[asking[row]], 12)
                better = ((new >= score[asking, -1:]) & near).any(1)
                asking, new = asking[better], new[better]
                places = np.hstack([place[asking], np.broadcast_to(own, new.shape)])
                scores = np.hstack([score[asking], new])
                best = np.lexsort((ids[places], -scores), axis=1)[:, :k]
                place[asking] = np.take_along_axis(places, best, 1)
                score[asking] = np.take_along_axis(scores, best, 1)
                true = np.maximum(1e-9 * norm * norm, 2 * norm * (norm - score[asking, -1]))  # squared distance
                limit[asking] = per_true * true
        at, step = at + step, min(2 * step, 64)
        if at < len(tree.leaves):
            active = active[distance[active, at] < limit[active]]
    query, column = np.nonzero(score > -np.inf)
    place = place[query, column]
    return query_ids[query], ids[place], np.einsum("ij,ij->i", queries[query], vectors[place]), verified


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _numbers(n: int) -> Column:
    """A row for each number below ``n``."""
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the largest inner product.

    Returns ``query_id``, ``rank`` (from 1; ties to the smaller id), ``vec_id`` and ``score`` in
    double precision. Rows take no part if the id or vector is null, if the vector is zero or has
    null or non-finite components, or if its length isn't the table's most common one. Rows that
    share an id count as one, with the smallest vector. Every task holds one tree of candidates
    and one block of queries.
    """
    v = F.col("v")
    usable = (v.isNotNull() & (F.size(v) > 0) & F.col("id").isNotNull()
              & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(v, lambda x: x != 0))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                           is_query.alias("asked")).where(usable)
            .groupBy("id").agg(F.min("v").alias("v"), F.max("asked").alias("asked")))
    squared = F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x)
    sizes = rows.groupBy(F.size(v).alias("size")).agg(
        F.count("*").alias("n"), F.count_if("asked").alias("asked"), F.max(squared).alias("norm")
    ).orderBy(F.desc("n"), "size").first()
    n_trees = 1 + (sizes.n if sizes else 0) // TREE_VECTORS
    n_blocks = 1 + (sizes.asked if sizes else 0) // QUERY_VECTORS
    norm = float(np.sqrt(sizes.norm)) if sizes else 1.0
    rows = rows.where(F.size(v) == (sizes["size"] if sizes else 0))

    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out = search(candidates["id"].to_numpy(), _matrix(candidates["v"]), queries["id"].to_numpy(),
                     _matrix(queries["v"]), norm, k) if len(candidates) and len(queries) else ([], [], [])
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())],
                        ["query_id", "vec_id", "score"])

    tree, block = F.pmod(F.hash("id"), F.lit(n_trees)), F.pmod(F.hash("id"), F.lit(n_blocks))
    candidates = rows.select("id", "v", tree.alias("tree"), _numbers(n_blocks).alias("block"))
    queries = rows.where("asked").select("id", "v", block.alias("block"), _numbers(n_trees).alias("tree"))
    found = (candidates.groupBy("tree", "block").cogroup(queries.groupBy("tree", "block"))
             .applyInArrow(run, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
