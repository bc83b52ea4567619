"""Nearest neighbours with a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots, nearest first.
Vectors are posted in the inverted files of their first pivots; a query looks only into the
files of its own first pivots, ranks what it finds by the footrule distance between the two
orders, and compares the best of them exactly.

That gives a score to beat.  Vectors are also grouped by their first pivot, and the angle
between a pivot and the farthest vector of its group bounds the inner products that the group
can reach.  Every group that may reach the score to beat is compared too, so no neighbour is lost.

Largest inner product is turned into nearest direction by one more component that gives all
indexed vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.session import stage

#: Pivots; how many of them post a vector and are looked up for a query; and the share of a
#: block's vectors, and their least number, that give the score to beat.
PIVOTS = 128
POSTED = 24
SHARE = 0.15
LEAST = 400
#: Vectors and queries that meet in one task.
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 2_048
#: Queries compared with a group at once, and the share of the largest possible inner product
#: that rounding may take from a bound or a matrix product.
TOGETHER = 256
ROUNDING = 1e-6


class PermutationIndex:
    """Pivot inverted files over one block of vectors."""

    def __init__(self, pivots: np.ndarray, longest: float, vectors: np.ndarray):
        self.pivots, self.longest, self.vectors = pivots, longest, vectors
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        extended = np.column_stack([vectors, rest])
        order = self.order(extended)
        self.ranks = self.rank(order)
        posted = order[:, :POSTED]
        by_pivot = np.argsort(posted, axis=None, kind="stable")
        self.rows = by_pivot // posted.shape[1]
        self.files = np.searchsorted(posted.ravel()[by_pivot], np.arange(len(pivots) + 1))
        first = order[:, 0]
        away = np.arccos(np.clip((extended * pivots[first]).sum(axis=1) / longest**2, -1, 1))
        self.groups = [np.flatnonzero(first == pivot) for pivot in range(len(pivots))]
        self.radius = np.array([away[group].max(initial=0) for group in self.groups])

    def order(self, extended: np.ndarray) -> np.ndarray:
        return np.argsort(-(extended @ self.pivots.T), axis=1, kind="stable")

    @staticmethod
    def rank(order: np.ndarray) -> np.ndarray:
        ranks = np.empty(order.shape, np.int16)
        np.put_along_axis(ranks, order, np.arange(order.shape[1], dtype=np.int16)[None], axis=1)
        return ranks

    def to_beat(self, query: np.ndarray, count: int) -> float:
        """The ``count``-th largest inner product among the best by footrule."""
        order = self.order(np.append(query, 0.0)[None])
        found = np.zeros(len(self.vectors), bool)
        for pivot in order[0, :POSTED]:
            found[self.rows[self.files[pivot]:self.files[pivot + 1]]] = True
        rows = np.flatnonzero(found)
        keep = max(LEAST, int(SHARE * len(self.vectors)))
        if len(rows) > keep:
            footrule = np.abs(self.ranks[rows] - self.rank(order)).sum(axis=1, dtype=np.int32)
            rows = rows[np.argpartition(footrule, keep - 1)[:keep]]
        return np.partition(self.vectors[rows] @ query, -count)[-count] if len(rows) >= count else -np.inf

    def search(self, queries: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, the rows with the largest inner products (at least ``count``, if
        there are as many, and all that tie with the last), and these products."""
        for start in range(0, len(queries), TOGETHER):
            some = queries[start:start + TOGETHER]
            largest = np.linalg.norm(some, axis=1) * self.longest
            least = np.array([self.to_beat(query, count) for query in some]) - ROUNDING * largest
            angles = np.arccos(np.clip(some @ self.pivots[:, :-1].T / largest[:, None], -1, 1))
            reach = largest[:, None] * (np.cos(np.maximum(angles - self.radius, 0)) + ROUNDING)
            found = [[] for _ in some]
            for pivot, group in enumerate(self.groups):
                asking = np.flatnonzero(~(reach[:, pivot] < least))  # also what overflowed
                if len(group) and len(asking):
                    near = ~(some[asking] @ self.vectors[group].T < least[asking, None])
                    for query, rows in zip(asking, near, strict=True):
                        found[query].append(group[rows])
            for query, parts in zip(some, found, strict=True):
                rows = np.concatenate(parts)
                scores = (self.vectors[rows] * query).sum(axis=1)  # the same for equal vectors, unlike a matrix product
                if len(rows) > count:
                    best = scores >= np.partition(scores, -count)[-count]
                    rows, scores = rows[best], scores[best]
                yield rows, scores


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or zero, and without null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """The ``count`` rows with the largest inner product for every query, as ``query_id,
    rank, vec_id, score``; equal scores rank by smaller id.

    ``vectors`` holds ``vec_id long, embedding array``; null ids and vectors that are not
    ``usable``, or not of the most frequent length, take no part.  A row repeated as it is
    counts once, and no row with the query's id is among its neighbours.

    Equal vectors give equal scores, so only the ``count + 1`` smallest ids of each are
    indexed and each distinct query is searched once: copies add no work.  The rest is
    dealt out in blocks, and every block of queries meets every block of vectors."""
    clean = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), is_query.alias("asked")) \
        .where(F.col("vec_id").isNotNull() & usable(F.col("v")))
    common = clean.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = common["n"] if common else 0
    clean = clean.where(F.size("v") == size).distinct()
    copies = Window.partitionBy("v").orderBy("vec_id")
    indexed = stage(clean.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1)
                    .select("vec_id", "v", (F.col("copy") == 1).alias("first")), "indexed-vectors")
    asked = clean.where("asked").select(F.col("vec_id").alias("query_id"), "v")
    distinct = stage(asked.groupBy("v").agg(F.min("query_id").alias("asked_as")), "distinct-queries")

    longest, rows = indexed.agg(
        F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))), F.count("*")).first()
    sample = indexed.where("first").orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([r["v"] for r in sample]).reshape(len(sample), size)
    pivots = np.column_stack([pivots, np.sqrt(np.maximum((longest or 0) ** 2 - (pivots**2).sum(axis=1), 0))])
    blocks, asking = -(-rows // BLOCK_ROWS) or 1, -(-distinct.count() // BLOCK_QUERIES) or 1

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    data = indexed.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                          each(asking).alias("asking"))
    queries = distinct.select("asked_as", "v", F.pmod(F.xxhash64("asked_as"), F.lit(asking)).cast("int").alias("asking"),
                              each(blocks).alias("block"))

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(rows) and len(queries):
            rows = rows.sort_values("vec_id")
            ids = rows["vec_id"].to_numpy()
            index = PermutationIndex(pivots, longest, np.stack(rows["v"].to_list()))
            answers = index.search(np.stack(queries["v"].to_list()), count + 1)
            for key, (found, scores) in zip(queries["asked_as"], answers, strict=True):
                best = np.lexsort((ids[found], -scores))[:count + 1]
                parts.append(pd.DataFrame({"asked_as": key, "vec_id": ids[found[best]], "score": scores[best]}))
        return pd.concat(parts) if parts else pd.DataFrame(columns=["asked_as", "vec_id", "score"])

    found = data.groupBy("asking", "block").cogroup(queries.groupBy("asking", "block")) \
        .applyInPandas(search, "asked_as long, vec_id long, score double")
    order = [F.desc("score"), F.asc("vec_id")]
    best = found.withColumn("nth", F.row_number().over(Window.partitionBy("asked_as").orderBy(*order))) \
        .where(F.col("nth") <= count + 1).drop("nth")
    answers = asked.join(distinct, "v").select("query_id", "asked_as").join(best, "asked_as") \
        .where("vec_id != query_id")
    return answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))) \
        .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
