"""Nearest neighbours by cosine, with vantage-point trees.

Vectors are dealt to shards by hash of their id, and each shard gets a
vantage-point tree: a node keeps one vector and the ranges of distances from it
to the nearer and the farther half of the rest.  By the triangle inequality, a
half can hold nothing nearer than the gap between a query's distance and the
half's range.  A half is skipped if ``relax`` times that gap exceeds the
query's distance to its worst result so far.  With ``relax`` at one no neighbour
is lost; greater values skip more and may lose some.

Queries are dealt to blocks, and every block meets every shard in a group of its
own, so the size of a group never depends on the size of the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard, queries in a block, and vectors in a leaf, on average.
SHARD, BLOCK, LEAF = 8192, 8192, 128
#: Distances are this exact at least; ranges are widened by as much.
MARGIN = 1e-6


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: neither null, empty nor zero, and all
    components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """One row of length one for each vector."""
    x = np.stack(vectors.to_list()).astype("f8")
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class VantageTree:
    """A tree over the rows of ``x``, all of length one."""

    def __init__(self, x: np.ndarray) -> None:
        self.x = x
        self.root = self._node(np.arange(len(x)))

    def _node(self, at: np.ndarray) -> tuple:
        """(rows, halves): a leaf's rows, or one row and (least, greatest
        distance, node) of the nearer and the farther half of the others."""
        if len(at) <= LEAF:
            return at, ()
        gap = _distance(self.x[at[1:]] @ self.x[at[0]])
        order = np.argsort(gap, kind="stable")
        halves = np.array_split(order, 2)
        return at[:1], [(gap[h[0]] - MARGIN, gap[h[-1]] + MARGIN, self._node(at[1:][h])) for h in halves]

    def nearest(self, queries: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of each query's ``k`` nearest, ties to the smaller
        row; row -1 where there are fewer."""
        self.queries = queries
        self.rows = np.full((len(queries), k), -1)
        self.cosines = np.full((len(queries), k), -np.inf)
        self.reach = np.full(len(queries), np.inf)
        every = np.arange(len(queries))
        self._home(self.root, every, k)
        self._search(self.root, every, relax)
        return self.rows, self.cosines

    def _home(self, node: tuple, active: np.ndarray, k: int) -> None:
        """A first reach for each query: that of the leaf on its own side of
        every vantage point."""
        rows, halves = node
        if not len(active):
            return
        cosine = self.queries[active] @ self.x[rows].T
        if halves:
            near = _distance(cosine[:, 0]) <= halves[0][1]
            self._home(halves[0][2], active[near], k)
            self._home(halves[1][2], active[~near], k)
        elif len(rows) >= k:
            self.reach[active] = _distance(np.partition(cosine, -k, axis=1)[:, -k]) + MARGIN

    def _search(self, node: tuple, active: np.ndarray, relax: float) -> None:
        rows, halves = node
        if not len(active):
            return
        cosine = self.queries[active] @ self.x[rows].T
        self._keep(active, rows, cosine)
        gap = _distance(cosine[:, 0]) if halves else None
        for least, greatest, half in halves:
            beyond = np.maximum(least - gap, gap - greatest)
            self._search(half, active[relax * beyond <= self.reach[active]], relax)

    def _keep(self, active: np.ndarray, rows: np.ndarray, cosine: np.ndarray) -> None:
        better = (cosine >= self.cosines[active, -1:]).any(axis=1)
        active, cosine = active[better], cosine[better]
        rows = np.concatenate([self.rows[active], np.broadcast_to(rows, cosine.shape)], axis=1)
        cosine = np.concatenate([self.cosines[active], cosine], axis=1)
        best = np.lexsort((rows, -cosine), axis=1)[:, : self.rows.shape[1]]
        self.rows[active] = np.take_along_axis(rows, best, axis=1)
        self.cosines[active] = np.take_along_axis(cosine, best, axis=1)
        self.reach[active] = np.minimum(self.reach[active], _distance(self.cosines[active, -1].clip(-1)) + MARGIN)


def _distinct(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct vectors in the order of their least ids, and the (vector, id)
    pairs, sorted.  Of an id with several vectors, the first in order counts."""
    x, which = np.unique(unit_vectors(rows["vector"]), axis=0, return_inverse=True)
    pairs = pd.DataFrame({"id": rows["id"].to_numpy(), "x": which.ravel()}).sort_values(["id", "x"])
    pairs = pairs.drop_duplicates("id")
    place, first = pd.factorize(pairs["x"])
    order = np.argsort(place, kind="stable")
    return x[first], place[order], pairs["id"].to_numpy()[order]


def _meet(queries: pd.DataFrame, shard: pd.DataFrame, k: int, relax: float) -> pd.DataFrame:
    """The ``k`` nearest of one shard for each query of one block."""
    columns = ["query_id", "vec_id", "score"]
    if queries.empty or shard.empty:
        return pd.DataFrame(columns=columns)
    asked, asked_at, asked_ids = _distinct(queries)
    x, at, ids = _distinct(shard)
    # one more than asked for, as a query may find itself
    rows, _ = VantageTree(x).nearest(asked, k + 1, relax)
    rows = rows[asked_at]
    begin, end = np.searchsorted(at, rows), np.searchsorted(at, rows, side="right")
    found = []
    for copy in range(k + 1):
        which, rank = np.nonzero((rows >= 0) & (begin + copy < end))
        hit = rows[which, rank]
        # summed pair by pair, so that equal vectors score the same in every shard
        score = (asked[asked_at[which]] * x[hit]).sum(axis=1)
        found.append(pd.DataFrame(dict(zip(columns, (asked_ids[which], ids[begin[which, rank] + copy], score), strict=True))))
    out = pd.concat(found)
    out = out[out["query_id"] != out["vec_id"]]
    return out.sort_values(columns[::2] + ["vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    relax: float = 1.0,
) -> DataFrame:
    """The ``k`` rows of greatest cosine for every row where ``is_query`` holds:
    query_id, rank (from 1), vec_id, score; ties go to the smaller id.

    A row is not its own neighbour.  Rows with a null id, or with a vector that is
    null, empty or zero or has null or non-finite components, take no part.
    Repeated rows count once, and an id with several vectors has one of them.
    With fewer than ``k`` candidates all are returned, and none from an empty
    table.  Vectors must have one length.
    """
    v = F.col("vector")
    named = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    rows = named.where(F.col("id").isNotNull() & usable(v))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = 1 + n // SHARD, 1 + asking // BLOCK

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        return df.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own), every.alias(other))

    queries = dealt(rows.where("asks"), "block", blocks, "shard", shards).groupBy("shard", "block")
    candidates = dealt(rows, "shard", shards, "block", blocks).groupBy("shard", "block")
    kind = rows.schema["id"].dataType.simpleString()
    found = queries.cogroup(candidates).applyInPandas(
        lambda q, s: _meet(q, s, k, relax), f"query_id {kind}, vec_id {kind}, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
