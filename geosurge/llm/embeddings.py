"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated pseudorandomly (three rounds of random signs and a fast
Hadamard transform) and hashed to its nearest signed axis; a table's bucket is
the pair of axes of two rotations.  In every table a vector also enters its
next most likely bucket.  Vectors that meet in a bucket are compared exactly.

Equal vectors are compared once for all of them.  Buckets are cut into blocks
and every two blocks meet by themselves, so a large bucket is spread over many
tasks, and tasks return sums and components instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosurge.llm.components import components
from geosurge.llm.storage import keep

TABLES = 8
#: Most vectors of one side of a comparison.
BLOCK = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row (length a power of two)."""
    n, step = x.shape[1], 1
    while step < n:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def cross_polytope(unit: np.ndarray, tables: int = TABLES, seed: int = 5) -> np.ndarray:
    """Two buckets of each vector in each table, shape (rows, tables, 2)."""
    width = max(2, 1 << (unit.shape[1] - 1).bit_length())
    padded = np.pad(unit, ((0, 0), (0, width - unit.shape[1])))
    rng = np.random.default_rng(seed)
    every = np.arange(len(unit))
    buckets = np.zeros((len(unit), tables, 2), "i8")
    for table in range(tables):
        first, second, loss = [], [], []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], width))
            size = np.abs(turned)
            top = np.argpartition(-size, 1, axis=1)[:, :2]
            top = np.where((size[every, top[:, 0]] < size[every, top[:, 1]])[:, None], top[:, ::-1], top)
            axis = top * 2 + (turned[every[:, None], top] < 0)
            first.append(axis[:, 0])
            second.append(axis[:, 1])
            loss.append(size[every, top[:, 0]] - size[every, top[:, 1]])
        base = 2 * width
        own = first[0] * base + first[1]
        near = np.where(loss[0] < loss[1], second[0] * base + first[1], first[0] * base + second[1])
        buckets[:, table] = np.stack([own, near], axis=1) + table * base * base
    return buckets


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_list()).astype("f8")
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _links(x: np.ndarray, keys: np.ndarray, here: int, side: np.ndarray | None, copies: np.ndarray, least: float):
    """Links found in one bucket, between two of its blocks if ``side`` tells them
    apart: per vector the number of vectors linked for the first time here, and
    a component label.  None if there are no links."""
    near = x @ x.T >= least
    np.fill_diagonal(near, False)
    if side is not None:
        near &= side[:, None] != side[None, :]
    if not near.any():
        return None
    new = near.copy()
    # pairs that share a bucket of an earlier table, or a smaller one here, are counted there
    for table in range(keys.shape[1]):
        for i in range(2):
            for j in range(2):
                k = keys[:, table, i]
                new &= ~((k[:, None] == keys[None, :, table, j]) & (k < here)[:, None])
    labels = np.arange(len(x))
    while True:
        least_near = np.where(near, labels[None, :], len(x)).min(axis=1)
        lower = np.minimum(labels, least_near)
        lower = lower[lower]
        if (lower == labels).all():
            return new @ copies, labels
        labels = lower


def _compare(rows: pd.DataFrame, cuts: np.ndarray, least: float) -> pd.DataFrame:
    """The links of successive comparisons, which begin at ``cuts``."""
    x, keys = _unit(rows["vector"]), np.stack(rows["buckets"].to_list()).reshape(len(rows), -1, 2)
    ids, copies, bucket, block, a, b = (rows[c].to_numpy() for c in ("id", "copies", "bucket", "block", "block_a", "block_b"))
    found = []
    for i, j in zip(cuts, [*cuts[1:], len(rows)], strict=True):
        side = None if a[i] == b[i] else block[i:j] == a[i]
        if links := _links(x[i:j], keys[i:j], bucket[i], side, copies[i:j], least):
            found.append((ids[i:j], links[0], ids[i:j][links[1]]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [ids[:0], copies[:0], ids[:0]]
    return pd.DataFrame(dict(zip(("id", "links", "label"), columns, strict=True)))


def _compare_sorted(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """All comparisons of a partition sorted by them.  Most buckets are small, so
    many are handled at a time; the last one of a batch waits for the next batch."""
    rest = None
    for rows in batches:
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        which = rows[["bucket", "block_a", "block_b"]].to_numpy()
        cuts = np.flatnonzero(np.append(True, (which[1:] != which[:-1]).any(axis=1)))[: len(rows)]
        if len(cuts) > 1:
            yield _compare(rows.iloc[: cuts[-1]], cuts[:-1], least)
        rest = rows.iloc[cuts[-1] :] if len(cuts) else None
    if rest is not None:
        yield _compare(rest, np.array([0]), least)


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95, tables: int = TABLES
) -> DataFrame:
    """Per vector: vec_id, n_links (other vectors found with at least this
    cosine), component_id (the least vec_id reachable by links) and kept.

    Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing.  Vectors must have one length; ids must be unique.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))
    every = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    # two hashes name a vector; equal ones are one class from here on
    name = [F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")]
    named = keep(every.select("vec_id", F.when(valid, v).alias("vector"), *name))
    classes = named.where("vector is not null").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")
    )
    members = keep(
        named.join(classes, ["h1", "h2"], "left").select("vec_id", F.coalesce("id", "vec_id").alias("id"), "copies",
            F.when(F.col("id") == F.col("vec_id"), F.col("vector")).alias("vector"))
    )

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                keys = cross_polytope(_unit(rows["vector"]), tables)
                yield rows.assign(buckets=list(keys.reshape(len(rows), -1)))

    firsts = members.where("vector is not null").select("id", "copies", "vector")
    kind = members.schema["vector"].dataType.simpleString()
    ids = members.schema["id"].dataType.simpleString()
    keyed = keep(firsts.mapInPandas(hashed, f"id {ids}, copies long, vector {kind}, buckets array<long>"))
    entries = keyed.select("id", F.explode(F.array_distinct("buckets")).alias("bucket"))
    blocks = (
        entries.groupBy("bucket").count().where("count > 1")
        .select("bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("n_blocks"))
    )
    block = F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int")
    dealt = (
        keyed.withColumn("bucket", F.explode(F.array_distinct("buckets")))
        .join(blocks, "bucket")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("block_a", F.least("block", "other"))
        .withColumn("block_b", F.greatest("block", "other"))
        .drop("other", "n_blocks")
    )
    found = keep(
        dealt.repartition("bucket", "block_a", "block_b").sortWithinPartitions("bucket", "block_a", "block_b")
        .mapInPandas(lambda batches: _compare_sorted(batches, least), f"id {ids}, links long, label {ids}")
        .where("links > 0 or id != label")
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("id").alias("a"), F.col("label").alias("b")))
    component = F.coalesce("component", "id")
    return (
        members.drop("vector").join(links, "id", "left").join(joined, "id", "left")
        .select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
            component.alias("component_id"),
            (F.col("vec_id") == component).alias("kept"),
        )
    )
