"""The trie of conversations: which turns many conversations begin with.

Conversations are sorted by their turns, so those that begin alike are neighbours.
Neighbours are joined by their number of common first turns, the greatest number
first.  Each time sets of conversations are joined, their common beginning is a
node where the trie branches; the nodes between two branchings have the same
members and need no search.

Sorted conversations are cut into ranges, each of which makes its own forest.
Only beginnings that cross the edge of a range appear in several forests, with
numbers that add up, so merging the forests is one grouped sum over these few.

Texts stay where they are: turns travel as 128-bit names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geosurge.llm.storage import WORD, keep

#: Bytes of a turn's name, and turns in a range of sorted conversations, on average.
NAME, RANGE = 16, 1 << 18
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per sequence of turns, from rows sorted by sequence and id: its number of
    conversations, the least id, and the hash of all ids.  Ids stream through
    the hash, so any number of conversations may be equal."""
    last, n, least, digest = None, 0, None, None
    for batch in batches:
        done, names, ids = [], batch["sequence"].to_numpy(), batch["id"].tolist()
        cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(ids)] if ids else [0]
        for a, b in zip(cuts, cuts[1:]):
            joined = ",".join(map(str, ids[a:b]))
            if names[a] == last:
                digest.update(f",{joined}".encode())
                n += b - a
            else:
                if last is not None:
                    done.append((last, least, n, digest.hexdigest()))
                last, n, least, digest = names[a], b - a, ids[a], hashlib.sha256(joined.encode())
        yield pd.DataFrame(done, columns=["sequence", "id", "n", "ends"])
    if last is not None:
        yield pd.DataFrame([(last, least, n, digest.hexdigest())], columns=["sequence", "id", "n", "ends"])


def _common(a: bytes, b: bytes) -> int:
    """Number of first turns that two sequences have in common."""
    n = 0
    while n < len(a) and a[n : n + NAME] == b[n : n + NAME]:
        n += NAME
    return n // NAME


def branchings(length: list[int], common: list[int], least: list) -> dict[str, np.ndarray]:
    """Nodes of the trie of sorted distinct sequences, where it branches or a
    sequence ends: ``top`` (depth), ``lo`` and ``hi`` (first and last member),
    ``least`` (of the members' values), ``children`` and ``parent`` (-1: none).

    ``common[k]`` is what sequences k-1 and k begin with in common.  Joined sets are
    intervals, so the node of a set is found at either end of it.
    """
    m = len(length)
    top, lo, hi, least = list(length), list(range(m)), list(range(m)), list(least)
    children, parent, node = [0] * m, [-1] * m, list(range(m))
    for k in sorted(range(1, m), key=lambda k: -common[k]):
        left, right, depth = node[k - 1], node[k], common[k]
        into = left
        if top[left] != depth:
            into = len(top)
            for column, value in ((top, depth), (lo, lo[left]), (hi, 0), (least, least[left]), (children, 1), (parent, -1)):
                column.append(value)
            parent[left] = into
        parent[right] = into
        children[into] += 1
        hi[into] = hi[right]
        least[into] = min(least[into], least[right])
        node[lo[into]] = node[hi[into]] = into
    return {k: np.array(v) for k, v in dict(top=top, lo=lo, hi=hi, least=least, children=children, parent=parent).items()}


def _beginnings(sequence: bytes, most: int) -> np.ndarray:
    """Names of the sequence's first 0, 1, ... ``most`` turns."""
    whole, names = hashlib.md5(), []
    for depth in range(most + 1):
        names.append(whole.copy().digest())
        whole.update(sequence[depth * NAME : (depth + 1) * NAME])
    return np.array([*names, None], object)[:-1]


def _forest(rows: pd.DataFrame) -> pd.DataFrame:
    """All nodes of one range.  Its rows include the neighbour on either side, with
    n = 0.  Nodes that these share have a name, and are parts of a sum."""
    rows = rows.sort_values("turns")
    turns, inside = rows["turns"].tolist(), rows["n"].to_numpy() > 0
    shared = [-1, *(_common(a, b) for a, b in zip(turns, turns[1:])), -1]
    first = int(np.argmax(inside))
    rows = rows[inside]
    m = len(rows)
    turns, common = turns[first : first + m], np.array(shared[first : first + m + 1])
    length = np.array([len(t) // NAME for t in turns])
    nodes = branchings(length.tolist(), common.tolist(), rows["id"].tolist())

    # one row for each depth from a node up to the one above it
    above = np.where(nodes["parent"] < 0, -1, nodes["top"][nodes["parent"]])
    steps = nodes["top"] - above
    v = np.repeat(np.arange(len(steps)), steps)
    depth = np.arange(len(v)) - np.repeat(np.cumsum(steps) - steps, steps) + above[v] + 1
    lo, hi = nodes["lo"][v], nodes["hi"][v]

    # words[begin[k] + d]: words in the first d turns of sequence k
    words = np.concatenate([np.append(0, np.cumsum(w)) for w in rows["words"]]).astype("i8")
    begin = np.cumsum(length + 1) - length - 1
    total, n = words[begin + length], rows["n"].to_numpy("i8")

    def within(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[hi + 1] - sums[lo]

    fresh = total - words[begin + np.maximum(common[:-1], 0)]  # words that the sequence before doesn't share
    before = words[begin[lo] + np.maximum(depth - 1, 0)]
    own = total[lo] - words[begin[lo] + np.maximum(np.maximum(common[lo], depth - 1), 0)]
    distinct_words = within(fresh) - fresh[lo] + own
    n_convs = within(n)

    edges = [("lo", 0, _beginnings(turns[0], common[0])), ("hi", m - 1, _beginnings(turns[-1], common[-1]))]

    def named(of: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Names of nodes that cross an edge of the range, None for others."""
        names = np.full(len(of), None, object)
        for side, edge, beginnings in edges:
            at = np.flatnonzero((nodes[side][of] == edge) & (depth >= 0) & (depth < len(beginnings)))
            names[at] = beginnings[depth[at]]
        return names

    up = np.where(depth == above[v] + 1, nodes["parent"][v], v)
    return pd.DataFrame(
        {
            "conv_id": nodes["least"][v],
            "depth": depth,
            "parent_conv_id": np.where(depth > 0, nodes["least"][up].astype(object), None),
            "n_convs": n_convs,
            # a first child that began in the range before is counted there
            "n_children": np.where(depth < nodes["top"][v], 1, nodes["children"][v]) - ((lo == 0) & (common[0] > depth)),
            "n_leaves": within(common[1:] < length),
            "saved_tokens": within(n * total) - n_convs * before - distinct_words,
            "ends_sha256": np.where(length[lo] == depth, rows["ends"].to_numpy()[lo], None),
            "name": named(v, depth),
            "parent_name": named(up, depth - 1),
        }
    )


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text) of any
    conversation, the empty one included: conv_id, the least id of its members,
    which are the conversations that begin with it; depth, its number of turns;
    parent_conv_id, the conv_id of the sequence one turn shorter; n_convs, its
    members; n_children, the sequences one turn longer; n_leaves, the sequences in
    its subtree that none continues; saved_tokens, the words that sharing the
    turns of its subtree saves, as every turn counts once instead of once a member;
    ends_sha256, the hash of the comma-joined ids of members without further turns.

    ``conversations`` may name further ids, which have no turns.  Turns are
    sorted by ``order_col``, null first; equal ones take an order that depends on
    role and text only.  A null role or text counts as an empty one.  Repeated rows are repeated turns.  Rows with a null id
    are left out, and an empty table gives no rows.  A conversation has to fit
    into a row with about 50 bytes a turn, however long its texts are.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    name = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    words = F.regexp_count(text, F.lit(WORD)).alias("words")
    turn = F.struct(F.col(order_col).alias("o"), name.alias("name"), words)
    rows = turns.select(F.col(id_col).alias("id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).alias("id")), allowMissingColumns=True)
    gathered = rows.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("t"))
    sequences = gathered.select("id", F.unhex(F.array_join("t.name", "")).alias("turns"), F.col("t.words").alias("words"))
    sequences = keep(sequences.withColumn("sequence", F.unhex(F.md5("turns"))))
    kind = sequences.schema["id"].dataType.simpleString()
    members = (
        sequences.select("sequence", "id").repartition("sequence").sortWithinPartitions("sequence", "id")
        .mapInPandas(_members, f"sequence binary, id {kind}, n long, ends string")
    )
    distinct = sequences.join(members, ["sequence", "id"]).drop("sequence")

    size = sequences.agg(F.coalesce(F.sum(F.length("turns")), F.lit(0))).first()[0] // NAME
    ranges = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // RANGE)
    dealt = keep(distinct.repartitionByRange(ranges, "turns").withColumn("range", F.spark_partition_id()))
    ends = dealt.groupBy("range").agg(F.min("turns").alias("first"), F.max("turns").alias("last"), F.min("id").alias("id"))
    by_range = Window.orderBy("range")  # one row for each range
    beside = ends.select("range", "id", F.array(F.lag("last").over(by_range), F.lead("first").over(by_range)).alias("beside"))
    beside = beside.select("range", "id", F.explode("beside").alias("turns"), F.lit(0).cast("long").alias("n")).where("turns is not null")
    nodes = keep(
        dealt.unionByName(beside, allowMissingColumns=True).groupBy("range").applyInPandas(
            _forest,
            f"conv_id {kind}, depth long, parent_conv_id {kind}, n_convs long, n_children long, n_leaves long,"
            " saved_tokens long, ends_sha256 string, name binary, parent_name binary",
        )
    )
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    crossing = keep(
        nodes.where("name is not null").groupBy("name", "depth").agg(
            F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"), F.max("parent_name").alias("parent_name")
        )
    )
    merged = nodes.where("name is null").unionByName(crossing, allowMissingColumns=True)
    parents = crossing.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("parent_conv_id"))
    below = merged.where("parent_name is not null").drop("parent_conv_id").join(parents, "parent_name")
    every = merged.where("parent_name is null").unionByName(below)
    return every.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"),
    )
