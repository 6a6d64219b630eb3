"""Tries, periodic runs and nearest neighbours against brute-force versions on made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from geosurge.llm import neighbours, periods, prefixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def trie(conversations):
    """Rows of the trie, from the turns of each conversation."""
    members, below = {}, {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    for node in members:
        if node:
            below.setdefault(node[:-1], []).append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        own, children = members[node], below.get(node, [])
        leaves[node] = sum(leaves[x] for x in children) or 1
        saved[node] = sum(saved[x] for x in children) + (len(own) - 1) * (len(WORD.findall(node[-1][1])) if node else 0)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.add((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children),
            leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("n", [1, 40, 300])
def test_trie_equals_brute_force(spark, n):
    """Made-up turns of few kinds, so that conversations share beginnings across ranges."""
    rng = random.Random(n)
    turns = {
        c: [(rng.choice(["user", ""]), rng.choice(["a b", "", "c"])) for _ in range(rng.choice([0, 1, 2, 3, 7]))]
        for c in range(n)
    }
    turns |= {c: turns[0] for c in range(n, 2 * n)}
    rows = [(c, i or None, r or None, t or None, 1) for c, own in turns.items() for i, (r, t) in enumerate(own)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, n int").repartition(3)
    ids = spark.createDataFrame([(c,) for c in turns], "conv_id long")
    got = [tuple(r) for r in prefixes.prefix_trie(table, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == trie(turns)


def test_trie_of_odd_rows(spark):
    table = spark.createDataFrame(
        [(None, 0, "user", "x"), (2**60 + 1, 0, "user", "x"), (2**60 + 1, 0, "user", "x"), (5, 1, "use", "rx")],
        "conv_id long, turn int, role string, text string",
    )
    assert {tuple(r)[:4] for r in prefixes.prefix_trie(table).collect()} == {
        (5, 0, None, 2), (5, 1, 5, 1), (2**60 + 1, 1, 5, 1), (2**60 + 1, 2, 2**60 + 1, 1),
    }
    assert prefixes.prefix_trie(table.where("false")).count() == 0


def runs(words, least, repeats):
    """Runs by trying all periods, shortest first."""
    found = {}
    for p in range(1, len(words) // repeats + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i + p - start >= max(least, repeats * p):
                found.setdefault((start, i + p - start), p)
            i += 1
    return {(start, length, p) for (start, length), p in found.items()}


def test_longest_lyndon_words():
    rng = random.Random(2)
    for _ in range(500):
        s = [rng.randrange(3) for _ in range(rng.randrange(1, 30))]
        wanted = [next((j for j in range(i + 1, len(s)) if s[j:] < s[i:]), len(s)) - i for i in range(len(s))]
        assert periods.lyndon_lengths(s) == wanted


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(500):
        unit = [rng.randrange(3) for _ in range(rng.randrange(1, 7))]
        s = [rng.randrange(3) for _ in range(9)] + (unit * 9)[: rng.randrange(36)] + [rng.randrange(3) for _ in range(9)]
        for least, repeats in ((2, 2), (6, 3)):
            assert periods.runs(np.array(s), least, repeats) == runs(s, least, repeats)


def test_collapsed_texts_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \t", "one", "a " * 23, "a " * 24, "\n".join("ab"[i % 2] for i in range(30)), "é  " * 5000]
    for _ in range(60):
        unit = [rng.choice("abcdé") for _ in range(rng.randrange(1, 9))]
        texts.append(" ".join([*rng.choices("abcdefgh", k=20), *(unit * 40)[: rng.randrange(60)], *rng.choices("abcdefgh", k=9)]))
    rows = [(2**60 + i if i else None, t, i) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    got = {r.doc_id: r for r in periods.collapse_periodic_runs(table).collect()}
    assert len(got) == len(texts)
    for doc, text, _ in rows:
        words = WORD.findall(text or "")
        wanted = sorted((a, p, n) for a, n, p in runs(words, 24, 3))
        gone = {i for a, p, n in wanted for i in range(a + p, a + n)}
        assert [tuple(r) for r in got[doc].runs] == wanted and got[doc].n_words == len(words)
        assert got[doc].collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periods.run_digests(periods.collapse_periodic_runs(table.where("false"))).count() == 0


def test_run_with_most_periods_is_named(spark):
    table = spark.createDataFrame([(1, "a b " * 12 + "x " + "c " * 24 + "d " * 24), (2, "x")], "doc_id long, text string")
    first, second = periods.run_digests(periods.collapse_periodic_runs(table)).orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (3, 25, 24, 1, 24000) and tuple(second)[1:6] == (0, None, None, None, None)
    assert first.runs_sha256 == hashlib.sha256(b"0,24,2\n25,24,1\n49,24,1\n").hexdigest()


def nearest(ids, x, query, k):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    cosine = (unit * unit[query]).sum(axis=1)
    return [int(ids[i]) for i in np.lexsort((ids, -cosine)) if i != query][:k]


def test_neighbours_equal_brute_force(spark, monkeypatch):
    """Small shards, blocks and leaves, and one vector that a third of all rows have."""
    for name, size in (("SHARD", 90), ("BLOCK", 20), ("LEAF", 4)):
        monkeypatch.setattr(neighbours, name, size)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3))
    x[100:200] = x[0]
    ids = np.arange(300)
    odd = [(300, None), (301, []), (302, [0.0] * 3), (350, [float("nan")] * 3), (400, [1.0, None, 1.0]), (None, [1.0] * 3)]
    rows = [(i, v) for i, v in zip(ids.tolist(), x.tolist())] + odd + [(7, x[7].tolist())]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int").repartition(3)
    got = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert {q: [found[i] for i in range(1, 6)] for q, found in got.items()} == {q: nearest(ids, x, q, 5) for q in range(0, 300, 50)}


def test_relaxed_search_skips_and_mostly_finds():
    rng = np.random.default_rng(2)
    x = np.repeat(rng.normal(size=(40, 8)), 50, axis=0) + rng.normal(size=(2000, 8)) * 0.2
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    tree, asked = neighbours.VantageTree(x), x[::50]
    exact = np.argsort(-(asked @ x.T), axis=1, kind="stable")[:, :5]
    assert (tree.nearest(asked, 5)[0] == exact).all()
    relaxed = tree.nearest(asked, 5, relax=2.0)[0]
    assert np.mean([len(set(a) & set(b)) for a, b in zip(relaxed, exact)]) >= 4.5


def test_few_or_no_neighbours(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 0.0)]
    assert neighbours.nearest_neighbours(table.where("false"), F.lit(True)).count() == 0
