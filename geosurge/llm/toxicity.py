"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say which documents are toxic, not which words.  Training therefore first
labels tokens: those of toxic documents are toxic if they have a trait (the whole
word, or its first three to eight letters) that occurs almost only in toxic
documents, all others are not.  The field is fitted to these sequences by its
likelihood, with a weight for every such trait.

Scoring runs the forward-backward algorithm over every whole text.  Tokens
without a known trait all have the same potentials, so runs of them are passed
with one matrix power.  A document's score is the chance that at least one of
its tokens with a known trait is toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[^\W\d_]+")
#: Tokens on either side of a labelled one that training sequences keep.
CONTEXT = 8
MIN_SUPPORT = 4
#: A word has so many traits at most.
TRAITS = 7


def traits(word: str) -> list[str]:
    """The word as a whole (marked by a space) and its beginnings."""
    return [f"{word} ", *(word[:n] for n in range(3, 9) if len(word) > n)]


def sparse_tokens(text: str | None, known: dict[str, int], cache: dict) -> tuple[list, int]:
    """(position, start, end, traits) of the tokens with known traits, and the
    number of all tokens."""
    lowered = (text or "").lower()
    if len(lowered) != len(text or ""):  # a few letters change length; offsets must not
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    found, n = [], 0
    for n, match in enumerate(TOKEN.finditer(lowered), 1):
        word = match.group()
        ids = cache.get(word)
        if ids is None:
            if len(cache) > 500_000:
                cache.clear()
            ids = cache[word] = tuple(known[t] for t in traits(word) if t in known)
        if ids:
            found.append((n - 1, match.start(), match.end(), ids))
    return found, n


@dataclass
class Field:
    """States 0 (clean) and 1 (toxic).  ``step[i][j]`` is the potential of j after
    i for a token without known traits; a trait adds its weight to state 1."""

    known: dict[str, int]
    weights: list[float]
    start: tuple[float, float]
    step: tuple[tuple[float, float], tuple[float, float]]

    def marginals(self, found: list, n: int) -> list[float]:
        """Chance that each found token is toxic, given the whole text."""
        if not found:
            return []
        step = np.array(self.step)
        values, left = np.linalg.eig(step)
        right = np.linalg.inv(left)
        scale = values.real.max()

        def run(k: int) -> np.ndarray:
            return ((left * (values / scale) ** k) @ right).real

        lift = [np.array([1.0, np.exp(min(sum(self.weights[i] for i in ids), 50.0))]) for *_, ids in found]
        places = [p for p, *_ in found]
        forward, at = [], 0
        a = np.array(self.start)
        for p, up in zip(places, lift, strict=True):
            a = a @ run(p - at) * up
            a /= a.sum()
            forward.append(a)
            at = p
        b, at, out = np.ones(2), n - 1, [0.0] * len(found)
        for i in range(len(found) - 1, -1, -1):
            b = run(at - places[i]) @ b
            b /= b.sum()
            both = forward[i] * b
            out[i] = float(both[1] / both.sum())
            b, at = lift[i] * b, places[i]
        return out


def train(labelled: DataFrame, rows: int = 20_000, most_traits: int = 20_000) -> Field | None:
    """Fit the field to (doc_id, text, toxic) of at most ``rows`` documents, those
    with the least id hashes.  Returns None if they are all alike."""
    spark = labelled.sparkSession
    limit = labelled.select(F.xxhash64("doc_id").alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    if limit is None:
        return None
    sample = labelled.where(F.xxhash64("doc_id") <= limit).select("text", F.col("toxic").cast("int").alias("toxic"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tallies = Counter(), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = set(TOKEN.findall((text or "").lower()))
                tallies[int(toxic)].update({t for w in words for t in traits(w)})
            every = list(tallies[0].keys() | tallies[1].keys())
            if every:
                counts = {"clean": [tallies[0][t] for t in every], "toxic": [tallies[1][t] for t in every]}
                yield pd.DataFrame({"trait": every} | counts)

    counted = sample.mapInPandas(count, "trait string, clean long, toxic long")
    telling = (
        counted.groupBy("trait").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= MIN_SUPPORT) & (F.col("clean") * 20 <= F.col("toxic")))
        .orderBy(F.desc("toxic"), "clean", "trait").limit(most_traits)
    )
    names = [r["trait"] for r in telling.collect()]
    if not names:
        return None
    known = spark.sparkContext.broadcast({t: i for i, t in enumerate(names)})

    def spot(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache: dict = {}
        for batch in batches:
            got = [sparse_tokens(t, known.value, cache) for t in batch["text"]]
            yield pd.DataFrame({
                "toxic": batch["toxic"], "n": [n for _, n in got],
                "places": [[p for p, *_ in f] for f, _ in got], "ids": [[list(x[3]) for x in f] for f, _ in got],
            })

    seen = sample.mapInPandas(spot, "toxic int, n long, places array<long>, ids array<array<int>>").toPandas()
    docs = [[tuple(map(int, i)) for i in ids] for ids in seen["ids"]]
    toxic = seen["toxic"].to_numpy() == 1
    return _fit(names, docs, seen["places"].to_list(), toxic)


def _fit(names: list[str], docs: list, places: list, toxic: np.ndarray) -> Field | None:
    """Maximum likelihood by gradient ascent over windows around known tokens."""
    width = 2 * CONTEXT + 1
    traits_at, labels = [], []
    for doc, where, bad in zip(docs, places, toxic, strict=True):
        marks = {int(p): [t + 1 for t in ids] for p, ids in zip(where, doc, strict=True)}
        hits = [p for p, ids in marks.items() if ids]
        for p in hits[:: max(1, len(hits) // 8)]:
            row = [marks.get(q, []) for q in range(p - CONTEXT, p + CONTEXT + 1)]
            traits_at.append([ids + [0] * (TRAITS - len(ids)) for ids in row])
            labels.append([int(bad and bool(ids)) for ids in row])
    clean = max(1, int((~toxic).sum()))
    traits_at += [[[0] * TRAITS] * width] * clean
    labels += [[0] * width] * clean
    x, y = np.array(traits_at), np.array(labels)
    if not y.any():
        return None
    n, w, moves = len(x), np.zeros(len(names) + 1), np.zeros((2, 2))
    last_w, last_m = np.zeros_like(w), np.zeros_like(moves)
    seen = np.bincount(x.ravel(), minlength=len(w)).astype(float) + 1
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
    for _ in range(200):
        up = np.exp(np.stack([np.zeros(x.shape[:2]), np.where(x > 0, w[x], 0).sum(axis=2)], axis=2))
        step = np.exp(moves)
        a, b = np.zeros((n, width, 2)), np.ones((n, width, 2))
        a[:, 0] = up[:, 0] * step[0]
        for t in range(1, width):
            a[:, t] = (a[:, t - 1] / a[:, t - 1].sum(axis=1, keepdims=True)) @ step * up[:, t]
        for t in range(width - 2, -1, -1):
            b[:, t] = (b[:, t + 1] * up[:, t + 1]) @ step.T
            b[:, t] /= b[:, t].sum(axis=1, keepdims=True)
        p = a * b
        p = (p / p.sum(axis=2, keepdims=True))[:, :, 1]
        joint = a[:, :-1, :, None] * step * (up[:, 1:] * b[:, 1:])[:, :, None, :]
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        wrong = np.bincount(x.ravel(), np.repeat((y - p).ravel(), TRAITS), len(w)) / seen - 0.002 * w
        turn = (pairs - joint.sum(axis=(0, 1))) / (pairs + 10) - 0.001 * moves
        last_w, last_m = 0.8 * last_w + wrong, 0.8 * last_m + np.clip(turn, -1, 1)
        w, moves = w + last_w, moves + 0.2 * last_m
        w[0] = 0
    step = np.exp(moves)
    known = {t: i + 1 for i, t in enumerate(names)}
    return Field(known, w.tolist(), tuple(step[0].tolist()), tuple(map(tuple, step.tolist())))


def tag(docs: DataFrame, field: Field | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, score (0 to 1) and spans, the toxic tokens' start and
    end (code points) with their probabilities.

    Null and empty texts, and all texts if there is no field, score 0.  Rows
    that repeat an id are scored each for itself.
    """
    model = docs.sparkSession.sparkContext.broadcast(field)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        f, cache = model.value, {}
        for batch in batches:
            scores, spans = [], []
            for text in batch["text"]:
                found, n = sparse_tokens(text, f.known, cache) if f else ([], 0)
                chances = f.marginals(found, n) if found else []
                scores.append(1.0 - float(np.prod([1 - p for p in chances])))
                spans.append([(a, b, p) for (_, a, b, _), p in zip(found, chances, strict=True) if p >= 0.5])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "spans": spans})

    kind = docs.schema[id_col].dataType.simpleString()
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInPandas(
        scored, f"doc_id {kind}, score double, spans array<struct<start: int, end: int, probability: double>>"
    )
