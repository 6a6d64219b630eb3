"""Quality of documents from their text and from the sites they come from.

A logistic classifier of a few text measures gives each document's own
evidence.  Averaged over a site's documents, it gives the site's share of good
ones: per host shrunk towards the share of all documents, and per section of a
host shrunk towards its host.  How much is estimated from how far sites differ
beyond chance (empirical Bayes), so sparse sites stay near their parent.  The
posterior combines a document's evidence with its section's share.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geosurge.llm.storage import keep

SYMBOL = re.compile(r"[^\w\s.,;:'\"()?-]")
MEASURES = 5


def measures(text: str | None) -> list[float]:
    """Shares that tell prose from debris: of symbols among characters, and of
    words in capitals, words equal to the one before, words without letters and
    one-letter words among words.  An empty text gives zeros."""
    words = (text or "").split()
    n = len(words)
    if not n:
        return [0.0] * MEASURES
    return [
        len(SYMBOL.findall(text)) / len(text),
        sum(len(w) > 1 and w.isupper() for w in words) / n,
        sum(map(eq, words, islice(words, 1, None))) / n,
        sum(w.isdigit() for w in words) / n,
        sum(len(w) == 1 for w in words) / n,
    ]


def _measured(texts: pd.Series) -> pd.Series:
    return texts.map(measures)


@dataclass
class Classifier:
    """Log odds of good against bad text: bias + weights . measures, less the
    log odds of the labelled documents, so that it is evidence only."""

    bias: float = 0.0
    weights: tuple[float, ...] = (0.0,) * MEASURES

    def evidence(self, values: Column) -> Column:
        terms = [F.get(values, F.lit(i)) * w for i, w in enumerate(self.weights)]
        return sum(terms, F.lit(self.bias))


def fit(labelled: DataFrame, rows: int = 20_000) -> Classifier:
    """Ridge-regularised logistic regression on (measures, quality) of at most
    ``rows`` labelled documents, those with the least id hashes.  With labels of
    one kind only, or none, texts give no evidence."""
    sample = labelled.where("quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    got = sample.select("measures", "quality").toPandas()
    if got["quality"].nunique() < 2:
        return Classifier()
    x, y = np.stack(got["measures"].to_list()), got["quality"].to_numpy(float)
    scale = x.std(axis=0) + 1e-3
    z = np.column_stack([np.ones(len(x)), x / scale])
    w, ridge = np.zeros(z.shape[1]), np.diag([1e-6] + [0.1] * MEASURES)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (y - p) - ridge @ w)
        w += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    prior = np.log(y.mean() / (1 - y.mean()))
    return Classifier(float(w[0] - prior), tuple(map(float, w[1:] / scale)))


def _logistic(x: Column) -> Column:
    return 1 / (1 + F.exp(-F.greatest(F.least(x, F.lit(30.0)), F.lit(-30.0))))


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame) -> float:
    """How many documents a parent's share counts for, by the method of moments,
    from (n, good, parent) of each group."""
    n, share = F.col("n"), F.col("good") / F.col("n")
    apart, chance, weight = groups.agg(
        F.sum(n * (share - F.col("parent")) ** 2), F.sum(F.col("parent") * (1 - F.col("parent"))), F.sum(n)
    ).first()
    if not weight or not chance:
        return 1.0
    groups_n = groups.count()
    between = max((apart - chance) / weight, 1e-6)
    return float(np.clip(chance / groups_n / between - 1, 1.0, 1e6))


def site_shares(evidence: DataFrame, prior: float) -> DataFrame:
    """Share of good documents per (host, section), from (host, section, own):
    own is a document's log odds of being good by its text alone."""
    good = _logistic(F.col("own") + float(np.log(prior / (1 - prior))))
    sections = evidence.groupBy("host", "section").agg(F.count("*").alias("n"), F.sum(good).alias("good"))
    total, all_good = sections.agg(F.sum("n"), F.sum("good")).first()
    share = (all_good + 1) / (total + 2) if total else 0.5
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    hosts = hosts.withColumn("parent", F.lit(share))
    k = _strength(hosts)
    hosts = hosts.select(F.col("host").alias("site"), ((F.col("good") + k * share) / (F.col("n") + k)).alias("parent"))
    nested = sections.join(hosts, F.col("host").eqNullSafe(F.col("site"))).drop("site")
    k = _strength(nested)
    return nested.select(
        F.col("host").alias("site"),
        F.col("section").alias("part"),
        ((F.col("good") + k * F.col("parent")) / (F.col("n") + k)).alias("share"),
    )


def score(
    docs: DataFrame, labels: DataFrame, host_col: str = "source", section_col: str = "lang",
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``docs``' ids with score, the posterior probability of good quality.

    A null or empty text has no evidence against it; null hosts or sections are
    sites like others; rows that repeat an id are scored each for itself.
    """
    measured = F.pandas_udf(_measured, T.ArrayType(T.DoubleType()))
    known = keep(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.col(section_col).alias("section"),
            measured(F.col(text_col)).alias("measures"),
        )
    )
    marks = labels.select("doc_id", "quality").dropna().distinct()
    labelled = known.join(marks, "doc_id")
    model = fit(labelled)
    prior = labelled.agg(F.avg("quality")).first()[0]
    prior = min(max(0.5 if prior is None else prior, 0.01), 0.99)
    evidence = known.select("doc_id", "host", "section", model.evidence(F.col("measures")).alias("own"))
    shares = site_shares(evidence, prior)
    same = F.col("host").eqNullSafe(F.col("site")) & F.col("section").eqNullSafe(F.col("part"))
    return evidence.join(shares, same).select(
        "doc_id", "host", "section", _logistic(F.col("own") + _log_odds(F.col("share"))).alias("score")
    )
