"""Word count over the free-text topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geosurge.functions.text import space_tokens
from geosurge.operators.ingest import distinct_records

WORD_KEY = ("partition_id", "msg_offset")


def tokens(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of each distinct record (``word`` column)."""
    lines = distinct_records(feed, WORD_KEY)
    return lines.select(*keep, F.explode(space_tokens(F.col("value"))).alias("word"))


def word_count(toks: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per distinct token (and scope)."""
    return toks.groupBy(*scope, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens, ties broken by code point order.

    ``orderBy(...).limit(k)`` keeps a top-``k`` per partition before merging,
    so no task sorts all distinct words; ranks are then numbered over the
    ``k`` rows only.
    """
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "count")
