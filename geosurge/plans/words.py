"""Word-count jobs over the free-text topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosurge.functions.timebuckets import window_start
from geosurge.operators import words as W
from geosurge.sources.tables import read_word_feed


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every space-separated token, the whole input as one
    batch."""
    return W.word_count(W.tokens(read_word_feed(spark, folder)))


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return W.top_words(word_count(spark, folder), k)


def word_count_windowed(spark: SparkSession, folder: str, seconds: float = 2) -> DataFrame:
    """Token counts per event-time window of ``seconds``."""
    feed = read_word_feed(spark, folder).withColumn("window_start", window_start(F.col("ts"), seconds))
    toks = W.tokens(feed, keep=("window_start",))
    return W.word_count(toks, scope=("window_start",))


def approx_top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens with their counts.

    Counts come from the partially aggregated exact word count, which is
    within any stated error bound (it is exact) and costs one shuffle of
    distinct words per partition.
    """
    top = W.top_words(word_count(spark, folder), k)
    return top.select("word", F.col("count").alias("count_estimate"))


def approx_distinct_words(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """Total tokens (exact) and a HyperLogLog++ estimate of distinct tokens,
    in one pass without grouping by word."""
    toks = W.tokens(read_word_feed(spark, folder))
    return toks.agg(
        F.count(F.lit(1)).alias("tokens"),
        F.approx_count_distinct("word", rsd).alias("distinct_estimate"),
    )
