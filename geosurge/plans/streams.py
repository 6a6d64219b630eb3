"""Streaming jobs run over a stored table until it is drained.

Each job streams the table's files from the earliest record, keeps its
checkpoint and result table under ``state_dir``, and returns the result once every
available record is processed.  Running a job again with the same folder resumes from
its checkpoint, also in a new process, and adds nothing.  By default the folder
lies under the session's shared folder, which has to be set for a stream to resume.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosurge.sources.tables import read_customer_behaviour, stream_table, table_path
from geosurge.sources.workspace import absolute, job_dir
from geosurge.streaming import runners as S


def _drain(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def _dirs(spark: SparkSession, job: str, folder: str, state_dir: str | None) -> tuple[str, str]:
    base = absolute(state_dir) if state_dir else job_dir(spark, job, absolute(folder))
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def cell_surge_stream(spark: SparkSession, folder: str, seconds: float = 6, state_dir: str | None = None) -> DataFrame:
    table, ckpt = _dirs(spark, "cell_surge_stream", folder, state_dir)
    stream = stream_table(spark, table_path(folder, "ride_messages"), "ride_messages")
    rejects = os.path.join(os.path.dirname(table), "rejects")
    _drain(S.start_cell_surge_stream(stream, table, ckpt, seconds, "availableNow", rejects_path=rejects))
    return S.read_cell_surge(spark, table)


def congestion_stream(spark: SparkSession, folder: str, seconds: float = 6, state_dir: str | None = None) -> DataFrame:
    table, ckpt = _dirs(spark, "congestion_stream", folder, state_dir)
    stream = stream_table(spark, table_path(folder, "ride_messages"), "ride_messages")
    _drain(S.start_congestion_stream(stream, table, ckpt, seconds, "availableNow"))
    return S.read_congestion(spark, table)


def word_count_running(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    table, ckpt = _dirs(spark, "word_count_running", folder, state_dir)
    stream = stream_table(spark, table_path(folder, "word_feed"), "word_feed")
    _drain(S.start_word_count_running(stream, table, ckpt, "availableNow"))
    return S.read_word_counts(spark, table)


def word_count_stream(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Per-micro-batch token counts: ``batch_id, word, count``."""
    out, ckpt = _dirs(spark, "word_count_stream", folder, state_dir)
    stream = stream_table(spark, table_path(folder, "word_feed"), "word_feed")
    _drain(S.start_word_count_per_batch(stream, out, ckpt, "availableNow"))
    return spark.read.parquet(out).select("batch_id", "word", "count")


def pricing_stream(spark: SparkSession, folder: str, state_dir: str | None = None, sinks=()) -> DataFrame:
    """Runs the pricing outputs per micro-batch and hands them to ``sinks`` (see
    ``sources.sinks``); returns rows per batch and output: ``batch_id, output, rows``."""
    out, ckpt = _dirs(spark, "pricing_stream", folder, state_dir)
    stream = stream_table(spark, table_path(folder, "ride_messages"), "ride_messages")
    _drain(S.start_pricing_stream(stream, lambda s: read_customer_behaviour(s, folder), out, ckpt, "availableNow", sinks))
    parts = [
        spark.read.parquet(os.path.join(out, name)).groupBy("batch_id").count().select(
            "batch_id", F.lit(name).alias("output"), F.col("count").alias("rows")
        )
        for name in ("surge_pricing", "latest_behaviour", "trip_traffic", "cell_congestion", "message_rejects")
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
