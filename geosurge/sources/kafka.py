"""Kafka topics as envelopes.

Needs the ``spark-sql-kafka`` connector on the classpath.  Records are decoded
as UTF-8 strings; Kafka's record timestamp becomes ``ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_source_options(
    brokers: str, topics: list[str], *, max_offsets_per_trigger: int | None = None, starting: str = "earliest", fail_on_data_loss: bool = True
) -> dict:
    """Options of the source.  Records that expired before they were read fail the
    query unless ``fail_on_data_loss`` is off."""
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def envelope_from_kafka(raw: DataFrame) -> DataFrame:
    """Kafka rows to ``topic, partition_id, msg_offset, ts, value``."""
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_topics(spark: SparkSession, brokers: str, topics: list[str], *, streaming: bool = True, **kw) -> DataFrame:
    """Subscribe to topics from the earliest offset, as an envelope."""
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("kafka").options(**kafka_source_options(brokers, topics, **kw)).load()
    return envelope_from_kafka(raw)


def keyed_payload(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and ``value`` columns as text, ready to publish."""
    return df.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))


def write_topic(df: DataFrame, brokers: str, topic: str) -> None:
    """Publish ``key``/``value`` rows to a topic (at-least-once)."""
    df.write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic).save()
