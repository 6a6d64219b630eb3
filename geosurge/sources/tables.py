"""Stored input tables, read with explicit schemas.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Schemas are declared, not inferred, so a stream and a batch read agree and a
malformed file fails fast instead of changing types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Ride topics: the record envelope as it lands from the message bus.
RIDE_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Free-text topic read by the word count.
WORD_FEED = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Customer history lookup table.
CUSTOMER_BEHAVIOUR = T.StructType(
    [
        T.StructField("customerId", T.StringType()),
        T.StructField("buy_history", T.StringType()),
        T.StructField("search_history", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("recorded_date", T.DateType()),
    ]
)

# Lines of the producers' input text files.
FEED_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "ride_messages": RIDE_MESSAGES,
    "word_feed": WORD_FEED,
    "customer_behaviour": CUSTOMER_BEHAVIOUR,
    "feed_files": FEED_FILES,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_ride_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ride_messages")


def read_word_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_feed")


def read_customer_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_behaviour")


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_files")


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of its files.

    ``path`` may be a folder or a glob; a single file is streamed through a
    glob that matches only itself.
    """
    if os.path.isfile(path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
