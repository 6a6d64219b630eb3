"""Text-file inputs and file sinks (ORC, CSV, console)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEMAND_TOPIC = "demanddata"
SUPPLY_TOPIC = "supplydata"

# Producer input folders and the topic each one feeds.
FEED_PREFIXES = (("inbound/demand/", DEMAND_TOPIC), ("inbound/supply/", SUPPLY_TOPIC))


def topic_of_file(file_name):
    """Topic fed by a producer input file, from its path; NULL otherwise."""
    expr = F.lit(None).cast("string")
    for prefix, topic in reversed(FEED_PREFIXES):
        expr = F.when(file_name.startswith(prefix), F.lit(topic)).otherwise(expr)
    return expr


def load_lines(spark: SparkSession, path: str, topic: str, *, streaming: bool = False) -> DataFrame:
    """Text files as an envelope: one unchanged, keyless message per line.

    ``ts`` is the load time.  The reader splits at ``\\n`` and keeps a
    trailing ``\\r``.  In batch mode ``line_id`` is unique per line (it encodes the input
    split and the position in it); line order across partitions is not kept.
    """
    reader = spark.readStream if streaming else spark.read
    lines = reader.format("text").option("lineSep", "\n").load(path)
    cols = [
        F.lit(topic).alias("topic"),
        F.col("value"),
        F.current_timestamp().alias("ts"),
        F.input_file_name().alias("file_name"),
    ]
    if not streaming:
        cols.append(F.monotonically_increasing_id().alias("line_id"))
    return lines.select(*cols)


def append_orc(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.orc(path)


def append_csv(df: DataFrame, path: str) -> None:
    """Headerless CSV append."""
    df.write.mode("append").option("header", "false").csv(path)


def write_console(df: DataFrame, n: int = 1000) -> None:
    """Print up to ``n`` rows of a result, untruncated."""
    df.show(n, truncate=False)
