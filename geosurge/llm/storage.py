"""Intermediate tables and total orders shared by the corpus operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geosurge.sources.workspace import shared_dir

#: A word is a run of characters other than space and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def beside(df: DataFrame, facts: DataFrame) -> tuple[DataFrame, str]:
    """``facts`` as one column of structs, and its name, which no column of ``df`` has:
    so the two can be joined whatever columns users' tables bring."""
    name = "_" * (1 + max(map(len, df.columns), default=0)) + "facts"
    return facts.select(F.struct(*facts.columns).alias(name)), name


def keep(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and
    return a DataFrame that reads it, so that later steps and lost executors
    never repeat the work behind it.  ``zstd`` suits columns of text."""
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "corpus", uuid.uuid4().hex)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def forget(kept: DataFrame) -> None:
    """Delete the folder of a DataFrame that ``keep`` returned, once nothing reads it."""
    spark = kept.sparkSession
    for folder in {os.path.dirname(f) for f in kept.inputFiles()}:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


#: Slots that needed values are marked in by ``matching``.
SLOTS = 1 << 20


def matching(df: DataFrame, column: str, needed: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in ``needed``, a table of that column.

    Most other rows are left out before anything is shuffled, by a broadcast table
    of marked slots that can't outgrow ``SLOTS``, however much is needed."""
    slot = F.pmod(F.xxhash64(column), F.lit(SLOTS)).cast("int").alias("_slot")
    marked = F.broadcast(needed.select(slot).distinct())
    few = df.select("*", slot).join(marked, "_slot", "left_semi").drop("_slot")
    return few.join(needed, column, "left_semi")


def numbered(df: DataFrame, *order: Column, name: str = "ordinal") -> DataFrame:
    """``df`` with each row's 0-based place in the order given, without sorting
    everything in one task: rows are sorted by ranges, and a range's rows count
    on from the number of rows before it."""
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = keep(ranges.withColumn("_slot", F.monotonically_increasing_id()))
    part = F.shiftright("_slot", 33)
    counts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    starts = counts.select(
        "_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_start")
    )
    place = F.col("_start") + F.col("_slot").bitwiseAND((1 << 33) - 1)
    return rows.join(starts, part == F.col("_part")).select(*df.columns, place.alias(name))
