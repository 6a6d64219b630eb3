"""Result tables that jobs replace part by part, a part being a day or a run.

An attempt writes its rows of all tables to folders of its own and is committed by
one small file in the log, which names the parts it replaces.  Of every part, the
newest committed attempt counts.  So readers see all tables of an attempt or none,
a job that was cut off leaves nothing that they see, and a repeated one replaces
its rows instead of adding to them.  One job at a time may write to a place.

Folders of replaced and unfinished attempts are not deleted; ``unused`` lists them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "number BIGINT, attempt STRING, table_name STRING, part STRING, rows BIGINT"


class ResultTables:
    """Tables under ``place``, each laid out by the column ``part``."""

    def __init__(self, spark: SparkSession, place: str, part: str) -> None:
        self.spark, self.place, self.part = spark, place, part

    def log(self) -> DataFrame:
        """Every committed replacement: number, attempt, table_name, part, rows."""
        try:
            return self.spark.read.schema(LOG).parquet(os.path.join(self.place, "log"))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG)

    def current(self) -> DataFrame:
        """The attempt that counts for each table and part, and its rows."""
        newest = F.max_by(F.struct("attempt", "rows"), "number").alias("newest")
        return self.log().groupBy("table_name", "part").agg(newest).select("table_name", "part", "newest.*")

    def _folder(self, table: str, attempt: str) -> str:
        return os.path.join(self.place, table, f"attempt={attempt}")

    def read(self, table: str) -> DataFrame | None:
        """The table's rows, or None while it has none.  Other attempts' folders
        are not even listed."""
        parts = self.current().where((F.col("table_name") == table) & (F.col("rows") > 0)).collect()
        if not parts:
            return None
        paths = [f"{self._folder(table, p.attempt)}/{self.part}={p.part}" for p in parts]
        return self.spark.read.option("basePath", os.path.join(self.place, table)).parquet(*paths).drop("attempt")

    def replace(self, tables: dict[str, DataFrame], parts: Iterable[str]) -> None:
        """Make the given rows, which have the part column, all that the tables
        hold of ``parts``; a part without rows becomes empty."""
        attempt, wanted = str(uuid.uuid4()), sorted(set(parts))
        number = 1 + (self.log().agg(F.max("number")).first()[0] or 0)
        entries = []
        for name, rows in tables.items():
            path = self._folder(name, attempt)
            # few files a part, and a large part is split over several tasks
            rows.hint("rebalance", self.part).write.partitionBy(self.part).parquet(path)
            stored = self.spark.read.schema(rows.schema).parquet(path).groupBy(F.col(self.part).cast("string")).count()
            counts = dict(tuple(r) for r in stored.collect())
            if extra := set(counts) - set(wanted):
                raise ValueError(f"{name} has rows of other parts: {sorted(map(str, extra))[:5]}")
            entries += [(number, attempt, name, p, counts.get(p, 0)) for p in wanted]
        self.spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(os.path.join(self.place, "log"))

    def unused(self, table: str) -> list[str]:
        """Folders of the table's replaced or unfinished attempts' parts."""
        used = {(r.attempt, r.part) for r in self.current().where(F.col("table_name") == table).collect()}
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(os.path.join(self.place, table))
        folder = F.regexp_extract("path", rf"^(.*/attempt=([^/]+)/{self.part}=([^/]+))/", 1)
        found = files.select(folder.alias("folder")).distinct().where("folder != ''").collect()
        return sorted(r.folder for r in found if tuple(x.split("=")[1] for x in r.folder.split("/")[-2:]) not in used)
