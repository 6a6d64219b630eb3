"""A keyed table kept current by merging batches, without a table format.

Each merge writes one new version folder holding the complete new row set of
every key the batch touched.  Reading the table takes, per key, the rows of
the greatest version that holds the key.  Re-running a merge for the same
version rewrites that version from the versions before it, so a replayed batch
changes nothing.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"


class VersionedTable:
    """Merge-on-read table of row sets keyed by ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark, self.path, self.keys = spark, path, list(keys)

    def _versions(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def read(self, before: int | None = None) -> DataFrame | None:
        """Current rows, or ``None`` for an empty table; with ``before``, the
        table as it was before that version was merged."""
        rows = self._versions()
        if rows is None:
            return None
        if before is not None:
            rows = rows.where(F.col(VERSION) < before)
        renamed = [F.col(k).alias(f"_k_{k}") for k in self.keys]
        latest = rows.groupBy(*renamed).agg(F.max(VERSION).alias("_v"))
        cond = F.col(VERSION) == F.col("_v")
        for k in self.keys:
            cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        return rows.join(latest, cond, "inner").select(*[c for c in rows.columns if c != VERSION])

    def write_version(self, rows: DataFrame, version: int) -> None:
        """Write ``rows`` as ``version``, replacing an earlier write of it."""
        rows.write.mode("overwrite").parquet(os.path.join(self.path, f"{VERSION}={version}"))
