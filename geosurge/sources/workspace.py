"""Where jobs keep their own intermediate and output folders.

The shared folder is the session's ``spark.checkpoint.dir``, which a cluster
points at storage every executor can reach.  Only a local session with no
setting gets a private temporary folder, created on first use.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; sets one only for a local
    master that has none."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(d)
        return d
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    d = tempfile.mkdtemp(prefix="geosurge-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def absolute(folder: str) -> str:
    """A local path made absolute; a URI as it is, since it does not depend on
    the working directory."""
    return folder if "://" in folder else os.path.abspath(folder)


def job_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder for one job under the shared folder, named by ``parts``
    (hashed so that any source path gives a short, stable name)."""
    tag = hashlib.sha1("|".join(parts).encode()).hexdigest()[:12] if parts else "default"
    return os.path.join(shared_dir(spark), "geosurge", job, tag)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: it writes under the shared folder."""
    shared_dir(spark)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame
    reading it back, with the lineage cut.

    The rows are persisted while the checkpoint is written, so the input is
    computed once (a reliable checkpoint otherwise recomputes it); a lost
    executor later recovers from the checkpoint files, not from the sources.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


@contextmanager
def written(*frames: DataFrame) -> Iterator[list[DataFrame]]:
    """The frames, each written once as Parquet under the shared folder and read
    from there, for a job that uses them several times: columns that a step does
    not need are not read again, and a lost executor repeats no parsing.  The
    copies are deleted in the end."""
    spark = frames[0].sparkSession
    base = os.path.join(shared_dir(spark), "geosurge", "steps", uuid.uuid4().hex)
    try:
        copies = []
        for i, df in enumerate(frames):
            path = os.path.join(base, str(i))
            df.write.parquet(path)
            copies.append(spark.read.schema(df.schema).parquet(path))
        yield copies
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(base)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
