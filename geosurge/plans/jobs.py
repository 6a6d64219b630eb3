"""Jobs that write outputs: the pricing run and the record archive."""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from geosurge.functions.stamps import high_water_mark, resolve_as_of
from geosurge.functions.timebuckets import MICROS_PER_DAY, utc_day, window_start
from geosurge.operators import behaviour as B
from geosurge.operators import feeds as Fd
from geosurge.operators import ingest as I
from geosurge.operators import pricing as P
from geosurge.operators import traffic as T
from geosurge.operators import windows as W
from geosurge.plans.rides import run_stamp
from geosurge.sources.jdbc import JdbcTarget, read_jdbc_table, replace_jdbc_rows
from geosurge.sources.kafka import write_topic
from geosurge.sources.results import ResultTables
from geosurge.sources.tables import read_customer_behaviour, read_feed_files, read_ride_messages
from geosurge.sources.workspace import absolute, job_dir, written

PRICING_OUTPUTS = ("surge_pricing", "latest_behaviour", "trip_traffic", "cell_congestion", "message_rejects")

# Table names of the outputs when they are appended to a database.
JDBC_TABLES = {
    "surge_pricing": "surgepricemultiplier",
    "trip_traffic": "driverDetails",
    "cell_congestion": "trafficcongestionestimates",
}

BEHAVIOUR_TOPIC = "customerbehaviour"


def _run_tag(run_id) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]", "_", str(run_id))


def pricing_outputs(records: DataFrame, behaviour: DataFrame, as_of) -> dict[str, DataFrame]:
    """The five outputs of one pricing run over already-read inputs."""
    classified = I.classified_rides(records)
    return pricing_outputs_from_classified(classified, behaviour, as_of)


def pricing_outputs_from_classified(classified: DataFrame, behaviour: DataFrame, as_of) -> dict[str, DataFrame]:
    events = I.events_of(classified)
    trips = I.trips_of(events)
    surge = P.surge_pricing(events, as_of)
    return {
        "surge_pricing": surge,
        "latest_behaviour": B.latest_behaviour(B.requests_of(events, as_of), behaviour),
        "trip_traffic": T.trip_traffic(trips, as_of),
        "cell_congestion": T.cell_congestion(trips, as_of),
        "message_rejects": I.rejects_of(classified),
    }


def pricing_job(
    spark: SparkSession,
    folder: str,
    as_of=None,
    run_id=None,
    out_dir: str | None = None,
    brokers: str | None = None,
    jdbc: JdbcTarget | None = None,
    behaviour_topic: str = BEHAVIOUR_TOPIC,
    jdbc_tables: dict[str, str] | None = None,
    behaviour_table: str | None = None,
) -> DataFrame:
    """One pricing run over the ride topics and the behaviour table.

    The parsed records and the lookup table are written once, so every output
    reads each input once and a lost executor repeats no parsing.  Without
    ``as_of``, the newest record's time stamps the run.  Each output is written
    under ``<out_dir>/<output>/run_id=<run_id>``, replaced as a whole by a rerun
    with the same id.  Surge rows are ORC files; the other outputs Parquet.
    With ``brokers`` the behaviour messages are published to
    ``behaviour_topic``, otherwise written as a folder.  With ``jdbc`` the
    surge, trip and congestion rows also go to their database tables (named by
    ``jdbc_tables``, default ``JDBC_TABLES``), where a rerun replaces the rows of
    its ``run_id``.  ``behaviour_table`` names a table of the same database to
    take the behaviour lookup from, instead of the folder.

    Returns one row per output: ``output, rows``.
    """
    out_dir = out_dir or job_dir(spark, "pricing_job", absolute(folder))
    lookup = (
        read_jdbc_table(spark, jdbc, behaviour_table, partition_column="recorded_date")
        if jdbc is not None and behaviour_table
        else read_customer_behaviour(spark, folder)
    )
    with written(I.classified_rides(read_ride_messages(spark, folder)), lookup) as (classified, behaviour):
        stamp = resolve_as_of(as_of if as_of is not None else high_water_mark(classified))
        run = _run_tag(run_id if run_id is not None else stamp.strftime("%Y%m%dT%H%M%S%fZ"))
        outputs = pricing_outputs_from_classified(classified, behaviour, stamp)
        tables = jdbc_tables if jdbc_tables is not None else JDBC_TABLES
        counts = []
        for name in PRICING_OUTPUTS:
            path = os.path.join(out_dir, name, f"run_id={run}")
            kind = "orc" if name == "surge_pricing" else "parquet"
            seen = Observation()
            outputs[name].observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(kind).save(path)
            counts.append((name, seen.get.get("rows", 0)))
            if jdbc is not None and name in tables:
                stored = spark.read.schema(outputs[name].schema).format(kind).load(path)
                replace_jdbc_rows(stored.withColumn("run_id", F.lit(run)), jdbc, tables[name], "run_id", run)

    latest = spark.read.schema(outputs["latest_behaviour"].schema).parquet(os.path.join(out_dir, "latest_behaviour", f"run_id={run}"))
    messages = B.behaviour_messages(latest)
    if brokers:
        write_topic(messages, brokers, behaviour_topic)
    else:
        messages.write.mode("overwrite").parquet(os.path.join(out_dir, "behaviour_messages", f"run_id={run}"))
    return spark.createDataFrame(counts, "output STRING, rows BIGINT")


FEED_OUTPUTS = ("surge_from_files", "traffic_from_files", "trip_traffic", "message_rejects")
LOADED_FILES = "loaded_files"


def load_feed(spark: SparkSession, lines: DataFrame, place: str, as_of=None) -> DataFrame:
    """Load the producers' files that no earlier run has loaded, as one batch.

    ``lines`` (file_name, line_no, line) are parsed once.  Surge, congestion and
    trip rows and the rejected lines are appended to their tables under
    ``place`` together with the names of the files, in one commit: a file is loaded
    into all tables or none, so a run that was cut off can be repeated.
    Returns rows appended per output: ``output, rows``.
    """
    tables, run = ResultTables(spark, place, "run"), str(uuid.uuid4())
    loaded = tables.read(LOADED_FILES)
    fresh = lines if loaded is None else lines.join(loaded.select("file_name"), "file_name", "left_anti")
    stamp = resolve_as_of(as_of)
    with written(Fd.feed_lines(fresh)) as (parsed,):
        outputs = {
            "surge_from_files": P.surge_pricing(I.events_of(parsed), stamp),
            "traffic_from_files": Fd.traffic_of_lines(parsed, stamp),
            "trip_traffic": T.trip_traffic(I.trips_of(I.events_of(parsed)), stamp),
            "message_rejects": I.rejects_of(parsed).withColumnRenamed("value", "line"),
            LOADED_FILES: parsed.select("file_name").distinct(),
        }
        tables.replace({name: rows.withColumn("run", F.lit(run)) for name, rows in outputs.items()}, [run])
    counts = tables.log().where((F.col("part") == run) & (F.col("table_name") != LOADED_FILES))
    return counts.select(F.col("table_name").alias("output"), "rows")


def feed_job(spark: SparkSession, folder: str, as_of=None, place: str | None = None) -> DataFrame:
    """Append what the producers' new files hold to the result tables under
    ``place``.  A new folder is made for them if none is given."""
    place = place or os.path.join(job_dir(spark, "feed_job", absolute(folder)), str(uuid.uuid4()))
    return load_feed(spark, read_feed_files(spark, folder), place, as_of)


HISTORY = ("surge_pricing_windowed", "trip_traffic_windowed", "congestion_windowed")


def rebuild_days(
    spark: SparkSession, folder: str, days: Sequence[dt.date | str] | None = None, place: str | None = None, seconds: float = 6
) -> DataFrame:
    """Compute the stored history of surge, trips and congestion anew for some UTC
    days, from all of their records, however late they came.

    What the tables under ``place`` hold of these days is replaced in one commit;
    other days stay as they are.  Only records of these days are read.  By default
    all days that have records are rebuilt, in a new place.  ``seconds``, the length
    of a window, must divide a day, so that no window has records of two.
    Returns ``day, output, rows`` as now stored.
    """
    if MICROS_PER_DAY % round(seconds * 1_000_000):
        raise ValueError("the length of a window must divide a day")
    records = read_ride_messages(spark, folder)
    if days is None:
        days = [r.day for r in I.ride_records(records).select(utc_day(F.col("ts")).alias("day")).distinct().collect()]
    parts = sorted({str(d) for d in days})
    place = place or os.path.join(job_dir(spark, "rebuild_days", absolute(folder)), str(uuid.uuid4()))
    tables = ResultTables(spark, place, "day")
    # one range of times for each day, which the scan can skip files by
    chosen = reduce(
        lambda a, b: a | b,
        [(F.col("ts") >= _midnight(d)) & (F.col("ts") < _midnight(d, 1)) for d in parts],
        F.lit(False),
    )
    with written(I.classified_rides(records.where(chosen))) as (classified,):
        events = I.events_of(classified).withColumn("window_start", window_start(F.col("ts"), seconds))
        trips = I.trips_of(events).withColumn("window_start", window_start(F.col("ts"), seconds))
        outputs = (W.surge_pricing_windowed(events), W.trip_traffic_windowed(trips), W.congestion_windowed(trips))
        tables.replace(
            {name: rows.withColumn("day", utc_day(F.col("window_start"))) for name, rows in zip(HISTORY, outputs, strict=True)}, parts
        )
    stored = tables.current().where(F.col("part").isin(parts))
    return stored.select(F.col("part").cast("date").alias("day"), F.col("table_name").alias("output"), "rows")


def _midnight(day: str, later: int = 0) -> Column:
    start = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=later)
    return F.lit(start).cast("timestamp")


ARCHIVE_KEY = list(I.RECORD_KEY)


def archive_records(spark: SparkSession, records: DataFrame, archive_dir: str, batch_id: str) -> None:
    """Append records to an archive laid out by ``day`` and ``topic``.

    Records already archived by another batch are left out, and the batch's
    own partitions are replaced dynamically, so a rerun or restart of a batch
    adds no second copy.  The archive is read only for the days the batch
    touches: from its least to its greatest day, so Spark prunes the other ``day``
    partitions.
    """
    batch = _run_tag(batch_id)
    rows = I.distinct_records(records).withColumn("day", utc_day(F.col("ts")))
    try:
        archived = spark.read.parquet(archive_dir).where(F.col("batch_id") != batch)
        first, last = rows.agg(F.min("day"), F.max("day")).first()
        archived = archived.where(F.col("day").between(first, last))
        rows = rows.join(archived.select(*ARCHIVE_KEY, "day"), [*ARCHIVE_KEY, "day"], "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    (
        rows.withColumn("batch_id", F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "topic", "batch_id")
        .parquet(archive_dir)
    )


def archive_messages(spark: SparkSession, folder: str, archive_dir: str | None = None, batch_id=None) -> DataFrame:
    """Archive every landed ride record once and return the archive."""
    archive_dir = archive_dir or job_dir(spark, "archive_messages", absolute(folder))
    records = read_ride_messages(spark, folder)
    if batch_id is None:
        stamp = run_stamp(spark, folder)
        batch_id = resolve_as_of(stamp).strftime("%Y%m%dT%H%M%S%fZ") if stamp else "empty"
    archive_records(spark, records, archive_dir, batch_id)
    return spark.read.parquet(archive_dir).select("topic", "partition_id", "msg_offset", "ts", "value", "day")
