"""Jobs that keep result tables: what reruns, restarts and late records leave in them.

Lines and records that tests write themselves are made up.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from geosurge.plans import feeds, jobs, reports, rides
from geosurge.sources import jdbc
from geosurge.sources.results import ResultTables
from geosurge.sources.tables import RIDE_MESSAGES, read_feed_files
from tests.oracle import assert_same_rows, rows_of_spark

AS_OF = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)


@pytest.fixture()
def place():
    return os.path.join(tempfile.mkdtemp(prefix="geosurge-results-"), "tables")


def _counts(df):
    return {tuple(r)[:-1]: r.rows for r in df.collect()}


def test_feed_job_loads_every_file_once(spark, odd, place):
    lines = read_feed_files(spark, odd)
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    early = lines.where(F.col("file_name").isin(names[: len(names) // 2]))
    first = _counts(jobs.load_feed(spark, early, place, AS_OF))
    assert set(first) == {(name,) for name in jobs.FEED_OUTPUTS}
    second = _counts(jobs.feed_job(spark, odd, AS_OF, place))
    assert set(_counts(jobs.feed_job(spark, odd, AS_OF, place)).values()) == {0}
    tables = ResultTables(spark, place, "run")
    rejects = tables.read("message_rejects")
    assert rejects.count() == first[("message_rejects",)] + second[("message_rejects",)]
    keep = ["file_name", "line_no", "stage"]
    assert_same_rows(rows_of_spark(rejects.select(*keep)), rows_of_spark(feeds.feed_rejects(spark, odd).select(*keep)))
    surge = tables.read("surge_from_files")
    assert surge.count() == feeds.surge_from_files(spark, odd, AS_OF).count()
    assert {r.measuredTimestamp for r in surge.select("measuredTimestamp").distinct().collect()} == {dt.datetime(2026, 3, 9)}


def test_interrupted_load_leaves_nothing_and_can_be_repeated(spark, odd, place, monkeypatch):
    whole = _counts(jobs.feed_job(spark, odd, AS_OF))

    def lost(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as broken:
        broken.setattr(jobs.T, "cell_traffic", lost)
        with pytest.raises(RuntimeError):
            jobs.feed_job(spark, odd, AS_OF, place)
    half = ResultTables(spark, place, "run")
    rows = spark.createDataFrame([("x", "r0")], "geoHash STRING, run STRING")
    with pytest.raises(ValueError):  # stops after the first table's rows are written
        half.replace({"surge_from_files": rows, "trip_traffic": rows.withColumn("run", F.lit("r1"))}, ["r0"])
    assert half.read("surge_from_files") is None and len(half.unused("surge_from_files")) == 1
    assert _counts(jobs.feed_job(spark, odd, AS_OF, place)) == whole


def test_rebuilt_days_equal_one_run_for_all(spark, odd, place):
    every = _counts(jobs.rebuild_days(spark, odd))
    days = sorted({str(d) for d, _ in every})
    single = {}
    for day in days:
        single |= _counts(jobs.rebuild_days(spark, odd, [day], place))
    assert single == every
    again = jobs.rebuild_days(spark, odd, days[:2], place)
    assert _counts(again) == {k: v for k, v in every.items() if str(k[0]) in days[:2]}
    tables = ResultTables(spark, place, "day")
    for name in jobs.HISTORY:
        wanted = getattr(reports, name)(spark, odd)
        assert_same_rows(rows_of_spark(tables.read(name).select(*wanted.columns)), rows_of_spark(wanted))


def test_rebuild_takes_late_records_and_leaves_other_days(spark, place):
    source = tempfile.mkdtemp(prefix="geosurge-late-")
    monday, tuesday = dt.datetime(2026, 3, 2, 23, 59, 59), dt.datetime(2026, 3, 3)

    def land(offset, ts):
        row = spark.createDataFrame([("demanddata", 0, offset, ts, f"{offset},1.3:103.8")], RIDE_MESSAGES)
        row.write.mode("append").parquet(os.path.join(source, "ride_messages.parquet"))

    land(1, monday)
    land(2, tuesday)
    jobs.rebuild_days(spark, source, place=place)
    land(3, monday)  # late: comes after a record of the next day
    land(4, tuesday)
    assert _counts(jobs.rebuild_days(spark, source, ["2026-03-02", "2026-03-05"], place)) == {
        (dt.date(2026, 3, d), name): 2 * (d == 2 and name == "surge_pricing_windowed") for d in (2, 5) for name in jobs.HISTORY
    }
    stored = ResultTables(spark, place, "day").read("surge_pricing_windowed")
    assert sorted(r.msg_offset for r in stored.collect()) == [1, 2, 3]


def test_default_stamp_and_one_read_of_each_input(spark, odd, place):
    jobs.pricing_job(spark, odd, out_dir=place)
    stored = spark.read.orc(os.path.join(place, "surge_pricing"))
    newest = rides.read_ride_messages(spark, odd).agg(F.max("ts")).first()[0]
    assert stored.select("measuredTimestamp").distinct().collect()[0][0] == newest


def test_database_rows_are_replaced_by_run(spark, monkeypatch):
    """No database: the order of steps and their statements are checked."""
    steps = []
    monkeypatch.setattr(jdbc, "append_jdbc_table", lambda df, target, table, **how: steps.append((table, df.count())))
    target = jdbc.JdbcTarget("jdbc:none")
    rows = spark.createDataFrame([("a", "it's"), ("b", "it's")], "geoHash STRING, run_id STRING")
    jdbc.replace_jdbc_rows(rows, target, "surge", "run_id", "it's", run=lambda s, t, texts: steps.append(texts))
    (table, none), (staging, two), change, drop = steps
    assert (table, none, two) == ("surge", 0, 2) and staging.startswith("surge_")
    assert change == [
        "DELETE FROM surge WHERE run_id = 'it''s'",
        f"INSERT INTO surge (geoHash, run_id) SELECT geoHash, run_id FROM {staging}",
    ]
    assert drop == [f"DROP TABLE {staging}"]


class Reader:
    """Stands in for a session's reader and notes the options of each load."""

    def __init__(self, found):
        self.found, self.loads, self.now = found, [], {}

    def format(self, name):
        self.now = {"format": name}
        return self

    def option(self, key, value):
        self.now[key] = value
        return self

    def options(self, **every):
        self.now |= every
        return self

    def load(self):
        self.loads.append(self.now)
        return self

    def first(self):
        return self.found


def test_database_lookup_is_read_in_slices():
    class Session:
        read = Reader({"least": dt.date(2025, 1, 1), "greatest": dt.date(2026, 1, 1)})

    target = jdbc.JdbcTarget("jdbc:none", {"user": "reader"})
    jdbc.read_jdbc_table(Session, target, "history", partition_column="recorded_date")
    bounds, rows = Session.read.loads
    assert bounds["query"] == "SELECT MIN(recorded_date) AS least, MAX(recorded_date) AS greatest FROM history"
    assert (rows["dbtable"], rows["lowerBound"], rows["upperBound"], rows["user"]) == (
        "history", dt.date(2025, 1, 1), dt.date(2026, 1, 1), "reader",
    )
    Session.read = Reader({"least": None, "greatest": None})
    jdbc.read_jdbc_table(Session, target, "history", partition_column="recorded_date")
    assert "partitionColumn" not in Session.read.loads[1]
