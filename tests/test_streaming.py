"""Streams equal the batch result however the input is cut into micro-batches,
and restarts or replays add nothing."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from geosurge.functions.timebuckets import window_start
from geosurge.operators import ingest as I
from geosurge.operators import pricing as P
from geosurge.operators import traffic as T
from geosurge.operators import words as W
from geosurge.sources.tables import read_ride_messages, read_word_feed, stream_table
from geosurge.streaming import runners as S
from tests.oracle import assert_same_rows, rows_of_spark


def _split_into_files(df, folder, parts, copy_part=0):
    """Write ``df`` as ``parts`` files, plus one file repeating a part (the
    repeat stands for re-landed records)."""
    os.makedirs(folder, exist_ok=True)
    cut = F.pmod(F.col("msg_offset"), F.lit(parts))
    for p in range(parts):
        df.where(cut == p).coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
        for f in glob.glob(os.path.join(folder, f"part{p}", "*.parquet")):
            shutil.move(f, os.path.join(folder, f"{p:03d}.parquet"))
    df.where(cut == copy_part).coalesce(1).write.parquet(os.path.join(folder, "again"))
    for f in glob.glob(os.path.join(folder, "again", "*.parquet")):
        shutil.move(f, os.path.join(folder, f"{parts:03d}.parquet"))
    return sorted(glob.glob(os.path.join(folder, "*.parquet")))


@pytest.fixture()
def work():
    d = tempfile.mkdtemp(prefix="geosurge-stream-")
    yield d


def _run(start, *args, **kw):
    qs = start(*args, **kw)
    for q in qs if isinstance(qs, list) else [qs]:
        q.awaitTermination()


def _src(work, name):
    return os.path.join(work, name)


def test_cell_surge_stream_equals_batch_and_survives_restart(spark, odd, work):
    src = _src(work, "src")
    staged = os.path.join(work, "staged")
    files = _split_into_files(read_ride_messages(spark, odd), staged, 3)
    os.makedirs(src)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")

    # First run sees two files, a restart sees the rest.
    for f in files[:2]:
        shutil.copy(f, src)
    stream = stream_table(spark, src, "ride_messages", max_files_per_trigger=1)
    _run(S.start_cell_surge_stream, stream, table, ckpt, 6, "availableNow")
    for f in files[2:]:
        shutil.copy(f, src)
    stream = stream_table(spark, src, "ride_messages", max_files_per_trigger=1)
    _run(S.start_cell_surge_stream, stream, table, ckpt, 6, "availableNow")

    ev = I.location_events(read_ride_messages(spark, odd)).withColumn("window_start", window_start(F.col("ts"), 6))
    expected = P.cell_surge(ev, ["window_start"])
    cols = ["window_start", "geoHash", "num_customers", "num_drivers", "surgePriceMultiplier"]
    got = S.read_cell_surge(spark, table).select(*cols)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected.select(*cols)))

    # A further restart with nothing new changes nothing.
    before = rows_of_spark(got)
    stream = stream_table(spark, src, "ride_messages", max_files_per_trigger=1)
    _run(S.start_cell_surge_stream, stream, table, ckpt, 6, "availableNow")
    assert_same_rows(rows_of_spark(S.read_cell_surge(spark, table).select(*cols)), before)


def test_replayed_micro_batch_changes_nothing(spark, odd, work):
    src = _src(work, "src")
    _split_into_files(read_ride_messages(spark, odd), src, 2)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    stream = stream_table(spark, src, "ride_messages", max_files_per_trigger=1)
    _run(S.start_congestion_stream, stream, table, ckpt, 6, "availableNow")
    before = rows_of_spark(S.read_congestion(spark, table))
    # Forget that the last batch was committed: the restart replays it.
    commits = sorted(glob.glob(os.path.join(ckpt, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    stream = stream_table(spark, src, "ride_messages", max_files_per_trigger=1)
    _run(S.start_congestion_stream, stream, table, ckpt, 6, "availableNow")
    after = rows_of_spark(S.read_congestion(spark, table))
    assert_same_rows(after, before)
    trips = I.trips(read_ride_messages(spark, odd)).withColumn("window_start", window_start(F.col("ts"), 6))
    expected = T.cell_traffic(trips, ["window_start"]).select("window_start", "geoHash", "trips", "speedPerKM", "trafficStatus")
    assert_same_rows(after, rows_of_spark(expected))


def test_word_count_running_equals_batch(spark, odd, work):
    src = _src(work, "src")
    _split_into_files(read_word_feed(spark, odd), src, 3)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    stream = stream_table(spark, src, "word_feed", max_files_per_trigger=1)
    _run(S.start_word_count_running, stream, table, ckpt, "availableNow")
    expected = W.word_count(W.tokens(read_word_feed(spark, odd)))
    assert_same_rows(rows_of_spark(S.read_word_counts(spark, table)), rows_of_spark(expected))


def test_word_count_per_batch_is_not_cumulative(spark, odd, work):
    src = _src(work, "src")
    files = _split_into_files(read_word_feed(spark, odd), src, 3)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    stream = stream_table(spark, src, "word_feed", max_files_per_trigger=1)
    _run(S.start_word_count_per_batch, stream, out, ckpt, "availableNow")
    per_batch = spark.read.parquet(out)
    # One micro-batch per file; the last file only repeats landed records.
    assert per_batch.select("batch_id").distinct().count() == len(files) - 1
    total = per_batch.groupBy("word").agg(F.sum("count").alias("count"))
    expected = W.word_count(W.tokens(read_word_feed(spark, odd)))
    assert_same_rows(rows_of_spark(total.select("word", F.col("count").cast("long"))), rows_of_spark(expected))


def test_pricing_stream_batches_equal_batch_pipeline(spark, odd, work):
    from geosurge.plans.jobs import pricing_outputs
    from geosurge.sources.tables import read_customer_behaviour

    src = _src(work, "src")
    files = _split_into_files(read_ride_messages(spark, odd), src, 2)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    stream = stream_table(spark, src, "ride_messages", max_files_per_trigger=1)
    _run(S.start_pricing_stream, stream, lambda s: read_customer_behaviour(s, odd), out, ckpt, "availableNow")
    # Batch 0 is the first file alone.
    first = spark.read.parquet(files[0])
    expected = pricing_outputs(first, read_customer_behaviour(spark, odd), None)
    for name in ("surge_pricing", "trip_traffic", "message_rejects"):
        got = spark.read.parquet(os.path.join(out, name, "batch_id=0"))
        cols = [c for c in got.columns if c not in ("measuredTimestamp", "asOfDate")]
        assert_same_rows(rows_of_spark(got.select(*cols)), rows_of_spark(expected[name].select(*cols)))


def test_feed_loader_never_resends_a_file(spark, work):
    # Lines are made up for the test.
    src, out, ckpt = (os.path.join(work, n) for n in ("in", "out", "ckpt"))
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as fh:
        fh.write("1,1.30:103.80\n2,1.35:103.90\n")
    _run(S.start_feed_loader, spark, src, "demanddata", out, ckpt, "availableNow")
    assert spark.read.parquet(out).count() == 2
    with open(os.path.join(src, "b.txt"), "w") as fh:
        fh.write("3,1.30:103.80\n")
    _run(S.start_feed_loader, spark, src, "demanddata", out, ckpt, "availableNow")
    _run(S.start_feed_loader, spark, src, "demanddata", out, ckpt, "availableNow")
    got = spark.read.parquet(out)
    assert sorted(r.value for r in got.collect()) == ["1,1.30:103.80", "2,1.35:103.90", "3,1.30:103.80"]
    assert {r.topic for r in got.collect()} == {"demanddata"}


def test_pricing_stream_reads_the_lookup_afresh_each_batch(spark, work):
    from geosurge.sources.tables import CUSTOMER_BEHAVIOUR, RIDE_MESSAGES
    import datetime as dt

    # Requests and behaviour rows are made up for the test.
    ts = dt.datetime(2026, 3, 2, 8, 0)
    src, out, ckpt = (os.path.join(work, n) for n in ("src", "out", "ckpt"))
    lookup = {"rows": [("1", "b", "old", "i", dt.date(2026, 1, 1))]}
    def source(s):
        return s.createDataFrame(lookup["rows"], CUSTOMER_BEHAVIOUR)

    spark.createDataFrame([("demanddata", 0, 1, ts, "1,1.3:103.8")], RIDE_MESSAGES).coalesce(1).write.parquet(os.path.join(src, "f1"))
    stream = stream_table(spark, os.path.join(src, "*"), "ride_messages", max_files_per_trigger=1)
    _run(S.start_pricing_stream, stream, source, out, ckpt, "availableNow")
    lookup["rows"] = [("1", "b", "new", "i", dt.date(2026, 2, 1))]
    spark.createDataFrame([("demanddata", 0, 2, ts, "1,1.3:103.8")], RIDE_MESSAGES).coalesce(1).write.parquet(os.path.join(src, "f2"))
    stream = stream_table(spark, os.path.join(src, "*"), "ride_messages", max_files_per_trigger=1)
    _run(S.start_pricing_stream, stream, source, out, ckpt, "availableNow")
    first = spark.read.parquet(os.path.join(out, "latest_behaviour", "batch_id=0")).collect()
    second = spark.read.parquet(os.path.join(out, "latest_behaviour", "batch_id=1")).collect()
    assert [r.search_history for r in first] == ["old"]
    assert [r.search_history for r in second] == ["new"]


def test_late_record_counts_in_its_own_window(spark, work):
    from geosurge.sources.tables import RIDE_MESSAGES
    import datetime as dt

    # Records are made up for the test; the second file arrives later but
    # holds a request stamped in an earlier 6-second window.
    t0 = dt.datetime(2026, 3, 2, 8, 0, 7)
    late = dt.datetime(2026, 3, 2, 7, 59, 55)
    src, table, ckpt = (os.path.join(work, n) for n in ("src", "table", "ckpt"))
    first = [("demanddata", 0, 1, t0, "1,1.3:103.8"), ("supplydata", 0, 2, t0, "d1,1.3:103.8")]
    second = [("demanddata", 0, 3, late, "2,1.3:103.8"), ("demanddata", 0, 1, t0, "1,1.3:103.8")]
    spark.createDataFrame(first, RIDE_MESSAGES).coalesce(1).write.parquet(os.path.join(src, "f1"))
    spark.createDataFrame(second, RIDE_MESSAGES).coalesce(1).write.parquet(os.path.join(src, "f2"))
    stream = stream_table(spark, os.path.join(src, "*"), "ride_messages", max_files_per_trigger=1)
    _run(S.start_cell_surge_stream, stream, table, ckpt, 6, "availableNow")
    rows = sorted((r.window_start, r.num_customers, r.num_drivers) for r in S.read_cell_surge(spark, table).collect())
    assert rows == [
        (dt.datetime(2026, 3, 2, 7, 59, 54), 1, None),
        (dt.datetime(2026, 3, 2, 8, 0, 6), 1, 1),
    ]


class Kept:
    """Stands in for a table or topic: keeps rows by output and batch, and can
    fail once after it has taken some."""

    def __init__(self, fail_at=None):
        self.rows, self.calls, self.fail_at = {}, [], fail_at

    def replace(self, output, rows, batch):
        self.calls.append((output, batch))
        self.rows[output, batch] = rows.count()
        if output == self.fail_at:
            self.fail_at = None
            raise RuntimeError("lost")


def test_replayed_batch_reaches_sinks_once(spark, odd, work):
    from geosurge.sources.tables import read_customer_behaviour

    src = _src(work, "src")
    _split_into_files(read_ride_messages(spark, odd), src, 2)
    out, ckpt, sink = os.path.join(work, "out"), os.path.join(work, "ckpt"), Kept("trip_traffic")

    def run():
        stream = stream_table(spark, src, "ride_messages", max_files_per_trigger=1)
        _run(S.start_pricing_stream, stream, lambda s: read_customer_behaviour(s, odd), out, ckpt, "availableNow", [sink])

    with pytest.raises(Exception, match="lost"):
        run()
    run()
    outputs = {name for name, _ in sink.rows}
    assert outputs == {"surge_pricing", "latest_behaviour", "trip_traffic", "cell_congestion", "message_rejects", "behaviour_messages"}
    batches = {b for _, b in sink.rows}
    assert sink.calls.count(("trip_traffic", 0)) == 2 and set(sink.rows) == {(name, b) for name in outputs for b in batches}
    for name in outputs - {"behaviour_messages"}:
        assert spark.read.parquet(os.path.join(out, name)).count() == sum(sink.rows[name, b] for b in batches)


def test_messages_of_a_batch_have_names_that_last(spark):
    from geosurge.sources.sinks import TopicSink

    # Keys and searches are made up for the test.
    rows = spark.createDataFrame([("1", "shoes"), ("1", "shoes"), (None, "hats")], "key STRING, value STRING")
    sink = TopicSink("none:9092", {"behaviour_messages": "customerbehaviour"}, {"behaviour_messages": "key"})
    first, again = (
        sorted((m.key or "", m.value, bytes(m.headers[1].value), bytes(m.headers[2].value)) for m in df.collect())
        for df in (sink.messages("behaviour_messages", r, 7) for r in (rows, rows.repartition(3)))
    )
    assert first == again and len({m[3] for m in first}) == 3 and {m[2] for m in first} == {b"7"}


def test_stream_resumes_in_a_new_process(spark, odd, work):
    import subprocess
    import sys

    from geosurge.plans import streams

    before = {tuple(r) for r in streams.congestion_stream(spark, odd, state_dir=work).collect()}
    code = (
        "import sys; from pyspark.sql import SparkSession; from geosurge.plans import streams\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false')"
        ".config('spark.sql.session.timeZone', 'UTC').config('spark.sql.shuffle.partitions', '8').getOrCreate()\n"
        "print('rows', streams.congestion_stream(s, *sys.argv[1:2], state_dir=sys.argv[2]).count())"
    )
    done = subprocess.run([sys.executable, "-c", code, odd, work], capture_output=True, text=True, check=True)
    assert f"rows {len(before)}" in done.stdout
    assert len(os.listdir(os.path.join(work, "checkpoint", "commits"))) == len(os.listdir(os.path.join(work, "checkpoint", "offsets")))
    versions = [v for v in os.listdir(os.path.join(work, "table")) if v.startswith("version=")]
    assert versions == ["version=0"]
