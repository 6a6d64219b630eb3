"""Streaming queries over landed topic records.

Every query checkpoints its progress, so a stop and restart resumes without
recounting.  Deduplication of re-landed records keeps every key in the state
store (records count however late they arrive), so long-running queries
should use the RocksDB state store, which ``use_rocksdb_state`` selects when
the session has not chosen one.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geosurge.functions.text import space_tokens
from geosurge.functions.timebuckets import window_start
from geosurge.functions.traffic import rounded_ratio, speed_index, traffic_class
from geosurge.operators import ingest as I
from geosurge.operators import pricing as P
from geosurge.operators import words as W
from geosurge.operators.behaviour import behaviour_messages
from geosurge.operators.snapshot import VersionedTable
from geosurge.plans.jobs import PRICING_OUTPUTS, pricing_outputs_from_classified
from geosurge.sources.files import load_lines
from geosurge.sources.workspace import written

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session chose a provider."""
    current = spark.conf.get(STATE_PROVIDER, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)


def _trigger(writer, trigger):
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def _upsert_into(table: VersionedTable):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write_version(batch, batch_id)

    return upsert


def parsed_stream_records(stream: DataFrame) -> DataFrame:
    """Ride records of a stream, parsed and then deduplicated with streaming
    state.  Parsing below the deduplication keeps later filters on plain
    columns, as in the batch jobs."""
    records = stream.where(F.col("topic").isin(*I.RIDE_TOPICS))
    return I.parse_records(records).dropDuplicates(list(I.RECORD_KEY))


def ride_window_events(stream: DataFrame, seconds: float) -> DataFrame:
    """Distinct ride records of a stream as location events with their
    event-time window."""
    events = I.events_of(parsed_stream_records(stream))
    return events.withColumn("window_start", window_start(F.col("ts"), seconds))


def start_cell_surge_stream(
    stream: DataFrame, table_path: str, checkpoint: str, seconds: float = 6, trigger="6 seconds", rejects_path: str | None = None
) -> list[StreamingQuery]:
    """Keep per-window demand and supply counts of every cell up to date in a
    keyed table; rejected records go to a quarantine folder."""
    use_rocksdb_state(stream.sparkSession)
    counts = P.cell_demand_supply(ride_window_events(stream, seconds), ["window_start"])
    table = VersionedTable(stream.sparkSession, table_path, ["window_start", "geoHash"])
    w = counts.writeStream.outputMode("update").option("checkpointLocation", os.path.join(checkpoint, "counts"))
    queries = [_trigger(w.foreachBatch(_upsert_into(table)), trigger).start()]
    if rejects_path:
        rejects = I.rejects_of(parsed_stream_records(stream))
        rw = rejects.writeStream.format("parquet").option("path", rejects_path)
        rw = rw.option("checkpointLocation", os.path.join(checkpoint, "rejects"))
        queries.append(_trigger(rw, trigger).start())
    return queries


def read_cell_surge(spark: SparkSession, table_path: str) -> DataFrame:
    counts = VersionedTable(spark, table_path, ["window_start", "geoHash"]).read()
    if counts is None:
        return spark.createDataFrame([], "window_start TIMESTAMP, geoHash STRING, num_customers BIGINT, num_drivers BIGINT, surgePriceMultiplier DOUBLE")
    return P.surge_from_counts(counts, ["window_start"])


def start_congestion_stream(stream: DataFrame, table_path: str, checkpoint: str, seconds: float = 6, trigger="6 seconds") -> StreamingQuery:
    """Keep per-window trip totals of every cell up to date in a keyed table."""
    use_rocksdb_state(stream.sparkSession)
    events = ride_window_events(stream, seconds)
    trips = I.trips_of(events).withColumn("window_start", window_start(F.col("ts"), seconds))
    totals = trips.groupBy("window_start", "geoHash").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("distanceCovered").alias("distance_km"),
        F.sum("tripDuration").alias("duration"),
    )
    table = VersionedTable(stream.sparkSession, table_path, ["window_start", "geoHash"])
    w = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(w.foreachBatch(_upsert_into(table)), trigger).start()


def read_congestion(spark: SparkSession, table_path: str) -> DataFrame:
    totals = VersionedTable(spark, table_path, ["window_start", "geoHash"]).read()
    if totals is None:
        return spark.createDataFrame([], "window_start TIMESTAMP, geoHash STRING, trips BIGINT, speedPerKM DOUBLE, trafficStatus STRING")
    r = rounded_ratio(F.col("distance_km"), F.col("duration"))
    return totals.withColumn("_r", r).select(
        "window_start", "geoHash", "trips", speed_index(F.col("_r")).alias("speedPerKM"),
        traffic_class(F.col("_r")).alias("trafficStatus"),
    )


def start_word_count_running(stream: DataFrame, table_path: str, checkpoint: str, trigger="2 seconds") -> StreamingQuery:
    """Running token counts over the whole stream, upserted by word."""
    use_rocksdb_state(stream.sparkSession)
    lines = stream.dropDuplicates(list(W.WORD_KEY))
    counts = lines.select(F.explode(space_tokens(F.col("value"))).alias("word")).groupBy("word").count()
    table = VersionedTable(stream.sparkSession, table_path, ["word"])
    w = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(w.foreachBatch(_upsert_into(table)), trigger).start()


def read_word_counts(spark: SparkSession, table_path: str) -> DataFrame:
    t = VersionedTable(spark, table_path, ["word"]).read()
    if t is None:
        return spark.createDataFrame([], "word STRING, count BIGINT")
    return t.select("word", "count")


def start_word_count_per_batch(
    stream: DataFrame, out_path: str, checkpoint: str, trigger="2 seconds", deduplicate: bool = True
) -> StreamingQuery:
    """Token counts of each micro-batch alone (not cumulative), written as
    ``batch_id=<n>`` folders that a replayed batch overwrites.

    ``deduplicate`` drops records that an earlier batch had, which keeps the key of
    every record in the state store; without it only copies within a batch go.
    """
    use_rocksdb_state(stream.sparkSession)
    lines = stream.dropDuplicates(list(W.WORD_KEY)) if deduplicate else stream

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        toks = batch.dropDuplicates(list(W.WORD_KEY)).select(F.explode(space_tokens(F.col("value"))).alias("word"))
        W.word_count(toks).write.mode("overwrite").parquet(os.path.join(out_path, f"batch_id={batch_id}"))

    w = lines.writeStream.option("checkpointLocation", checkpoint)
    return _trigger(w.foreachBatch(per_batch), trigger).start()


def start_pricing_stream(
    stream: DataFrame, behaviour_source, out_path: str, checkpoint: str, trigger="6 seconds", sinks=(), deduplicate: bool = True
) -> StreamingQuery:
    """Run the pricing outputs on every micro-batch of the ride topics.

    The batch is parsed and written once and feeds all five outputs; the lookup
    table is read afresh for each batch (``behaviour_source`` is a function of the
    session returning it).  Outputs go to ``<out>/<name>/batch_id=<n>`` and a
    replayed batch overwrites its own folders.  One stamp per batch.

    Every output, and the messages made from ``latest_behaviour`` as
    ``behaviour_messages``, is then handed to each of ``sinks`` with the batch's
    number (see ``sources.sinks``), which makes a replayed batch replace its rows
    there.  ``deduplicate`` is as in ``start_word_count_per_batch``.
    """
    use_rocksdb_state(stream.sparkSession)
    records = stream.where(F.col("topic").isin(*I.RIDE_TOPICS))
    if deduplicate:
        records = records.dropDuplicates(list(I.RECORD_KEY))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with written(I.classify_records(batch), behaviour_source(spark)) as (classified, behaviour):
            outs = pricing_outputs_from_classified(classified, behaviour, dt.datetime.now(dt.timezone.utc))
            stored = {}
            for name in PRICING_OUTPUTS:
                path = os.path.join(out_path, name, f"batch_id={batch_id}")
                outs[name].write.mode("overwrite").parquet(path)
                stored[name] = spark.read.schema(outs[name].schema).parquet(path)
        stored["behaviour_messages"] = behaviour_messages(stored["latest_behaviour"])
        for sink in sinks:
            for name, rows in stored.items():
                sink.replace(name, rows, batch_id)

    w = records.writeStream.option("checkpointLocation", checkpoint)
    return _trigger(w.foreachBatch(per_batch), trigger).start()


def start_feed_loader(
    spark: SparkSession, folder: str, topic: str, out_path: str, checkpoint: str,
    trigger="6 seconds", brokers: str | None = None,
) -> StreamingQuery:
    """Publish every line of new producer files in ``folder`` as a message of
    ``topic``: to Kafka with ``brokers``, otherwise into an envelope folder.

    The file source records which files it has read in the checkpoint, so a
    restart does not send a file again.
    """
    lines = load_lines(spark, folder, topic, streaming=True)
    if brokers:
        w = lines.selectExpr("CAST(NULL AS STRING) AS key", "value").writeStream.format("kafka")
        w = w.option("kafka.bootstrap.servers", brokers).option("topic", topic)
    else:
        w = lines.writeStream.format("parquet").option("path", out_path)
    return _trigger(w.option("checkpointLocation", checkpoint), trigger).start()
