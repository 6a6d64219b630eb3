"""Jobs over the producers' input files (landed as ``feed_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geosurge.operators import feeds as Fd
from geosurge.operators import ingest as I
from geosurge.operators import pricing as P
from geosurge.sources.files import DEMAND_TOPIC, SUPPLY_TOPIC, load_lines
from geosurge.sources.tables import read_feed_files


def load_feed_files(spark: SparkSession, folder: str, load_time=None) -> DataFrame:
    """One unchanged topic message per distinct file line."""
    return Fd.load_feed_files(read_feed_files(spark, folder), load_time)


def feed_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return Fd.feed_file_audit(read_feed_files(spark, folder))


def surge_from_files(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Surge pricing straight from the files, all files as one batch."""
    return P.surge_pricing(Fd.feed_events(read_feed_files(spark, folder)), as_of)


def traffic_from_files(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return Fd.traffic_from_feed(read_feed_files(spark, folder), as_of)


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return Fd.feed_rejects(read_feed_files(spark, folder))


def text_folder_messages(spark: SparkSession, demand_path: str | None, supply_path: str | None) -> DataFrame:
    """Producer input folders read as text lines: one message per line of
    every file, tagged with the topic its folder feeds."""
    parts = []
    if demand_path:
        parts.append(load_lines(spark, demand_path, DEMAND_TOPIC))
    if supply_path:
        parts.append(load_lines(spark, supply_path, SUPPLY_TOPIC))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def surge_from_text_folders(spark: SparkSession, demand_path: str, supply_path: str, as_of=None) -> DataFrame:
    """Surge pricing over folders of producer text files, all lines as one
    batch (line positions are not known here, so every line counts)."""
    msgs = text_folder_messages(spark, demand_path, supply_path)
    return P.surge_pricing(I.events_of(I.classify_records(msgs, ("file_name", "line_id"))), as_of)
