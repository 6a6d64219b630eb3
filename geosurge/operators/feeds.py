"""Producer input files as topic messages.

The producers sent each line of a demand or supply text file as one message,
unchanged.  Here the landed lines become an envelope directly: the topic comes
from the file's folder, a file delivered twice under the same name is loaded
once, and every line - blank, header, byte-order mark or trailing carriage
return included - is one message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosurge.functions.stamps import stamp_columns
from geosurge.operators import ingest as I
from geosurge.operators import traffic as T
from geosurge.sources.files import SUPPLY_TOPIC, topic_of_file

LINE_KEY = ("file_name", "line_no")


def feed_lines(feed: DataFrame) -> DataFrame:
    """One parsed row per distinct (file_name, line_no) of a producer folder,
    with ``topic``, ``value`` and ``copies`` (how many deliveries carried it).

    Deliveries of one file are identical, so any copy will do.  Lines are
    parsed before they are reduced, as ride records are, so later filters
    test plain columns.
    """
    lines = feed.select(
        "file_name", "line_no", topic_of_file(F.col("file_name")).alias("topic"), F.col("line").alias("value")
    ).where(F.col("topic").isNotNull())
    return I.classify_records(lines, LINE_KEY, copies="copies")


def load_feed_files(feed: DataFrame, load_time=None) -> DataFrame:
    """Envelope messages of the producers' files; ``ts`` is the load time."""
    ts, _ = stamp_columns(load_time)
    return feed_lines(feed).select("topic", "value", ts.alias("ts"), "file_name", "line_no")


def feed_file_audit(feed: DataFrame) -> DataFrame:
    """Per file: lines, deliveries, and how its lines were classified."""
    c = feed_lines(feed)
    st = F.col("status")
    return c.groupBy("file_name").agg(
        F.first("topic").alias("topic"),
        F.count(F.lit(1)).alias("lines"),
        F.max("copies").alias("deliveries"),
        F.count_if(st == I.FILTERED).alias("filtered"),
        F.count_if(st == I.REJECTED).alias("rejected"),
        F.count_if(st == I.EVENT).alias("events"),
        F.count_if(F.col("is_trip")).alias("trips"),
    )


def feed_events(feed: DataFrame) -> DataFrame:
    return I.events_of(feed_lines(feed))


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Quarantined lines: ``file_name, line_no, value, stage, reason``."""
    return I.rejects_of(feed_lines(feed))


def traffic_of_lines(lines: DataFrame, as_of=None) -> DataFrame:
    """Cell congestion of the trips in parsed lines, all taken as one batch."""
    trips = I.trips_of(I.events_of(lines.where(F.col("topic") == SUPPLY_TOPIC)))
    ts, day = stamp_columns(as_of)
    return T.cell_traffic(trips).select(
        "geoHash", "trips", "speedPerKM", "trafficStatus", ts.alias("measuredTimestamp"), day.alias("asOfDate")
    )


def traffic_from_feed(feed: DataFrame, as_of=None) -> DataFrame:
    """Cell congestion of the supply files' trips, all files as one batch."""
    return traffic_of_lines(feed_lines(feed), as_of)
