"""From landed ride records to typed location events and trips.

A record is ``topic, partition_id, msg_offset, ts, value``.  Its value is split
into fields at commas (after dropping trailing commas).  Records of the two
ride topics are classified once:

* ``filtered`` - NULL or empty value, or fewer than two fields.  Dropped
  silently.
* ``rejected`` - field 1 is not a ``lat:lon`` point of two finite numbers.
  Kept apart with stage ``location``.
* ``event`` - a location event with its geohash-6 cell.

Supply events with at least five fields are trip reports.  Their fields 2 and
3 must be points too; otherwise the report is rejected with stage ``trip`` but
still counts as supply.  Bad input never stops a job.

Every record is parsed completely - location, cell, trip endpoints, duration
and distance - and only then reduced to one row per record key.  The
deduplicating aggregate is where the optimizer stops pushing filters, so the
filters of later steps (``status = 'event'``, ``is_trip``, a topic) test plain
columns instead of repeating the parse.  Columns a job does not use are pruned
before they are computed.  Where counts are joined back onto events, both
branches read the same pruned records, so Spark reuses one deduplication
shuffle (and the scan and parse beneath it); runs that produce several
outputs materialize the parsed records once instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosurge.functions.distance import great_circle_km, whole_km
from geosurge.functions.geohash import PRECISION, axis_bits, axis_index_once, cell_text
from geosurge.functions.parsing import decimal_number, field, finite, message_fields, point_parts
from geosurge.sources.files import DEMAND_TOPIC, SUPPLY_TOPIC

RIDE_TOPICS = (DEMAND_TOPIC, SUPPLY_TOPIC)
RECORD_KEY = ("topic", "partition_id", "msg_offset")

FILTERED = "filtered"
REJECTED = "rejected"
EVENT = "event"

STAGE_LOCATION = "location"
STAGE_TRIP = "trip"


def distinct_records(records: DataFrame, key=RECORD_KEY) -> DataFrame:
    """One row per record key.  Re-landed copies are identical, so any copy
    will do; the map side drops copies before the shuffle."""
    return records.dropDuplicates(list(key))


_POINTS = ("point", "src", "dst")


def parse_records(records: DataFrame) -> DataFrame:
    """Add every parsed column to each record (no rows are dropped).

    ``records`` needs ``topic`` and ``value``.  Adds ``kind`` (the topic),
    ``n_fields``, ``id``, ``location``, ``lat``, ``lon``,
    ``status``, ``geoHash``, and for trip reports ``trip_candidate``,
    ``src_ok``, ``dst_ok``, ``is_trip``, ``sourceLocation``,
    ``destinationLocation``, ``tripDuration``, ``distanceKm`` and
    ``distanceCovered``.

    The parse is a short chain of projections in which every step refers to
    the previous step's columns at most a couple of times, so generated code
    stays small and no text is split or matched twice.
    """
    base = list(records.columns)
    col = F.col
    # 1. fields
    df = records.withColumns(
        {"kind": col("topic"), "fields": F.when(col("value").isNotNull(), message_fields(col("value")))}
    )
    # 2. field texts
    n = F.coalesce(F.size("fields"), F.lit(0))
    cand = (col("kind") == SUPPLY_TOPIC) & (n >= 5)
    df = df.withColumns(
        {
            "n_fields": n,
            "id": field(col("fields"), 0),
            "location": F.when(n >= 2, field(col("fields"), 1)),
            "trip_candidate": cand,
            "sourceLocation": F.when(cand, field(col("fields"), 2)),
            "destinationLocation": F.when(cand, field(col("fields"), 3)),
            "_dur": F.when(cand, field(col("fields"), 4)),
        }
    )
    # 3. point parts
    text = {"point": "location", "src": "sourceLocation", "dst": "destinationLocation"}
    df = df.withColumns({f"_{p}_parts": point_parts(col(t)) for p, t in text.items()})
    # 4. numbers
    nums = {
        f"_{p}_{a}": decimal_number(F.get(col(f"_{p}_parts"), i)) for p in _POINTS for i, a in enumerate(("lat", "lon"))
    }
    nums["_dur_d"] = decimal_number(col("_dur"))
    df = df.withColumns(nums)
    # 5. finite numbers
    df = df.withColumns({k: finite(col(k)) for k in nums})
    # 6. point validity and status
    ok = {f"{p}_ok": col(f"_{p}_lat").isNotNull() & col(f"_{p}_lon").isNotNull() for p in _POINTS}
    status = (
        F.when(col("n_fields") < 2, F.lit(FILTERED))
        .when(~(col("_point_lat").isNotNull() & col("_point_lon").isNotNull()), F.lit(REJECTED))
        .otherwise(F.lit(EVENT))
    )
    df = df.withColumns({**ok, "status": status, "tripDuration": col("_dur_d")})
    # 7. coordinates, trip flag, cell indexes
    is_trip = (col("status") == EVENT) & col("trip_candidate") & col("src_ok") & col("dst_ok")
    lon_bits, lat_bits = axis_bits(PRECISION)
    df = df.withColumns(
        {
            "lat": F.when(col("point_ok"), col("_point_lat")),
            "lon": F.when(col("point_ok"), col("_point_lon")),
            "is_trip": is_trip,
            "_ilon": F.when(col("point_ok"), axis_index_once(col("_point_lon"), 180.0, lon_bits)),
            "_ilat": F.when(col("point_ok"), axis_index_once(col("_point_lat"), 90.0, lat_bits)),
        }
    )
    # 8. distance and cell text
    km = great_circle_km(col("_src_lat"), col("_src_lon"), col("_dst_lat"), col("_dst_lon"))
    df = df.withColumns(
        {
            "distanceKm": F.when(col("is_trip"), km),
            "geoHash": F.when(col("point_ok"), cell_text(col("_ilon"), col("_ilat"), PRECISION)),
        }
    )
    # 9. whole kilometres, and only the public columns
    out = [
        *base, "kind", "n_fields", "id", "location", "lat", "lon", "status", "geoHash",
        "trip_candidate", "src_ok", "dst_ok", "is_trip", "sourceLocation", "destinationLocation",
        "tripDuration", "distanceKm",
    ]
    return df.select(*[col(c) for c in out], whole_km(col("distanceKm")).alias("distanceCovered"))


def classify_records(records: DataFrame, key=RECORD_KEY, copies: str | None = None) -> DataFrame:
    """Parse records and keep one row per ``key`` (all copies of a key are
    identical).  Columns other than the key are carried by ``first``; with
    ``copies``, that column counts the rows that shared the key."""
    parsed = parse_records(records)
    payload = [c for c in parsed.columns if c not in key]
    extra = [F.count(F.lit(1)).alias(copies)] if copies else []
    return parsed.groupBy(*key).agg(*[F.first(c).alias(c) for c in payload], *extra)


def ride_records(records: DataFrame, topics: tuple[str, ...] = tuple(RIDE_TOPICS)) -> DataFrame:
    """Records of the ride topics, or of one (the filter reaches the scan)."""
    return records.where(F.col("topic").isin(*topics))


def classified_rides(records: DataFrame, topics: tuple[str, ...] = tuple(RIDE_TOPICS)) -> DataFrame:
    """Distinct ride records, parsed and classified."""
    return classify_records(ride_records(records, topics))


_POSITION = ("partition_id", "msg_offset", "ts", "file_name", "line_no")


def events_of(classified: DataFrame) -> DataFrame:
    """Location events.  Keeps ``ts``, ``value`` and the trip columns for
    later steps; record-position columns the input lacks (lines
    of files have no partition or offset) are left out."""
    extra = [c for c in _POSITION if c in classified.columns]
    trip_cols = [
        "trip_candidate", "src_ok", "dst_ok", "is_trip", "sourceLocation", "destinationLocation",
        "tripDuration", "distanceKm", "distanceCovered",
    ]
    return classified.where(F.col("status") == EVENT).select(
        F.col("kind").alias("type"), *extra, "id", "location", "lat", "lon", "geoHash",
        "n_fields", "value", *trip_cols,
    )


LOCATION_EVENT_COLUMNS = ["type", "partition_id", "msg_offset", "id", "location", "lat", "lon", "geoHash"]


def location_events(records: DataFrame, topics: tuple[str, ...] = tuple(RIDE_TOPICS)) -> DataFrame:
    """Typed location events of landed ride records (deduplicated here)."""
    return events_of(classified_rides(records, topics))


def trips_of(events: DataFrame) -> DataFrame:
    """Valid trips with whole-km distance; keeps ``ts`` for time scopes."""
    extra = [c for c in _POSITION if c in events.columns]
    return events.where(F.col("is_trip")).select(
        *extra,
        F.col("id").alias("driverId"),
        "geoHash",
        "sourceLocation",
        "destinationLocation",
        "tripDuration",
        "distanceCovered",
        "distanceKm",
    )


TRIP_COLUMNS = [
    "partition_id",
    "msg_offset",
    "driverId",
    "geoHash",
    "sourceLocation",
    "destinationLocation",
    "tripDuration",
    "distanceCovered",
]


def trips(records: DataFrame) -> DataFrame:
    """Valid trips of landed ride records (deduplicated here)."""
    return trips_of(location_events(records, (SUPPLY_TOPIC,)))


def rejects_of(classified: DataFrame) -> DataFrame:
    """Both kinds of rejects in one pass over parsed records: stage
    ``location`` for a bad field 1, stage ``trip`` for a trip report whose
    endpoints do not parse (it still counts as supply)."""
    st = F.col("status")
    stage = F.when(st == REJECTED, F.lit(STAGE_LOCATION)).when(
        (st == EVENT) & F.col("trip_candidate") & ~F.col("is_trip"), F.lit(STAGE_TRIP)
    )
    bad_src = F.when(~F.col("src_ok"), F.lit("field 2"))
    bad_dst = F.when(~F.col("dst_ok"), F.lit("field 3"))
    reason = F.when(
        st == REJECTED,
        F.concat(F.lit("field 1 is not a lat:lon point: "), F.coalesce(F.col("location"), F.lit(""))),
    ).otherwise(F.concat(F.concat_ws(" and ", bad_src, bad_dst), F.lit(" is not a lat:lon point")))
    position = [c for c in ("partition_id", "msg_offset", "file_name", "line_no") if c in classified.columns]
    out = classified.withColumn("stage", stage).where(F.col("stage").isNotNull())
    return out.select(F.col("kind").alias("topic"), *position, "value", "stage", reason.alias("reason"))


def message_rejects(records: DataFrame) -> DataFrame:
    """Records that have the right shape but cannot be parsed, with the stage
    that refused them.  ``value`` is the landed text, unchanged."""
    return rejects_of(classified_rides(records))


def demand_positions(events: DataFrame) -> DataFrame:
    return events.where(F.col("type") == DEMAND_TOPIC).select(
        "partition_id", "msg_offset", F.col("id").alias("customerId"), "geoHash"
    )


def supply_positions(events: DataFrame) -> DataFrame:
    return events.where(F.col("type") == SUPPLY_TOPIC).select(
        "partition_id", "msg_offset", F.col("id").alias("driverId"), "geoHash"
    )
