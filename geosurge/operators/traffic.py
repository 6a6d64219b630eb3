"""Trip traffic: speed index and congestion class per geohash cell.

A cell's speed index is a ratio of sums over its trips, so it is computed by
one aggregate per cell (partial aggregation keeps a busy cell cheap) rather
than a window that would hold the whole cell in one task.  Trip-level output
joins the per-cell result back onto the trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosurge.functions.stamps import stamp_columns
from geosurge.operators.pricing import present
from geosurge.functions.traffic import rounded_ratio, speed_index, traffic_class


def cell_traffic(
    trips: DataFrame, scope: Sequence[str] = (), heavy_max: float = 0.3, medium_max: float = 0.6,
    shared: Sequence[str] = (),
) -> DataFrame:
    """Per scope and cell: ``trips``, ``distance_km``, ``duration``,
    ``speedPerKM`` and ``trafficStatus``.  ``shared`` names detail columns
    the trip count also tests (see ``pricing.present``)."""
    agg = trips.groupBy(*scope, "geoHash").agg(
        F.count_if(present(shared)).alias("trips"),
        F.sum("distanceCovered").alias("distance_km"),
        F.sum("tripDuration").alias("duration"),
    )
    ratio = rounded_ratio(F.col("distance_km"), F.col("duration"))
    return agg.withColumn("_ratio", ratio).select(
        *scope,
        "geoHash",
        "trips",
        "distance_km",
        "duration",
        speed_index(F.col("_ratio")).alias("speedPerKM"),
        traffic_class(F.col("_ratio"), heavy_max, medium_max).alias("trafficStatus"),
    )


TRIP_TRAFFIC_COLUMNS = [
    "destinationLocation",
    "distanceCovered",
    "driverId",
    "geoHash",
    "sourceLocation",
    "tripDuration",
    "speedPerKM",
    "trafficStatus",
    "measuredTimestamp",
    "asOfDate",
]


def trips_with_cell_traffic(trips: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    shared = ("driverId", "sourceLocation", "destinationLocation")
    cells = cell_traffic(trips, scope, shared=shared).select(*scope, "geoHash", "speedPerKM", "trafficStatus")
    return trips.join(cells, [*scope, "geoHash"], "inner")


def trip_traffic(trips: DataFrame, as_of=None) -> DataFrame:
    """One row per trip with its cell's speed index and class."""
    ts, day = stamp_columns(as_of)
    return trips_with_cell_traffic(trips).select(
        "destinationLocation",
        "distanceCovered",
        "driverId",
        "geoHash",
        "sourceLocation",
        "tripDuration",
        "speedPerKM",
        "trafficStatus",
        ts.alias("measuredTimestamp"),
        day.alias("asOfDate"),
    )


def cell_congestion(trips: DataFrame, as_of=None) -> DataFrame:
    """One traffic class per cell that has a trip."""
    ts, day = stamp_columns(as_of)
    return cell_traffic(trips).select(
        "geoHash", "trafficStatus", ts.alias("measuredTimestamp"), day.alias("asOfDate")
    )
