"""Surge and traffic per event-time window: the reproducible form of micro-batches.

Inputs are events or trips with their ``window_start``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosurge.operators import pricing as P
from geosurge.operators import traffic as T

SCOPE = ("window_start",)


def surge_pricing_windowed(events: DataFrame) -> DataFrame:
    """Each request with its cell's counts and multiplier in its window."""
    return P.priced_requests(events, SCOPE).select(
        "partition_id", "msg_offset", "window_start", "geoHash",
        F.col("id").alias("customerID"), F.col("location").alias("customerLocation"),
        "num_customers", "num_drivers", "surgePriceMultiplier",
    )


def trip_traffic_windowed(trips: DataFrame) -> DataFrame:
    """Each trip with its cell's speed index and class in its window."""
    return T.trips_with_cell_traffic(trips, SCOPE).select(
        "partition_id", "msg_offset", "window_start", "geoHash", "driverId",
        "distanceCovered", "tripDuration", "speedPerKM", "trafficStatus",
    )


def congestion_windowed(trips: DataFrame) -> DataFrame:
    """One speed index and class per cell and window with a trip."""
    return T.cell_traffic(trips, SCOPE).select("window_start", "geoHash", "trips", "speedPerKM", "trafficStatus")
