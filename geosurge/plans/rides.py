"""Parsing, pricing, behaviour and traffic jobs over the ride topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosurge.functions.stamps import high_water_mark
from geosurge.operators import behaviour as B
from geosurge.operators import dispatch as D
from geosurge.operators import ingest as I
from geosurge.operators import pricing as P
from geosurge.operators import traffic as T
from geosurge.sources.files import DEMAND_TOPIC, SUPPLY_TOPIC
from geosurge.sources.tables import read_customer_behaviour, read_ride_messages
from geosurge.sources.workspace import materialize


def run_stamp(spark: SparkSession, folder: str, as_of=None):
    """The run's ``as_of``: the given one, else the greatest record ``ts`` of
    the ride topics (reproducible across reruns)."""
    if as_of is not None:
        return as_of
    return high_water_mark(read_ride_messages(spark, folder))


def events(spark: SparkSession, folder: str, *topics: str) -> DataFrame:
    """Location events with record ``ts``, for the jobs built on them; of the given
    topics only, if any, which the scan then filters by."""
    return I.location_events(read_ride_messages(spark, folder), topics or I.RIDE_TOPICS)


def parsed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips with record ``ts``."""
    return I.trips(read_ride_messages(spark, folder))


def location_events(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per valid request or driver report, with its cell."""
    return events(spark, folder).select(*I.LOCATION_EVENT_COLUMNS)


def trip_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with the driver's cell, duration and whole-km distance."""
    return parsed_trips(spark, folder).select(*I.TRIP_COLUMNS)


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records with the stage (``location`` or ``trip``) that
    refused them."""
    return I.message_rejects(read_ride_messages(spark, folder))


def demand_positions(spark: SparkSession, folder: str) -> DataFrame:
    return I.demand_positions(events(spark, folder, DEMAND_TOPIC))


def supply_positions(spark: SparkSession, folder: str) -> DataFrame:
    return I.supply_positions(events(spark, folder, SUPPLY_TOPIC))


def cell_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.cell_message_counts(events(spark, folder))


def location_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The cell of every distinct location text of a valid event."""
    ev = events(spark, folder)
    return ev.groupBy("location").agg(F.first("lat").alias("lat"), F.first("lon").alias("lon"), F.first("geoHash").alias("geoHash"))


def trip_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded great-circle length of every valid trip."""
    return parsed_trips(spark, folder).select("partition_id", "msg_offset", "distanceKm")


def surge_pricing(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Every valid request with its cell's counts and surge multiplier, the
    whole input as one batch."""
    return P.surge_pricing(events(spark, folder), run_stamp(spark, folder, as_of))


def latest_behaviour(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Every priced request with its customer's newest behaviour rows."""
    requests = B.requests_of(events(spark, folder, DEMAND_TOPIC), run_stamp(spark, folder, as_of))
    return B.latest_behaviour(requests, read_customer_behaviour(spark, folder))


def behaviour_messages(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Latest-behaviour rows as keyed messages (key customer, value search
    history)."""
    return B.behaviour_messages(latest_behaviour(spark, folder, as_of))


def trip_traffic(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Every valid trip with its cell's speed index and traffic class."""
    return T.trip_traffic(materialize(parsed_trips(spark, folder)), run_stamp(spark, folder, as_of))


def cell_congestion(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """One traffic class per cell with a trip."""
    return T.cell_congestion(parsed_trips(spark, folder), run_stamp(spark, folder, as_of))


def latest_behaviour_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return B.latest_behaviour_snapshot(read_customer_behaviour(spark, folder))


def search_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return B.search_term_counts(read_customer_behaviour(spark, folder))


def behaviour_quality(spark: SparkSession, folder: str) -> DataFrame:
    return B.behaviour_quality(read_customer_behaviour(spark, folder))


def cell_search_interest(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The search phrases that most customers of each cell have."""
    return B.cell_search_interest(events(spark, folder, DEMAND_TOPIC), read_customer_behaviour(spark, folder), k)


def nearest_driver(spark: SparkSession, folder: str, max_age_minutes: float = 10, max_km: float = 5) -> DataFrame:
    """The driver nearest to each request at its time."""
    return D.nearest_driver(events(spark, folder), max_age_minutes, max_km)


def driver_position_jumps(spark: SparkSession, folder: str, max_kmh: float = 200) -> DataFrame:
    """Driver reports too far from the one before to be real."""
    return D.driver_position_jumps(events(spark, folder, SUPPLY_TOPIC), max_kmh)


def trip_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips between each pair of cells."""
    return D.trip_flows(parsed_trips(spark, folder))


def shareable_trips(spark: SparkSession, folder: str, max_minutes: float = 10, max_km: float = 1) -> DataFrame:
    """How many other trips each trip could have shared a car with."""
    return D.shareable_trips(parsed_trips(spark, folder), max_minutes, max_km)
