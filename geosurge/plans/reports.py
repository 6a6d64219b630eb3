"""Report jobs over the ride topics and the behaviour table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosurge.functions.timebuckets import window_start
from geosurge.operators import ingest as I
from geosurge.operators import pricing as P
from geosurge.operators import reports as Rp
from geosurge.operators import traffic as T
from geosurge.operators import windows as W
from geosurge.operators.dispatch import driver_idle_time as driver_idle
from geosurge.plans.rides import events, parsed_trips
from geosurge.sources.files import DEMAND_TOPIC, SUPPLY_TOPIC
from geosurge.sources.kafka import write_topic
from geosurge.sources.tables import read_customer_behaviour, read_ride_messages
from geosurge.sources.workspace import materialize


def cell_surge_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return Rp.cell_surge_hourly(events(spark, folder))


def surge_hotspots_topk(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return Rp.surge_hotspots_topk(cell_surge_hourly(spark, folder), k)


def unmet_demand_cells(spark: SparkSession, folder: str) -> DataFrame:
    return Rp.one_sided_cells(Rp.with_hour(events(spark, folder)), "demand")


def supply_only_cells(spark: SparkSession, folder: str) -> DataFrame:
    return Rp.one_sided_cells(Rp.with_hour(events(spark, folder)), "supply")


def customer_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Rp.customer_request_counts(events(spark, folder, DEMAND_TOPIC))


def customer_surge_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return Rp.customer_surge_exposure(events(spark, folder))


def unmatched_requests(spark: SparkSession, folder: str) -> DataFrame:
    return Rp.unmatched_requests(events(spark, folder, DEMAND_TOPIC), read_customer_behaviour(spark, folder))


def driver_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Rp.driver_trip_summary(parsed_trips(spark, folder))


def latest_driver_positions(spark: SparkSession, folder: str) -> DataFrame:
    return Rp.latest_driver_positions(events(spark, folder, SUPPLY_TOPIC))


def distinct_customers_per_cell(spark: SparkSession, folder: str) -> DataFrame:
    return Rp.distinct_customers_per_cell(events(spark, folder, DEMAND_TOPIC))


def approx_distinct_customers_per_cell(spark: SparkSession, folder: str) -> DataFrame:
    return Rp.approx_distinct_per_cell(events(spark, folder, DEMAND_TOPIC), DEMAND_TOPIC, "requests", "customers_estimate")


def approx_distinct_drivers_per_cell(spark: SparkSession, folder: str) -> DataFrame:
    return Rp.approx_distinct_per_cell(events(spark, folder, SUPPLY_TOPIC), SUPPLY_TOPIC, "reports", "drivers_estimate")


def surge_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return Rp.surge_quantiles(events(spark, folder))


def trip_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return Rp.trip_distance_quantiles(parsed_trips(spark, folder))


def driver_cell_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return Rp.driver_cell_coverage(events(spark, folder, SUPPLY_TOPIC))


def cell_counts_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return Rp.cell_counts_rollup(events(spark, folder))


def message_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    return Rp.message_quality_daily(I.classified_rides(read_ride_messages(spark, folder)))


def late_messages(spark: SparkSession, folder: str, threshold_seconds: float = 6.0) -> DataFrame:
    records = I.distinct_records(read_ride_messages(spark, folder))
    return Rp.late_messages(records, threshold_seconds)


def driver_sessions(spark: SparkSession, folder: str, gap_minutes: float = 30.0) -> DataFrame:
    return Rp.driver_sessions(events(spark, folder, SUPPLY_TOPIC), gap_minutes)


def driver_idle_time(spark: SparkSession, folder: str, gap_minutes: float = 30.0) -> DataFrame:
    """Minutes between the sessions of each driver, by day."""
    return driver_idle(driver_sessions(spark, folder, gap_minutes))


def congestion_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = Rp.with_day(parsed_trips(spark, folder))
    return T.cell_traffic(t, ["day"]).select(
        "day", "geoHash", "trips", "distance_km", "duration", "speedPerKM", "trafficStatus"
    )


def hourly_cell_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return T.cell_traffic(Rp.with_hour(parsed_trips(spark, folder)), ["hour_start"])


def congestion_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return Rp.congestion_transitions(hourly_cell_traffic(spark, folder))


def trip_duration_regression(spark: SparkSession, folder: str) -> DataFrame:
    return Rp.trip_duration_regression(parsed_trips(spark, folder))


# Event-time windows: the reproducible form of micro-batches.


def windowed_events(spark: SparkSession, folder: str, seconds: float = 6) -> DataFrame:
    return events(spark, folder).withColumn("window_start", window_start(F.col("ts"), seconds))


def surge_windowed(spark: SparkSession, folder: str, seconds: float = 6) -> DataFrame:
    return P.cell_surge(windowed_events(spark, folder, seconds), ["window_start"])


def surge_pricing_windowed(spark: SparkSession, folder: str, seconds: float = 6) -> DataFrame:
    return W.surge_pricing_windowed(windowed_events(spark, folder, seconds))


def windowed_trips(spark: SparkSession, folder: str, seconds: float = 6) -> DataFrame:
    return parsed_trips(spark, folder).withColumn("window_start", window_start(F.col("ts"), seconds))


def trip_traffic_windowed(spark: SparkSession, folder: str, seconds: float = 6) -> DataFrame:
    return W.trip_traffic_windowed(materialize(windowed_trips(spark, folder, seconds)))


def congestion_windowed(spark: SparkSession, folder: str, seconds: float = 6) -> DataFrame:
    return W.congestion_windowed(windowed_trips(spark, folder, seconds))


def peak_surge_per_cell(spark: SparkSession, folder: str) -> DataFrame:
    return Rp.peak_surge_per_cell(surge_windowed(spark, folder))


def surge_alerts(spark: SparkSession, folder: str, threshold: float = 2.0) -> DataFrame:
    return Rp.surge_alerts(surge_windowed(spark, folder), threshold)


def surge_sliding(spark: SparkSession, folder: str, length_seconds: float = 60, slide_seconds: float = 6) -> DataFrame:
    return Rp.sliding_surge(events(spark, folder), length_seconds, slide_seconds)


def publish_surge_alerts(
    spark: SparkSession, folder: str, threshold: float = 2.0, brokers: str | None = None,
    topic: str = "surgealerts", out_path: str | None = None,
) -> DataFrame:
    """Publish surge alerts as keyed messages (key = cell, value = the alert
    as JSON) to a topic, or append them to a Parquet folder; returns them."""
    alerts = surge_alerts(spark, folder, threshold)
    if brokers:
        msgs = alerts.select(F.col("geoHash").alias("key"), F.to_json(F.struct(*alerts.columns)).alias("value"))
        write_topic(msgs, brokers, topic)
    if out_path:
        alerts.write.mode("append").parquet(out_path)
    return alerts
