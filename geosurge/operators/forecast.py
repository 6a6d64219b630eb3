"""Next-hour demand forecast per geohash cell.

The forecast blends two views of a cell's hourly history: the mean of the same
hour of day over the past days (daily seasonality, zeros included) and the
recent level, an exponentially weighted mean of the last hours.  Supply is
forecast the same way, giving an expected multiplier.  Everything is an
aggregate over (cell, hour) counts, so the cost grows with cells x hours,
not with events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosurge.functions.surge import surge_multiplier
from geosurge.functions.timebuckets import MICROS_PER_HOUR, hour_start
from geosurge.operators import pricing as P


def forecast_next_hour(
    events: DataFrame,
    target_hour: dt.datetime,
    first_hour: dt.datetime,
    recent_hours: int = 3,
    decay: float = 0.5,
    seasonal_weight: float = 0.5,
) -> DataFrame:
    """Forecast demand and supply of every cell for ``target_hour`` from the
    hours before it (``first_hour`` is the first hour of history)."""
    target = target_hour.astimezone(dt.timezone.utc)
    hist = events.withColumn("hour_start", hour_start(F.col("ts"))).where(F.col("hour_start") < F.lit(target))
    hourly = P.cell_demand_supply(hist, ["hour_start"])
    t_us = int(target.timestamp() * 1_000_000)
    age = (F.lit(t_us) - F.unix_micros("hour_start")) / F.lit(MICROS_PER_HOUR)  # 1 = previous hour
    days = max(1, int((target - first_hour.astimezone(dt.timezone.utc)).total_seconds() // 86_400))
    same_hour = (age % 24) == 0
    recent = age <= recent_hours
    weights = [decay ** (k - 1) for k in range(1, recent_hours + 1)]
    wsum = sum(weights)
    w = F.pow(F.lit(decay), age - 1) / F.lit(wsum)
    agg = hourly.groupBy("geoHash").agg(
        (F.sum(F.when(same_hour, F.col("demand")).otherwise(0)) / F.lit(days)).alias("_sd"),
        (F.sum(F.when(same_hour, F.col("supply")).otherwise(0)) / F.lit(days)).alias("_ss"),
        F.sum(F.when(recent, F.col("demand") * w).otherwise(0)).alias("_rd"),
        F.sum(F.when(recent, F.col("supply") * w).otherwise(0)).alias("_rs"),
        F.count(F.lit(1)).alias("history_hours"),
    )
    a = F.lit(seasonal_weight)
    fd = a * F.col("_sd") + (1 - a) * F.col("_rd")
    fs = a * F.col("_ss") + (1 - a) * F.col("_rs")
    out = agg.select("geoHash", fd.alias("forecast_requests"), fs.alias("forecast_supply"), "history_hours")
    return out.select(
        "geoHash",
        F.lit(target).cast("timestamp").alias("forecast_hour"),
        "forecast_requests",
        "forecast_supply",
        surge_multiplier(F.col("forecast_requests"), F.col("forecast_supply")).alias("forecast_multiplier"),
        "history_hours",
    )
