"""Analytic reports over location events and trips.

Every report here is a grouped aggregate, a small join of aggregates, or a
window over keys whose size is bounded by time (hours of a cell, buckets of a
driver) rather than by data volume.  Hot cells, customers, drivers and topic
partitions are shrunk by map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geosurge.functions.surge import surge_multiplier
from geosurge.functions.timebuckets import MICROS_PER_SECOND, floor_to, hour_start, utc_day
from geosurge.operators import pricing as P
from geosurge.sources.files import DEMAND_TOPIC, SUPPLY_TOPIC


def with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_start", hour_start(F.col("ts")))


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_day(F.col("ts")))


def cell_surge_hourly(events: DataFrame) -> DataFrame:
    """Demand, supply and multiplier per (hour_start, geoHash) with demand."""
    return P.cell_surge(with_hour(events), ["hour_start"])


def top_per_group(df: DataFrame, group: str, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of each group by ``order`` with their 1-based rank.

    The window holds one group (an hour's cells), whose size is bounded by the
    number of cells, not by the number of events.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def surge_hotspots_topk(hourly: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_per_group(
        hourly,
        "hour_start",
        [F.desc("surgePriceMultiplier"), F.desc("num_customers"), F.asc("geoHash")],
        k,
    )
    return ranked.select("hour_start", "rank", "geoHash", "num_customers", "num_drivers", "surgePriceMultiplier")


def one_sided_cells(events: DataFrame, side: str, scope: Sequence[str] = ("hour_start",)) -> DataFrame:
    """Scope-cells with events of only one side: ``side='demand'`` gives
    unmet demand (requests, customers), ``'supply'`` idle supply (reports,
    drivers).  Distinct ids are exact text.

    Events are first counted per (scope, cell, type, id), so a frequent id
    collapses on the map side, and the distinct ids of each side are then
    plain conditional counts; no row expansion for two distinct counts.
    """
    per = events.groupBy(*scope, "geoHash", "type", "id").agg(F.count(F.lit(1)).alias("n"))
    is_d = F.col("type") == DEMAND_TOPIC
    is_s = F.col("type") == SUPPLY_TOPIC
    agg = per.groupBy(*scope, "geoHash").agg(
        F.sum(F.when(is_d, F.col("n")).otherwise(F.lit(0))).alias("d"),
        F.sum(F.when(is_s, F.col("n")).otherwise(F.lit(0))).alias("s"),
        F.count_if(is_d).alias("d_ids"),
        F.count_if(is_s).alias("s_ids"),
    )
    if side == "demand":
        return agg.where((F.col("d") > 0) & (F.col("s") == 0)).select(
            *scope, "geoHash", F.col("d").alias("requests"), F.col("d_ids").alias("customers")
        )
    return agg.where((F.col("s") > 0) & (F.col("d") == 0)).select(
        *scope, "geoHash", F.col("s").alias("reports"), F.col("s_ids").alias("drivers")
    )


def customer_request_counts(events: DataFrame) -> DataFrame:
    d = events.where(F.col("type") == DEMAND_TOPIC)
    return d.groupBy(F.col("id").alias("customerID")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("geoHash").alias("cells"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def customer_surge_exposure(events: DataFrame) -> DataFrame:
    """Mean and greatest hourly cell multiplier met by each customer.

    Requests are first counted per (customer, hour, cell), so the join with
    the hourly cell table carries one row per distinct combination rather than
    one per request; the mean is then a weighted mean.
    """
    ev = with_hour(events)
    # The counts also test ``id`` so both branches share one scan (see
    # ``pricing.present``).
    hourly = P.cell_surge(ev, ["hour_start"], shared=("id",))
    per = (
        ev.where(F.col("type") == DEMAND_TOPIC)
        .groupBy(F.col("id").alias("customerID"), "hour_start", "geoHash")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    j = per.join(hourly, ["hour_start", "geoHash"], "inner")
    return j.groupBy("customerID").agg(
        F.sum("n").alias("requests"),
        (F.sum(F.col("n") * F.col("surgePriceMultiplier")) / F.sum("n")).alias("avg_multiplier"),
        F.max("surgePriceMultiplier").alias("max_multiplier"),
        F.sum(F.when(F.col("num_drivers").isNull(), F.col("n")).otherwise(F.lit(0))).cast("long").alias("no_supply_requests"),
    )


def unmatched_requests(events: DataFrame, behaviour: DataFrame) -> DataFrame:
    """Customers with requests but no behaviour row of exactly their id."""
    req = events.where(F.col("type") == DEMAND_TOPIC).groupBy(F.col("id").alias("customerID")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    known = behaviour.where(F.col("customerId").isNotNull()).select(F.col("customerId").alias("customerID")).distinct()
    return req.join(known, "customerID", "left_anti")


def driver_trip_summary(trips: DataFrame) -> DataFrame:
    return trips.groupBy("driverId").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("distanceCovered").alias("distance_km"),
        F.sum("tripDuration").alias("duration"),
        F.count_if(F.col("tripDuration").isNull()).alias("missing_duration"),
        F.count_distinct("geoHash").alias("cells"),
    )


def latest_driver_positions(events: DataFrame) -> DataFrame:
    """Newest report of each driver: greatest (ts, partition_id, msg_offset).

    ``max_by`` is a partial aggregate, so a very active driver is reduced on
    the map side instead of sorted in one task.
    """
    s = events.where(F.col("type") == SUPPLY_TOPIC)
    order = F.struct("ts", "partition_id", "msg_offset")
    row = F.struct("ts", "location", "geoHash", "partition_id", "msg_offset")
    latest = s.groupBy(F.col("id").alias("driverId")).agg(F.max_by(row, order).alias("r"))
    return latest.select("driverId", "r.ts", "r.location", "r.geoHash", "r.partition_id", "r.msg_offset")


POSITION_COLUMNS = ["driverId", "ts", "location", "geoHash", "partition_id", "msg_offset"]


def merge_driver_positions(table, events: DataFrame, version: int) -> None:
    """Upsert the newest position of every driver in ``events`` into a
    position table keyed by ``driverId`` (a ``snapshot.VersionedTable``).

    Only drivers in the batch are rewritten, each with the newer of its
    stored row and the batch's newest report; replaying a batch rewrites the
    same version with the same rows.
    """
    batch = latest_driver_positions(events)
    current = table.read(before=version)
    if current is not None:
        touched = batch.select("driverId")
        batch = batch.unionByName(current.select(*POSITION_COLUMNS).join(touched, "driverId", "left_semi"))
        order = F.struct("ts", "partition_id", "msg_offset")
        row = F.struct(*POSITION_COLUMNS[1:])
        batch = batch.groupBy("driverId").agg(F.max_by(row, order).alias("r")).select("driverId", "r.*")
    table.write_version(batch.select(*POSITION_COLUMNS), version)


def distinct_customers_per_cell(events: DataFrame) -> DataFrame:
    d = with_day(events.where(F.col("type") == DEMAND_TOPIC))
    return d.groupBy("day", "geoHash").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("id").alias("customers")
    )


def approx_distinct_per_cell(events: DataFrame, topic: str, count_name: str, est_name: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per (day, cell), never above
    the exact event count."""
    d = with_day(events.where(F.col("type") == topic))
    agg = d.groupBy("day", "geoHash").agg(
        F.count(F.lit(1)).alias(count_name), F.approx_count_distinct("id", rsd).alias("_est")
    )
    return agg.select("day", "geoHash", count_name, F.least(F.col("_est"), F.col(count_name)).alias(est_name))


def weighted_quantiles(df: DataFrame, group: str, value: str, weight: str, qs: dict[str, int]) -> DataFrame:
    """Exact weighted quantiles: for each ``q`` (in percent), the smallest
    ``value`` whose cumulative weight share within the group is at least q.

    Runs over already-aggregated rows (one per value and cell), so each
    group's window is bounded by the number of cells.
    """
    w = Window.partitionBy(group).orderBy(value).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    t = Window.partitionBy(group)
    cum = df.withColumn("_cum", F.sum(weight).over(w)).withColumn("_tot", F.sum(weight).over(t))
    return cum.groupBy(group).agg(
        F.max("_tot").alias("_total"),
        *[
            F.min(F.when(F.col("_cum") * 100 >= F.col("_tot") * pct, F.col(value))).alias(name)
            for name, pct in qs.items()
        ],
    )


def surge_quantiles(events: DataFrame) -> DataFrame:
    """p50, p90 and p99 per hour of the multipliers that requests met."""
    hourly = cell_surge_hourly(events)
    per_value = hourly.groupBy("hour_start", "surgePriceMultiplier").agg(F.sum("num_customers").alias("w"))
    q = weighted_quantiles(per_value, "hour_start", "surgePriceMultiplier", "w", {"p50": 50, "p90": 90, "p99": 99})
    return q.select("hour_start", F.col("_total").cast("long").alias("requests"), "p50", "p90", "p99")


def trip_distance_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p90 of whole-km distance per cell (mergeable
    sketch; rank error at most 1/accuracy)."""
    agg = trips.groupBy("geoHash").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("distanceCovered", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("geoHash", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def driver_cell_coverage(events: DataFrame) -> DataFrame:
    """Per (day, driver): reports, trips among them, distinct cells.

    ``events`` come from ``ingest.events_of`` and carry ``is_trip``."""
    s = with_day(events.where(F.col("type") == SUPPLY_TOPIC))
    return s.groupBy("day", F.col("id").alias("driverId")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("is_trip")).alias("trips"),
        F.count_distinct("geoHash").alias("cells"),
    )


def cell_counts_rollup(events: DataFrame, lengths: Sequence[int] = (4, 5, 6)) -> DataFrame:
    """Demand, supply and multiplier per geohash prefix of each length.

    Counts are taken per full cell first, then each cell row is expanded once
    per prefix length and summed again, so the expansion touches cells, not
    events.
    """
    base = P.cell_demand_supply(events)
    prefixes = F.explode(
        F.array(*[F.struct(F.lit(p).alias("cell_length"), F.substr("geoHash", F.lit(1), F.lit(p)).alias("cell")) for p in lengths])
    )
    ex = base.select(prefixes.alias("p"), "demand", "supply").select("p.cell_length", "p.cell", "demand", "supply")
    agg = ex.groupBy("cell_length", "cell").agg(F.sum("demand").alias("demand"), F.sum("supply").alias("supply"))
    return agg.select(
        F.col("cell_length").cast("int"), "cell", "demand", "supply",
        surge_multiplier(F.col("demand"), F.col("supply")).alias("surgePriceMultiplier"),
    )


def message_quality_daily(classified: DataFrame) -> DataFrame:
    """Per (day, topic): records, filtered, rejected, events, trips.
    ``classified`` comes from ``ingest.classify_records`` plus ``is_trip``."""
    c = with_day(classified)
    st = F.col("status")
    return c.groupBy("day", "topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(st == "filtered").alias("filtered"),
        F.count_if(st == "rejected").alias("rejected"),
        F.count_if(st == "event").alias("events"),
        F.count_if(F.coalesce(F.col("is_trip"), F.lit(False))).alias("trips"),
    )


def late_messages(records: DataFrame, threshold_seconds: float = 6.0, bucket_offsets: int = 1 << 20) -> DataFrame:
    """Records whose ts lags the greatest earlier ts of their partition by
    more than ``threshold_seconds``.

    The running maximum over offsets is split into offset buckets: a window
    per (topic, partition, bucket) gives the maximum inside the bucket, and a
    small window over per-bucket maxima gives what came before it.  A hot
    topic partition is thereby spread over many tasks.
    """
    key = ["topic", "partition_id"]
    r = records.withColumn("_b", F.floor(F.col("msg_offset") / F.lit(bucket_offsets)))
    inner = Window.partitionBy(*key, "_b").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_in", F.max("ts").over(inner))
    per_bucket = records.withColumn("_b", F.floor(F.col("msg_offset") / F.lit(bucket_offsets))).groupBy(*key, "_b").agg(
        F.max("ts").alias("_bmax")
    )
    before = Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.withColumn("_prev", F.max("_bmax").over(before)).select(*key, "_b", "_prev")
    j = r.join(prefix, [*key, "_b"], "inner")
    lead_ts = F.greatest(F.col("_in"), F.col("_prev"))
    lateness = (F.unix_micros(lead_ts) - F.unix_micros(F.col("ts"))) / F.lit(float(MICROS_PER_SECOND))
    out = j.withColumn("lateness_seconds", lateness)
    return out.where(F.col("lateness_seconds") > threshold_seconds).select(
        "topic", "partition_id", "msg_offset", "ts", "lateness_seconds"
    )


def driver_sessions(events: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Runs of a driver's supply reports with no gap over ``gap_minutes``.

    Reports are first reduced per driver, gap-wide time bucket and cell.  Two
    reports in one bucket are less than a gap apart, so sessions can only break
    between buckets.  What is left of a driver is bounded by time, not by its
    number of reports, and is shuffled once: windows over a driver's buckets name
    each session by its first bucket, and sums by session stay where they are.
    """
    gap = int(round(gap_minutes * 60 * MICROS_PER_SECOND))
    s = events.where(F.col("type") == SUPPLY_TOPIC).select(
        F.col("id").alias("driverId"), F.unix_micros("ts").alias("_t"), "geoHash",
        F.unix_micros(floor_to(F.col("ts"), gap)).alias("_bucket"),
    )
    parts = s.groupBy("driverId", "_bucket", "geoHash").agg(
        F.min("_t").alias("_min"), F.max("_t").alias("_max"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("driverId").orderBy("_bucket")
    before = F.max("_max").over(w.rangeBetween(Window.unboundedPreceding, -1))
    since = F.min("_min").over(w.rangeBetween(0, 0)) - before
    breaks = parts.repartition("driverId").withColumn("_break", F.when(since.isNull() | (since > gap), F.col("_bucket")))
    named = breaks.withColumn("_session", F.max("_break").over(w.rangeBetween(Window.unboundedPreceding, 0)))
    cells = named.groupBy("driverId", "_session", "geoHash").agg(
        F.min("_min").alias("_min"), F.max("_max").alias("_max"), F.sum("_n").alias("_n")
    )
    return cells.groupBy("driverId", "_session").agg(
        F.timestamp_micros(F.min("_min")).alias("session_start"), F.timestamp_micros(F.max("_max")).alias("session_end"),
        F.sum("_n").alias("reports"), F.count(F.lit(1)).alias("cells"),
    ).drop("_session")


def sliding_surge(events: DataFrame, length_seconds: float = 60, slide_seconds: float = 6) -> DataFrame:
    """Demand, supply and multiplier per sliding window ``[s, s + length)``
    for every multiple ``s`` of the slide, per cell.

    Events are counted per bucket of ``gcd(length, slide)`` first; each
    bucket row is then expanded into the windows that contain it, so the
    expansion multiplies cell-buckets, not events.
    """
    L = int(round(length_seconds * MICROS_PER_SECOND))
    S = int(round(slide_seconds * MICROS_PER_SECOND))
    if not 0 < S <= L:
        raise ValueError("the slide must be positive and at most the window's length")
    g = math.gcd(L, S)
    b = events.withColumn("_b", floor_to(F.col("ts"), g))
    counts = P.cell_demand_supply(b, ["_b"])
    bm = F.unix_micros("_b")
    lo = bm + F.lit(g - L)
    first = F.ceil(lo / F.lit(S)) * F.lit(S)
    last = bm - F.pmod(bm, F.lit(S))
    starts = F.explode(F.sequence(first.cast("long"), last.cast("long"), F.lit(S).cast("long")))
    ex = counts.select(starts.alias("_s"), "geoHash", "demand", "supply")
    agg = ex.groupBy("_s", "geoHash").agg(F.sum("demand").alias("demand"), F.sum("supply").alias("supply"))
    return P.surge_from_counts(agg.withColumn("window_start", F.timestamp_micros("_s")), ["window_start"])


def peak_surge_per_cell(windowed: DataFrame) -> DataFrame:
    """Per cell: windows, greatest multiplier, earliest window reaching it,
    windows without supply."""
    m = F.col("surgePriceMultiplier")
    return windowed.groupBy("geoHash").agg(
        F.count(F.lit(1)).alias("windows"),
        F.max(m).alias("peak_multiplier"),
        F.min_by("window_start", F.struct(-m, F.col("window_start"))).alias("peak_window"),
        F.count_if(F.col("num_drivers").isNull()).alias("no_supply_windows"),
    )


def surge_alerts(windowed: DataFrame, threshold: float = 2.0) -> DataFrame:
    return windowed.where(F.col("num_drivers").isNotNull() & (F.col("surgePriceMultiplier") >= threshold))


def congestion_transitions(hourly_traffic: DataFrame) -> DataFrame:
    """Changes of a cell's hourly class against its previous hour with trips.
    One window per cell, bounded by its number of hours."""
    w = Window.partitionBy("geoHash").orderBy("hour_start")
    t = hourly_traffic.select(
        "geoHash", "hour_start", "trafficStatus",
        F.lag("hour_start").over(w).alias("previous_hour"),
        F.lag("trafficStatus").over(w).alias("previous_status"),
    )
    return t.where(F.col("previous_hour").isNotNull() & (F.col("previous_status") != F.col("trafficStatus"))).select(
        "geoHash", "hour_start", "previous_hour", "previous_status", "trafficStatus"
    )


def trip_duration_regression(trips: DataFrame) -> DataFrame:
    """Least-squares line ``duration = intercept + slope * distance`` per
    cell, from mergeable moment aggregates (population covariance and
    variances, which Spark merges stably), so no cell is collected in one
    place.  ``r2 = cov^2 / (var_x var_y)``; NULL when all durations are equal.
    """
    t = trips.where(F.col("tripDuration").isNotNull()).select(
        "geoHash", F.col("distanceCovered").cast("double").alias("x"), F.col("tripDuration").alias("y")
    )
    agg = t.groupBy("geoHash").agg(
        F.count(F.lit(1)).alias("trips"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
        F.min("y").alias("_ymin"),
        F.max("y").alias("_ymax"),
        F.min("x").alias("_xmin"),
        F.max("x").alias("_xmax"),
    )
    slope = F.try_divide(F.col("_cxy"), F.col("_vx"))
    fit = agg.where((F.col("trips") >= 2) & (F.col("_xmin") < F.col("_xmax"))).withColumn("slope", slope)
    r2 = F.when(
        F.col("_ymin") < F.col("_ymax"),
        F.try_divide(F.col("_cxy") * F.col("_cxy"), F.col("_vx") * F.col("_vy")),
    )
    return fit.select(
        "geoHash", "trips", (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept"), "slope", r2.alias("r2")
    )
