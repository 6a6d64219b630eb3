"""Where drivers are at a moment: the nearest one to a request, impossible moves,
idle time, and flows between cells.

Very active drivers and hub cells are cut by time, so that no task holds all rows of
one of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geosurge.functions.geohash import with_geohash
from geosurge.functions.parsing import decimal_number, point_parts
from geosurge.functions.sphere import arc_km, patch, patches_within, unit_vector
from geosurge.functions.timebuckets import MICROS_PER_DAY, MICROS_PER_HOUR, utc_day
from geosurge.sources.files import DEMAND_TOPIC, SUPPLY_TOPIC
from geosurge.sources.workspace import materialize

MICROS_PER_MINUTE = 60_000_000
#: What decides between reports of the same time, the greatest being the newest.
POSITION = ("partition_id", "msg_offset")


def _slice(micros: Column, length: int) -> Column:
    return F.floor(micros / F.lit(length))


def _place(*parts: str) -> Column:
    """One number for a slice of time and patches, to meet by.  Rows that meet by
    chance, since two places have the same number, are told apart by time and distance."""
    return F.xxhash64(*parts).alias("place")


def with_previous(rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str], slice_by: Column) -> DataFrame:
    """``rows`` with ``previous``, a struct of ``columns`` of the row before it of
    the same key, or null.

    ``slice_by`` cuts a key's rows into slices, in order.  Each slice is sorted by
    itself, and its last row is handed on to the next slice, so only one row of a
    slice meets the others of its key.
    """
    sliced = rows.withColumn("_slice", slice_by)
    carried = F.struct(*columns)
    last = sliced.groupBy(key, "_slice").agg(F.max_by(carried, F.struct(*order)).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(key).orderBy("_slice"))
    handed = last.select(F.col(key).alias("_key"), F.col("_slice").alias("_next"), before.alias("_before"))
    inside = F.lag(carried).over(Window.partitionBy(key, "_slice").orderBy(*order))
    both = (F.col(key) == F.col("_key")) & (F.col("_slice") == F.col("_next"))
    joined = sliced.withColumn("_inside", inside).join(handed, both, "left")
    return joined.withColumn("previous", F.coalesce("_inside", "_before")).drop(
        "_slice", "_key", "_next", "_inside", "_before"
    )


def driver_position_jumps(events: DataFrame, max_kmh: float = 200.0) -> DataFrame:
    """Driver reports that lie further from the driver's report before than
    ``max_kmh`` allows; any move in no time is one."""
    reports = materialize(
        events.where(F.col("type") == SUPPLY_TOPIC).select(
            *POSITION, F.col("id").alias("driverId"), "ts", unit_vector(F.col("lat"), F.col("lon")).alias("at")
        )
    )
    hour = _slice(F.unix_micros("ts"), MICROS_PER_HOUR)
    pairs = with_previous(reports, "driverId", ("ts", *POSITION), ("ts", "at"), hour).where("previous is not null")
    hours = (F.unix_micros("ts") - F.unix_micros("previous.ts")) / F.lit(float(MICROS_PER_HOUR))
    moved = pairs.withColumns({"distance_km": arc_km(F.col("previous.at"), F.col("at")), "_hours": hours})
    return moved.where(F.col("distance_km") > max_kmh * F.col("_hours")).select(
        *POSITION, "driverId", "ts", F.col("previous.ts").alias("previous_ts"), "distance_km",
        F.when(F.col("_hours") > 0, F.col("distance_km") / F.col("_hours")).alias("speed_kmh"),
    )


def driver_validity(reports: DataFrame, max_age: int) -> DataFrame:
    """``reports`` with ``since`` and ``until``, the microseconds between which
    each one is its driver's newest and no older than ``max_age``.

    Only a report's followers within ``max_age`` matter, so every report goes to the
    slice of its own time and, as a follower, to the slice before.
    """
    micros = F.unix_micros("ts")
    own = _slice(micros, max_age)
    dealt = reports.withColumn("since", micros).withColumn("_own", own).withColumn("_slice", F.explode(F.array(own, own - 1)))
    following = F.lead("since").over(Window.partitionBy("driverId", "_slice").orderBy("since", *POSITION))
    until = F.least(F.col("since") + F.lit(max_age), F.coalesce(following - 1, F.col("since") + F.lit(max_age)))
    # a report of the same time that came later leaves no time to this one
    return dealt.withColumn("until", until).where("_slice = _own and until >= since").drop("_slice", "_own")


def nearest_driver(
    events: DataFrame, max_age_minutes: float = 10.0, max_km: float = 5.0, rings: Sequence[float] = (0.04, 0.2, 1.0)
) -> DataFrame:
    """For each request the nearest driver whose newest report, at the time of the
    request, is no older than ``max_age_minutes``; nulls if none is within ``max_km``.

    Requests look for drivers within ever larger rings, given as parts of
    ``max_km``, and only those that found none go on to the next.  In a ring, requests
    and reports meet by a slice of time and a patch of the globe, so busy places, where the
    first ring finds a driver, never compare all that is in a large cell.  Patches are
    somewhat wider than they must be, which leaves most requests two or three copies.
    """
    max_age = round(max_age_minutes * MICROS_PER_MINUTE)
    if not rings or list(rings) != sorted(rings) or rings[-1] != 1.0:
        raise ValueError("rings must grow up to 1")
    placed = materialize(
        events.select("type", *POSITION, "id", "ts", unit_vector(F.col("lat"), F.col("lon")).alias("at"))
    )
    requests = placed.where(F.col("type") == DEMAND_TOPIC).select(
        *POSITION, F.col("id").alias("customerID"), F.unix_micros("ts").alias("asked"), "at"
    )
    reports = placed.where(F.col("type") == SUPPLY_TOPIC).select(*POSITION, F.col("id").alias("driverId"), "ts", "at")
    valid = driver_validity(reports, max_age)
    drivers = materialize(valid.select("driverId", "since", (F.col("until") - F.col("since")).alias("lasts"), F.col("at").alias("driver_at")))
    span = F.sequence(_slice(F.col("since"), max_age), _slice(F.col("since") + F.col("lasts"), max_age))
    age = F.col("asked") - F.col("since")

    left, found, wide = requests, [], 3.0
    for ring in rings:
        km = ring * max_km
        here = drivers.withColumn("patch", patch(F.col("driver_at"), km, wide)).withColumn("slice", F.explode(span))
        here = here.select(_place("slice", "patch"), "driverId", "since", "lasts", "driver_at")
        asking = left.withColumn("patch", F.explode(patches_within(F.col("at"), km, wide)))
        asking = asking.withColumn("slice", _slice(F.col("asked"), max_age)).select(_place("slice", "patch"), *POSITION, "asked", "at")
        away = arc_km(F.col("at"), F.col("driver_at"))
        near = asking.join(here, "place").where(age.between(0, F.col("lasts"))).withColumn("km", away).where(F.col("km") <= km)
        best = near.groupBy(*POSITION).agg(F.min(F.struct("km", "driverId", "since")).alias("best"))
        found.append(materialize(best))
        left = left.join(found[-1], list(POSITION), "left_anti")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return requests.join(every, list(POSITION), "left").select(
        *POSITION, "customerID", F.col("best.driverId").alias("driverId"),
        F.timestamp_micros("best.since").alias("driver_ts"), F.col("best.km").alias("pickup_km"),
    )


def driver_idle_time(sessions: DataFrame) -> DataFrame:
    """Minutes between a driver's sessions, by UTC day.  ``sessions`` are one row for
    each session, of which even a very active driver has few."""
    following = F.lead("session_start").over(Window.partitionBy("driverId").orderBy("session_start"))
    idle = sessions.select("driverId", F.unix_micros("session_end").alias("a"), F.unix_micros(following).alias("b")).where("b > a")
    first, last = (F.floor(F.col(c) / F.lit(MICROS_PER_DAY)) for c in ("a", "b"))
    days = idle.withColumn("d", F.explode(F.sequence(first, last)))
    start = F.col("d") * F.lit(MICROS_PER_DAY)
    part = F.least("b", start + F.lit(MICROS_PER_DAY)) - F.greatest("a", start)
    return (
        days.withColumn("part", part).where("part > 0")
        .groupBy(F.date_from_unix_date(F.col("d").cast("int")).alias("day"), "driverId")
        .agg((F.sum("part") / F.lit(float(MICROS_PER_MINUTE))).alias("idle_minutes"))
    )


def trip_flows(trips: DataFrame) -> DataFrame:
    """Trips, distance and duration for each pair of source and destination cell."""
    df = trips
    for end in ("source", "destination"):
        parts = point_parts(F.col(f"{end}Location"))
        df = df.withColumns({f"_{end}_{i}": decimal_number(F.get(parts, i)) for i in (0, 1)})
        df = with_geohash(df, F.col(f"_{end}_0"), F.col(f"_{end}_1"), f"{end}_cell")
    return df.groupBy("source_cell", "destination_cell").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("distanceCovered").alias("distance_km"),
        F.sum("tripDuration").alias("duration"),
    )


def shareable_trips(trips: DataFrame, max_minutes: float = 10.0, max_km: float = 1.0) -> DataFrame:
    """For each trip with a positive duration, the number of other drivers' trips that
    started at most ``max_minutes`` apart and at most ``max_km`` from its start, and
    ended as near to its end.

    Trips meet by a slice of time, the patch of their start and the patch of their end.
    The last and the time are cut coarsely, which leaves most trips one copy of each.
    """
    reach = round(max_minutes * MICROS_PER_MINUTE)
    started = F.unix_micros("ts") - F.round(F.col("tripDuration") * MICROS_PER_MINUTE).cast("long")
    df = trips.where("tripDuration > 0").withColumn("start", started)
    for end in ("source", "destination"):
        parts = point_parts(F.col(f"{end}Location"))
        df = df.withColumn(end, unit_vector(decimal_number(F.get(parts, 0)), decimal_number(F.get(parts, 1))))
    df = materialize(df.select(*POSITION, "driverId", "distanceCovered", "start", "source", "destination"))
    side, wide = max(4 * reach, 1), 8.0
    others = df.select(
        F.col("driverId").alias("o_driver"), F.col("start").alias("o_start"), F.col("source").alias("o_source"),
        F.col("destination").alias("o_destination"), _slice(F.col("start"), side).alias("slice"),
        patch(F.col("source"), max_km).alias("from"), patch(F.col("destination"), max_km, wide).alias("to"),
    ).select(_place("slice", "from", "to"), "o_driver", "o_start", "o_source", "o_destination")
    slices = F.sequence(_slice(F.col("start") - F.lit(reach), side), _slice(F.col("start") + F.lit(reach), side))
    near = (
        df.withColumn("slice", F.explode(slices))
        .withColumn("from", F.explode(patches_within(F.col("source"), max_km)))
        .withColumn("to", F.explode(patches_within(F.col("destination"), max_km, wide)))
        .select(_place("slice", "from", "to"), *POSITION, "driverId", "start", "source", "destination")
        .join(others, "place")
        .where("driverId != o_driver")
        .where(F.abs(F.col("start") - F.col("o_start")) <= reach)
        .where(arc_km(F.col("source"), F.col("o_source")) <= max_km)
        .where(arc_km(F.col("destination"), F.col("o_destination")) <= max_km)
    )
    partners = near.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("partners"))
    return df.join(partners, list(POSITION), "left").select(
        *POSITION, "driverId", "distanceCovered", F.coalesce("partners", F.lit(0)).alias("partners")
    )
