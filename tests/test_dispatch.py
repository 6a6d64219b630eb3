"""Driver searches and sessions against brute force over small tables.

Positions that tests write themselves are made up.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from geosurge.functions.distance import KM_PER_DEGREE
from geosurge.functions.sphere import arc_km, patch, patches_within, unit_vector
from geosurge.operators import dispatch as D
from geosurge.plans import reports, rides
from geosurge.sources.files import DEMAND_TOPIC, SUPPLY_TOPIC
from geosurge.sources.tables import read_customer_behaviour

EVENT = "type string, partition_id int, msg_offset long, id string, ts timestamp, lat double, lon double"
START = dt.datetime(2026, 3, 2, 8)


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return math.degrees(2 * math.asin(min(1.0, math.sqrt(max(h, 0.0))))) * KM_PER_DEGREE


def nearest(events, max_age=600.0, max_km=5.0):
    """(driver, km) by scanning all drivers for every request."""
    by_driver, found = defaultdict(list), {}
    for e in sorted((e for e in events if e[0] == SUPPLY_TOPIC), key=lambda e: (e[4], e[1], e[2])):
        by_driver[e[3]].append(e)
    for e in events:
        if e[0] != DEMAND_TOPIC:
            continue
        near = []
        for driver, reports_ in by_driver.items():
            newest = next((r for r in reversed(reports_) if r[4] <= e[4]), None)
            if newest and (e[4] - newest[4]).total_seconds() <= max_age:
                away = km(e[5:7], newest[5:7])
                if away <= max_km:
                    near.append((0.0 if away < 1e-6 else away, driver))
        found[e[1], e[2]] = min(near, default=None)
    return found


def check_nearest(df, wanted):
    got = {(r.partition_id, r.msg_offset): r for r in df.collect()}
    assert got.keys() == wanted.keys()
    for key, best in wanted.items():
        if best is None:
            assert got[key].driverId is None and got[key].pickup_km is None
        else:
            assert got[key].pickup_km == pytest.approx(best[0], abs=1e-6) and got[key].driverId == best[1]


def _events(session, folder):
    cols = ["type", "partition_id", "msg_offset", "id", "ts", "lat", "lon"]
    return [tuple(r) for r in rides.events(session, folder).select(*cols).collect()]


def test_nearest_driver_equals_brute_force(spark, sf001):
    check_nearest(rides.nearest_driver(spark, sf001), nearest(_events(spark, sf001)))


def test_nearest_driver_at_poles_and_date_line(spark):
    places = [(89.99, 10.0), (89.99, -170.0), (-90.0, 0.0), (0.01, 179.99), (0.01, -179.99), (1.3, 103.8), (1.3, 103.845), (95.0, 200.0)]
    rows = []
    for i, (lat, lon) in enumerate(places):
        rows.append((SUPPLY_TOPIC, 0, 2 * i, f"d{i}", START + dt.timedelta(minutes=i % 3), lat, lon))
        rows.append((DEMAND_TOPIC, 0, 2 * i + 1, f"c{i}", START + dt.timedelta(minutes=5), lat + 0.004, lon - 0.012))
    # the newest report counts, also of two at the same time, and for ten minutes exactly
    rows += [
        (SUPPLY_TOPIC, 1, 1, "d5", START + dt.timedelta(minutes=4), 50.0, 50.0),
        (SUPPLY_TOPIC, 1, 2, "d5", START + dt.timedelta(minutes=4), 1.304, 103.788),
        (DEMAND_TOPIC, 1, 3, "c", START + dt.timedelta(minutes=14), 1.3, 103.8),
        (DEMAND_TOPIC, 1, 4, "c", START + dt.timedelta(minutes=14, microseconds=1), 1.3, 103.8),
    ]
    wanted = nearest(rows)
    assert wanted[1, 3] and not wanted[1, 4] and sum(w is not None for w in wanted.values()) > 8
    check_nearest(D.nearest_driver(spark.createDataFrame(rows, EVENT)), wanted)


#: Points that lie as far out on two or three axes of the globe, and one that does not.
TIES = [(0.0, 45.0), (45.0, 0.0), (-45.0, 90.0), (math.degrees(math.atan(math.sqrt(0.5))), 45.0), (-6.2, 106.8)]


@pytest.mark.parametrize(("km_", "width"), [(0.2, 3.0), (5.0, 3.0), (900.0, 3.0), (1.0, 2.01), (1.0, 8.0)])
def test_few_patches_hold_all_points_nearby(spark, km_, width):
    rng, rows = random.Random(3), []
    for i in range(4000):
        lat, lon = TIES[i % 5] if i % 2 else (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
        away = km_ / KM_PER_DEGREE
        rows.append((i % 2, lat, lon, lat + rng.uniform(-away, away), lon + rng.uniform(-away, away)))
    df = spark.createDataFrame(rows, "tie int, lat double, lon double, lat2 double, lon2 double")
    df = df.select("tie", unit_vector(F.col("lat"), F.col("lon")).alias("a"), unit_vector(F.col("lat2"), F.col("lon2")).alias("b"))
    near = df.where(arc_km(F.col("a"), F.col("b")) <= km_)
    held = F.array_contains(patches_within(F.col("a"), km_, width), patch(F.col("b"), km_, width))
    assert near.count() > 2000 and near.where(~held).count() == 0
    copies = df.where("tie = 0").agg(F.avg(F.size(patches_within(F.col("a"), km_, width)))).first()[0]
    # a square of twice the distance meets so many squares of the grid; far searches see more places from two sides
    assert copies < (1 + 2 / width) ** 2 * (1.05 if km_ < 100 else 2)


def test_nearest_driver_where_axes_tie(spark):
    rng, rows = random.Random(4), []
    for i in range(300):
        lat, lon = TIES[i % 5]
        kind, who = ((SUPPLY_TOPIC, f"d{i}"), (DEMAND_TOPIC, f"c{i}"))[i % 3 == 0]
        at = START + dt.timedelta(seconds=rng.randrange(1200))
        rows.append((kind, 0, i, who, at, lat + rng.uniform(-0.05, 0.05), lon + rng.uniform(-0.05, 0.05)))
    wanted = nearest(rows)
    assert sum(w is not None for w in wanted.values()) > 50
    check_nearest(D.nearest_driver(spark.createDataFrame(rows, EVENT)), wanted)


def test_position_jumps_equal_plain_scan(spark, odd):
    by_driver, wanted = defaultdict(list), {}
    for e in _events(spark, odd):
        if e[0] == SUPPLY_TOPIC:
            by_driver[e[3]].append(e)
    for own in by_driver.values():
        own.sort(key=lambda e: (e[4], e[1], e[2]))
        for a, b in zip(own, own[1:]):
            hours, away = (b[4] - a[4]).total_seconds() / 3600, km(a[5:7], b[5:7])
            away = 0.0 if away < 1e-6 else away
            if away > 200 * hours:
                wanted[b[1], b[2]] = (b[3], a[4], pytest.approx(away, abs=1e-6), pytest.approx(away / hours) if hours else None)
    got = {
        (r.partition_id, r.msg_offset): (r.driverId, r.previous_ts, r.distance_km, r.speed_kmh)
        for r in rides.driver_position_jumps(spark, odd).collect()
    }
    assert len(wanted) > 20 and got == wanted


def test_idle_time_is_split_at_midnight(spark):
    day = dt.datetime(2026, 3, 2)
    times = [(8, 9), (23, 23.5), (96, 97)]
    rows = [("d", day + dt.timedelta(hours=a), day + dt.timedelta(hours=b)) for a, b in times] + [("e", day, day)]
    got = D.driver_idle_time(spark.createDataFrame(rows, "driverId string, session_start timestamp, session_end timestamp"))
    assert {(r.day.day, r.driverId): r.idle_minutes for r in got.collect()} == {
        (2, "d"): 14 * 60 + 30, (3, "d"): 1440, (4, "d"): 1440, (5, "d"): 1440,
    }


def test_idle_time_fills_the_gaps_between_sessions(spark, odd):
    sessions = defaultdict(list)
    for r in reports.driver_sessions(spark, odd).collect():
        sessions[r.driverId].append((r.session_start, r.session_end))
    idle = defaultdict(float)
    for r in reports.driver_idle_time(spark, odd).collect():
        assert 0 < r.idle_minutes <= 1440
        idle[r.driverId] += r.idle_minutes
    for driver, own in sessions.items():
        whole = max(b for _, b in own) - min(a for a, _ in own)
        gaps = (whole - sum((b - a for a, b in own), dt.timedelta())).total_seconds() / 60
        assert idle[driver] == pytest.approx(gaps, abs=1e-6)


def test_search_interest_equals_brute_force(spark, odd):
    newest, cells = defaultdict(lambda: (dt.date.min, [])), defaultdict(set)
    for r in rides.latest_behaviour_snapshot(spark, odd).collect():
        newest[r.customerId][1].append(r.search_history)
    for e in rides.events(spark, odd, DEMAND_TOPIC).select("id", "geoHash").distinct().collect():
        cells[e.geoHash].add(e.id)
    wanted = set()
    for cell, customers in cells.items():
        counts = defaultdict(int)
        for c in customers & newest.keys():
            for phrase in {p for h in newest[c][1] if h for p in h.split(" | ")}:
                counts[phrase] += 1
        best = sorted(counts.items(), key=lambda x: (-x[1], x[0].encode()))[:10]
        wanted |= {(cell, i + 1, phrase, n) for i, (phrase, n) in enumerate(best)}
    assert len(wanted) > 20 and {tuple(r) for r in rides.cell_search_interest(spark, odd).collect()} == wanted


def test_flows_add_up_to_all_trips(spark, odd):
    flows, trips = rides.trip_flows(spark, odd), rides.trip_reports(spark, odd)
    total = flows.agg(F.sum("trips"), F.sum("distance_km"), F.sum("duration")).first()
    assert tuple(total) == tuple(trips.agg(F.count("*"), F.sum("distanceCovered"), F.sum("tripDuration")).first())
    point = trips.select("sourceLocation").first()[0]
    cells = {r.location: r.geoHash for r in rides.location_cells(spark, odd).collect()}
    if point in cells:
        assert flows.where(F.col("source_cell") == cells[point]).count()


def test_shareable_trips_equal_brute_force(spark, sf01):
    trips = []
    for r in rides.parsed_trips(spark, sf01).where("tripDuration > 0").collect():
        ends = [tuple(float(x) for x in p.split(":")[:2]) for p in (r.sourceLocation, r.destinationLocation)]
        trips.append((r.partition_id, r.msg_offset, r.driverId, r.ts.timestamp() - 60 * r.tripDuration, *ends))
    trips.sort(key=lambda t: t[3])
    partners = {t[:2]: 0 for t in trips}
    for i, a in enumerate(trips):
        for b in trips[i + 1 :]:
            if b[3] - a[3] > 600:
                break
            if a[2] != b[2] and abs(a[4][0] - b[4][0]) < 0.01 and km(a[4], b[4]) <= 1 and km(a[5], b[5]) <= 1:
                partners[a[:2]] += 1
                partners[b[:2]] += 1
    got = {(r.partition_id, r.msg_offset): r.partners for r in rides.shareable_trips(spark, sf01).collect()}
    assert sum(got.values()) % 2 == 0 and sum(partners.values()) > 0 and got == partners


def test_shareable_trips_where_axes_tie(spark):
    rng, rows = random.Random(5), []
    for i in range(400):
        ends = [tuple(x + rng.uniform(-0.01, 0.01) for x in TIES[(i + k) % 5]) for k in (0, 1)]
        start = START + dt.timedelta(seconds=rng.randrange(3600))
        rows.append((0, i, f"d{i % 90}", start + dt.timedelta(minutes=5), *[f"{a!r}:{b!r}" for a, b in ends], 5.0, 3, start, ends))
    wanted = {r[1]: 0 for r in rows}
    for a in rows:
        for b in rows:
            close = abs(a[8] - b[8]) <= dt.timedelta(minutes=10) and a[2] != b[2]
            wanted[a[1]] += close and all(km(p, q) <= 1 for p, q in zip(a[9], b[9], strict=True))
    schema = "partition_id int, msg_offset long, driverId string, ts timestamp, sourceLocation string, destinationLocation string, tripDuration double, distanceCovered long"
    got = D.shareable_trips(spark.createDataFrame([r[:8] for r in rows], schema)).collect()
    assert sum(wanted.values()) > 50 and {r.msg_offset: r.partners for r in got} == wanted
