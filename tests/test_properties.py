"""Properties: a point lies in its cell, distance is symmetric and
non-negative, and how the input is partitioned changes no result."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geosurge.functions.distance import great_circle_km
from geosurge.functions.geohash import cell_indexes, with_geohash
from geosurge.operators import ingest as I
from geosurge.operators import pricing as P
from geosurge.operators import traffic as T
from geosurge.sources.tables import read_ride_messages
from tests.oracle import assert_same_rows, rows_of_spark

lat_s = st.floats(min_value=-90, max_value=90, allow_nan=False)
lon_s = st.floats(min_value=-180, max_value=180, allow_nan=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(lat_s, lon_s), min_size=1, max_size=200))
def test_point_lies_in_its_cell(spark, pts):
    df = spark.createDataFrame(pts, "lat DOUBLE, lon DOUBLE")
    cells = with_geohash(df, F.col("lat"), F.col("lon")).withColumn("i", cell_indexes(F.col("geoHash")))
    w_lon, w_lat = Fraction(360, 1 << 15), Fraction(180, 1 << 15)
    for r in cells.collect():
        for v, idx, w, h in ((r.lon, r.i.lon_idx, w_lon, 180), (r.lat, r.i.lat_idx, w_lat, 90)):
            lo, hi = -h + idx * w, -h + (idx + 1) * w
            v = Fraction(v)
            # A cell holds (lo, hi]; the first cell of an axis also holds its lower bound.
            assert (lo < v <= hi) or (idx == 0 and v == lo)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(lat_s, lon_s, lat_s, lon_s), min_size=1, max_size=200))
def test_distance_is_symmetric_and_non_negative(spark, rows):
    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    out = df.select(
        great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("x"),
        great_circle_km(F.col("c"), F.col("d"), F.col("a"), F.col("b")).alias("y"),
    ).collect()
    for r in out:
        assert r.x >= 0 and abs(r.x - r.y) < 1e-6
        assert r.x <= 20015.1


def test_partitioning_changes_no_result(spark, odd):
    base = read_ride_messages(spark, odd)
    shuffled = base.repartition(7, F.col("value")).sortWithinPartitions(F.rand(3))
    for op in (
        lambda r: P.surge_pricing(I.location_events(r), "2026-03-09T00:00:00"),
        lambda r: T.trip_traffic(I.trips(r), "2026-03-09T00:00:00"),
        lambda r: I.message_rejects(r),
    ):
        assert_same_rows(rows_of_spark(op(shuffled)), rows_of_spark(op(base)))
