"""Edge cases of parsing, pricing, behaviour, traffic and tokens on a small
batch whose expected results are worked out by hand.

All rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from geosurge.functions.geohash import GEOHASH_ALPHABET, with_geohash
from geosurge.functions.text import space_tokens
from geosurge.functions.parsing import decimal_number, message_fields
from geosurge.operators import behaviour as B
from geosurge.operators import ingest as I
from geosurge.operators import pricing as P
from geosurge.operators import traffic as T
from geosurge.sources.tables import CUSTOMER_BEHAVIOUR, RIDE_MESSAGES

AS_OF = dt.datetime(2026, 3, 9, 12, 0, tzinfo=dt.timezone.utc)
TS = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)

# (topic, value): one small batch of made-up messages.
BATCH = [
    ("demanddata", "1,1.30:103.80"),
    ("demanddata", "1,1.30:103.80"),
    ("demanddata", "2,1.30:103.80,extra"),
    ("demanddata", "3,1.35:103.90"),
    ("demanddata", "4,"),
    ("demanddata", ""),
    ("demanddata", None),
    ("demanddata", "5,abc"),
    ("supplydata", "d1,1.30:103.80,0:0,0:0.063,10"),
    ("supplydata", "d2,1.30:103.80,0:0,0:0.117,60"),
    ("supplydata", "d3,1.40:103.70,0:0,0:0.063,20"),
    ("supplydata", "d4,3.4:101.2,0:0,0:0.063,0"),
    ("supplydata", "d5,1.30:103.80"),
    ("supplydata", "d6,1.30:103.80,0:0,0:1,"),
    ("supplydata", "d7,3.1:101.7,3.1:101.7,1.3:103.8,100"),
]

BEHAVIOUR = [
    ("1", "b1", "s1", "i1", dt.date(2023, 7, 1)),
    ("1", "b2", "s2", "i2", dt.date(2023, 7, 20)),
    ("1", "b3", "s3", "i3", dt.date(2023, 7, 20)),
    ("2", "b4", "s4", "i4", None),
    ("9", "b5", "s5", "i5", dt.date(2023, 7, 25)),
]


def envelope(spark, rows):
    data = [(t, 0, 100 + i, TS, v) for i, (t, v) in enumerate(rows)]
    return spark.createDataFrame(data, RIDE_MESSAGES)


@pytest.fixture(scope="module")
def batch(spark):
    return envelope(spark, BATCH)


def test_surge_pricing_small_batch(spark, batch):
    rows = P.surge_pricing(I.location_events(batch), AS_OF).collect()
    got = sorted((r.customerID, r.geoHash, r.num_customers, r.num_drivers, r.surgePriceMultiplier) for r in rows)
    assert got == [
        ("1", "w21z6h", 3, 4, 0.75),
        ("1", "w21z6h", 3, 4, 0.75),
        ("2", "w21z6h", 3, 4, 0.75),
        ("3", "w21zsm", 1, None, 0.0),
    ]
    assert {r.asOfDate for r in rows} == {dt.date(2026, 3, 9)}
    assert {r.supplyDemandType for r in rows} == {"demanddata"}


def test_latest_behaviour_keeps_ties_and_all_null_dates(spark, batch):
    priced = P.surge_pricing(I.location_events(batch), AS_OF)
    beh = spark.createDataFrame(BEHAVIOUR, CUSTOMER_BEHAVIOUR)
    msgs = B.behaviour_messages(B.latest_behaviour(priced, beh)).collect()
    assert sorted((m.key, m.value) for m in msgs) == [
        ("1", "s2"), ("1", "s2"), ("1", "s3"), ("1", "s3"), ("2", "s4"),
    ]


def test_trip_traffic_small_batch(spark, batch):
    rows = T.trip_traffic(I.trips(batch), AS_OF).collect()
    got = sorted((r.driverId, r.geoHash, r.distanceCovered, r.speedPerKM, r.trafficStatus) for r in rows)
    assert got == [
        ("d1", "w21z6h", 7, 30.0, "Heavy Traffic"),
        ("d2", "w21z6h", 13, 30.0, "Heavy Traffic"),
        ("d3", "w21xzy", 7, 40.0, "Medium Traffic"),
        ("d4", "w0xgqf", 7, None, "Free Traffic"),
        ("d7", "w283dh", 307, 310.0, "Free Traffic"),
    ]
    cong = T.cell_congestion(I.trips(batch), AS_OF).select("geoHash", "trafficStatus").collect()
    assert len(cong) == 4


def test_rejects_and_filtered(spark, batch):
    rej = I.message_rejects(batch).collect()
    assert [(r.value, r.stage) for r in rej] == [("5,abc", "location")]
    counts = P.cell_message_counts(I.location_events(batch)).collect()
    assert sum(r["count"] for r in counts) == 4 + 7  # four requests, seven driver reports


@pytest.mark.parametrize(
    "value,fields",
    [("4,\r", ["4", "\r"]), ("4,1:2,,", ["4", "1:2"]), ("4,1:2,1:2,3:4,\r", ["4", "1:2", "1:2", "3:4", "\r"])],
)
def test_only_commas_at_the_very_end_are_dropped(spark, value, fields):
    df = spark.createDataFrame([(value,)], "value string")
    assert df.select(message_fields("value")).first()[0] == fields


@pytest.mark.parametrize("text,number", [(" 2.5\r", 2.5), ("2.5\u0085", None), ("2.5\u2028", None), ("2.5\n", 2.5)])
def test_only_characters_up_to_space_are_trimmed(spark, text, number):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(decimal_number("text")).first()[0] == number


@pytest.mark.parametrize(
    "location,cell",
    [
        ("3.1:101.7", "w283dh"),
        ("57.64911:10.40744", "u4pruy"),
        ("42.6:-5.6", "ezs42e"),
        ("0:0", "7zzzzz"),
        ("1e-20:1e-20", "s00000"),
        ("90:180", "zzzzzz"),
        ("-90:-180", "000000"),
        ("95:200", "zzzzzz"),
        (" -6.2 :106.8", "qqguwr"),
    ],
)
def test_cells(spark, location, cell):
    ev = I.location_events(envelope(spark, [("demanddata", f"7,{location}")])).collect()
    assert [e.geoHash for e in ev] == [cell]
    assert ev[0].location == location


@pytest.mark.parametrize(
    "value",
    ["7,abc", "7,NaN:NaN", "7,-6.2:", "7,-6,21:106,84", "7,Infinity:106.8", "7,1e400:1", "7,:106.8", "7,0x1p3:1"],
)
def test_bad_locations_are_rejected(spark, value):
    batch = envelope(spark, [("demanddata", value)])
    assert I.location_events(batch).count() == 0
    assert [r.stage for r in I.message_rejects(batch).collect()] == ["location"]


@pytest.mark.parametrize("value", ["7,", "", None, ",,,", "7"])
def test_short_values_are_filtered_silently(spark, value):
    batch = envelope(spark, [("demanddata", value)])
    assert I.location_events(batch).count() == 0
    assert I.message_rejects(batch).count() == 0


def test_ids_are_kept_exactly(spark):
    batch = envelope(spark, [("demanddata", " 007 ,1.3:103.8"), ("demanddata", ",1.3:103.8")])
    assert sorted(e.id for e in I.location_events(batch).collect()) == ["", " 007 "]


def test_relanded_copies_count_once_and_retries_twice(spark):
    data = [
        ("demanddata", 0, 5, TS, "1,1.3:103.8"),
        ("demanddata", 0, 5, TS, "1,1.3:103.8"),
        ("demanddata", 0, 6, TS, "1,1.3:103.8"),
    ]
    batch = spark.createDataFrame(data, RIDE_MESSAGES)
    assert I.location_events(batch).count() == 2


@pytest.mark.parametrize(
    "src,dst,km,whole",
    [
        ("3.1:101.7", "1.3:103.8", 307.397, 307),
        ("1.30:103.80", "1.3:103.8", 0.0, 0),
        ("0:0", "0:0.004", 0.445, 0),
        ("0:0", "0:0.005", 0.556, 1),
        ("0:0", "0:1", 111.19, 111),
        ("0:0", "0:180", 20014.124, 20014),
    ],
)
def test_distances(spark, src, dst, km, whole):
    batch = envelope(spark, [("supplydata", f"d,0:0,{src},{dst},5")])
    t = I.trips(batch).collect()
    assert len(t) == 1
    assert abs(t[0].distanceKm - km) < 0.001
    assert t[0].distanceCovered == whole


def test_trip_with_bad_endpoint_is_still_supply(spark):
    batch = envelope(spark, [("supplydata", "d,1.3:103.8,abc,0:1,5"), ("demanddata", "1,1.3:103.8")])
    assert I.trips(batch).count() == 0
    assert [r.stage for r in I.message_rejects(batch).collect()] == ["trip"]
    (row,) = P.surge_pricing(I.location_events(batch), AS_OF).collect()
    assert row.num_drivers == 1 and row.surgePriceMultiplier == 1.0


@pytest.mark.parametrize(
    "dur,expected", [("5", 5.0), (" 7 ", 7.0), ("NA", None), ("", None), ("-3", -3.0), ("2.5", 2.5), ("0", 0.0)]
)
def test_trip_durations(spark, dur, expected):
    batch = envelope(spark, [("supplydata", f"d,1.3:103.8,0:0,0:1,{dur},debug tail")])
    (t,) = I.trips(batch).collect()
    assert t.tripDuration == expected


def test_empty_trailing_duration_is_not_a_trip(spark):
    # A trailing empty fifth field is dropped with the trailing comma.
    batch = envelope(spark, [("supplydata", "d,1.3:103.8,0:0,0:1,")])
    assert I.trips(batch).count() == 0
    assert I.location_events(batch).count() == 1


def test_ratio_rounding_and_classes(spark):
    # 7 km over 20 minutes is 0.35, which rounds half up to 0.4.
    batch = envelope(spark, [("supplydata", "d,1.3:103.8,0:0,0:0.063,20")])
    (r,) = T.cell_traffic(I.trips(batch)).collect()
    assert r.speedPerKM == 40.0 and r.trafficStatus == "Medium Traffic"


@pytest.mark.parametrize(
    "line,tokens",
    [("a A a", ["a", "A", "a"]), (" a  b ", ["", "a", "", "b"]), ("", [""]), ("   ", []), ("x\ty z", ["x\ty z"])],
)
def test_tokens(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "value STRING")
    assert df.select(space_tokens(F.col("value")).alias("t")).first().t == tokens


def _bisect(lat: Fraction, lon: Fraction) -> str:
    lo_la, hi_la, lo_lo, hi_lo = Fraction(-90), Fraction(90), Fraction(-180), Fraction(180)
    code = 0
    for i in range(30):
        if i % 2 == 0:
            mid = (lo_lo + hi_lo) / 2
            bit = lon > mid
            lo_lo, hi_lo = (mid, hi_lo) if bit else (lo_lo, mid)
        else:
            mid = (lo_la + hi_la) / 2
            bit = lat > mid
            lo_la, hi_la = (mid, hi_la) if bit else (lo_la, mid)
        code = code * 2 + int(bit)
    return "".join(GEOHASH_ALPHABET[(code >> (25 - 5 * j)) & 31] for j in range(6))


def test_geohash_matches_exact_bisection_on_cell_edges(spark):
    import math

    pts = []
    for k in range(-16384, 16385, 397):
        for axis_w, other in ((180 / 16384, 0.3), (90 / 16384, 0.7)):
            edge = k * axis_w
            for v in (math.nextafter(edge, -math.inf), edge, math.nextafter(edge, math.inf)):
                if axis_w == 180 / 16384 and abs(v) <= 180:
                    pts.append((other, v))
                elif axis_w == 90 / 16384 and abs(v) <= 90:
                    pts.append((v, other))
    df = spark.createDataFrame(pts, "lat DOUBLE, lon DOUBLE")
    got = with_geohash(df, F.col("lat"), F.col("lon")).collect()
    for r in got:
        assert r.geoHash == _bisect(Fraction(r.lat), Fraction(r.lon)), (r.lat, r.lon)
