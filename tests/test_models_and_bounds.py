"""Queries without reference SQL: checked against brute force, exact results
within their stated error bounds, held-out accuracy, or plan properties."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from geosurge.operators import behaviour as B
from geosurge.operators import forecast as Fc
from geosurge.operators.snapshot import VersionedTable
from geosurge.plans import feeds, jobs, reports, rides, words
from geosurge.sources.tables import read_customer_behaviour
from tests.oracle import assert_same_rows, duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_approx_distinct_per_cell_within_bound(spark, request, scale):
    folder = request.getfixturevalue(scale)
    exact = {(r.day, r.geoHash): r.customers for r in reports.distinct_customers_per_cell(spark, folder).collect()}
    for r in reports.approx_distinct_customers_per_cell(spark, folder).collect():
        c = exact[(r.day, r.geoHash)]
        assert abs(r.customers_estimate - c) <= max(2, 0.1 * c)
        assert r.customers_estimate <= r.requests
    ev = rides.events(spark, folder).where(F.col("type") == "supplydata")
    ev = reports.Rp.with_day(ev)
    exact_d = {(r.day, r.geoHash): r.d for r in ev.groupBy("day", "geoHash").agg(F.count_distinct("id").alias("d")).collect()}
    for r in reports.approx_distinct_drivers_per_cell(spark, folder).collect():
        d = exact_d[(r.day, r.geoHash)]
        assert abs(r.drivers_estimate - d) <= max(2, 0.1 * d)
        assert r.drivers_estimate <= r.reports


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_approx_words_within_bound(spark, request, scale):
    folder = request.getfixturevalue(scale)
    counts = {r.word: r["count"] for r in words.word_count(spark, folder).collect()}
    n = sum(counts.values())
    (row,) = words.approx_distinct_words(spark, folder).collect()
    assert row.tokens == n
    assert abs(row.distinct_estimate - len(counts)) <= 0.02 * len(counts)
    top = words.approx_top_words(spark, folder).collect()
    assert len(top) == min(20, len(counts))
    assert len({r.word for r in top}) == len(top)
    for r in top:
        assert abs(r.count_estimate - counts[r.word]) <= 0.001 * n
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    must = {w for w, c in counts.items() if c > twentieth + 0.002 * n}
    assert must <= {r.word for r in top}


def _quantile_bounds(values, q):
    values = sorted(values)
    n = len(values)

    def exact(p):
        p = min(1.0, max(0.0, p))
        for i, v in enumerate(values, start=1):
            if i / n >= p:
                return v
        return values[-1]

    return exact(q - 0.01), exact(q + 0.01)


def test_surge_quantiles_within_bound(spark, sf01):
    con = duck(sf01)
    from geosurge.plans import reference_sql as R

    # Multiplier met by every request, by brute force in DuckDB.
    sql = R.RIDE_EVENTS_CTE + """
    , h AS (SELECT date_trunc('hour', timezone('UTC', ts)) AS hr, geoHash,
                   count(*) FILTER (WHERE type = 'demanddata') AS d,
                   count(*) FILTER (WHERE type = 'supplydata') AS s
            FROM events GROUP BY ALL)
    SELECT h.hr, CASE WHEN h.s > 0 THEN h.d / h.s ELSE 0.0 END
    FROM events e JOIN h ON h.hr = date_trunc('hour', timezone('UTC', e.ts)) AND h.geoHash = e.geoHash
    WHERE e.type = 'demanddata'
    """
    per_hour = {}
    for hr, m in con.execute(sql).fetchall():
        per_hour.setdefault(hr, []).append(m)
    got = reports.surge_quantiles(spark, sf01).collect()
    assert len(got) == len(per_hour)
    for r in got:
        vals = per_hour[r.hour_start]
        assert r.requests == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = _quantile_bounds(vals, q)
            assert lo - 1e-12 <= v <= hi + 1e-12


def test_trip_distance_quantiles_within_bound(spark, sf01):
    t = rides.trip_reports(spark, sf01).select("geoHash", "distanceCovered").collect()
    per = {}
    for r in t:
        per.setdefault(r.geoHash, []).append(r.distanceCovered)
    for r in reports.trip_distance_quantiles(spark, sf01).collect():
        vals = per[r.geoHash]
        assert r.trips == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = _quantile_bounds(vals, q)
            assert lo <= v <= hi


def test_demand_forecast_beats_naive_baselines_on_held_out_hours(spark, sf01):
    ev = rides.events(spark, sf01)
    hourly = reports.Rp.with_hour(ev).where(F.col("type") == "demanddata").groupBy("hour_start", "geoHash").count()
    span = ev.agg(F.min("ts"), F.max("ts")).first()
    first = dt.datetime.fromtimestamp(span[0].timestamp(), dt.timezone.utc).replace(minute=0, second=0, microsecond=0)
    last = dt.datetime.fromtimestamp(span[1].timestamp(), dt.timezone.utc).replace(minute=0, second=0, microsecond=0)
    # The forecast is an expected count, so it is scored by squared error
    # over twelve held-out hours, against predicting zero and against
    # repeating the previous hour.
    err_model = err_zero = err_prev = 0.0
    for k in range(1, 13):
        target = last - dt.timedelta(hours=k)
        fc = Fc.forecast_next_hour(ev, target, first)
        actual = hourly.where(F.col("hour_start") == F.lit(target)).select("geoHash", F.col("count").alias("y"))
        prev_hour = F.lit(target - dt.timedelta(hours=1))
        prev = hourly.where(F.col("hour_start") == prev_hour).select("geoHash", F.col("count").alias("p"))
        j = fc.join(actual, "geoHash", "full").join(prev, "geoHash", "full")
        j = j.fillna(0.0, ["forecast_requests"]).fillna(0, ["y", "p"])
        row = j.agg(
            F.sum((F.col("forecast_requests") - F.col("y")) ** 2).alias("m"),
            F.sum(F.col("y") ** 2).alias("z"),
            F.sum((F.col("p") - F.col("y")) ** 2).alias("q"),
        ).first()
        err_model += row.m
        err_zero += row.z
        err_prev += row.q
    assert err_model < err_zero
    assert err_model < err_prev


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_behaviour_merge_in_any_order_with_replays(spark, request, scale):
    folder = request.getfixturevalue(scale)
    rows = read_customer_behaviour(spark, folder)
    part = F.pmod(F.xxhash64(*B.BEHAVIOUR_COLUMNS), F.lit(3))
    table = VersionedTable(spark, os.path.join(tempfile.mkdtemp(prefix="geosurge-merge-"), "t"), ["customerId"])
    for version, b in enumerate([2, 0, 1]):
        B.merge_behaviour_batch(table, rows.where(part == b), version)
    B.merge_behaviour_batch(table, rows.where(part == 0), 1)  # replayed batch
    B.merge_behaviour_batch(table, rows.where(part == 2), 3)  # delivered again later
    expected = B.latest_behaviour_snapshot(rows)
    assert_same_rows(rows_of_spark(table.read().select(*B.BEHAVIOUR_COLUMNS)), rows_of_spark(expected))


def test_pricing_job_counts_match_outputs_and_rerun_adds_nothing(spark, odd):
    out = tempfile.mkdtemp(prefix="geosurge-job-")
    as_of = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
    first = {r.output: r.rows for r in jobs.pricing_job(spark, odd, as_of=as_of, run_id="r1", out_dir=out).collect()}
    again = {r.output: r.rows for r in jobs.pricing_job(spark, odd, as_of=as_of, run_id="r1", out_dir=out).collect()}
    assert first == again
    assert first["surge_pricing"] == rides.surge_pricing(spark, odd, as_of).count()
    assert first["latest_behaviour"] == rides.latest_behaviour(spark, odd, as_of).count()
    assert first["trip_traffic"] == rides.trip_traffic(spark, odd, as_of).count()
    assert first["cell_congestion"] == rides.cell_congestion(spark, odd, as_of).count()
    assert first["message_rejects"] == rides.message_rejects(spark, odd).count()
    assert spark.read.orc(os.path.join(out, "surge_pricing")).count() == first["surge_pricing"]


def test_archive_rerun_keeps_one_copy(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="geosurge-archive-"), "a")
    a = jobs.archive_messages(spark, odd, archive_dir=out, batch_id="b1").count()
    b = jobs.archive_messages(spark, odd, archive_dir=out, batch_id="b1").count()
    c = jobs.archive_messages(spark, odd, archive_dir=out, batch_id="b2").count()
    distinct = rides.read_ride_messages(spark, odd).select("topic", "partition_id", "msg_offset").distinct().count()
    assert a == b == c == distinct


PLAN_QUERIES = [
    rides.surge_pricing, rides.latest_behaviour, rides.trip_traffic, rides.cell_congestion,
    rides.message_rejects, reports.customer_surge_exposure, reports.driver_sessions, reports.late_messages,
    reports.surge_sliding, reports.surge_quantiles, reports.cell_counts_rollup, words.word_count,
    words.top_words, feeds.feed_file_audit, reports.unmatched_requests,
]


@pytest.mark.parametrize("job", PLAN_QUERIES, ids=[q.__name__ for q in PLAN_QUERIES])
def test_plans_have_no_python_udf_or_cartesian_product(spark, sf01, job):
    plan = job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_driver_position_upsert_equals_latest_over_all(spark, odd):
    from geosurge.operators import reports as Rp

    ev = rides.events(spark, odd)
    part = F.pmod(F.col("msg_offset"), F.lit(3))
    table = VersionedTable(spark, os.path.join(tempfile.mkdtemp(prefix="geosurge-pos-"), "t"), ["driverId"])
    for version, p in enumerate([1, 2, 0]):
        Rp.merge_driver_positions(table, ev.where(part == p), version)
    Rp.merge_driver_positions(table, ev.where(part == 2), 1)  # replayed batch
    expected = Rp.latest_driver_positions(ev)
    assert_same_rows(
        rows_of_spark(table.read().select(*Rp.POSITION_COLUMNS)), rows_of_spark(expected.select(*Rp.POSITION_COLUMNS))
    )


def test_behaviour_quality_limits(spark, odd):
    report = rides.behaviour_quality(spark, odd)
    counts = {r.check_name: r.rows for r in report.collect()}
    assert set(counts) == set(B.BEHAVIOUR_CHECKS)
    assert B.enforce_quality_limits(report, {k: v for k, v in counts.items()}) == []
    worst = max(counts, key=counts.get)
    if counts[worst] > 0:
        with pytest.raises(B.BehaviourQualityError):
            B.enforce_quality_limits(report, {worst: counts[worst] - 1})
        assert len(B.enforce_quality_limits(report, {worst: counts[worst] - 1}, fail=False)) == 1


def test_surge_alerts_published_to_a_folder(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="geosurge-alerts-"), "alerts")
    alerts = reports.publish_surge_alerts(spark, odd, threshold=1.0, out_path=out)
    assert spark.read.parquet(out).count() == alerts.count()


def test_scans_read_only_needed_columns_and_push_the_topic_filter(spark, sf01):
    plan = rides.cell_message_counts(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "ReadSchema: struct<topic:string,partition_id:int,msg_offset:bigint,value:string>" in line
        assert "In(topic, [demanddata,supplydata])" in line
    plan = words.word_count(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert all("ts:" not in line for line in plan.splitlines() if "ReadSchema" in line)


def test_behaviour_lookup_is_scanned_once(spark, sf001):
    result = rides.latest_behaviour_snapshot(spark, sf001)
    result.collect()
    final = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
