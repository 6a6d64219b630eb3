"""Report jobs against DuckDB SQL on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from geosurge.plans import reference_sql as R
from geosurge.plans import reports, rides, words
from tests.oracle import check

CASES = [
    ("cell_surge_hourly", reports.cell_surge_hourly, R.CELL_SURGE_HOURLY_SQL, 1e-9),
    ("surge_hotspots_topk", reports.surge_hotspots_topk, R.SURGE_HOTSPOTS_TOPK_SQL, 1e-9),
    ("surge_windowed", reports.surge_windowed, R.SURGE_WINDOWED_SQL, 1e-9),
    ("surge_pricing_windowed", reports.surge_pricing_windowed, R.SURGE_PRICING_WINDOWED_SQL, 1e-9),
    ("peak_surge_per_cell", reports.peak_surge_per_cell, R.PEAK_SURGE_PER_CELL_SQL, 1e-9),
    ("surge_alerts", reports.surge_alerts, R.SURGE_ALERTS_SQL, 1e-9),
    ("surge_sliding", reports.surge_sliding, R.SURGE_SLIDING_SQL, 1e-9),
    ("unmet_demand_cells", reports.unmet_demand_cells, R.UNMET_DEMAND_CELLS_SQL, 1e-9),
    ("supply_only_cells", reports.supply_only_cells, R.SUPPLY_ONLY_CELLS_SQL, 1e-9),
    ("customer_request_counts", reports.customer_request_counts, R.CUSTOMER_REQUEST_COUNTS_SQL, 1e-9),
    ("customer_surge_exposure", reports.customer_surge_exposure, R.CUSTOMER_SURGE_EXPOSURE_SQL, 1e-9),
    ("unmatched_requests", reports.unmatched_requests, R.UNMATCHED_REQUESTS_SQL, 1e-9),
    ("driver_trip_summary", reports.driver_trip_summary, R.DRIVER_TRIP_SUMMARY_SQL, 1e-9),
    ("latest_driver_positions", reports.latest_driver_positions, R.LATEST_DRIVER_POSITIONS_SQL, 1e-9),
    ("distinct_customers_per_cell", reports.distinct_customers_per_cell, R.DISTINCT_CUSTOMERS_PER_CELL_SQL, 1e-9),
    ("driver_cell_coverage", reports.driver_cell_coverage, R.DRIVER_CELL_COVERAGE_SQL, 1e-9),
    ("cell_counts_rollup", reports.cell_counts_rollup, R.CELL_COUNTS_ROLLUP_SQL, 1e-9),
    ("message_quality_daily", reports.message_quality_daily, R.MESSAGE_QUALITY_DAILY_SQL, 1e-9),
    ("late_messages", reports.late_messages, R.LATE_MESSAGES_SQL, 1e-9),
    ("driver_sessions", reports.driver_sessions, R.DRIVER_SESSIONS_SQL, 1e-9),
    ("congestion_daily", reports.congestion_daily, R.CONGESTION_DAILY_SQL, 1e-9),
    ("hourly_cell_traffic", reports.hourly_cell_traffic, R.HOURLY_CELL_TRAFFIC_SQL, 1e-9),
    ("congestion_windowed", reports.congestion_windowed, R.CONGESTION_WINDOWED_SQL, 1e-9),
    ("trip_traffic_windowed", reports.trip_traffic_windowed, R.TRIP_TRAFFIC_WINDOWED_SQL, 1e-9),
    ("congestion_transitions", reports.congestion_transitions, R.CONGESTION_TRANSITIONS_SQL, 1e-9),
    ("trip_duration_regression", reports.trip_duration_regression, R.TRIP_DURATION_REGRESSION_SQL, 1e-6),
    ("location_cells", rides.location_cells, R.LOCATION_CELLS_SQL, 1e-9),
    ("trip_distances", rides.trip_distances, R.TRIP_DISTANCES_SQL, 1e-6),
    ("demand_positions", rides.demand_positions, R.DEMAND_POSITIONS_SQL, 1e-9),
    ("supply_positions", rides.supply_positions, R.SUPPLY_POSITIONS_SQL, 1e-9),
    ("behaviour_messages", rides.behaviour_messages, R.BEHAVIOUR_MESSAGES_SQL, 1e-9),
    ("latest_behaviour_snapshot", rides.latest_behaviour_snapshot, R.LATEST_BEHAVIOUR_SNAPSHOT_SQL, 1e-9),
    ("search_term_counts", rides.search_term_counts, R.SEARCH_TERM_COUNTS_SQL, 1e-9),
    ("behaviour_quality", rides.behaviour_quality, R.BEHAVIOUR_QUALITY_SQL, 1e-9),
    ("word_count_windowed", words.word_count_windowed, R.WORD_COUNT_WINDOWED_SQL, 1e-9),
]


@pytest.mark.parametrize("name,job,sql,tol", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, scale, name, job, sql, tol):
    folder = request.getfixturevalue(scale)
    check(job(spark, folder), folder, sql, tol)
