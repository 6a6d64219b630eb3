"""The core jobs against independent DuckDB SQL, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from geosurge.plans import reference_sql as R
from geosurge.plans import rides, words
from tests.oracle import check

CASES = [
    ("location_events", rides.location_events, R.LOCATION_EVENTS_SQL),
    ("trip_reports", rides.trip_reports, R.TRIP_REPORTS_SQL),
    ("cell_message_counts", rides.cell_message_counts, R.CELL_MESSAGE_COUNTS_SQL),
    ("surge_pricing", rides.surge_pricing, R.SURGE_PRICING_SQL),
    ("latest_behaviour", rides.latest_behaviour, R.LATEST_BEHAVIOUR_SQL),
    ("trip_traffic", rides.trip_traffic, R.TRIP_TRAFFIC_SQL),
    ("cell_congestion", rides.cell_congestion, R.CELL_CONGESTION_SQL),
    ("word_count", words.word_count, R.WORD_COUNT_SQL),
    ("top_words", words.top_words, R.TOP_WORDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, scale, name, job, sql):
    folder = request.getfixturevalue(scale)
    check(job(spark, folder), folder, sql)


def test_message_rejects_keys(spark, sf01):
    df = rides.message_rejects(spark, sf01).select("topic", "partition_id", "msg_offset", "value", "stage")
    check(df, sf01, R.MESSAGE_REJECTS_KEYS_SQL)
