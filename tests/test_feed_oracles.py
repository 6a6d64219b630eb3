"""Feed-file jobs against DuckDB SQL, with a fixed stamp."""

from __future__ import annotations

import datetime as dt

import pytest

from geosurge.plans import feeds
from geosurge.plans import reference_sql as R
from tests.oracle import check

AS_OF = dt.datetime(2026, 3, 9, 6, 30, tzinfo=dt.timezone.utc)
AS_OF_SQL = "2026-03-09 06:30:00+00"


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_surge_from_files(spark, request, scale):
    folder = request.getfixturevalue(scale)
    check(feeds.surge_from_files(spark, folder, as_of=AS_OF), folder, R.surge_from_files_sql(AS_OF_SQL))


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_traffic_from_files(spark, request, scale):
    folder = request.getfixturevalue(scale)
    check(feeds.traffic_from_files(spark, folder, as_of=AS_OF), folder, R.traffic_from_files_sql(AS_OF_SQL))


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_feed_file_audit(spark, request, scale):
    folder = request.getfixturevalue(scale)
    check(feeds.feed_file_audit(spark, folder), folder, R.FEED_FILE_AUDIT_SQL)


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_load_feed_files(spark, request, scale):
    folder = request.getfixturevalue(scale)
    df = feeds.load_feed_files(spark, folder).select("topic", "value", "file_name", "line_no")
    check(df, folder, R.LOAD_FEED_FILES_KEYS_SQL)


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_feed_rejects(spark, request, scale):
    folder = request.getfixturevalue(scale)
    df = feeds.feed_rejects(spark, folder).select("topic", "file_name", "line_no", "value", "stage")
    check(df, folder, R.FEED_REJECTS_SQL)
