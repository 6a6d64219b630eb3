"""One processing-time stamp per run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve_as_of(as_of: dt.datetime | str | None = None) -> dt.datetime:
    """The run's stamp as an aware UTC datetime; now if not given.

    Naive datetimes and ISO strings without an offset are read as UTC.
    """
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def high_water_mark(df: DataFrame, ts: str = "ts") -> dt.datetime | None:
    """Greatest ``ts`` of an input: the default stamp of a run, so that a
    rerun over the same input gives the same rows.  One scalar reaches the
    driver; the scan reads only the ``ts`` column.  The maximum is taken as
    microseconds since the epoch, so the result does not depend on the
    session or process time zone."""
    row = df.agg(F.max(F.unix_micros(F.col(ts))).alias("m")).first()
    m = row["m"] if row else None
    if m is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=m)


def stamp_columns(as_of: dt.datetime | str | None = None) -> tuple[Column, Column]:
    """``(measuredTimestamp, asOfDate)`` literals for one run."""
    t = resolve_as_of(as_of)
    return F.lit(t).cast("timestamp"), F.lit(t.date()).cast("date")
