"""UTC time buckets by epoch arithmetic.

Buckets are computed from microseconds since the epoch, so they do not depend
on the session time zone and stay inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_to(ts: Column, micros: int) -> Column:
    """Greatest multiple of ``micros`` since 1970-01-01 UTC not after ``ts``."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(micros)))


def window_start(ts: Column, seconds: float) -> Column:
    """Start of the tumbling window of ``seconds`` that holds ``ts``."""
    return floor_to(ts, int(round(seconds * MICROS_PER_SECOND)))


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to the hour in UTC."""
    return floor_to(ts, MICROS_PER_HOUR)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    m = F.unix_micros(ts)
    days = (m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))
