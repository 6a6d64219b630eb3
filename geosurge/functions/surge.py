"""Surge multiplier: demand count over supply count in a cell."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surge_multiplier(demand: Column, supply: Column) -> Column:
    """``demand / supply`` as a double, or 0.0 when there is no supply.

    There is no floor, cap or rounding; 0.0 means "no supply", not "no surge".
    """
    return F.coalesce(F.try_divide(demand.cast("double"), F.nullif(supply, F.lit(0)).cast("double")), F.lit(0.0))
