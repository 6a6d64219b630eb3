"""Speed index and traffic class of a cell.

The speed index is ``100 * round(total distance / total duration, 1)``.  It is
rounded before scaling, so it moves in steps of 10.  The class is read from
the rounded ratio: ``[0, 0.3]`` is heavy, ``(0.3, 0.6]`` medium, and anything
else (including NULL and negative ratios) free.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEAVY = "Heavy Traffic"
MEDIUM = "Medium Traffic"
FREE = "Free Traffic"


def rounded_ratio(distance: Column, duration: Column) -> Column:
    """Distance over duration rounded half up to one decimal; NULL when the
    duration is 0 or NULL."""
    return F.round(F.try_divide(distance.cast("double"), duration.cast("double")), 1)


def speed_index(ratio: Column) -> Column:
    return ratio * F.lit(100)


def traffic_class(ratio: Column, heavy_max: float = 0.3, medium_max: float = 0.6) -> Column:
    return (
        F.when((ratio >= 0) & (ratio <= heavy_max), F.lit(HEAVY))
        .when((ratio > heavy_max) & (ratio <= medium_max), F.lit(MEDIUM))
        .otherwise(F.lit(FREE))
    )
