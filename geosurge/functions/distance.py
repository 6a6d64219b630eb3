"""Great-circle trip length by the spherical law of cosines.

The central angle in degrees is scaled by 111.18957696 km per degree, which is
60 nautical miles per degree, times 1.1515 statute miles per nautical mile,
times 1.609344 km per mile.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KM_PER_DEGREE = 111.18957696


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Unrounded distance in km; 0 when both endpoints are equal.

    The cosine is clamped to [-1, 1], so rounding noise never turns a
    distance into NaN.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    c = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(F.radians(lon1 - lon2))
    c = F.when(c > 1.0, F.lit(1.0)).when(c < -1.0, F.lit(-1.0)).otherwise(c)
    km = F.degrees(F.acos(c)) * F.lit(KM_PER_DEGREE)
    same = (lat1 == lat2) & (lon1 == lon2)
    return F.when(same, F.lit(0.0)).otherwise(km)


def whole_km(km: Column) -> Column:
    """Distance rounded half up to whole kilometres."""
    return F.round(km, 0).cast("long")
