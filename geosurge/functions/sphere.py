"""Points on the globe as unit vectors, for searches by distance.

Vectors have no edges at the poles or at 180 degrees of longitude, and the distance
from the chord between two of them is accurate however close they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from geosurge.functions.distance import KM_PER_DEGREE

RADIUS_KM = math.degrees(KM_PER_DEGREE)
AXES = ("x", "y", "z")
#: The two axes that are seen along each axis.
_FLAT = (("y", "z"), ("x", "z"), ("x", "y"))


def unit_vector(lat: Column, lon: Column) -> Column:
    """STRUCT<x, y, z> of a point given in degrees."""
    phi, lam = F.radians(lat), F.radians(lon)
    parts = (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))
    return F.struct(*[p.alias(a) for p, a in zip(parts, AXES, strict=True)])


def arc_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two unit vectors; 0 below a millimetre."""
    chord = F.sqrt(sum((F.pow(a[x] - b[x], 2) for x in AXES), F.lit(0.0)))
    km = 2 * RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0)))
    return F.when(km < 1e-6, F.lit(0.0)).otherwise(km)


def patch(point: Column, km: float, width: float = 2.0) -> Column:
    """The patch of the globe's surface that holds a point.  The globe is seen along the
    axis on which the point lies furthest out, under a flat grid with sides of ``width * km``.
    Opposite sides of the globe share their patches."""
    out = F.greatest(*[F.abs(point[a]) for a in AXES])
    found = F.lit(None)
    for i, flat in reversed(list(enumerate(_FLAT))):
        u, v = (F.floor(point[a] * (RADIUS_KM / (width * km))).alias(n) for a, n in zip(flat, "uv", strict=True))
        found = F.when(F.abs(point[AXES[i]]) == out, F.struct(F.lit(i).alias("axis"), u, v)).otherwise(found)
    return found


def patches_within(point: Column, km: float, width: float = 2.0) -> Column:
    """ARRAY of the patches of the same grid that hold all points up to ``km`` away:
    four at most if ``width`` is above 2, and the fewer the greater it is, but for places
    that lie as far out on two axes, which are seen along both."""
    side, reach = RADIUS_KM / (width * km), 1 / width + 1e-6
    out = F.greatest(*[F.abs(point[a]) for a in AXES])

    def along(axis: str) -> Column:
        return F.sequence(F.floor(point[axis] * side - reach), F.floor(point[axis] * side + reach))

    def seen(i: int, flat: tuple[str, str]) -> Column:
        cell = lambda u, v: F.struct(F.lit(i).alias("axis"), u.alias("u"), v.alias("v"))
        cells = F.flatten(F.transform(along(flat[0]), lambda u: F.transform(along(flat[1]), lambda v: cell(u, v))))
        # a point this near differs by at most ``km`` on each axis
        return F.when(F.abs(point[AXES[i]]) >= out - 2.001 * km / RADIUS_KM, cells).otherwise(F.slice(cells, 1, 0))

    return F.concat(*[seen(i, flat) for i, flat in enumerate(_FLAT)])
