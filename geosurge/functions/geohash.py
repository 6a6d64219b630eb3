"""Geohash cells computed with integer arithmetic on built-in expressions.

A geohash of ``n`` characters holds ``5n`` bits that alternate between
longitude and latitude, starting with longitude.  Each bit halves the axis
interval; the bit is 1 only when the value is strictly greater than the
interval's midpoint, so a point on a shared edge belongs to the southern or
western cell and ``0:0`` is ``7zzzzz``.  Values outside the valid range fall
in the outermost cell.

Instead of bisecting bit by bit, each axis gets its cell index in one step:
``index = ceil(v / w) + 2^(b-1) - 1`` with cell width ``w = h / 2^(b-1)``,
clamped to ``[0, 2^b - 1]``.  The cell width is a dyadic fraction of 90 or
180, and ``ceil`` of the correctly rounded quotient equals the exact ceiling
for every double in range; the tests compare it with exact rational bisection
at cell edges and their neighbouring doubles.  Each character is then looked
up from the bits it takes from the two indexes.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_tmp_ids = itertools.count()

# The 32 characters of the geohash alphabet, in code order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

PRECISION = 6


def axis_bits(precision: int) -> tuple[int, int]:
    """Bits of longitude and latitude in a geohash of ``precision`` chars."""
    total = 5 * precision
    return (total + 1) // 2, total // 2


def _and(a: Column, b) -> Column:
    return a.bitwiseAND(b)


def _or(a: Column, b) -> Column:
    return a.bitwiseOR(b)


def _deinterleave(code: Column, lon_bits: int, lat_bits: int) -> tuple[Column, Column]:
    """Split an interleaved code (longitude first) into the axis indexes."""
    total = lon_bits + lat_bits
    lon_terms, lat_terms = [], []
    for b in range(total):
        bit = _and(F.shiftright(code, total - 1 - b), F.lit(1))
        if b % 2 == 0:
            lon_terms.append(F.shiftleft(bit, lon_bits - 1 - b // 2))
        else:
            lat_terms.append(F.shiftleft(bit, lat_bits - 1 - b // 2))

    def _sum(ts):
        out = ts[0]
        for t in ts[1:]:
            out = _or(out, t)
        return out

    return _sum(lon_terms), _sum(lat_terms)


def _char_lookup(first_bits: int, second_bits: int) -> str:
    """The 32 geohash characters indexed by ``(a << second_bits) | b``, where
    ``a`` holds the character's bits of the axis it starts with and ``b`` those
    of the other axis; the character's five bits alternate a, b, a, ...
    """
    chars = []
    for a in range(1 << first_bits):
        for b in range(1 << second_bits):
            v = 0
            for pos in range(5):
                if pos % 2 == 0:
                    bit = (a >> (first_bits - 1 - pos // 2)) & 1
                else:
                    bit = (b >> (second_bits - 1 - pos // 2)) & 1
                v = (v << 1) | bit
            chars.append(GEOHASH_ALPHABET[v])
    return "".join(chars)


def axis_index_once(v: Column, half_range: float, bits: int) -> Column:
    """``axis_index`` for finite doubles, with ``v`` referenced once.

    ``ceil`` of the correctly rounded quotient equals the exact ceiling for
    every double in range (checked at every cell edge and both neighbouring
    doubles), so no correction step is needed here.
    """
    half_cells = 1 << (bits - 1)
    width = half_range / half_cells
    clamped = F.least(F.greatest(v, F.lit(-half_range)), F.lit(half_range))
    idx = F.ceil(clamped / F.lit(width)) + F.lit(half_cells - 1)
    return F.least(F.greatest(idx, F.lit(0)), F.lit((1 << bits) - 1))


def cell_text(lon_i: Column, lat_i: Column, precision: int = PRECISION) -> Column:
    """Geohash text from the two axis indexes; each character takes its
    three and two bits from the indexes and is looked up in one step."""
    lon_bits, lat_bits = axis_bits(precision)
    chars = []
    lon_used = lat_used = 0
    for j in range(precision):
        lon_first = (5 * j) % 2 == 0
        n_lon = 3 if lon_first else 2
        n_lat = 5 - n_lon
        lon_part = _and(F.shiftright(lon_i, lon_bits - lon_used - n_lon), F.lit((1 << n_lon) - 1))
        lat_part = _and(F.shiftright(lat_i, lat_bits - lat_used - n_lat), F.lit((1 << n_lat) - 1))
        lon_used += n_lon
        lat_used += n_lat
        if lon_first:
            key, table = _or(F.shiftleft(lon_part, n_lat), lat_part), _char_lookup(n_lon, n_lat)
        else:
            key, table = _or(F.shiftleft(lat_part, n_lon), lon_part), _char_lookup(n_lat, n_lon)
        chars.append(F.substr(F.lit(table), (key + 1).cast("int"), F.lit(1)))
    return F.concat(*chars)


def with_geohash(df: DataFrame, lat: Column, lon: Column, out: str = "geoHash", precision: int = PRECISION) -> DataFrame:
    """Add the geohash column ``out`` for the point ``(lat, lon)``.

    The axis indexes are one projection and the text the next, so every step
    uses its inputs a bounded number of times.  That keeps the generated code
    small even when the optimizer inlines the steps into a pushed-down filter.
    """
    n = next(_tmp_ids)
    ilo, ila = f"__gh_ilon_{n}", f"__gh_ilat_{n}"
    lon_bits, lat_bits = axis_bits(precision)
    df = df.withColumns(
        {ilo: axis_index_once(lon, 180.0, lon_bits), ila: axis_index_once(lat, 90.0, lat_bits)}
    )
    cell = F.when(lat.isNotNull() & lon.isNotNull(), cell_text(F.col(ilo), F.col(ila), precision))
    return df.withColumn(out, cell).drop(ilo, ila)


def cell_indexes(cell: Column, precision: int = PRECISION) -> Column:
    """Decode a geohash into ``STRUCT<lon_idx BIGINT, lat_idx BIGINT>``.

    The indexes count cells from the south-west corner; two cells share an
    edge or a corner exactly when both indexes differ by at most one.
    """
    lon_bits, lat_bits = axis_bits(precision)
    code = F.lit(0).cast("long")
    for j in range(precision):
        ch = F.substr(cell, F.lit(j + 1), F.lit(1))
        digit = (F.position(ch, F.lit(GEOHASH_ALPHABET)) - 1).cast("long")
        code = _or(F.shiftleft(code, 5), digit)
    lon_i, lat_i = _deinterleave(code, lon_bits, lat_bits)
    return F.struct(lon_i.alias("lon_idx"), lat_i.alias("lat_idx"))
