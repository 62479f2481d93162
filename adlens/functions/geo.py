"""Coordinates and 6-character geohash cells computed as column arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from adlens.functions.text import parse_double

GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

EARTH_RADIUS_M = 6_371_000.0

# Mainland bounding box used to decide that a row is located.
LON_MIN, LON_MAX = 73.0, 136.0
LAT_MIN, LAT_MAX = 3.0, 53.0


def coordinates(transposed: bool = False) -> tuple[Column, Column]:
    """(lon, lat) as doubles from the ``long`` and ``lat`` columns, junk as 0.

    ``transposed`` reads longitude from ``lat`` and latitude from ``long``, as
    old jobs did.
    """
    lon, lat = parse_double("long"), parse_double("lat")
    return (lat, lon) if transposed else (lon, lat)


def in_mainland(lon: Column, lat: Column) -> Column:
    """True when the point lies inside the mainland box, ends included."""
    return lon.between(LON_MIN, LON_MAX) & lat.between(LAT_MIN, LAT_MAX)


# Masks that spread the low 16 bits of a value to the even bit positions.
_SPREAD_STEPS = [(8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)]


def _spread_step(c: Column, shift: int, mask: int) -> Column:
    return c.bitwiseOR(F.shiftleft(c, shift)).bitwiseAND(F.lit(mask).cast("long"))


def with_geohash(df: DataFrame, lon: str, lat: str, out: str = "geohash",
                 located: Column | None = None) -> DataFrame:
    """Add the standard 6-character geohash of (``lon``, ``lat``) as column ``out``.

    x = floor((lon + 180) / 360 * 2^15) and y = floor((lat + 90) / 180 * 2^15)
    are interleaved (longitude bit first) and read as six base-32 digits.
    The steps are separate columns, so Spark evaluates each once per row
    rather than inlining the coordinate parsing into every bit.  With
    ``located`` the cell is NULL where that condition is false.
    """
    step = df.withColumns({
        "_gx": F.floor((F.col(lon) + 180.0) / 360.0 * 32768.0).cast("long"),
        "_gy": F.floor((F.col(lat) + 90.0) / 180.0 * 32768.0).cast("long"),
    })
    for shift, mask in _SPREAD_STEPS:
        step = step.withColumns({
            "_gx": _spread_step(F.col("_gx"), shift, mask),
            "_gy": _spread_step(F.col("_gy"), shift, mask),
        })
    step = step.withColumn("_gbits", F.shiftleft(F.col("_gx"), 1).bitwiseOR(F.col("_gy")))
    chars = [
        F.substring(F.lit(GEOHASH_ALPHABET),
                    (F.shiftright(F.col("_gbits"), 25 - 5 * k).bitwiseAND(31) + 1).cast("int"), 1)
        for k in range(6)
    ]
    # Every digit is defined for any finite point; coalesce states that the cell
    # is never NULL, so the optimizer drops null checks it would otherwise infer
    # for joins on the cell and inline into the scan's filter.
    cell = F.coalesce(F.concat(*chars), F.lit(""))
    if located is not None:
        cell = F.when(located, cell)
    return step.withColumn(out, cell).drop("_gx", "_gy", "_gbits")


def cell_centre(geohash: Column) -> tuple[Column, Column]:
    """(lon, lat) of the centre of a 6-character geohash cell."""
    digit = lambda k: F.instr(F.lit(GEOHASH_ALPHABET), F.substring(geohash, k, 1)).cast("long") - 1
    bits = sum((F.shiftleft(digit(k), 30 - 5 * k) for k in range(1, 7)), F.lit(0).cast("long"))
    every_other = lambda first: sum((F.shiftleft(F.shiftright(bits, first - 2 * j).bitwiseAND(1), 14 - j) for j in range(15)), F.lit(0).cast("long"))
    return (every_other(29) + 0.5) / 32768.0 * 360.0 - 180.0, (every_other(28) + 0.5) / 32768.0 * 180.0 - 90.0


def distance_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371 km."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
