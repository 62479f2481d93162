"""The nearest known business area of map cells that have none."""

from __future__ import annotations

from math import degrees

from pyspark.sql import Column, DataFrame, functions as F

from adlens.functions.geo import EARTH_RADIUS_M, cell_centre, distance_m
from adlens.session import stage


def nearest_areas(cells: DataFrame, places: DataFrame, reach_m: float = 5000.0) -> DataFrame:
    """Add ``area`` and ``distance_m``: the place nearest to each cell's centre, NULL if none is within reach.

    ``cells`` has a ``geohash``, ``places`` (name, lon, lat); of equally near places
    the smallest name counts.  Places fall into bins at least as wide as the
    reach, so a cell only meets those of its own bin and the ones around it.
    """
    size = 1.01 * degrees(reach_m / EARTH_RADIUS_M)
    band = lambda lat: F.floor(lat / size)
    # Degrees of longitude shrink towards the poles; the width suits the neighbouring bands too.
    width = lambda b: size / F.greatest(F.lit(0.01), F.cos(F.radians(F.least(F.lit(90.0), (F.abs(b + 0.5) + 1.5) * size))))
    column = lambda lon, b: F.floor(lon / width(b))
    around: Column = F.array(F.lit(-1), F.lit(0), F.lit(1))
    lon, lat = cell_centre(F.col("geohash"))
    known = stage(places.filter("lon is not null and lat is not null").select("name", F.col("lon").alias("place_lon"), F.col("lat").alias("place_lat"))
                  .distinct().withColumn("band", band(F.col("place_lat"))).withColumn("bin", column(F.col("place_lon"), F.col("band"))), "places")
    asked = (cells.select("geohash", lon.alias("lon"), lat.alias("lat")).select("*", F.explode(around).alias("up"))
             .withColumn("band", band(F.col("lat")) + F.col("up")).select("*", F.explode(around).alias("aside"))
             .withColumn("bin", column(F.col("lon"), F.col("band")) + F.col("aside")))
    away = distance_m(F.col("lon"), F.col("lat"), F.col("place_lon"), F.col("place_lat"))
    best = (asked.join(known, ["band", "bin"]).withColumn("distance_m", away).filter(F.col("distance_m") <= reach_m)
            .groupBy("geohash").agg(F.min(F.struct("distance_m", "name")).alias("best")))
    return cells.join(best, "geohash", "left").select(*cells.columns, F.col("best.name").alias("area"), F.col("best.distance_m").alias("distance_m"))
