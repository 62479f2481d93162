"""Lookups that attach dimension values to log rows.

Both dimensions are unique per key, so a left join keeps every log row
exactly once.  They are stored before the join, so Spark knows their size and
broadcasts small ones; otherwise it shuffles both sides and can split a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from adlens.functions.geo import coordinates, in_mainland, with_geohash
from adlens.functions.text import is_not_blank
from adlens.session import stage

UNKNOWN_APP = "unknow"


def enrich_app_name(log: DataFrame, app_dict: DataFrame) -> DataFrame:
    """Add ``app_name``: the row's non-blank appname, else the dictionary name, else unknow."""
    d = stage(app_dict.select("appid", F.col("appname").alias("_dict_name")), "app-names")
    joined = log.join(d, "appid", "left")
    name = F.when(is_not_blank("appname"), F.col("appname")) \
        .otherwise(F.coalesce(F.col("_dict_name"), F.lit(UNKNOWN_APP)))
    return joined.withColumn("app_name", name).drop("_dict_name")


def with_geo_cell(rows: DataFrame, transposed: bool = False) -> DataFrame:
    """Add ``geohash``: the row's cell, or NULL when the row is not located."""
    lon, lat = coordinates(transposed)
    step = rows.withColumns({"_lon": lon, "_lat": lat})
    located = in_mainland(F.col("_lon"), F.col("_lat"))
    return with_geohash(step, "_lon", "_lat", located=located).drop("_lon", "_lat")


def located_rows(log: DataFrame, transposed: bool = False) -> DataFrame:
    """Rows inside the mainland box, with ``_lon``, ``_lat`` and their ``geohash`` cell."""
    lon, lat = coordinates(transposed)
    step = (log.withColumns({"_lon": lon, "_lat": lat})
            .filter(in_mainland(F.col("_lon"), F.col("_lat"))))
    return with_geohash(step, "_lon", "_lat")


def attach_areas(rows: DataFrame, cache: DataFrame) -> DataFrame:
    """Left-join each row's ``geohash`` to the cache's ``areas`` list (NULL if absent)."""
    c = stage(cache.select("geohash", "areas"), "cell-areas")
    return rows.join(c, "geohash", "left")


def enrich_business_area(log: DataFrame, cache: DataFrame) -> DataFrame:
    """Located rows with their cell and its cached areas (empty list if not cached)."""
    rows = located_rows(log).select("sessionid", "geohash")
    out = attach_areas(rows, cache)
    return out.select("sessionid", "geohash",
                      F.coalesce("areas", F.array().cast("array<string>")).alias("areas"))
