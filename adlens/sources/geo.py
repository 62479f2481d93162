"""Saved reverse-geocoding replies and the business-area cache.

A reply is a JSON object with ``status`` and
``regeocode.addressComponent.businessAreas``, an array of objects with a
``name``.  Replies are parsed with Spark's VARIANT functions, which keep the
JSON type of every value, so a numeric name or a nested empty array can be
told apart from a real area name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from adlens.functions.text import parse_double

_AREAS_PATH = "$.regeocode.addressComponent.businessAreas"


def reply_areas(body: Column, compat: bool = False) -> Column:
    """Area names of one reply; empty when it failed or has no area list.

    ``compat=True`` names areas as older jobs did: a name with a comma gives
    several, and an area without a name is called ``null``.
    """
    v = F.try_parse_json(body)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    status_text = F.try_variant_get(v, "$.status", "string")
    status_num = F.try_variant_get(v, "$.status", "double")
    failed = status_text.isNull() | (status_text == "0") | F.coalesce(status_num == 0, F.lit(False))
    items = F.try_variant_get(v, _AREAS_PATH, "array<variant>")

    def is_named(x: Column) -> Column:
        name = F.try_variant_get(x, "$.name", "variant")
        return F.coalesce(
            F.schema_of_variant(x).startswith("OBJECT") & (F.schema_of_variant(name) == "STRING"),
            F.lit(False),
        )

    names = F.transform(F.filter(items, is_named), lambda x: F.try_variant_get(x, "$.name", "string"))
    if compat:
        areas = F.filter(items, lambda x: F.coalesce(F.schema_of_variant(x).startswith("OBJECT"), F.lit(False)))
        joined = F.array_join(F.transform(areas, lambda x: F.coalesce(
            F.try_variant_get(x, "$.name", "string"), F.to_json(F.try_variant_get(x, "$.name", "variant")), F.lit("null"))), ",")
        names = F.array_remove(F.split(joined, ","), "")
    empty = F.array().cast("array<string>")
    return F.when(is_object & ~failed & items.isNotNull(), names).otherwise(empty)


def reply_places(body: Column) -> Column:
    """(name, lon, lat) of each named area of one reply whose location is two numbers."""
    areas = F.try_variant_get(F.try_parse_json(body), _AREAS_PATH, "array<variant>")
    place = lambda x: F.struct(F.try_variant_get(x, "$.name", "string").alias("name"),
                               F.split(F.try_variant_get(x, "$.location", "string"), ",").alias("at"))
    named = F.filter(F.transform(areas, place), lambda x: F.array_contains(reply_areas(body), x["name"]) & (F.size(x["at"]) == 2))
    return F.transform(named, lambda x: F.struct(x["name"].alias("name"), parse_double(x["at"][0], None).alias("lon"), parse_double(x["at"][1], None).alias("lat")))


def parse_geo_responses(replies: DataFrame, compat: bool = False) -> DataFrame:
    """One row per reply: geohash, fetched_at and its list of area names."""
    return replies.select("geohash", "fetched_at", reply_areas(F.col("body"), compat).alias("areas"))


def split_cached_areas(cache: DataFrame) -> DataFrame:
    """Cache rows with ``areas`` as a list: split at commas, empty pieces dropped."""
    areas = F.filter(F.split(F.col("areas"), ",", -1), lambda s: s != "")
    return cache.select("geohash", areas.alias("areas"))
