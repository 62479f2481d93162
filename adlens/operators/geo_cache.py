"""Keeping the business-area cache current from saved geocoding replies.

The cache maps a 6-character geohash cell to its list of area names.  A
refresh adds the log's located cells that the cache lacks, using the latest
saved reply with a non-empty area list (ties broken by the smaller list), and
never changes a cached cell.  Cells whose replies are all empty or failed stay
missing and are asked again next time.  Everything is set-based: distinct
cells of the log (a partial aggregate), an anti join, and one aggregate over
the replies, so no lookup happens per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlens.operators.enrich import located_rows
from adlens.sources.geo import parse_geo_responses, split_cached_areas


def log_cells(log: DataFrame, transposed: bool = False) -> DataFrame:
    """Distinct cells of located log rows with their row counts."""
    return located_rows(log, transposed).groupBy("geohash").agg(F.count("*").alias("rows"))


def best_replies(replies: DataFrame, compat: bool = False) -> DataFrame:
    """Per cell, the area list of its latest non-empty reply (ties: smaller list)."""
    parsed = parse_geo_responses(replies, compat).filter(F.size("areas") > 0)
    pick = F.min(F.struct((-F.unix_micros("fetched_at")).alias("age"), F.col("areas").alias("areas")))
    return parsed.groupBy("geohash").agg(pick.alias("_p")).select("geohash", "_p.areas")


def refresh_business_areas(log: DataFrame, cache: DataFrame, replies: DataFrame,
                           compat: bool = False) -> DataFrame:
    """The cache after one refresh; ``cache`` has ``areas`` as a list.

    ``compat=True`` reads coordinates transposed and names areas as older jobs did.
    """
    missing = log_cells(log, compat).select("geohash").join(cache.select("geohash"), "geohash", "left_anti")
    added = missing.join(best_replies(replies, compat), "geohash", "inner")
    return cache.select("geohash", "areas").unionByName(added)


def refresh_and_store(spark: SparkSession, log: DataFrame, geo_areas: DataFrame,
                      replies: DataFrame, path: str, compat: bool = False) -> DataFrame:
    """Refresh the cache read from the raw ``geo_areas`` table, store it at ``path``
    and return the stored copy, so later steps read the result rather than
    recompute it."""
    refreshed = refresh_business_areas(log, split_cached_areas(geo_areas), replies, compat)
    refreshed.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def unresolved_cells(log: DataFrame, cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Log cells missing from the cache, their located rows, replies and usability."""
    missing = log_cells(log).join(cache.select("geohash"), "geohash", "left_anti")
    answers = (parse_geo_responses(replies).groupBy("geohash")
               .agg(F.count("*").alias("replies"), F.bool_or(F.size("areas") > 0).alias("usable")))
    return (missing.join(answers, "geohash", "left")
            .select("geohash", "rows",
                    F.coalesce("replies", F.lit(0)).cast("long").alias("replies"),
                    F.coalesce("usable", F.lit(False)).alias("usable")))
