"""The day-partitioned store of daily user profiles.

Layout: Parquet under one folder, partitioned by ``day`` (``yyyy-MM-dd``),
with columns ``user_key`` and ``tags array<struct<tag, weight>>``.  A day is
rewritten with dynamic partition overwrite, so other days are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlens.schema import TAGS_DDL

# A day is written by up to this many tasks.
FILES_PER_DAY = 64
STORE_SCHEMA = f"user_key string, tags {TAGS_DDL}, day string"


def create_profile_store(profiles: DataFrame, path: str) -> None:
    """Write (user_key, day, tags) rows as a new day-partitioned store."""
    (profiles.select("user_key", "tags", "day")
     .repartition("day", F.pmod(F.xxhash64("user_key"), F.lit(FILES_PER_DAY)))
     .write.mode("errorifexists").partitionBy("day").parquet(path))


def read_profile_store(spark: SparkSession, path: str) -> DataFrame:
    """The store as (user_key, day, tags); ``day`` stays text."""
    return spark.read.schema(STORE_SCHEMA).parquet(path).select("user_key", "day", "tags")
