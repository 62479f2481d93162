"""Counting reports over the log: regions, days, apps, ids, coordinates, top lists.

Distinct counts are written as two aggregates, first per (group, key) and
then per group, so a hot group is spread over many keys before it is counted
and no single task collects a whole group.  Top-k lists rank inside a window
whose row limit Spark pushes below the shuffle, so each map task forwards at
most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from adlens.functions.geo import in_mainland
from adlens.functions.ids import _prefixed, primary_user_id
from adlens.functions.text import parse_double, request_day
from adlens.schema import ID_COLUMNS

# log2 of the HLL sketch size: relative error about 1.04 / sqrt(2^16) = 0.4%.
SKETCH_LG_K = 16


def region_counts(log: DataFrame) -> DataFrame:
    """Rows per (provincename, cityname), compared exactly, NULL its own group."""
    return log.groupBy("provincename", "cityname").agg(F.count("*").alias("counts"))


def rows_and_distinct_keys(rows: DataFrame, group: Sequence[str], key: str,
                           rows_name: str, keys_name: str) -> DataFrame:
    """Per group: all rows, and distinct non-NULL ``key`` values, in two aggregates."""
    per_key = rows.groupBy(*group, key).agg(F.count("*").alias("_n"))
    return per_key.groupBy(*group).agg(
        F.sum("_n").alias(rows_name), F.count(key).alias(keys_name))


def with_user_key(log: DataFrame) -> DataFrame:
    """Add ``user_key``: the primary id, NULL for rows without an id."""
    return log.withColumn("user_key", primary_user_id(no_id=None))


def region_device_counts(log: DataFrame) -> DataFrame:
    """Rows and distinct devices per province and city."""
    rows = with_user_key(log).select("provincename", "cityname", "user_key")
    return rows_and_distinct_keys(rows, ["provincename", "cityname"], "user_key", "rows", "devices")


def daily_active_devices(log: DataFrame) -> DataFrame:
    """Rows and distinct devices per valid request day."""
    rows = with_user_key(log).select(request_day().alias("day"), "user_key").filter(F.col("day").isNotNull())
    return rows_and_distinct_keys(rows, ["day"], "user_key", "rows", "devices")


def app_daily_users(log: DataFrame) -> DataFrame:
    """Rows and distinct users per (day, appid)."""
    rows = with_user_key(log).select(request_day().alias("day"), "appid", "user_key") \
        .filter(F.col("day").isNotNull())
    return rows_and_distinct_keys(rows, ["day", "appid"], "user_key", "rows", "users")


def approx_distinct(rows: DataFrame, group: Sequence[str], key: str,
                    rows_name: str, est_name: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact rows and an HLL-sketch estimate of distinct non-NULL ``key`` per group.

    One aggregate with fixed-size, mergeable sketch buffers: a hot group costs
    no more memory than any other.  Small groups stay in the sketch's exact
    list mode, so their estimates are exact.
    """
    return rows.groupBy(*group).agg(
        F.count("*").alias(rows_name),
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).cast("double").alias(est_name))


def approx_region_devices(log: DataFrame) -> DataFrame:
    rows = with_user_key(log).select("provincename", "cityname", "user_key")
    return approx_distinct(rows, ["provincename", "cityname"], "user_key", "rows", "devices_est")


def approx_app_daily_users(log: DataFrame) -> DataFrame:
    rows = with_user_key(log).select(request_day().alias("day"), "appid", "user_key") \
        .filter(F.col("day").isNotNull())
    return approx_distinct(rows, ["day", "appid"], "user_key", "rows", "users_est")


def id_coverage(log: DataFrame) -> DataFrame:
    """Per id column: rows carrying it, distinct values, rows where it is the primary id."""
    prefixed = [_prefixed(c, p) for c, p in ID_COLUMNS]
    entries = []
    for i, (c, p) in enumerate(ID_COLUMNS):
        is_primary = F.coalesce(*prefixed[:i], F.lit(None).cast("string")).isNull() if i else F.lit(True)
        entries.append(F.when(prefixed[i].isNotNull(), F.struct(
            F.lit(c).alias("id_column"), F.col(c).alias("value"),
            is_primary.cast("long").alias("primary"))))
    exploded = log.select(F.explode(F.array_compact(F.array(*entries))).alias("e")).select("e.*")
    per_value = exploded.groupBy("id_column", "value").agg(
        F.count("*").alias("_n"), F.sum("primary").alias("_p"))
    per_column = per_value.groupBy("id_column").agg(
        F.sum("_n").alias("rows_present"), F.count("*").alias("distinct_values"),
        F.sum("_p").alias("primary_rows"))
    names = log.sparkSession.createDataFrame([(c,) for c, _ in ID_COLUMNS], "id_column string")
    return (names.join(per_column, "id_column", "left")
            .select("id_column",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("rows_present", "distinct_values", "primary_rows")]))


def coordinate_status() -> Column:
    """valid, transposed, out_of_range or unparsable, from the long and lat columns."""
    lon, lat = parse_double("long", None), parse_double("lat", None)
    return (F.when(lon.isNull() | lat.isNull(), "unparsable")
            .when(in_mainland(lon, lat), "valid")
            .when(in_mainland(lat, lon), "transposed")
            .otherwise("out_of_range"))


def coordinate_quality(log: DataFrame) -> DataFrame:
    """Row counts per coordinate status."""
    return log.groupBy(coordinate_status().alias("status")).agg(F.count("*").alias("rows"))


def top_k(counts: DataFrame, k: int, count_col: str, tie_col: str,
          group: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``count_col`` per group, ties by ``tie_col``.

    Ranks are 1..k, unique and consecutive.  Without a group the limit runs as
    a per-partition top-k before one final merge.
    """
    order = [F.col(count_col).desc(), F.col(tie_col).asc()]
    if not group:
        top = counts.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return top.withColumn(rank_col, F.row_number().over(w).cast("int"))
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn(rank_col, F.row_number().over(w).cast("int")) \
        .filter(F.col(rank_col) <= k)
