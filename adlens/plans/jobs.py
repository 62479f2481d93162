"""Whole jobs: ingest, tagging, the profile-store update and the identity job.

Jobs take DataFrames and output paths.  Results that later steps read twice
(the refreshed business-area cache, a report before it is rendered) are
written once to the shared folder and read back, so nothing is recomputed and
lineage stays short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from adlens.functions.ids import primary_user_id
from adlens.operators.enrich import attach_areas, enrich_app_name, with_geo_cell
from adlens.operators.geo_cache import refresh_and_store
from adlens.operators.identity import resolve_identities, row_ids
from adlens.operators.profiles import person_profiles, profile_lists, render_profiles, user_profiles
from adlens.operators.tags import apply_rules, builtin_rules
from adlens.operators.reports import region_counts
from adlens.sinks.reports import append_report_table, write_text_lines
from adlens.session import stage
from adlens.sources.log import ingest, scan_ad_log, scan_raw_log, write_ad_log
from adlens.sources.profile_store import read_profile_store


# Log columns the built-in tag rules read.
TAG_INPUT_COLUMNS = [
    "adspacetype", "adspacetypename", "adplatformproviderid", "appid", "appname", "client",
    "networkmannername", "ispname", "keywords", "provincename", "cityname", "long", "lat",
]


def ingest_log_files(spark: SparkSession, raw_path: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Type the log's text files and store them: (stored log, stored rejects).

    Rows go to ``out_path/log`` as Snappy Parquet, lines with too few fields to
    ``out_path/rejected``; together they are all lines of the input.
    """
    accepted, rejected = ingest(scan_raw_log(spark, raw_path), "value")
    write_ad_log(accepted, f"{out_path}/log")
    rejected.write.mode("errorifexists").parquet(f"{out_path}/rejected")
    return scan_ad_log(spark, f"{out_path}/log"), spark.read.parquet(f"{out_path}/rejected")


def tag_events(log: DataFrame, app_dict: DataFrame, cache: DataFrame,
               extra_rules: Sequence[Column] = (), keep: Sequence[str] = ("sessionid",),
               compat: bool = False, business_areas: bool = True) -> DataFrame:
    """Each log row's ``keep`` columns, user key and ordered tag list.

    ``app_dict`` is (appid, appname); ``cache`` is (geohash, areas list), the
    business-area cache, normally refreshed first.  ``extra_rules`` run after
    the ten built-in rules.  ``compat=True`` tags as older jobs did: only blank
    slot names get ``LN``, blank app names are never looked up, the keyword length test applies to the whole field,
    and longitude is read from ``lat`` (and latitude from ``long``).
    ``business_areas=False`` omits the area tags.
    """
    # Carry only the columns the rules read, and one key in place of the ids, which
    # keeps later projections and joins small; a caller's rules may read any column, so keep all then.
    used = [c for c in dict.fromkeys([*keep, *TAG_INPUT_COLUMNS]) if c in log.columns]
    keyed = log.withColumn("_user_key", primary_user_id())
    narrow = keyed if extra_rules else keyed.select(*used, "_user_key")
    if compat:
        app_dict = app_dict.filter(F.lit(False))
    rows = with_geo_cell(enrich_app_name(narrow, app_dict), transposed=compat)
    rows = attach_areas(rows, cache)
    return apply_rules(rows, builtin_rules(compat, business_areas) + list(extra_rules), keep, F.col("_user_key"))


def day_profiles(tagged: DataFrame, day: str) -> DataFrame:
    """(user_key, day, tags) with tags summed per key and sorted by tag."""
    lists = profile_lists(user_profiles(tagged), "user_key")
    return lists.select("user_key", F.lit(day).alias("day"), "tags")


def upsert_day(spark: SparkSession, store_path: str, new_profiles: DataFrame,
               day: str, staging_path: str) -> DataFrame:
    """Replace the (user, ``day``) rows of the store with ``new_profiles``.

    Stored rows of that day whose user has no new profile are kept.  The new
    partition is staged first, because a job cannot read and overwrite the
    same folder; then only ``day=<day>`` is overwritten, leaving other days
    untouched.
    """
    new_profiles = stage(new_profiles, "day-profiles")
    store = read_profile_store(spark, store_path)
    old_day = store.filter(F.col("day") == day)
    kept = old_day.join(new_profiles.select("user_key"), "user_key", "left_anti")
    merged = new_profiles.select("user_key", "tags", "day").unionByName(kept.select("user_key", "tags", "day"))
    merged.write.mode("errorifexists").partitionBy("day").parquet(staging_path)
    staged = spark.read.schema("user_key string, tags array<struct<tag:string,weight:bigint>>, day string") \
        .parquet(staging_path).filter(F.col("day") == day)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(store_path))
    return read_profile_store(spark, store_path)


def carrier_funnel_report(spark: SparkSession, log: DataFrame, out_path: str) -> DataFrame:
    """Carrier funnel stored as Parquet under ``out_path/report`` and as text lines
    under ``out_path/lines``; returns the stored report."""
    from adlens.operators.funnel import carrier_funnel, funnel_text_lines
    carrier_funnel(log).write.mode("errorifexists").parquet(f"{out_path}/report")
    report = spark.read.parquet(f"{out_path}/report")
    write_text_lines(funnel_text_lines(report, "carrier"), f"{out_path}/lines")
    return report


def person_profile_job(spark: SparkSession, log: DataFrame, app_dict: DataFrame,
                       cache: DataFrame, out_path: str) -> DataFrame:
    """Tag rows, resolve ids into persons and merge weights per person.

    Writes ``profiles`` (Parquet) and ``rendered`` (one text line per person)
    under ``out_path`` and returns the stored profiles.
    """
    tagged = tag_events(log, app_dict, cache)
    identity_map = resolve_identities(log)
    profiles = person_profiles(tagged, identity_map)
    profiles.write.mode("errorifexists").parquet(f"{out_path}/profiles")
    stored = spark.read.parquet(f"{out_path}/profiles")
    rendered = render_profiles(stored)
    write_text_lines(rendered.select(F.concat_ws(" ", "person_id", "profile").alias("value")),
                     f"{out_path}/rendered")
    return stored


def erase_persons(spark: SparkSession, log: DataFrame, store: DataFrame, erased: DataFrame, out_path: str,
                  deny: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Write the log and the profiles without the ``erased`` ids: (stored log, stored profiles).

    All ids of a row outside ``deny`` belong to one person, so its first one tells
    whether the row goes.  Rows without such an id stay.
    """
    erased = stage(erased.select("device_id"), "erased-ids")
    kept = log.withColumn("device_id", F.get(row_ids(log, deny), 0)).join(erased, "device_id", "left_anti").select(log.columns)
    write_ad_log(kept, f"{out_path}/log")
    store.join(erased, store["user_key"] == erased["device_id"], "left_anti").write.parquet(f"{out_path}/profiles")
    return scan_ad_log(spark, f"{out_path}/log"), spark.read.parquet(f"{out_path}/profiles")


def nightly_run(spark: SparkSession, lines: DataFrame, app_dict: DataFrame, geo_areas: DataFrame, replies: DataFrame,
                store_path: str, day: str, out_path: str) -> DataFrame:
    """From collector lines to reports and updated profiles; returns the profile store.

    Writes the typed log, the rejected lines, the region report (a SQL table named
    after the last part of ``out_path``), the carrier report and the refreshed area
    cache under ``out_path``, and replaces ``day``'s profiles in the store.
    """
    accepted, rejected = ingest(lines)
    write_ad_log(accepted, f"{out_path}/log")
    rejected.write.mode("errorifexists").parquet(f"{out_path}/rejected")
    log = scan_ad_log(spark, f"{out_path}/log")
    append_report_table(region_counts(log), "regions_" + out_path.rsplit("-", 1)[-1], f"{out_path}/regions")
    carrier_funnel_report(spark, log, f"{out_path}/carriers")
    cache = refresh_and_store(spark, log, geo_areas, replies, f"{out_path}/areas")
    tagged = tag_events(log.filter(F.col("requestdate").startswith(day)), app_dict, cache)
    return upsert_day(spark, store_path, day_profiles(tagged, day), day, f"{out_path}/day")
