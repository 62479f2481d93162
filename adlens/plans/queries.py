"""One function per named query, each taking (spark, folder of tables).

The folder holds one Parquet file per table: ``ad_log``, ``ad_log_lines``,
``app_dict_lines``, ``geo_responses``, ``geo_areas`` and ``profile_store``.
Queries that write (caches, reports, stores) write into fresh folders under
the cluster's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlens.functions.carrier import device_os, normalize_carrier as carrier_of
from adlens.functions.geo import coordinates, in_mainland
from adlens.functions.ids import all_user_ids as all_ids_column, primary_user_id as primary_column
from adlens.functions.text import num, request_day, request_hour
from adlens.operators import attribution as at
from adlens.operators import audiences as au
from adlens.operators import funnel as fn
from adlens.operators import identity as idn
from adlens.operators import profiles as pf
from adlens.operators import reports as rp
from adlens.operators import tags as tg
from adlens.operators import visits as vs
from adlens.operators.enrich import attach_areas, enrich_app_name, enrich_business_area, located_rows
from adlens.operators.geo_cache import log_cells, refresh_and_store, unresolved_cells as unresolved
from adlens.operators.nearest import nearest_areas
from adlens.plans import jobs
from adlens.schema import ID_COLUMNS
from adlens.session import scratch_path, stage, table
from adlens.sinks import reports as sinks
from adlens.sources import app_dict as dct
from adlens.sources import geo as geo_src
from adlens.sources import log as log_src
from adlens.sources.profile_store import create_profile_store

# Placeholder ids shared by many devices, removed before identity resolution.
DEFAULT_DENY_LIST = ["IM000000000000000", "MC02:00:00:00:00:00"]
DEFAULT_PROFILE_DAY = "2026-03-02"
DEFAULT_ROLLING_END = "2026-03-03"
FIRST_DAYS = ("2026-03-01", "2026-03-02", "2026-03-03")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "ad_log")


def _app_dict(spark: SparkSession, folder: str) -> DataFrame:
    return dct.load_app_dict(table(spark, folder, "app_dict_lines"))


def _refreshed_cache(spark: SparkSession, folder: str, compat: bool = False) -> DataFrame:
    return refresh_and_store(spark, _log(spark, folder), table(spark, folder, "geo_areas"),
                             table(spark, folder, "geo_responses"), scratch_path(spark, "geo-cache"),
                             compat)


def _tagged(spark: SparkSession, folder: str, keep=("sessionid",)) -> DataFrame:
    return jobs.tag_events(_log(spark, folder), _app_dict(spark, folder),
                           _refreshed_cache(spark, folder), keep=keep)


def _row_tags(spark: SparkSession, folder: str, rule) -> DataFrame:
    """(sessionid, tag) for one rule over the whole log."""
    log = _log(spark, folder)
    return log.select("sessionid", F.inline(rule)).select("sessionid", "tag")


# --- ingest ---------------------------------------------------------------

def parse_ad_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed log rows from the raw collector lines."""
    return log_src.parse_ad_log(table(spark, folder, "ad_log_lines"))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines rejected by ingest, with their field counts."""
    lines = table(spark, folder, "ad_log_lines").select("source_file", "line_no", "line")
    return log_src.quarantine_bad_lines(lines)


def log_sql_view(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per province and city through SQL over the view ``log``."""
    return log_src.with_log_view(
        spark, _log(spark, folder),
        "SELECT provincename, cityname, count(*) AS counts FROM log GROUP BY provincename, cityname")


# --- funnels --------------------------------------------------------------

def carrier_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier funnel, stored once and also written as headerless text lines."""
    return jobs.carrier_funnel_report(spark, _log(spark, folder), scratch_path(spark, "carrier-funnel"))


def carrier_funnel_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier funnel with the older report's auction rules and unguarded ratios."""
    return fn.carrier_funnel(_log(spark, folder), compat=True)


def request_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, valid and ad requests per carrier."""
    return fn.request_metrics(_log(spark, folder), carrier_of("ispname").alias("carrier"))


def engagement_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions and clicks per carrier."""
    return fn.engagement_metrics(_log(spark, folder), carrier_of("ispname").alias("carrier"))


def auction_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Bids, wins, spend and cost per carrier."""
    return fn.auction_metrics(_log(spark, folder), carrier_of("ispname").alias("carrier"))


def region_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel per province and city."""
    return fn.funnel(_log(spark, folder), "provincename", "cityname")


def network_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel per logged network type, compared exactly."""
    return fn.funnel(_log(spark, folder), "networkmannername")


def device_os_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel per device operating system."""
    return fn.funnel(_log(spark, folder), device_os("client").alias("os"))


def channel_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel per ad platform provider."""
    return fn.funnel(_log(spark, folder), num("adplatformproviderid").cast("int").alias("adplatformproviderid"))


def ad_slot_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel per ad-slot type."""
    return fn.funnel(_log(spark, folder), num("adspacetype").cast("int").alias("adspacetype"))


def app_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel per app name, resolved through the dictionary."""
    rows = enrich_app_name(_log(spark, folder), _app_dict(spark, folder))
    return fn.funnel(rows, "app_name")


def hourly_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel per hour of valid request time; late rows count in their own hour."""
    rows = _log(spark, folder).withColumn("hour", request_hour()).filter(F.col("hour").isNotNull())
    return fn.funnel(rows, "hour")


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, impressions, clicks, wins and rows per session id."""
    return fn.session_funnel(_log(spark, folder))


def spend_by_advertiser(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, clicks, wins, spend and cost per advertiser."""
    return fn.spend_by_advertiser(_log(spark, folder))


def approx_winprice_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile winning price per carrier."""
    return fn.winprice_quantiles(_log(spark, folder))


def top_apps_by_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty apps with the most impressions."""
    rows = enrich_app_name(_log(spark, folder), _app_dict(spark, folder)).filter(fn.is_impression())
    counts = rows.groupBy("app_name").agg(F.count("*").alias("impressions"))
    return rp.top_k(counts, 20, "impressions", "app_name").select("rank", "app_name", "impressions")


def region_funnel_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel of the whole log, each province and each city in one report."""
    return fn.funnel_levels(_log(spark, folder))


# --- clicks and reach -----------------------------------------------------

def click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each click with the impression that led to it and the seconds between them."""
    return at.attribute_clicks(_log(spark, folder))


def advertiser_reach_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per advertiser, how many persons saw its ads how often, and how many of them clicked."""
    log = _log(spark, folder)
    return at.reach_frequency(log, idn.resolve_identities(log))


# --- regions, days, apps --------------------------------------------------

def region_report(spark: SparkSession, folder: str) -> DataFrame:
    """Region counts appended to a SQL table; returns the table's rows."""
    path = scratch_path(spark, "region-report")
    name = "region_report_" + path.rsplit("-", 1)[-1]
    sinks.append_report_table(rp.region_counts(_log(spark, folder)), name, path)
    return spark.table(name)


def region_report_json(spark: SparkSession, folder: str) -> DataFrame:
    """Region counts written as JSON partitioned by province and city, read back."""
    path = scratch_path(spark, "region-json") + "/report"
    sinks.write_partitioned_json(rp.region_counts(_log(spark, folder)), path, "provincename", "cityname")
    back = sinks.read_region_json(spark, path)
    return back.groupBy("provincename", "cityname").agg(F.sum("counts").alias("counts"))


def region_device_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct devices per province and city."""
    return rp.region_device_counts(_log(spark, folder))


def daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct devices per valid request day."""
    return rp.daily_active_devices(_log(spark, folder))


def app_daily_users(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct users per day and appid."""
    return rp.app_daily_users(_log(spark, folder))


def approx_region_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and sketch-estimated distinct devices per province and city."""
    return rp.approx_region_devices(_log(spark, folder))


def approx_app_daily_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and sketch-estimated distinct users per day and appid."""
    return rp.approx_app_daily_users(_log(spark, folder))


def coordinate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per coordinate status: valid, transposed, out of range, unparsable."""
    return rp.coordinate_quality(_log(spark, folder))


# --- row-level projections ------------------------------------------------

def normalize_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's carrier name mapped to one of three carriers or other."""
    return _log(spark, folder).select("sessionid", "ispname", carrier_of("ispname").alias("carrier"))


def primary_user_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's user key: its first non-blank device id, prefixed."""
    return _log(spark, folder).select("sessionid", primary_column().alias("user_key"))


def all_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's prefixed device ids in priority order."""
    return _log(spark, folder).select("sessionid", all_ids_column().alias("ids"))


def filter_valid_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inside the mainland box with their coordinates."""
    lon, lat = coordinates()
    return (_log(spark, folder).select("sessionid", lon.alias("lon"), lat.alias("lat"))
            .filter(in_mainland(F.col("lon"), F.col("lat"))))


def assign_geo_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Located rows with their 6-character geohash cell."""
    return located_rows(_log(spark, folder)).select(
        "sessionid", F.col("_lon").alias("lon"), F.col("_lat").alias("lat"), "geohash")


def id_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per id column: rows carrying it, distinct values, rows where it is primary."""
    return rp.id_coverage(_log(spark, folder))


# --- dictionary and geo ---------------------------------------------------

def load_app_dict(spark: SparkSession, folder: str) -> DataFrame:
    """The appid-to-name dictionary, last line winning."""
    return _app_dict(spark, folder)


def app_dict_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Appids with more than one name, and the name that wins."""
    return dct.app_dict_conflicts(table(spark, folder, "app_dict_lines"))


def enrich_app_name_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's app name: own name, dictionary name, or unknow."""
    rows = enrich_app_name(_log(spark, folder), _app_dict(spark, folder))
    return rows.select("sessionid", "appid", "appname", "app_name")


def parse_geo_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Area names of each saved geocoding reply."""
    return geo_src.parse_geo_responses(table(spark, folder, "geo_responses"))


def enrich_business_area_query(spark: SparkSession, folder: str) -> DataFrame:
    """Located rows with their cell's cached areas, no refresh."""
    cache = geo_src.split_cached_areas(table(spark, folder, "geo_areas"))
    return enrich_business_area(_log(spark, folder), cache)


def business_area_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The refreshed business-area cache, stored for later runs and read back."""
    return _refreshed_cache(spark, folder)


def unresolved_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Log cells missing from the cache, with traffic and whether a reply can fill them."""
    cache = geo_src.split_cached_areas(table(spark, folder, "geo_areas"))
    return unresolved(_log(spark, folder), cache, table(spark, folder, "geo_responses"))


def business_area_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Per area: tagging occurrences, distinct devices, impressions and clicks."""
    log = _log(spark, folder)
    cache = _refreshed_cache(spark, folder)
    located = located_rows(log).select(
        "geohash", primary_column(no_id=None).alias("user_key"),
        fn.is_impression().alias("imp"), fn.is_click().alias("clk"))
    hits = attach_areas(located, cache).select("user_key", "imp", "clk", F.explode("areas").alias("area"))
    per_key = hits.groupBy("area", "user_key").agg(
        F.count("*").alias("_n"), F.count_if("imp").alias("_i"), F.count_if("clk").alias("_c"))
    return per_key.groupBy("area").agg(
        F.sum("_n").alias("rows"), F.count("user_key").alias("devices"),
        F.sum("_i").alias("impressions"), F.sum("_c").alias("clicks"))


# --- tag rules ------------------------------------------------------------

def nearest_business_area(spark: SparkSession, folder: str, reach_m: float = 5000.0) -> DataFrame:
    """The nearest known business area of every log cell that has none in the refreshed cache."""
    cells = log_cells(_log(spark, folder)).join(_refreshed_cache(spark, folder), "geohash", "left_anti")
    places = table(spark, folder, "geo_responses").select(F.inline(geo_src.reply_places(F.col("body"))))
    return nearest_areas(stage(cells, "cells-without-area"), places, reach_m)


def tag_ad_slot_type(spark: SparkSession, folder: str) -> DataFrame:
    """Ad-slot type tag of each row."""
    return _row_tags(spark, folder, tg.tag_ad_slot_type())


def tag_ad_slot_name(spark: SparkSession, folder: str) -> DataFrame:
    """Ad-slot name tag of each row that has a name."""
    return _row_tags(spark, folder, tg.tag_ad_slot_name())


def tag_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Channel tag of each row."""
    return _row_tags(spark, folder, tg.tag_channel())


def tag_app(spark: SparkSession, folder: str) -> DataFrame:
    """App tag of each row, names resolved through the dictionary."""
    rows = enrich_app_name(_log(spark, folder), _app_dict(spark, folder))
    return rows.select("sessionid", F.inline(tg.tag_app())).select("sessionid", "tag")


def tag_device_os(spark: SparkSession, folder: str) -> DataFrame:
    """Operating-system tag of each row."""
    return _row_tags(spark, folder, tg.tag_device_os())


def tag_network(spark: SparkSession, folder: str) -> DataFrame:
    """Network tag of each row."""
    return _row_tags(spark, folder, tg.tag_network())


def tag_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier tag of each row."""
    return _row_tags(spark, folder, tg.tag_carrier())


def tag_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword tags of each row, or the no-keyword tag."""
    return _row_tags(spark, folder, tg.tag_keywords())


def tag_region(spark: SparkSession, folder: str) -> DataFrame:
    """Province and city tags of each row."""
    return _row_tags(spark, folder, tg.tag_region())


def tag_business_area(spark: SparkSession, folder: str) -> DataFrame:
    """Area tags of located rows, after refreshing the cache."""
    rows = attach_areas(located_rows(_log(spark, folder)).select("sessionid", "geohash"),
                        _refreshed_cache(spark, folder))
    return rows.select("sessionid", F.inline(tg.tag_business_area())).select("sessionid", "tag")


def custom_tag_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Built-in tags plus a caller-style rule: ``PM`` + pay mode, weighted by the win flag + 1."""
    rule = tg.custom_rule(F.col("paymode").isNotNull(),
                          F.concat(F.lit("PM"), F.col("paymode").cast("string")),
                          num("iswin") + 1)
    log, d, cache = _log(spark, folder), _app_dict(spark, folder), _refreshed_cache(spark, folder)
    tagged = jobs.tag_events(log, d, cache, extra_rules=[rule])
    return tg.explode_tags(tagged, keep=("sessionid", "user_key"))


def tag_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's user key and full ordered tag list, after refreshing the cache."""
    return _tagged(spark, folder)


def tag_events_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Tags as older jobs wrote them, for comparison with old profiles."""
    return jobs.tag_events(_log(spark, folder), _app_dict(spark, folder),
                           _refreshed_cache(spark, folder, compat=True), compat=True)


def tag_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and distinct user keys per tag."""
    hits = tg.explode_tags(_tagged(spark, folder), keep=("user_key",))
    return rp.rows_and_distinct_keys(hits, ["tag"], "user_key", "events", "users")


def approx_tag_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and sketch-estimated distinct user keys per tag."""
    hits = tg.explode_tags(_tagged(spark, folder), keep=("user_key",))
    return rp.approx_distinct(hits, ["tag"], "user_key", "events", "users_est")


def top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent keyword tags."""
    kw = _row_tags(spark, folder, tg.tag_keywords()).filter(F.col("tag") != tg.NO_KEYWORD)
    counts = kw.groupBy("tag").agg(F.count("*").alias("occurrences"))
    return rp.top_k(counts, 100, "occurrences", "tag").select("rank", "tag", "occurrences")


def top_tags_per_province(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent non-region tags per province."""
    tagged = _tagged(spark, folder, keep=("provincename",))
    hits = tg.explode_tags(tagged, keep=("provincename",)).filter(
        ~F.col("tag").startswith("ZP") & ~F.col("tag").startswith("ZC"))
    counts = hits.groupBy("provincename", "tag").agg(F.count("*").alias("occurrences"))
    return rp.top_k(counts, 10, "occurrences", "tag", group=["provincename"]) \
        .select("provincename", "rank", "tag", "occurrences")


# --- profiles -------------------------------------------------------------

def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Total tag weights per user key over the whole log."""
    return pf.user_profiles(_tagged(spark, folder))


def audience_lookup(spark: SparkSession, folder: str, tags=("Android D00010001", "4G D00020002"),
                    min_weight: int = 1) -> DataFrame:
    """User keys whose profile holds every tag of ``tags`` (default: Android on 4G)."""
    return pf.audience_lookup(pf.user_profiles(_tagged(spark, folder)), list(tags), min_weight)


def _fresh_store(spark: SparkSession, folder: str) -> str:
    path = scratch_path(spark, "profile-store") + "/store"
    create_profile_store(table(spark, folder, "profile_store"), path)
    return path


def daily_profile_job(spark: SparkSession, folder: str, day: str = DEFAULT_PROFILE_DAY) -> DataFrame:
    """Profiles of one day upserted into a copy of the stored profiles."""
    store = _fresh_store(spark, folder)
    log = _log(spark, folder).filter(F.col("requestdate").startswith(day))
    tagged = jobs.tag_events(log, _app_dict(spark, folder), _refreshed_cache(spark, folder))
    return jobs.upsert_day(spark, store, jobs.day_profiles(tagged, day), day,
                           scratch_path(spark, "profile-staging") + "/day")


def nightly_log_run(spark: SparkSession, folder: str, day: str = DEFAULT_PROFILE_DAY) -> DataFrame:
    """The profile store after a whole nightly run from raw collector lines."""
    return jobs.nightly_run(spark, table(spark, folder, "ad_log_lines"), _app_dict(spark, folder), table(spark, folder, "geo_areas"),
                            table(spark, folder, "geo_responses"), _fresh_store(spark, folder), day, scratch_path(spark, "nightly"))


def rolling_profiles(spark: SparkSession, folder: str, end_day: str = DEFAULT_ROLLING_END,
                     window_days: int = 7) -> DataFrame:
    """Stored daily profiles summed over a trailing window of days."""
    return pf.rolling_profiles(table(spark, folder, "profile_store"), end_day, window_days)


def lifetime_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """All stored daily profiles merged per user key and tag, with first and last day."""
    return pf.lifetime_profiles(table(spark, folder, "profile_store"))


def daily_profile_rollup(spark: SparkSession, folder: str, day: str = DEFAULT_ROLLING_END, window_days: int = 7) -> DataFrame:
    """One day's new profiles and the stored ones summed over the days up to it, without changing the store."""
    log = _log(spark, folder).filter(F.col("requestdate").startswith(day))
    new = stage(jobs.day_profiles(jobs.tag_events(log, _app_dict(spark, folder), _refreshed_cache(spark, folder)), day), "day-profiles")
    return pf.rolling_profiles(pf.replace_day(table(spark, folder, "profile_store"), new, day), day, window_days)


def profile_store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every tag whose stored daily weight differs from one computed anew, for all days that log and store share."""
    store = table(spark, folder, "profile_store")
    log = _log(spark, folder).withColumn("day", F.substring("requestdate", 1, 10))
    days = stage(log.select("day").distinct().join(store.select("day").distinct(), "day", "left_semi"), "shared-days")
    tagged = jobs.tag_events(log.join(days, "day", "left_semi"), _app_dict(spark, folder), _refreshed_cache(spark, folder), keep=("day",))
    computed = tagged.select("day", "user_key", F.inline("tags")).groupBy("day", "user_key", "tag").agg(F.sum("weight").alias("weight"))
    return pf.audit_profiles(store.join(days, "day", "left_semi"), computed)


def lookalike_audience(spark: SparkSession, folder: str, seeds: DataFrame | None = None) -> DataFrame:
    """How closely each user's profile resembles that of ``seeds`` (default: users with a click)."""
    if seeds is None:
        seeds = _log(spark, folder).filter(fn.is_click()).select(primary_column().alias("user_key"))
    return au.lookalikes(user_profiles(spark, folder), seeds)


def frequent_tag_sets(spark: SparkSession, folder: str, share: float = 0.1) -> DataFrame:
    """Sets of tags that at least ``share`` of all users carry together."""
    return au.frequent_tag_sets(user_profiles(spark, folder), share)


def audience_overlap(spark: SparkSession, folder: str, first_day: str = "2026-03-02", last_day: str = "2026-03-04") -> DataFrame:
    """Estimated users that two device or region tags share over some days, from stored daily sketches."""
    tags = F.concat(tg.tag_device_os(), tg.tag_network(), tg.tag_carrier(), tg.tag_region())
    hits = _log(spark, folder).select(F.substring("requestdate", 1, 10).alias("day"), primary_column(no_id=None).alias("user_key"), F.inline(tags))
    path = scratch_path(spark, "daily-audiences")
    au.daily_audiences(hits.filter("user_key is not null and day is not null")).write.parquet(path)
    return au.audience_overlap(spark.read.parquet(path), first_day, last_day)


# --- identity -------------------------------------------------------------

def identity_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct edges from each row's first id to each of its ids."""
    return idn.identity_edges(_log(spark, folder))


def resolve_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Each device id with its person: the smallest id of its component."""
    return idn.resolve_identities(_log(spark, folder))


def resolve_identities_with_denylist(spark: SparkSession, folder: str,
                                     deny=tuple(DEFAULT_DENY_LIST)) -> DataFrame:
    """Persons after removing placeholder ids that merge strangers."""
    return idn.resolve_identities(_log(spark, folder), deny=list(deny))


def incremental_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the first days, store the map, then extend it with the remaining rows."""
    log = _log(spark, folder)
    first = None
    for day in FIRST_DAYS:
        starts = F.col("requestdate").startswith(day)
        first = starts if first is None else first | starts
    path = scratch_path(spark, "identity-map")
    idn.resolve_identities(log.filter(first)).write.parquet(f"{path}/initial")
    stored = spark.read.parquet(f"{path}/initial")
    extended = idn.extend_identity_map(stored, log.filter(~F.coalesce(first, F.lit(False))))
    extended.write.parquet(f"{path}/extended")
    return spark.read.parquet(f"{path}/extended")


def identity_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Per first id of a row: its rows' summed tags and the ids seen with it at weight 0."""
    log = _log(spark, folder)
    tagged = jobs.tag_events(log, _app_dict(spark, folder), _refreshed_cache(spark, folder),
                             keep=("sessionid",) + tuple(c for c, _ in ID_COLUMNS))
    with_ids = tagged.select(all_ids_column().alias("ids"), "tags")
    return idn.identity_vertices(with_ids)


def identity_component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many persons have each number of ids."""
    return idn.component_sizes(idn.resolve_identities(_log(spark, folder)))


def attach_person_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each row with an id, with its user key's person."""
    log = _log(spark, folder)
    return idn.attach_person_id(log, idn.resolve_identities(log))


def person_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel per resolved person over the rows that carry a device id."""
    log = _log(spark, folder)
    identity_map = idn.resolve_identities(log)
    rows = log.withColumn("user_key", primary_column(no_id=None)).filter(F.col("user_key").isNotNull())
    m = identity_map.select(F.col("device_id").alias("user_key"), "person_id")
    return fn.funnel(rows.join(m, "user_key"), "person_id")


def _timed_person_rows(spark: SparkSession, folder: str) -> DataFrame:
    log = _log(spark, folder)
    return vs.timed_person_rows(log, idn.resolve_identities(log, DEFAULT_DENY_LIST), DEFAULT_DENY_LIST)


def person_visits(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Each person's visits, which end after half an hour of silence."""
    return vs.person_visits(_timed_person_rows(spark, folder), gap_minutes)


def person_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the persons first seen on a day come back how many days later."""
    return vs.person_retention(_timed_person_rows(spark, folder))


def person_as_of_day(spark: SparkSession, folder: str, deny=tuple(DEFAULT_DENY_LIST)) -> DataFrame:
    """Each log row's first id and the person it was known as on the row's day."""
    rows = _log(spark, folder).withColumn("day", request_day()).filter("day is not null")
    return idn.person_as_of_day(rows, idn.identity_history(rows, deny), deny)


def erase_person_job(spark: SparkSession, folder: str, requested: DataFrame | None = None, deny=tuple(DEFAULT_DENY_LIST)) -> DataFrame:
    """The profiles left after erasing the persons behind ``requested`` ids (default: all ids ending in 00)."""
    log, store = _log(spark, folder), table(spark, folder, "profile_store")
    if requested is None:
        known = log.select(F.explode(all_ids_column()).alias("device_id")).unionByName(store.select(F.col("user_key").alias("device_id")))
        requested = known.filter(F.col("device_id").endswith("00"))
    erased = idn.erased_ids(requested, idn.resolve_identities(log, deny), deny)
    return jobs.erase_persons(spark, log, store, erased, scratch_path(spark, "erasure"), deny)[1]


def suspect_shared_ids(spark: SparkSession, folder: str, threshold: int = 20) -> DataFrame:
    """Ids seen with at least ``threshold`` other ids: deny-list candidates."""
    return idn.suspect_shared_ids(_log(spark, folder), threshold)


def person_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Total tag weights per person, member ids at weight 0."""
    log = _log(spark, folder)
    tagged = jobs.tag_events(log, _app_dict(spark, folder), _refreshed_cache(spark, folder))
    return pf.person_profiles(tagged, idn.resolve_identities(log))


def person_profiles_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Person profiles as the older identity job made them: as-written tags, no area tags."""
    log = _log(spark, folder)
    tagged = jobs.tag_events(log, _app_dict(spark, folder), _refreshed_cache(spark, folder, compat=True),
                             compat=True, business_areas=False)
    return pf.person_profiles(tagged, idn.resolve_identities(log))


def person_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole identity job: refresh, tag, resolve, merge per person, print lines."""
    return jobs.person_profile_job(spark, _log(spark, folder), _app_dict(spark, folder),
                                   _refreshed_cache(spark, folder), scratch_path(spark, "person-profiles"))


def render_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each user key with its tag list as one printable line."""
    return pf.render_profiles(pf.user_profiles(_tagged(spark, folder)), "user_key")


def render_person_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's merged profile as one line of sorted (tag,weight) items."""
    return pf.render_profiles(person_profiles(spark, folder))


# --- streaming ------------------------------------------------------------

def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/updates", f"{base}/checkpoint"


def stream_region_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running region counts over the log read as a stream."""
    from adlens.streaming import jobs as st
    out, ckpt = _stream_paths(spark, "stream-region")
    st.run_updates(st.region_counts_stream(st.read_log_stream(spark, folder, "ad_log.parquet")), out, ckpt, keys=["provincename", "cityname"])
    return st.current_totals(spark, out, ["provincename", "cityname"])


def stream_carrier_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Running carrier funnel over the log read as a stream."""
    from adlens.streaming import jobs as st
    out, ckpt = _stream_paths(spark, "stream-carrier")
    st.run_updates(st.carrier_funnel_stream(st.read_log_stream(spark, folder, "ad_log.parquet")), out, ckpt, keys=["carrier"])
    return st.with_ratios(st.current_totals(spark, out, ["carrier"]))


def stream_hourly_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Running hourly funnel over the log read as a stream; late rows update their hour."""
    from adlens.streaming import jobs as st
    out, ckpt = _stream_paths(spark, "stream-hourly")
    st.run_updates(st.hourly_funnel_stream(st.read_log_stream(spark, folder, "ad_log.parquet")), out, ckpt, keys=["hour"])
    return st.with_ratios(st.current_totals(spark, out, ["hour"]))


def stream_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Running tag weights per user key over the log read as a stream."""
    from adlens.streaming import jobs as st
    cache = _refreshed_cache(spark, folder)
    out, ckpt = _stream_paths(spark, "stream-profiles")
    log = st.read_log_stream(spark, folder, "ad_log.parquet")
    st.run_updates(st.user_profiles_stream(log, _app_dict(spark, folder), cache), out, ckpt, keys=["user_key", "tag"])
    return st.current_totals(spark, out, ["user_key", "tag"])


def stream_click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each click with the impression of the day before it that led to it, over the log read as a stream."""
    from adlens.streaming import attribution as sa, jobs as st
    base = scratch_path(spark, "stream-clicks")
    sa.run_click_attribution(st.read_log_stream(spark, folder, "ad_log.parquet"), base, f"{base}/checkpoint")
    return sa.attributed_clicks(spark, base)


# --- model ------------------------------------------------------------------

def click_rate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every impression scored by a click model trained without its session."""
    from adlens.ml import click_rate as cr
    log = _log(spark, folder)
    imps = enrich_app_name(cr.impressions_with_labels(log), _app_dict(spark, folder))
    features = cr.feature_rows(imps, table(spark, folder, "profile_store"))
    return cr.train_and_score(features)
