"""Writers, the profile-store upsert, the cache refresh and the streaming restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from adlens.operators.geo_cache import refresh_business_areas
from adlens.plans import jobs
from adlens.schema import LOG_COLUMNS
from adlens.sinks.reports import read_region_json, write_partitioned_json
from adlens.sources.geo import reply_areas
from adlens.sources.profile_store import create_profile_store, read_profile_store
from adlens.streaming import jobs as st
from tests.rows import log_rows


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="adlens-test-"), name)


def test_json_report_merges_null_and_empty(spark):
    df = spark.createDataFrame([("", "a", 2), (None, "a", 3), ("P", "", 4), ("P", "c ", 1)],
                               "provincename string, cityname string, counts bigint")
    path = fresh("json")
    write_partitioned_json(df, path, "provincename", "cityname")
    back = read_region_json(spark, path).groupBy("provincename", "cityname").agg(F.sum("counts").alias("c"))
    got = {(r.provincename, r.cityname): r.c for r in back.collect()}
    assert got == {(None, "a"): 5, ("P", None): 4, ("P", "c "): 1}


def test_upsert_touches_only_one_day(spark):
    tags = "array<struct<tag:string,weight:bigint>>"
    store = spark.createDataFrame([
        ("u1", "2026-03-01", [("A", 1)]), ("u1", "2026-03-02", [("B", 2)]),
        ("u2", "2026-03-02", None), ("u3", "2026-03-03", [])], f"user_key string, day string, tags {tags}")
    path = fresh("store")
    create_profile_store(store, path)
    new = spark.createDataFrame([("u1", "2026-03-02", [("C", 5)]), ("u4", "2026-03-02", [("D", 1)])],
                                f"user_key string, day string, tags {tags}")
    out = jobs.upsert_day(spark, path, new, "2026-03-02", fresh("staging"))
    got = {(r.user_key, r.day): (None if r.tags is None else [tuple(t) for t in r.tags]) for r in out.collect()}
    assert got == {("u1", "2026-03-01"): [("A", 1)], ("u1", "2026-03-02"): [("C", 5)],
                   ("u2", "2026-03-02"): None, ("u3", "2026-03-03"): [],
                   ("u4", "2026-03-02"): [("D", 1)]}
    assert read_profile_store(spark, path).count() == 5


def test_refresh_adds_only_non_empty_and_is_idempotent(spark):
    # Two located rows in cells wx4ew8 and y00000, and one cached cell.
    log = log_rows(spark, {"long": "116.310003", "lat": "39.991957"}, {"long": "90", "lat": "45"},
                   {"long": "n/a", "lat": "0"})
    cache = spark.createDataFrame([("y00000", ["Old"])], "geohash string, areas array<string>")
    # Made-up geocoding replies for the refresh.
    ok = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"%s"}]}}}'
    replies = spark.createDataFrame([
        ("wx4ew8", ok % "B", "2026-03-01 00:00:00"), ("wx4ew8", ok % "A", "2026-03-01 00:00:00"),
        ("wx4ew8", ok % "Z", "2026-02-01 00:00:00"), ("wx4ew8", '{"status":"0"}', "2026-03-05 00:00:00"),
        ("y00000", ok % "New", "2026-03-05 00:00:00"), ("zzzzzz", ok % "Far", "2026-03-05 00:00:00"),
    ], "geohash string, body string, fetched_at string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    once = refresh_business_areas(log, cache, replies)
    got = {r.geohash: r.areas for r in once.collect()}
    assert got == {"y00000": ["Old"], "wx4ew8": ["A"]}
    twice = {r.geohash: r.areas for r in refresh_business_areas(log, once, replies).collect()}
    assert twice == got


def _drop_file(df, folder, name):
    """Write ``df`` as one Parquet file ``name`` inside ``folder``, as a collector would."""
    tmp = fresh(name)
    df.coalesce(1).write.parquet(tmp)
    part = next(x for x in os.listdir(tmp) if x.endswith(".parquet"))
    os.rename(os.path.join(tmp, part), os.path.join(folder, name))


def test_stream_restart_does_not_double_count(spark):
    rows = [{"provincename": f"p{i % 3}", "cityname": "c", "requestmode": 1, "processnode": 3} for i in range(30)]
    df = log_rows(spark, *rows).select(*LOG_COLUMNS)
    parts = [df.filter(F.col("sessionid").isin(*[f"s{i}" for i in range(k, 30, 3)])) for k in range(3)]
    src, out, ckpt = fresh("src"), fresh("out"), fresh("ckpt")
    os.makedirs(src)

    def run():
        st.run_updates(st.region_counts_stream(st.read_log_stream(spark, src, "part*.parquet")), out, ckpt)

    _drop_file(parts[0], src, "part0.parquet")
    run()
    _drop_file(parts[1], src, "part1.parquet")
    _drop_file(parts[2], src, "part2.parquet")
    run()
    run()
    got = {r.provincename: r.counts for r in st.current_totals(spark, out, ["provincename", "cityname"]).collect()}
    assert got == {"p0": 10, "p1": 10, "p2": 10}


def test_carrier_report_lines(spark):
    log = log_rows(spark, {"ispname": "移动", "requestmode": 2, "iseffective": 1},
                   {"ispname": "移动", "requestmode": 3, "iseffective": 1},
                   {"ispname": "移动", "iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1,
                    "winprice": 1500.0, "adpayment": 500.0},
                   {"ispname": None, "requestmode": 1, "processnode": 3})
    out = fresh("carrier")
    report = jobs.carrier_funnel_report(spark, log, out)
    assert report.count() == 2
    lines = sorted(r.value for r in spark.read.text(f"{out}/lines").collect())
    assert lines == ["其他,1.0,1.0,1.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0,,",
                     "移动,0.0,0.0,0.0,1.0,1.0,1.0,1.0,0.0,1.5,0.5,1.0,1.0"]


def test_person_job_prints_one_line_per_person(spark):
    log = log_rows(spark, {"imei": "a", "mac": "b", "adspacetype": 3}, {"mac": "b", "adspacetype": 3}, {"idfa": "z"})
    app_dict = spark.createDataFrame([], "appid string, appname string")
    cache = spark.createDataFrame([], "geohash string, areas array<string>")
    out = fresh("persons")
    profiles = jobs.person_profile_job(spark, log, app_dict, cache, out)
    lines = {r.value.split(" ", 1)[0]: r.value.split(" ", 1)[1] for r in spark.read.text(f"{out}/rendered").collect()}
    assert set(lines) == {"IMa", "IDz"}
    assert "(LC03,2)" in lines["IMa"] and "(IMa,0),(K没有关键字,2),(LC03,2)" in lines["IMa"]
    weights = {(r.person_id, r.tag): r.weight for r in profiles.collect()}
    assert weights[("IMa", "MCb")] == 0 and weights[("IMa", "CN0")] == 2


def test_region_report_rerun_appends(spark):
    from adlens.operators.reports import region_counts
    from adlens.sinks.reports import append_report_table
    log = log_rows(spark, {"provincename": "P", "cityname": "C"}, {"provincename": "P", "cityname": "C"})
    path = fresh("region_table")
    name = "region_report_test_" + os.path.basename(os.path.dirname(path)).replace("-", "_")
    append_report_table(region_counts(log), name, path)
    assert [tuple(r) for r in spark.table(name).collect()] == [("P", "C", 2)]
    append_report_table(region_counts(log), name, path)
    assert spark.table(name).count() == 2


def test_ingest_stores_every_line_once(spark):
    # Made-up log lines: two whole ones, one with an extra field, one too short.
    whole = ",".join(["1"] * len(LOG_COLUMNS))
    raw, out = fresh("raw"), fresh("ingest")
    spark.createDataFrame([(whole,), (whole,), (whole + ",x",), ("1,2",)], "value string").repartition(2).write.text(raw)
    log, rejected = jobs.ingest_log_files(spark, raw, out)
    assert log.columns == LOG_COLUMNS and log.count() == 3
    assert [(r.value, r.fields) for r in rejected.collect()] == [("1,2", 2)]


def test_area_names_as_older_jobs_wrote_them(spark):
    # A made-up reply: one name with a comma, one area without a name.
    body = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A,B"},{"id":1},[]]}}}'
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(reply_areas(F.col("body"), compat=True)).first()[0] == ["A", "B", "null"]
    assert df.select(reply_areas(F.col("body"))).first()[0] == ["A,B"]
