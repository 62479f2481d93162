"""Funnel metrics and tag rules on hand-made log rows, default and as-written modes."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from adlens.operators import funnel as fn
from adlens.operators import tags as tg
from adlens.operators.profiles import user_profiles
from adlens.plans.jobs import tag_events
from tests.rows import log_rows


def tags_of(df, rule):
    return [[t["tag"] for t in r[0]] for r in df.select(rule).collect()]


def test_request_metrics(spark):
    df = log_rows(spark, *[{"requestmode": 1, "processnode": p} for p in (1, 2, 3, 4)])
    got = fn.funnel(df, "sessionid").orderBy("sessionid").select(
        "raw_requests", "valid_requests", "ad_requests").collect()
    assert [tuple(r) for r in got] == [(1, 0, 0), (1, 1, 0), (1, 1, 1), (0, 0, 0)]


def auction(spark, **kw):
    base = {"iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1, "adorderid": 7,
            "winprice": 2000.0, "adpayment": 1000.0}
    base.update(kw)
    return log_rows(spark, base)


def metrics(df, compat):
    return fn.funnel(df, compat=compat).select("bids", "wins", "spend", "cost").first()


def test_auction_default_and_compat(spark):
    assert tuple(metrics(auction(spark), False)) == (1, 1, 2.0, 1.0)
    assert tuple(metrics(auction(spark), True)) == (1, 0, 0.0, 0.0)
    not_billed = auction(spark, isbilling=0, adorderid=0)
    assert tuple(metrics(not_billed, False)) == (0, 0, 0.0, 0.0)
    assert tuple(metrics(not_billed, True)) == (0, 1, 2.0, 1.0)
    not_billed_order = auction(spark, isbilling=0, adorderid=7)
    assert tuple(metrics(not_billed_order, True)) == (0, 1, 0.0, 0.0)


def test_ratios_on_zero_divisor(spark):
    df = log_rows(spark, {"requestmode": 3, "iseffective": 1})
    d = fn.funnel(df).first()
    assert d["ctr"] is None and d["win_rate"] is None
    c = fn.funnel(df, compat=True).first()
    assert math.isinf(c["ctr"]) and math.isnan(c["win_rate"])


def test_null_numbers_count_as_zero(spark):
    df = log_rows(spark, {"requestmode": None}, {"requestmode": 2, "iseffective": None})
    d = fn.funnel(df).first()
    assert d["impressions"] == 0 and d["raw_requests"] == 0


def test_text_lines_have_thirteen_fields(spark):
    df = log_rows(spark, {"ispname": "电信", "requestmode": 3, "iseffective": 1})
    line = fn.funnel_text_lines(fn.carrier_funnel(df), "carrier").first()[0]
    fields = line.split(",")
    assert len(fields) == 13 and fields[0] == "电信" and fields[8] == "0.0" and fields[11] == ""


def test_slot_type_tags(spark):
    df = log_rows(spark, *[{"adspacetype": t} for t in (9, 10, 123, 0, -1, None)])
    assert tags_of(df, tg.tag_ad_slot_type()) == [["LC09"], ["LC10"], ["LC123"], [], [], []]


def test_slot_name_tags(spark):
    df = log_rows(spark, *[{"adspacetypename": n} for n in ("banner", "", None, " x ", "　")])
    assert tags_of(df, tg.tag_ad_slot_name()) == [["LNbanner"], [], [], ["LN x "], []]
    assert tags_of(df, tg.tag_ad_slot_name(compat=True)) == [[], ["LN"], ["LNnull"], [], ["LN　"]]


def test_device_tags(spark):
    df = log_rows(spark, {"client": 1, "networkmannername": "Wifi", "ispname": "移动"},
                  {"client": None, "networkmannername": "WIFI", "ispname": "中国移动"})
    assert tags_of(df, tg.tag_device_os()) == [["Android D00010001"], ["其 他 D00010004"]]
    assert tags_of(df, tg.tag_network()) == [["_   D00020005"], ["WIFI D00020001"]]
    assert tags_of(df, tg.tag_carrier()) == [["移 动 D00030001"], ["_ D00030004"]]


def test_channel_and_region_tags(spark):
    df = log_rows(spark, {"adplatformproviderid": 100001, "provincename": "", "cityname": None})
    assert tags_of(df, tg.tag_channel()) == [["CN100001"]]
    assert tags_of(df, tg.tag_region()) == [["ZP", "ZCnull"]]


def test_keyword_tags(spark):
    values = ["sport", "tv", None, "red|rod", "small|ring", "a||abc|abcdefghi|abc", "中文关键字"]
    df = log_rows(spark, *[{"keywords": v} for v in values])
    assert tags_of(df, tg.tag_keywords()) == [
        ["Ksport"], ["K没有关键字"], ["K没有关键字"], ["Kred", "Krod"], ["Ksmall", "Kring"],
        ["Kabc", "Kabc"], ["K中文关键字"]]
    assert tags_of(df, tg.tag_keywords(compat=True))[:5] == [
        ["Ksport"], ["K没有关键字"], ["K没有关键字"], [], ["K没有关键字"]]


def test_tag_order_and_profile_weights(spark):
    df = log_rows(spark, *[{"imei": "1", "adspacetype": 2, "keywords": "abc|abc", "appname": "X"}] * 3)
    app_dict = spark.createDataFrame([], "appid string, appname string")
    cache = spark.createDataFrame([], "geohash string, areas array<string>")
    tagged = tag_events(df, app_dict, cache)
    first = [t["tag"] for t in tagged.first()["tags"]]
    assert first == ["LC02", "CN0", "APPX", "其 他 D00010004", "_   D00020005", "_ D00030004",
                     "Kabc", "Kabc", "ZPnull", "ZCnull"]
    w = {r["tag"]: r["weight"] for r in user_profiles(tagged).collect()}
    assert w["Kabc"] == 6 and w["LC02"] == 3


def test_custom_rule_runs_beside_builtins(spark):
    df = log_rows(spark, {"imei": "1", "paymode": 2}, {"imei": "2"})
    rule = tg.custom_rule(F.col("paymode").isNotNull(), F.concat(F.lit("PM"), F.col("paymode").cast("string")), 5)
    app_dict = spark.createDataFrame([], "appid string, appname string")
    cache = spark.createDataFrame([], "geohash string, areas array<string>")
    rows = tag_events(df, app_dict, cache, extra_rules=[rule]).orderBy("sessionid").collect()
    assert rows[0]["tags"][-1]["tag"] == "PM2" and rows[0]["tags"][-1]["weight"] == 5
    assert all(t["tag"] != "PM2" for t in rows[1]["tags"])


def test_compat_tags_transpose_coordinates(spark):
    # Point stored with latitude in `long` and longitude in `lat`, as old logs had it.
    df = log_rows(spark, {"imei": "1", "long": "39.991957", "lat": "116.310003", "keywords": "tv|abc",
                          "adspacetypename": ""})
    app_dict = spark.createDataFrame([], "appid string, appname string")
    cache = spark.createDataFrame([("wx4ew8", ["Zone"])], "geohash string, areas array<string>")
    default = [t["tag"] for t in tag_events(df, app_dict, cache).first()["tags"]]
    compat = [t["tag"] for t in tag_events(df, app_dict, cache, compat=True).first()["tags"]]
    assert "Zone" not in default and "Zone" in compat
    assert "Kabc" in default and "Kabc" not in compat
    assert "LN" in compat and "LN" not in default


def test_compat_person_tags_leave_out_areas(spark):
    from adlens.operators.identity import resolve_identities
    from adlens.operators.profiles import person_profiles
    df = log_rows(spark, {"imei": "1", "long": "116.310003", "lat": "39.991957"})
    app_dict = spark.createDataFrame([], "appid string, appname string")
    cache = spark.createDataFrame([("wx4ew8", ["Zone"])], "geohash string, areas array<string>")
    with_areas = {r.tag for r in person_profiles(tag_events(df, app_dict, cache), resolve_identities(df)).collect()}
    without = {r.tag for r in person_profiles(tag_events(df, app_dict, cache, business_areas=False),
                                              resolve_identities(df)).collect()}
    assert "Zone" in with_areas and with_areas - without == {"Zone"}


def test_joins_of_tagged_rows_carry_one_key_in_place_of_the_ids(spark, monkeypatch):
    from adlens.plans import jobs
    from adlens.schema import ID_COLUMNS
    carried, enrich = set(), jobs.enrich_app_name
    monkeypatch.setattr(jobs, "enrich_app_name", lambda rows, names: carried.update(rows.columns) or enrich(rows, names))
    app_dict = spark.createDataFrame([], "appid string, appname string")
    cache = spark.createDataFrame([], "geohash string, areas array<string>")
    tagged = jobs.tag_events(log_rows(spark, {"mac": "b", "idfa": "c"}, {}), app_dict, cache)
    assert [r.user_key for r in tagged.orderBy("sessionid").collect()] == ["MCb", "其他"]
    assert carried and not carried & {c for c, _ in ID_COLUMNS}


def test_person_profiles_shuffle_single_tags_once(spark):
    import re
    from adlens.operators.profiles import person_profiles
    tagged = spark.createDataFrame([("IMa", [("x", 1), ("y", 2)]), ("MCb", [("x", 3)])], "user_key string, tags array<struct<tag:string,weight:bigint>>")
    persons = spark.createDataFrame([("IMa", "IMa"), ("MCb", "IMa")], "device_id string, person_id string")
    profiles = person_profiles(tagged, persons)
    plan = profiles._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*tag#", plan)) == 1
    assert {tuple(r) for r in profiles.collect()} == {("IMa", "x", 4), ("IMa", "y", 2), ("IMa", "IMa", 0), ("IMa", "MCb", 0)}
