"""Approximate queries against exact ones, the click model, and plan properties."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from adlens.ml import click_rate as cr
from adlens.plans import queries as Q


@pytest.fixture(scope="module")
def mid(mid_dir):
    return mid_dir


def within(est, exact, tol=0.03):
    return est == 0 if exact == 0 else abs(est - exact) / exact <= tol


def test_approx_region_devices(spark, mid):
    exact = {(r.provincename, r.cityname): (r.rows, r.devices) for r in Q.region_device_counts(spark, mid).collect()}
    est = {(r.provincename, r.cityname): (r.rows, r.devices_est) for r in Q.approx_region_devices(spark, mid).collect()}
    assert exact.keys() == est.keys()
    assert all(est[k][0] == exact[k][0] and within(est[k][1], exact[k][1]) for k in exact)


def test_approx_app_daily_users(spark, mid):
    exact = {(r.day, r.appid): (r.rows, r.users) for r in Q.app_daily_users(spark, mid).collect()}
    est = {(r.day, r.appid): (r.rows, r.users_est) for r in Q.approx_app_daily_users(spark, mid).collect()}
    assert exact.keys() == est.keys()
    assert all(est[k][0] == exact[k][0] and within(est[k][1], exact[k][1]) for k in exact)


def test_approx_tag_reach(spark, mid):
    exact = {r.tag: (r.events, r.users) for r in Q.tag_event_counts(spark, mid).collect()}
    est = {r.tag: (r.events, r.users_est) for r in Q.approx_tag_reach(spark, mid).collect()}
    assert exact.keys() == est.keys()
    assert all(est[k][0] == exact[k][0] and within(est[k][1], exact[k][1]) for k in exact)


def test_winprice_quantile_ranks(spark, mid):
    from adlens.functions.carrier import normalize_carrier
    from adlens.functions.text import num
    from adlens.operators.funnel import is_win
    log = spark.read.parquet(os.path.join(mid, "ad_log.parquet"))
    prices = {}
    for r in log.filter(is_win()).select(normalize_carrier("ispname").alias("c"), num("winprice").alias("p")).collect():
        prices.setdefault(r.c, []).append(float(r.p))
    for r in Q.approx_winprice_quantiles(spark, mid).collect():
        values = sorted(prices[r.carrier])
        n = len(values)
        assert r.wins == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            assert min(abs(k - q * n) for k in range(lo, hi + 1)) <= 0.01 * n + 1


def test_click_model_learns_a_planted_signal(spark):
    # Made-up impressions: slot 7 is clicked 80% of the time, other slots 5%.
    rng = random.Random(11)
    rows = []
    for i in range(4000):
        slot = rng.choice([1, 2, 3, 7])
        p = 0.8 if slot == 7 else 0.05
        rows.append((f"s{i}", 1 if rng.random() < p else 0, f"app{rng.randint(1, 5)}", slot,
                     rng.choice(["WIFI", "4G"]), "移动", "P", "C", None))
    df = spark.createDataFrame(rows, "sessionid string, clicked int, app_name string, adspacetype int, "
                                     "networkmannername string, ispname string, provincename string, "
                                     "cityname string, imei string").withColumn("requestdate", F.lit("2026-03-02 10:00:00"))
    for c in ["mac", "idfa", "openudid", "androidid", "imeimd5", "macmd5", "idfamd5", "openudidmd5",
              "androididmd5", "imeisha1", "macsha1", "idfasha1", "openudidsha1", "androididsha1"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    store = spark.createDataFrame([], "user_key string, day string, tags array<struct<tag:string,weight:bigint>>")
    scored = cr.train_and_score(cr.feature_rows(df, store)).toPandas()
    assert len(scored) == 4000 and scored.sessionid.is_unique
    r = scored.p_click.rank()
    pos = scored.clicked == 1
    n1, n0 = pos.sum(), (~pos).sum()
    auc = (r[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc > 0.85


def test_click_model_reads_only_weights_of_earlier_days(spark):
    rows = spark.createDataFrame([("u", "2026-03-02"), ("u", "2026-03-03"), ("v", "2026-03-02")], "user_key string, day string")
    store = spark.createDataFrame([("u", "2026-03-01", [("a", 7), ("b", 1)]), ("u", "2026-03-02", [("b", 2)]), ("v", "2026-03-02", [("a", 1)])],
                                  "user_key string, day string, tags array<struct<tag:string,weight:bigint>>")
    got = {(r.user_key, r.day): sorted(r.profile_tags) for r in cr.earlier_profiles(rows, store).collect()}
    assert got == {("u", "2026-03-02"): ["a", "a", "a", "b"], ("u", "2026-03-03"): ["a", "a", "a", "b", "b"]}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_read_only_needed_columns(spark, mid):
    plan = plan_text(Q.carrier_funnel_compat(spark, mid))
    assert "ReadSchema: struct<adorderid:int,requestmode:int,ispname:string,iseffective:int,isbilling:int," in plan \
        or "struct<adorderid" in plan
    assert "title" not in plan and "keywords" not in plan


def test_no_python_in_default_plans(spark, mid):
    for q in (Q.tag_events, Q.user_profiles, Q.region_funnel, Q.resolve_identities):
        plan = plan_text(q(spark, mid))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_profiles_survive_repartitioning(spark, mid):
    from adlens.operators.profiles import user_profiles
    from adlens.plans.jobs import tag_events
    from adlens.sources.geo import split_cached_areas
    from adlens.session import table
    log = table(spark, mid, "ad_log")
    d = Q._app_dict(spark, mid)
    cache = split_cached_areas(table(spark, mid, "geo_areas"))
    a = {tuple(r) for r in user_profiles(tag_events(log, d, cache)).collect()}
    b = {tuple(r) for r in user_profiles(tag_events(log.repartition(5), d, cache)).collect()}
    assert a == b
    total = tag_events(log, d, cache).select(F.sum(F.size("tags"))).first()[0]
    assert sum(w for _, _, w in a) == total
