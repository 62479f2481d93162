"""Streams over tables of many files, and hot keys in joins."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adlens.operators.enrich import enrich_app_name
from adlens.operators.identity import _large_star, _small_star, connected_components
from adlens.plans import queries as Q
from adlens.schema import LOG_COLUMNS
from adlens.streaming import jobs as st
from tests.rows import log_rows


def test_streams_read_a_log_of_many_part_files(spark, small_dir, tmp_path):
    log = spark.read.parquet(os.path.join(small_dir, "ad_log.parquet"))
    log.repartition(3).write.parquet(f"{tmp_path}/ad_log.parquet")
    counts = Q.stream_region_counts(spark, str(tmp_path))
    assert counts.agg(F.sum(counts.columns[-1])).first()[0] == log.count()
    want = {tuple(r) for r in Q.stream_hourly_funnel(spark, small_dir).collect()}
    assert {tuple(r) for r in Q.stream_hourly_funnel(spark, str(tmp_path)).collect()} == want


def test_hub_joins_all_its_neighbours(spark):
    edges = spark.range(1, 5001).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    labels = connected_components(edges)
    assert labels.count() == 5001 and labels.filter("label != 0").count() == 0


def test_late_rows_update_their_hour_in_later_batches(spark, tmp_path):
    source, out, checkpoint = f"{tmp_path}/log", f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    hours = [["10", "11"], ["12"], ["10", "12"], ["13"], ["11", "10"]]
    want = {}
    for batch in hours:
        rows = [{"requestdate": f"2024-03-01 {h}:05:00", "requestmode": 1, "processnode": 3} for h in batch]
        log_rows(spark, *rows).select(*LOG_COLUMNS).coalesce(1).write.mode("append").parquet(source)
        st.run_updates(st.hourly_funnel_stream(st.read_log_stream(spark, source)), out, checkpoint, keys=["hour"], fold_every=2)
        for h in batch:
            want[h] = want.get(h, 0) + 1
        got = st.current_totals(spark, out, ["hour"]).collect()
        assert {r.hour[-2:]: r.ad_requests for r in got} == want
    assert {"1", "3"} <= set(os.listdir(f"{out}-totals"))


@pytest.fixture
def small_tasks(spark):
    """No broadcasts, and limits so low that a hot key of a small table counts as skewed."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def splits_hot_key(df):
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_a_hot_app_is_split_between_tasks(spark, small_tasks):
    app = F.when(F.col("id") % 10 > 0, F.lit("hot")).otherwise(F.concat(F.lit("app"), F.col("id") % 500))
    log = spark.range(0, 40000, 1, 8).select(app.alias("appid"), F.lit("").alias("appname"), F.sha2(F.col("id").cast("string"), 256).alias("sessionid"))
    names = log.select("appid").distinct().withColumn("appname", F.upper("appid"))
    named = enrich_app_name(log, names)
    assert len(named.filter("app_name = upper(appid)").collect()) == 40000
    assert splits_hot_key(named)


@pytest.mark.parametrize("step, hub", [(_large_star, "lo"), (_small_star, "hi")])
def test_an_id_linked_to_very_many_is_split_between_tasks(spark, small_tasks, step, hub):
    other = F.sha2(F.col("id").cast("string"), 256)
    shared = F.when(F.col("id") % 10 > 0, F.lit("!" if hub == "lo" else "~")).otherwise(F.concat(F.lit("!" if hub == "lo" else "~"), F.col("id")))
    links = spark.range(0, 40000, 1, 8).select(shared.alias(hub), other.alias("lo" if hub == "hi" else "hi"))
    assert splits_hot_key(step(links))
