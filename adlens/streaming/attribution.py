"""Clicks matched to impressions while both arrive.

Every micro-batch joins its rows to those that still wait, matches all clicks and
gives out the ones that no later row can match better: those more than ``delay``
behind the latest time read.  Clicks after that point wait on, and so do the
impressions that a waiting or coming click can still reach; older ones are
dropped.  What waits after a batch is stored under its number, so a batch that is
run again after a restart starts from the same rows and overwrites its results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlens.operators.attribution import attributed, clicks_and_impressions, match_clicks
from adlens.session import short_lived

DAY = 86400
ROWS = ("sessionid string, requestdate string, t bigint, click boolean, "
        "seen struct<t: bigint, order: bigint, time: string>, latest bigint")


def _batches(spark: SparkSession, path: str, name: str) -> dict[int, str]:
    """Stored folders of ``name`` by batch number."""
    found = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}")
    files = found.getFileSystem(spark._jsc.hadoopConfiguration())
    folders = [s.getPath() for s in files.listStatus(found)] if files.exists(found) else []
    return {int(f.getName()): f.toString() for f in folders}


def run_click_attribution(log: DataFrame, path: str, checkpoint: str, window: int = DAY, delay: int = 7 * DAY) -> None:
    """Match the clicks of a log stream over all available input, then stop.

    ``window`` is how long before a click an impression counts, ``delay`` how much
    later than newer rows a row may arrive, both in seconds.  Another run with the
    same folders goes on where this one ended.
    """

    def step(batch: DataFrame, number: int) -> None:
        rows = clicks_and_impressions(batch).withColumn("latest", F.lit(None).cast("long"))
        earlier = _batches(batch.sparkSession, path, "waiting").get(number - 1)
        if earlier:
            rows = rows.unionByName(batch.sparkSession.read.schema(ROWS).parquet(earlier))
        with short_lived(batch.sparkSession, "clicks-joined") as keep:
            settle(keep(rows), number)

    def settle(rows: DataFrame, number: int) -> None:
        latest = rows.agg(F.max(F.greatest("t", "latest"))).first()[0]
        settled = F.lit(True) if latest is None else F.coalesce(F.col("t") < latest - delay, F.lit(True))
        match_clicks(rows.drop("latest"), window).filter(settled).write.mode("overwrite").parquet(f"{path}/settled/{number}")
        reachable = F.col("t") >= (latest or 0) - delay - F.when(F.col("click"), 0).otherwise(window)
        waiting = rows.filter(reachable).withColumn("latest", F.lit(latest).cast("long"))
        waiting.write.mode("overwrite").parquet(f"{path}/waiting/{number}")

    query = log.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def attributed_clicks(spark: SparkSession, path: str, window: int = DAY) -> DataFrame:
    """Every click once: those given out, and those still waiting with their best impression so far."""
    settled, waiting = _batches(spark, path, "settled"), _batches(spark, path, "waiting")
    none = spark.createDataFrame([], ROWS).drop("latest")
    last = max(waiting, default=-1)  # a batch is done once its waiting rows are stored
    folders = [f for number, f in settled.items() if number <= last]
    done = spark.read.schema(none.schema).parquet(*folders) if folders else none
    open_ = spark.read.schema(ROWS).parquet(waiting[last]).drop("latest") if waiting else none
    return attributed(done.unionByName(match_clicks(open_, window)))
