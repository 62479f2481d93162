"""Running reports over the log read as a stream.

Each job is a stateful streaming aggregation in ``update`` mode.  Spark keeps
the running totals in its state store and records progress in the query's
checkpoint folder, so a restarted query resumes after the last committed
micro-batch and never counts a file twice.  Updated rows are written by
``foreachBatch`` into a folder per batch id, overwritten on replay, so the
sink is idempotent too.  Every few batches the latest row per key is folded into
a table of totals, so that :func:`current_totals` reads the last of these and the
batches since, however long the stream has run.

The hourly funnel keys on the hour text of the request time and uses no
watermark: a late row always updates its own hour, and the state holds one
row per hour, so it stays small however late rows arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlens.functions.carrier import normalize_carrier
from adlens.functions.text import request_hour
from adlens.operators import funnel as fn
from adlens.operators.tags import explode_tags
from adlens.plans.jobs import tag_events
from adlens.schema import LOG_SCHEMA

BATCH_COLUMN = "batch_id"


def read_log_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The typed log as a stream of the Parquet files in ``folder`` named like ``pattern``.

    New files that appear in the folder are picked up by later micro-batches.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{pattern}")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if "*" not in pattern and files.getFileStatus(path).isDirectory():  # a table of many part files
        folder, pattern = f"{folder}/{pattern}", "*.parquet"
    reader = spark.readStream.schema(LOG_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _folded(spark: SparkSession, out_path: str) -> dict[int, str]:
    """Complete tables of totals by the last batch they hold."""
    parent = spark._jvm.org.apache.hadoop.fs.Path(f"{out_path}-totals")
    files = parent.getFileSystem(spark._jsc.hadoopConfiguration())
    folders = [s.getPath() for s in files.listStatus(parent)] if files.exists(parent) else []
    return {int(f.getName()): f.toString() for f in folders if files.exists(f.suffix("/_SUCCESS"))}


def _batch_writer(out_path: str, keys: Sequence[str] | None, fold_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long")
        batch.withColumn(BATCH_COLUMN, number).write.mode("overwrite").parquet(f"{out_path}/{BATCH_COLUMN}={batch_id}")
        if keys and (batch_id + 1) % fold_every == 0:
            totals = current_totals(batch.sparkSession, out_path, keys, before=batch_id)
            totals.withColumn(BATCH_COLUMN, number).write.mode("overwrite").parquet(f"{out_path}-totals/{batch_id}")
    return write


def run_updates(aggregated: DataFrame, out_path: str, checkpoint: str, name: str | None = None,
                keys: Sequence[str] | None = None, fold_every: int = 10) -> None:
    """Run a streaming aggregation over all available input, then stop.

    Re-running with the same ``checkpoint`` continues where the last run
    committed.  With the grouping ``keys``, every ``fold_every`` batches the
    totals so far are stored beside ``out_path``; earlier batch folders are then
    no longer read and may be deleted.
    """
    writer = (aggregated.writeStream.outputMode("update")
              .foreachBatch(_batch_writer(out_path, keys, fold_every))
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_totals(spark: SparkSession, out_path: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The latest emitted row per key: the last stored totals, updated by the batches since.

    ``before`` leaves out totals stored at that batch or later.
    """
    updates = spark.read.parquet(out_path)
    folded = {n: path for n, path in _folded(spark, out_path).items() if before is None or n < before}
    if folded:
        last = max(folded)
        updates = updates.filter(F.col(BATCH_COLUMN) > last).unionByName(spark.read.parquet(folded[last]))
    values = [c for c in updates.columns if c not in keys and c != BATCH_COLUMN]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def region_counts_stream(log: DataFrame) -> DataFrame:
    return log.groupBy("provincename", "cityname").agg(F.count("*").alias("counts"))


def funnel_stream(log: DataFrame, *dims) -> DataFrame:
    """Summed funnel metrics per group; ratios are added when totals are read."""
    return log.groupBy(*dims).agg(*fn.funnel_aggregates())


def carrier_funnel_stream(log: DataFrame) -> DataFrame:
    return funnel_stream(log, normalize_carrier("ispname").alias("carrier"))


def hourly_funnel_stream(log: DataFrame) -> DataFrame:
    rows = log.withColumn("hour", request_hour()).filter(F.col("hour").isNotNull())
    return funnel_stream(rows, "hour")


def user_profiles_stream(log: DataFrame, app_dict: DataFrame, cache: DataFrame) -> DataFrame:
    """Running tag weights per user key; the lookups are static tables."""
    hits = explode_tags(tag_events(log, app_dict, cache), keep=("user_key",))
    return hits.groupBy("user_key", "tag").agg(F.sum("weight").alias("weight"))


def with_ratios(totals: DataFrame) -> DataFrame:
    """Add ctr and win_rate to summed funnel totals."""
    return (totals.withColumn("ctr", fn.ratio(F.col("clicks"), F.col("impressions")))
            .withColumn("win_rate", fn.ratio(F.col("wins"), F.col("bids"))))
