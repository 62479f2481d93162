"""Session-level helpers: where to keep intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local master with no setting, a fresh folder is made and registered;
    on a cluster the setting is required, because a machine-local folder would
    not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="adlens-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder; the writer creates it."""
    return f"{shared_dir(spark)}/adlens-{name}-{uuid.uuid4().hex}"


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back; its shuffle files go, as nothing needs them any more."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_staged: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result is computed once, survives lost executors, and has a known size,
    so Spark can choose the join by it and split a hot key on the other side.
    """
    path = scratch_path(df.sparkSession, name)
    if (paths := _staged.get()) is not None:
        paths.append(path)
    return _store(df, path)


def _remove(spark: SparkSession, paths: list[str]) -> None:
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stage_in_turn(df: DataFrame, steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]) -> DataFrame:
    """Apply the named steps one after another, each to the stored result of the one before.

    The tables that a step stages go as soon as its result is written, and that
    result goes once the next one is, so only the last result stays.  After a
    failure the tables of the failed step stay, with the rows it was given.
    """
    result: list[str] = []
    for name, step in steps:
        token = _staged.set([])
        try:
            df = stage(step(df), name)
            made = _staged.get()
        finally:
            _staged.reset(token)
        _remove(df.sparkSession, result + made[:-1])
        result = made[-1:]
    return df


@contextmanager
def short_lived(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A ``stage`` whose tables go when the block ends; stage what must outlive it."""
    paths = []

    def keep(df: DataFrame) -> DataFrame:
        paths.append(scratch_path(spark, name))
        return _store(df, paths[-1])
    try:
        yield keep
    finally:
        _remove(spark, paths)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
