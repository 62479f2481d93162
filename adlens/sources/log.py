"""Ingest: raw comma-separated log lines into the typed 85-column log.

Lines are split on every comma with empty fields kept; a line with fewer than
85 fields is rejected instead of failing the job, and fields past the 85th
are ignored.  Numbers that do not parse become 0, as the log's consumers
expect.  The whole conversion is one projection, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlens.functions.text import parse_double, parse_int
from adlens.schema import LOG_FIELDS

FIELD_COUNT = len(LOG_FIELDS)


def scan_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Log files as lines: one row per line in column ``value``."""
    return spark.read.text(path)


def scan_ad_log(spark: SparkSession, path: str) -> DataFrame:
    """The typed log stored as Parquet."""
    return spark.read.parquet(path)


def _with_fields(lines: DataFrame, line_col: str) -> DataFrame:
    return lines.withColumn("_fields", F.split(F.col(line_col), ",", -1))


def coerce_numeric_columns(raw: DataFrame) -> DataFrame:
    """Type the log's int and double columns from text; unparsable values become 0.

    ``raw`` holds the 85 log columns as strings (by name); string columns pass
    through unchanged and any other column is kept as it is.
    """
    kinds = dict(LOG_FIELDS)
    cols = []
    for name in raw.columns:
        kind = kinds.get(name)
        if kind == "int":
            cols.append(parse_int(F.col(name)).alias(name))
        elif kind == "double":
            cols.append(parse_double(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def parse_ad_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed log rows from the lines that have at least 85 fields."""
    split = _with_fields(lines, line_col).filter(F.size("_fields") >= FIELD_COUNT)
    fields = split.select(*[F.get(F.col("_fields"), i).alias(name) for i, (name, _) in enumerate(LOG_FIELDS)])
    return coerce_numeric_columns(fields)


def quarantine_bad_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that ingest rejects (fewer than 85 fields), with their field count."""
    split = _with_fields(lines, line_col).withColumn("fields", F.size("_fields").cast("int"))
    keep = [c for c in lines.columns if c != "_fields"]
    return split.filter(F.col("fields") < FIELD_COUNT).select(*keep, "fields")


def ingest(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split lines into (accepted typed rows, rejected lines)."""
    return parse_ad_log(lines, line_col), quarantine_bad_lines(lines, line_col)


def write_ad_log(log: DataFrame, path: str) -> None:
    """Store the typed log as Snappy Parquet; fails if ``path`` already exists."""
    log.write.mode("errorifexists").option("compression", "snappy").parquet(path)


def with_log_view(spark: SparkSession, log: DataFrame, query: str, view: str = "log") -> DataFrame:
    """Expose ``log`` to SQL as the temporary view ``view`` and run ``query``."""
    log.createOrReplaceTempView(view)
    return spark.sql(query)
