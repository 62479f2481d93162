"""Report sinks.

Each writer states its rerun behaviour: appends add the rows again, the
partitioned JSON and text writers fail if the folder exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REGION_JSON_SCHEMA = "counts bigint, provincename string, cityname string"


def append_report_table(report: DataFrame, table: str, path: str | None = None) -> None:
    """Append ``report`` to the SQL table ``table`` (created on first use).

    With ``path`` the table's Parquet files live there, so other sessions can
    register the same folder.  Running again appends the rows again.
    """
    writer = report.write.mode("append").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def append_report_jdbc(report: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append ``report`` to a table of a relational database reached over JDBC.

    Spark may retry a failed task, and a rerun of the job appends again, so
    the target should tolerate duplicates or be cleared by the caller.
    """
    report.write.mode("append").jdbc(url, table, properties=properties)


def write_partitioned_json(report: DataFrame, path: str, *partition_cols: str) -> None:
    """JSON files in folders ``col=value/...``; NULL and empty values share one folder."""
    report.write.mode("errorifexists").partitionBy(*partition_cols).json(path)


def read_region_json(spark: SparkSession, path: str) -> DataFrame:
    """Read region counts written by :func:`write_partitioned_json`, partition values as text."""
    return spark.read.schema(REGION_JSON_SCHEMA).json(path)


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Headerless text, one line per row of the single string column ``value``."""
    lines.write.mode("errorifexists").text(path)
