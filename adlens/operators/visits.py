"""What persons do over time: visits, and days on which they come back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from adlens.functions.text import clock_seconds
from adlens.operators.funnel import is_click, is_impression
from adlens.operators.identity import row_ids


def timed_person_rows(log: DataFrame, identity_map: DataFrame, deny: Sequence[str] = ()) -> DataFrame:
    """(person_id, requestdate, rows, impressions, clicks) per person and second.

    Rows without an id outside ``deny`` or without a valid time are left out.
    Adding up per second bounds a busy person's rows by the length of the log.
    """
    per_id = (log.select(F.get(row_ids(log, deny), 0).alias("device_id"), "requestdate", is_impression().alias("seen"), is_click().alias("clicked"))
              .filter(F.col("device_id").isNotNull() & clock_seconds().isNotNull())
              .groupBy("device_id", "requestdate").agg(F.count("*").alias("rows"), F.count_if("seen").alias("impressions"), F.count_if("clicked").alias("clicks")))
    return per_id.join(identity_map.select("device_id", "person_id"), "device_id").groupBy("person_id", "requestdate").agg(
        *[F.sum(c).alias(c) for c in ("rows", "impressions", "clicks")])


def person_visits(rows: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each person: rows at most ``gap_minutes`` after the one before, that gap included.

    ``rows`` comes from :func:`timed_person_rows`.  Times are clock times.
    """
    # Spark merges windows that touch, so a gap of exactly this length is no break.
    window = F.session_window(F.col("requestdate").cast("timestamp_ntz"), f"{gap_minutes} minutes")
    return rows.groupBy("person_id", window.alias("visit")).agg(
        F.min("requestdate").alias("visit_start"), F.max("requestdate").alias("visit_end"),
        *[F.sum(c).alias(c) for c in ("rows", "impressions", "clicks")]).drop("visit")


def person_retention(rows: DataFrame) -> DataFrame:
    """(first_day, days_later, persons): persons first seen on a day with rows so many days later."""
    days = rows.select("person_id", F.substring("requestdate", 1, 10).alias("day")).distinct()
    first = days.groupBy("person_id").agg(F.min("day").alias("first_day"))
    later = F.date_diff(F.col("day").cast("date"), F.col("first_day").cast("date"))
    return days.join(first, "person_id").groupBy("first_day", later.alias("days_later")).agg(F.count("*").alias("persons"))
