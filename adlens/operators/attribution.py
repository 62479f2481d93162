"""Which impression led to a click, and how often persons see an advertiser's ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from adlens.functions.ids import primary_user_id
from adlens.functions.text import clock_seconds, num
from adlens.operators.funnel import is_click, is_impression
from adlens.session import stage


def clicks_and_impressions(log: DataFrame) -> DataFrame:
    """(sessionid, requestdate, t, click, seen): what attribution needs of the log.

    ``seen`` orders impressions: the latest is the greatest, then the one with
    the smallest creative.
    """
    time = clock_seconds()
    seen = F.struct(time.alias("t"), (-num("adcreativeid").cast("long")).alias("order"), F.col("requestdate").alias("time"))
    return log.filter(is_impression() | is_click()).select(
        "sessionid", "requestdate", time.alias("t"), is_click().alias("click"), F.when(is_impression() & time.isNotNull(), seen).alias("seen"))


def match_clicks(rows: DataFrame, window_seconds: int | None = None, span_seconds: int = 3600) -> DataFrame:
    """The click rows of ``clicks_and_impressions``, with ``seen`` of the impression that led to each.

    This is an as-of join without pairs: impressions and clicks are sorted
    together and each click takes the greatest impression so far.  A session is
    sorted in spans of ``span_seconds``, each of which starts with the best
    impression of the earlier ones, so a busy session is spread over many tasks.
    Impressions more than ``window_seconds`` before a click don't count.
    """
    rows = rows.withColumn("span", F.floor(F.col("t") / span_seconds))
    timed = rows.filter("t is not null")
    spans = timed.groupBy("sessionid", "span").agg(F.max("seen").alias("best"))
    before = Window.partitionBy("sessionid").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("sessionid", "span", F.max("best").over(before).alias("seen")).filter("seen is not null").select(
        "sessionid", F.lit(None).cast("string").alias("requestdate"), F.col("seen.t").alias("t"), F.lit(False).alias("click"), "seen", "span")
    # Rows of the same second are peers, so their order doesn't matter.
    so_far = Window.partitionBy("sessionid", "span").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    led = timed.unionByName(carried).withColumn("seen", F.max("seen").over(so_far)).filter("click")
    if window_seconds is not None:
        led = led.withColumn("seen", F.when(F.col("t") - F.col("seen.t") <= window_seconds, F.col("seen")))
    return led.unionByName(rows.filter("click and t is null")).drop("span")


def attributed(clicks: DataFrame) -> DataFrame:
    """Matched clicks with the columns of the report."""
    return clicks.select("sessionid", F.col("requestdate").alias("click_time"), F.col("seen.time").alias("impression_time"),
                         (-F.col("seen.order")).cast("int").alias("impression_creative"), (F.col("t") - F.col("seen.t")).alias("seconds_to_click"))


def attribute_clicks(log: DataFrame, window_seconds: int | None = None) -> DataFrame:
    """One row per click with the latest impression of its session that is not after it.

    Of equally late impressions the one with the smallest creative counts.  The
    last three columns are NULL for a click without an impression or without a
    valid time; repeated clicks stay.
    """
    return attributed(match_clicks(stage(clicks_and_impressions(log), "clicks-and-impressions"), window_seconds))


def reach_frequency(log: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Per advertiser and number of impressions, how many persons saw so many and how many of them clicked.

    Rows without a device id are left out.  Rows are added up per id before they
    meet the identity map, and per person after it.
    """
    key = primary_user_id(no_id=None)
    per_id = log.filter(is_impression() | is_click()).filter(key.isNotNull()).groupBy(
        key.alias("device_id"), num("advertisersid").cast("int").alias("advertisersid")).agg(
        F.count_if(is_impression()).alias("seen"), F.count_if(is_click()).alias("clicked"))
    persons = per_id.join(identity_map.select("device_id", "person_id"), "device_id").groupBy("person_id", "advertisersid").agg(
        F.sum("seen").alias("frequency"), F.sum("clicked").alias("clicked"))
    return persons.filter("frequency > 0").groupBy("advertisersid", "frequency").agg(
        F.count("*").alias("persons"), F.count_if(F.col("clicked") > 0).alias("clickers"))
