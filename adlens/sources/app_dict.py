"""The app dictionary: whitespace-separated text lines mapping appid to app name.

Fields are split at every single ASCII white-space character (space, tab,
line feed, vertical tab, form feed, carriage return); two separators in a row
give an empty field.  Field 1 is the name and field 4 the appid.  Lines with
fewer than five fields are skipped, and for a repeated appid the line with the
highest line number wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

_SEPARATOR = "[ \\t\\n\\x0B\\f\\r]"


def dictionary_entries(lines: DataFrame) -> DataFrame:
    """(appid, appname, line_no) for every qualifying dictionary line."""
    fields = F.split(F.col("line"), _SEPARATOR, -1)
    return (
        lines.select("line_no", fields.alias("_f"))
        .filter(F.size("_f") >= 5)
        .select(F.get("_f", 4).alias("appid"), F.get("_f", 1).alias("appname"), "line_no")
    )


def load_app_dict(lines: DataFrame) -> DataFrame:
    """One (appid, appname) row per appid, the last line winning."""
    return (
        dictionary_entries(lines)
        .groupBy("appid")
        .agg(F.max_by("appname", "line_no").alias("appname"))
    )


def app_dict_conflicts(lines: DataFrame) -> DataFrame:
    """Appids given more than one distinct name, with all names and the winner."""
    return (
        dictionary_entries(lines)
        .groupBy("appid")
        .agg(
            F.array_sort(F.collect_set("appname")).alias("names"),
            F.count("*").alias("lines"),
            F.max_by("appname", "line_no").alias("winner"),
        )
        .filter(F.size("names") > 1)
    )
