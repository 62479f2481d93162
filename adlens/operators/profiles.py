"""Weighted tag profiles per user key or per person, and the stored daily profiles.

Weights are summed by ``groupBy(key, tag)``, which Spark pre-aggregates on
the map side; grouping by key *and* tag spreads a hot key (such as the shared
key of rows without an id) over all of its tags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from adlens.schema import NO_ID_KEY


def tag_weights(tagged: DataFrame, key: str = "user_key") -> DataFrame:
    """(key, tag, weight) summed from rows carrying a ``tags`` list."""
    return (tagged.select(key, F.inline("tags"))
            .groupBy(key, "tag").agg(F.sum(F.coalesce("weight", F.lit(0))).alias("weight")))


def user_profiles(tagged: DataFrame) -> DataFrame:
    """Total tag weights per user key; rows without an id share the key 其他."""
    return tag_weights(tagged, "user_key")


def person_profiles(tagged: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Total tag weights per person; each member id is also a tag of weight 0.

    Rows meet their person with their tags still in one list, so single tags
    are shuffled only once, to be summed.
    """
    m = identity_map.select(F.col("device_id").alias("user_key"), "person_id")
    per_person = tagged.filter(F.col("user_key") != NO_ID_KEY).join(m, "user_key").select("person_id", F.inline("tags"))
    members = identity_map.select("person_id", F.col("device_id").alias("tag"), F.lit(0).cast("long").alias("weight"))
    return (per_person.unionByName(members)
            .groupBy("person_id", "tag").agg(F.sum(F.coalesce("weight", F.lit(0))).alias("weight")))


def profile_lists(profiles: DataFrame, key: str) -> DataFrame:
    """(key, tags) with each key's (tag, weight) list sorted by tag."""
    return profiles.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("tag", "weight"))).alias("tags"))


def render_profiles(profiles: DataFrame, key: str = "person_id") -> DataFrame:
    """(key, profile): ``(tag,weight)`` items sorted by tag and joined by commas."""
    lists = profile_lists(profiles, key)
    items = F.transform("tags", lambda t: F.concat(
        F.lit("("), t["tag"], F.lit(","), t["weight"].cast("string"), F.lit(")")))
    return lists.select(key, F.array_join(items, ",").alias("profile"))


def stored_entries(store: DataFrame) -> DataFrame:
    """(user_key, day, tag, weight) from stored rows; NULL lists and NULL tags add nothing."""
    return (store.select("user_key", "day", F.inline_outer(F.coalesce("tags", F.array().cast("array<struct<tag:string,weight:bigint>>"))))
            .filter(F.col("tag").isNotNull())
            .withColumn("weight", F.coalesce("weight", F.lit(0)).cast("long")))


def rolling_profiles(store: DataFrame, end_day: str, window_days: int = 7) -> DataFrame:
    """Weights summed over the ``window_days`` days ending at ``end_day``, and the days seen."""
    start = F.date_format(F.date_sub(F.lit(end_day).cast("date"), window_days - 1), "yyyy-MM-dd")
    in_window = store.filter((F.col("day") >= start) & (F.col("day") <= F.lit(end_day)))
    return stored_entries(in_window).groupBy("user_key", "tag").agg(
        F.sum("weight").alias("weight"), F.countDistinct("day").alias("days"))


def lifetime_profiles(store: DataFrame) -> DataFrame:
    """One row per user key and tag over all stored days, with first and last day."""
    return stored_entries(store).groupBy("user_key", "tag").agg(
        F.sum("weight").alias("weight"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def audience_lookup(profiles: DataFrame, tags: Sequence[str], min_weight: int = 1) -> DataFrame:
    """User keys (其他 excluded) whose profile holds every tag with weight >= ``min_weight``."""
    wanted = list(dict.fromkeys(tags))
    if not wanted:
        raise ValueError("audience_lookup needs at least one tag")
    hits = profiles.filter(F.col("tag").isin(*wanted) & (F.col("weight") >= min_weight)
                           & (F.col("user_key") != NO_ID_KEY))
    return (hits.groupBy("user_key")
            .agg(F.count("*").alias("_n"), F.sum("weight").alias("matched_weight"))
            .filter(F.col("_n") == len(wanted)).select("user_key", "matched_weight"))


def replace_day(store: DataFrame, new_profiles: DataFrame, day: str) -> DataFrame:
    """The stored profiles with ``new_profiles`` in place of those of the same users on ``day``."""
    old = store.filter(F.col("day") == day).join(new_profiles.select("user_key"), "user_key", "left_anti")
    return store.filter(F.col("day") != day).unionByName(old.select(store.columns)).unionByName(new_profiles.select(store.columns))


def audit_profiles(store: DataFrame, computed: DataFrame) -> DataFrame:
    """(day, user_key, tag, stored_weight, computed_weight) wherever the two weights differ.

    ``computed`` has (day, user_key, tag, weight).  What one side lacks counts as
    0 there.  Both sides are added up in one aggregation, which needs no join and
    is not held up by a user with very many tags.
    """
    zero = F.lit(0).cast("long")
    sides = stored_entries(store).select("day", "user_key", "tag", F.col("weight").alias("stored"), zero.alias("computed")).unionByName(
        computed.select("day", "user_key", "tag", zero.alias("stored"), F.col("weight").alias("computed")))
    return sides.groupBy("day", "user_key", "tag").agg(
        F.sum("stored").alias("stored_weight"), F.sum("computed").alias("computed_weight")).filter("stored_weight != computed_weight")
