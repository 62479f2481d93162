"""Audiences: users like a seed audience, tags that users carry together, and how far tags' users overlap."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Observation, functions as F

from adlens.schema import NO_ID_KEY
from adlens.session import stage


def lookalikes(profiles: DataFrame, seeds: DataFrame) -> DataFrame:
    """(user_key, score) for every user outside ``seeds``: cosine similarity to the mean seed profile.

    ``profiles`` has (user_key, tag, weight), a sparse vector per user held as
    rows.  Each seed's vector counts with length 1.  Users who share no tag with a
    seed score 0; seeds without a profile are ignored, and without any other seed
    the result is empty.  Only the mean profile, one row per tag, is joined to the
    users' rows, so no pairs of users are formed.
    """
    rows = stage(profiles.filter(F.col("user_key") != NO_ID_KEY).select("user_key", "tag", F.col("weight").cast("double").alias("weight")), "vectors")
    seeds = stage(seeds.select("user_key").distinct(), "seeds")
    known = rows.join(seeds, "user_key", "left_semi")
    length = known.groupBy("user_key").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length")).filter("length > 0")
    # The number of seeds scales all tags alike, so the sum does for the mean.
    mean = stage(known.join(length, "user_key").groupBy("tag").agg(F.sum(F.col("weight") / F.col("length")).alias("mean")), "seed-profile")
    size = mean.agg(F.sqrt(F.sum(F.col("mean") * F.col("mean")))).first()[0]
    if not size:
        return rows.select("user_key", F.lit(0.0).alias("score")).limit(0)
    others = rows.join(seeds, "user_key", "left_anti").join(mean, "tag", "left")
    dot, own = F.sum(F.col("weight") * F.coalesce("mean", F.lit(0.0))), F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    return others.groupBy("user_key").agg(F.least(F.lit(1.0), F.coalesce(F.try_divide(dot, own * size), F.lit(0.0))).alias("score"))


def frequent_tag_sets(profiles: DataFrame, share: float = 0.1) -> DataFrame:
    """(tags, users) for each set of two or more tags that at least ``share`` of all users carry together.

    Spark's FP-growth counts the sets; it sends a user's frequent tags to the
    tasks that own them and never lists infrequent sets.  Users are counted as their
    tags are stored.  ``share`` is taken as written, so that a set at exactly one
    tenth counts.
    """
    counted = Observation()
    users = stage(profiles.filter((F.col("user_key") != NO_ID_KEY) & F.col("tag").isNotNull())
                  .groupBy("user_key").agg(F.collect_set("tag").alias("tags"))
                  .observe(counted, F.count(F.lit(1)).alias("users")), "tag-baskets")
    n = counted.get["users"]
    least = max(1, -(-Fraction(str(share)) * n // 1))
    found = FPGrowth(itemsCol="tags", minSupport=float((least - Fraction(1, 2)) / max(n, 1))).fit(users).freqItemsets
    return found.filter(F.size("items") > 1).select(F.array_sort("items").alias("tags"), F.col("freq").alias("users"))


def daily_audiences(hits: DataFrame, size: int = 14) -> DataFrame:
    """(day, tag, users): a theta sketch of each tag's users on each day, to be stored.

    ``hits`` has (day, tag, user_key).  A sketch keeps at most 2^size hashes; up to
    so many users it is exact, beyond them its standard error is 1 / sqrt(2^size).
    """
    return hits.groupBy("day", "tag").agg(F.theta_sketch_agg("user_key", size).alias("users"))


def audience_overlap(audiences: DataFrame, first_day: str, last_day: str, size: int = 14, blocks: int = 8) -> DataFrame:
    """(tag_a, tag_b, either_est, both_est) for every pair of tags with users on these days.

    Only the stored sketches are read.  Every tag meets the tags of each block.
    """
    tags = stage(audiences.filter(F.col("day").between(first_day, last_day)).groupBy("tag").agg(F.theta_union_agg("users", size).alias("users")), "audiences")
    left = tags.select(F.col("tag").alias("tag_a"), F.col("users").alias("a"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = tags.select(F.col("tag").alias("tag_b"), F.col("users").alias("b"), F.pmod(F.hash("tag"), F.lit(blocks)).alias("block"))
    return left.join(right, "block").filter("tag_a < tag_b").select(
        "tag_a", "tag_b", F.theta_sketch_estimate(F.theta_union("a", "b", size)).cast("double").alias("either_est"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("both_est"))
