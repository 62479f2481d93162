"""Click probability of an impression.

An impression (requestmode 2, effective) counts as clicked when the log also
holds an effective click (requestmode 3) with the same session id.  Features
are the app name, ad-slot type, network, carrier, province and city, hashed
into a sparse vector, plus the user's profile tags stored before the day of
the impression, weighted by their log-scaled sum.  A logistic regression is trained on about 80% of
impressions, split by a hash of the session id so the split is stable and all
rows of a session fall on one side, and the held-out 20% is scored.  This is
repeated for each fifth, so every impression gets one score.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from adlens.functions.carrier import normalize_carrier
from adlens.functions.ids import primary_user_id
from adlens.functions.text import request_day
from adlens.operators.funnel import is_click, is_impression
from adlens.operators.profiles import stored_entries
from adlens.session import stage

CATEGORICAL = ["app_name", "slot", "network", "carrier", "provincename", "cityname"]
NUM_FEATURES = 1 << 12
HOLDOUT_BUCKETS = 5


def impressions_with_labels(log: DataFrame) -> DataFrame:
    """Impression rows with ``clicked`` 1 when their session has an effective click."""
    clicked = log.filter(is_click()).select("sessionid").distinct().withColumn("clicked", F.lit(1))
    imps = log.filter(is_impression())
    return imps.join(clicked, "sessionid", "left").withColumn("clicked", F.coalesce("clicked", F.lit(0)))


def earlier_profiles(users: DataFrame, store: DataFrame) -> DataFrame:
    """(user_key, day, profile_tags): the user's tags stored before ``day``.

    Each tag is repeated by the rounded log2 of its summed weight plus one, so
    its term frequency is its log-scaled weight.
    """
    entries = stored_entries(store)
    weights = (users.select("user_key", F.col("day").alias("before")).distinct().join(entries, "user_key")
               .filter(F.col("day") < F.col("before"))
               .groupBy("user_key", "before", "tag").agg(F.sum("weight").alias("weight")).filter(F.col("weight") > 0))
    times = F.round(F.log2(F.col("weight") + 1)).cast("int")
    return weights.groupBy("user_key", F.col("before").alias("day")).agg(
        F.flatten(F.collect_list(F.array_repeat("tag", times))).alias("profile_tags"))


def feature_rows(enriched_impressions: DataFrame, store: DataFrame) -> DataFrame:
    """Model inputs: categorical columns, profile tags, label and split bucket."""
    rows = enriched_impressions.select(
        "sessionid", "clicked", "app_name",
        F.coalesce(F.col("adspacetype"), F.lit(0)).cast("string").alias("slot"),
        F.coalesce("networkmannername", F.lit("")).alias("network"),
        normalize_carrier("ispname").alias("carrier"),
        F.coalesce("provincename", F.lit("")).alias("provincename"),
        F.coalesce("cityname", F.lit("")).alias("cityname"),
        primary_user_id(no_id=None).alias("user_key"), request_day().alias("day"))
    with_profile = rows.join(earlier_profiles(rows, store), ["user_key", "day"], "left")
    return (with_profile.withColumn("profile_tags", F.coalesce("profile_tags", F.array().cast("array<string>")))
            .withColumn("bucket", F.pmod(F.xxhash64("sessionid"), F.lit(HOLDOUT_BUCKETS))))


def train_and_score(features: DataFrame, reg_param: float = 0.01, max_iter: int = 30) -> DataFrame:
    """Score each bucket by a model fitted on the others: sessionid, clicked, p_click.

    The assembled vectors are stored once, for all fits and scorings to read.
    """
    hasher = FeatureHasher(inputCols=CATEGORICAL, outputCol="cat_vec", numFeatures=NUM_FEATURES)
    tags = HashingTF(inputCol="profile_tags", outputCol="tag_vec", numFeatures=NUM_FEATURES)
    assemble = VectorAssembler(inputCols=["cat_vec", "tag_vec"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            maxIter=max_iter, elasticNetParam=0.0)
    rows = features.withColumn("label", F.col("clicked").cast("double"))
    vectors = Pipeline(stages=[hasher, tags, assemble]).fit(rows).transform(rows)
    data = stage(vectors.select("sessionid", "clicked", "label", "bucket", "features"), "click-features")
    scored = reduce(DataFrame.unionByName, [lr.fit(data.filter(F.col("bucket") != b)).transform(data.filter(F.col("bucket") == b))
                                            for b in range(HOLDOUT_BUCKETS)])
    return scored.select("sessionid", "clicked", F.get(vector_to_array("probability"), 1).alias("p_click"))
