"""Mix document sources to target weights by weighted fair queueing.

Each document, in hash order within its source, gets a virtual finish time: the
source's words up to and including it, divided by the source's target.  The mix
is the documents in order of finish time, cut at time 1, where the total budget
is spent and every source has given its target.  A source whose target exceeds
its size is queued again behind itself, up to ``max_repeats`` times in all, so
each repeat has a finish time of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from adlens.llm.common import space_words
from adlens.session import stage


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): shares of all words by weight.

    Targets stop at ``max_repeats`` times the source's size; the excess goes to
    the other sources by weight until none is above its limit.
    """
    cap = (F.col("source_size") * max_repeats).cast("double")
    total, level, last = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1.0
    while level != last:
        full = cap <= F.col("weight") * level
        capped, open_weight = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        last, level = level, (total - (capped or 0.0)) / open_weight if open_weight else level
    return sources.withColumn("target", F.least(cap, F.col("weight") * level))


def mix_documents(docs: DataFrame, max_repeats: int = 3) -> DataFrame:
    """(doc_id, source, size, source_size, target, finish, taken, turns) for every row.

    ``turns`` lists the document's places in the mix, each with its ``finish``
    time and the ``words`` taken; sorted by finish, all of them are the mix.
    The document that a source is giving when the budget is spent is cut there.
    ``size`` counts words (null text: 0), ``taken`` adds up the turns, and
    ``finish`` is the first turn's time, taken or not; null for a source without
    words.  Sources in code-point order, null last, weigh 1, 2, 3, repeating.
    """
    rows = stage(docs.select("doc_id", "source", F.size(space_words(F.col("text"))).cast("long").alias("size"),
                             F.xxhash64("doc_id").alias("turn")), "mix-sizes")
    bucket = F.shiftright("turn", 48)
    # One row per source is all that the ranking sorts.
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = stage(source_targets(stage(sizes.withColumn("weight", (rank - 1) % 3 + 1), "mix-sources"), max_repeats)
                    .withColumn("source", F.struct("source")), "mix-targets")
    keyed = rows.withColumn("source", F.struct("source")).withColumn("bucket", bucket)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = stage(keyed.groupBy("source", "bucket").agg(F.sum("size").alias("n"))
                    .select("source", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "mix-buckets")
    inside = Window.partitionBy("source", "bucket").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    queued = (keyed.withColumn("upto", F.sum("size").over(inside)).join(buckets, ["source", "bucket"])
              .withColumn("upto", F.col("upto") + F.col("before")))
    mixed = queued.join(sources.drop("weight"), "source")

    def turn(k: int) -> Column:
        upto = F.col("source_size") * k + F.col("upto")
        left = F.floor("target") - upto + F.col("size")  # of the source's target when the document's turn comes
        return F.struct(F.try_divide(upto, "target").alias("finish"), F.greatest(F.lit(0), F.least("size", left)).cast("long").alias("words"))
    turns = F.filter(F.array(*map(turn, range(max_repeats))), lambda t: t["words"] > 0)
    taken = F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["words"])
    return mixed.withColumn("turns", turns).select("doc_id", "source.source", "size", "source_size", "target",
                                                   F.try_divide("upto", "target").alias("finish"), taken.alias("taken"), "turns")
