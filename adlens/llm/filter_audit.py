"""Audit how document filters interact: what each removes in every order of application.

A document is a mask of the filters that it fails.  Under one order it goes at
the step of the first filter it fails, so all that matters is how many documents
have each mask.  Orders are ranked lexicographically.  The orders in which a mask
goes at a given step, by a given filter, are those that start with certain
letters, and these form intervals of ranks.  Counts are added where an interval
starts, taken off where it ends, and summed up over the ranks.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window, functions as F

from adlens.llm.common import space_words
from adlens.session import stage

FILTERS = "ABCDE"
SYMBOLS = "#$%&*|"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_failures(text: Column) -> Column:
    """Bits of the four filters that judge a text alone.

    1: fewer than 200 words; 2: under half of the words are distinct; 4: over 2%
    of the characters are capitals A-Z; 8: it holds one of ``#$%&*|``.
    """
    words = space_words(text)
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    without = lambda letters: F.length(text) - F.length(F.translate(text, letters, ""))
    failed = [n < 200, 100 * distinct < 50 * n, 100 * without(CAPITALS) > 2 * F.length(text), without(SYMBOLS) > 0]
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(failed)), F.lit(0))


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, good, toxic, n): documents by source, failed filters and labels.

    Bit 16 marks a text that a smaller doc_id has too.  Copies fail the same
    other filters, so they are counted before the one with the smallest doc_id
    is told apart; a text with many copies never moves as a group.
    """
    text = F.coalesce("text", F.lit(""))
    known = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("copy"), text_failures(text).alias("mask"))
    no = F.lit(False)
    rows = rows.join(known, "doc_id", "left").withColumns({"good": F.coalesce("good", no), "toxic": F.coalesce("toxic", no)})
    copies = rows.groupBy("copy", "mask", "part", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    first = F.row_number().over(Window.partitionBy("copy").orderBy("first")) == 1
    kinds = F.array(F.struct("mask", F.when(first, 1).otherwise(0).cast("long").alias("n")),
                    F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.when(first, 1).otherwise(0)).alias("n")))
    return (copies.select("part", "good", "toxic", kinds.alias("kinds")).select("part", "good", "toxic", F.inline("kinds"))
            .groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")))


def removal_intervals(filters: str = FILTERS) -> list[tuple[int, int, int, int]]:
    """(mask, step, first rank, end rank): the orders in which a mask goes at a step."""
    found = []
    ranked = [tuple(map(filters.index, order)) for order in permutations(filters)]
    for step in range(1, len(filters) + 1):
        block = factorial(len(filters) - step)  # orders that share their first ``step`` filters
        for at in range(0, len(ranked), block):
            *earlier, last = ranked[at][:step]
            for mask in range(1 << len(filters)):
                if mask >> last & 1 and not any(mask >> f & 1 for f in earlier):
                    found.append((mask, step, at, at + block))
    return found


def audit_filters(docs: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per source, order of the filters and step, with long counts of documents.

    ``kept`` after the step, ``removed`` by it, ``redundant``: failing its filter
    but removed earlier, ``unique_fails``: failing no other filter, ``good_lost``
    and ``toxic_lost``: removed and labelled so, ``shapley``: removed by its filter
    in all orders together.  Null texts and sources count as empty; documents
    without a label are neither good nor toxic.  No documents, no rows.
    """
    spark = docs.sparkSession
    counts = stage(mask_counts(docs, labels), "failed-filters")
    n, size = F.col("n"), len(filters)
    fails = lambda k: F.col("mask").bitwiseAND(1 << k) != 0
    totals = counts.groupBy("part").agg(
        F.sum("n").alias("total"),
        F.array(*[F.sum(F.when(fails(k), n).otherwise(0)) for k in range(size)]).alias("failing"),
        F.array(*[F.sum(F.when(F.col("mask") == 1 << k, n).otherwise(0)) for k in range(size)]).alias("alone"))
    # A list of fixed length, whatever the data.
    ends = spark.createDataFrame([(m, s, at, sign) for m, s, a, b in removal_intervals(filters) for at, sign in ((a, 1), (b, -1))],
                                 "mask int, step int, rank int, sign int")
    signed = lambda which: F.sum(F.when(which, n * F.col("sign")).otherwise(0))
    changes = counts.join(F.broadcast(ends), "mask").groupBy("part", "step", "rank").agg(
        F.sum(n * F.col("sign")).alias("removed"), signed(F.col("good")).alias("good_lost"), signed(F.col("toxic")).alias("toxic_lost"))
    upto = Window.partitionBy("part", "step").orderBy("rank")
    orders = F.array(*[F.lit("".join(o)) for o in permutations(filters)])
    grid = (totals.select("*", F.posexplode(orders).alias("rank", "filter_order"))
            .select("*", F.explode(F.sequence(F.lit(1), F.lit(size))).alias("step"))
            .withColumn("filter", F.instr(F.lit(filters), F.substring("filter_order", F.col("step"), F.lit(1))) - 1)
            .join(changes, ["part", "step", "rank"], "left"))
    summed = grid.select("part", "total", "failing", "alone", "rank", "filter_order", "step", "filter", *[
        F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in ("removed", "good_lost", "toxic_lost")])
    removed_so_far = F.sum("removed").over(Window.partitionBy("part", "rank").orderBy("step"))
    return summed.select(
        "part", "filter_order", "step", (F.col("total") - removed_so_far).alias("kept"), "removed",
        (F.get("failing", F.col("filter")) - F.col("removed")).alias("redundant"), F.get("alone", F.col("filter")).alias("unique_fails"),
        "good_lost", "toxic_lost", F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))
