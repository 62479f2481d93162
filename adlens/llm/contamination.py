"""Find benchmark passages in documents by a prefix-filtered set join.

A document contains a window of an item only if it has all the window's words,
so it has the rarest one.  That word alone is the window's prefix: documents
join windows on it, and length and position bounds and an exact comparison of
the words in place follow.  Rarity is counted over all documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from adlens.llm.common import ascii_lower, letter_words
from adlens.session import stage


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """(item_id, phrase, n, words): each run of ``window`` words, or the whole of a shorter item."""
    words = items.select("item_id", letter_words(ascii_lower(F.col("text"))).alias("words")).filter(F.size("words") > 0)
    n = F.least(F.size("words"), F.lit(window))
    return (words.select("item_id", "words", n.alias("n"), F.explode(F.sequence(F.lit(1), F.size("words") - n + 1)).alias("at"))
            .select("item_id", "n", F.slice("words", F.col("at"), F.col("n")).alias("words"))
            .withColumn("phrase", F.array_join("words", " ")))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) for every document.

    ``n_hit`` counts the document's words inside any occurrence of an item's
    window, ``item_ids`` lists those items, sorted as strings.  Null and empty
    texts have no words; repeated items count once.  ``doc_id`` names a document.
    """
    windows = stage(item_windows(items, window).distinct(), "benchmark-windows")
    vocabulary = stage(windows.select(F.explode("words").alias("word")).distinct()
                       .unionByName(items.sparkSession.createDataFrame([("",)], "word string")), "benchmark-words")
    words = letter_words(F.col("text"))
    # The empty word keeps a row for every document.
    held = stage(docs.select("doc_id", words.alias("words"))
                 .select("doc_id", F.size("words").cast("long").alias("n_words"),
                         F.explode(F.array_append(F.array_distinct("words"), F.lit(""))).alias("word"))
                 .withColumn("word", ascii_lower(F.col("word"))).join(vocabulary, "word"), "document-words")
    common = held.filter("word != ''").groupBy("word").agg(F.count("*").alias("documents"))
    rarest = stage(windows.select("phrase", "n", F.explode("words").alias("word")).distinct().join(common, "word")
                   .groupBy("phrase", "n").agg(F.min_by("word", F.struct("documents", "word")).alias("word")), "window-prefixes")
    near = stage(held.join(rarest, "word").filter("n_words >= n").select("doc_id", "word", "n").distinct(), "near-documents")
    texts = docs.join(near.select("doc_id").distinct(), "doc_id", "left_semi") \
        .select("doc_id", letter_words(ascii_lower(F.col("text"))).alias("words"))
    lengths = [r[0] for r in windows.select("n").distinct().collect()]  # at most ``window`` values
    anchors = near.groupBy("doc_id").agg(F.collect_set("word").alias("anchors"))
    size = F.size("words")
    spots = (texts.join(anchors, "doc_id").withColumn("n", F.explode(F.array(*[F.lit(n) for n in lengths] or [F.lit(1)])))
             .filter(size >= F.col("n"))
             .select("doc_id", "n", F.posexplode(F.transform(
                 F.sequence(F.lit(1), size - F.col("n") + 1),
                 lambda i: F.when(F.arrays_overlap(F.slice("words", i, F.col("n")), "anchors"),
                                  F.array_join(F.slice("words", i, F.col("n")), " ")))).alias("at", "phrase"))
             .filter("phrase is not null"))
    phrases = stage(windows.groupBy("phrase", "n").agg(F.collect_set("item_id").alias("items")), "benchmark-phrases")
    hits = stage(spots.join(phrases, ["phrase", "n"]).select("doc_id", "at", "n", "items"), "benchmark-hits")
    covered = (hits.select("doc_id", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("n") - 1)).alias("at")).distinct()
               .groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    found = hits.select("doc_id", F.explode("items").alias("item")).distinct().groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.col("item").cast("string"))).alias("item_ids"))
    result = stage(covered.join(found, "doc_id"), "contaminated")
    return held.filter("word = ''").select("doc_id", "n_words").join(result, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
