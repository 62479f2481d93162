"""Find license notices: set phrases, and passages that contain most of a known notice.

The second is an exact set-similarity join.  A notice's words are ordered from
rare to frequent over all documents.  A line with at least ``containment`` of
them must have one of the first few, so only those words join lines with
notices; bounds on length and position follow, then an exact count.  A notice
may be wrapped over several lines, so documents that have one of the first few
words and enough of the others are also searched by word windows of the
notice's length, wherever their lines break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from adlens.llm.common import NON_WORD, ascii_lower, letter_words
from adlens.session import stage

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    ("apache-2", "You may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING "
            "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
            "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
            "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
            "documentation and/or other materials provided with the distribution."),
    ("apache-2", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" "
                 "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
                 "governing permissions and limitations under the License."),
    ("gpl-3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
              "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
            "the above copyright notice and this permission notice appear in all copies."),
]


def phrase_places(text: Column, phrase: str) -> Column:
    """Word numbers, from 0, at which the phrase's words stand in a row."""
    words = phrase.split()
    spaced = F.concat(F.lit(" "), F.array_join(letter_words(ascii_lower(text)), "  "), F.lit(" "))
    pieces = F.split(spaced, "".join(f" {w} " for w in words))
    count = lambda s: (F.length(s) - F.length(F.replace(s, F.lit(" "), F.lit("")))) / 2
    walk = F.aggregate(F.slice(pieces, 1, F.size(pieces) - 1),
                       F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("out")),
                       lambda z, p: F.struct((z["at"] + count(p).cast("long") + len(words)).alias("at"),
                                             F.concat(z["out"], F.array(z["at"] + count(p).cast("long"))).alias("out")),
                       lambda z: z["out"])
    there = text.rlike("(?i)" + NON_WORD.join(words))
    return F.when(there, walk).otherwise(F.array().cast("array<bigint>"))


def notice_windows(docs: DataFrame, likely: DataFrame, full: DataFrame) -> DataFrame:
    """(doc_id, label, score) for the ``likely`` (doc_id, notice) pairs with a window that holds enough of the notice.

    Two neighbouring cells of ``span`` words hold every window that starts in the first.
    """
    texts = docs.join(likely.select("doc_id").distinct(), "doc_id").select("doc_id", F.posexplode(letter_words(F.col("text"))).alias("at", "word"))
    spots = texts.withColumn("word", ascii_lower(F.col("word"))).join(full, "word").join(likely, ["doc_id", "notice"])
    cell = F.floor(F.col("at") / F.col("span"))
    groups = spots.withColumn("cell", F.explode(F.array(cell, cell - 1))).groupBy("doc_id", "notice", "label", "size", "need", "span", "cell").agg(
        F.collect_list(F.struct("at", "word")).alias("held")).filter(F.size(F.array_distinct("held.word")) >= F.col("need"))

    def window(first: Column) -> Column:
        inside = F.filter("held", lambda x: (x["at"] >= first["at"]) & (x["at"] < first["at"] + F.col("span")))
        return F.size(F.array_distinct(F.transform(inside, lambda x: x["word"])))
    return groups.withColumn("n", F.array_max(F.transform("held", window))).filter("n >= need").select(
        "doc_id", "label", (F.col("n") / F.col("size")).alias("score"))


def find_notices(docs: DataFrame, notices: DataFrame, containment: float = 0.8) -> DataFrame:
    """(doc_id, label, score) for lines and word windows that hold at least ``containment`` of a notice's words.

    A window has a few words more than the notice, as many as may be missing.
    """
    split = notices.select("notice", "label", letter_words(ascii_lower(F.col("text"))).alias("words"))
    tokens = split.select("notice", "label", F.ceil(F.size("words") / containment).alias("span"), F.explode(F.array_distinct("words")).alias("word"))
    vocabulary = stage(tokens.select("word").distinct(), "notice-words")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    lines = lines.select("doc_id", "line", F.array_distinct(letter_words(F.col("text"))).alias("words"))
    held = stage(lines.select("doc_id", "line", F.size("words").alias("width"), F.explode("words").alias("word"))
                 .withColumn("word", ascii_lower(F.col("word"))).join(vocabulary, "word"), "license-words")
    common = held.groupBy("word").agg(F.count("*").alias("n"))
    ordered = tokens.join(common, "word", "left").groupBy("notice", "label", "span").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("words"))
    need = F.ceil(F.size("words") * containment - 1e-9)
    prefixes = stage(ordered.select("notice", "label", "span", "words.word", F.size("words").alias("size"), need.alias("need")), "notice-prefixes")
    first = prefixes.select("notice", "need", "size", F.posexplode("word").alias("at", "word")).filter("size - at >= need")
    near = held.join(first, "word").select("doc_id", "line", "notice", (F.col("width") >= F.col("need")).alias("long_enough")).distinct()
    full = prefixes.select("notice", "label", "size", "need", "span", F.explode("word").alias("word"))
    whole = (near.filter("long_enough").join(full, "notice").join(held.distinct(), ["doc_id", "line", "word"])
             .groupBy("doc_id", "line", "notice", "label", "size", "need").agg(F.count("*").alias("n")).filter("n >= need")
             .select("doc_id", "label", (F.col("n") / F.col("size")).alias("score")))
    likely = stage(near.select("doc_id", "notice").distinct().join(full, "notice").join(held.select("doc_id", "word").distinct(), ["doc_id", "word"])
                   .groupBy("doc_id", "notice", "need").agg(F.count("*").alias("n")).filter("n >= need").select("doc_id", "notice"), "license-likely")
    return whole.unionByName(notice_windows(docs, likely, full))


def find_licenses(docs: DataFrame, containment: float = 0.8) -> DataFrame:
    """(doc_id, n_words, places, phrase_labels, labels, score) for every document.

    ``places`` are the word numbers of set phrases, ``labels`` those of phrases
    and notices.  ``score`` is 1 for a phrase, else the best containment.  Null
    and empty texts have no words.  ``doc_id`` names a document.
    """
    notices = docs.sparkSession.createDataFrame([(i, *x) for i, x in enumerate(NOTICES)], "notice int, label string, text string")
    found = stage(find_notices(docs, notices, containment).groupBy("doc_id").agg(
        F.collect_set("label").alias("more"), F.max("score").alias("score")), "license-notices")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.size(letter_words(text)).cast("long").alias("n_words"),
                       *[phrase_places(text, p).alias(label) for p, label in PHRASES.items()])
    has = F.array_compact(F.array(*[F.when(F.size(F.col(f"`{x}`")) > 0, F.lit(x)) for x in PHRASES.values()]))
    rows = rows.select("doc_id", "n_words", F.concat(*[F.col(f"`{x}`") for x in PHRASES.values()]).alias("places"), has.alias("phrase_labels"))
    none = F.array().cast("array<string>")
    return rows.join(found, "doc_id", "left").select(
        "doc_id", "n_words", "places", "phrase_labels",
        F.array_sort(F.array_distinct(F.concat("phrase_labels", F.coalesce("more", none)))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"))
