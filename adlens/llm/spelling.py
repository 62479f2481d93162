"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

The words form a trie, walked level by level.  A state is a word, its position,
the node it stands on and whether it has been edited.  States without an edit
are the words themselves on their own path, so a level's edges are counted from
them.  Joining the states with the edges moves them one level down, on their own
character or, once, on another one.  A node with a single word below it needs no
further levels: that word is compared in the end.  Deep edges cover all that the
words below them share, so long words take few levels.

Every word walks twice, once reversed, and may be edited only in its second
half; so no state branches near the crowded root.  Deletions are insertions seen
from the other word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from adlens.session import short_lived, stage

LETTERS = r"[A-Za-zÀ-ÿ]+"
START = 3  # characters that a word shares with any partner, at either end
DEEP = 16  # from this level on, edges may cover many characters
REACH = [16, 256, 4096, 65536]


def letter_runs(text: Column) -> Column:
    """The text's maximal runs of Latin letters; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LETTERS), F.lit(0))


def _next(position: Column) -> Column:
    """The word's character at a position from 0, empty at its end."""
    return F.substring("word", position + 1, F.lit(1))


def _bit(character: Column) -> Column:
    """One of 64 bits for each character; some share one."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(character).bitwiseAND(63))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all ordered pairs of words that are one edit apart.

    ``words`` has distinct words of at least 7 characters and their counts ``n``.
    """
    half, length = F.floor(F.length("word") / 2), F.length("word")
    start = lambda word, side, free: words.select(
        word.alias("word"), "n", F.xxhash64("word").alias("id"), F.lit(side).alias("side"), free.cast("int").alias("free"), F.lit(START).alias("at"),
        F.lit(False).alias("edited"), F.xxhash64(F.lit(side), F.substring(word, 1, START)).alias("node"), F.lit(None).cast("long").alias("near_id"))
    with short_lived(words.sparkSession, "word-trie") as keep:
        met = states = keep(start(F.col("word"), 0, half).unionByName(start(F.reverse("word"), 1, length - half)))
        depth = START
        while not states.isEmpty():
            level = keep(_walk(states, depth))
            met, states, depth = met.unionByName(level), level.filter("near_id is null"), depth + 1
        pair = met.filter("near_id is not null").select(F.when(F.col("side") == 1, F.reverse("word")).otherwise(F.col("word")).alias("word"), "n", "near_id")
        near = words.select(F.xxhash64("word").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
        close = pair.join(near, "near_id").filter(F.levenshtein("word", "near", 1) == 1)
        both = F.array(F.struct("word", "n", "near", "near_n"),
                       F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
        return stage(close.select(F.inline(both)).distinct(), "near-words")


def _walk(states: DataFrame, depth: int) -> DataFrame:
    """The states one level down; ``near_id`` is the only word that a state can still meet."""
    own = _next(F.col("at"))
    ahead = lambda at, n: F.xxhash64(F.substring("word", at + 2, n - 1))
    reach = REACH if depth >= DEEP else []
    edges = (states.filter("not edited").groupBy("node", own.alias("step"))
             .agg(F.count("*").alias("below"), F.min("id").alias("only"), F.bit_or(_bit(_next(F.col("at") + 1))).alias("after"),
                  F.min(F.length("word") - F.col("at")).alias("shortest"),
                  *[f(ahead(F.col("at"), F.lit(n))).alias(f"{name}{n}") for n in reach for f, name in ((F.min, "low"), (F.max, "high"))]))
    covers, rest = F.lit(1), F.lit(0).cast("long")
    for n in reach:
        shared = (F.col("below") > 1) & (F.col("shortest") >= n) & (F.col(f"low{n}") == F.col(f"high{n}"))
        covers, rest = F.when(shared, n).otherwise(covers), F.when(shared, F.col(f"low{n}")).otherwise(rest)
    edges = edges.select("node", "step", "below", "only", "after", covers.alias("covers"), rest.alias("rest"))
    moved = states.drop("near_id").withColumn("own", own).join(edges, "node")
    same, fresh = F.col("step") == F.col("own"), ~F.col("edited")
    free = fresh & (F.col("free") <= F.col("at")) & (F.col("step") != "") & ~same
    # A word on its own path ends there once no other word is below.
    follow = same & (F.col("edited") | (F.col("below") > 1))
    # Of two words with different characters here, only the smaller one looks for the other.
    replaced = free & (F.col("own") != "") & (F.col("own") < F.col("step"))
    state = lambda at, edited: F.struct(F.lit(at).alias("ahead"), edited.alias("now"))
    ways = F.array_compact(F.array(F.when(follow, state(1, F.col("edited"))), F.when(replaced, state(1, F.lit(True))), F.when(free, state(0, F.lit(True)))))
    down = moved.filter(follow | free).select("*", F.inline(ways)).withColumn("at", F.col("at") + F.col("ahead"))
    fits = F.col("after").bitwiseAND(_bit(_next(F.col("at")))) != 0
    if reach:
        fits &= (F.col("covers") == 1) | (ahead(F.col("at") - 1, F.col("covers")) == F.col("rest"))
    return down.filter(fits).select(
        "word", "n", "id", "side", "free", (F.col("at") + F.col("covers") - 1).alias("at"), F.col("now").alias("edited"),
        F.xxhash64("node", "step", "rest").alias("node"), F.when(F.col("now") & (F.col("below") == 1), F.col("only")).alias("near_id"))


def spelling_forms(occurrences: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``occurrences`` that is long and frequent enough.

    ``occurrences`` has one row with a ``word`` for each place where it stands;
    null words and other columns are ignored, and letters are compared as they are.
    ``form`` is the most frequent word one edit away, the smallest of equally
    frequent ones, if it is at least ``ratio`` times as frequent; ``root`` is where
    following the forms ends.  ``min_length`` must be at least 7.
    """
    if min_length < 2 * START + 1:
        raise ValueError(f"words need at least {2 * START + 1} characters")
    counted = occurrences.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    words = stage(counted.filter(F.col("n") >= min_count), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    joined = words.join(best, "word", "left")
    enough = -F.col("best.n") >= ratio * F.col("n")
    rows = stage(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                               F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.n")).alias("form_n")), "word-forms")
    # Counts grow by ``ratio`` with every form, so chains are short; each step doubles what is settled.
    roots = rows.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return rows.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
