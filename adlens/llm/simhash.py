"""Near-duplicate documents by SimHash fingerprints within a Hamming distance.

Search uses the generalised pigeonhole principle.  The 64 bits are grouped
into parts, correlated bits together.  With part thresholds t_i that sum to
``distance - parts + 1``, two fingerprints within ``distance`` bits differ by at
most t_i bits in some part i.  Dynamic programming picks the thresholds with
the fewest expected candidates; a part with threshold -1 is not searched.
Every candidate is verified, so the links are exact.

Dense groups of near copies do not become pairs: fingerprints first link to the
smallest one of their bucket, and the full search then reports only links
between different groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from adlens.operators.identity import connected_components
from adlens.session import stage

SEED = 42


def fingerprint_of(text: str | None, shingle_words: int = 4) -> int:
    """Signed 64-bit SimHash of a text's lower-cased word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 100_000):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
                           for i in range(at, min(n, at + 100_000))], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every row; null texts count as empty."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint_of(t, shingle_words)).astype("int64")
    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def bit_groups(prints: DataFrame, parts: int) -> tuple[list[list[int]], np.ndarray, int]:
    """Equal groups of correlated bits, each bit's share of ones, and the number of fingerprints."""
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((65, 65), np.int64)
        for b in batches:
            bits = np.unpackbits(b.fingerprint.to_numpy(">i8").view(np.uint8).reshape(-1, 8), axis=1)
            x = np.c_[bits, np.ones(len(bits))].astype(np.float64)
            total += (x.T @ x).astype(np.int64)
        yield pd.DataFrame({"cell": np.arange(65 * 65), "n": total.ravel()})
    cells = prints.select("fingerprint").mapInPandas(products, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros(65 * 65)
    for cell, n in cells.collect():
        both[cell] = n
    both = both.reshape(65, 65)
    n = max(1.0, both[64, 64])
    p = both[64, :64] / n
    spread = np.sqrt(p * (1 - p)) + 1e-9
    related = np.abs(both[:64, :64] / n - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = list(range(64)), []
    for k in range(parts, 0, -1):
        group = [left.pop(0)]
        while len(group) < -(-(len(left) + len(group)) // k) and left:
            group.append(left.pop(int(np.argmax(related[np.ix_(group, left)].mean(0)))))
        groups.append(sorted(group))
    return groups, p, int(n)


def thresholds(groups: list[list[int]], ones: np.ndarray, n: int, distance: int) -> tuple[int, ...]:
    """Part thresholds that sum to distance - parts + 1 at the least expected work.

    Work is the probes made plus the candidates they meet, taking the chance
    that two fingerprints agree on a bit from that bit's share of ones.
    """
    same = ones ** 2 + (1 - ones) ** 2
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
    for group in groups:
        differ = np.array([1.0])
        for b in group:
            differ = np.convolve(differ, [same[b], 1 - same[b]])
        cost = {-1: 0.0}
        for t in range(distance + 1):
            probes = sum(comb(len(group), r) for r in range(t + 1))
            cost[t] = n * (10.0 * probes + n * float(differ[:t + 1].sum()))
        step: dict[int, tuple[float, tuple[int, ...]]] = {}
        for used, (c, picked) in best.items():
            for t, more in cost.items():
                if used + t + 1 not in step or c + more < step[used + t + 1][0]:
                    step[used + t + 1] = (c + more, (*picked, t))
        best = step
    return best[distance + 1][1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    mask = sum(1 << (63 - b) for b in bits)
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def near_links(prints: DataFrame, distance: int = 4, parts: int = 4) -> DataFrame:
    """(a, b) links that connect all distinct fingerprints within ``distance`` bits."""
    groups, ones, n = bit_groups(prints, parts)
    radius = thresholds(groups, ones, n, distance)
    used = [(i, _signed(g), [_signed(f) for r in range(t + 1) for f in combinations(g, r)])
            for i, (g, t) in enumerate(zip(groups, radius)) if t >= 0]
    fp = F.col("fingerprint")
    index = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), fp.bitwiseAND(F.lit(mask)).alias("value")) for i, mask, _ in used])).alias("k")
    ).select("fingerprint", "k.*")
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance
    first = stage(index.groupBy("part", "value").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n"))
                  .filter("n > 1").drop("n"), "simhash-buckets")
    stars = stage(index.withColumnRenamed("fingerprint", "a").join(first, ["part", "value"])
                  .filter((F.col("a") != F.col("b")) & near("a", "b")).select("a", "b").distinct(), "simhash-stars")
    group = connected_components(stars, "a", "b")
    grouped = stage(prints.join(group.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .select("fingerprint", F.coalesce("label", "fingerprint").alias("label")), "simhash-groups")
    flips = F.array(*[F.struct(F.lit(i).alias("part"), F.lit(mask).alias("mask"), F.array(*[F.lit(f) for f in fs]).alias("flips"))
                      for i, mask, fs in used])
    probes = (grouped.select(fp.alias("a"), F.col("label").alias("la"), F.explode(flips).alias("p"))
              .select("a", "la", "p.part", "p.mask", F.explode("p.flips").alias("flip"))
              .select("a", "la", "part", F.col("a").bitwiseXOR(F.col("flip")).bitwiseAND(F.col("mask")).alias("value")))
    targets = grouped.select(fp.alias("b"), F.col("label").alias("lb"), F.explode(flips).alias("p")).select(
        "b", "lb", "p.part", F.col("b").bitwiseAND(F.col("p.mask")).alias("value"))
    t = targets.alias("t")
    cross = probes.alias("p").join(t, (F.col("p.part") == F.col("t.part")) & (F.col("p.value") == F.col("t.value"))
                                   & (F.col("la") < F.col("lb")) & near("a", "b"))
    return cross.select(F.col("la").alias("a"), F.col("lb").alias("b")).distinct().unionByName(
        grouped.filter("fingerprint != label").select(fp.alias("a"), F.col("label").alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4, parts: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links, its own for a
    document without any.  Documents without words have fingerprint 0 and link
    like any other.  Repeated rows stay; other columns are ignored.
    """
    prints = stage(fingerprints(docs, shingle_words), "simhash-prints")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    labels = connected_components(near_links(distinct.select("fingerprint"), distance, parts), "a", "b")
    member = distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .select("fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label"))
    smallest = stage(member.groupBy("label").agg(F.min("first_id").alias("component_id")), "simhash-smallest")
    component = stage(member.join(smallest, "label").select("fingerprint", "component_id"), "simhash-components")
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")
