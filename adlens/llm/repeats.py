"""Remove passages that an earlier document already has, by bucket-pointer refinement.

Suffixes fall into buckets by their first 24 bytes.  A bucket is refined by the
bucket of the suffix 24 bytes on, and that by the refined bucket 2 bytes on:
suffixes of one last bucket share 50 bytes.  Bucket pointers are 64-bit hashes
of the content, so that tasks agree on them without exchanging suffixes.

The smallest 24-byte bucket within each 50-byte string is its anchor, and equal
strings have equal anchors.  Neighbouring strings with one anchor form a run.
Runs whose anchor occurs in a single document repeat nothing; runs that a
smaller doc_id has as a whole are repeated as a whole.  Only where an anchor
has runs of different content in several documents are its strings compared one
by one, and of equal runs only those of the smallest doc_id.

Equal anchors, runs and strings are found in each batch of rows first.  Only one
document's rows of each batch then move to meet those of other batches, so a
passage that very many documents have brings one document per batch together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from adlens.session import short_lived, stage


LENGTH = 50
Q = 24
BATCH = 200_000
# A span of n strings from byte ``at`` on is the number at * SPAN + n.
SPAN = 64


def _refine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Pointer of the bucket that suffixes in bucket ``a``, followed by bucket ``b``, fall into."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def first_buckets(data: bytes) -> np.ndarray:
    """Bucket of every suffix by its first 24 bytes; none for texts too short to hold a 50-byte string."""
    if len(data) < LENGTH:
        return np.empty(0, np.uint64)
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return _refine(_refine(eight[:-16], eight[8:-8]), eight[16:])


def last_buckets(first: np.ndarray) -> np.ndarray:
    """Bucket of every suffix by its first 50 bytes."""
    double = _refine(first[:-Q], first[Q:])
    rest = LENGTH - 2 * Q
    return _refine(double[:-rest], double[rest:])


def anchors_of(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(at, anchor): where strings with another anchor than their neighbour start."""
    low, width, span = first, 1, LENGTH - Q + 1
    while width < span:  # minimum over ``span`` neighbours, by doubling
        step = min(width, span - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    at = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
    return at, low[at].view(np.int64)


def runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(span, anchor, run): neighbouring strings with one anchor, and a hash of all their bytes.

    A run has at most 50 strings, so its first and last string cover its bytes.
    """
    first = first_buckets(data)
    if not len(first):
        return (np.empty(0, np.int64),) * 3
    pointer, (at, anchor) = last_buckets(first), anchors_of(first)
    n = np.diff(at, append=len(pointer))
    if n.max() > LENGTH:
        parts = -(-n // LENGTH)
        anchor = np.repeat(anchor, parts)
        at = np.concatenate([np.arange(s, s + k, LENGTH) for s, k in zip(at, n)])
        n = np.diff(at, append=len(pointer))
    run = _refine(_refine(pointer[at], pointer[at + n - 1]), n.astype(np.uint64))
    return at * SPAN + n, anchor, run.view(np.int64)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def covered(at: np.ndarray, n: np.ndarray) -> list[tuple[int, int]]:
    """Maximal (start, end) runs of bytes covered by the ``n`` strings from each ``at``."""
    if not len(at):
        return []
    order = np.argsort(at)
    start, end = at[order], np.maximum.accumulate((at + n)[order]) + LENGTH - 1
    gap = np.flatnonzero(start[1:] > end[:-1])
    return list(zip(start[np.r_[0, gap + 1]].tolist(), end[np.r_[gap, len(at) - 1]].tolist()))


def count_documents(rows: pd.DataFrame) -> pd.DataFrame:
    """Add ``docs``: the batch's rows of an anchor, on the first of them; 0 on the others."""
    # Most keys stand alone in their batch, and grouping only the others is far cheaper.
    again, docs = rows.duplicated("anchor", keep=False).to_numpy(), np.ones(len(rows), np.int64)
    same = rows[again]
    docs[again] = same.groupby("anchor")["anchor"].transform("size").where(~same.duplicated("anchor"), 0)
    return rows.assign(docs=docs)


def mark_repeated(key: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Add ``repeated``: whether a smaller doc_id of the batch has the same ``key``."""
    def mark(rows: pd.DataFrame) -> pd.DataFrame:
        again, repeated = rows.duplicated(key, keep=False).to_numpy(), np.zeros(len(rows), bool)
        same = rows[again]
        repeated[again] = same["doc_id"] > same.groupby(key)["doc_id"].transform("min")
        return rows.assign(repeated=repeated)
    return mark


def _per_text(columns: list[str], arrays: Callable[..., tuple], finish: Callable[[pd.DataFrame], pd.DataFrame]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Rows of ``doc_id`` and the arrays made from each text and the columns after it, finished in batches of bounded size."""
    def table(parts: list[tuple]) -> pd.DataFrame:
        return finish(pd.DataFrame(dict(zip(["doc_id", *columns], map(np.concatenate, zip(*parts))))))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, held = [], 0
        for batch in batches:
            for doc_id, text, *wanted in batch.itertuples(index=False):
                found = arrays(_bytes(text), *wanted)
                for k in range(0, len(found[0]), BATCH):
                    part = [x[k:k + BATCH] for x in found]
                    parts.append((np.full(len(part[0]), doc_id), *part))
                    held += len(part[0])
                    if held >= BATCH:
                        yield table(parts)
                        parts, held = [], 0
        if parts:
            yield table(parts)
    return rows


def _anchors(data: bytes) -> tuple:
    first = first_buckets(data)
    return (np.unique(anchors_of(first)[1]) if len(first) else first.view(np.int64),)


def _wanted_runs(data: bytes, anchors: np.ndarray) -> tuple:
    found = runs(data)
    keep = np.isin(found[1], anchors)
    return tuple(x[keep] for x in found)


def _strings(data: bytes, wanted: np.ndarray) -> tuple:
    at = np.concatenate([np.arange(x // SPAN, x // SPAN + x % SPAN) for x in wanted.tolist()])
    return at * SPAN + 1, last_buckets(first_buckets(data)).view(np.int64)[at]


def _to_compare(runs: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(doc_id, wanted): spans of the first runs of their content whose anchor has such runs in several documents.

    The anchors are stored, so that Spark can split one with very many runs in the join.
    """
    several = keep(runs.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last").select("anchor"))
    return runs.join(several, "anchor").groupBy("doc_id").agg(F.collect_list("span").alias("wanted"))


def _judged(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``repeated`` true wherever any smaller doc_id has the same ``key``, not only one of the batch."""
    first = F.min("doc_id").over(Window.partitionBy(key))
    return rows.filter("repeated").unionByName(rows.filter("not repeated").withColumn("repeated", F.col("doc_id") > first))


def repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): spans of 50-byte strings that also start in a smaller doc_id."""
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    docs = docs.filter("doc_id is not null")
    with short_lived(spark, "repeat-anchors") as keep:
        seen = keep(docs.select("doc_id", "text").mapInPandas(
            _per_text(["anchor"], _anchors, count_documents), f"doc_id {kind}, anchor long, docs long"))
        met = seen.filter("docs > 0").withColumn("docs", F.sum("docs").over(Window.partitionBy("anchor"))).filter("docs > 1")
        wanted = stage(seen.filter("docs = 0").unionByName(met).groupBy("doc_id").agg(F.collect_list("anchor").alias("wanted")), "repeat-wanted")
    with short_lived(spark, "repeat-runs") as keep:
        found = keep(docs.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInPandas(
            _per_text(["span", "anchor", "run"], _wanted_runs, mark_repeated("run")), f"doc_id {kind}, span long, anchor long, run long, repeated boolean"))
        judged = keep(_judged(found, "run").select("doc_id", "span", "anchor", "repeated"))
        whole = stage(judged.filter("repeated").select("doc_id", "span"), "repeat-whole")
        single = stage(_to_compare(judged.filter("not repeated"), keep), "repeat-single")
    with short_lived(spark, "repeat-strings") as keep:
        strings = keep(docs.join(single, "doc_id").select("doc_id", "text", "wanted").mapInPandas(
            _per_text(["span", "bucket"], _strings, mark_repeated("bucket")), f"doc_id {kind}, span long, bucket long, repeated boolean"))
        part = _judged(strings, "bucket").filter("repeated").select("doc_id", "span")
        return stage(whole.unionByName(part).groupBy("doc_id").agg(F.collect_list("span").alias("spans")), "repeat-spans")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, removed): the bytes left of every document and the (s, e) byte runs removed.

    Strings are judged on the input, not on what is left.  Null and empty texts
    keep nothing and lose nothing; texts under 50 bytes and rows without a
    doc_id stay whole.  ``doc_id`` names a document; of equal texts the smallest
    doc_id keeps its own.
    """
    @F.pandas_udf("kept binary, removed array<struct<s: long, e: long>>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            data, kept, end = _bytes(text), [], 0
            removed = covered(found // SPAN, found % SPAN) if found is not None else []
            for s, e in removed:
                kept.append(data[end:s])
                end = e
            out.append((b"".join([*kept, data[end:]]), [{"s": s, "e": e} for s, e in removed]))
        return pd.DataFrame(out, columns=["kept", "removed"])
    rows = docs.select("doc_id", "text")
    return rows.join(repeated_strings(rows), "doc_id", "left").select("doc_id", cut("text", "spans").alias("c")).select("doc_id", "c.*")
