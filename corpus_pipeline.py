"""Prepare a corpus: drop poor documents, near copies and benchmark leaks, mix sources, write shards.

``doc_id`` names a document and is never null or repeated in ``documents``.  Other
columns may hold nulls and have any name; each stage passes them on unchanged,
except that the last one replaces columns called ``shard`` or ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlens.llm.contamination import find_contamination
from adlens.llm.mixing import mix_documents
from adlens.llm.quality import judge_documents
from adlens.llm.sharding import assign_shards
from adlens.llm.simhash import near_duplicates
from adlens.session import stage, stage_in_turn, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose source does; those without text fail."""
    bad = stage(judge_documents(docs).filter("not kept").select("doc_id"), "rejected")
    return docs.join(bad, docs["doc_id"] == bad["doc_id"], "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; texts without words are copies of each other."""
    copies = stage(near_duplicates(docs).filter("doc_id != component_id").select("doc_id"), "near-copies")
    return docs.join(copies, docs["doc_id"] == copies["doc_id"], "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage; those without text hold none."""
    found = find_contamination(docs, table(spark, sf_dir, "benchmark"))
    leaks = stage(found.filter("n_hit > 0").select("doc_id"), "leaks")
    return docs.join(leaks, docs["doc_id"] == leaks["doc_id"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it; one cut at a target stays whole if over half is taken.

    Documents without words go, and the null source is a source of its own.
    """
    times = F.round(F.try_divide("taken", "size")).cast("int")
    taken = stage(mix_documents(docs).select("doc_id", times.alias("_times")).filter("_times > 0").dropDuplicates(["doc_id"]), "mix-taken")
    rows = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).join(taken, "doc_id")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "_times"))).select("row.*")


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its ``shard`` and its place there, ``slot``; repeats get places of their own."""
    return assign_shards(docs, F.xxhash64(F.coalesce("text", F.lit(""))))


STAGES = [("quality rules", keep_good), ("near-duplicate removal", drop_near_copies), ("benchmark decontamination", drop_contaminated),
          ("source mixing", mix_sources), ("sharding", write_shards)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written before the next reads it, and only the last stays."""
    def apply(step):
        return lambda docs: step(spark, docs, sf_dir)
    return stage_in_turn(table(spark, sf_dir, "documents"), [(name.replace(" ", "-"), apply(step)) for name, step in STAGES])
