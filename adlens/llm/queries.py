"""One function per corpus query, each taking (spark, folder of tables) and covering whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from adlens.llm import secret_scan as sc
from adlens.llm.articles import extract_articles
from adlens.llm.contamination import find_contamination
from adlens.llm.filter_audit import audit_filters
from adlens.llm.licenses import find_licenses
from adlens.llm.mixing import mix_documents
from adlens.llm.quality import judge_documents
from adlens.llm.repeats import remove_repeats
from adlens.llm.sharding import assign_shards
from adlens.llm.simhash import near_duplicates
from adlens.llm.token_counts import count_tokens
from adlens.llm.urls import judge_urls
from adlens.session import stage, table

URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id of its group of near copies."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the listed prefixes allow or block each page's url, and the prefix that decides."""
    rules = spark.createDataFrame(URL_RULES, "entry string, verdict string")
    return judge_urls(table(spark, folder, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and whether it and its source pass."""
    return judge_documents(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = sc.find_secrets(table(spark, folder, "documents"))

    def places(kinds: list[str]) -> Column:
        def named(kind: str) -> Column:
            return F.transform(kind, lambda x: F.struct(x["s"].alias("s"), F.lit(sc.KINDS.index(kind)).alias("order"),
                                                        x["e"].alias("e"), F.lit(kind).alias("kind")))
        spans = F.concat(*map(named, kinds))
        return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", x["kind"], x["s"], x["e"])), ",")
    count = lambda k: F.size(k).cast("long").alias(f"n_{k}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(places(sc.KINDS[:3]), 256).alias("base_sha256"), places(sc.KINDS).alias("spans"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and of which items."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    joined = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    return find_licenses(table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"), joined("phrase_labels").alias("base_labels"), joined("labels").alias("labels"), "score")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte passages that earlier documents have."""
    docs = table(spark, folder, "documents")
    found = remove_repeats(docs)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["e"] - x["s"])
    return found.select("doc_id", (F.length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_articles(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes into a mix of the sources, in the order of the mix."""
    return mix_documents(table(spark, folder, "documents")).orderBy("finish", "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "finish")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of every document; shard row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    rows = stage(table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("ring")), "shard-rows")
    return assign_shards(rows, "ring").select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, folder: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds ``limit`` tokens.

    ``model`` defaults to ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from every source, in all orders of application."""
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))
