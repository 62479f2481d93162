"""Allow or block urls by listed canonical prefixes.

A listed entry such as ``example.org/es/`` covers its host, all subdomains and
every path that starts with its path.  Each url yields its possible entries; a
blocked Bloom filter drops nearly all of them, and an exact join with the list
removes what the filter lets through by mistake.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from adlens.llm.common import UPPER
from adlens.session import stage

ROW = 1024  # 64-bit blocks in a row of the filter
MAX_ROWS = 4096  # 32 MB, for 16 million entries; a longer list only passes more to the join


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a url; both empty without ``://`` or for null."""
    rest = F.when(url.contains("://"), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, UPPER.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def filter_rows(entries: int) -> int:
    """Rows of a filter with about four entries in each block, which passes about one in a hundred unlisted keys."""
    return min(MAX_ROWS, max(1, -(-entries // (4 * ROW))))


def _block(key: Column, rows: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(rows * ROW)).cast("int")


def _bits(key: Column) -> Column:
    """Three bits of the key's block."""
    h = F.xxhash64(key, F.lit(1))
    one = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, k).bitwiseAND(F.lit(63)).cast("int"))
           for k in (0, 8, 16)]
    return one[0].bitwiseOR(one[1]).bitwiseOR(one[2])


def bloom_filter(entries: DataFrame, rows: int) -> DataFrame:
    """One value with ``rows`` arrays of 64-bit blocks that hold every ``entry``."""
    held = entries.groupBy(_block(F.col("entry"), rows).alias("block")).agg(F.bit_or(_bits(F.col("entry"))).alias("bits"))
    blocks = entries.sparkSession.range(rows * ROW).select(F.col("id").cast("int").alias("block")).join(held, "block", "left")
    in_order = lambda *c: F.array_sort(F.collect_list(F.struct(*c)))
    filled = blocks.groupBy(F.floor(F.col("block") / ROW).alias("row")).agg(
        in_order("block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")).getField("bits").alias("bits"))
    return filled.agg(in_order("row", "bits").getField("bits").alias("filter"))


def may_be_listed(key: Column, bloom: Column, rows: int) -> Column:
    """Whether the filter holds all bits of ``key``; true for every listed one."""
    block = _block(key, rows)
    return F.get(F.get(bloom, F.floor(block / ROW).cast("int")), block % ROW).bitwiseAND(_bits(key)) == _bits(key)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to (page_id, url).

    ``rules`` holds (entry, verdict), entries as ``host/path``.  The longest
    entry that fits decides, of equally long ones the last in code-point order;
    without one the url gets ``default``.  Of several verdicts for one entry the
    last in that order counts, so ``block`` goes before ``allow``.  Repeated rows stay, and null or malformed urls have an
    empty host and path.
    """
    listed = stage(rules.groupBy("entry").agg(F.max("verdict").alias("said")), "url-rules")
    filter_size = filter_rows(listed.count())
    lengths = sorted(r[0] for r in listed.select(F.length(F.regexp_extract("entry", "/.*$", 0))).distinct().collect())
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.lit(lengths or [0]), lambda n: n <= F.length("path"))
    paths = F.transform(fitting, lambda n: F.left("path", n))
    possible = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    passed = stage(rows.filter("host != ''").select("host", "path").distinct()
                   .select("host", "path", F.explode(possible).alias("entry"))
                   .filter(may_be_listed(F.col("entry"), bloom_filter(listed, filter_size).scalar(), filter_size)), "url-hits")
    best = stage(passed.join(listed, "entry").groupBy("host", "path")
                 .agg(F.max_by(F.struct(F.col("entry").alias("rule"), "said"), F.struct(F.length("entry"), "entry")).alias("best")), "url-verdicts")
    return rows.join(best, ["host", "path"], "left").select(
        "page_id", "url", "host", "path", "best.rule", F.coalesce("best.said", F.lit(default)).alias("verdict"))
