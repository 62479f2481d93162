"""Document quality rules, and a verdict per host from how often its documents fail them."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from adlens.session import stage


SYMBOLS = "#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_unspaced long"
# Thai to Myanmar, Khmer, and Chinese and Japanese characters: scripts that put no spaces between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]+")


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """Words inside windows of 8 words that occur twice or more, the first occurrence included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    step = 1
    while step < window:  # ids of twice as long windows from pairs of ids
        ids = np.unique(ids[:-step] * (int(ids.max()) + 1) + ids[step:], return_inverse=True)[1]
        step *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return int((change.cumsum() > 0).sum())


def measure_text(text: str | None) -> tuple[int, int, int, int, int, int, int]:
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [x for x in text.split("\n") if x.strip(" \t\n\r\v\f")]
    return (len(words), len(text) - sum(map(text.count, " \t\n\r\v\f")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            0 if text.isascii() else sum(map(len, UNSPACED.findall(text))))


def judge_documents(docs: DataFrame, host: str = "source", max_failure: float = 0.5) -> DataFrame:
    """(doc_id, host, measures, base_failed, failed, host_failure, kept) for every row.

    ``base_failed`` means fewer than 20 words or over 30% of the words in
    repeated passages.  A document fails by that, with over one symbol in ten
    words, with over a third of its lines repeated, or with words of under 3 or
    over 10 characters on average; scripts without spaces have no upper limit.
    A host's failure rate is shrunk towards the corpus by a
    beta prior fitted to all hosts, so few documents never condemn a host.
    Documents of hosts above ``max_failure`` go too.  A null host gives no
    verdict, a null text counts as empty, and repeated rows stay.
    """
    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure_text(t) for t in texts], columns=[c.split()[0] for c in MEASURES.split(", ")])
    m = docs.select("doc_id", F.col(host).alias("host"), measures("text").alias("m")).select("doc_id", "host", "m.*")
    n = F.col("n_words")
    base = (n < 20) | (100 * F.col("n_repeat_words") > 30 * n)
    more = ((10 * F.col("n_symbols") > n) | (3 * F.col("n_dup_lines") > F.col("n_lines"))
            | (F.col("word_chars") < 3 * n) | (F.col("word_chars") - F.col("n_unspaced") > 10 * n))
    judged = stage(m.withColumn("base_failed", base).withColumn("failed", base | more), "quality")
    hosts = stage(judged.filter("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failed")), "quality-hosts")
    rate = F.col("failed") / F.col("n")
    mean, var, each, _ = hosts.agg(F.sum("failed") / F.sum("n"), F.var_pop(rate), F.avg(1 / F.col("n")), F.count("*")).first()
    strength = 1.0
    if mean and mean < 1:
        chance = mean * (1 - mean)
        real = max(var - chance * each, chance / 1000)  # spread of hosts beyond chance
        strength = max(1.0, chance / real - 1)
    shrunk = (F.col("failed") + (mean or 0.0) * strength) / (F.col("n") + strength)
    verdicts = stage(hosts.select("host", shrunk.alias("host_failure")), "quality-verdicts")
    return judged.join(verdicts, "host", "left").withColumn(
        "kept", ~F.col("failed") & (F.coalesce("host_failure", F.lit(0.0)) <= max_failure))
