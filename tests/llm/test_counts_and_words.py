"""Token counts, filter audit and spelling groups against plain Python over small rows made up for these tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
import sentencepiece

from adlens.llm.filter_audit import audit_filters
from adlens.llm.spelling import letter_runs, near_words, spelling_forms
from adlens.llm.token_counts import TokenCounter, count_tokens

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")


@needs_model
def test_token_counts_equal_the_library():
    rng = random.Random(1)
    parts = ["th", "e", " ", "  ", "▁", "a", "aa", "\n", "the", "中", "é", "①", "ing", "=", "==", "\t", "A", "0", "<s>", "</s>", "\0", "😀"]
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"
    texts = ["", " ", "a" * 5000, " " * 300, "abab" * 200, "x" + " " * 37 + "y", "中文字符测试" * 50]
    texts += ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(2000)]
    texts += ["".join(rng.choices(letters, k=rng.randrange(2000))) for _ in range(40)]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    with open(MODEL, "rb") as f:
        counter = TokenCounter(f.read())
    assert counter.count(texts) == [len(t) for t in library.encode(texts)]
    assert counter.count(texts[:9]) == [len(t) for t in library.encode(texts[:9])]  # all seen before


@needs_model
def test_token_counts_keep_rows_and_columns(spark):
    rows = [(1, None, "x"), (1, None, "x"), (2, "", "y"), (3, "a b", None)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id int, text string, tokens string"), MODEL)
    assert got.columns == ["doc_id", "text", "tokens", "n_tokens"]
    assert sorted((r.doc_id, r.n_tokens) for r in got.collect()) == [(1, 0), (1, 0), (2, 0), (3, 2)]
    assert count_tokens(got.limit(0), MODEL).count() == 0


def failures(text: str, copy: bool) -> set[str]:
    words = text.split()
    found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum(c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for c in text) > 2 * len(text),
             "D": any(c in "#$%&*|" for c in text), "E": copy}
    return {f for f, failed in found.items() if failed}


def test_filter_audit_equals_applying_every_order(spark):
    rng = random.Random(2)
    pieces = [" ".join(f"w{i}" for i in range(250)), "same words again " * 90, "LOUD ", "# ", "a few words ", "\n"]
    texts = [None, "", ""] + ["".join(rng.sample(pieces, rng.randrange(4))) for _ in range(120)]
    docs = [(i, t, rng.choice([None, "", "a", "b", "b"]), "clash") for i, t in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 140, 2)]
    got = audit_filters(spark.createDataFrame(docs, "doc_id int, text string, source string, part string").repartition(4),
                        spark.createDataFrame(labels, "doc_id int, quality int, toxic int")).collect()
    known, seen, rows = {i: (q == 1, x == 1) for i, q, x in labels}, set(), defaultdict(list)
    for i, t, source, _ in docs:
        rows[source or ""].append((failures(t or "", (t or "") in seen), *known.get(i, (False, False))))
        seen.add(t or "")
    want = {}
    for part, mine in rows.items():
        total = Counter()
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                out, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                total[f] += len(out)
                want[part, "".join(order), step] = (len(left), len(out), sum(f in r[0] for r in mine) - len(out), sum(r[0] == {f} for r in mine),
                                                    sum(r[1] for r in out), sum(r[2] for r in out))
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                want[part, "".join(order), step] += (total[f],)
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want and len(got) == len(want)
    empty = spark.createDataFrame([], "doc_id int, text string, source string")
    assert audit_filters(empty, spark.createDataFrame(labels, "doc_id int, quality int, toxic int")).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_spelling_groups_equal_all_pairs(spark):
    # Made-up words over few letters, so that many are near; some are long runs of one letter.
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randrange(7, 11))) for _ in range(700)} | {"a" * k for k in range(7, 30)} | {"long" * 400 + x for x in ("", "a", "b", "ab")}
    counts = {w: rng.choice([2, 2, 3, 20, 45, 700]) for w in sorted(words)}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w
    rows = [(w, i) for w, n in counts.items() for i in range(n)] + [(None, 1), (None, 2), ("once upon", 1), ("short", 1), ("short", 2)]
    got = spelling_forms(spark.createDataFrame(rows, "word string, n int").repartition(5)).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == {
        w: (form[w], root(w), counts[w], len(near[w]), counts[form[w]] if form[w] else None) for w in counts}
    assert len(got) == len(counts)


def test_spelling_of_nothing(spark):
    assert spelling_forms(spark.createDataFrame([], "word string")).count() == 0
    assert near_words(spark.createDataFrame([("alonely", 2)], "word string, n long")).count() == 0
    texts = spark.createDataFrame([(None,), ("",), ("Élan-vital x2y",)], "text string")
    assert [r[0] for r in texts.select(letter_runs(texts.text)).collect()] == [[], [], ["Élan", "vital", "x", "y"]]
