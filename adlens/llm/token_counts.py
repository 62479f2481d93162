"""Count the tokens of texts as a sentencepiece BPE model splits them.

Pieces join neighbouring symbols, best score first.  Texts are cut where no
piece can reach across; the distinct stretches of a batch lie end to end in
numpy arrays, and each step joins the best pair of every stretch at once.  The
symbols that survive are the tokens.  Only numbers come out: no token ids are
kept, and stretches seen before cost one lookup.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # stands for a space in pieces
LONGEST = 64  # longer stretches are joined one by one
NEVER = np.iinfo(np.int32).max
CACHED = 300_000  # stretches kept between groups of texts
TOGETHER = 1_000_000


class TokenCounter:
    """Token counts by a BPE model with byte fallback and without user-defined symbols."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(len(self.model)) if not (
            self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i))]
        pieces = {self.model.id_to_piece(i): self.model.get_score(i) for i in ids}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece reaches over the start of a word")
        order = {s: k for k, s in enumerate(sorted(set(pieces.values()), reverse=True))}
        letters = sorted(set("".join(pieces)))
        names = [*letters, *(p for p in pieces if len(p) > 1)]
        number = {s: k for k, s in enumerate(names)}
        self.unknown = len(names)
        self.rank = np.array([order[pieces[s]] if s in pieces else NEVER for s in names], np.int32)
        joins = sorted((number[p[:k]] * (self.unknown + 1) + number[p[k:]], number[p])
                       for p in pieces for k in range(1, len(p)) if p[:k] in number and p[k:] in number)
        self.pairs, self.joined = (np.array(x, np.int64) for x in zip(*joins))
        touching = {ord(a) << 21 | ord(b) for p in pieces for a, b in zip(p, p[1:])}
        self.touching = np.array(sorted(touching), np.int64)
        self.symbol = np.full(0x110000, self.unknown, np.int32)
        self.symbol[[ord(c) for c in letters]] = np.arange(len(letters))
        # Characters without a piece of their own become their UTF-8 bytes.
        self.width = np.ones(0x110000, np.int64)
        for start, n in ((0x80, 2), (0x800, 3), (0x10000, 4)):
            self.width[start:] = n
        self.width[[ord(p) for p in pieces if len(p) == 1]] = 1
        # White space that never joins anything ends a stretch.
        alone = "".join(re.escape(c) for c in map(chr, range(33)) if not any(c in p for p in pieces if len(p) > 1))
        self.stretch = re.compile(f"[{alone}]|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" if alone else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.seen: dict[str, int] = {}

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair of symbols joins to, -1 for none."""
        key = left.astype(np.int64) * (self.unknown + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.joined[at], -1)

    def _join_one(self, symbols: np.ndarray, width: np.ndarray) -> int:
        """Tokens of one long stretch, its pairs in a heap."""
        symbol, size, n = symbols.tolist(), width.tolist(), len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        table = self.table
        # A pair is out of date once either symbol has another version.
        version = [0] * n
        heap = [(self.rank[p], i, p, i + 1, 0, 0) for i, p in enumerate(self._find(symbols[:-1], symbols[1:]).tolist()) if p >= 0]
        heapify(heap)
        while heap:
            _, i, p, j, a, b = heappop(heap)
            if version[i] != a or version[j] != b:
                continue
            symbol[i], size[i], size[j] = p, 1, 0
            version[i] += 1
            version[j] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for x, y in ((before[i], i), (i, k)):
                if x >= 0 and y < n:
                    q = table.get(symbol[x] * (self.unknown + 1) + symbol[y], -1)
                    if q >= 0:
                        heappush(heap, (self.rank[q], x, q, y, version[x], version[y]))
        return sum(size)

    @cached_property
    def table(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.joined.tolist()))

    def join(self, stretches: list[str]) -> np.ndarray:
        """Tokens of each stretch."""
        lengths = np.array([len(s) for s in stretches])
        chars = np.frombuffer("".join(stretches).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        owner = np.repeat(np.arange(len(stretches)), lengths)
        symbol, width = self.symbol[chars], self.width[chars]
        code = chars[:-1] << 21 | chars[1:]
        at = np.minimum(np.searchsorted(self.touching, code), len(self.touching) - 1)
        part = np.cumsum(np.r_[False, (self.touching[at] != code) | (owner[1:] != owner[:-1])])
        size = np.bincount(part)
        total = np.zeros(len(stretches), np.int64)
        end = np.cumsum(size)
        for k in np.flatnonzero(size > LONGEST):
            total[owner[end[k] - 1]] += self._join_one(symbol[end[k] - size[k]:end[k]], width[end[k] - size[k]:end[k]])
        live = size[part] <= LONGEST
        owner, symbol, width, part = owner[live], symbol[live], width[live], part[live]
        target = self._targets(symbol, part)
        while len(part):
            start = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            number = np.repeat(np.arange(len(start)), np.diff(start, append=len(part)))
            rank = np.where(target >= 0, self.rank[target], NEVER)
            best = np.minimum.reduceat(rank, start)[number]
            done = best == NEVER
            total += np.bincount(owner[done], width[done], len(total)).astype(np.int64)
            hit = np.flatnonzero((rank == best) & ~done)
            hit = hit[np.r_[True, number[hit[1:]] != number[hit[:-1]]]] if len(hit) else hit
            symbol[hit], width[hit] = target[hit], 1
            stays = ~done
            stays[hit + 1] = False
            # Only pairs with a new symbol need another look.
            at = hit - np.searchsorted(np.flatnonzero(~stays), hit)
            owner, symbol, width, part, target = owner[stays], symbol[stays], width[stays], part[stays], target[stays]
            at = np.r_[at, at[at > 0] - 1]
            follows = at[at + 1 < len(part)]
            target[at] = -1
            follows = follows[part[follows] == part[follows + 1]]
            target[follows] = self._find(symbol[follows], symbol[follows + 1])
        return total

    def _targets(self, symbol: np.ndarray, part: np.ndarray) -> np.ndarray:
        """What each symbol and the next one of its part join to, -1 for none."""
        if not len(part):
            return np.empty(0, np.int64)
        return np.r_[np.where(part[1:] == part[:-1], self._find(symbol[:-1], symbol[1:]), -1), -1]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, taking about ``TOGETHER`` characters at a time."""
        found, group, size = [], [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= TOGETHER:
                found += self._count(group)
                group, size = [], 0
        return found + self._count(group)

    def _count(self, texts: list[str]) -> list[int]:
        split = [self.stretch.findall(t) for t in self.model.normalize(texts)]
        if len(self.seen) > CACHED:
            self.seen.clear()
        new = list(set(chain.from_iterable(split)).difference(self.seen))
        if new:
            self.seen.update(zip(new, self.join(new).tolist()))
        return [sum(map(self.seen.__getitem__, s)) for s in split]


@lru_cache(maxsize=1)
def counter(model: bytes) -> TokenCounter:
    """One counter for each Python process."""
    return TokenCounter(model)


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """Add ``n_tokens`` to every row: the tokens of its whole ``text``.

    ``model`` is the path of a sentencepiece BPE model; the driver reads the file
    and sends it to the tasks.  No begin, end or special tokens are added, and
    their strings in a text are ordinary text.  Null texts count as empty and
    have 0 tokens; repeated rows and other columns stay, except that an older
    ``n_tokens`` is replaced.
    """
    with open(model, "rb") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = counter(sent.value)
        for texts in batches:
            yield pd.Series(counts.count(texts.fillna("").tolist()), dtype="int64")
    return docs.withColumn("n_tokens", tokens("text"))
