"""Extract the main text of web pages by minimum-cut labelling.

A page is a row of text blocks.  A logistic classifier, fitted on pages whose
article is known, prices each label of a block; the prices become capacities to
the two terminals.  Neighbouring blocks, and blocks with the same parent element,
are tied by edges that cost something to cut.  The minimum cut then labels all
blocks at once as content or boilerplate, so that a short line inside an article
follows its neighbours.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Sequence
from html.parser import HTMLParser
from operator import mul

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F

DROPPED = {"script", "style", "title", "noscript", "template", "svg", "iframe", "select", "textarea", "button", "option", "object"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "header", "menu", "dialog"}
CONTENT_TAGS = {"article", "main"}
# Words in class, id and role that name a part of the page outside the article.
# They count at the end of a name (site-footer) or before a word for a container
# (footer-links), but not where they only describe something else (form-factor).
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|nav(?:bar|igation)?|menu|breadcrumbs?|footer|header|masthead|"
    r"side-?bar|aside|notice|cookies?|consent|gdpr|popup|modal|newsletter|subscribe|signup|login|search|form|comments?|replies|reply|disqus|"
    r"related|recommended|share|social|widget|copyright|contentinfo|complementary)"
    r"(?:[_-]?(?:\d|area|articles?|bar|block|bottom|box|buttons?|container|content|first|icons?|inner|items?|left|links?|list|main|media|message|"
    r"outer|panel|posts?|primary|right|row|secondary|section|slot|text|thread|top|unit|widget|wrap(?:per)?))*(?:$|\s)", re.I)
SENTENCE_ENDS = ".!?:;\u2026\u3002\uff01\uff1f\"'\u201d\u00bb)"
FEATURES = ["length", "share of links", "length of links", "ends a sentence", "in a content element", "outside the page's content elements",
            "paragraph marked as boilerplate", "inside an element marked as boilerplate"]
# Log-odds that a block is content: a constant, then one weight for each feature, as ``fit_weights`` finds them.
WEIGHTS = (3.37, -0.12, -3.58, -1.88, 0.42, 2.2, -3.07, 0.85, -8.68)
# What it costs to part two blocks that belong together.
TIE = 1.0
PARAGRAPHS = {"p", "li", "h1", "h2", "h3", "h4", "h5", "h6"}
SPACE = re.compile(r"\s+")
# A tag or comment that the end of the page cuts off.
UNFINISHED = re.compile(r"<[/!a-zA-Z][^<>]*\Z")


class _Blocks(HTMLParser):
    """Text blocks with their parent element, and the tree of elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = [("", 0, 0)]  # tag, parent of its text, element number
        self.tree: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # tag, element around it, named boilerplate, hidden
        self.blocks: list[tuple[str, int, int, int]] = []  # text, parent, element number, link characters
        self.parts: list[str] = []
        self.linked = self.dropped = 0

    def flush(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            _, parent, element = next(x for x in reversed(self.open) if x[0] not in INLINE)
            self.blocks.append((text, parent, element, self.linked))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            if tag == "hr":
                self.flush()
            return
        if tag not in INLINE:
            self.flush()
            if tag in {"p", "li"} and any(x[0] == tag for x in self.open[-3:]):
                self.handle_endtag(tag)
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hidden = any(k == "hidden" or k == "style" and "display:none" in (v or "").replace(" ", "") for k, v in attrs)
        named = tag in BOILERPLATE_TAGS or tag not in {"html", "body"} and bool(BOILERPLATE_NAMES.search(names))
        if tag == "header" and any(x[0] in CONTENT_TAGS for x in self.open[-4:]):
            named = False  # an article's own header holds its headline
        self.tree.append((tag, self.open[-1][2], named, hidden))
        element = len(self.tree) - 1
        # Paragraphs count as children of the element around them.
        parent = self.open[-1][1] if tag in {"p", "li"} or tag in INLINE else element
        self.open.append((tag, parent, element))
        self.dropped += tag in DROPPED

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self.dropped -= sum(x[0] in DROPPED for x in self.open[k:])
                del self.open[k:]
                return

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.parts.append(data)
            if any(x[0] == "a" for x in self.open[-3:]):
                self.linked += len(data.strip())


def surroundings(tree: list[tuple[str, int, bool, bool]], blocks: list[tuple[str, int, int, int]]) -> tuple[list[int], list[int]]:
    """How many elements around each element, itself included, mark boilerplate, and how many content.

    What holds the article is no boilerplate, whatever its name: elements around
    <main>, or around the largest of the least marked <article>s unless far more
    text stands outside all marks.  In pages without either, it is a marked
    element with paragraphs and nine tenths of a text that is marked throughout.
    """
    named, size, paragraphs = [x[2] for x in tree], [0] * len(tree), [x[0] == "p" for x in tree]
    for text, _, element, _ in blocks:
        size[element] += len(text)
    for i in range(len(tree) - 1, 0, -1):
        size[tree[i][1]] += size[i]
        paragraphs[tree[i][1]] |= paragraphs[i]

    def count() -> list[int]:
        bad = [0] * len(tree)
        for i in range(1, len(tree)):
            bad[i] = bad[tree[i][1]] + (named[i] or tree[i][3])
        return bad
    for tag in ("main", "article"):
        bad = count()
        inner = [i for i, x in enumerate(tree) if x[0] == tag and size[i] and not named[i]]
        if inner:
            i = min(inner, key=lambda k: (bad[k], -size[k]))
            free = sum(len(text) - linked for text, _, element, linked in blocks if not bad[element])
            while i and (tag == "main" or 2 * size[i] > free):
                named[i], i = False, tree[i][1]  # sizes only grow on the way out
    bad = count()
    if not any(x[0] in CONTENT_TAGS for x in tree) and all(bad[element] for _, _, element, _ in blocks):
        named = [x and not (paragraphs[i] and 10 * size[i] >= 9 * size[0]) for i, x in enumerate(named)]
        bad = count()
    good = [0] * len(tree)
    for i in range(1, len(tree)):
        good[i] = good[tree[i][1]] + (tree[i][0] in CONTENT_TAGS)
    return bad, good


def page_blocks(html: str | None) -> tuple[list[str], list[list[float]], list[tuple[int, int]]]:
    """A page's text blocks, their ``FEATURES``, and the pairs of blocks that belong together."""
    parser = _Blocks()
    parser.feed(UNFINISHED.sub("", html or ""))
    parser.close()
    parser.flush()
    bad, good = surroundings(parser.tree, parser.blocks)
    somewhere = any(good[element] for _, _, element, _ in parser.blocks)
    features, ties, last, marked = [], [], {}, False
    for i, (text, parent, element, linked) in enumerate(parser.blocks):
        tag, around = parser.tree[element][:2]
        before, marked = marked, bad[around if tag in PARAGRAPHS else element] > 0
        features.append([min(len(text), 200) / 100, linked / len(text), min(linked, 200) / 100, float(text[-1] in SENTENCE_ENDS), float(good[element] > 0),
                         float(somewhere and not good[element]), float(bad[element] > 0 and not marked), float(marked)])
        if i and before == marked:
            ties.append((i - 1, i))
        if parent in last:
            ties.append((last[parent], i))
        last[parent] = i
    return [x[0] for x in parser.blocks], features, ties


def minimum_cut(source: list[float], sink: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node stays on the source's side of the minimum cut."""
    n = len(source)
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]

    def tie(a: int, b: int, there: float, back: float) -> None:
        room[a][b] = room[a].get(b, 0.0) + there
        room[b][a] = room[b].get(a, 0.0) + back

    for i in range(n):
        tie(n, i, source[i], 0.0)
        tie(i, n + 1, sink[i], 0.0)
    for a, b, c in edges:
        tie(a, b, c, c)
    ways = [list(r) for r in room]
    while True:
        level, queue = {n: 0}, deque([n])
        while queue:
            a = queue.popleft()
            for b, c in room[a].items():
                if c > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if n + 1 not in level:
            return [i in level for i in range(n)]
        # Fill all shortest paths before the levels are counted again.
        path, tried = [n], [0] * (n + 2)
        while path:
            a = path[-1]
            if a == n + 1:
                steps = list(zip(path, path[1:]))
                flow = min(room[x][y] for x, y in steps)
                for x, y in steps:
                    room[x][y] -= flow
                    room[y][x] += flow
                del path[1 + next(k for k, (x, y) in enumerate(steps) if room[x][y] <= 1e-9):]
            elif tried[a] == len(ways[a]):
                path.pop()
                if path:
                    tried[path[-1]] += 1
            elif room[a][b := ways[a][tried[a]]] > 1e-9 and level.get(b) == level[a] + 1:
                path.append(b)
            else:
                tried[a] += 1


def article_text(html: str | None, weights: Sequence[float] = WEIGHTS, tie: float = TIE) -> str:
    """The page's article, its blocks joined by blank lines."""
    texts, features, ties = page_blocks(html)
    scores = [weights[0] + sum(map(mul, weights[1:], x)) for x in features]
    content = minimum_cut([max(s, 0.0) for s in scores], [max(-s, 0.0) for s in scores], [(a, b, tie) for a, b in ties])
    return "\n\n".join(text for text, keep in zip(texts, content) if keep)


def extract_articles(pages: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """(page_id, url, text) for every page; the text is empty for null, empty or article-less html."""
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(lambda page: article_text(page, weights))
    return pages.select("page_id", "url", extract("html").alias("text"))


def fit_weights(pages: DataFrame, penalty: float = 0.0003) -> list[float]:
    """Weights for ``extract_articles`` from pages (html, article) whose article is known, its blocks joined by blank lines.

    Pages without html or article count as pages without text.
    """
    @F.pandas_udf("array<struct<x: array<double>, label: double>>")
    def examples(html: pd.Series, article: pd.Series) -> pd.Series:
        def label(page: str | None, known: str | None) -> list[dict]:
            wanted = set((known or "").split("\n\n"))
            texts, features, _ = page_blocks(page)
            return [{"x": x, "label": float(text in wanted)} for text, x in zip(texts, features)]
        return pd.Series([label(*row) for row in zip(html, article)])
    rows = pages.select(F.explode(examples("html", "article")).alias("r")).select(array_to_vector("r.x").alias("features"), "r.label")
    model = LogisticRegression(regParam=penalty, standardization=False).fit(rows)
    return [model.intercept, *model.coefficients.toArray().tolist()]
