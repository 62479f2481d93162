"""Made-up web pages in many layouts, each with the article that a reader would call its text."""

from __future__ import annotations

import random

WORDS = "ba de ki lomu nar opis quen ratel su tiv umbra vex wol yarrow zin alder brisk canto delph".split()


def sentence(rng: random.Random, low: int, high: int) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randrange(low, high))).capitalize() + rng.choice(".....!?")


def links(rng: random.Random, n: int) -> str:
    items = [f"<a href='/{rng.choice(WORDS)}'>{' '.join(rng.choices(WORDS, k=rng.randrange(1, 4)))}</a>" for _ in range(n)]
    return rng.choice(["<ul><li>" + "</li><li>".join(items) + "</li></ul>", "<div>" + " | ".join(items) + "</div>"])


def article(rng: random.Random, tag: str) -> tuple[str, list[str]]:
    """An article's html and its blocks: a headline, paragraphs, short lines, lists, and other things in between."""
    blocks = [" ".join(rng.choices(WORDS, k=rng.randrange(2, 9)))]
    html = [rng.choice(["<h1>{}</h1>", "<header><h1>{}</h1></header>"] if tag in ("article", "main") else ["<h1>{}</h1>"]).format(blocks[0])]
    for _ in range(rng.randrange(2, 12)):
        kind = rng.random()
        text = sentence(rng, 1, 5) if kind < 0.2 else " ".join(sentence(rng, 5, 20) for _ in range(rng.randrange(1, 6)))
        if kind < 0.75:
            # Some paragraphs carry a name that elsewhere marks what is no article.
            name = rng.choice(["", "", "", "", "", "", "", "", "", " class=notice", " class=promo", " class='lead text'"])
            html.append(f"<p{name}>{text}</p>")
        elif kind < 0.85:
            text = " ".join(rng.choices(WORDS, k=3))
            html.append(f"<p><a href=/x>{text}</a></p>")  # a source or a quoted link
        elif kind < 0.95:
            text = " ".join(rng.choices(WORDS, k=rng.randrange(1, 5)))
            html.append(f"<h2>{text}</h2>")
        else:
            html.append(f"<aside><p>{text}</p></aside>" if rng.random() < 0.5 else f"<div class=advert>{text}</div>")
            continue
        blocks.append(text)
    return "".join(html), blocks


def page(rng: random.Random, layout: int) -> tuple[str, str]:
    """(html, article) in one of 12 layouts: how the article is held, and how the rest is marked."""
    tag = ["article", "main", "div", "section"][layout % 4]
    named = layout // 4  # 0: by elements, 1: by class names, 2: mixed, and the article stands in a table or further element
    body, blocks = article(rng, tag)
    if rng.random() < 0.5:
        comments = "".join(f"<{('p', 'div')[named % 2]}>{sentence(rng, 3, 40)}</{('p', 'div')[named % 2]}>" for _ in range(rng.randrange(1, 5)))
        body += f"<{('section', 'div')[named % 2]} {rng.choice(['id=comments', 'class=comment-list'])}>{comments}</{('section', 'div')[named % 2]}>"
    body = f"<{tag}>{body}</{tag}>"
    if named == 2:
        body = rng.choice(["<table><tr><td>{}</td></tr></table>", "<div class=wrapper><div>{}</div></div>"]).format(body)
    menu, foot, side = links(rng, rng.randrange(2, 9)), sentence(rng, 3, 30), links(rng, 4) + f"<p>{sentence(rng, 3, 25)}</p>"
    parts = ([f"<nav>{menu}</nav>", f"<aside>{side}</aside>", f"<footer>{foot}</footer>"] if named != 1 else
             [f"<div class=navbar>{menu}</div>", f"<div id=sidebar>{side}</div>", f"<div class=site-footer><p>{foot}</p></div>"])
    notice = rng.choice(["", f"<div class=cookie-notice>{sentence(rng, 4, 30)}</div>", f"<div class=ad>{sentence(rng, 3, 15)}</div>", f"<form>{sentence(rng, 1, 6)}<input></form>"])
    loose = rng.choice(["", links(rng, 5)])  # links without any mark
    before = [parts[0], notice] + [parts[1]] * (layout % 2)
    return "<body>" + "".join(before) + body + loose + "".join(parts[1 + layout % 2:]) + "</body>", "\n\n".join(blocks)
