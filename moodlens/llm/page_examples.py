"""Labelled example pages: common layouts whose main text is known.

Pages are put together from parts that web pages have in common: articles in their
usual containers, and the menus, notices, adverts, forms, comments and footers around
them. The text is filler; only its length, links and punctuation matter. Elements of the
main text carry the attribute ``data-main``.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

MAIN_CONTAINERS = ["article", "main", "article class=post", "div class=content", "div class=entry-content", "div id=main",
                   "section class=story", "div class=article-body", "div", "td", "div role=main", "section"]
# Containers around the main text, each with the kind of content it usually has.
OTHER_CONTAINERS = [
    ("nav", "links"), ("header", "links"), ("header", "short"), ("footer", "short"), ("footer", "text"), ("footer", "links"),
    ("aside", "links"), ("aside", "text"), ("aside", "short"), ("form", "form"), ("ul class=menu", "items"), ("div class=sidebar", "links"),
    ("div class=sidebar", "text"), ("div class=ad", "text"), ("div class=ad", "short"), ("div class=advert", "text"),
    ("div class=banner", "short"), ("div id=cookie-notice", "text"), ("div class=notice", "text"), ("div class=comments", "text"),
    ("section id=comments", "text"), ("section class=comment-list", "text"), ("ol class=comments", "comments"),
    ("div class=related", "links"), ("div class=share", "links"), ("div class=newsletter", "form"), ("div", "links"), ("div role=alert", "short"),
    ("div class=breadcrumb", "links"), ("div class=promo", "text"), ("div class=login", "form"), ("dialog", "text"),
]


def _sentence(random: Random, words: int) -> str:
    return " ".join("x" * random.randint(1, 9) for _ in range(words)).capitalize() + "."


def _list(random: Random) -> str:
    """A list, table or caption within the main text; most have a few words per item and no full stops."""
    item = lambda: _sentence(random, random.choice([1, 1, 2, 3, 5, 15]))[:-1]
    n = random.randint(2, 8)
    kind = random.choice(["ul", "ul", "ol", "ol", "ol", "table", "dl", "figure"])
    if kind == "table":
        inner = "".join(f"<tr data-main><td data-main>{item()}</td><td data-main>{item()}</td></tr>" for _ in range(n))
    elif kind == "dl":
        inner = "".join(f"<dt data-main>{item()}</dt><dd data-main>{item()}</dd>" for _ in range(n))
    elif kind == "figure":
        inner = f"<img><figcaption data-main>{item()}</figcaption>"
    else:
        inner = "".join(f"<li data-main>{item()}</li>" for _ in range(n))
    return f"<{kind} data-main>{inner}</{kind}>"


def _main(random: Random) -> str:
    tag = random.choice(MAIN_CONTAINERS)
    parts = ["<h1 data-main>" + _sentence(random, 6)[:-1] + "</h1>"] if random.random() < 0.8 else []
    # Some texts are a long row of short paragraphs.
    if random.random() < 0.15:
        parts += [f"<p data-main>{_sentence(random, random.randint(1, 5))}</p>" for _ in range(random.randint(10, 50))]
    for _ in range(random.choice([0, 1, 2, 4, 8, 15])):
        kind = random.random()
        text = _sentence(random, random.choice([1, 2, 5, 15, 40, 90]))
        text = text[:-1] if random.random() < 0.3 else text
        if kind < 0.75:
            parts.append(f"<p data-main>{text}</p>")
        elif kind < 0.78:
            parts.append(f"<p data-main>{text} <a href=x>{_sentence(random, 2)}</a> {text}</p>")
        elif kind < 0.81:
            parts.append(f"<h2 data-main>{_sentence(random, 4)[:-1]}</h2>")
        elif kind < 0.9:
            parts.append(_list(random))
        elif kind < 0.94:
            parts.append(f"<blockquote data-main><p data-main>{text}</p></blockquote>")
        elif kind < 0.97:
            parts.append(f"<table data-main><tr data-main><td data-main>{text}</td><td data-main>{text}</td></tr></table>")
        else:
            parts.append(f"<pre data-main>{text}</pre>")
    if random.random() < 0.3:
        parts.insert(random.randint(0, len(parts)), _other(random))
    return f"<{tag} data-main>{''.join(parts)}</{tag.split()[0]}>"


def _other(random: Random) -> str:
    tag, kind = random.choice(OTHER_CONTAINERS)
    link = lambda: f"<a href=x>{_sentence(random, random.randint(1, 3))[:-1]}</a>"
    text = lambda: _sentence(random, random.choice([3, 8, 20, 50]))
    n = random.randint(1, 6)
    inner = {
        "links": lambda: "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(n)) + "</ul>" if random.random() < 0.7
        else " ".join(link() for _ in range(n)),
        "items": lambda: "".join(f"<li>{link()}</li>" for _ in range(n)),
        "comments": lambda: "".join(f"<li><p>{text()}</p></li>" for _ in range(n)),
        "short": lambda: _sentence(random, 3),
        "text": lambda: text() if random.random() < 0.5 else "".join(f"<p>{text()}</p>" for _ in range(n)),
        "form": lambda: f"<label>{_sentence(random, 2)}</label><input><button>{_sentence(random, 1)}</button>",
    }[kind]()
    return f"<{tag}>{inner}</{tag.split()[0]}>"


def example_pages(pages: int = 1500, seed: int = 1) -> Iterator[str]:
    """Whole pages with one main text each, always the same for the same seed."""
    random = Random(seed)
    for _ in range(pages):
        above = "".join(_other(random) for _ in range(random.randint(0, 4)))
        below = "".join(_other(random) for _ in range(random.randint(0, 4)))
        body = above + _main(random) + below
        if random.random() < 0.3:
            body = f"<div class={random.choice(['page', 'wrapper', 'container'])} data-main>{body}</div>"
        yield f"<html data-main><head><title>x</title></head><body data-main>{body}</body></html>"
