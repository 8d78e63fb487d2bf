"""The main text of web pages, by a probabilistic model over the page's element tree.

Every block element is either part of the main text's path or not. Its tag, its class
names, its links and its text speak for one or the other, and so does the state of its
parent. Messages passed up and then down the tree (sum-product) combine all of this into
each element's probability of being main text. The model's tables are counted from
labelled pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from math import exp, log

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from moodlens.llm.page_examples import example_pages

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# Elements without an end tag, and those whose text is never shown.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript iframe object svg select".split())
# An element of a group ends an open one of the same group; a paragraph ends at any block.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table".split())
# Parts of class names, ids and roles that name what surrounds a text, or the text itself.
AROUND = frozenset("ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
                   "dialog disqus footer form header login masthead menu modal nav navbar navigation newsletter notice notification "
                   "pager pagination popup promo promoted related replies reply respond search share sharing sidebar signup social "
                   "sponsor sponsored subscribe toolbar widget".split())
WITHIN = frozenset("article body content entry main post story text".split())
NAME = regex.compile(r"[a-z]+")
SENTENCE_END = (".", "!", "?", "…", ":", "。")


class PageTree(HTMLParser):
    """Block elements of a page in order, with their parents, and the text blocks within them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.hints, self.main = ["page"], [0], ["none"], [True]
        self.text_size, self.link_size, self.last_char = [0], [0], [""]
        self.blocks: list[tuple[int, str]] = []
        self.open = [0]
        self.parts: list[str] = []
        self.hidden: list[str] = []
        self.links = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        self.links = 0
        if text:
            node = self.open[-1]
            self.blocks.append((node, text))
            self.last_char[node] = text[-1]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if tag == self.hidden[-1] and tag not in VOID:
                self.hidden.append(tag)
            # A page may leave its head open.
            if not (tag == "body" and self.hidden[0] == "head"):
                return
            self.hidden = []
        if tag in HIDDEN:
            self.hidden.append(tag)
            return
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self._end_block()
        if self.tags[self.open[-1]] == "p":
            self.open.pop()
        ended = ENDED_BY.get(tag, ())
        for depth in range(len(self.open) - 1, 0, -1):
            above = self.tags[self.open[depth]]
            if above in ended:
                del self.open[depth:]
                if tag != "tr":
                    break
            elif above in LISTS or not ended:
                break
        if tag in VOID:
            return
        names = {n for key, value in attrs if key in ("class", "id", "role") and value for n in NAME.findall(value.lower())}
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.hints.append("around" if names & AROUND else "within" if names & WITHIN else "none")
        self.main.append(any(key == "data-main" for key, _ in attrs))
        self.text_size.append(0)
        self.link_size.append(0)
        self.last_char.append("")
        self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
            return
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                self._end_block()
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            size = len(data.strip())
            self.text_size[self.open[-1]] += size
            self.link_size[self.open[-1]] += size if self.links else 0

    def signs(self) -> list[tuple[str, ...]]:
        """What speaks for or against each element."""
        whole, linked = self.text_size.copy(), self.link_size.copy()
        for node in range(len(self.tags) - 1, 0, -1):
            whole[self.parents[node]] += whole[node]
            linked[self.parents[node]] += linked[node]
        # Lists are menus if they are made of links, and part of the text if not, so tag and links speak together.
        return [(f"tag {tag}, links " + ("none" if not all_text else str(round(3 * link / all_text))), f"name {hint}",
                 "text " + ("none" if not own else "short" if own < 30 else "some" if own < 150 else "long"),
                 f"sentence {last in SENTENCE_END if last else None}")
                for tag, hint, all_text, link, own, last in
                zip(self.tags, self.hints, whole, linked, self.text_size, self.last_char)]


@dataclass(frozen=True)
class ContentModel:
    """Log potentials: of each sign in either state, and of a state given the parent's."""

    signs: dict[str, tuple[float, float]]
    unseen: tuple[float, float]
    steps: tuple[tuple[float, float], tuple[float, float]]

    def probabilities(self, tree: PageTree) -> list[float]:
        """Every element's probability of being main text."""
        n = len(tree.tags)
        own = [[sum(self.signs.get(s, self.unseen)[state] for s in signs) for state in (0, 1)] for signs in tree.signs()]
        up = [[0.0, 0.0] for _ in range(n)]
        # Children stand after their parents, so one pass backwards sends all messages up.
        for node in range(n - 1, 0, -1):
            up[node] = [_log_sum(self.steps[above][0] + own[node][0], self.steps[above][1] + own[node][1]) for above in (0, 1)]
            parent = own[tree.parents[node]]
            parent[0] += up[node][0]
            parent[1] += up[node][1]
        # ``own`` now holds each element's signs with all messages from below.
        belief = [own[0]] + [[0.0, 0.0]] * (n - 1)
        for node in range(1, n):
            rest = [belief[tree.parents[node]][s] - up[node][s] for s in (0, 1)]
            belief[node] = [own[node][s] + _log_sum(rest[0] + self.steps[0][s], rest[1] + self.steps[1][s]) for s in (0, 1)]
        return [1 / (1 + exp(min(700.0, b[0] - b[1]))) for b in belief]

    def text(self, html: str | None) -> str:
        """The page's main text: its blocks, one to a line."""
        if not html:
            return ""
        tree = PageTree(html)
        main = self.probabilities(tree)
        return "\n".join(text for node, text in tree.blocks if main[node] >= 0.5)


def _log_sum(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + log(1 + exp(max(-700.0, low - high)))


def train_content_model(labelled: Iterable[str]) -> ContentModel:
    """Counts the model's tables from pages whose main elements carry ``data-main``."""
    signs, totals, steps = Counter(), Counter(), Counter()
    for html in labelled:
        tree = PageTree(html)
        for node, found in enumerate(tree.signs()):
            state = tree.main[node]
            totals[state] += 1
            signs.update((s, state) for s in found)
            if node:
                steps[tree.main[tree.parents[node]], state] += 1
    seen = {s for s, _ in signs}
    return ContentModel(
        {s: tuple(log((signs[s, state] + 0.5) / (totals[state] + 1)) for state in (0, 1)) for s in seen},
        (0.0, 0.0),
        tuple(tuple(log((steps[above, state] + 0.5) / (steps[above, 0] + steps[above, 1] + 1)) for state in (0, 1))
              for above in (0, 1)))


@lru_cache(maxsize=1)
def standard_model() -> ContentModel:
    """The model of the labelled example pages."""
    return train_content_model(example_pages())


def main_text(html: Column, model: ContentModel | None = None) -> Column:
    """The main text of a page; empty for a null page and for one without main text."""
    @F.pandas_udf(StringType())
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map((model or standard_model()).text)
    return extract(html)


def extract_pages(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; repeated rows stay."""
    return pages.select("page_id", "url", main_text(F.col("html"), model).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
