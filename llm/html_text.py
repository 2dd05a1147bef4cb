"""The main text of web pages.

A page is read into a tree of its block elements. Gradient-boosted trees judge every element from
its tag and attribute names, those around it, how much text, links and form fields its subtree
holds, its depth and its siblings. The judgements are then decoded together: an element can
only be kept if its parent is, and the kept part of the tree is the one with the highest total
likelihood. A single odd paragraph can't lose its article that way, nor can a menu's
item outlive its menu.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from courtcast.functions.shipping import ship_by_value
from llm import boosting
from llm.sample_pages import PageMaker

ship_by_value(__name__)

BLOCKS = frozenset(
    "html body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr legend li main menu nav ol p pre section summary table caption tbody td tfoot th thead tr ul".split()
)
#: Their text is never shown as part of a page's text.
HIDDEN = frozenset("script style template noscript title svg iframe object canvas button select textarea audio video".split())
FIELDS = frozenset("input select textarea button".split())
#: An opening tag that ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
NAME = re.compile(r"[a-z]+")
UNFINISHED = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
NODES_AT_ONCE = 20_000


class Page(HTMLParser):
    """Block elements of a page, in order, with their text.

    ``parent``, ``tag`` and ``names`` describe the elements; ``runs`` holds (element, text) in page
    order. Open paragraphs and list items end where a browser ends them.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.names, self.main = [-1], ["page"], [()], [False]
        self.text, self.linked, self.fields = [0], [0], [0]
        self.runs: list[tuple[int, str]] = []
        self.open, self.pieces, self.hidden, self.links = [0], [], None, 0
        self.feed(UNFINISHED.sub("", html or ""))
        self.close()
        self._end_run()

    def _end_run(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.runs.append((self.open[-1], text))
            self.text[self.open[-1]] += len(text)
        self.pieces = []

    def _close(self, kinds: set[str], within: set[str] | frozenset[str] = frozenset()) -> None:
        """End the innermost open element of ``kinds``, unless one of ``within`` is met first."""
        for k in range(len(self.open) - 1, 0, -1):
            tag = self.tag[self.open[k]]
            if tag in kinds:
                self._end_run()
                del self.open[k:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in FIELDS:
            self.fields[self.open[-1]] += 1
        if self.hidden:
            return
        if tag in HIDDEN:
            self.hidden = tag
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.pieces.append(" ")
        elif tag in BLOCKS:
            self._end_run()
            self._close({"p"}, {"td", "th", "li", "div", "table"})
            if tag in ENDS:
                self._close(ENDS[tag], HOLDS[tag])
            known = dict(attrs)
            names = " ".join(known.get(a) or "" for a in ("class", "id", "role")).lower()
            self.parent.append(self.open[-1])
            self.tag.append(tag)
            self.names.append(tuple(NAME.findall(names)))
            self.main.append("data-main" in known)
            for counts in (self.text, self.linked, self.fields):
                counts.append(0)
            self.links = 0
            if tag != "hr":
                self.open.append(len(self.tag) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in HIDDEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.hidden = None if tag == self.hidden else self.hidden
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS:
            self._close({tag})

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            if self.links:
                self.linked[self.open[-1]] += len(data)


@dataclass(frozen=True)
class Extractor:
    """Learned scores of tag and attribute names, and the trees."""

    names: dict[str, float]
    trees: boosting.Trees


def features(page: Page, names: dict[str, float]) -> np.ndarray:
    """One row for each element of a page."""
    n, parent = len(page.tag), page.parent
    text, linked, fields, size = list(page.text), list(page.linked), list(page.fields), [1] * n
    children, same = [0] * n, Counter()
    for i in range(n - 1, 0, -1):
        p = parent[i]
        text[p] += text[i]
        linked[p] += linked[i]
        fields[p] += fields[i]
        size[p] += size[i]
    depth, place, tag_score, low, high, low_above, high_above = ([0.0] * n for _ in range(7))
    for i in range(1, n):
        p = parent[i]
        depth[i] = depth[p] + 1
        place[i] = children[p]
        children[p] += 1
        same[p, page.tag[i]] += 1
        tag_score[i] = names.get("<" + page.tag[i], 0.0)
        own = [names.get(x, 0.0) for x in page.names[i]] or [0.0]
        low[i], high[i] = min(own), max(own)
        low_above[i] = min(low_above[p], low[p], tag_score[p])
        high_above[i] = max(high_above[p], high[p], tag_score[p])
    up = np.array(parent)
    up[0] = 0
    text, linked, size, children = (np.array(v, float) for v in (text, linked, size, children))
    links, share, density = linked / np.maximum(text, 1), text / max(text[0], 1), np.log1p(text / size)
    alike = np.array([same[p, t] for p, t in zip(parent, page.tag)], float)
    return np.stack(
        [
            depth, tag_score, low, high, low_above, high_above, np.log1p(page.text), np.log1p(text), share, links, density,
            np.log1p(fields), np.log1p(children), np.log1p(children[up]), np.array(place) / np.maximum(children[up], 1), alike / np.maximum(children[up], 1),
            links[up], share[up], density[up], np.array(tag_score)[up],
        ],
        axis=1,
    )


def learn(pages: int = 1_500, seed: int = 0) -> Extractor:
    """Learn from made-up pages with known main text."""
    maker = PageMaker(seed)
    read = [Page(maker.page()) for _ in range(pages)]
    kept, dropped = Counter(), Counter()
    for page in read:
        for tag, own, main, up in zip(page.tag[1:], page.names[1:], page.main[1:], page.parent[1:]):
            if main or page.main[up] or up == 0:  # the topmost dropped element stands for what is in it
                (kept if main else dropped).update({"<" + tag, *own})
    names = {x: float(np.log((kept[x] + 0.5) / (dropped[x] + 0.5))) for x in kept | dropped}
    x = np.concatenate([features(p, names)[1:] for p in read])
    y = np.concatenate([np.array(p.main[1:], float) for p in read])
    return Extractor(names, boosting.fit(x, y))


def decode(parent: list[int], margin: np.ndarray) -> list[bool]:
    """The likeliest set of kept elements in which every kept one has a kept parent. The root is kept."""
    n = len(parent)
    # Each element's gain from being kept instead of dropped, with the best choice below it.
    gain = margin.tolist()
    for i in range(n - 1, 0, -1):
        if gain[i] > 0:
            gain[parent[i]] += gain[i]
    kept = [True] * n
    for i in range(1, n):
        kept[i] = kept[parent[i]] and gain[i] > 0
    return kept


def extract(pages: list[str | None], extractor: Extractor) -> list[str]:
    """Main text of each page: its kept blocks, one in a line. Pages without any give an empty text."""
    out: list[str] = []
    read: list[Page] = []

    def finish() -> None:
        if read:
            margin = extractor.trees.margin(np.concatenate([features(p, extractor.names) for p in read]))
            at = 0
            for p in read:
                kept = decode(p.parent, margin[at : at + len(p.tag)])
                at += len(p.tag)
                out.append("\n".join(text for node, text in p.runs if kept[node]))
            read.clear()

    size = 0
    for html in pages:
        read.append(Page(html))
        size += len(read[-1].tag)
        if size >= NODES_AT_ONCE:
            finish()
            size = 0
    finish()
    return out


def main_text(html: Column, extractor: Extractor) -> Column:
    """Main text of a column of pages. Null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series(extract(list(pages), extractor), dtype=object)

    return of(html)
