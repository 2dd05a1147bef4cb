"""Made-up web pages with known main text, from which the text extractor learns.

Real pages don't say which of their parts are the article. These do: a page is put together from
parts that authors and site templates commonly use, in random order and nesting, under the
tag names and class names that are usual for them. The words carry no meaning, so the
extractor can only learn from structure, tags and attribute names.
"""

from __future__ import annotations

import random

#: Usual words in class and id attributes, by the part of a page that they mark.
NAMES = {
    "article": ["article", "content", "post", "entry", "story", "main", "body", "text", "page-content", "article-body", "post-content", "entry-content"],
    "menu": ["nav", "menu", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "tabs", "toc"],
    "header": ["header", "masthead", "site-header", "top-bar", "logo", "branding"],
    "footer": ["footer", "site-footer", "bottom", "copyright", "legal", "colophon"],
    "sidebar": ["sidebar", "aside", "widget", "related", "recommended", "popular", "more-links", "tags", "archive"],
    "notice": ["notice", "cookie", "cookie-banner", "consent", "alert", "popup", "modal", "gdpr", "message"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "ad-slot"],
    "form": ["form", "newsletter", "subscribe", "search", "login", "signup", "contact-form"],
    "share": ["share", "social", "share-buttons", "follow", "toolbar"],
    "comments": ["comments", "comment-list", "discussion", "responses", "replies", "disqus", "comment"],
}
TAGS = {
    "menu": ["nav", "nav", "div", "ul"],
    "header": ["header", "header", "div"],
    "footer": ["footer", "footer", "div"],
    "sidebar": ["aside", "aside", "div", "section"],
    "notice": ["div", "div", "aside", "section", "p"],
    "advert": ["div", "div", "aside", "section", "p"],
    "form": ["form", "form", "div"],
    "share": ["div", "ul"],
    "comments": ["div", "section", "ol"],
}
MAIN = 'data-main="1"'


class PageMaker:
    """Writes random pages. Elements of the article carry ``MAIN``, which the extractor never sees."""

    def __init__(self, seed: int):
        self.r = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        return " ".join("x" * self.r.randint(1, 10) for _ in range(self.r.randint(low, high)))

    def length(self) -> tuple[int, int]:
        return self.r.choice([(1, 3), (4, 12), (10, 40), (30, 120)])

    def link(self) -> str:
        return f'<a href="/x">{self.words(1, 4)}</a>'

    def named(self, kind: str, chance: float = 0.85) -> str:
        if self.r.random() > chance:
            return ""
        return f' {self.r.choice(["class", "class", "id"])}="{self.r.choice(NAMES[kind])}"'

    def content(self) -> str:
        """One block of an article."""
        r, text = self.r, self.words(*self.length())
        if r.random() < 0.15:
            text += f" {self.link()} {self.words(1, 20)}"
        kind = r.choices(["p", "b", "div", "h", "list", "quote", "pre", "table", "figure"], [60, 6, 5, 10, 6, 4, 2, 3, 3])[0]
        if kind == "b":
            return f"<p {MAIN}><b>{text}<br>"
        if kind == "h":
            return f"<h{(n := r.randint(2, 4))} {MAIN}>{self.words(1, 10)}</h{n}>"
        if kind == "list":
            items = "".join(f"<li {MAIN}>{self.words(*self.length())}</li>" for _ in range(r.randint(1, 8)))
            return f"<{(t := r.choice(['ul', 'ol']))} {MAIN}>{items}</{t}>"
        if kind == "quote":
            return f"<blockquote {MAIN}><p {MAIN}>{text}</p></blockquote>"
        if kind == "table":
            row = lambda: f"<tr {MAIN}>" + "".join(f"<td {MAIN}>{self.words(1, 5)}</td>" for _ in range(3)) + "</tr>"
            return f"<table {MAIN}>{row()}{row()}</table>"
        if kind == "figure":
            return f'<figure {MAIN}><img src="x"><figcaption {MAIN}>{self.words(2, 15)}</figcaption></figure>'
        return f"<{kind} {MAIN}>{text}</{kind}>"

    def other(self, kind: str) -> str:
        """A part of a page that isn't the article."""
        r, tag = self.r, self.r.choice(TAGS[kind])
        text, links = self.words(*self.length()), [self.link() for _ in range(r.randint(1, 9))]
        if kind in ("menu", "share"):
            inner = "".join(f"<li>{x}</li>" for x in links)
            inner = inner if tag == "ul" else r.choice([f"<ul>{inner}</ul>", " ".join(links)])
        elif kind == "form":
            inner = f"<label>{self.words(1, 4)}</label><input><p>{text}</p><button>{self.words(1, 2)}</button>"
        elif kind == "comments":
            one = lambda: f'<div{self.named("comments", 0.6)}><p>{self.words(1, 3)}</p><p>{self.words(*self.length())}</p></div>'
            inner = f"<h3>{self.words(1, 3)}</h3>" + "".join(one() for _ in range(r.randint(1, 8)))
        elif kind == "sidebar":
            inner = f"<h3>{self.words(1, 3)}</h3>" + r.choice([f"<p>{text}</p>", "<ul>" + "".join(f"<li>{x}</li>" for x in links) + "</ul>"])
        else:
            inner = r.choice([text, text, f"<p>{text}</p>", f"{text} {links[0]}", f"<p>{text}</p>{' '.join(links)}"])
        known = tag in ("nav", "header", "footer", "aside", "form")
        return f"<{tag}{self.named(kind, 0.6 if known else 1)}>{inner}</{tag}>"

    def some(self, kinds: list[str], chance: float) -> list[str]:
        return [self.other(k) for k in kinds if self.r.random() < chance]

    def page(self) -> str:
        r = self.r
        title = f"<h1 {MAIN}>{self.words(1, 15)}</h1>"
        title = f'<header {MAIN} class="{r.choice(["entry-header", "post-header"])}">{title}</header>' if r.random() < 0.15 else title
        blocks = [title, *(self.content() for _ in range(r.choice([0, 1, 1, 2, 4, 8, 15, 40])))]
        for extra in self.some(["advert", "share", "sidebar", "form", "comments"], 0.08):
            blocks.insert(r.randint(1, len(blocks)), extra)
        tag = r.choice(["article", "article", "article", "main", "div", "div", "section"])
        body = f"<{tag} {MAIN}{self.named('article', 0.2 if tag in ('article', 'main') else 0.95)}>{''.join(blocks)}</{tag}>"
        around = self.some(["sidebar", "comments", "advert", "form"], 0.25)
        r.shuffle(around)
        at = r.randint(0, len(around))
        middle = "".join([*around[:at], body, *around[at:]])
        for _ in range(r.choice([0, 0, 1, 2])):
            middle = f"<div {MAIN}{r.choice(['', ' class=\"wrapper\"', ' class=\"container\"', ' id=\"page\"'])}>{middle}</div>"
        top, end = self.some(["header", "menu", "notice", "advert"], 0.5), self.some(["footer", "footer", "notice", "menu"], 0.5)
        r.shuffle(top)
        return f"<html><head><title>{self.words(1, 9)}</title></head><body {MAIN}>{''.join(top)}{middle}{''.join(end)}</body></html>"
