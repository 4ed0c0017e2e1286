"""Main text of web pages by the distribution of text over blocks of lines.

A page is stripped of its markup and cut into lines, one for each block that a
browser would start anew.  Article text stands in dense runs of lines; menus,
notices and footers are short, all links, or apart from the article.  The sums of
text over a sliding window of lines surge where an article begins and dive where it
ends, and the text in between is kept.  A heading right before a surge belongs to it.

Two things that a browser also knows help the count.  Elements that by their kind or
class hold no article text (``nav``, ``form``, ``class="comments"``) have no lines.
And where a page marks its article, text outside it counts nothing.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines whose text is summed.
WINDOW = 3
#: Share of the page's greatest sum that counts as a surge.
SURGE = 0.25

#: Elements whose content is no text of the page.
UNSEEN = frozenset("head title script style template noscript iframe object svg canvas select textarea button audio video".split())
#: Elements whose content is no markup.
RAW = frozenset("title script style textarea noscript iframe".split())
#: Elements that hold something else than an article.
ASIDE = frozenset("nav aside footer menu dialog".split())
#: Elements that start a line.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks that group others.
GROUPS = frozenset("article aside div footer form header main nav section".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: An element of the first kind ends where one of the second starts.
ENDED_BY = {
    "head": BLOCKS, "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
}

#: Words in the class or id of elements that hold something else than an article.
HINTS = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination"
    " popup promo promotion recommended related reply replies respond share sharing sidebar signup social sponsor sponsored subscribe"
    " subscription teaser toolbar topbar widget widgets".split()
)
#: Words before a hint that turn it around, as in ``has-sidebar``.
WITHOUT = frozenset(("has", "no", "with", "without"))
ROLES = frozenset(("alert", "banner", "complementary", "contentinfo", "dialog", "navigation", "search"))

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<given>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(?P<end2>/?)(?P<name2>[a-zA-Z][^\s/>]*)[^>]*>",  # with a quote that never closes
    re.S,
)
_RAW_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in RAW}
_GIVEN = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+))?")
_CUT_TAG = re.compile(r"<[a-zA-Z/!?]")
_HINT = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_RIGHTS = re.compile(r"©|\(c\)|copyright\b|all rights reserved", re.I)


class _Group(NamedTuple):
    depth: int
    outer: _Group | None


class Line(NamedTuple):
    text: str
    weight: int  # its characters, or 0 if most are in links
    group: _Group  # the innermost one that it is in
    marked: bool  # in an element that the page marks as its article
    heading: bool


class _Element(NamedTuple):
    name: str
    aside: bool
    marked: bool
    group: _Group


def _hinted(label: str, in_article: bool) -> bool:
    words = [word.lower() for word in _HINT.findall(label)]
    if words[:1] == ["header"] or words == ["site", "header"]:
        return not in_article
    return any(w in HINTS and not (k and words[k - 1] in WITHOUT) for k, w in enumerate(words))


class _Page:
    """Reads a page tag by tag into ``lines``."""

    def __init__(self, html: str, by_class: bool):
        self.by_class, self.has_article = by_class, False
        self.lines: list[Line] = []
        self.open = [_Element("", False, False, _Group(0, None))]
        self.pieces: list[str] = []
        self.linked = 0
        self.in_link = False
        at, end = 0, html.rfind(">") + 1
        while found := _TAG.search(html, at, end):
            self.add(html[at : found.start()])
            at = found.end()
            if found[0].startswith("<!--") and not found[0].endswith("-->"):  # it hides all that follows
                at = len(html)
                break
            if name := (found["name"] or found["name2"] or "").lower():
                if found["end"] or found["end2"]:
                    self.close(name)
                else:
                    self.start(name, found["given"] or "")
                    if name in RAW:
                        over = _RAW_END[name].search(html, at)
                        at = over.end() if over else len(html)
                        self.close(name)
        rest = html[at:]
        cut = _CUT_TAG.search(rest)
        self.add(rest[: cut.start()] if cut else rest)
        self.end_line()

    def add(self, text: str) -> None:
        if text and not self.open[-1].aside:
            self.pieces.append(text)
            self.linked += len(text) if self.in_link else 0

    def end_line(self) -> None:
        length = sum(map(len, self.pieces))
        if length and (text := " ".join(unescape("".join(self.pieces)).split())):
            inner = self.open[-1]
            heading = inner.name in HEADINGS
            self.lines.append(Line(text, len(text) if heading or 2 * self.linked < length else 0, inner.group, inner.marked, heading))
        self.pieces, self.linked = [], 0

    def start(self, name: str, given: str) -> None:
        if name == "a":
            self.in_link = True
        elif name == "br":
            self.add(" ")
        if name not in BLOCKS and name not in UNSEEN:
            return
        if name in BLOCKS:
            self.end_line()
            self.in_link = False
        while name in ENDED_BY.get(self.open[-1].name, ()):
            self.open.pop()
        if name == "hr" or given.endswith("/") and name in UNSEEN:
            return
        outer = self.open[-1]
        attributes = {k.lower(): v.strip("\"'") for k, v in _GIVEN.findall(given)}
        aside = outer.aside or self.is_aside(name, attributes, outer.marked)
        marks = not aside and (name in ("article", "main") or attributes.get("role") == "main" or attributes.get("itemprop") == "articleBody")
        self.has_article |= marks
        group = _Group(outer.group.depth + 1, outer.group) if name in GROUPS else outer.group
        self.open.append(_Element(name, aside, outer.marked or marks, group))

    def close(self, name: str) -> None:
        if name == "a":
            self.in_link = False
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].name == name:
                if name in BLOCKS:
                    self.end_line()
                del self.open[depth:]
                return

    def is_aside(self, name: str, given: dict[str, str], in_article: bool) -> bool:
        if name in UNSEEN or name in ASIDE or "hidden" in given or given.get("aria-hidden") == "true" or _HIDDEN.search(given.get("style", "")):
            return True
        if name == "header" and not in_article or given.get("role") in ROLES:
            return True
        if not self.by_class or name in ("body", "main"):
            return False
        return name == "form" or any(_hinted(label, in_article) for key in ("class", "id") for label in given.get(key, "").split())


def _apart(a: _Group, b: _Group) -> int:
    """Groups that end or begin between the two."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a, steps = a.outer, steps + 1
        else:
            b, steps = b.outer, steps + 1
    return steps


def between_surges(lines: list[Line]) -> list[Line]:
    """The lines between each surge of the text in WINDOW lines and the dive after it.

    Each group that ends or begins between two lines counts as an empty line.
    """
    marked = [line for line in lines if line.marked]
    sure = 2 * sum(line.weight for line in marked) >= sum(line.weight for line in lines)
    runs: list[list[Line]] = []
    links: list[Line] = []
    quiet, before = WINDOW, None
    for line in marked if sure else lines:
        quiet += 0 if sure or before is None else _apart(before.group, line.group)
        before = line
        if not line.weight:
            links.append(line)
            quiet += 1
            continue
        if quiet >= WINDOW:
            runs.append([])
        else:
            runs[-1].extend(links)
        runs[-1].append(line)
        links, quiet = [], 0
    sums = [max(sum(line.weight for line in run[k : k + WINDOW]) for k in range(len(run))) for run in runs]
    least = 0 if sure else SURGE * max(sums, default=0)
    surges = [most >= least for most in sums]
    kept = [
        line for k, run in enumerate(runs) if surges[k] or run[-1].heading and any(surges[k + 1 : k + 2]) for line in run
    ]
    while not sure and len(kept) > 1 and _RIGHTS.match(kept[-1].text):
        kept.pop()
    return kept


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by an empty line; empty if the page has none.

    If the page marks no article and all its text is in forms or in elements with a
    telling class, such as a form around the whole page, these are read as well.
    """
    page = _Page(html or "", by_class=True)
    kept = between_surges(page.lines)
    if not kept and not page.has_article:
        kept = between_surges(_Page(html or "", by_class=False).lines)
    return "\n\n".join(line.text for line in kept)


def extract(html: Column) -> Column:
    """The main text of each whole page; empty for NULL, empty and textless pages."""

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text).astype(object)

    return texts(html)
