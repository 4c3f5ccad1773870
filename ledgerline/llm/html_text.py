"""Main text of web pages by smoothed text-to-tag ratios.

The standard library's parser streams a page's events.  They become lines, one
for each block of text, with the tags met in it.  Lines in elements that are
named as menus, notices, adverts and the like are left out, unless the element
turns out to wrap the article.  The ratio of text
to tags is smoothed over neighbouring lines, lines above a threshold cluster
into content, and the article is the article element that holds most of it, or
else the smallest element that holds all of it.  The article's remaining lines
are then all kept.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img ins kbd label mark q ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = set("article body div main section table td".split())
# Elements that never hold the article's own text.
_LEFT_OUT = set(
    "aside button canvas dialog footer form head header iframe menu nav noscript object script select style svg "
    "template textarea title".split())
# Of these, the ones that wrap whole articles on some pages.
_MAY_WRAP = set("aside dialog footer form header nav".split())
# With fewer characters outside such an element, a heading there is the site's and not an article's.
_TOLD = 200
_IN_HEAD = set("base head link meta noscript script style template title".split())
_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
# Words in class names and ids that mark what surrounds an article.
_NAMED = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header masthead menu modal nav navbar navigation newsletter notice notification pagination popup "
    "promo promoted recommended related replies reply respond share sharing sidebar signup skip social sponsor "
    "sponsored subscribe teaser toolbar widget".split())
# Words for a part of a page. A name that ends in any other word, such as share-price, tells of the text's subject.
_PARTS = set(
    "area articles bar block body bottom box button buttons column container content desktop form group icons inner "
    "item items left link links list main mobile outer overlay page panel posts primary right row secondary section "
    "slot stories text thread title top unit wrap wrapper".split())
# What readers' comments have and a chapter about comments has not.
_TALK = set("author avatar comment commenter date reply respond".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _name_words(name: str | None) -> list[list[str]]:
    """The lower-case words of each class or id in an attribute."""
    return [[w.lower() for w in _NAME_WORD.findall(part)] for part in (name or "").split()]


def _marks(name: str | None) -> bool:
    return any(not _NAMED.isdisjoint(words) and words[-1] in _NAMED | _PARTS for words in _name_words(name) if words)


@dataclass
class _Line:
    text: str
    tags: int
    container: int  # the innermost one
    surround: int  # the innermost element to leave out unless it wraps the article


@dataclass
class _Element:
    tag: str
    left_out: bool = False
    container: int = 0
    surround: int = 0
    in_article: bool = False
    paragraph: int = 0  # depth of the paragraph that only inline elements part from here


@dataclass
class _Page(HTMLParser):
    """Collects the lines of a page that are not left out.

    Containers and surrounding elements are numbered as they start, each with
    its parent's number, so that deep pages take no more time than flat ones.
    Surround 0 stands for none.
    """

    lines: list[_Line] = field(default_factory=list)
    names: list[str] = field(default_factory=lambda: ["page"])  # tag of each container
    parents: list[int] = field(default_factory=lambda: [0])
    headings: list[tuple[int, int]] = field(default_factory=list)  # container and surround
    surrounds: list[str] = field(default_factory=lambda: [""])  # tag of each
    outer: list[int] = field(default_factory=lambda: [0])  # the surround around each
    ids: list[str] = field(default_factory=lambda: [""])  # id of each that nothing but its id marks
    chapters: set[int] = field(default_factory=set)  # those whose heading gave them their id
    talks: set[int] = field(default_factory=set)  # those with signs of readers' comments
    articles: list[int] = field(default_factory=list)  # surround of each article or main element
    subheadings: list[int] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("page")]
        self.depths: dict[str, list[int]] = {}  # where elements of a tag are open
        self.parts: list[str] = []
        self.tags = 0
        self.begun = False  # whether the line has text

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        last = self.open[-1]
        if text:
            self.lines.append(_Line(text, self.tags, last.container, last.surround))
            self.tags = 0
            if last.tag in _HEADINGS and self.ids[last.surround] == "-".join(re.findall(r"\w+", text.lower())):
                self.chapters.add(last.surround)
        self.parts, self.begun = [], False

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()

    def _depth(self, tag: str) -> int:
        return self.depths[tag][-1] if self.depths.get(tag) else 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.end_line()
            # A paragraph ends where the next block starts, closed or not, and so does a cell at the next one.
            if self.open[-1].paragraph:
                self._close(self.open[-1].paragraph)
            if tag in ("td", "th", "tr") and (cell := max(self._depth("td"), self._depth("th"))) > self._depth("table"):
                self._close(cell)
        if tag not in _IN_HEAD:
            self._close_head()
        self.tags += 1
        if tag in _VOID:
            return
        above, named = self.open[-1], dict(attrs)
        element = _Element(tag, above.left_out, above.container, above.surround, above.in_article or tag in ("article", "main"))
        if tag == "p" or tag in _INLINE:
            element.paragraph = len(self.open) if tag == "p" else above.paragraph
        if tag in ("time", "form", "textarea") or any(not _TALK.isdisjoint(w) for w in _name_words(named.get("class"))):
            self.talks.add(above.surround)
        if tag in ("body", "main"):
            element.left_out, element.surround = False, 0
        elif self._is_left_out(tag, named):
            if tag in _LEFT_OUT - _MAY_WRAP or "hidden" in named:
                element.left_out = True
            else:
                by_id = tag not in _MAY_WRAP and "role" not in named and not _marks(named.get("class"))
                element.surround = len(self.surrounds)
                self.surrounds.append(tag)
                self.outer.append(above.surround)
                self.ids.append((named.get("id") or "").lower() if by_id else "")
        elif tag == "article":
            self.articles.append(element.surround)
        if tag == "main":
            self.articles.append(0)
        if tag in _CONTAINERS:
            self.parents.append(element.container)
            element.container = len(self.names)
            self.names.append(tag)
        if tag == "h1" and not element.left_out:
            self.headings.append((element.container, element.surround))
        if tag == "h2" and not element.left_out:
            self.subheadings.append(element.surround)
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and tag in ("svg", "path", "use"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_line()
        self.tags += 1
        if self._depth(tag):
            self._close(self._depth(tag))

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._close_head()
        if not self.open[-1].left_out:
            self.parts.append(data)
            self.begun = self.begun or bool(data.strip())

    def _close_head(self) -> None:
        """The head ends where the page's content starts, closed or not."""
        if self.open[-1].tag == "head":
            self._close(len(self.open) - 1)

    def leave_out_surrounds(self) -> None:
        """Drop the lines that surround the article; an element that wraps the article is none of them."""
        own = np.bincount([line.surround for line in self.lines], [len(line.text) for line in self.lines], len(self.surrounds))
        sizes = _with_inner(own, self.outer)
        holds_article, holds_title, holds_subheading = (
            _with_inner(np.bincount(inside, minlength=len(self.surrounds)), self.outer)
            for inside in (self.articles, [surround for _, surround in self.headings], self.subheadings))
        tells = {*self.articles, *self.subheadings, *(surround for _, surround in self.headings)}
        kept, told = own[0], 0 in tells
        free = np.zeros(len(self.surrounds), bool)
        free[0] = True
        for one in sorted(self.chapters - self.talks):
            free[one] = free[self.outer[one]]
            kept += own[one] * free[one]
        # The largest first, and of equal ones the outermost, so that an element follows those around it.
        for one in np.argsort(-sizes[1:], kind="stable") + 1:
            if sizes[one] <= kept:
                break
            if free[one]:
                continue
            wrapper = self.surrounds[one] == "form" or holds_article[one]
            if not wrapper and self.surrounds[one] not in _MAY_WRAP:
                # Long comments below an article do not wrap it.
                wrapper = holds_title[one] or not (kept >= _TOLD and told) and (
                    holds_subheading[one] or sizes[one] >= 20 * kept)
            if wrapper and free[self.outer[one]]:
                free[one] = True
                kept += own[one]
                told = told or one in tells
        for one in sorted(self.chapters - self.talks):
            free[one] = free[self.outer[one]]
        self.lines = [line for line in self.lines if free[line.surround]]
        self.headings = [heading for heading in self.headings if free[heading[1]]]

    def _is_left_out(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in ("html", "body", "main"):
            return False
        if tag == "header" and self.open[-1].in_article:
            return False  # the article's own title
        if tag == "button" and self.begun:
            return False  # named in a sentence
        if tag in _LEFT_OUT or "hidden" in attrs or (attrs.get("role") or "").lower() in _ROLES:
            return True
        # Headings get their ids from their own words, and what a paragraph is called says little about it.
        return tag != "p" and tag not in _INLINE | _HEADINGS and (_marks(attrs.get("class")) or _marks(attrs.get("id")))


def _with_inner(values: np.ndarray, parents: list[int]) -> np.ndarray:
    """Each element's value with those of all elements inside it; parents come before their children."""
    total = values.tolist()
    for one in range(len(total) - 1, 0, -1):
        total[parents[one]] += total[one]
    return np.array(total)


def _smoothed(ratios: np.ndarray, width: float = 1.0) -> np.ndarray:
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / width) ** 2)
    total = np.convolve(ratios, kernel, "full")[3:-3]
    return total / np.convolve(np.ones(len(ratios)), kernel, "full")[3:-3]


def main_text(html: str | None) -> str:
    """The article's text, blocks joined by one space; empty when the page has none.

    Time grows with the page's length, however deep its elements lie in each
    other.  A container is left out for its name only; headings, paragraphs and
    inline elements are not, nor is a chapter that has its id from its heading.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_line()
    page.leave_out_surrounds()
    if not page.lines:
        return ""
    sizes = np.array([len(line.text) for line in page.lines], float)
    smooth = _smoothed(sizes / np.array([max(1, line.tags) for line in page.lines]))
    content = smooth >= min(smooth.std(), smooth.max())
    region = _region(page, sizes * content)
    within = [False] * len(page.names)
    for container, parent in enumerate(page.parents):
        within[container] = container == region or within[parent]
    return " ".join(line.text for line in page.lines if within[line.container])


def _region(page: _Page, weights: np.ndarray, share: float = 0.8) -> int:
    """The article element with most of the content, else the innermost container with all of it and the page's title."""
    size = len(page.names)
    held = _with_inner(np.bincount([line.container for line in page.lines], weights, size), page.parents)
    titled = _with_inner(np.bincount([container for container, _ in page.headings], minlength=size), page.parents)

    def around(least: float) -> list[int]:
        """The innermost container that holds so much, and those around it from there out."""
        chain = [int(np.flatnonzero(held >= least - 1e-6)[-1])]
        while chain[-1]:
            chain.append(page.parents[chain[-1]])
        return chain

    for tag in ("article", "main"):
        named = [c for c in around(share * weights.sum()) if page.names[c] == tag]
        if named:
            return named[-1]
    whole = around(weights.sum())
    return next((c for c in whole if titled[c]), whole[0])


def extracted(html: Column) -> Column:
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``; a null page has an empty text."""
    return pages.select("page_id", "url", extracted(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
