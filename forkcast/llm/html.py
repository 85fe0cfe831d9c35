"""Extracting the main text of web pages by the distribution of text over lines.

Markup is stripped so that each block of the page is a line.  Text lengths are
summed over a sliding window of lines; the main text begins where the sums
surge first and ends where they dive to nothing for good.  Elements that are no
article text by their tag or class are left out before, and so leave no dive.
If most of the text found so lies in article elements, these mark its ends
exactly, down to short lines; else they are teasers of other articles.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 3
SURGE = 120
LINKED_PARAGRAPH = 60

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements within a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that hold no article text.
OTHER = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "audio", "video", "canvas"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Classes, ids and roles that mark such elements.  Elements within a line are
# marked by the first set only: a "comment" there is one in program code.
ADS = {"ad", "ads", "advert", "advertisement", "adverts", "advertising", "sponsor", "sponsored", "promo", "promotion", "share", "sharing"}
OTHER_NAMES = ADS | {
    "banner", "cookie", "cookies", "consent", "gdpr", "notice", "notices", "popup", "modal", "overlay", "sidebar", "nav", "navbar", "navigation",
    "breadcrumb", "breadcrumbs", "footer", "comment", "comments", "commentlist", "disqus", "alert", "alerts", "replies", "social", "related", "recommended", "newsletter",
    "subscribe", "subscription", "signup", "login", "search", "complementary", "contentinfo", "dialog", "pagination", "pager", "widget", "toolbar"}
# Words that may stand before and after them in a longer name, as in "site-footer" and "ad-slot".
BEFORE = {"site", "page", "main", "top", "global", "reader", "readers", "user", "users"}
AFTER = {"area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "form", "icons", "inner", "item", "items", "link", "links", "list",
         "menu", "panel", "posts", "section", "slot", "stories", "thread", "top", "unit", "wrap", "wrapper"}
# Ids within articles and of sections are mostly made from titles; these aren't.
SURE_IDS = {"comments", "disqus_thread"}
# Elements whose start tag ends an open paragraph.
BLOCKS = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "footer", "form", "header", "hgroup", "hr", "li", "listing", "main", "menu", "nav", "ol", "p", "pre", "search", "section",
          "summary", "table", "ul"} | HEADINGS
# Elements that end others whose end tag is left out, up to the nearest element around them.
LISTS, TERMS, TABLES, CELLS = ("ul", "ol", "menu", "dir"), ("dl",), ("table",), ("td", "th")
ENDS = {"li": (("li",), LISTS), **dict.fromkeys(("dt", "dd"), (("dt", "dd"), TERMS)), **dict.fromkeys(CELLS, (CELLS, TABLES)),
        "tr": (("tr", *CELLS), TABLES), **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot", "tr", *CELLS), TABLES))}
INLINE_MARKS, ARTICLE_MARKS, PAGE_MARKS = frozenset(ADS), frozenset(OTHER_NAMES), frozenset(OTHER_NAMES | {"header"})
MAIN = {"article", "main"}


class OpenElements:
    """The elements open at a place of the page, with the rules for end tags that are left out."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.places: dict[str, list[int]] = defaultdict(list)

    def last(self, *names: str) -> int:
        """The place of the innermost open element of these names, or -1."""
        place = -1
        for name in names:
            if (places := self.places.get(name)) and places[-1] > place:
                place = places[-1]
        return place

    def _cut(self, place: int) -> None:
        while len(self.names) > place:
            self.places[self.names.pop()].pop()

    def make_way(self, name: str) -> None:
        """End the elements that the start tag of ``name`` ends."""
        if name in BLOCKS and (paragraph := self.last("p")) >= 0 and paragraph > self.last("button", "object", "caption", *CELLS):
            self._cut(paragraph)
        if name in ENDS:
            ended, around = ENDS[name]
            floor = self.last(*around, *MAIN)
            self._cut(min((place for other in ended if (place := self.last(other)) > floor), default=len(self.names)))

    def start(self, name: str) -> None:
        self.places[name].append(len(self.names))
        self.names.append(name)

    def end(self, name: str) -> None:
        """End the innermost element of a name and all within it.  A stray end
        tag ends nothing around an article, a list or a table that it stands in."""
        around = () if name in MAIN else (*MAIN, *(ENDS[name][1] if name in ENDS else ()))
        if (place := self.last(name)) >= 0 and place > self.last(*around):
            self._cut(place)


@lru_cache(maxsize=10_000)
def _marks(name: str, marks: frozenset[str]) -> bool:
    """Whether a class, id or role says as a whole that an element is one of ``marks``."""
    parts = [part.lower() for part in NAME_PARTS.findall(name)]
    if len(parts) > 1 and parts[0] in BEFORE:
        del parts[0]
    return bool(parts) and parts[0] in marks and all(part in AFTER or part in marks for part in parts)


def _is_other(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds no article text."""
    if name in OTHER or name == "header" and not in_article:
        return True
    if name in VOID or name in HEADINGS or name in {"html", "body"} or "=" not in attributes:
        return False
    marks = INLINE_MARKS if name in INLINE else ARTICLE_MARKS if in_article else PAGE_MARKS
    for m in NAMES.finditer(attributes):
        value = m[2] or m[3] or m[4] or ""
        if m[1].lower() != "id":
            if any(_marks(token, marks) for token in value.split()):
                return True
        elif name not in INLINE and (value in SURE_IDS or not in_article and name != "section" and _marks(value, marks)):
            return True
    return False


def _lines(page: str) -> tuple[list[str], list[bool], list[int]]:
    """The page's lines, whether each lies in an article element, and the length of its link texts."""
    lines, inside, linked = [], [], []
    words: list[str] = []
    opened = OpenElements()
    # The place of the skipped element among the open ones, if any.
    skipped: int | None = None
    link_words: list[str] = []
    main, link, at = 0, False, 0

    def plain(pieces: list[str]) -> str:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        return text

    def end_line() -> None:
        text, link_text = plain(words), plain(link_words)
        if text:
            lines.append(text)
            inside.append(main > 0)
            linked.append(len(link_text))

    for token in TOKEN.finditer(page):
        if skipped is None and token.start() > at:
            words.append(page[at:token.start()])
            if link:
                link_words.append(words[-1])
        at = token.end()
        closing, name, rest = token[2], (token[3] or "").lower(), token[4]
        if not name:
            continue
        inline = name in INLINE
        if name == "a" or not inline:
            link = name == "a" and not closing and skipped is None
        if not inline:
            end_line()
        elif skipped is None:
            if name == "br":
                words.append(" ")
            if closing or "=" not in rest:
                continue
        if closing:
            opened.end(name)
        else:
            opened.make_way(name)
            if name in MAIN and not main:
                skipped = None
        if skipped is not None and len(opened.names) <= skipped:
            skipped = None
        main = opened.last(*MAIN) + 1
        if not closing and name not in VOID:
            if skipped is None and _is_other(name, rest, main > 0):
                skipped = len(opened.names)
            if skipped is not None or not inline:
                opened.start(name)
                if name in MAIN:
                    main = len(opened.names)
    if skipped is None:
        words.append(page[at:])
    end_line()
    return lines, inside, linked


def main_text(page: str | None) -> str:
    """The article of a page, one line for each block; empty for null, empty or textless pages.

    The text reaches from the first surge to the last dive; without any surge,
    it is all text.  If article elements hold most of it, all their lines
    count, and no others.  Else those outside article elements do, without lists of links.
    """
    lines, inside, linked = _lines(page or "")
    links = [2 * n >= len(t) for t, n in zip(lines, linked)]
    lengths = [0 if link else len(t) for t, link in zip(lines, links)]
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lines))]
    surge = next((i for i, n in enumerate(sums) if n >= SURGE), 0)
    dive = next((i for i in range(len(sums), 0, -1) if sums[i - 1]), 0)
    in_articles = sum(n for n, i in zip(lengths[surge:dive], inside[surge:dive]) if i)
    if 2 * in_articles > sum(lengths[surge:dive]) or not dive:
        return "\n".join(t for i, t in zip(inside, lines) if i)
    # A line that is mostly a link is a paragraph if it is long and stands alone between others, else part of a list or a teaser.
    apart = [len(t) >= LINKED_PARAGRAPH and links[i - 1:i] == links[i + 1:i + 2] == [False] for i, t in enumerate(lines)]
    return "\n".join(lines[i] for i in range(surge, dive) if not inside[i] and (apart[i] or not links[i]))


def with_main_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """Add the main text of each page's ``html`` as column ``name``, in place of one of that name if there is one."""
    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(main_text)
    return pages.withColumn(name, extracted("html"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
