"""Main text of web pages by line-block distribution.

A page's markup is stripped into lines, one for each block of text. Menus, adverts, forms
and the like are recognised by their element or by the names in its class, id or role, and
count as lines without text. Text lengths are then summed over sliding windows of lines:
the sums surge where the article begins and dive to nothing where it ends, and the text
between those two points around the peak is the article. Where a page marks its article
element, lines outside it count as empty too, so that the points fall on its edges.

Asides also stand in the middle of a text. Where text of the same parent element follows behind
them, the article goes on.

Names are also given to wrappers around the whole content. So a name says nothing about an
article or main element inside, nor about an element that holds most of the page's text. On
short pages an advert can be longer than the article, so that takes the heading or nearly all.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lines in a window. So many empty lines in a row end the article, unless its element goes on.
WINDOW = 3

# Elements whose text is never shown, or never part of an article.
HIDDEN = "script style noscript template svg math iframe object canvas textarea".split()
ASIDES = "head title nav header footer aside form button select dialog menu".split()
# Names in class, id or role that mark the same.
MARKS = (
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promoted promotion related replies reply search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget"
).split()
# Those of readers' words, which can be longer than the article.
REPLIES = "comment comments disqus replies reply".split()
# Words that go with them in names such as left-sidebar or related-posts. Other names, such as
# has-sidebar or share-price, say something else.
PLACES = (
    "area bar block bottom box button buttons center column container content group inner item items left link links list main "
    "module outer page panel post posts right section site sticky text top wrap wrapper"
).split()
INLINE = "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
VOID = "area base br col embed hr img input link meta param source track wbr".split()
# An open element of the first kind ends where one of the second kind begins.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}

# Quotes count only where they begin an attribute's value. No part gives back what it has read, and
# what the page leaves open ends with the page, so that the time grows with the page's length.
_REST = r"""(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+(?:>|\Z)|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)" + _REST + r"|</[^>]*+(?:>|\Z)|(?P<text>[^<]++|<)",
    re.IGNORECASE | re.DOTALL,
)
_HIDDEN_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+(?:>|\Z)|\Z", re.IGNORECASE) for name in HIDDEN}
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_INLINE, _VOID, _ASIDES, _MARKS, _REPLIES, _PLACES = map(frozenset, (INLINE, VOID, ASIDES, MARKS, REPLIES, PLACES))
_NAME_PARTS = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")
_OUTSIDE = ("", False, 0, 0, 0)


class Line(NamedTuple):
    """A block's text, empty for an aside, and where it stands.

    ``article`` numbers the article element around it, else 0; articles among readers'
    replies have negative numbers. Blocks are numbered in page order: ``parent`` is the one
    around the text's own block, 0 for the page's body. ``holder`` is the parent, or under
    the body the block itself, and ``end`` is the last block in it.
    """

    text: str
    article: int = 0
    parent: int = 0
    holder: int = 0
    end: int = 0


def main_texts(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``text_col``.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by line feeds in page order. Null, empty and textless pages give an
    empty text. Markup may be broken or cut off anywhere. Repeated rows are treated alike,
    an empty table stays empty, and a column of ``pages`` named ``text_col`` is replaced.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.withColumn(text_col, extract(F.coalesce(F.col(html_col), F.lit(""))))


def main_text(page: str | None) -> str:
    """The article of one page."""
    lines = page_lines(page or "")
    sizes: dict[int, int] = {}
    for line in lines:
        sizes[line.article] = sizes.get(line.article, 0) + len(line.text)
    marked = {k: v for k, v in sizes.items() if k and v}
    if marked:
        main = max(marked, key=lambda k: (k > 0, marked[k], -abs(k)))
        # Asides within the article are no gaps in it.
        lines = [Line(""), *[x for x in lines if x.article == main and x.text], Line("")]
    first, last = across_asides(lines, *text_span(np.array([len(x.text) for x in lines], np.int64)))
    return "\n".join(x.text for x in lines[first:last] if x.text)


def text_span(lengths: np.ndarray) -> tuple[int, int]:
    """Where the text around the peak surges, and where it dives: first line, line after the last."""
    if not lengths.any():
        return 0, 0
    sums = np.convolve(lengths, np.ones(WINDOW, np.int64))
    peak = int(sums.argmax())
    empty = np.flatnonzero(sums == 0)
    surge = empty[empty < peak].max(initial=-1) + 1
    dive = empty[empty > peak].min(initial=len(sums))
    # A window's sum stands at its last line, so the dive comes WINDOW - 1 lines late.
    return int(surge), int(min(dive, len(lengths)))


def across_asides(lines: list[Line], first: int, last: int) -> tuple[int, int]:
    """The span from ``first`` to before ``last``, carried on where its text continues behind asides."""
    inside = [i for i in range(first, last) if lines[i].text]
    if not inside:
        return first, last
    start, stop = inside[0], inside[-1]
    least = min(lines[i].holder for i in inside)
    most = max(lines[i].end for i in inside)
    for i in range(stop + 1, len(lines)):
        if lines[i].text:
            if i - stop > WINDOW and lines[i].parent != lines[stop].parent and lines[i].holder > most:
                break
            stop, least, most = i, min(least, lines[i].holder), max(most, lines[i].end)
    for i in range(start - 1, -1, -1):
        if lines[i].text:
            if start - i > WINDOW and lines[i].parent != lines[start].parent and lines[i].holder < least:
                break
            start, least = i, min(least, lines[i].holder)
    return start, stop + 1


def page_lines(page: str) -> list[Line]:
    """The lines of a page, one for each block of text."""
    lines: list[tuple[str, bool, int, int, int]] = []  # text, aside, article, name, block
    open_elements: list[tuple[str, bool, int, int, int]] = [_OUTSIDE]  # element, aside, article, name, block
    parents = [0]
    # Elements named like an aside, by number: the named one around each, and whether it holds replies or a heading.
    around, replies, headed = [0], [False], [False]
    pieces: list[str] = []
    articles = 0
    has_article = "<article" in page.lower()
    # Where the open elements of each name stand.
    places: dict[str, list[int]] = {}

    def close() -> str:
        name = open_elements.pop()[0]
        places[name].pop()
        return name

    def end_line() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            lines.append((text, *open_elements[-1][1:]))

    at = 0
    while token := _TOKEN.match(page, at):
        at = token.end()
        if token["text"]:
            pieces.append(token["text"])
            continue
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            pieces.append(" ")
        block = name not in _INLINE and name != "br"
        if token["end"]:
            if places.get(name):
                last = places[name][-1]
                if block or open_elements[last][1:4] != open_elements[last - 1][1:4]:
                    end_line()
                while close() != name:
                    pass
            elif block:
                end_line()
            continue
        if name in _HIDDEN_END:
            at = _HIDDEN_END[name].search(page, at).end()
            continue
        own_aside, marks = _is_aside(name, token["rest"]), _marks(name, token["rest"])
        if block or own_aside or marks:
            end_line()
        if name in _VOID:
            continue
        if block and (open_elements[-1][0] == "p" or name in _ENDS.get(open_elements[-1][0], ())):
            close()
        _, aside, article, named, number = open_elements[-1]
        aside = aside or own_aside
        if name in ("article", "main") and not aside and not article:
            if name == "article" or not has_article:
                articles += 1
                article = -articles if replies[named] else articles
            named = 0
        if marks:
            around.append(named)
            replies.append(replies[named] or not _REPLIES.isdisjoint(marks))
            headed.append(False)
            named = len(around) - 1
        headed[named] |= name == "h1"
        if block and name not in ("html", "body"):
            parents.append(number)
            number = len(parents) - 1
        places.setdefault(name, []).append(len(open_elements))
        open_elements.append((name, aside, article, named, number))
    end_line()
    left_out = _left_out(lines, around, replies, headed)
    ends = list(range(len(parents)))
    for k in range(len(parents) - 1, 0, -1):
        ends[parents[k]] = max(ends[parents[k]], ends[k])
    out = []
    for text, aside, article, named, number in lines:
        holder = parents[number] or number
        out.append(Line("" if aside or left_out[named] else text, article, parents[number], holder, ends[holder]))
    return out


def _left_out(lines: list[tuple[str, bool, int, int, int]], around: list[int], replies: list[bool], headed: list[bool]) -> list[bool]:
    """Which of the named elements are asides: those without most of the text, and replies to any text."""
    held = [0] * len(around)
    for text, aside, _, named, _ in lines:
        held[named] += 0 if aside else len(text)
    for k in range(len(around) - 1, 0, -1):
        held[around[k]] += held[k]
        headed[around[k]] |= headed[k]
    out = [False]
    for k in range(1, len(around)):
        most = held[k] == held[0] if replies[k] else held[k] > (0.5 if headed[k] else 0.9) * held[0]
        out.append(out[around[k]] or not most)
    return out


def _is_aside(name: str, attributes: str) -> bool:
    return name in _ASIDES or name == "article" and bool(re.search(r"\bcomment", attributes, re.IGNORECASE))


def _marks(name: str, attributes: str) -> set[str]:
    """What marks an element as an aside: its names that consist of MARKS and PLACES, with one of MARKS at least."""
    if name in ("html", "body", "article", "main") or "=" not in attributes:
        return set()
    found = set()
    for value in " ".join(x for named in _NAMED.findall(attributes) for x in named).split():
        parts = {x.lower() for x in _NAME_PARTS.split(value) if not x.isdigit()}
        if parts <= _MARKS | _PLACES:
            found |= parts & _MARKS
    return found
