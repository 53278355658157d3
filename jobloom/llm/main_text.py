"""Main text of web pages by line-block distribution.

Markup is stripped so that each text block becomes a line; what belongs to the
page and not to its article (menus, footers, adverts, forms, scripts) leaves
empty lines behind, unless the text goes on in the same container after it.  Text lengths are summed over a window sliding down the
lines.  Where the sum rises from nothing the text surges, where it falls back
to nothing it dives.  The article is the stretch with the most text and all
others whose lines are as dense with text outside links; where it lies in an
article element, only such stretches count.

Elements without a closing tag end where an enclosing one does, or where the
next paragraph, item or cell begins; a tag or quote without an end goes on to the
end of the page, as in a browser.  Time grows in proportion to the page, however
broken it is.  Class names mark adverts, menus and the like, but not where they
would take the running text from a page without an article element: what is left
must have a line at least a quarter as long as the longest otherwise.  Null and
empty pages give an empty text.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass
from html import unescape
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 3
#: Characters per line of running text.
DENSE = 80

_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>?",
                     re.S | re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*+)((?:"[^"]*+"?|'[^']*+'?|[^>"']++)*+)>?""")
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_ARTICLE = re.compile(r"<(?:article|main)\b", re.I)

INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub "
                   "sup time tt u var wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that may stand in a paragraph besides the inline ones.
IN_PARAGRAPH = frozenset("audio button canvas iframe map noscript object picture ruby select video".split())
#: What an element ends when it begins, within the same list, table or article.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
        "option": ("option",)}
#: Elements that hold text of the container around them.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption".split())
BOUNDS = ARTICLE | frozenset("ul ol menu dl table select".split())
PAGE_PARTS = frozenset("nav header footer aside form menu select button iframe dialog".split())
#: Class names, ids and roles that mark an element as a part of the page.
PAGE_WORDS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                       "disqus footer header menu modal nav navbar navigation newsletter notice popup promo related "
                       "share sharing sidebar social sponsored subscribe widget".split())


def is_page_part(name: str, attributes: str, by_class: bool = True) -> bool:
    if name in PAGE_PARTS:
        return True
    return by_class and name not in ("html", "body", "article", "main") and any(
        word in PAGE_WORDS for value in _NAME.findall(attributes) for word in value.strip("\"'").lower().split())


class Opened:
    """The open elements, with the places of each name, so that none is searched for."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.places: dict[str, list[int]] = {}
        #: Per element: the container it stands in, the one around that, and
        #: whether a paragraph, heading or the like lies between.
        self.homes: list[tuple[int, int, bool]] = [(0, 0, True)]
        self.serial = 0

    def last(self, names: Iterable[str]) -> int:
        """Where the innermost open element of these names is, or -1."""
        return max((self.places[name][-1] for name in names if self.places.get(name)), default=-1)

    def within(self, names: Iterable[str], bounds: Iterable[str]) -> int:
        """The same, or the end if one of ``bounds`` lies further in."""
        at = self.last(names)
        return at if at >= 0 and at >= self.last(bounds) else len(self.names)

    def open(self, name: str) -> None:
        inner, outer, blocked = self.homes[-1]
        self.serial += 1
        self.homes.append((inner, outer, blocked) if name in INLINE else (inner, outer, True) if name in TEXT_BLOCKS
                          else (self.serial, inner, name != "div"))
        self.places.setdefault(name, []).append(len(self.names))
        self.names.append(name)

    def keep(self, size: int) -> list[str]:
        """End all elements from a place on and return their names."""
        gone = self.names[size:]
        for name in reversed(gone):
            self.places[name].pop()
        del self.names[size:], self.homes[size + 1:]
        return gone

    def home(self) -> int:
        """The container whose text is being read; a ``div`` that holds text
        itself is a block of the container around it."""
        inner, outer, blocked = self.homes[-1]
        return inner if blocked else outer


@dataclass
class Line:
    """A text block, its characters outside links, and whether an article element holds it."""
    text: str = ""
    unlinked: int = 0
    inside: bool = False


def text_lines(html: str, by_class: bool = True) -> list[Line]:
    """The page's text blocks, one per line, with empty lines where the article
    may begin or end."""
    lines, block, at = [], [], 0
    linked, border, last = 0, False, None  # characters in links; a page part or article edge since the last line
    opened, skipped, inside = Opened(), None, 0  # open elements; place of the page part being skipped; articles open
    html = _UNSEEN.sub("", html)

    def close(gap: bool = False) -> None:
        nonlocal linked, border, last
        text = " ".join(unescape("".join(block)).split())
        block.clear()
        if text:
            home = opened.home()
            if border and home != last:
                lines.extend([Line()] * WINDOW)
            lines.append(Line(text, max(0, len(text) - linked), inside > 0))
            border, last = False, home
        linked = 0
        border = border or gap and not inside

    for tag in _TAG.finditer(html):
        end, name = tag[1] == "/", tag[2].lower()
        if skipped is None:
            block.append(html[at:tag.start()])
            if opened.places.get("a"):
                linked += len(block[-1])
            if name not in INLINE:
                close()
        at = tag.end()
        if name in VOID or tag[3].endswith("/"):
            continue
        if end:
            keep = opened.within((name,), () if name in ARTICLE or name in ("body", "html") else ARTICLE)
        else:
            keep = opened.within(ENDS[name], BOUNDS) if name in ENDS else len(opened.names)
            if name not in INLINE and name not in IN_PARAGRAPH:
                keep = min(keep, opened.within(("p",), BOUNDS))
        left = sum(x in ARTICLE for x in opened.keep(keep))
        if skipped is not None and (keep <= skipped or name in ARTICLE and not end and not inside):
            skipped = None
        if left:
            inside -= left
            close(gap=True)
        if end:
            continue
        opened.open(name)
        if skipped is None and name in ARTICLE:
            close(gap=True)
            inside += 1
        elif skipped is None and is_page_part(name, tag[3], by_class):
            close(gap=True)
            skipped = len(opened.names) - 1
        elif name in ARTICLE:
            inside += 1
    if skipped is None:
        block.append(html[at:])
    close()
    return lines


def main_text(html: str | None) -> str:
    html = html or ""
    text = article_text(text_lines(html))
    if not _ARTICLE.search(html):
        whole = article_text(text_lines(html, by_class=False))
        longest = lambda t: max(map(len, t.split("\n")))
        if 4 * longest(text) < longest(whole):
            return whole
    return text


def density(stretch: list[Line]) -> float:
    """Characters outside links of the line that an average character stands in."""
    return sum(len(line.text) * line.unlinked for line in stretch) / sum(len(line.text) for line in stretch)


def article_text(lines: list[Line]) -> str:
    if not lines:
        return ""
    length = np.array([len(line.text) for line in lines] + [0] * WINDOW)
    sums = np.convolve(length, np.ones(WINDOW, int))[WINDOW - 1:len(length)]
    full = np.concatenate([[False], sums > 0, [False]])
    surges = np.flatnonzero(~full[:-1] & full[1:])
    dives = np.flatnonzero(full[:-1] & ~full[1:])
    stretches = [[line for line in lines[a:b] if line.text] for a, b in zip(surges, dives)]
    main = max(stretches, key=lambda stretch: sum(len(line.text) for line in stretch))
    least = min(DENSE, density(main) / 2)
    return "\n".join(line.text for stretch in stretches for line in stretch
                     if stretch is main or density(stretch) >= least and stretch[0].inside >= main[0].inside)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages`` (``page_id, url, html``)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"),
                 pa.array([main_text(html.as_py()) for html in batch.column("html")], pa.string())],
                names=["page_id", "url", "text"])

    keys = pages.select("page_id", "url")
    return pages.select("page_id", "url", "html").mapInArrow(run, keys.schema.add("text", "string"))
