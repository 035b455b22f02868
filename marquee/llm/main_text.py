"""The main text of web pages, found by tag-path ratios.

A page is read as a sequence of text blocks, each with the path of block elements that leads to
it. Blocks on the same path share its statistics: how much text and how much punctuation a block
there holds on average. Smoothed along the page and multiplied, these ratios tell running text
from navigation; paths above a threshold mark the elements that hold the content, and everything
inside those elements is the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+)>|<[!?][^>]*>", re.S)
HINT = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？؟]")

#: Elements whose text is never part of an article.
DROPPED = frozenset(
    "aside button canvas dialog footer form head header iframe menu nav noscript object script select style svg "
    "template textarea title".split()
)
RAW = frozenset("script style textarea title".split())  # markup inside them is text
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; they neither end a block nor belong to a path.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr br".split()
)
#: Elements that hold text inside an article; their parents hold the article.
TEXTUAL = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr ul".split()
)
#: Words in a class, id or role that mark an element as something beside the article.
BESIDE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer "
    "header menu modal nav navbar navigation newsletter notice popup promo promoted related share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)


#: First words of a class that tells how a page is laid out, as in ``no-sidebar`` or ``with-comments``.
LAYOUT = frozenset("has have hide is layout no not page show single with without".split())
#: Elements that hold a whole page or article, whatever their class says.
WHOLE = frozenset("article body html main".split())


def is_beside(tag: str, attributes: str) -> bool:
    """Whether a class, id or role marks an element as something beside the article."""
    if tag in WHOLE:
        return False
    names = (name for match in HINT.finditer(attributes) for name in next(filter(None, match.groups()), "").lower().split())
    words = (re.split(r"[^a-z]+", name) for name in names)
    return any(some[0] not in LAYOUT and not BESIDE.isdisjoint(some) for some in words)


class Paths:
    """Tag paths by number, parents first; path 0 is the page itself."""

    def __init__(self):
        self.known: dict[tuple[int, str], int] = {}
        self.parents, self.tags = [0], [""]

    def below(self, parent: int, tag: str) -> int:
        path = self.known.setdefault((parent, tag), len(self.tags))
        if path == len(self.tags):
            self.parents.append(parent)
            self.tags.append(tag)
        return path

    def container(self, path: int) -> int:
        """The nearest path that is not that of an element for text."""
        while self.tags[path] in TEXTUAL:
            path = self.parents[path]
        return path

    def within(self, holders: set[int]) -> list[bool]:
        """Whether each path is one of the ``holders`` or below one."""
        inside = [0 in holders]
        for path in range(1, len(self.tags)):
            inside.append(path in holders or inside[self.parents[path]])
        return inside


def text_blocks(page: str, paths: Paths) -> list[tuple[int, str]]:
    """Blocks of text in page order with their paths, without elements beside the article."""
    blocks: list[tuple[int, str]] = []
    stack: list[tuple[str, bool, int]] = []  # open block elements; whether text in them is dropped; their paths
    open_tags: Counter[str] = Counter()
    path = 0
    pieces: list[str] = []
    at, size = 0, len(page)

    def close() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                blocks.append((path, text))
            pieces.clear()

    def leave(level: int) -> None:
        open_tags.subtract(tag for tag, *_ in stack[level:])
        del stack[level:]

    while at < size:
        match = TOKEN.search(page, at)
        dropped = bool(stack) and stack[-1][1]
        if not dropped:
            pieces.append(page[at : match.start() if match else size])
        if not match:
            break
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag in INLINE and not is_beside(tag, match[3]):
            if tag == "br" and not dropped:
                pieces.append(" ")
            continue
        close()
        if match[1]:
            if open_tags[tag]:
                leave(next(k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag))
        elif tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else size
        elif tag not in VOID and tag not in INLINE:
            if stack and stack[-1][0] == "p":  # a block element ends an open paragraph
                leave(-1)
            elif stack and tag in ("li", "dt", "dd", "tr", "td", "th") and stack[-1][0] == tag:
                leave(-1)
            _, within_dropped, above = stack[-1] if stack else ("", False, 0)
            stack.append((tag, within_dropped or tag in DROPPED or is_beside(tag, match[3]), paths.below(above, tag)))
            open_tags[tag] += 1
        path = stack[-1][2] if stack else 0
    close()
    return blocks


def smooth(values: np.ndarray) -> np.ndarray:
    """Each value averaged with its neighbours; the ends count for their missing neighbours."""
    padded = np.concatenate([values[:1], values, values[-1:]])
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4


def main_text(page: str | None, threshold: float = 0.5) -> str:
    """The article of a page: its blocks in page order, two line breaks between them.

    Character references are decoded and white space inside a block becomes one space. A path is
    content if its smoothed, fused ratio reaches ``threshold`` times the mean over all text. No
    page, or one without text outside dropped elements, gives an empty text.
    """
    paths = Paths()
    blocks = text_blocks(page or "", paths)
    if not blocks:
        return ""
    of = np.array([p for p, _ in blocks])
    chars = np.array([len(t) for _, t in blocks], float)
    marks = np.array([len(PUNCTUATION.findall(t)) for _, t in blocks], float)
    number = np.maximum(np.bincount(of), 1)
    text_ratio = smooth((np.bincount(of, chars) / number)[of])
    mark_ratio = smooth((np.bincount(of, marks) / number)[of])
    fused = np.bincount(of, text_ratio * (1 + mark_ratio)) / number
    content = fused >= threshold * np.average(fused[of], weights=chars)
    inside = paths.within({paths.container(p) for p in set(of.tolist()) if content[p]})
    return "\n\n".join(t for p, t in blocks if inside[p])


def extracted_text(page: Column) -> Column:
    """``main_text`` of a column of pages."""

    @pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(page)
