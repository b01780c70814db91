"""The article of an HTML page, found by classifying its blocks of text.

A page is read as a flat list of text blocks. Each has its number of words, the
share of them inside links, the same of its neighbours, and the kind of part it
stands in. A decision tree, grown on a small labelled table, says which blocks
belong to the article.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is no text of the page.
_SILENT = "script|style|title|textarea|select|template|noscript|svg|iframe|object|button"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)"
    rf"|<({_SILENT})(?=[\s/>]|\Z)[^>]*(?:(?<=/)>|>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<([/!?]?)(?:([a-z][a-z0-9:-]*)|(?<=[/!?]))((?>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|[^>]*(?:>|\Z))"
    r"|(<?[^<]*)",  # a bracket that opens nothing is text
    re.S | re.I,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_PARTS = frozenset(
    "address article aside datalist dialog div dl figure footer form header main menu nav ol option section table ul head".split()
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_WORDS = re.compile("[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z])")
# Elements and words in names that mark what surrounds an article.
_FURNITURE_ELEMENTS = frozenset("head nav aside footer form datalist dialog menu option".split())
_FURNITURE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments"
    " commentlist consent cookie cookies disclaimer disqus footer gdpr login menu modal nav navbar navigation"
    " newsletter notice notification overlay pager pagination popup promo promotion recommended related replies"
    " reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Of those, what an article may be part of in form, but never holds the page's own.
_FOREIGN_NAMES = frozenset("comment comments commentlist disqus recommended related replies reply respond".split())
# What a name may end in after the word that says what it stands for, and how names begin that only mention it.
_NAME_ENDS = frozenset(
    "area articles bar block body bottom box button buttons container content form group inner item items left link links list"
    " panel posts right row section slot stories text title top unit wrap wrapper".split()
)
_MENTIONS = frozenset("has hide is no not with without".split())
_ARTICLE_NAMES = frozenset("article articlebody content entry main post story".split())

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "part")
# Blocks with their features and, last, whether they belong to the article.
# part: 1 in a marked article, 0 on a page that marks none, -1 outside the marked one, -2 in furniture.
LABELLED_BLOCKS = """
1 1.0 0 0.0 1 1.0 -2 0
1 1.0 1 1.0 12 0.0 -2 0
3 1.0 2 1.0 4 1.0 -2 0
8 0.0 1 1.0 14 0.0 -2 0
45 0.0 60 0.0 30 0.0 -2 0
60 0.0 20 0.0 55 0.0 -2 0
35 0.1 80 0.0 25 0.2 -2 0
12 0.0 90 0.0 40 0.0 -2 0
5 0.0 40 0.0 5 0.0 -2 0
120 0.0 8 0.0 6 0.0 -2 0
9 0.0 3 1.0 60 0.0 1 1
1 0.0 80 0.0 2 0.0 1 1
2 0.0 1 0.0 70 0.0 1 1
14 0.0 8 0.0 120 0.0 1 1
70 0.0 14 0.0 65 0.0 1 1
200 0.05 70 0.0 8 0.0 1 1
40 0.3 60 0.0 50 0.1 1 1
6 0.4 50 0.0 45 0.0 1 1
25 0.0 120 0.0 0 0.0 1 1
4 0.0 0 0.0 0 0.0 1 1
12 1.0 40 0.0 9 1.0 1 1
3 1.0 4 1.0 5 1.0 1 1
7 0.9 60 0.0 8 1.0 1 1
30 0.9 25 1.0 28 0.9 1 1
10 0.0 5 1.0 9 0.0 -1 0
6 0.0 60 0.0 12 0.0 -1 0
40 0.0 7 0.0 35 0.1 -1 0
90 0.0 30 0.0 15 0.0 -1 0
2 1.0 3 1.0 40 0.0 -1 0
2 1.0 0 0.0 3 1.0 0 0
4 1.0 3 1.0 2 1.0 0 0
30 0.8 20 0.9 25 0.8 0 0
20 0.6 3 1.0 18 0.7 0 0
5 0.0 2 1.0 3 1.0 0 0
8 0.0 4 1.0 6 0.2 0 0
3 0.0 6 0.0 2 0.0 0 0
9 0.1 7 0.0 0 0.0 0 0
28 0.0 4 1.0 45 0.0 0 1
60 0.0 30 0.0 50 0.1 0 1
110 0.1 6 0.0 80 0.0 0 1
45 0.2 50 0.0 4 0.0 0 1
22 0.0 90 0.0 70 0.0 0 1
7 0.0 75 0.0 60 0.0 0 1
5 0.0 40 0.0 85 0.0 0 1
9 0.0 3 1.0 70 0.0 0 1
50 0.0 70 0.0 90 0.0 -2 0
10 0.0 5 0.0 80 0.0 -2 0
4 1.0 3 1.0 60 0.0 -2 0
12 0.0 30 0.0 66 0.0 -1 0
70 0.0 80 0.0 75 0.0 -1 0
15 0.0 2 1.0 90 0.0 -1 0
50 0.0 40 0.0 3 0.0 1 1
18 0.0 20 0.0 10 0.0 1 1
3 0.0 9 0.0 12 0.0 1 1
8 0.2 12 0.0 30 0.0 1 1
2 0.0 6 0.0 4 0.0 1 1
3 1.0 4 1.0 50 0.0 0 0
6 0.9 5 1.0 80 0.0 0 0
80 0.0 60 0.0 5 0.0 0 1
55 0.0 70 0.0 3 1.0 0 1
35 0.0 40 0.0 6 0.0 0 1
48 0.1 45 0.0 0 0.0 0 1
1 0.0 1 0.0 1 0.0 1 1
2 0.0 5 0.0 2 0.0 1 1
3 0.0 10 0.0 1 0.0 1 1
1 0.0 20 0.0 2 0.0 1 1
4 0.0 4 0.0 0 0.0 1 1
12 0.0 15 0.0 1 0.0 1 1
6 0.0 3 1.0 2 0.0 1 1
3 0.0 5 0.0 14 0.0 0 0
6 0.0 12 0.0 5 0.0 0 0
9 0.0 8 0.0 18 0.0 0 0
3 0.0 2 1.0 54 0.0 0 1
6 0.0 3 1.0 80 0.0 0 1
3 0.0 54 0.0 2 1.0 0 0
4 0.0 60 0.0 3 1.0 0 0
6 0.0 80 0.0 0 0.0 0 0
"""


@dataclass
class Block:
    """A run of text between the borders of block elements."""

    article: bool
    furniture: bool
    pieces: list[str] = field(default_factory=list)
    words: int = 0
    linked: int = 0


def _named_after(name: str) -> str:
    """The word that says what a class or id stands for; empty if it only mentions something."""
    words = [w.lower() for w in _NAME_WORDS.findall(name)]
    while len(words) > 1 and words[-1] in _NAME_ENDS:
        words.pop()
    return words[-1] if words and words[0] not in _MENTIONS else ""


def text_blocks(page: str) -> list[Block]:
    """The non-empty text blocks of a page in order."""
    blocks: list[Block] = []
    # Element, in an article, and in furniture: 1 by a wrapper's name, 2 by an element or a name that can't be meant otherwise.
    open_parts: list[tuple[str, bool, int]] = []
    article = linked = seen = False
    furniture, fresh = 0, True
    for token in _TOKEN.finditer(page):
        element, piece = token[3], token[5]
        if piece:
            if fresh:
                blocks.append(Block(article, furniture > 0))
                fresh = False
            blocks[-1].pieces.append(piece)
            words = len(piece.split())
            blocks[-1].words += words
            blocks[-1].linked += words * linked
            continue
        if not element:
            continue
        element = element.lower()
        if element == "a":
            linked = not token[2]
        if element == "br" and not fresh:
            blocks[-1].pieces.append(" ")
        if element in _INLINE or element == "br":
            continue
        fresh = True
        if element not in _PARTS:
            continue
        if token[2]:
            at = next((i for i in range(len(open_parts) - 1, -1, -1) if open_parts[i][0] == element), None)
            if at is not None:
                del open_parts[at:]
                linked = False
        elif not token[4].endswith("/>"):
            if element == "option" and open_parts and open_parts[-1][0] == element:
                # It ends the option before it, which needs no end tag.
                open_parts.pop()
                _, article, furniture = open_parts[-1] if open_parts else ("", False, 0)
            given = [name for found in _NAMES.findall(token[4]) for name in "".join(found).split()]
            names = set(map(_named_after, given))
            marked = element in ("article", "main") or any(w.lower() in _ARTICLE_NAMES for n in given for w in _NAME_WORDS.findall(n))
            surrounds = int(bool(names & _FURNITURE_NAMES))
            # A heading part belongs to the article it stands in or is named after.
            surrounds |= (element == "header" or "header" in names) and not (article or marked)
            if element in _FURNITURE_ELEMENTS or names & _FOREIGN_NAMES:
                surrounds = 2
            if element in ("article", "main") and not surrounds:
                # The page's own article isn't furniture because of how a part around it is called.
                furniture = 0 if furniture == 1 and not seen else furniture
                seen |= not furniture
            open_parts.append((element, article or marked and not surrounds, max(furniture, surrounds)))
        _, article, furniture = open_parts[-1] if open_parts else ("", False, 0)
    return [b for b in blocks if b.words]


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row of FEATURES for each block."""
    size = np.array([b.words for b in blocks], float)
    links = np.array([b.linked for b in blocks], float) / np.maximum(size, 1)
    inside = np.array([b.article for b in blocks], float)
    if inside.any():
        inside = 2 * inside - 1
    before, after = (lambda x: np.r_[0.0, x[:-1]]), (lambda x: np.r_[x[1:], 0.0])
    part = np.where([b.furniture for b in blocks], -2, inside)
    return np.column_stack([size, links, before(size), before(links), after(size), after(links), part])


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | bool:
    """A decision tree by Gini impurity: a label, or (feature, threshold, tree up to it, tree above it)."""
    if depth == 0 or labels.all() or not labels.any():
        return bool(2 * labels.sum() > len(labels))
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            best = min(best, (impurity, feature, float(threshold)))
    _, feature, threshold = best
    low = rows[:, feature] <= threshold
    if low.all() or not low.any():
        return bool(2 * labels.sum() > len(labels))
    return (feature, threshold, *(grow_tree(rows[part], labels[part], depth - 1) for part in (low, ~low)))


def classify(tree: tuple | bool, rows: np.ndarray) -> np.ndarray:
    """The tree's label of each row."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    feature, threshold, low, high = tree
    below = rows[:, feature] <= threshold
    return np.where(below, classify(low, rows), classify(high, rows))


@cache
def article_tree() -> tuple | bool:
    """The tree of LABELLED_BLOCKS."""
    table = np.array([line.split() for line in LABELLED_BLOCKS.split("\n") if line], float)
    return grow_tree(table[:, :-1], table[:, -1] == 1)


def extract(page: str | None) -> str:
    """The article's blocks joined by single spaces; empty if there are none.

    Character references are decoded and white space within a block becomes
    one space. A NULL page counts as empty; a page that breaks off keeps what
    it has.
    """
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    chosen = classify(article_tree(), block_features(blocks))
    texts = (" ".join(html.unescape("".join(b.pieces)).split()) for b, c in zip(blocks, chosen) if c)
    return " ".join(filter(None, texts))


def main_text(page: Column) -> Column:
    """The article of an HTML column as text."""

    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pages.map(extract)

    return run(page)
