"""The main text of web pages: the best contiguous stretch of words and tags.

A page is read as a row of words and tags. Plain words add to the score of a
stretch, link words add little, tags take away; one scan finds the stretch of
highest score. The weights come from pages that mark their article themselves
(``<article>`` or ``<main>``): how much more often a kind of word or tag stands
inside than outside. On such pages words outside the mark count against a stretch.

Menus, page headers, footers, sidebars, notices, adverts, forms, scripts and
reader comments are left out wherever they stand, also within the stretch.
They are known by their element, role, or the words in their class and id.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About how many pages the weights are fitted on.
FITTED_PAGES = 5000

# Elements that are never part of an article.
LEFT_OUT = set("head title script style template noscript nav footer aside form fieldset button select textarea menu dialog "
               "iframe object svg canvas audio video".split())
LEFT_OUT_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
# Words in a class or id that mark what isn't article text.
LEFT_OUT_WORDS = set("ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies "
                     "consent gdpr notice notices newsletter subscribe subscription signup login popup modal overlay nav navbar navigation "
                     "menu breadcrumb breadcrumbs sidebar footer masthead related recommended share sharing social widget pagination "
                     "pager toolbar search".split())
COMMENT_WORDS = set("comment comments commentlist respond replies disqus".split())
# A class such as "has-sidebar" tells something about the page around, "article-header" is part of the article.
LAYOUT_WORDS = set("has with no without".split())
ARTICLE_WORDS = set("article post entry content story title".split())

BLOCKS = set("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
             "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary "
             "table tbody td tfoot th thead title tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open <p>, list item or table cell, and those that shield an outer one from it.
ENDS_P = BLOCKS - set("body caption html li dd dt option optgroup tbody td tfoot th thead tr legend summary title".split())
ITEMS, LISTS = {"li", "dd", "dt"}, {"ul", "ol", "dl", "menu", "dir"}
CELLS = {"td", "th"}
SHIELDS_P = {"td", "th", "caption", "button", "object"}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    rf"|<(?P<raw>script|style|title|textarea|iframe|noscript)(?=[\s/>]){_ATTRIBUTES}(?:>|\Z).*?(?:</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.I | re.S)
_NAMED = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_NAME_PARTS = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")
_WIDE = re.compile("[⺀-퟿豈-﫿]")


class Piece(NamedTuple):
    """A tag or a run of text. ``kind``: tag name, ``#text`` or ``#link``; ``inside``: 2 in an article, 1 in main, else 0."""

    kind: str
    text: str
    block: int
    inside: int
    left_out: bool


class _Open(NamedTuple):
    """An open element and what holds below it; ``p``, ``item`` and ``cell``: depth of the one a new block may end."""

    name: str
    inside: int
    link: bool
    left_out: str
    p: int
    item: int
    cell: int


def _unwanted(name: str, attributes: str, inside: int) -> str:
    """Why an element is left out: its element, its name, reader comments; empty if it stays."""
    if name in LEFT_OUT or (name == "header" and not inside):
        return "element"
    if not attributes or name in ("html", "body", "main"):
        return ""
    for key, value in _NAMED.findall(attributes):
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or (key == "aria-hidden" and value.lower() == "true"):
            return "name"
        if key == "role" and value.lower() in LEFT_OUT_ROLES:
            return "name"
        for label in value.split() if key in ("class", "id") else ():
            words = [w.lower() for w in _NAME_PARTS.split(label) if w]
            if not words or words[0] in LAYOUT_WORDS:
                continue
            if not COMMENT_WORDS.isdisjoint(words):
                return "comments"
            if name != "article" and not LEFT_OUT_WORDS.isdisjoint(words):
                return "name"
            if "header" in words and not inside and ARTICLE_WORDS.isdisjoint(words):
                return "name"
    return ""


def read_page(page: str) -> list[Piece]:
    """The tags and texts of a page in order; unclosed and misplaced tags are taken as browsers do."""
    pieces, block, seen_article = [], 0, False
    stack = [_Open("", 0, False, "", 0, 0, 0)]
    opened = Counter()

    def close(depth: int) -> None:
        for element in stack[depth:]:
            opened[element.name] -= 1
        del stack[depth:]

    def add_text(text: str) -> None:
        if text:
            top = stack[-1]
            pieces.append(Piece("#link" if top.link else "#text", html.unescape(text), block, top.inside, bool(top.left_out)))

    at = 0
    for found in _MARKUP.finditer(page):
        add_text(page[at : found.start()])
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            add_text(" ")
        if name in BLOCKS:
            block += 1
        if found["end"]:
            if opened[name] > 0:
                depth = len(stack) - 1
                while stack[depth].name != name:
                    depth -= 1
                close(depth)
        elif name not in VOID:
            ended = (stack[-1].p if name in ENDS_P else stack[-1].item if name in ITEMS
                     else stack[-1].cell if name in CELLS or name == "tr" else 0)
            if ended:
                close(ended)
            top = stack[-1]
            why = _unwanted(name, found["attributes"], top.inside)
            is_mark = name in ("article", "main") and why != "comments"
            # An article within something left out by its name, or never closed, is an article all the same.
            outer = "" if is_mark and not seen_article and top.left_out != "comments" else top.left_out
            seen_article |= is_mark
            if name in BLOCKS or name == "a" or why or outer:
                depth = len(stack)
                stack.append(_Open(
                    name, max(top.inside, is_mark * (2 if name == "article" else 1)), top.link or name == "a", outer or why,
                    depth if name == "p" else 0 if name in SHIELDS_P else top.p,
                    depth if name in ITEMS else 0 if name in LISTS else top.item,
                    depth if name in CELLS else 0 if name == "table" else top.cell))
                opened[name] += 1
        top = stack[-1]
        pieces.append(Piece(name if name in BLOCKS else "#inline", "", block, top.inside, bool(top.left_out)))
    add_text(page[at:])
    return pieces


def _size(text: str) -> int:
    """Words in a text; two letters of a script without spaces make one."""
    return len(text.split()) + (0 if text.isascii() else len(_WIDE.findall(text)) // 2)


def count_kinds(page: str) -> Counter:
    """How often each kind of word and tag stands inside and outside the marked article; nothing without a mark."""
    pieces, counts = read_page(page), Counter()
    mark = max((p.inside for p in pieces if p.text), default=0)
    for p in pieces if mark else ():
        counts[p.kind, p.inside == mark] += _size(p.text) if p.text else 1
    return counts


def weights(counts: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Score of one word or tag of each kind: log odds of standing inside; words never below zero, tags never above."""
    prior = {("#text", True): 20, ("#link", False): 3}
    scores = {}
    for kind in BLOCKS | {"#inline", "#text", "#link"}:
        inside, outside = (counts.get((kind, side), 0) + prior.get((kind, side), 1) for side in (True, False))
        odds = math.log(inside / outside)
        scores[kind] = min(max(odds, 0.5 if kind == "#text" else 0.0), 3.0) if kind in ("#text", "#link") else max(min(odds, -0.05), -3.0)
    return scores


def main_text(page: str | None, scores: dict[str, float]) -> str:
    """The article of a page, one line for each block; empty if the page has no words."""
    pieces = [p for p in read_page(page or "") if not p.left_out]
    mark = max((p.inside for p in pieces if p.text and not p.text.isspace()), default=0)
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    for k, p in enumerate(pieces):
        size = _size(p.text) if p.text else 1
        total += size * (scores[p.kind] if p.inside == mark or not p.text else -3.0)
        if total < 0:
            total, start = 0.0, k + 1
        elif total >= best and size:
            best, best_range = total, (start, k + 1)
    lines, block = [], None
    for p in pieces[slice(*best_range)]:
        if p.text:
            if p.block != block:
                lines.append([])
                block = p.block
            lines[-1].append(p.text)
    return "\n".join(filter(None, (" ".join("".join(line).split()) for line in lines)))


def fit_weights(pages: DataFrame, page: str = "html", fitted_pages: int = FITTED_PAGES) -> dict[str, float]:
    """Weights from about ``fitted_pages`` of the ``pages`` that mark their article, chosen by a hash of their text."""
    marked = pages.select(F.col(f"`{page}`").alias("page")).where(F.regexp_like("page", F.lit("(?i)<(article|main)[ >]")))
    share = min(1.0, fitted_pages / max(pages.count(), 1))

    def count(batches):
        total = Counter()
        for batch in batches:
            for cell in batch.column(0):
                total.update(count_kinds(cell.as_py()))
        rows = [(kind, inside, n) for (kind, inside), n in total.items()]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(
            zip(*rows) if rows else ((), (), ()), (pa.string(), pa.bool_(), pa.int64()))], ["kind", "inside", "n"])

    chosen = marked if share == 1 else marked.where(F.pmod(F.xxhash64("page"), F.lit(1_000_000)) < int(share * 1_000_000))
    counts = chosen.mapInArrow(count, "kind string, inside boolean, n long").groupBy("kind", "inside").agg(F.sum("n").alias("n"))
    return weights({(r["kind"], r["inside"]): r["n"] for r in counts.collect()})  # two rows for each kind of element


def extract(pages: DataFrame, page: str = "html", scores: dict[str, float] | None = None) -> DataFrame:
    """``pages`` with ``text`` (the article; empty if there is none) and ``n_chars`` in place of the page source.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined in page order by a line feed. A null page has
    an empty text. Rows are kept one for one, repeated ones too; input columns
    named ``text`` or ``n_chars`` are replaced. Without ``scores`` they are
    fitted on the pages themselves; if none marks its article, plain words
    score and all tags cost little.
    """
    scores = scores or fit_weights(pages, page)

    @F.pandas_udf("string")
    def article(column):
        return column.map(lambda source: main_text(source, scores))

    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("text", "n_chars", page.lower())]
    return (pages.select(*kept, article(F.col(f"`{page}`")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
