"""The main text of web pages, by the distribution of text over lines.

Markup is stripped into lines, one for each block.  The lengths of a few neighbouring lines
are summed in a sliding window; the main text starts where the sum surges and ends where it
dives to nothing.  Link texts count no length, so menus stay flat.  A dive inside the element
that holds the main text, such as a list of links, does not end it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3
# Characters in a window that make a surge; pages with less text take their fullest window.
SURGE = 80

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>"']|"[^"]*"|'[^']*')*/>"""
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|select)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""", re.S | re.I)
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup "
                    "time tt u var wbr del ins img".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that never hold main text, and words in class, id or role that mark others.
_ASIDE = frozenset("nav header footer aside button menu dialog".split())
_ARTICLE = frozenset("article main".split())
# Elements that divide a page, rather than a text.
_BOXES = frozenset("article body div form main section td".split())
_NAMED = re.compile(
    r"""(?:class|id|role)\s*=\s*["']?(?:[^"'>]*[\s_-])?(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|"""
    r"""disclaimer|footer|header|menu|nav\w*|newsletter|notice|popup|promo\w*|related|share|sidebar|social|"""
    r"""sponsor\w*|subscribe|toolbar|widget)(?![a-z])""", re.I)
_REPLY = re.compile(r"""(?:class|id|role)\s*=\s*["']?(?:[^"'>]*[\s_-])?comments?(?![a-z])""", re.I)
_CLOSING = re.compile(r"</([a-z][^\s/>]*)", re.I)


@dataclass(slots=True)
class Line:
    """A block's text, its characters that are not in links, and where it stands."""
    text: str
    size: int
    box: int
    in_article: bool


@dataclass(slots=True)
class _Named:
    """An element that may be an aside: its lines, and whether it holds an article."""
    first: int
    in_link: bool
    end: int | None = None
    holds_article: bool = False


def lines_of(html: str) -> list[Line]:
    """The page's blocks outside asides.

    Forms, and elements whose class or id names an aside, can also wrap the whole page.  Such an
    element stays if it holds an article or main element, or the page's fullest window.  Beside an
    article, it must also hold a surge's characters and more than all articles, since a notice
    can be fuller than a short article.  A reader's comment is no article.
    """
    lines: list[Line] = []
    parts: list[str] = []
    plain: list[str] = []
    skipped, depth, in_link, at, articles = "", 0, False, 0, 0
    last_closing = {m[1].lower(): m.start() for m in _CLOSING.finditer(html)}
    # Open elements by tag name; of those that may be asides, also the order in which they opened.
    open_tags: dict[str, list[_Named | str | None]] = {}
    opened: list[_Named] = []
    named: list[_Named] = []
    boxes, n_boxes = [("", 0)], 0

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text or not lines or lines[-1].text:
            size = len(" ".join(unescape("".join(plain)).split()))
            lines.append(Line(text, size, boxes[-1][1], articles > 0))
        parts.clear()
        plain.clear()

    def add(text: str) -> None:
        if text and not skipped:
            parts.append(text)
            if not in_link:
                plain.append(text)

    def close(element: _Named | None) -> None:
        """End an element and those still open in it; None ends all."""
        while opened:
            inner = opened.pop()
            inner.end = len(lines)
            if opened:
                opened[-1].holds_article |= inner.holds_article
            if inner is element:
                return

    for tag in _TAG.finditer(html):
        add(html[at: tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        closing = bool(tag[2])
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
                if not depth:
                    skipped = ""
            continue
        if name == "a":
            in_link = not closing
        if name in _INLINE:
            continue
        flush()
        if name in _VOID:
            continue
        if closing:
            found = open_tags[name].pop() if open_tags.get(name) else ""
            if found != "" and name in _BOXES:
                while boxes.pop()[0] != name:
                    pass
            if found == "article":
                articles -= 1
            elif isinstance(found, _Named) and found.end is None:
                close(found)
                in_link = found.in_link
            continue
        element = None
        if name in _ARTICLE and not _REPLY.search(tag[4]):
            articles += 1
            element = "article"
            if opened:
                opened[-1].holds_article = True
        elif name not in ("html", "body") and last_closing.get(name, -1) >= at:
            if name in _ASIDE:
                skipped, depth = name, 1
                continue
            if name == "form" or _NAMED.search(tag[4]):
                element = _Named(len(lines), in_link)
                opened.append(element)
                named.append(element)
        open_tags.setdefault(name, []).append(element)
        if name in _BOXES:
            n_boxes += 1
            boxes.append((name, n_boxes))
    add(html[at:])
    flush()
    close(None)
    if not named:
        return lines
    sums = _window_sums(lines)
    fullest = sums.index(max(sums))
    peak = max(range(fullest, min(fullest + WINDOW_LINES, len(lines))), key=lambda i: lines[i].size)
    before = [0, *accumulate(line.size for line in lines)]
    in_articles = sum(line.size for line in lines if line.in_article)
    least = max(SURGE, in_articles + 1) if in_articles else 0
    gone, reached = [False] * len(lines), 0
    for element in named:
        first, end = element.first, element.end
        if not element.holds_article and not (first <= peak < end and before[end] - before[first] >= least):
            first = max(first, reached)
            gone[first:end] = [True] * max(end - first, 0)
            reached = max(reached, end)
    kept: list[Line] = []
    for line, is_gone in zip(lines, gone):
        if not is_gone and (line.text or not kept or kept[-1].text):
            kept.append(line)
    return kept


def _window_sums(lines: list[Line]) -> list[int]:
    return [sum(line.size for line in lines[i: i + WINDOW_LINES]) for i in range(len(lines))]


def main_text(html: str | None) -> str:
    """The text between surges and dives, its blocks joined by one space; empty if there is none.

    An article or main element with a surge is kept whole.  Elsewhere a short text after a dive,
    and the links before it, belong to the main text if they stand in the same element.
    """
    lines = lines_of(html or "")
    sums = _window_sums(lines)
    surge = min(SURGE, max(sums, default=0))
    if not surge:
        return ""
    keep = [False] * len(lines)
    home: set[int] = set()  # elements with a surge before
    whole, start, kept_to, last_boxes = False, 0, 0, set()
    for i, total in enumerate([*sums, 0]):
        if total:
            continue
        run, start = range(start, i), i + 1
        filled = [lines[k] for k in run if lines[k].size]
        boxes = {line.box for line in filled}
        full = max((sums[k] for k in run), default=0) >= surge
        if not full and not boxes & home:
            continue
        if full:
            home |= boxes
            whole |= any(line.in_article for line in filled)
        first = kept_to if boxes & last_boxes else run.start
        keep[first:i] = [True] * (i - first)
        kept_to, last_boxes = i, boxes
    return " ".join(line.text for line, wanted in zip(lines, keep) if line.text and (wanted or whole and line.in_article))


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with its html column replaced by the main text and ``n_chars``, its code points.

    Null and empty pages give an empty text.  Whole pages are read, repeated rows stay, and an
    empty table gives an empty result.  Columns already named like a new one are replaced.
    """
    others = [c for c in pages.columns if c not in (html_col, text_col, "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(len(others))], pa.string())
            sizes = pa.array([len(t.as_py()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts, sizes], names=[*others, text_col, "n_chars"])

    schema = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in others)
    return pages.select(*[F.col(f"`{c}`") for c in others], F.col(html_col)).mapInArrow(
        run, f"{schema}`{text_col}` string, n_chars long")
