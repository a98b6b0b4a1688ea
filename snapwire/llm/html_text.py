"""Main text of web pages by line-block distribution.

Markup is stripped so that every block of a page becomes a line.  The lengths of the lines
that can hold an article, less their links, are summed over sliding windows; the article lies
between the line where these sums surge and the line where they dive for good.  An article
element without a surge, such as a teaser, is none where another has one.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from snapwire.llm.storage import read_table
from snapwire.llm.words import slices

WINDOW = 3
SURGE = 60
# Elements that hold no article text, and those whose content is no markup.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "template", "svg", "head",
         "noscript", "iframe", "object", "canvas", "audio", "video"}
RAW = {"script", "style", "textarea", "title", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Names in class, id and role that mark side matter, as whole words between hyphens, underscores or spaces.
# Those of the second group mean something else before most words (share-price), but not at the end or before a part of a page.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:(?:ad|ads|advert|advertisement|sponsor|sponsored|promo|nav|navbar|navigation|breadcrumb|breadcrumbs|"
    r"sidebar|footer|masthead|cookie|cookies|consent|popup|modal|newsletter|subscribe|signup|comments|disqus|respond|widget|"
    r"toolbar|pagination|contentinfo|complementary)(?:$|[\s_-])|"
    r"(?:banner|promotion|menu|notice|share|sharing|social|related|recommended|comment|search)(?:$|\s|[_-]+"
    r"(?:\d+|area|articles?|bar|block|body|box|buttons?|container|content|form|icons?|items?|links?|list|media|panel|posts?|"
    r"section|stories|text|thread|tools?|top|bottom|left|right|wrap|wrapper)(?:$|[\s_-])))", re.I)
# a quote delimits a value only after an equals sign
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)>|<[!?][^>]*>", re.S)
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class _Element(NamedTuple):
    """An element that is an article or whose names mark side matter."""

    parent: int
    tag: str
    marked: bool
    # the article element around it or itself, or else the main element
    within: str


def _blocks(page: str, elements: list[_Element]) -> Iterator[tuple[str, int, bool, int]]:
    """``(text, length, aside, element)`` of each block in page order.

    ``length`` is that of the text without links, but for links in headings.  ``aside`` is whether it lies in an element that holds no article text; ``element`` is the innermost one around it
    of ``elements``, which grow on the way, parents first.
    """
    elements.append(_Element(0, "", False, ""))
    open_tags: list[tuple[str, bool, int]] = []
    parts: list[str] = []
    links: list[str] = []
    aside, element, link = False, 0, False
    at = 0

    def block() -> Iterator[tuple[str, int, bool, int]]:
        text = " ".join(html.unescape("".join(parts)).split())
        linked = " ".join(html.unescape(" ".join(links)).split())
        parts.clear()
        links.clear()
        if text:
            yield text, max(0, len(text) - len(linked)), aside, element

    while match := _MARKUP.search(page, at):
        parts.append(page[at:match.start()])
        if link:
            links.append(parts[-1])
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            yield from block()
        if name == "a":
            link = not match[1] and "href" in match[3].lower() and not any(x[0] in HEADINGS for x in open_tags)
        elif name not in INLINE:
            link = link and not match[1]
        if match[1]:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == name:
                    if open_tags[k][1:] != (aside, element):
                        yield from block()
                    aside, element = open_tags[k][1:]
                    del open_tags[k:]
                    break
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not match[3].endswith("/"):
            names = " ".join(a or b or c for a, b, c in _NAMED.findall(match[3]))
            within = elements[element].within
            side = name in ASIDE and not (name == "header" and within)
            # an article within another is a comment on it or the like, and can be side matter
            whole = name in ("html", "body", "main") or name == "article" and within != "article"
            marked = bool(names and not whole and ASIDE_NAMES.search(names))
            if (side or marked) and not aside:
                yield from block()
            open_tags.append((name, aside, element))
            aside = aside or side
            if marked or name in ("article", "main"):
                tag = name if name in ("article", "main") else ""
                elements.append(_Element(element, tag, marked, within if within == "article" else tag or within))
                element = len(elements) - 1
    parts.append(page[at:])
    yield from block()


def _sums(lengths: list[int]) -> list[int]:
    """The sum of ``WINDOW`` lengths from each place on."""
    return [sum(lengths[k:k + WINDOW]) for k in range(len(lengths))]


def _lines(page: str) -> list[tuple[str, int, bool, bool]]:
    """``(text, length, aside, article)`` of each block in page order: whether it is side matter, and lies in an article.

    Layout wrappers have names like ``no-sidebar`` too: an element around the article, or with most of the text
    and no article beside it, is no side matter whatever its name.
    """
    elements: list[_Element] = []
    blocks = list(_blocks(page, elements))
    inside = [0] * len(elements)
    own: list[list[int]] = [[] for _ in elements]
    for text, length, aside, element in blocks:
        if not aside:
            inside[element] += len(text)
            own[element].append(length)
    # the text and the highest sum in each element, without marked ones within it
    plain, peak = inside[:], [max(_sums(lengths), default=0) for lengths in own]
    for k in range(len(elements) - 1, 0, -1):
        above = elements[k].parent
        inside[above] += inside[k]
        if not elements[k].marked:
            plain[above] += plain[k]
            peak[above] = max(peak[above], peak[k])
    article = max((k for k, x in enumerate(elements) if x.tag and not x.marked and plain[k]),
                  key=lambda k: (elements[k].tag == "article", peak[k], plain[k]), default=0)
    around, k = set(), article
    while k:
        around.add(k := elements[k].parent)
    # without an article element, all lies in the page itself
    part_of, side, top = [not article], [False], [0]
    for k, x in enumerate(elements[1:], 1):
        part_of.append(k == article or part_of[x.parent])
        wrapper = k in around or part_of[k] and 2 * inside[k] > inside[0]
        side.append(side[x.parent] or x.marked and not wrapper)
        top.append(k if x.tag and elements[x.parent].within != "article" else top[x.parent])
    surge = min(SURGE, peak[article])
    return [(text, length, aside or side[element], bool(elements[element].within) and peak[top[element]] >= surge)
            for text, length, aside, element in blocks]


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by one space; empty where there is none."""
    lines = [(text, length, article) for text, length, aside, article in _lines(page or "") if not aside]
    marked = [line for line in lines if line[2]]
    # in a page that marks its article any text is a surge, but links before and after the text are not
    lines = marked or lines
    lengths = [length for _, length, _ in lines]
    surge = 1 if marked else min(SURGE, max(lengths, default=0))
    if not any(lengths):
        return " ".join(text for text, _, _ in marked)
    first = next(k for k, total in enumerate(_sums(lengths)) if total >= surge and lengths[k])
    dive = next(k for k, total in enumerate(_sums(lengths[::-1])) if total >= surge and lengths[-1 - k])
    return " ".join(text for text, _, _ in lines[first:len(lines) - dive])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Every column of ``pages`` but ``html``, with ``text``, the page's article, and ``n_chars``, its code points.

    Null and empty pages, and pages without an article, have an empty text.  Columns named
    ``text`` or ``n_chars`` are replaced.
    """
    pages = pages.select(*(c for c in pages.columns if c not in ("html", "text", "n_chars")), "html")
    schema = pages.drop("html").schema.add("text", "string").add("n_chars", "long")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(page) for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 [*part.schema.names[:-1], "text", "n_chars"])

    return pages.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
