"""The main text of web pages by tree scoring.

Every paragraph earns points for its length and its commas and passes them up: all to its
parent, half to the grandparent, a third to the one above. A container loses points in
proportion to the share of its text that stands in links. The best container is kept, with the
siblings that look like more of the same. Menus, footers, forms, adverts, notices and reader
comments are left out before the scoring, by element and by the words in class and id. Names can
mislead and some pages stand in one form as a whole, so forms and named containers with many
unlinked paragraphs are scored like any other.

A page is read once, from start to end, into flat lists (parents come before their children), so
broken nesting, missing end tags and very deep trees cost nothing extra.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.llm import tables as T

_TOKEN = re.compile(r"<(?:(?P<comment>!--)|(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)"
                    r"(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*+)>|[!?/][^>]*>)")
_NAMES = re.compile(r"(?:^|\s)(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr label".split())
SKIPPED = frozenset("head nav footer aside button select dialog menu svg canvas object video audio map datalist".split()) | RAW
FORMS = frozenset(("form", "fieldset"))
#: Start tags that end an open element, and where the search for it stops.
ENDS = {"li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
        "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
        "option": (("option",), ("select",))}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements whose text counts for the element around them.
PARAGRAPHS = HEADINGS | frozenset(("p", "li", "pre", "blockquote", "dt", "dd", "td", "th", "tr", "figcaption", "ul", "ol"))
#: Inside an article, ids of these are often made from a heading ("related-work") and say nothing.
ANCHORS = frozenset("section p pre blockquote dt dd tr td th figcaption".split())
READERS = frozenset("comment comments disqus replies reply respond".split())
#: A paragraph of running text has so many characters, and a container of text so many paragraphs.
LONG, MANY = 80, 3
UNLIKELY = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                     "cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination "
                     "popup promo promoted recommended related replies reply respond rss share sharing sidebar social sponsor "
                     "sponsored subscribe toolbar widget".split())
LIKELY = frozenset("article body content entry main post story text".split())


def _judged(tag: str, attributes: str, above: str, in_article: bool) -> tuple[bool, frozenset[str]]:
    """Whether an element is hidden, and the words in its names that speak against it."""
    words, ids = set(), set()
    for name, *values in _NAMES.findall(attributes):
        name, value = name.lower(), next(filter(None, values), "")
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True, frozenset()
        if name == "style":
            if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                return True, frozenset()
        else:
            (ids if name == "id" else words).update(w.lower() for w in _WORD.findall(unescape(value)))
    if not (above in HEADINGS or in_article and (tag in ANCHORS or "section" in words)):
        words |= ids
    if words & LIKELY or tag in HEADINGS or tag in ("html", "body", "article", "main"):
        return False, frozenset()
    return False, UNLIKELY & words


class _Page:
    """Elements and text blocks of one page, in page order."""

    def __init__(self, html: str):
        self.tag, self.parent, self.left_out, self.in_article = ["#page"], [-1], [False], [False]
        self.doubted: dict[int, frozenset[str]] = {}  # forms and containers with telling names
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.open = [0]
        self.depths: dict[str, list[int]] = defaultdict(list)  # of the open elements, by tag
        self.block = [0]  # the nearest element around or at each one that isn't inline
        self.parts: list[str] = []
        self.linked = 0
        self._read(html)
        self._flush()

    def _flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append((self.block[self.open[-1]], text, min(self.linked, len(text))))
            self.parts.clear()
            self.linked = 0

    def _text(self, text: str) -> None:
        if text and not self.left_out[self.open[-1]]:
            text = unescape(text) if "&" in text else text
            self.parts.append(text)
            if self.depths["a"]:
                self.linked += len(text)

    def _close(self, tags, stops=()) -> None:
        """Close the innermost open element with one of ``tags``, unless one of ``stops`` is nearer."""
        depth = self._deepest(tags)
        if depth and depth >= self._deepest(stops):
            for at in self.open[depth:]:
                self.depths[self.tag[at]].pop()
            del self.open[depth:]

    def _deepest(self, tags) -> int:
        """Depth of the innermost open element with one of ``tags``; 0 if there is none."""
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)

    def _read(self, html: str) -> None:
        at = 0
        while token := _TOKEN.search(html, at):
            self._text(html[at:token.start()])
            at = token.end()
            if token["comment"]:
                at = end + 3 if (end := html.find("-->", token.start() + 2)) >= 0 else len(html)
                continue
            if not token["tag"]:
                continue
            tag = token["tag"].lower()
            if tag not in INLINE and tag != "br":
                self._flush()
            elif tag == "br":
                self._text(" ")
            if token["end"]:
                self._close((tag,))
                continue
            if tag in VOID:
                continue
            if tag in ENDS:
                self._close(*ENDS[tag])
            elif tag not in INLINE:
                self._close(("p",), ("table", "td", "th", "li", "div", "section", "article", "body", "button"))
            above = self.open[-1]
            self.tag.append(tag)
            self.parent.append(above)
            self.block.append(self.block[above] if tag in INLINE else len(self.tag) - 1)
            hidden, against = False, frozenset()
            if token["attributes"].strip():
                hidden, against = _judged(tag, token["attributes"], self.tag[above], self.in_article[above])
            if tag in FORMS or against and tag not in INLINE:
                self.doubted[len(self.tag) - 1] = against
                against = frozenset()
            self.in_article.append(self.in_article[above] or tag in ("article", "main"))
            self.left_out.append(self.left_out[above] or tag in SKIPPED or (tag == "header" and not self.depths["article"])
                                 or hidden or bool(against))
            if tag in RAW:
                end = re.compile(f"</{re.escape(tag)}[\\s/>]", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
            self.depths[tag].append(len(self.open))
            self.open.append(len(self.tag) - 1)
        self._text(html[at:])

    def without(self, dropped) -> list[bool]:
        """For every element, whether it lies outside all ``dropped`` ones."""
        stays = [True] * len(self.tag)
        for at in range(1, len(stays)):
            stays[at] = stays[self.parent[at]] and at not in dropped
        return stays

    def misnamed(self) -> set[int]:
        """The doubted elements that hold running text after all: many unlinked paragraphs, or all
        that the page has to say."""
        outside, long = self.without(self.doubted), [0] * len(self.tag)
        unlinked = [(at, len(text)) for at, text, linked in self.blocks if linked <= 0.25 * len(text)]
        alone = not any(outside[at] for at, _ in unlinked)
        for at, chars in unlinked:
            long[at] += chars >= LONG
        for at in range(len(long) - 1, 0, -1):
            long[self.parent[at]] += long[at]
        return {at for at, against in self.doubted.items()
                if (alone and (long[at] or self.tag[at] in FORMS and not against)) or long[at] >= MANY and not against & READERS}


def main_text(html: str) -> str:
    """The main text of a page, one line per block; empty if the page has none."""
    page = _Page(html)
    scored = page.misnamed() if page.doubted else set()
    if page.doubted:
        stays = page.without(page.doubted.keys() - scored)
        page.blocks = [block for block in page.blocks if stays[block[0]]]
    if not page.blocks:
        return ""
    size = len(page.tag)
    points, chars, linked = [0.0] * size, [0] * size, [0] * size
    for at, text, in_links in page.blocks:
        chars[at] += len(text)
        linked[at] += in_links
        score = 1 + text.count(",") + min(len(text) / 100, 3)
        if page.tag[at] in PARAGRAPHS:
            at = page.parent[at]
        for share in (1, 2, 3):
            if at < 0:
                break
            points[at] += score / share
            if at in scored:  # competes with the rest of the page, and doesn't count for it
                break
            at = page.parent[at]
    for at in range(size - 1, 0, -1):  # children come after their parents
        chars[page.parent[at]] += chars[at]
        linked[page.parent[at]] += linked[at]
    points = [p * (1 - in_links / max(n, 1)) for p, n, in_links in zip(points, chars, linked)]
    best = max(range(size), key=points.__getitem__)
    around, above = set(), best
    while above > 0:
        around.add(above)
        above = page.parent[above]
    stays = page.without({at for at in scored - around if not page.in_article[at]})
    above = best
    while above > 0 and page.tag[above] != "article":
        above = page.parent[above]
    best = above if above > 0 else best
    kept = [False] * size
    kept[best] = True
    for at in range(1, size):
        if page.parent[at] == page.parent[best] and page.tag[best] not in ("article", "body", "html"):
            sparse = linked[at] <= 0.25 * chars[at]
            kept[at] |= sparse and (page.tag[at] in HEADINGS or points[at] >= 0.2 * points[best]
                                    or page.tag[at] in PARAGRAPHS and chars[at] > 80)
        kept[at] |= kept[page.parent[at]]
    return "\n".join(text for at, text, _ in page.blocks if kept[at] and stays[at])


def extract_main_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with the page's markup replaced by its main text in ``out_col``.

    NULL and empty pages, and pages without text, give an empty text. Repeated rows are extracted
    each. Other columns pass through; one that is already named ``out_col`` is replaced.
    """
    others = [c for c in pages.columns if c not in (html_col, out_col)]
    selected = pages.select(*others, F.col(html_col).cast("string").alias("_html"))

    def run(batches):
        for batch in batches:
            texts = [main_text(html) if html else "" for html in batch.column(len(others)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                             names=[*others, out_col])

    fields = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in others]
    return T.map_batches(selected, run, ", ".join([*fields, f"`{out_col}` string"]))
