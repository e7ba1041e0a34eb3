"""A small forgiving DOM for stored listing pages, on the standard library's ``html.parser``.

Pages are often broken: unclosed ``dt``, ``dd``, ``p`` and ``li``, stray end tags, void
tags, entities, comments, and scripts holding markup-like strings. The tree builder
applies the HTML rules for implied end tags that matter here, ignores end tags with no
open element, and keeps script and style text out of element text.

These helpers run inside Spark tasks (see :mod:`flatlens.sources.pages`); they return
plain strings, and all typing happens afterwards in Spark expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags that close an open <p> (HTML block-level elements).
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split()
)
_NO_TEXT = frozenset(("script", "style", "template"))


class Node:
    """An element. It doesn't know its parent: without such cycles a page is freed once it is read."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, token: str) -> bool:
        return token in self.classes()

    def iter(self):
        """This node's descendant elements in document order (pre-order)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))

    def find_all(self, tag: str | None = None, cls: str | None = None):
        for n in self.iter():
            if (tag is None or n.tag == tag) and (cls is None or n.has_class(cls)):
                yield n

    def find(self, tag: str | None = None, cls: str | None = None) -> "Node | None":
        return next(self.find_all(tag, cls), None)

    def strings(self):
        stack = list(reversed(self.children))
        while stack:
            c = stack.pop()
            if isinstance(c, str):
                yield c
            elif c.tag not in _NO_TEXT:
                stack.extend(reversed(c.children))

    def text(self, sep: str = "") -> str:
        """Text nodes, each stripped of white space, empty ones dropped, joined with ``sep``."""
        return sep.join(s for s in (t.strip() for t in self.strings()) if s)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def _open(self, tag: str) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                return i
        return -1

    def _close_to(self, i: int) -> None:
        del self.stack[i:]

    def _close_implied(self, tag: str) -> None:
        if tag in ("dt", "dd"):
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in ("dt", "dd"):
                    self._close_to(i)
                    break
                if t in ("dl", "div", "body", "table"):
                    break
        elif tag == "li":
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == "li":
                    self._close_to(i)
                    break
                if t in ("ul", "ol", "div", "body", "table"):
                    break
        elif tag in ("tr", "td", "th"):
            stop = ("table",) if tag == "tr" else ("tr", "table")
            closes = ("tr", "td", "th") if tag == "tr" else ("td", "th")
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in closes:
                    self._close_to(i)
                    break
                if t in stop:
                    break
        if tag in CLOSES_P:
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == "p":
                    self._close_to(i)
                    break
                if t in ("div", "body", "table", "li", "dd", "dt", "button"):
                    break

    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._close_implied(tag)
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        i = self._open(tag)
        if i > 0:
            self._close_to(i)

    def handle_data(self, data):
        if data:
            self.stack[-1].children.append(data)


    def parse_marked_section(self, i, report=1):
        """Any ``<![...`` up to the next ``>`` is a comment, as in browsers."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1


def parse(html: str | None) -> Node:
    b = _Builder()
    if html:
        b.feed(html)
        b.close()
    return b.root


# ------------------------------------------------------------------ extractors


def _nonempty(s: str) -> str | None:
    return s if s else None


def listing_cards(doc: Node, origin: str) -> list[dict]:
    """Cards with an id, a title link and a price; fields as raw stripped text."""
    out = []
    for card in doc.find_all("div", "a-card"):
        cid = card.attrs.get("data-id")
        if not cid:
            continue
        title = card.find("a", "a-card__title")
        price = card.find("div", "a-card__price")
        if title is None or price is None:
            continue
        sub = card.find("div", "a-card__subtitle")
        prev = card.find("div", "a-card__text-preview")
        desc = _nonempty(prev.text()) if prev is not None else None
        href = title.attrs.get("href")
        out.append(
            {
                "card_no": len(out) + 1,
                "listing_id": cid,
                "title": _nonempty(title.text()),
                "price_text": _nonempty(price.text()),
                "subtitle": _nonempty(sub.text()) if sub is not None else None,
                "description": desc,
                "snippet": desc[:300] if desc else None,
                "listing_url": origin + href if href is not None else origin,
            }
        )
    return out


def card_ids(doc: Node) -> list[str]:
    """Ids of every card div with a non-empty data-id, in page order."""
    return [c.attrs["data-id"] for c in doc.find_all("div", "a-card") if c.attrs.get("data-id")]


def detail_pairs(doc: Node) -> list[dict]:
    """(layout, label, value) of every fact block and definition-list item, in page order.

    Labels are trimmed text nodes joined with nothing, lower-cased; values are joined with
    one space. Blocks without both a title and a value element are skipped.
    """
    out = []
    for n in doc.iter():
        if n.tag == "div" and n.has_class("offer__info-item"):
            t = n.find(None, "offer__info-title")
            v = n.find(None, "offer__info-value")
            if t is None or v is None:
                continue
            out.append({"layout": "block", "label": t.text().lower(), "value": v.text(" ")})
        elif n.tag == "dl" and n.has_class("offer__parameters"):
            dts = list(n.find_all("dt"))
            dds = list(n.find_all("dd"))
            for dt, dd in zip(dts, dds):
                out.append({"layout": "dl", "label": dt.text().lower(), "value": dd.text(" ")})
    return out


_OWNER_MARKS = ("owners__name", "builder__name", "developer__title")


def owner_texts(doc: Node) -> list[str]:
    """Texts of owner, builder and developer elements (class contains a mark), page order."""
    out = []
    for n in doc.iter():
        cls = n.attrs.get("class") or ""
        if any(m in cls for m in _OWNER_MARKS):
            t = n.text(" ").strip()
            if t:
                out.append(t)
    return out
