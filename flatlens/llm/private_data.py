"""Personal data in texts: email addresses, IP addresses, card numbers and phone numbers.

Two layers find spans. Strict patterns come first, and what they find always stays. Generous
generators then propose further, overlapping candidates: disguised addresses, numbers with
unusual separators, phone numbers without a country code. Gradient-boosted trees judge each
candidate by its format and by the words around it; a threshold per kind, calibrated on examples
that the trees haven't seen, selects what is reported or redacted.

No table holds labelled spans, so the trees learn from sentences written by a seeded generator:
real formats in plausible sentences, and look-alikes such as order numbers, dates and versions.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flatlens.llm import tables as T
from flatlens.llm.boosting import BoostedTrees, threshold_for

KINDS = ("email", "ip", "card", "phone")
#: Candidates judged at once, so that a long table of numbers doesn't fill the memory.
JUDGED = 20_000
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# The same matches as without the lookbehind, but linear on long runs of digits.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Groups of digits with at most three separators between them; one run may hold several numbers.
_RUN = re.compile(r"[0-9](?:[\x20()./_-]{0,3}[0-9]){6,}+")
_GROUP = re.compile(r"[0-9]++")
_BESIDE = re.compile(r"([\x20()./_-]{1,3})([0-9]++)(?:[\x20()./_-]{1,3}[0-9]++)*+")
_SPACED_IP = re.compile(r"(?<![0-9A-Za-z])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\x20\.\x20)[0-9]{1,3}){3}(?![0-9A-Za-z])")
# The first character stands outside the group without letter case, so that the search can skip to it.
_SPELLED_AT = re.compile(r"[\x20\[({](?i:(?:(?<=\x20)(?:[\[({]at[\])}]\x20?|at\x20)|(?<=[\[({])at[\])}]\x20?)[A-Za-z0-9-]+"
                         r"(?:(?:\x20?[\[({]dot[\])}]\x20?|\x20dot\x20|\.)[A-Za-z0-9-]+)+)")
#: Words that often stand before "at" and a place, a time or a site: "more at example.com".
_BEFORE_AT = frozenset("us me you him her them it more here there look met meet stay available online live now home page site "
                       "is are was were be out up back read visit see find found only shop store work works start "
                       "starts open opens closed and or".split())
_HINTS = {
    "email": ("mail", "contact", "write", "correo", "courriel", "schreib"),
    "ip": ("ip", "host", "server", "login", "address"),
    "card": ("card", "visa", "master", "credit", "karte", "tarjeta", "carte", "payment"),
    "phone": ("tel", "phone", "call", "mobile", "fax", "cell", "ruf", "llame", "appel", "whatsapp"),
    "other": ("order", "invoice", "isbn", "version", "ref", "id", "no.", "nr", "serial", "date", "page", "total",
              "price", "$", "€", "#", "build", "ticket", "since", "from"),
}


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) by the strict patterns, leftmost and non-overlapping within a kind."""
    spans, taken = [], 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > taken and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            spans.append((start, 0, taken := found.end()))
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in found[0].split(".")):
            spans.append((found.start(), 1, found.end()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 14 and 14 <= len(digits := _digits(found[0])) <= 19 and passes_luhn(digits):
            spans.append((found.start(), 2, found.end()))
    for found in _PHONE.finditer(text):
        if 10 <= len(_digits(found[0])) <= 15:
            spans.append((found.start(), 3, found.end()))
    return spans


def _numbers(text: str) -> Iterator[tuple[int, int, int]]:
    """Phone numbers and cards from every group of digits to every later one that leaves 7 to 19
    digits. Numbers with a wrong check digit are no cards."""
    for run in _RUN.finditer(text):
        groups = [m.span() for m in _GROUP.finditer(text, *run.span())]
        if text[run.end():run.end() + 1].isalnum() and text[run.end()].isascii():
            groups[-1] = (groups[-1][0], -1)
        for first, (start, _) in enumerate(groups):
            if start == run.start() and start and text[start - 1].isalnum() and text[start - 1].isascii():
                continue
            digits = ""
            for at, end in groups[first:]:
                if end < 0 or len(digits) + end - at > 19:
                    break
                digits += text[at:end]
                if 7 <= len(digits) <= 13:
                    opened = start - (text[start - 1:start] == "(" and ")" in text[start:end])
                    yield opened - (text[opened - 1:opened] == "+"), 3, end
                if len(digits) >= 13 and passes_luhn(digits):
                    yield start, 2, end


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of everything that might be personal data; spans may overlap."""
    yield from _numbers(text)
    if "[.]" in text or "(.)" in text or " . " in text:
        yield from ((m.start(), 1, m.end()) for m in _SPACED_IP.finditer(text) if max(map(int, _GROUP.findall(m[0]))) <= 255)
    for match in _SPELLED_AT.finditer(text):
        start = match.start()
        while start and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            yield start, 0, match.end()


def describe(text: str, span: tuple[int, int, int]) -> list[float]:
    """Format and context features of a candidate."""
    start, kind, end = span
    own, before, after = text[start:end], text[max(0, start - 30):start].lower(), text[end:end + 12].lower()
    digits = _digits(own)
    groups = _GROUP.findall(own) or [""]
    # Digits next to a number: how many, how long the nearest group is, and whether it is set off
    # like the number's own groups. The left side is read backwards.
    inner = set(re.findall(r"(?<=[0-9])[^0-9]+(?=[0-9])", own))
    name, last = re.match(r"[^\x20\[({]*", own)[0], re.split(r"[^A-Za-z0-9-]", own)[-1]
    beside = []
    for found, way in ((_BESIDE.match(text[max(0, start - 30):start][::-1]), -1), (_BESIDE.match(text, end, end + 30), 1)):
        beside += [len(_digits(found[0])), len(found[2]), found[1][::way] in inner] if found else [0, 0, False]
    return [
        kind, len(own), len(digits), len(groups), len(groups[0]), len(groups[-1]), max(map(len, groups)),
        own.count("."), own.count("-"), own.count(" "), own.count("/"), own.count("("), own.count("[") + own.count("{"),
        " dot " in own.lower(), digits.startswith("00"), digits.startswith("0"), len(digits) >= 13 and passes_luhn(digits),
        1900 <= int(groups[0] or 0) <= 2099 if len(groups[0]) == 4 else 0,
        1900 <= int(groups[-1] or 0) <= 2099 if len(groups[-1]) == 4 else 0,
        *(max((before.rfind(word) + 1 for word in words), default=0) for words in _HINTS.values()),
        before[-1:].isalnum(), after[:1].isalnum(), before[-1:] in "$€£#+",
        *beside, len(inner), own.startswith("+"), min(map(len, groups)), len(groups[1]) if len(groups) > 1 else 0,
        # Spelled addresses: a common word is no name, "at home.Then" ends one sentence, "at 5.30" is a time.
        name.lower() in _BEFORE_AT, name.islower() and last[:1].isupper(), last.isdigit(), "www." in own.lower(),
    ]


def example_texts(count: int, seed: int) -> list[tuple[str, list[tuple[int, int]], int]]:
    """Invented sentences: (text, spans, 1 if the spans are personal data else 0).

    Some cards and phone numbers stand next to another one, or to an expiry date or a short code.
    """
    pick = random.Random(seed)
    number = lambda shape: "".join(str(pick.randint(0, 9)) if c == "9" else c for c in shape)

    def card() -> str:
        digits = number("4" + "9" * 14)
        digits += next(d for d in "0123456789" if passes_luhn(digits + d))
        return pick.choice((" ", ".", "  ", "/", "_", " - ", "-", "")).join(digits[i:i + 4] for i in range(0, 16, 4))

    def spelled() -> str:
        at, dot = pick.choice(((" at ", " dot "), ("[at]", "[dot]"), (" (at) ", "."), (" [at] ", " [dot] "), ("{at}", "."), (" at ", ".")))
        own = pick.choice(("ann", "j.smith", "info77", "k_moss")) + at + pick.choice(("mail", "home-net", "corp", "example")) + dot + pick.choice(("com", "org", "de"))
        return pick.choice((str, str, str.title, str.upper))(own)

    def place() -> str:
        word = pick.choice((*common, "published", "hosted", "arrived", "sold", "listed", "Lena"))
        return word + " at " + pick.choice(("home.Then", "work.It", "noon.We", "5.30", "10.15", "www.example.org", "example.com", "mail.com", "corp.de"))

    def address() -> str:
        return pick.choice(("[.]", "(.)", " . ")).join(str(pick.choice((pick.randint(0, 255), pick.randint(0, 255), pick.randint(0, 20)))) for _ in range(4))

    def other() -> str:
        """A look-alike; one as long as a card has a wrong check digit, or it would be a card."""
        own = number(pick.choice(others))
        return other() if len(_digits(own)) > 13 and passes_luhn(_digits(own)) else own

    def beside(own: str, again) -> list[tuple[str, bool]]:
        parts = [(own, True), pick.choice(((again(), True), (again(), True), (number("09/29"), False), (number("999"), False), (number("2029"), False)))]
        return parts if parts[1][1] or pick.random() < 0.8 else parts[::-1]

    phones = ("(999) 999-9999", "999-999-9999", "999.999.9999", "0999 9999999", "09 99 99 99 99", "0099 999 9999999", "999 999 999", "(099) 9999 9999", "+9 999 999 9999", "9999999999")
    others = ("99999999", "2099-09-09 09", "09.09.2099", "999/9999/99", "9999999999999999", "978-9-99-999999-9", "2019-2024", "99.99.9999 99", "9999999999", "9 999 999", "99999-999", "9 . 99 . 99 . 9")
    #: Numbered parts of a document look like addresses, but count from one.
    numbered = lambda: " . ".join(str(pick.choice((pick.randint(0, 9), pick.randint(1, 30)))) for _ in range(4))
    lead = {1: ("call me at", "my phone is", "tel:", "fax", "mobile", "card", "pay with visa", "credit card number", "write to", "mail:", "Telefon", "llame al", "contact"),
            0: ("order", "invoice no.", "version", "isbn", "since", "ticket #", "total $", "serial", "from", "date", "ref", "page", "see section", "chapter", "step")}
    plain = ("the", "of that", "and", "Haus", "para", "dans les", "were", "then", "", "it is")
    phone, common = lambda: number(pick.choice(phones)), sorted(_BEFORE_AT)
    out = []
    for _ in range(count):
        true = pick.random() < 0.5
        if true:
            make = pick.choice((card, spelled, address, phone, phone))
            parts = [(make(), True)]
            if make in (card, phone) and pick.random() < 0.5:
                shape = re.sub("[0-9]", "9", parts[0][0])
                parts = beside(parts[0][0], card if make is card else lambda: number(shape))
        else:
            parts = [(pick.choice((other, other, other, place, place, numbered))(), True)]
        # Phone formats without a telling word are ambiguous, so most true examples have one.
        told = true or parts[0][0].split(" ")[0] in _BEFORE_AT and pick.random() < 0.3  # "contact us at example.com"
        word = pick.choice(lead[int(told)] if pick.random() < 0.8 else plain)
        if true and make is spelled:  # "ann at mail.com" is an address only where the words around it say so
            bare = re.search(r" at [^ ]+\.", parts[0][0], re.IGNORECASE)
            word = pick.choice(("write to", "mail:", "contact", "my email is", "correo") if bare or pick.random() < 0.8 else plain)
        if true and make is address and pick.random() < 0.8:
            word = pick.choice(("server at", "host", "ip", "log in to", "login from", "ip address", "connect to host"))
        text, spans = f"{pick.choice(plain)} {word} ", []
        for no, (own, counts) in enumerate(parts):
            text += pick.choice((" ", " ", "  ", " / ")) if no else ""
            spans += [(len(text), len(text) + len(own))] * counts
            text += own
        out.append((text + pick.choice((".", ",", " ", " " + pick.choice(plain))), spans, int(true)))
    return out


@lru_cache(maxsize=2)
def trained(examples: int = 6000, precision: float = 0.97, seed: int = 3) -> tuple[BoostedTrees, tuple[float, ...]]:
    """The trees and one threshold per kind, calibrated on a third of the examples kept apart."""
    rows, labels = [], []
    for text, spans, true in example_texts(examples, seed):
        for span in candidates(text):
            rows.append(describe(text, span))
            labels.append(int(true and (span[0], span[2]) in spans))
    x, y = np.array(rows, float), np.array(labels)
    apart = np.arange(len(y)) % 3 == 0
    trees = BoostedTrees().fit(x[~apart], y[~apart])
    sure = trees.probability(x)
    kinds = x[:, 0]
    return trees, tuple(threshold_for(sure[apart & (kinds == k)], y[apart & (kinds == k)], precision)
                        for k in range(len(KINDS)))


def private_spans(texts: list[str], trees: BoostedTrees, thresholds: tuple[float, ...]) -> list[list[tuple[int, int, int, bool]]]:
    """(start, kind, end, strict) per text, by start and kind. Added spans overlap no other span;
    of overlapping candidates the likeliest wins, then the longest."""
    spans = [[(*span, True) for span in strict_spans(text)] for text in texts]
    proposed = ((no, span) for no, text in enumerate(texts) for span in candidates(text))
    good = []
    while some := list(islice(proposed, JUDGED)):
        sure = trees.probability(np.array([describe(texts[no], span) for no, span in some], float))
        good += [(no, -p, span[0] - span[2], span) for p, (no, span) in zip(sure, some) if p >= thresholds[span[1]]]
    last, taken = -1, bytearray()
    for no, _, _, (start, kind, end) in sorted(good):
        if no != last:
            last, taken = no, bytearray(len(texts[no]))
            for a, _, b, _ in spans[no]:
                taken[a:b] = b"\1" * (b - a)
        if taken.find(1, start, end) < 0:
            taken[start:end] = b"\1" * (end - start)
            spans[no].append((start, kind, end, False))
    return [sorted(own) for own in spans]


def redacted(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with every span, or run of overlapping spans, replaced by its first kind."""
    parts, at = [], 0
    for start, kind, end, _ in spans:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      redact: bool = False) -> DataFrame:
    """(doc_id, spans[, redacted]) for every row; spans hold kind, start, end and strict.

    Positions count code points, the end is exclusive. NULL and empty texts have no spans, repeated
    rows are each reported, and a row without an id keeps its NULL.
    """
    trees, thresholds = trained()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())]))

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            found = private_spans(texts, trees, thresholds)
            rows = [[{"kind": KINDS[k], "start": a, "end": b, "strict": s} for a, k, b, s in own] for own in found]
            columns = [batch.column(0), pa.array(rows, kind)]
            if redact:
                columns.append(pa.array(map(redacted, texts, found), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "spans", "redacted"][:len(columns)])

    schema = "doc_id long, spans array<struct<kind:string,start:long,end:long,strict:boolean>>"
    return T.map_batches(T.keyed_texts(docs, id_col, text_col), run, schema + ", redacted string" * redact)
