"""Byte-pair encoding of whole texts, exactly as the tokenizer's own library encodes them.

White space separates words for good, so a word is encoded once per task and then looked up. The
work that can't be split this way, a long text and a long run without white space, is encoded by
tree concatenation: cut in half until the pieces are short, encode the pieces in parallel, and
mend every join. A join is mended by encoding a window around it again and widening the window
until both sides have tokens there that the window has as well; the outer tokens can't change.
Long texts are cut in Spark, so their pieces are spread over all tasks.

The tokenizer must end words with a suffix and drop white space, as its file says; other kinds
are refused.
"""

from __future__ import annotations

import json
import os
from functools import cached_property
from unicodedata import combining, normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flatlens.llm import tables as T

#: Characters of a piece of a long text, of a run that is encoded at once, and of a cached word.
PIECE_CHARS, RUN_CHARS, WORD_CHARS = 16_384, 512, 48
CACHED_WORDS = 100_000
#: Python splits at these, the tokenizer doesn't.
_NOT_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")
_MASKS = {ord(c): chr(0xE0F0 + i) for i, c in enumerate(_NOT_SPACE)}
_UNMASK = {ord(mask): chr(c) for c, mask in _MASKS.items()}


#: Marks that join some small letters into one character but not their capitals.
_SMALL_ONLY = ("\u0308", "\u030a", "\u030c", "\u0331")


def small_letters(text: str) -> str:
    """A-Z lower-cased where the tokenizer's result doesn't change, so that more words repeat."""
    if any(mark in text for mark in _SMALL_ONLY) or "<|" in text:
        return text
    return text.lower() if text.isascii() else text.encode().lower().decode()


def may_cut(text: str, at: int) -> bool:
    """Whether the characters around ``at`` stay the same when the text is cut there."""
    near, after = text[max(0, at - 8):at], text[at:at + 1]
    return not combining(after) and normalize("NFC", near + after) == normalize("NFC", near) + normalize("NFC", after) \
        and "<|" not in text[max(0, at - 16):at + 16]


def cut_in_half(text: str, longest: int) -> list[str]:
    """Pieces of at most about ``longest`` characters, from cutting in half again and again."""
    if len(text) <= longest:
        return [text]
    middle = len(text) // 2
    while middle > 0 and not may_cut(text, middle):
        middle -= 1
    return [*cut_in_half(text[:middle], longest), *cut_in_half(text[middle:], longest)] if middle else [text]


class Encoder:
    """Encodes texts word by word; remembers words between batches."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        model = parts["model"]
        self.without_normalizer = parts | {"normalizer": None}
        if not model.get("end_of_word_suffix") or model.get("continuing_subword_prefix"):
            raise ValueError("the tokenizer must mark the ends of words and nothing else")
        suffix, byte_of = model["end_of_word_suffix"], _byte_of_letter()
        self.letter_of = {byte: letter for letter, byte in byte_of.items()}
        self.names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.bytes = [bytes(byte_of.get(c, 63) for c in name.removesuffix(suffix)) for name in self.names]
        self.clear()

    @cached_property
    def normalised(self) -> Tokenizer:
        """For joins: their text is normalised already; doing it again could compose new characters."""
        return Tokenizer.from_str(json.dumps(self.without_normalizer))

    def clear(self) -> None:
        self.numbers, self.flat, self.stems = T.Numbers(), np.zeros(0, np.int32), {}
        self.first, self.count, self.decoded = np.zeros(1, np.int64), np.zeros(1, np.int64), [""]

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_word(self, word: str) -> list[int]:
        """A word is mostly letters with at most one mark after them, which are encoded apart."""
        stem, mark = (word[:-1], word[-1]) if len(word) > 1 and word[-1] in ".,;:!?" else (word, "")
        if len(word) > WORD_CHARS or not stem.isalpha() or stem != stem.lower():
            return self._encode_run(word)
        for part in (stem, mark):
            if part and part not in self.stems:
                letters = part if part.isascii() else normalize("NFC", part).encode().decode("latin-1").translate(self.letter_of)
                self.stems[part] = [token.id for token in self.tokenizer.model.tokenize(letters)]
        return self.stems[stem] + self.stems[mark] if mark else self.stems[stem]

    def _encode_run(self, run: str) -> list[int]:
        """A run without white space, by halves."""
        if len(run) <= RUN_CHARS:
            return self._encode(run)
        pieces = cut_in_half(run, RUN_CHARS)
        sides = [e.ids for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]
        while len(sides) > 1:
            sides = [self.join(*sides[i:i + 2]) for i in range(0, len(sides), 2)]
        return sides[0]

    def join(self, left: list[int], right: list[int] | None = None) -> list[int]:
        """The encoding of two parts of one run, given the encoding of each.

        A window over the join is encoded again. It starts with a token that ``left`` has there too,
        and the result goes over to ``right`` where both have the same two tokens. The end of the
        window, where a word may be cut, decides nothing unless it is the end of the run.
        """
        if not left or not right:
            return left or right or []
        a = b = 4
        while True:
            a, b = min(a, len(left)), min(b, len(right))
            while a < len(left) and self._inside(left[-a]):
                a += 1
            while b < len(right) and self._inside(right[b]):
                b += 1
            before, after = b"".join([self.bytes[i] for i in left[-a:]]), b"".join([self.bytes[i] for i in right[:b]])
            ids = self.normalised.encode((before + after).decode("utf-8"), add_special_tokens=False).ids
            same_left = a == len(left) or ids[0] == left[-a]
            if same_left:
                if b == len(right):
                    return left[:-a] + ids
                mine, theirs = self._starts(ids, 0), self._starts(right[:b], len(before))
                shared = sorted(mine.keys() & theirs.keys())
                for own, other in zip(shared, shared[1:]):
                    i, j = mine[own], theirs[own]
                    if mine[other] == i + 1 < len(ids) - 1 and theirs[other] == j + 1 and ids[i:i + 2] == right[j:j + 2]:
                        return left[:-a] + ids[:i] + right[j:]
            a, b = a if same_left else 2 * a, 2 * b

    def _inside(self, token: int) -> bool:
        """Whether a token starts inside a character."""
        return self.bytes[token][:1] >= b"\x80" and self.bytes[token][:1] < b"\xc0"

    def _starts(self, ids: list[int], at: int) -> dict[int, int]:
        """Position of each token by the byte that it starts at."""
        starts = {}
        for i, token in enumerate(ids):
            starts[at] = i
            at += len(self.bytes[token])
        return starts

    def _number(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.numbers) > CACHED_WORDS:
            self.clear()
        known, numbers = len(self.numbers), []
        for text in map(small_letters, texts):
            masked = any(c in text for c in _NOT_SPACE)
            words = text.translate(_MASKS).split() if masked else text.split()
            numbers.append(self.numbers.of([w.translate(_UNMASK) for w in words] if masked else words))
        fresh = list(self.numbers)[known:] if len(self.numbers) > known else []
        if fresh:
            ids = [self._encode_word(word) for word in fresh]
            count = np.fromiter(map(len, ids), np.int64, len(ids))
            self.first = np.r_[self.first, len(self.flat) + np.cumsum(count) - count]
            self.count = np.r_[self.count, count]
            self.flat = np.r_[self.flat, np.fromiter((i for own in ids for i in own), np.int32, count.sum())]
            self.decoded.extend([" ".join([self.names[i] for i in own]) for own in ids])
        return numbers

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, str]]:
        """Token ids and decoded text of every text."""
        out = []
        for numbers in self._number(texts):
            count = self.count[numbers]
            at = np.repeat(self.first[numbers] - np.cumsum(count) + count, count) + np.arange(count.sum())
            out.append((self.flat[at], " ".join([d for d in map(self.decoded.__getitem__, numbers.tolist()) if d])))
        return out

    def decode(self, ids) -> str:
        return " ".join([self.names[i] for i in ids])


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _encoder(definition: str) -> Encoder:
    """An encoder for one task; it goes with the task, so a reused worker keeps nothing."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks in parallel
    return Encoder(definition)


def _edge(text: str, last: bool) -> str:
    """The run that touches the end (or start) of a piece; empty if white space does."""
    text = text.translate(_MASKS)
    if not text or text[-1 if last else 0].isspace():
        return ""
    return (text.rsplit(None, 1)[-1] if last else text.split(None, 1)[0]).translate(_UNMASK)


class Joined:
    """The encoding of a stretch of text, with the number of tokens in the runs at its ends."""

    def __init__(self, ids: list[int], head: int, tail: int):
        self.ids, self.head, self.tail = ids, head, tail

    def then(self, other: Joined, encoder: Encoder) -> Joined:
        if not self.tail or not other.head:
            return Joined(self.ids + other.ids, self.head if self.ids else 0, other.tail if other.ids else 0)
        cut = len(self.ids) - self.tail
        run = encoder.join(self.ids[cut:], other.ids[:other.head])
        ids = self.ids[:cut] + run + other.ids[other.head:]
        return Joined(ids, len(run) if self.head == len(self.ids) else self.head,
                      len(run) if other.tail == len(other.ids) else other.tail)


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "token_ids",
                 decoded_col: str = "decoded") -> DataFrame:
    """``docs`` with the text replaced by its token ids and by the text decoded from them.

    NULL and empty texts have no tokens and decode to an empty text. Repeated rows are encoded
    each. Other columns pass through; columns with the new names are replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    others = [c for c in docs.columns if c not in (text_col, ids_col, decoded_col)]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.struct(*others).alias("row") if others else F.lit(0).alias("row"), text.alias("text"))
    fields = f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>, decoded string"
    long = F.length("text") > PIECE_CHARS

    def encode(batches):
        encoder = None
        for whole in batches:
            encoder = encoder or _encoder(definition.value)
            for at in range(0, len(whole), 512):  # outputs are several times larger than texts
                batch = whole.slice(at, 512)
                found = encoder.encode(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([ids for ids, _ in found], pa.list_(pa.int32())),
                     pa.array([decoded for _, decoded in found], pa.string())], names=["row", "ids", "decoded"])

    short = T.map_batches(rows.where(~long), encode, fields)
    pieces = rows.where(long).select(F.monotonically_increasing_id().alias("no"), "row", "text")
    merged = _encode_pieces(pieces, definition, fields)
    out = short.unionByName(merged)
    return out.select(*[F.col("row")[c].alias(c) for c in others], F.col("ids").alias(ids_col),
                      F.col("decoded").alias(decoded_col))


def _encode_pieces(rows: DataFrame, definition, fields: str) -> DataFrame:
    """Long texts: pieces encoded all over the cluster, then concatenated as a tree per text."""
    row_type = rows.schema["row"].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            for i, text in enumerate(batch.column(2).to_pylist()):
                pieces = cut_in_half(text, PIECE_CHARS)
                own = batch.slice(i, 1).take(pa.array([0] * len(pieces)))
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(range(len(pieces)), pa.int32()),
                                                  pa.array(pieces, pa.string())], names=["no", "row", "piece", "text"])

    def encode(batches):
        encoder = None
        for batch in batches:
            encoder = encoder or _encoder(definition.value)
            texts = batch.column(3).to_pylist()
            heads, tails = ([len(ids) for ids, _ in encoder.encode([_edge(t, last) for t in texts])] for last in (False, True))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([ids for ids, _ in encoder.encode(texts)], pa.list_(pa.int32())),
                 pa.array(heads, pa.int32()), pa.array(tails, pa.int32())], names=["no", "row", "piece", "ids", "head", "tail"])

    def concatenate(batches):
        encoder, held, row, last = None, [], None, None

        def done():
            parts = held
            while len(parts) > 1:
                parts = [parts[i].then(parts[i + 1], encoder) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
            return pa.RecordBatch.from_arrays(
                [row, pa.array([parts[0].ids], pa.list_(pa.int32())), pa.array([encoder.decode(parts[0].ids)])],
                names=["row", "ids", "decoded"])

        for batch in batches:
            encoder = encoder or _encoder(definition.value)
            columns = [batch.column(i).to_pylist() for i in (0, 3, 4, 5)]
            for i, (no, ids, head, tail) in enumerate(zip(*columns)):
                if no != last and held:
                    yield done()
                    held = []
                held.append(Joined(ids, head, tail))
                row, last = batch.column(1).slice(i, 1), no
        if held:
            yield done()

    pieces = T.map_batches(rows, cut, f"no long, row {row_type}, piece int, text string").repartition("no", "piece")
    encoded = T.map_batches(pieces, encode, f"no long, row {row_type}, piece int, ids array<int>, head int, tail int")
    return T.map_batches(encoded.repartition("no").sortWithinPartitions("no", "piece"), concatenate, fields)
