"""Chat logs to training text: events are folded into messages, then rendered with a template.

A log holds what happened, in order: messages, pieces of streamed answers, edits and
regenerations. It is partitioned by conversation and sorted by sequence number, and each task
folds its conversations one after another, so only one conversation is held at a time.

The template marks every turn. Control strings inside roles and texts are escaped, so a text can
neither end its own turn nor start another, and :func:`read_back` returns the exact turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.llm import tables as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that mean something to this template or to common chat models.
CONTROL = (TURN, TEXT, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile(r"\\|" + "|".join(re.escape(c) for c in CONTROL))
_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)
KINDS = ("message", "delta", "edit", "regenerate")


def escape(text: str) -> str:
    """A backslash goes after the first character of a control string, and before a backslash."""
    return _CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def fold(events: Iterable[tuple[str, int | None, str, str]]) -> list[tuple[str, str]]:
    """Final (role, text) messages from ordered (kind, target, role, text) events.

    ``message`` starts a message and ``delta`` adds to the last one. ``edit`` replaces the text of
    the message numbered ``target``, the last if NULL, and drops what came after it, since that answered the old text.
    ``regenerate`` drops the last message if the same role wrote it and starts it anew. Events that have nothing to
    act on start a message.
    """
    turns: list[tuple[str, list[str]]] = []
    for kind, target, role, text in events:
        if kind == "delta" and turns:
            turns[-1][1].append(text)
            continue
        if kind == "edit" and turns:
            at = len(turns) - 1 if target is None else target
            if 0 <= at < len(turns):
                role = turns[at][0]
                del turns[at:]
        elif kind == "regenerate" and turns and turns[-1][0] == role:
            del turns[-1:]
        turns.append((role, [text]))
    return [(role, "".join(parts)) for role, parts in turns]


def render(turns: list[tuple[str, str]], learn_from: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and its loss mask: spans of the texts by ``learn_from``."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == learn_from:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), mask


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_chats(events: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_mask) per conversation of an event log.

    ``events`` has conv_id, seq, kind, target, role and text; other columns are ignored. NULL roles
    and texts count as empty, a NULL kind as ``message``. Events with equal sequence numbers are
    taken by role and text, repeated rows each count, and rows without a conversation id form one
    conversation.
    """
    log = events.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("seq").cast("long").alias("seq"),
                        F.coalesce("kind", F.lit("message")).alias("kind"), F.col("target").cast("int").alias("target"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        held, conversation = [], None

        def done():
            formatted, mask = render(fold(held), learn_from)
            return pa.RecordBatch.from_arrays(
                [pa.array([conversation], pa.int64()), pa.array([formatted], pa.string()),
                 pa.array([[{"start": a, "end": b} for a, b in mask]], spans)], names=["conv_id", "formatted", "loss_mask"])

        for batch in batches:
            for own, *event in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4, 5))):
                if held and own != conversation:
                    yield done()
                    held = []
                conversation = own
                held.append(tuple(event))
        if held:
            yield done()

    ordered = log.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "role", "text")
    return T.map_batches(ordered, run, "conv_id long, formatted string, loss_mask array<struct<start:long,end:long>>")


def turns_as_events(turns: DataFrame) -> DataFrame:
    """A table of finished turns (conv_id, turn, role, text) as an event log."""
    return turns.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"),
                        F.lit(None).cast("int").alias("target"), "role", "text")


def chat_digests(chats: DataFrame) -> DataFrame:
    """What a reader of formatted chats gets back: (conv_id, n_turns, turns_sha256, loss_chars,
    loss_sha256, formatted_chars), all taken from ``formatted`` and its ``loss_mask``."""
    from hashlib import sha256

    digest = lambda text: sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def run(batches):
        for batch in batches:
            rows = []
            for conversation, formatted, mask in zip(*(column.to_pylist() for column in batch.columns)):
                turns = read_back(formatted)
                learned = "".join(unescape(formatted[span["start"]:span["end"]]) for span in mask)
                rows.append((conversation, len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)),
                             len(learned), digest(learned), len(formatted)))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string() if i in (2, 4) else pa.int64()) for i, c in enumerate(columns)],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return T.map_batches(chats.select("conv_id", "formatted", "loss_mask"), run,
                         "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
