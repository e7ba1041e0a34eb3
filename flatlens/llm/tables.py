"""Helpers shared by the text operators: Arrow batch functions and written stages."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlens import session as S

#: White space as the text operators define it: space, tab, new lines, vertical tab, form feed.
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_CLASS = r"[^\x20\x09-\x0D]+"
#: Texts that a task holds as Python strings at once.
ROWS_AT_ONCE = 2048
#: Characters of a text that are split into words at once.
PIECE_CHARS = 1 << 20
_SPACE = re.compile(r"\s")


class Numbers(dict):
    """Numbers words from 1 in the order of their first use."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self) + 1
        return number

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def word_pieces(text: str) -> Iterator[list[str]]:
    """Lists of the lower-cased words of a text, a bounded piece at a time."""
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + PIECE_CHARS)
        end = space.start() if space else len(text)
        yield text[at:end].lower().split()
        at = end


def map_batches(df: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable on the executors of a local session."""
    S.ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def utf8_values(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes, NULL as empty."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the session's checkpoint folder and read back."""
    return S.materialize(df, S.work_path(df.sparkSession, name))


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, under fixed names, so other columns can't clash."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))


def word_count(text: Column) -> Column:
    """Number of maximal runs without white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_CLASS)), F.lit(0)).cast("long")


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    max_docs: int, max_chars: int) -> tuple[list[str], list[int], tuple[float, float]]:
    """Texts and labels of at most ``max_docs`` documents per label 0 and 1, and the sampled shares.

    The sample is the rows with the smallest hashes of their ids, so reruns agree. Documents over
    ``max_chars`` and rows without a label or an id are left out.
    """
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    known = known.where("doc_id is not null and label in (0, 1)")
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    picked = [known.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs) for y in (0, 1)]
    texts = keyed_texts(docs, id_col, text_col)
    # The sample holds at most 2 * max_docs ids, so it can be sent to every task.
    rows = texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id").where(
        F.coalesce(F.length("text"), F.lit(0)) <= max_chars)
    # An id may stand in any number of rows; one text of each is collected.
    rows = rows.groupBy("doc_id", "label").agg(F.min("text").alias("text")).toPandas()
    rows = rows.sort_values(["doc_id", "label"])
    got = rows["label"].value_counts()
    shares = tuple(max(got.get(y, 0), 1) / max(sizes.get(y, 0), 1) for y in (0, 1))
    return rows["text"].fillna("").tolist(), rows["label"].tolist(), shares


def with_scores(docs: DataFrame, text_col: str, score_col: str, model, scorer: Callable) -> DataFrame:
    """``docs`` plus a score of each whole text, NULL read as empty.

    Every task calls ``scorer(model)`` once and the function that it returns with lists of texts.
    Other columns pass through; a column named ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches):
        score = scorer(shared.value)
        for whole in batches:
            for first in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                scores = score([t or "" for t in batch.column(at).to_pylist()])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                                 names=[*batch.schema.names, score_col])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return map_batches(docs, run, ", ".join([*fields, f"`{score_col}` double"]))
