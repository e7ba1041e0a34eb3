"""Lines that many documents share (menus, licences, boilerplate) kept in one document only.

Normalised lines are exploded and hashed, documents are counted per hash, and the documents are
then put together again from the lines that stay, in their old order. Only hashes are shuffled
for the counts; a document's text moves once, to meet the list of the lines it loses. One line may stand in a third of all documents: its count is combined in
every task first, and the join that hands out the verdict is one that Spark can split.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.llm import tables as T

SPACE = b" \t\n\r\x0b\x0c"


def line_keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """One hash per line of a UTF-8 text; None for lines whose key is under ``min_chars``.

    The key of a line is the line without white space at its ends, A-Z lower-cased.
    """
    keys = []
    for line in text.split(b"\n"):
        key = line.strip(SPACE)
        # A code point takes one to four bytes; only the lengths between need decoding.
        long = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars)
        keys.append(xxhash.xxh3_128_digest(key.lower()) if long else None)
    return keys


def _shared_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """(doc_id, lost): the hashes of the lines that each document loses."""
    def run(batches):
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), T.utf8_values(batch.column(1))):
                own = set(line_keys(text, min_chars)) - {None}
                ids.extend([doc_id] * len(own))
                keys.extend(own)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())],
                                             names=["doc_id", "line"])

    lines = T.map_batches(docs, run, "doc_id long, line binary")
    # Rows with the same id are one document; without an id, each row is one.
    holders = lines.groupBy("line", "doc_id").agg(F.count(F.lit(1)).alias("rows"))
    documents = F.sum(F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(1))
    shared = T.staged(holders.groupBy("line").agg(documents.alias("n"), F.max("doc_id").alias("last"))
                      .where(F.col("n") >= min_docs).drop("n"), "shared-lines")
    lost = lines.join(shared, "line").where("doc_id < last")
    return lost.groupBy("doc_id").agg(F.collect_list("line").alias("lost"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with shared lines removed from the text, plus (n_lines, n_dropped).

    A line whose key has at least ``min_chars`` code points and stands in at least ``min_docs``
    documents stays only in the document with the largest id. A NULL or empty text is one empty
    line and comes back empty. Rows with the same id count as one document. Rows without an id
    count for the threshold, each as one, and lose no line. Other columns pass through; columns named n_lines
    or n_dropped are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    keyed = T.keyed_texts(docs, id_col, text_col)
    lost = T.staged(_shared_lines(keyed, min_chars, min_docs), "lost-lines").withColumnRenamed("doc_id", "_lost_by")
    # A sort-merge join at every size: the work then grows in step with the documents.
    joined = docs.join(lost.hint("merge"), docs[id_col] == lost["_lost_by"], "left").drop("_lost_by")
    text_at, lost_at = docs.columns.index(text_col), len(docs.columns)

    def run(batches):
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, lost in zip(T.utf8_values(batch.column(text_at)), batch.column(lost_at).to_pylist()):
                lines = text.split(b"\n")
                n_lines.append(len(lines))
                if lost:
                    lost = set(lost)
                    lines = [line for line, key in zip(lines, line_keys(text, min_chars)) if key not in lost]
                    text = b"\n".join(lines)
                texts.append(text)
                n_dropped.append(n_lines[-1] - len(lines))
            columns = batch.columns[:lost_at]
            columns[text_at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                names=[*batch.schema.names[:lost_at], "n_lines", "n_dropped"])

    fields = [f"`{f.name}` {'string' if f.name == text_col else f.dataType.simpleString()}" for f in docs.schema]
    return T.map_batches(joined, run, ", ".join([*fields, "n_lines long", "n_dropped long"]))
