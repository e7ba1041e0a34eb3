"""Ranked lexical search: a set of items against all documents, by dense matrix products.

Only terms of the items can add to a score. A first pass over the texts counts those terms and
writes the counts, a small table that also gives the term statistics. Scoring then multiplies
tiles: documents by the terms of a few dozen items, times these terms by the items. Both factors
are whole numbers, and a tile has so few terms that every partial sum stays below 2^53, where
floating-point products are exact; wider vocabularies are cut into several tiles, added as whole
numbers. Each task keeps the best documents of every item, and these are merged in two steps.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlens.llm import tables as T

#: Items and documents of a tile. Products of a weight and an impact stay below 2^36, so this many
#: terms add up to less than 2^53.
TILE_ITEMS, TILE_DOCS, TILE_TERMS = 64, 1024, 1 << 17
#: Characters of item text whose terms are sent to the tasks at once, and bytes split at once.
BLOCK_CHARS, PIECE_BYTES = 1 << 24, 1 << 20
#: ASCII letters and digits and all other characters make terms; only A-Z are lower-cased.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes):
    """Lists of the terms of a UTF-8 text, in order, a bounded piece at a time."""
    text, at = text.translate(_LETTERS), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


@dataclass
class Tile:
    """Some items, and the terms they hold: numbers in the vocabulary and one column of weights per item."""

    first: int
    terms: np.ndarray
    weights: np.ndarray


def tiles_of(items: list[list[int]], weight: np.ndarray) -> list[Tile]:
    """Weights of the items' terms in tiles with a vocabulary of their own, cut where it is too wide."""
    tiles = []
    for first in range(0, len(items), TILE_ITEMS):
        own = items[first:first + TILE_ITEMS]
        vocabulary = np.array(sorted({t for terms in own for t in terms}), np.int64)
        for at in range(0, len(vocabulary), TILE_TERMS):
            part = vocabulary[at:at + TILE_TERMS]
            held = np.stack([np.isin(part, terms) for terms in own], 1)
            tiles.append(Tile(first, part, held * weight[part][:, None].astype(np.float64)))
    return tiles


class Best:
    """The ``count`` highest scores of every item so far, equal scores by ascending id."""

    def __init__(self, items: int, count: int):
        self.count = count
        self.ids, self.scores = [np.zeros(0, np.int64)] * items, [np.zeros(0, np.int64)] * items

    def add(self, first: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Scores of documents (rows) for the items from number ``first`` on (columns)."""
        least = np.array([s[-1] if len(s) == self.count else 1 for s in self.scores[first:first + scores.shape[1]]])
        reached = scores >= least  # an equal score may still have a smaller id
        for item in np.flatnonzero(reached.any(0)):
            rows = np.flatnonzero(reached[:, item])
            own_ids = np.concatenate([self.ids[first + item], ids[rows]])
            own = np.concatenate([self.scores[first + item], scores[rows, item]])
            order = np.lexsort([own_ids, -own])[:self.count]
            self.ids[first + item], self.scores[first + item] = own_ids[order], own[order]


def rank_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", count: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``count`` best documents of every item with a score above 0.

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased. A term weighs more
    the fewer documents hold it, and counts more the more often it stands in a document, less in a
    long one. Scores are whole numbers; equal ones are ranked by ascending id.

    NULL and empty texts have no terms: such items get no row, such documents don't count in the
    statistics. Rows of items with the same id are one item with the terms of all. Rows of
    documents with the same id are ranked each; those without an id take no part. Ids are longs.
    """
    asked = T.keyed_texts(items, item_col, item_text_col)
    docs = T.keyed_texts(docs, id_col, text_col).where("doc_id is not null")
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS) or 1
    ranked = None
    for block in range(blocks):
        found = _rank_block(docs, asked.where(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)) == block), count)
        ranked = found if ranked is None else ranked.union(found)
    # Every task has a list of its own; many of them are merged before the last step.
    for keys in (["item_id", "part"], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select(F.col("item_id").alias(item_col), "rank", F.col("doc_id").alias(id_col), "score")


def _rank_block(docs: DataFrame, asked: DataFrame, count: int) -> DataFrame:
    spark, held = docs.sparkSession, {}
    for row in asked.collect():
        held.setdefault(row["doc_id"], set()).update(t for terms in terms_of((row["text"] or "").encode()) for t in terms)
    item_ids = sorted(held, key=lambda i: (i is None, i or 0))
    number = {term: n for n, term in enumerate(sorted(set().union(*held.values())))}
    items = [[number[t] for t in held[i]] for i in item_ids]
    known = spark.sparkContext.broadcast(number)

    def count_terms(batches):
        find = known.value.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in T.utf8_values(batch.column(1)):
                size, own = 0, [np.zeros(0, np.int32)]
                for piece in terms_of(text):
                    size += len(piece)
                    numbers = np.fromiter(map(find, piece, repeat(-1)), np.int32, len(piece))
                    own.append(numbers[numbers >= 0])
                which, often = np.unique(np.concatenate(own), return_counts=True)
                sizes.append(size)
                terms.append(which)
                counts.append(often)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), _lists(terms, pa.int32()), _lists(counts, pa.int64())],
                                             names=["doc_id", "n", "terms", "counts"])

    rows = T.staged(T.map_batches(docs, count_terms, "doc_id long, n long, terms array<int>, counts array<long>"), "term-counts")
    total = rows.where("n > 0").agg(F.count("n").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()

    def holders(batches):
        docs_with = np.zeros(len(known.value), np.int64)
        for batch in batches:
            docs_with += np.bincount(batch.column(0).flatten(), minlength=len(docs_with))
        terms = np.flatnonzero(docs_with)
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.int32()), pa.array(docs_with[terms])], names=["term", "docs"])

    per_task = T.map_batches(rows.select("terms"), holders, "term int, docs long")
    docs_with = {row["term"]: row["docs"] for row in per_task.groupBy("term").agg(F.sum("docs").alias("docs")).collect()}
    weight = np.array([floor(1000 * log((2 * total["docs"] + 2) / (2 * docs_with.get(t, 0) + 1))) for t in range(len(number))], np.int64)
    tiles = spark.sparkContext.broadcast(tiles_of(items, weight))
    n_docs, n_terms, words = total["docs"], max(total["terms"], 1), len(number)

    def score(batches):
        best = Best(len(item_ids), count)
        for whole in batches:
            for at in range(0, len(whole), TILE_DOCS):
                batch = whole.slice(at, TILE_DOCS)
                damping = np.array([20 * (50 + 50 * n * n_docs // n_terms) for n in batch.column(1).to_pylist()], np.int64)
                row = np.repeat(np.arange(len(batch)), np.diff(batch.column(2).offsets))
                term, often = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
                _score_tiles(tiles.value, words, batch.column(0).to_numpy(), row, term, 1_000_000_000 * often // (1000 * often + damping[row]), best)
        found = [len(ids) for ids in best.ids]
        yield pa.RecordBatch.from_arrays(
            [pa.array([i for i, n in zip(item_ids, found) for _ in range(n)], pa.int64()),
             pa.array(np.concatenate([np.zeros(0, np.int64), *best.ids])), pa.array(np.concatenate([np.zeros(0, np.int64), *best.scores]))],
            names=["item_id", "doc_id", "score"])

    found = T.map_batches(rows.where(F.size("terms") > 0), score, "item_id long, doc_id long, score long")
    return found.withColumn("part", F.spark_partition_id() % 64)


def _score_tiles(tiles: list[Tile], words: int, ids: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray, best: Best) -> None:
    """Add the scores of some documents, given as (row, term, impact), to the best of every item."""
    scores, column = None, np.full(words, -1)
    for no, tile in enumerate(tiles):
        column[:] = -1
        column[tile.terms] = np.arange(len(tile.terms))
        own = column[term]
        inside = own >= 0
        impacts = np.zeros((len(ids), len(tile.terms)))
        impacts[row[inside], own[inside]] = impact[inside]
        part = (impacts @ tile.weights).astype(np.int64)
        scores = part if scores is None else scores + part
        if no + 1 == len(tiles) or tiles[no + 1].first != tile.first:
            best.add(tile.first, ids, scores)
            scores = None


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *rows]), kind))
