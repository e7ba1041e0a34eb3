"""Near-duplicate texts by SimHash, with a table of distances to reference fingerprints.

Every text gets a 64-bit fingerprint of its word shingles. To find all pairs of fingerprints
that differ in few bits without comparing all pairs, each distinct fingerprint is described by
its Hamming distances to many fixed reference fingerprints (pivots):

* Routing. The 64 bits are cut into blocks, and each block has pivots that differ from the
  base pivot inside that block only. The distances to them, less the distance to the base
  pivot, therefore depend on that block alone. Fingerprints with at most ``max_bits``
  differing bits agree on at least ``blocks - max_bits`` whole blocks, so they meet under at
  least one choice of two blocks with equal relative distances. No link can be missed.
* Discarding. By the triangle inequality, the distances of two linked fingerprints to any
  pivot differ by at most ``max_bits``. Pairs with a larger coordinate difference are dropped.
* Verifying. What survives is compared bit by bit.

Texts with equal fingerprints are one vertex, so groups of copies cost one row. Inside a
bucket only the links of a spanning forest are written, never all pairs.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.llm import tables as T
from flatlens.operators.components import components

BITS = 64
PIVOTS_PER_BLOCK = 8
#: Buckets up to this many fingerprints are compared shift by shift, all buckets at once.
SHIFTED = 32


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """SimHash of a UTF-8 text: lower-cased (A-Z) words, word shingles, XXH64 with seed 42.

    A bit is set if it is set in over half of the shingle hashes. Fewer words than a shingle
    make one shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = list(accumulate(map(len, words), lambda end, n: end + n + 1))
    starts = [0, *(end + 1 for end in ends)]
    last = ends[shingle_words - 1:] or ends[-1:]
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, last)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(bits), 255):  # sums of 255 bits fit a byte
        counts += np.add.reduce(bits[at:at + 255], axis=0, dtype=np.uint8)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """(doc_id, print) of every text; ``print`` holds the 64 bits as a signed long."""
    def run(batches):
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in T.utf8_values(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
                names=["doc_id", "print"])

    return T.map_batches(T.keyed_texts(docs, id_col, text_col), run, "doc_id long, print long")


@lru_cache(maxsize=8)
def pivots(blocks: int) -> tuple[np.ndarray, list[slice]]:
    """Reference fingerprints, the base one first, and the columns of each block's pivots."""
    random = np.random.default_rng(blocks)
    base = random.integers(0, 2, BITS)
    rows, columns = [base], []
    for block in np.array_split(np.arange(BITS), blocks):
        columns.append(slice(len(rows), len(rows) + PIVOTS_PER_BLOCK))
        for _ in range(PIVOTS_PER_BLOCK):
            row = base.copy()
            row[block] ^= random.integers(0, 2, len(block))
            rows.append(row)
    packed = np.packbits(np.array(rows, np.uint8), axis=1, bitorder="little")
    return packed.view("<u8").ravel(), columns


def pivot_distances(prints: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Hamming distances, one row per fingerprint and one column per reference."""
    return np.bitwise_count(prints[:, None] ^ references[None, :]).astype(np.int8)


def blocks_for(n_prints: int, max_bits: int) -> int:
    """Blocks so many that the bits of two-out-of-all agreement tell ``n_prints`` apart.

    With ``b`` blocks, ``b - max_bits`` of them agree; more blocks make longer keys and more
    routes. The choice changes the work only, never the links found.
    """
    blocks = max_bits + 2
    while blocks < max_bits + 6 and (blocks - max_bits) * BITS / blocks < np.log2(max(n_prints, 2)) + 2:
        blocks += 1
    return blocks


def _routes(prints: DataFrame, blocks: int, max_bits: int) -> DataFrame:
    """(route, print): every fingerprint once per choice of agreeing blocks."""
    choices = list(combinations(range(blocks), blocks - max_bits))

    def run(batches):
        references, columns = pivots(blocks)
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            table = pivot_distances(own.view(np.uint64), references)
            relative = table - table[:, :1]
            keys = [hash_rows(np.hstack([relative[:, columns[b]] for b in chosen]), no)
                    for no, chosen in enumerate(choices)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(np.tile(own, len(choices)))],
                names=["route", "print"])

    return T.map_batches(prints.select("print"), run, "route long, print long")


def hash_rows(rows: np.ndarray, seed: int) -> np.ndarray:
    """One signed 64-bit hash per row of small integers. Equal rows get equal hashes; a clash of
    different rows only adds a pair to verify."""
    value = np.full(len(rows), seed + 1, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for column in rows.T:
        value = (value ^ column.astype(np.uint64)) * np.uint64(0xFF51AFD7ED558CCD)
        value ^= value >> np.uint64(32)
    return value.view(np.int64)


def near(table_a, table_b, a, b, max_bits: int) -> np.ndarray:
    """Mask of the pairs that the pivot distances don't discard and the bits confirm."""
    kept = np.abs(table_a - table_b).max(axis=-1) <= max_bits
    kept[kept] = np.bitwise_count(a[kept] ^ b[kept]) <= max_bits
    return kept


def link_buckets(routes: np.ndarray, prints: np.ndarray, references: np.ndarray,
                 max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside runs of equal ``routes``, enough to connect all that are connected there."""
    starts = np.flatnonzero(np.r_[True, routes[1:] != routes[:-1]])
    sizes = np.diff(np.r_[starts, len(routes)])
    left, right = [], []
    small = np.repeat((sizes > 1) & (sizes <= SHIFTED), sizes)
    own, keys = prints[small], routes[small]
    table = pivot_distances(own, references)
    for shift in range(1, SHIFTED):
        at = np.flatnonzero(keys[shift:] == keys[:-shift])
        if not len(at):
            break
        at = at[near(table[at], table[at + shift], own[at], own[at + shift], max_bits)]
        left.append(own[at])
        right.append(own[at + shift])
    for start, size in zip(starts[sizes > SHIFTED], sizes[sizes > SHIFTED]):
        rest = prints[start:start + size]
        table = pivot_distances(rest, references)
        waiting = np.arange(1, size)
        reached = [0]
        while len(waiting):  # each fingerprint is held only against those not yet connected
            if not reached:
                reached, waiting = [waiting[0]], waiting[1:]
                continue
            at = reached.pop()
            hit = near(table[waiting], table[at], rest[waiting], np.full(len(waiting), rest[at]), max_bits)
            left.append(np.full(hit.sum(), rest[at]))
            right.append(rest[waiting[hit]])
            reached.extend(waiting[hit])
            waiting = waiting[~hit]
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def print_links(prints: DataFrame, blocks: int, max_bits: int = 4) -> DataFrame:
    """(a, b): links between distinct fingerprints that connect exactly those reachable over
    steps of at most ``max_bits`` differing bits."""
    routed = _routes(prints, blocks, max_bits)
    routed = routed.repartition("route").sortWithinPartitions("route")

    def run(batches):
        references, _ = pivots(blocks)
        held = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        for batch in batches:
            route = np.r_[held[0], batch.column(0).to_numpy(zero_copy_only=False)]
            own = np.r_[held[1], batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)]
            if not len(route):
                continue
            cut = int(np.searchsorted(route, route[-1]))  # the last bucket may go on
            held = (route[cut:], own[cut:])
            yield _link_batch(*link_buckets(route[:cut], own[:cut], references, max_bits))
        yield _link_batch(*link_buckets(*held, references, max_bits))

    return T.map_batches(routed, run, "a long, b long").distinct()


def _link_batch(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64))],
                                      names=["a", "b"])


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, print, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that a document reaches over links of at most
    ``max_bits`` differing bits. A NULL text counts as empty; texts without words have
    fingerprint 0 and are linked like any other. Repeated rows stay. A row without an id keeps
    its fingerprint and gets the smallest id of its group, NULL if the group has none.
    """
    marked = T.staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = T.staged(marked.groupBy("print").agg(F.min("doc_id").alias("low")), "prints")
    links = print_links(distinct, blocks_for(distinct.count(), max_bits), max_bits)
    joined = components(links).select(F.col("id").alias("print"), F.col("component_id").alias("root"))
    rooted = T.staged(distinct.join(joined, "print", "left").select(
        "print", "low", F.coalesce("root", "print").alias("root")), "roots")
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    members = T.staged(rooted.join(lowest, "root").select("print", "component_id"), "components")
    return marked.join(members, "print").select("doc_id", "print", "component_id")
