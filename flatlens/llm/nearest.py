"""Approximate nearest neighbours with few stable projections, kd-trees and a chi-square test.

Every vector is projected onto a handful of random Gaussian directions. The squared projected
distance, divided by the squared true distance, follows a chi-square distribution, so projected
neighbours are verified in order of their projected distance until the test says that a closer
vector would, with the asked confidence, have shown up by now.

The upper levels of the kd-tree, fitted on a bounded sample of projections, cut the table into
cells; each cell gets the lower levels inside a task. A query first searches its own cell. The
distance that it finds there then rules out other cells and, in the cells that remain, other
vectors by their projections alone; only the rest are compared in full. How many remain depends on
the data: the closer the neighbours are against the average distance, the fewer.
"""

from __future__ import annotations

import heapq
from math import ceil, exp, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlens.llm import tables as T

DIRECTIONS, LEAF = 32, 64


def chi_square_quantile(confidence: float, freedom: int) -> float:
    """Inverse of the chi-square distribution for an even number of degrees of freedom."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x, term, rest = (low + high) / 2, 1.0, 0.0
        for k in range(freedom // 2):
            rest, term = rest + term, term * (low + high) / 4 / (k + 1)
        low, high = (x, high) if 1 - exp(-x / 2) * rest < confidence else (low, x)
    return low


class KdTree:
    """A complete kd-tree: every level halves its cells at the median of their widest direction."""

    def __init__(self, points: np.ndarray, levels: int):
        self.cells = [np.arange(len(points))]
        self.splits: list[tuple[int, float]] = []  # breadth first, as in a heap
        for _ in range(levels):
            cells = []
            for rows in self.cells:
                own = points[rows]
                axis = int(np.argmax(own.max(0) - own.min(0))) if len(rows) else 0
                cut = float(np.median(own[:, axis])) if len(rows) else 0.0
                left = own[:, axis] < cut
                self.splits.append((axis, cut))
                cells += [rows[left], rows[~left]]
            self.cells = cells

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        axes = np.array([axis for axis, _ in self.splits], np.int64)
        cuts = np.array([cut for _, cut in self.splits])
        node, rows = np.zeros(len(points), np.int64), np.arange(len(points))
        while len(axes) and node[0] < len(axes):
            node = 2 * node + 1 + (points[rows, axes[node]] >= cuts[node])
        return node - len(axes)

    def nearby(self, point: np.ndarray):
        """(squared projected distance, cell), nearest cells first."""
        waiting = [(0.0, 0, (0.0,) * len(point))]
        while waiting:
            distance, node, sides = heapq.heappop(waiting)
            if node >= len(self.splits):
                yield distance, node - len(self.splits)
                continue
            axis, cut = self.splits[node]
            gap = float(point[axis]) - cut
            near, far = (2 * node + 1, 2 * node + 2) if gap < 0 else (2 * node + 2, 2 * node + 1)
            heapq.heappush(waiting, (distance, near, sides))
            longer = max(abs(gap), sides[axis])
            beyond = distance - sides[axis] ** 2 + longer ** 2
            heapq.heappush(waiting, (beyond, far, (*sides[:axis], longer, *sides[axis + 1:])))


def search(tree: KdTree, ids: np.ndarray, vectors: np.ndarray, points: np.ndarray, query_id: int, query: np.ndarray,
           point: np.ndarray, count: int, limit: float, reach: float = np.inf) -> tuple[list[tuple[float, int]], int]:
    """The nearest ``count`` (distance, id) that the test lets through, and how many vectors were
    compared in full; ``reach`` is the distance within which the query already has enough neighbours."""
    best: list[tuple[float, int]] = []
    compared = 0
    for projected, cell in tree.nearby(point):
        if projected > limit * reach ** 2:
            break
        rows = tree.cells[cell]
        rows = rows[((points[rows] - point) ** 2).sum(1) <= limit * reach ** 2]
        if not len(rows):
            continue
        compared += len(rows)
        distance = np.sqrt(((vectors[rows] - query) ** 2).sum(1))
        best += [(d, i) for d, i in zip(distance.tolist(), ids[rows].tolist()) if d <= reach and i != query_id]
        if len(best) >= count:
            best = heapq.nsmallest(count, best)
            reach = min(reach, best[-1][0])
    return heapq.nsmallest(count, best), compared


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 10,
            confidence: float = 0.95, sample_rows: int = 20_000, cell_rows: int = 8_192, seed: int = 11) -> DataFrame:
    """(query_id, rank, vec_id, score): about the nearest ``count`` vectors of every query.

    The score is the Euclidean distance in double precision; ties go to the smaller id. A query
    isn't its own neighbour. Vectors that are NULL, zero, of another length than most, or hold NULL
    or non-finite components take no part, nor do rows without an id. Repeated ids count once per
    row. ``confidence`` is that of the stopping test for each neighbour. Cells with more than twice
    ``cell_rows`` vectors are searched in slices, one task each.
    """
    usable = _usable(vectors, id_col, vector_col)
    width = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = width["width"] if width else 1
    rows = usable.where(F.size("vector") == width)
    # Of equal vectors only the smallest ids can be among the nearest, so a vector that a third of
    # the table shares doesn't fill a cell. Spark applies the limit before it shuffles.
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    rows = T.staged(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1).drop("copy"), "vectors")
    total = rows.count()
    directions = np.random.default_rng(seed).standard_normal((width, DIRECTIONS))
    # The sample only decides where cells are cut; every row is in the index.
    sample = rows.orderBy(F.xxhash64("id")).limit(sample_rows).select("vector").toPandas()["vector"]
    points = np.stack(sample.to_numpy()) @ directions if len(sample) else np.zeros((0, DIRECTIONS))
    levels = max(0, min(ceil(log2(max(total, 1) / cell_rows)), int(log2(max(len(sample), 1)))))
    cells, limit = KdTree(points, levels), chi_square_quantile(confidence, DIRECTIONS)

    def place(batches):
        for batch in batches:
            own = _matrix(batch.column(1), width)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cells.cell_of(own @ directions) if len(own) else [], pa.int64())],
                                             names=["id", "vector", "cell"])

    def visit(batches):
        """Every cell that the test can't rule out, given the distance found at home."""
        for batch in batches:
            ids, own, home, reach = batch.column(0), _matrix(batch.column(1), width), *(batch.column(i).to_pylist() for i in (2, 3))
            to, cell = [], []
            for i, point in enumerate(own @ directions if len(own) else ()):
                for projected, other in cells.nearby(point):
                    if projected > limit * (np.inf if reach[i] is None else reach[i]) ** 2:
                        break
                    if other != home[i]:
                        to.append(i)
                        cell.append(other)
            to = pa.array(to, pa.int64())
            yield pa.RecordBatch.from_arrays([ids.take(to), batch.column(1).take(to), pa.array(cell, pa.int64()), batch.column(3).take(to)],
                                             names=["id", "vector", "cell", "reach"])

    def look(key, found, asked):
        own = _matrix(found.column("vector").combine_chunks(), width)
        ids, asked_for = found.column("id").to_numpy(), _matrix(asked.column("vector").combine_chunks(), width)
        projected = own @ directions
        tree = KdTree(projected, max(0, ceil(log2(max(len(own), 1) / LEAF)))) if len(own) else None
        out: list[tuple[int, int, float]] = []
        for query_id, query, reach in zip(asked.column("id").to_pylist(), asked_for, asked.column("reach").to_pylist()):
            if tree:
                hits = search(tree, ids, own, projected, query_id, query, query @ directions, count, limit,
                                 np.inf if reach is None else reach)[0]
                out += [(query_id, i, d) for d, i in hits]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                        names=["query_id", "vec_id", "score"])

    found_schema = "query_id long, vec_id long, score double"
    index = T.staged(T.map_batches(rows, place, "id long, vector array<double>, cell long"), "vector-cells")
    asked = _usable(queries, id_col, vector_col).where(F.size("vector") == width).dropDuplicates(["id"])
    asked = T.staged(T.map_batches(asked, place, "id long, vector array<double>, cell long"), "queries")
    # One row per cell, so at most as many as the sample.
    crowd = index.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / (2 * cell_rows)).alias("slices"))
    crowd = T.staged(crowd, "slices")
    in_cells = index.join(F.broadcast(crowd), "cell").select(
        "id", "vector", "cell", F.expr("pmod(xxhash64(id), slices)").alias("slice")).groupBy("cell", "slice")

    def in_slices(asked: DataFrame):
        return asked.join(F.broadcast(crowd), "cell").select(
            "id", "vector", "reach", "cell", F.explode(F.expr("sequence(0L, slices - 1)")).alias("slice")).groupBy("cell", "slice")

    home = T.staged(in_cells.cogroup(in_slices(asked.withColumn("reach", F.lit(None).cast("double")))).applyInArrow(
        look, found_schema), "neighbours")
    # With fewer than ``count`` neighbours at home, nothing can be ruled out yet.
    reach = home.groupBy(F.col("query_id").alias("id")).agg(
        F.get(F.sort_array(F.collect_list("score")), F.lit(count - 1)).alias("reach"))
    elsewhere = T.map_batches(asked.join(reach, "id", "left").select("id", "vector", "cell", "reach"), visit,
                              "id long, vector array<double>, cell long, reach double")
    away = in_cells.cogroup(in_slices(elsewhere)).applyInArrow(look, found_schema)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return home.union(away).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
