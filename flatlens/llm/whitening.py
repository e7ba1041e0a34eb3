"""Whitening of embeddings by polarisation: all covariances from variances of sums.

The covariance of two dimensions is half of what the variance of their sum exceeds the sum of
their variances by. So the tasks only add up squares, one total for every dimension and for every
pair of dimensions, and no table of products is built. Vectors are first put on a grid of whole
numbers and centred there, which makes every total exact, whatever the order of the additions. The
driver receives one number per pair of dimensions and finds the principal components.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.llm import tables as T

#: Grid points per unit of a vector's entries, and rows whose pair sums are held at once.
GRID, ROWS_AT_ONCE = 256, 4096


@dataclass
class Whitening:
    """Mean, covariance and leading components of ``n`` distinct grid vectors.

    The mean is ``base + rest / n`` in every dimension, in whole numbers with 0 <= rest < n.
    """

    n: int
    base: np.ndarray
    rest: list[int]
    covariance: np.ndarray
    components: np.ndarray  # one unit vector per column
    spread: np.ndarray      # its variance

    @property
    def explained(self) -> np.ndarray:
        total = np.trace(self.covariance)
        return self.spread / total if total > 0 else np.full(len(self.spread), np.nan)

    def project(self, grid: np.ndarray) -> np.ndarray:
        """Centred vectors on the components, scaled to variance 1; not a number without spread."""
        scale = np.where(self.spread > 0, self.spread, np.nan) ** 0.5
        return (grid - self.base - np.array([r / max(self.n, 1) for r in self.rest])) @ (self.components / scale)

    def deviation(self, grid: np.ndarray) -> list[int]:
        """Squared distance of every vector from the mean, times n squared: a whole number."""
        own = (grid - self.base).astype(object)
        return [int(d) for d in ((self.n * own - np.array(self.rest, object)) ** 2).sum(1)]


def pair_totals(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of squares over the rows: of every dimension, and of the sum of every pair (i < j)."""
    largest = int(np.abs(rows).max(initial=0))
    if 4 * largest ** 2 * max(len(rows), 1) >= 2 ** 63:
        rows = rows.astype(object)  # whole numbers without a bound
    squares = lambda values: (values * values).sum(0)
    pairs = [squares(rows[:, i + 1:] + rows[:, i:i + 1]) for i in range(rows.shape[1] - 1)]
    return squares(rows), np.concatenate(pairs) if pairs else squares(rows)[:0]


def covariance(n: int, rest: list[int], single: list[int], pair: list[int]) -> np.ndarray:
    """Covariances from sums of squares of vectors centred at the whole part of the mean.

    ``rest`` holds what is left of every dimension's sum after that. Everything is exact up to the
    one division at the end.
    """
    width, at = len(rest), 0
    own = [n * s - r * r for s, r in zip(single, rest)]
    out = np.zeros((width, width))
    for i in range(width):
        out[i, i] = own[i] / (n * n)
        for j in range(i + 1, width):
            both = n * pair[at] - (rest[i] + rest[j]) ** 2
            out[i, j] = out[j, i] = (both - own[i] - own[j]) / (2 * n * n)
            at += 1
    return out


def principal(cov: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` unit eigenvectors with the largest eigenvalues, and those.

    The largest entry of each is positive. Eigenvalues that rounding can't tell from zero are zero.
    """
    values, vectors = np.linalg.eigh(cov) if len(cov) else (np.zeros(0), np.zeros((0, 0)))
    values, vectors = values[::-1][:count], vectors[:, ::-1][:, :count]
    values = np.where(values > len(cov) * 1e-14 * max(values.max(initial=0), 0), values, 0.0)
    largest = np.abs(vectors).argmax(0) if len(cov) else np.zeros(0, int)
    return vectors * np.where(vectors[largest, np.arange(len(values))] < 0, -1.0, 1.0), values


def on_grid(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, grid): every usable vector as whole numbers, rounded down."""
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), vector.alias("vector")).where(F.col("vector").isNotNull() & usable)
    return rows.select("id", F.transform("vector", lambda x: F.floor(x * GRID)).alias("grid"))


def _totals(rows: DataFrame, width: int, sums_of) -> list[int]:
    """Exact totals over all rows; ``sums_of`` gives those of a matrix of some grid vectors."""
    def add_up(batches):
        sums = None
        for batch in batches:
            grid = _matrix(batch.column(0), width)
            for at in range(0, len(grid), ROWS_AT_ONCE):
                own = sums_of(grid[at:at + ROWS_AT_ONCE]).astype(object)
                sums = own if sums is None else sums + own
        if sums is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), _decimals(sums)], names=["no", "total"])

    per_task = T.map_batches(rows, add_up, "no int, total decimal(38,0)")
    return [int(row["total"]) for row in per_task.groupBy("no").agg(F.sum("total").alias("total")).orderBy("no").collect()]


def fit_whitening(distinct: DataFrame, width: int, count: int = 4) -> Whitening:
    """Fit on ``distinct``, a table of one column with different grid vectors of ``width`` entries."""
    n = distinct.count()
    if not n or not width:
        return Whitening(n, np.zeros(width, np.int64), [0] * width, np.zeros((width, width)), *principal(np.zeros((width, width)), count))
    split = [divmod(total, n) for total in _totals(distinct, width, lambda grid: grid.sum(0))]
    base, rest = np.array([whole for whole, _ in split], np.int64), [left for _, left in split]
    sums = _totals(distinct, width, lambda grid: np.concatenate(pair_totals(grid - base)))
    cov = covariance(n, rest, sums[:width], sums[width:])
    return Whitening(n, base, rest, cov, *principal(cov, count))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 4) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) per vector and component.

    Entries become whole 256ths, rounded down. Means and covariances are those of the ``n``
    distinct vectors on that grid, so copies weigh nothing. ``deviation`` is the squared distance
    from the mean times n squared, exact. ``whitened`` is the vector's coordinate on the component,
    scaled to variance 1, and ``explained`` the component's share of all variance.
    ``identity_error`` is how far the covariance of the whitened distinct vectors is from the
    identity, measured on them.

    Vectors that are NULL, hold NULL or non-finite entries, or have another length than most get no
    row; repeated rows and rows without an id get one each. Where a component has no spread (equal
    vectors, a single one), ``whitened`` is NULL. Other columns are ignored.
    """
    rows = T.staged(on_grid(vectors, id_col, vector_col), "grid-vectors")
    width = rows.groupBy(F.size("grid").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = width["width"] if width else 0
    rows = rows.where(F.size("grid") == width)
    distinct = T.staged(rows.select("grid").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, width, count)
    numbers = range(1, len(model.spread) + 1)
    explained = {k: float(e) for k, e in zip(numbers, model.explained)}

    def project(batches):
        for batch in batches:
            grid = _matrix(batch.column(1), width)
            own = model.project(grid) if len(grid) else np.zeros((0, len(numbers)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _decimals(model.deviation(grid)),
                 *[pa.array(own[:, k - 1], from_pandas=True) for k in numbers]], names=["id", "deviation", *[f"w{k}" for k in numbers]])

    id_type = rows.schema["id"].dataType.simpleString()
    schema = ", ".join([f"id {id_type}", "deviation decimal(38,0)", *[f"w{k} double" for k in numbers]])
    fitted = T.map_batches(distinct.select(F.lit(None).cast(id_type).alias("id"), "grid"), project, schema)
    error = _identity_error(fitted, [k for k in numbers if model.spread[k - 1] > 0])
    parts = [F.struct(F.lit(k).alias("component"), F.col(f"w{k}").alias("whitened"),
                      F.nanvl(F.lit(explained[k]), F.lit(None)).alias("explained")) for k in numbers]
    none = F.array().cast("array<struct<component:int,whitened:double,explained:double>>")
    out = T.map_batches(rows, project, schema).select("id", "deviation", F.explode(F.array(*parts) if parts else none).alias("c"))
    return out.select(F.col("id").alias(id_col), "c.component", F.lit(model.n).cast("long").alias("n"), "deviation", "c.whitened",
                      "c.explained", F.lit(error).cast("double").alias("identity_error"))


def _identity_error(whitened: DataFrame, numbers: list[int]) -> float | None:
    """Largest difference between the covariance of the whitened columns and the identity."""
    pairs = [(i, j) for i in numbers for j in numbers if i <= j]
    if not pairs:
        return None
    found = whitened.agg(*[F.covar_pop(f"w{i}", f"w{j}") for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _decimals(numbers) -> pa.Array:
    return pa.array([Decimal(int(d)) for d in numbers], pa.decimal128(38, 0))
