"""JSON exports for dashboards.

Listings are written as JSON Lines with every key present: NULL, NaN and infinities become
``null`` (never strings), and text is written as UTF-8 characters, not escapes. Analytics
documents are built by Spark as one JSON text per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def finite_or_null(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities in floating columns with NULL."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(finite_or_null(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines files, NULL fields written as null."""
    null_non_finite(df).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def matrix(long: DataFrame, row: str, col: str, value: str, order: list[str],
           col_order: list[str] | None = None) -> Column:
    """A {columns, index, values} matrix aggregate over a long table.

    Rows follow ``order`` and columns ``col_order`` (default: the same). Meant for a small
    long table: a correlation or describe matrix has one entry per pair of named columns.
    """
    col_order = list(order) if col_order is None else list(col_order)

    def pos_map(names):
        return F.create_map(*[x for i, k in enumerate(names) for x in (F.lit(k), F.lit(i))])

    cell = F.struct(pos_map(order)[F.col(row)].alias("r"), pos_map(col_order)[F.col(col)].alias("c"),
                    F.col(value).alias("v"))
    cells = F.sort_array(F.collect_list(cell))
    return F.struct(
        F.array(*[F.lit(c) for c in col_order]).alias("columns"),
        F.array(*[F.lit(c) for c in order]).alias("index"),
        F.transform(
            F.sequence(F.lit(0), F.lit(len(order) - 1)),
            lambda r: F.transform(F.filter(cells, lambda x: x["r"] == r), lambda x: x["v"]),
        ).alias("values"),
    )
