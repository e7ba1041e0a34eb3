"""Attach whole-table values (bounds, medians, counts) to every row without a join.

A one-row aggregate such as the trim bounds or the room median is used as an uncorrelated
scalar subquery: Spark computes it once, merges subqueries over the same aggregate into one,
and inlines the value into the projection or filter, so no join, cross product or shuffle
is planned on the side of the large table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame


def scalar(one_row: DataFrame, name: str) -> Column:
    """The value of column ``name`` of a one-row DataFrame, as a column expression."""
    return one_row.select(name).scalar()


def with_scalars(df: DataFrame, one_row: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """``df`` with the columns of the one-row aggregate ``one_row`` added to every row."""
    cols = list(names) if names is not None else list(one_row.columns)
    return df.withColumns({n: scalar(one_row, n) for n in cols})
