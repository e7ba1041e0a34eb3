"""Exact quantiles by rank, without gathering the values of a group in one task.

A first pass finds in which range of values each quantile lies, a second one counts the values of
that range one by one and everything below and above it as a whole. The range of a value is the
whole part of its square root, so whole numbers up to M fall into sqrt(M) ranges of about 2 sqrt(M)
values each: neither pass has a long list to merge, however many rows a group has. Both are combined
map-side, so a group with a third of all rows is no special case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.operators.scalars import with_scalars

QUARTILES = (0.25, 0.5, 0.75)
MEDIAN = (0.5,)


def group_quantiles(df: DataFrame, columns: Sequence[str], quantiles: Sequence[float],
                    keys: Sequence[str] = (), few_groups: bool = True) -> DataFrame:
    """One row per group: the keys, and for each column an array of its exact quantiles.

    Quantiles are linearly interpolated; NULLs don't count, and a column without values in a group
    has NULLs. Groups without any value, or with a NULL key, have no row; without keys there is
    always exactly one row. With ``few_groups`` one row per group is sent to all tasks; pass False
    where the number of groups grows with the data.
    """
    keys, qs, numbers = list(keys), [float(q) for q in quantiles], range(len(columns))
    df = df.select(*keys, *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(columns)])
    range_of = "signum(_x{0}) * floor(sqrt(abs(_x{0})))".format
    near = (df.groupBy(*keys) if keys else df).agg(
        *[F.expr(f"percentile({range_of(i)}, array({', '.join(f'{q}D' for q in qs)}))").alias(f"_r{i}") for i in numbers])
    near = df.join(F.broadcast(near) if few_groups else near, keys) if keys else with_scalars(df, near)

    # Values outside the range of a quantile are one entry each side; a wanted rank that falls there
    # is the last below or the first above.
    entries = ", ".join(
        f"""struct({i * len(qs) + j} as _no, _x{i} as _x,
            case when {range_of(i)} < floor(_r{i}[{j}]) then double('-infinity')
                 when {range_of(i)} > ceil(_r{i}[{j}]) then double('infinity') else _x{i} end as _value)"""
        for i in numbers for j in range(len(qs)))
    counted = near.select(*keys, F.expr(f"inline(array({entries}))")).where("_x is not null").groupBy(*keys, "_no", "_value").agg(
        F.expr("count(1)").alias("_c"), F.expr("if(_value < 0, max(_x), min(_x))").alias("_x"))
    # One short list per group from here on: dealt once, for the running totals and the result.
    counted = counted.repartition(*keys) if keys else counted.repartition(1)
    group = ", ".join([*(f"`{k}`" for k in keys), "_no"])
    share = f"element_at(array({', '.join(f'{q}D' for q in qs * len(columns))}), _no + 1)"
    counted = counted.selectExpr(
        *(f"`{k}`" for k in keys), "_no", "_x", "_c", f"sum(_c) over (partition by {group} order by _value) as _upto",
        f"{share} * (sum(_c) over (partition by {group}) - 1) as _at")

    found, results = [], []
    for no in range(len(columns) * len(qs)):
        holds = f"_no = {no} and _upto - _c <= {{0}}(_at) and {{0}}(_at) < _upto".format
        found += [F.expr(f"max(_x) filter (where {holds('floor')})").alias(f"_low{no}"),
                  F.expr(f"max(_x) filter (where {holds('ceil')})").alias(f"_high{no}"),
                  F.expr(f"max(_at) filter (where _no = {no})").alias(f"_at{no}")]
        results.append(f"if(_low{no} = _high{no}, _low{no}, "
                       f"(ceil(_at{no}) - _at{no}) * _low{no} + (_at{no} - floor(_at{no})) * _high{no})")
    arrays = [F.expr(f"array({', '.join(results[i * len(qs):][:len(qs)])})").alias(c) for i, c in enumerate(columns)]
    return (counted.groupBy(*keys) if keys else counted).agg(*found).select(*keys, *arrays)


def with_medians(grouped: DataFrame, df: DataFrame, medians: dict[str, str], keys: Sequence[str] = (),
                 few_groups: bool = True) -> DataFrame:
    """``grouped``, an aggregate of ``df`` with one row per group, plus exact medians.

    ``medians`` maps each new column to the column of ``df`` whose median it holds.
    """
    found = group_quantiles(df, list(medians.values()), MEDIAN, keys, few_groups).select(
        *keys, *[F.col(c)[0].alias(name) for name, c in medians.items()])
    if not keys:
        return with_scalars(grouped, found)
    return grouped.join(F.broadcast(found) if few_groups else found, list(keys), "left")
