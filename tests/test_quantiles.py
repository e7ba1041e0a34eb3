"""Exact quantiles by rank against numpy, with skewed groups, gaps and missing values."""

import random

import numpy as np
import pytest

from flatlens.operators.quantiles import group_quantiles, with_medians

QUANTILES = (0.0, 0.01, 0.25, 0.5, 0.9, 1.0)


@pytest.mark.parametrize("few_groups", [True, False])
def test_quantiles_equal_numpy(spark, few_groups):
    pick = random.Random(6)
    rows = [("hot", pick.choice([pick.randint(0, 10 ** 9), 5_000_000])) for _ in range(900)]
    rows += [("gap", v) for v in (1, 2, 3, 4, 10 ** 9, 10 ** 9 + 7)]
    rows += [("signs", pick.choice([-1, 1]) * pick.random() * pick.choice([1, 1e6])) for _ in range(99)]
    rows += [("one", 7), ("none", None), ("some", None), ("some", 3), ("some", 4)]
    rows = [(group, None if v is None else float(v), pick.randint(0, 3)) for group, v in rows]
    df = spark.createDataFrame(rows, "k string, v double, w int").repartition(7)
    got = {r.k: r for r in group_quantiles(df, ["v", "w"], QUANTILES, ["k"], few_groups).collect()}
    assert got.keys() == {"hot", "gap", "signs", "one", "none", "some"} and got["none"].v == [None] * len(QUANTILES)
    for group in got:
        for column, values in (("v", [v for k, v, _ in rows if k == group and v is not None]), ("w", [w for k, _, w in rows if k == group])):
            if values:
                assert got[group][column] == pytest.approx(np.quantile(values, QUANTILES).tolist(), rel=1e-12)


def test_quantiles_of_a_whole_table(spark):
    df = spark.range(1001).selectExpr("id * 1000 as v")
    assert group_quantiles(df, ["v"], (0.5, 0.0005)).collect()[0].v == [500_000.0, 500.0]
    assert group_quantiles(df.limit(0), ["v"], (0.5,)).collect()[0].v == [None]
    assert with_medians(df.selectExpr("count(*) as n"), df, {"m": "v"}).collect() == [(1001, 500_000.0)]

