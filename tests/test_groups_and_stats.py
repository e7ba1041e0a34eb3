"""Duplicate groups against a union-find, and rank statistics against pandas."""

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from flatlens.operators import dedup_groups as DG
from flatlens.operators import features as FE
from flatlens.operators import statistics as ST


def union_find_groups(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    keys = {}
    for row_no, lid, url, addr, price, area in rows:
        ks = []
        if url is not None and url != "https://dom.example":
            ks.append(("u", url))
        if lid is not None:
            ks.append(("i", lid))
        if price is not None and area is not None and addr is not None:
            ks.append(("c", price, area, addr))
        for k in ks:
            if k in keys:
                union(keys[k], row_no)
            else:
                keys[k] = row_no
    comp = {r[0]: find(r[0]) for r in rows}
    sizes = pd.Series(list(comp.values())).value_counts().to_dict()
    return sorted((r, g, sizes[g]) for r, g in comp.items())


def test_duplicate_groups_match_union_find(spark):
    rnd = np.random.default_rng(3)
    rows = []
    for i in range(300):
        rows.append((
            i,
            str(rnd.integers(0, 120)) if rnd.random() > 0.1 else None,
            "https://dom.example" if rnd.random() < 0.2 else f"https://dom.example/a/{rnd.integers(0, 150)}",
            f"addr {rnd.integers(0, 40)}" if rnd.random() > 0.2 else None,
            int(rnd.integers(1, 30)) * 1000000 if rnd.random() > 0.1 else None,
            float(rnd.integers(30, 40)),
        ))
    df = spark.createDataFrame(rows, "row_no long, listing_id string, listing_url string, address string, "
                                     "price_kzt long, area_m2 double")
    got = sorted(tuple(r) for r in DG.duplicate_listing_groups(df).collect())
    assert got == union_find_groups(rows)


def test_long_chain_is_one_group(spark):
    """5,000 rows, each linked to the next only: over its URL or its id in turn."""
    n = 5000
    rows = [(i, f"u{i // 2}", f"i{(i + 1) // 2}", None, None, None) for i in range(n)]
    df = spark.createDataFrame(rows, "row_no long, listing_url string, listing_id string, price_kzt long, area_m2 double, address string")
    got = DG.duplicate_listing_groups(df).agg(F.max("group_id"), F.min("group_size"), F.count("row_no")).first()
    assert tuple(got) == (0, n, n)


def test_spearman_small_case(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (2, 3.0), (3, 4.0)], "rooms int, price_per_m2 double")
    row = ST.spearman_pair(df, "rooms", "price_per_m2", 4).first()
    assert row.spearman == 0.9487 and row.pairs == 4


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(1, 40)), min_size=2, max_size=60))
def test_average_ranks_match_pandas(spark, pairs):
    pdf = pd.DataFrame(pairs, columns=["x", "y"])
    df = spark.createDataFrame(pdf)
    ranks = {r.x: r["rank"] for r in ST.average_ranks(df, "x", buckets=3).collect()}
    expected = pdf["x"].rank(method="average")
    for x, r in zip(pdf["x"], expected):
        assert abs(ranks[x] - r) < 1e-9


def brute_force_bins(values, labels):
    """Exact quantile edges (position q*(n-1), linear interpolation) with fractions."""
    from fractions import Fraction

    v = sorted(values)
    k = len(labels)
    edges = []
    for i in range(k + 1):
        pos = Fraction(i, k) * (len(v) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(v) - 1)
        edges.append(v[lo] + (v[hi] - v[lo]) * (pos - lo))
    if len(set(edges)) < len(edges):
        return [None] * len(v)
    out = []
    for x in v:
        out.append(next(labels[i] for i in range(k) if x <= edges[i + 1]))
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=50))
def test_quantile_bins_match_brute_force(spark, values):
    pdf = pd.DataFrame({"v": [float(v) for v in values]})
    labels = ("a", "b", "c")
    got = [r.b for r in FE.quantile_bins(spark.createDataFrame(pdf), "v", labels, "b")
           .select("v", "b").orderBy("v").collect()]
    assert got == brute_force_bins(values, labels)
