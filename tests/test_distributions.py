"""Distribution jobs against numpy/pandas brute force on the cleaned sf0.01 listings."""

import math

import numpy as np
import pandas as pd
import pytest

from flatlens.operators import features as FE
from flatlens.plans import market_jobs as MJ
from flatlens.plans.cleaning import cleaned_listings


@pytest.fixture(scope="module")
def cleaned(spark, sf001):
    df = FE.market_segment(cleaned_listings(spark, sf001)).withColumn("floor_level", FE.floor_level())
    return FE.collapse_rare_bathroom(df).toPandas()


def close(a, b, tol=1e-6):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return a is None and b is None or (a is not None and b is not None and math.isnan(a) and math.isnan(b))
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def test_box_stats(spark, sf001, cleaned):
    views = {"price_by_district": ("price_kzt", "district"), "price_by_floor_level": ("price_kzt", "floor_level"),
             "m2_by_segment": ("price_per_m2", "market_segment"), "m2_by_bathroom": ("price_per_m2", "bathroom_group")}
    got = {(r.view, r.group_value): r for r in MJ.box_stats(spark, sf001).collect()}
    n_groups = 0
    for view, (value, group) in views.items():
        for g, part in cleaned.dropna(subset=[group, value]).groupby(group):
            x = part[value].astype(float).to_numpy()
            q1, med, q3 = np.quantile(x, [0.25, 0.5, 0.75])
            iqr = q3 - q1
            wl = min(x[x >= q1 - 1.5 * iqr].min(), q1)
            wh = max(x[x <= q3 + 1.5 * iqr].max(), q3)
            r = got[(view, str(g))]
            assert all(close(a, b) for a, b in [(r.q1, q1), (r.median, med), (r.q3, q3),
                                                (r.whisker_low, wl), (r.whisker_high, wh)])
            assert r.outliers == int(((x < wl) | (x > wh)).sum()) and r.listings == len(x)
            n_groups += 1
    assert n_groups == len(got)


def test_histogram_iqr(spark, sf001, cleaned):
    x = cleaned["price_per_m2"].to_numpy(float)
    counts, edges = np.histogram(x, bins=60, range=(x.min(), x.max()))
    rows = sorted(MJ.histogram_iqr(spark, sf001).collect(), key=lambda r: r.bin)
    assert [r.listings for r in rows] == counts.tolist()
    p25, p75 = np.quantile(x, [0.25, 0.75])
    assert [r.in_iqr for r in rows] == [bool(p25 <= e <= p75) for e in edges[:-1]]
    assert close(rows[0].median, float(np.median(x)))


def test_kde_by_district(spark, sf001, cleaned):
    got = {(r.district, r.point): r for r in MJ.kde_by_district(spark, sf001).collect()}
    for d, part in cleaned.groupby("district"):
        x = part["price_per_m2"].to_numpy(float) / 1000.0
        n, s = len(x), x.std(ddof=1)
        if n <= 1 or s == 0:
            continue
        h = s * n ** (-0.2)
        grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
        dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(1) / (n * h * math.sqrt(2 * math.pi))
        for i in (0, 57, 199):
            assert close(got[(d, i)].x, grid[i]) and close(got[(d, i)].density, dens[i])


def test_linear_trend(spark, sf001, cleaned):
    pts = cleaned.dropna(subset=["ceiling_height", "price_per_m2"])
    x, y = pts["ceiling_height"].to_numpy(float), pts["price_per_m2"].to_numpy(float)
    slope, intercept = np.polyfit(x, y, 1)
    rows = sorted(MJ.linear_trend(spark, sf001).collect(), key=lambda r: r.point)
    assert len(rows) == 100 and rows[0].n == len(x)
    assert close(rows[0].slope, slope, 1e-6) and close(rows[0].intercept, intercept, 1e-6)
    resid = y - (intercept + slope * x)
    s = math.sqrt((resid ** 2).sum() / (len(x) - 2))
    xs = rows[42].x
    half = 1.96 * s * math.sqrt(1 / len(x) + (xs - x.mean()) ** 2 / ((x - x.mean()) ** 2).sum())
    assert close(rows[42].upper - rows[42].fit, half, 1e-6)


def test_hexbin_counts(spark, sf001, cleaned):
    pts = cleaned.dropna(subset=["area_m2", "price_kzt"])
    x, y = pts["area_m2"].to_numpy(float), pts["price_kzt"].to_numpy(float) / 1e6
    def widen(lo, hi):
        pad = 0.1 if hi == lo else (hi - lo) * 1e-9
        return lo - pad, hi + pad
    (x0, x1), (y0, y1) = widen(x.min(), x.max()), widen(y.min(), y.max())
    sx, sy = (x1 - x0) / 35, (y1 - y0) / 20
    u, v = (x - x0) / sx, (y - y0) / sy
    au, av = np.rint(u), np.rint(v)
    bu, bv = np.floor(u) + 0.5, np.floor(v) + 0.5
    use_a = (u - au) ** 2 + 3 * (v - av) ** 2 < (u - bu) ** 2 + 3 * (v - bv) ** 2
    keys = pd.Series(list(zip(np.where(use_a, "A", "B"), np.floor(np.where(use_a, au, bu)).astype(int),
                              np.floor(np.where(use_a, av, bv)).astype(int)))).value_counts().to_dict()
    got = {(r.lattice, r.i, r.j): r.listings for r in MJ.hexbin_area_price(spark, sf001).collect()}
    assert got == keys


def test_violin_stats(spark, sf001, cleaned):
    got = {(r.house_type, r.market_segment, r.point): r for r in MJ.violin_stats(spark, sf001).collect()}
    counts = cleaned.dropna(subset=["house_type"]).groupby("house_type").size()
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:6]
    expected_keys = set()
    for house, _n in top:
        for seg, part in cleaned[cleaned.house_type == house].dropna(subset=["price_per_m2"]).groupby("market_segment"):
            x = part["price_per_m2"].to_numpy(float)
            n, s = len(x), (x.std(ddof=1) if len(x) > 1 else 0.0)
            if n <= 1 or not s > 0:
                continue
            h = s * n ** (-0.2)
            grid = np.linspace(x.min(), x.max(), 100)
            dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(1) / (n * h * math.sqrt(2 * math.pi))
            q1, med, q3 = np.quantile(x, [0.25, 0.5, 0.75])
            for i in range(100):
                r = got[(house, seg, i)]
                assert close(r.x, grid[i]) and close(r.density, dens[i])
                assert close(r.q1, q1) and close(r.median, med) and close(r.q3, q3)
                expected_keys.add((house, seg, i))
    assert set(got) == expected_keys
