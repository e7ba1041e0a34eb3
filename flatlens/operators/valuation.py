"""Expected prices of listings from a least-squares model of size, place and building."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens import profile as P
from flatlens.operators import features as FE

BASE = "all"


def expected_prices(listings: DataFrame, prof: P.MarketProfile = P.DEFAULT_PROFILE) -> DataFrame:
    """Cleaned listings with ``expected_price`` and ``price_ratio`` (below 1: cheaper than expected).

    The logarithm of the price is fitted on the logarithm of the area and one indicator per value
    of each category, NULL included. Spark sums the products of all indicators; only that matrix,
    whose size depends on the number of category values and not on the rows, reaches the driver.
    """
    factors = {
        "district": F.col("district"),
        "newbuild": F.col("is_newbuild").cast("string"),
        "rooms": FE.rooms_cat(),
        "floor": FE.floor_level(),
        "building": FE.building_type(),
        "era": FE.build_year_bucket(),
        "house": F.col("house_type_group"),
    }
    terms = [F.coalesce(F.concat(F.lit(f"{name}="), value), F.lit(name)) for name, value in factors.items()]
    rows = FE.collapse_rare_house_type(listings, prof).withColumns({
        "_terms": F.array(F.lit(BASE), *terms),
        "_x": F.log("area_m2"),
        "_y": F.log(F.col("price_kzt").cast("double")),
    })
    weights, slope = _fit(rows)
    lookup = F.create_map(*[F.lit(v) for pair in weights.items() for v in pair])
    level = sum((lookup[F.col("_terms")[i]] for i in range(len(terms) + 1)), F.lit(0.0))
    expected = F.exp(level + F.lit(slope) * F.col("_x"))
    return rows.withColumn("expected_price", expected).withColumn(
        "price_ratio", F.col("price_kzt") / F.col("expected_price")).drop("_terms", "_x", "_y")


def _fit(rows: DataFrame) -> tuple[dict[str, float], float]:
    """Weight of every indicator and of the logarithm of the area, by the normal equations."""
    x, y = F.col("_x"), F.col("_y")
    cells = rows.groupBy("_terms").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"),
        F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"))
    products = (
        cells.withColumn("a", F.explode("_terms")).withColumn("b", F.explode("_terms"))
        .groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "xy")]).collect()
    )
    if not products:
        return {BASE: 0.0}, 0.0
    place = {term: i for i, term in enumerate(sorted({r.a for r in products}))}
    last = len(place)
    gram, right = np.zeros((last + 1, last + 1)), np.zeros(last + 1)
    for r in products:
        i, j = place[r.a], place[r.b]
        gram[i, j] = r.n
        if i == j:
            gram[i, last] = gram[last, i] = r.x
            right[i] = r.y
        if r.a == r.b == BASE:
            gram[last, last], right[last] = r.xx, r.xy
    # Indicators of one category add up to the base term; equal scales let the solver see that.
    scale = np.sqrt(np.maximum(np.diag(gram), 1e-300))
    solved = np.linalg.lstsq(gram / np.outer(scale, scale), right / scale, rcond=1e-11)[0] / scale
    return {term: float(solved[i]) for term, i in place.items()}, float(solved[last])
