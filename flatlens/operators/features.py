"""Derived columns of cleaned listings: segments, bins, groups, codes and labels.

Data-dependent bins (quantile edges, rare-value groups, district codes) use one aggregate
whose result is provably small: a one-row array of edges, the set of frequent values (at
most n / threshold of them, about a hundred), or the sorted districts of the profile.
That result is broadcast, so no per-row shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlens import profile as P
from flatlens.functions import text as T
from flatlens.operators.quantiles import group_quantiles
from flatlens.operators.scalars import scalar


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def market_segment(df: DataFrame, flag: str = "is_newbuild") -> DataFrame:
    new = F.coalesce(F.col(flag), F.lit(False))
    return df.withColumns(
        {
            "market_segment": F.when(new, F.lit(P.SEGMENT_NEW)).otherwise(F.lit(P.SEGMENT_SECONDARY)),
            "segment_code": new.cast("int"),
        }
    )


def quantile_bins(df: DataFrame, column: str, labels, out: str) -> DataFrame:
    """Equal-frequency bins at the interpolated quantiles 0, 1/k, ..., 1 of ``column``.

    Bins are right-closed and the first also holds the minimum. If any two edges coincide
    the whole column is NULL, as when equal-frequency binning refuses duplicate edges.
    """
    k = len(labels)
    qs = [i / k for i in range(k + 1)]
    e = scalar(group_quantiles(df, [column], qs), column)
    distinct_edges = F.size(F.array_distinct(e)) == F.lit(k + 1)
    x = F.col(column)
    label = F.lit(None).cast("string")
    for i in reversed(range(k)):
        label = F.when(x <= e[i + 1], F.lit(labels[i])).otherwise(label)
    label = F.when(x.isNotNull() & (x >= e[0]) & distinct_edges, label)
    return df.withColumn(out, label)


def price_tier(df: DataFrame, labels=P.PRICE_TIER_LABELS) -> DataFrame:
    return quantile_bins(df, "price_per_m2", labels, "price_tier")


def area_band(df: DataFrame, labels=P.AREA_BAND_LABELS) -> DataFrame:
    return quantile_bins(df, "area_m2", labels, "area_band")


def collapse_rare(
    df: DataFrame,
    column: str,
    out: str,
    min_count: int,
    min_share: float,
    rare_label: str,
    missing_label: str = P.NOT_SPECIFIED,
    protect_missing: bool = False,
) -> DataFrame:
    """Group values seen fewer than max(min_count, floor(min_share * n)) times under one label.

    Only the frequent values are collected and broadcast; there are at most
    n / threshold of them.
    """
    v = F.coalesce(F.col(column), F.lit(missing_label))
    with_v = df.withColumn("_v", v)
    n = scalar(df.agg(F.count(F.lit(1)).alias("_n")), "_n")
    threshold = F.greatest(F.lit(min_count), F.floor(n * F.lit(min_share)))
    frequent = (
        with_v.groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
        .where(F.col("_c") >= threshold)
        .select("_v", F.lit(True).alias("_frequent"))
    )
    joined = with_v.join(F.broadcast(frequent), "_v", "left")
    keep = F.col("_frequent").isNotNull()
    if protect_missing:
        keep = keep | (F.col("_v") == F.lit(missing_label))
    return joined.withColumn(out, F.when(keep, F.col("_v")).otherwise(F.lit(rare_label))).drop(
        "_v", "_frequent"
    )


def collapse_rare_house_type(df: DataFrame, prof: P.MarketProfile = P.DEFAULT_PROFILE) -> DataFrame:
    return collapse_rare(df, "house_type", "house_type_group", prof.house_type_min_count,
                         prof.house_type_min_share, P.RARE_HOUSE_TYPE)


def collapse_rare_bathroom(df: DataFrame, prof: P.MarketProfile = P.DEFAULT_PROFILE) -> DataFrame:
    return collapse_rare(df, "bathroom", "bathroom_group", prof.bathroom_min_count,
                         prof.bathroom_min_share, P.RARE_BATHROOM, protect_missing=True)


def build_year_bucket(c="build_year") -> Column:
    y = _col(c)
    expr = F.lit(P.BUILD_YEAR_BEFORE)
    for lower, label in P.BUILD_YEAR_ERAS:
        expr = F.when(y >= lower, F.lit(label)).otherwise(expr)
    return F.when(y.isNull(), F.lit(P.BUILD_YEAR_UNKNOWN)).otherwise(expr)


def district_code(df: DataFrame, column: str = "district") -> DataFrame:
    """Zero-based position of the district among the sorted districts present (code points)."""
    present = scalar(df.agg(F.sort_array(F.collect_set(column)).alias("_d")), "_d")
    return df.withColumn(
        "district_code", (F.array_position(present, F.col(column)) - 1).cast("int")
    )


def floor_level(cur="current_floor", tot="total_floors",
                labels=(P.FLOOR_FIRST, P.FLOOR_MIDDLE, P.FLOOR_LAST)) -> Column:
    c, t = _col(cur), _col(tot)
    first, middle, last = labels
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c == 1, F.lit(first))
        .when(t.isNotNull() & (c == t), F.lit(last))
        .otherwise(F.lit(middle))
    )


def building_type(tot="total_floors",
                  labels=(P.BUILDING_LOW, P.BUILDING_MID, P.BUILDING_HIGH)) -> Column:
    t = _col(tot)
    low, mid, high = labels
    return F.when(t <= 5, F.lit(low)).when(t <= 11, F.lit(mid)).when(t >= 12, F.lit(high))


def building_class(tot="total_floors") -> Column:
    """Notebook wording of building_type, with 'неизвестно' for an unknown floor count."""
    labels = (P.BUILDING_CLASS_LOW, P.BUILDING_CLASS_MID, P.BUILDING_CLASS_HIGH)
    return F.coalesce(building_type(tot, labels), F.lit(P.BUILDING_CLASS_UNKNOWN))


def rooms_label(rooms="rooms") -> Column:
    r = _col(rooms)
    return F.when(r.isNull(), F.lit(None).cast("string")).when(r == 0, F.lit("Студия")).otherwise(
        F.concat(r.cast("string"), F.lit(" комн."))
    )


def rooms_cat(rooms="rooms") -> Column:
    r = _col(rooms)
    clipped = F.least(F.greatest(r, F.lit(0)), F.lit(6))
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(clipped == 0, F.lit("Студия"))
        .when(clipped == 6, F.lit("6+ комн."))
        .otherwise(F.concat(clipped.cast("string"), F.lit(" комн.")))
    )


def rooms_class(rooms="rooms", top: int = 5) -> Column:
    """Rooms clipped to [0, top] as '<n> к.'; NULL rooms stay NULL."""
    r = _col(rooms)
    clipped = F.least(F.greatest(r, F.lit(0)), F.lit(top))
    return F.when(r.isNotNull(), F.concat(clipped.cast("string"), F.lit(" к.")))


def floor_ratio(cur="current_floor", tot="total_floors") -> Column:
    c, t = _col(cur), _col(tot)
    return F.when(c.isNotNull() & t.isNotNull() & (t > 0), c.cast("double") / t)


def has_complex(c="residential_complex") -> Column:
    v = _col(c)
    return v.isNotNull() & (T.strip_ws(v) != "")
