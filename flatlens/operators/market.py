"""Market questions over cleaned listings, and the comparisons and findings built on them.

Group tables are sorted on unrounded values and rounded half to even afterwards. Medians
are exact and found by rank, so no group's values meet in one task, and every
sort names a tie-break so results do not depend on partitioning. Positions are numbered
over the already-aggregated result, which has one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlens import profile as P
from flatlens.operators import features as FE
from flatlens.operators.quantiles import with_medians
from flatlens.operators.scalars import scalar
from flatlens.operators.statistics import pearson_pair


def _rint(c: Column) -> Column:
    return F.rint(c)


def q1_district_prices(df: DataFrame) -> DataFrame:
    """Mean and median unit price and count per district, dearest first."""
    df = df.where(F.col("district").isNotNull())
    g = df.groupBy("district").agg(F.avg("price_per_m2").alias("_avg"), F.count("price_per_m2").alias("listings"))
    g = with_medians(g, df, {"_med": "price_per_m2"}, ["district"])
    w = Window.orderBy(F.col("_avg").desc_nulls_last(), F.col("district").asc())
    return g.select(
        "district",
        _rint(F.col("_avg")).alias("avg_price_per_m2"),
        _rint(F.col("_med")).alias("median_price_per_m2"),
        "listings",
        F.row_number().over(w).cast("int").alias("position"),
    )


def q2_room_prices(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("rooms").isNotNull())
        .groupBy("rooms")
        .agg(_rint(F.avg("price_per_m2")).alias("avg_price_per_m2"),
             F.count("price_per_m2").alias("listings"))
        .orderBy("rooms")
    )


def q2_rooms_pearson(df: DataFrame) -> DataFrame:
    return pearson_pair(df, "rooms", "price_per_m2", 4)


def q3_floor_level_prices(df: DataFrame) -> DataFrame:
    df = df.withColumn("floor_level", FE.floor_level()).where(F.col("floor_level").isNotNull())
    g = df.groupBy("floor_level").agg(F.avg("price_kzt").alias("_avg"), F.count("price_kzt").alias("listings"))
    g = with_medians(g, df, {"_med": "price_kzt"}, ["floor_level"])
    return g.orderBy(F.col("_avg").desc(), "floor_level").select(
        "floor_level",
        _rint(F.col("_avg")).alias("avg_price_kzt"),
        _rint(F.col("_med")).alias("median_price_kzt"),
        "listings",
    )


def q4_building_type_prices(df: DataFrame) -> DataFrame:
    df = df.withColumn("building_type", FE.building_type()).where(F.col("building_type").isNotNull())
    prices = ("price_kzt", "price_per_m2")
    g = df.groupBy("building_type").agg(*[a for c in prices for a in (_rint(F.avg(c)).alias(f"{c}_mean"), F.count(c).alias(f"{c}_count"))])
    g = with_medians(g, df, {f"_{c}": c for c in prices}, ["building_type"])
    columns = [x for c in prices for x in (f"{c}_mean", _rint(F.col(f"_{c}")).alias(f"{c}_median"), f"{c}_count")]
    return g.select("building_type", *columns).orderBy("building_type")


def q5_top_microdistricts(df: DataFrame, k: int = 10, min_listings: int = 3) -> DataFrame:
    """The k micro-districts with at least ``min_listings`` and the highest mean unit price."""
    g = (
        df.withColumn("microdistrict", F.regexp_replace(F.substring_index("address", ",", 1),
                                                        r"(?U)^\s+|\s+$", ""))
        .groupBy("microdistrict")
        .agg(F.avg("price_per_m2").alias("_avg"), F.count("price_per_m2").alias("listings"))
        .where(F.col("listings") >= min_listings)
    )
    top = g.orderBy(F.col("_avg").desc(), F.col("microdistrict").asc()).limit(k)
    w = Window.orderBy(F.col("_avg").desc(), F.col("microdistrict").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "microdistrict",
        _rint(F.col("_avg")).alias("avg_price_per_m2"),
        "listings",
    )


def q6_build_year_prices(df: DataFrame, min_listings: int = 3) -> DataFrame:
    df = df.where(F.col("build_year").isNotNull())
    g = df.groupBy("build_year").agg(_rint(F.avg("price_per_m2")).alias("avg_price_per_m2"),
                                     F.count("price_per_m2").alias("listings"))
    g = with_medians(g.where(F.col("listings") >= min_listings), df, {"_med": "price_per_m2"}, ["build_year"])
    return g.select("build_year", _rint(F.col("_med")).alias("median_price_per_m2"), "avg_price_per_m2", "listings").orderBy("build_year")


def top_complexes(df: DataFrame, by: str = "price", k: int = 15, min_listings: int = 5,
                  key: str = "residential_complex") -> DataFrame:
    """Complexes with at least ``min_listings`` ids, by median unit price or by volume."""
    df = df.where(F.col(key).isNotNull())
    g = df.groupBy(key).agg(F.count("listing_id").alias("n")).where(F.col("n") >= min_listings)
    if by != "price":  # only the chosen complexes need a median
        g = g.orderBy(F.col("n").desc(), F.col(key).asc()).limit(k)
        df = df.join(F.broadcast(g.select(key)), key, "left_semi")
    g = with_medians(g, df, {"_med": "price_per_m2"}, [key], few_groups=by != "price")
    order = (
        [F.col("_med").desc(), F.col(key).asc()]
        if by == "price"
        else [F.col("n").desc(), F.col(key).asc()]
    )
    top = g.orderBy(*order).limit(k)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int").alias("position")
    if by == "price":
        return top.select(pos, key, F.col("_med").alias("median_m2"), "n")
    return top.select(pos, key, "n", F.col("_med").alias("med"))


def market_summary(df: DataFrame) -> DataFrame:
    """One row: counts, districts, central values and ranges of the cleaned market."""
    new = F.coalesce(F.col("is_newbuild"), F.lit(False))
    summary = df.agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.count_if(new).alias("new_builds"),
        F.count_if(~new).alias("secondary"),
        F.sort_array(F.collect_set("district")).alias("districts"),
        F.avg("price_kzt").alias("mean_price"),
        F.avg("price_per_m2").alias("mean_price_per_m2"),
        F.avg("area_m2").alias("mean_area"),
        F.min("price_kzt").alias("min_price"),
        F.max("price_kzt").alias("max_price"),
        F.min("price_per_m2").alias("min_price_per_m2"),
        F.max("price_per_m2").alias("max_price_per_m2"),
        F.min("build_year").alias("min_build_year"),
        F.max("build_year").alias("max_build_year"),
    )
    medians = {"median_price": "price_kzt", "median_price_per_m2": "price_per_m2", "median_area": "area_m2"}
    return with_medians(summary, df, medians).select(
        "total_listings", "new_builds", "secondary", "districts",
        F.size("districts").cast("int").alias("district_count"),
        "mean_price", "median_price",
        "mean_price_per_m2", "median_price_per_m2", "mean_area", "median_area",
        "min_price", "max_price", "min_price_per_m2", "max_price_per_m2",
        "min_build_year", "max_build_year",
    )


def category_shares(df: DataFrame, column: str) -> DataFrame:
    """Count, percentage and 1-based position of each non-NULL value, most frequent first."""
    g = df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("listings")
    )
    total = F.sum("listings").over(Window.partitionBy(F.lit(1)))
    w = Window.orderBy(F.col("listings").desc(), F.col("value").asc())
    return g.select(
        "value",
        "listings",
        (F.lit(100.0) * F.col("listings") / total).alias("share_pct"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def segment_means(df: DataFrame) -> DataFrame:
    """Both segments always: mean price, mean unit price and rows (zeros when absent)."""
    seg = FE.market_segment(df)
    agg = seg.groupBy("market_segment").agg(
        F.avg("price_kzt").alias("mean_price"),
        F.avg("price_per_m2").alias("mean_price_per_m2"),
        F.count(F.lit(1)).alias("listings"),
    )
    domain = df.sparkSession.createDataFrame(
        [(P.SEGMENT_NEW, 0), (P.SEGMENT_SECONDARY, 1)], "market_segment string, _o int"
    )
    return (
        domain.join(F.broadcast(agg), "market_segment", "left")
        .orderBy("_o")
        .select(
            "market_segment",
            F.coalesce("mean_price", F.lit(0.0)).alias("mean_price"),
            F.coalesce("mean_price_per_m2", F.lit(0.0)).alias("mean_price_per_m2"),
            F.coalesce("listings", F.lit(0)).cast("long").alias("listings"),
        )
    )


def segment_premium(df: DataFrame) -> DataFrame:
    new = F.coalesce(F.col("is_newbuild"), F.lit(False))
    priced = df.select(F.when(new, F.col("price_per_m2")).alias("_new"), F.when(~new, F.col("price_per_m2")).alias("_secondary"))
    s = df.agg(
        F.count_if(new).alias("_n_new"),
        F.count_if(~new).alias("_n_sec"),
        F.count(F.lit(1)).alias("_n"),
    )
    s = with_medians(s, priced, {"new_median": "_new", "secondary_median": "_secondary"})
    return s.where((F.col("_n_new") > 0) & (F.col("_n_sec") > 0)).select(
        "new_median",
        "secondary_median",
        F.when(F.col("secondary_median") > 0,
               (F.col("new_median") - F.col("secondary_median")) / F.col("secondary_median") * 100.0
               ).alias("premium_pct"),
        (F.lit(100.0) * F.col("_n_new") / F.col("_n")).alias("new_share_pct"),
        (F.lit(100.0) * F.col("_n_sec") / F.col("_n")).alias("secondary_share_pct"),
    )


# -------------------------------------------------------------- comparisons


def district_price_gap(q1: DataFrame) -> DataFrame:
    """Dearest and cheapest district of Q1 and the gap in percent, for both variants."""
    other = F.col("district") == F.lit(P.OTHER_DISTRICT)
    named = scalar(q1.agg(F.count_if(~other).alias("_named")), "_named")

    def variant(name: str, rows: DataFrame) -> DataFrame:
        s = rows.agg(
            F.count(F.lit(1)).alias("_k"),
            F.min_by("district", "position").alias("dearest"),
            F.min_by("avg_price_per_m2", "position").alias("dearest_avg"),
            F.max_by("district", "position").alias("cheapest"),
            F.max_by("avg_price_per_m2", "position").alias("cheapest_avg"),
        )
        return s.where(F.col("_k") >= 2).select(
            F.lit(name).alias("variant"),
            "dearest", "dearest_avg", "cheapest", "cheapest_avg",
            F.when(F.col("cheapest_avg") != 0,
                   (F.col("dearest_avg") - F.col("cheapest_avg")) / F.col("cheapest_avg") * 100.0
                   ).alias("gap_pct"),
        )

    findings_rows = q1.where(~other | (named < 2))
    return variant("findings", findings_rows).unionByName(variant("report", q1))


def correlation_verdict(pearson: DataFrame) -> DataFrame:
    r = F.col("pearson")

    def effect(t: float) -> Column:
        return F.when(r < -t, F.lit("cheaper")).when(r > t, F.lit("dearer")).otherwise(F.lit("none"))

    return pearson.where(r.isNotNull()).select(
        "pearson",
        F.when(F.abs(r) < 0.3, "weak").when(F.abs(r) < 0.6, "moderate").otherwise("strong").alias("strength"),
        F.when(r < 0, "negative").otherwise("positive").alias("direction"),
        effect(0.1).alias("report_effect"),
        effect(0.15).alias("findings_effect"),
    )


def building_type_premium(q4: DataFrame) -> DataFrame:
    low = F.col("building_type") == P.BUILDING_LOW
    high = F.col("building_type") == P.BUILDING_HIGH
    s = q4.agg(
        F.max(F.when(low, F.col("price_per_m2_mean"))).alias("low_rise_avg"),
        F.max(F.when(high, F.col("price_per_m2_mean"))).alias("high_rise_avg"),
        F.count_if(low).alias("_l"),
        F.count_if(high).alias("_h"),
    )
    return s.where((F.col("_l") > 0) & (F.col("_h") > 0)).select(
        "low_rise_avg",
        "high_rise_avg",
        F.when(F.col("low_rise_avg") != 0,
               (F.col("high_rise_avg") - F.col("low_rise_avg")) / F.col("low_rise_avg") * 100.0
               ).alias("premium_pct"),
    )


def district_rank(q1: DataFrame, keywords=P.CENTRAL_DISTRICTS) -> DataFrame:
    """Position of the first Q1 district containing each keyword, and the district count."""
    kw = F.array(*[F.struct(F.lit(k).alias("keyword"), F.lit(i).alias("_o"))
                   for i, k in enumerate(keywords)])
    n = scalar(q1.agg(F.count(F.lit(1)).cast("int").alias("district_count")), "district_count")
    # Each district row yields one row per keyword it contains (a generator, not a join).
    matched = q1.select(
        "district", "position",
        F.explode(F.filter(kw, lambda k: F.col("district").contains(k["keyword"]))).alias("_k"),
    ).select("district", "position", "_k.keyword", "_k._o")
    first = matched.groupBy("keyword", "_o").agg(
        F.min_by("district", "position").alias("district"), F.min("position").alias("position")
    )
    return first.orderBy("_o").select("keyword", "district", "position", n.alias("district_count"))


def extreme_cohorts(q6: DataFrame) -> DataFrame:
    m, y = F.col("median_price_per_m2"), F.col("build_year")
    s = q6.agg(
        F.count(F.lit(1)).alias("_k"),
        F.min_by(y, F.struct(m, y)).alias("low_year"),
        F.min(m).alias("low_median"),
        F.min_by(y, F.struct(-m, y)).alias("high_year"),
        F.max(m).alias("high_median"),
    )
    return s.where(F.col("_k") >= 2).select("low_year", "low_median", "high_year", "high_median")


# Russian wording of the correlation strengths and floor levels in the findings text.
_STRENGTH_WORDS = {"weak": "слабая", "moderate": "умеренная", "strong": "сильная"}
_FLOOR_WORDS = {P.FLOOR_FIRST: "первом этаже", P.FLOOR_MIDDLE: "средних этажах",
                P.FLOOR_LAST: "последнем этаже"}


def _russian(c: Column, words: dict) -> Column:
    out = c
    for k, v in words.items():
        out = F.when(c == F.lit(k), F.lit(v)).otherwise(out)
    return out


def market_findings(q1: DataFrame, pearson: DataFrame, q3: DataFrame, q4: DataFrame,
                    q5: DataFrame, q6: DataFrame) -> DataFrame:
    """Up to six ordered findings, each present only when its answer exists."""
    gap = district_price_gap(q1).where(F.col("variant") == "findings")
    verdict = correlation_verdict(pearson)
    parts = [
        gap.select(F.lit(1).alias("_o"), F.lit("district_gap").alias("code"),
                   F.col("dearest").alias("subject"), F.col("gap_pct").alias("value"),
                   F.format_string("Самый дорогой район — %s: на %.0f%% дороже самого дешёвого (%s).",
                                   "dearest", "gap_pct", "cheapest").alias("text")),
        verdict.select(F.lit(2).alias("_o"), F.lit("rooms_effect").alias("code"),
                       F.col("findings_effect").alias("subject"), F.col("pearson").alias("value"),
                       F.format_string("Связь числа комнат и цены за м² %s (r = %.2f).",
                                       _russian(F.col("strength"), _STRENGTH_WORDS), "pearson").alias("text")),
        q3.orderBy(F.col("avg_price_kzt").desc(), "floor_level").limit(1).select(
            F.lit(3).alias("_o"), F.lit("floor_level").alias("code"),
            F.col("floor_level").alias("subject"), F.col("avg_price_kzt").alias("value"),
            F.format_string("Дороже всего в среднем квартиры на %s.",
                            _russian(F.col("floor_level"), _FLOOR_WORDS)).alias("text")),
        q4.agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 0).select(
            F.lit(4).alias("_o"), F.lit("building_type").alias("code"),
            F.lit(None).cast("string").alias("subject"), F.col("_k").cast("double").alias("value"),
            F.lit("Цены сравнены по типам зданий по этажности.").alias("text")),
        q5.where(F.col("position") == 1).select(
            F.lit(5).alias("_o"), F.lit("microdistrict").alias("code"),
            F.col("microdistrict").alias("subject"), F.col("avg_price_per_m2").alias("value"),
            F.format_string("Самый дорогой микрорайон — %s.", "microdistrict").alias("text")),
        q6.agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 0).select(
            F.lit(6).alias("_o"), F.lit("build_year").alias("code"),
            F.when(F.col("_k") >= 2, "several").otherwise("few").alias("subject"),
            F.col("_k").cast("double").alias("value"),
            F.when(F.col("_k") >= 2, "Цены различаются по годам постройки.")
            .otherwise("Данных по годам постройки мало.").alias("text")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.orderBy("_o")
    return out.select(F.row_number().over(w).cast("int").alias("ordinal"), "code", "subject",
                      F.col("value").cast("double").alias("value"), "text")

