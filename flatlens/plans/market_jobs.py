"""Jobs over the cleaned listings: derived columns, market questions, comparisons and charts.

Each function takes a session and a data folder, cleans ``listing_rows`` (or reuses the
written cleaning stage of that folder) and returns one result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.functions import text as T
from flatlens.operators import distributions as D
from flatlens.operators import features as FE
from flatlens.operators import market as M
from flatlens.operators import reshape as R
from flatlens.operators import statistics as ST
from flatlens.operators.comparables import comparable_listings as most_similar
from flatlens.operators.valuation import expected_prices
from flatlens.plans.cleaning import cleaned_listings


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_listings(spark, folder)


# ------------------------------------------------------------ derived columns


def market_segment(spark: SparkSession, folder: str) -> DataFrame:
    return FE.market_segment(_clean(spark, folder)).select("row_no", "market_segment", "segment_code")


def price_tier(spark: SparkSession, folder: str) -> DataFrame:
    return FE.price_tier(_clean(spark, folder).select("row_no", "price_per_m2")).select("row_no", "price_tier")


def area_band(spark: SparkSession, folder: str) -> DataFrame:
    return FE.area_band(_clean(spark, folder).select("row_no", "area_m2")).select("row_no", "area_band")


def collapse_rare_house_type(spark: SparkSession, folder: str) -> DataFrame:
    df = _clean(spark, folder).select("row_no", "house_type")
    return FE.collapse_rare_house_type(df).select("row_no", "house_type_group")


def collapse_rare_bathroom(spark: SparkSession, folder: str) -> DataFrame:
    df = _clean(spark, folder).select("row_no", "bathroom")
    return FE.collapse_rare_bathroom(df).select("row_no", "bathroom_group")


def build_year_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder).select("row_no", FE.build_year_bucket().alias("build_year_bucket"))


def district_code(spark: SparkSession, folder: str) -> DataFrame:
    return FE.district_code(_clean(spark, folder).select("row_no", "district")).select(
        "row_no", "district", "district_code"
    )


def floor_level(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder).select("row_no", FE.floor_level().alias("floor_level"))


def building_type(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder).select("row_no", FE.building_type().alias("building_type"))


def room_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder).select(
        "row_no", FE.rooms_label().alias("rooms_label"), FE.rooms_cat().alias("rooms_cat")
    )


def floor_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder).select("row_no", FE.floor_ratio().alias("floor_ratio"))


def has_complex(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder).select("row_no", FE.has_complex().alias("has_complex"))


def extract_microdistrict(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder).select("row_no", T.microdistrict("address").alias("microdistrict"))


def keep_top_categories(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    return R.keep_top_categories(_clean(spark, folder), "district", k).select(
        "row_no", "district", "district_rows", "district_rank"
    )


# ------------------------------------------------------------ statistics


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return ST.describe_numeric(_clean(spark, folder))


def correlation_pairwise(spark: SparkSession, folder: str) -> DataFrame:
    return ST.correlation_pairwise(_clean(spark, folder))


def correlation_listwise(spark: SparkSession, folder: str) -> DataFrame:
    return ST.correlation_listwise(_clean(spark, folder))


def correlation_guarded(spark: SparkSession, folder: str) -> DataFrame:
    df = _clean(spark, folder).withColumn("floor_ratio", FE.floor_ratio())
    return ST.correlation_guarded(df)


# ------------------------------------------------------------ questions


def q1_district_prices(spark: SparkSession, folder: str) -> DataFrame:
    return M.q1_district_prices(_clean(spark, folder))


def q2_room_prices(spark: SparkSession, folder: str) -> DataFrame:
    return M.q2_room_prices(_clean(spark, folder))


def q2_rooms_pearson(spark: SparkSession, folder: str) -> DataFrame:
    return M.q2_rooms_pearson(_clean(spark, folder))


def q2_rooms_spearman(spark: SparkSession, folder: str) -> DataFrame:
    return ST.spearman_pair(_clean(spark, folder), "rooms", "price_per_m2", 4)


def q3_floor_level_prices(spark: SparkSession, folder: str) -> DataFrame:
    return M.q3_floor_level_prices(_clean(spark, folder))


def q4_building_type_prices(spark: SparkSession, folder: str) -> DataFrame:
    return M.q4_building_type_prices(_clean(spark, folder))


def q5_top_microdistricts(spark: SparkSession, folder: str) -> DataFrame:
    return M.q5_top_microdistricts(_clean(spark, folder))


def q6_build_year_prices(spark: SparkSession, folder: str) -> DataFrame:
    return M.q6_build_year_prices(_clean(spark, folder))


def top_complexes_by_price(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_complexes(_clean(spark, folder), by="price")


def top_complexes_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_complexes(_clean(spark, folder), by="volume")


def market_summary(spark: SparkSession, folder: str) -> DataFrame:
    return M.market_summary(_clean(spark, folder))


def category_shares(spark: SparkSession, folder: str, column: str = "market_segment") -> DataFrame:
    df = _clean(spark, folder)
    if column == "market_segment":
        df = FE.market_segment(df)
    elif column == "bathroom_group":
        df = FE.collapse_rare_bathroom(df)
    return M.category_shares(df, column)


def segment_means(spark: SparkSession, folder: str) -> DataFrame:
    return M.segment_means(_clean(spark, folder))


def segment_premium(spark: SparkSession, folder: str) -> DataFrame:
    return M.segment_premium(_clean(spark, folder))


def district_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    return M.district_price_gap(q1_district_prices(spark, folder))


def correlation_verdict(spark: SparkSession, folder: str) -> DataFrame:
    return M.correlation_verdict(q2_rooms_pearson(spark, folder))


def building_type_premium(spark: SparkSession, folder: str) -> DataFrame:
    return M.building_type_premium(q4_building_type_prices(spark, folder))


def district_rank(spark: SparkSession, folder: str) -> DataFrame:
    return M.district_rank(q1_district_prices(spark, folder))


def extreme_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return M.extreme_cohorts(q6_build_year_prices(spark, folder))


def market_findings(spark: SparkSession, folder: str) -> DataFrame:
    df = _clean(spark, folder)
    return M.market_findings(
        M.q1_district_prices(df), M.q2_rooms_pearson(df), M.q3_floor_level_prices(df),
        M.q4_building_type_prices(df), M.q5_top_microdistricts(df), M.q6_build_year_prices(df),
    )


def approx_district_medians(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """District table with sketch-based medians, for volumes where exact ones cost too much."""
    g = _clean(spark, folder).groupBy("district").agg(
        F.rint(F.avg("price_per_m2")).alias("avg_price_per_m2"),
        F.percentile_approx("price_per_m2", 0.5, accuracy).alias("approx_median_price_per_m2"),
        F.count("price_per_m2").alias("listings"),
    )
    return g.select("district", "avg_price_per_m2",
                    F.col("approx_median_price_per_m2").cast("double"), "listings")


# ------------------------------------------------------------ reshaping


def crosstab_district_segment(spark: SparkSession, folder: str) -> DataFrame:
    return R.crosstab_district_segment(_clean(spark, folder))


def crosstab_room_mix(spark: SparkSession, folder: str) -> DataFrame:
    return R.crosstab_room_mix(_clean(spark, folder))


def pivot_median_price(spark: SparkSession, folder: str) -> DataFrame:
    return R.pivot_median_price(_clean(spark, folder))


def hierarchy_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.hierarchy_counts(_clean(spark, folder))


def category_paths(spark: SparkSession, folder: str) -> DataFrame:
    return R.category_paths(_clean(spark, folder))


# ------------------------------------------------------------ distributions


def box_stats(spark: SparkSession, folder: str, views=tuple(D.BOX_VIEWS)) -> DataFrame:
    return D.box_stats(_clean(spark, folder), views)


def histogram_iqr(spark: SparkSession, folder: str) -> DataFrame:
    return D.histogram_iqr(_clean(spark, folder))


def histogram_density_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    df = FE.market_segment(_clean(spark, folder))
    return D.histogram_density_by_group(df, "price_per_m2", "market_segment", 45)


def histogram_build_year(spark: SparkSession, folder: str) -> DataFrame:
    return D.histogram_build_year(_clean(spark, folder))


def kde_by_district(spark: SparkSession, folder: str) -> DataFrame:
    return D.kde_by_district(_clean(spark, folder))


def violin_stats(spark: SparkSession, folder: str) -> DataFrame:
    return D.violin_stats(_clean(spark, folder))


def hexbin_area_price(spark: SparkSession, folder: str) -> DataFrame:
    return D.hexbin(_clean(spark, folder), F.col("area_m2"), F.col("price_kzt") / 1e6, 35)


def linear_trend(spark: SparkSession, folder: str) -> DataFrame:
    return D.linear_trend(_clean(spark, folder))


def scatter_points(spark: SparkSession, folder: str) -> DataFrame:
    return D.scatter_points(_clean(spark, folder))


def sample_rows(spark: SparkSession, folder: str, size: int = 1500, seed: int = 42) -> DataFrame:
    return D.sample_rows(_clean(spark, folder), size, seed).select(
        "row_no", "listing_url", "price_kzt", "price_per_m2", "district"
    )


def listing_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """What each cleaned listing should cost by its size, place and building, and how far it is off."""
    return expected_prices(_clean(spark, folder)).select("row_no", "price_kzt", "expected_price", "price_ratio")


def comparable_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar flats on offer for each cleaned listing, as evidence for a fair price."""
    return most_similar(_clean(spark, folder))
