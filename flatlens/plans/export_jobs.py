"""Export and bundle jobs: CSV and JSON files, the market-answer bundle, chart tables and
the console-style market report.

Every export writes files under a fresh folder of the session's checkpoint root (or a
path the caller gives) and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlens import session as S
from flatlens.functions import numeric as N
from flatlens.operators import dedup_groups as DG
from flatlens.operators import features as FE
from flatlens.operators import market as M
from flatlens.operators import statistics as ST
from flatlens.plans import cleaning as PC
from flatlens.plans import market_jobs as MJ
from flatlens.sources import csv_io, json_io, tables

# Explorer columns of the listings export, with the cleaned column each comes from.
LISTING_EXPORT = (
    ("Listing_ID", "listing_id", T.StringType()),
    ("Title", "title", T.StringType()),
    ("Price_KZT", "price_kzt", T.LongType()),
    ("Price_per_m2", "price_per_m2", T.DoubleType()),
    ("Area_m2", "area_m2", T.DoubleType()),
    ("Rooms", "rooms", T.IntegerType()),
    ("District", "district", T.StringType()),
    ("Address", "address", T.StringType()),
    ("Build_Year", "build_year", T.IntegerType()),
    ("Current_Floor", "current_floor", T.IntegerType()),
    ("Total_Floors", "total_floors", T.IntegerType()),
    ("Residential_Complex", "residential_complex", T.StringType()),
    ("House_Type", "house_type", T.StringType()),
    ("Ceiling_Height", "ceiling_height", T.DoubleType()),
    ("Bathroom", "bathroom", T.StringType()),
    ("Is_NewBuild", "is_newbuild", T.BooleanType()),
    ("Market_Segment", "market_segment", T.StringType()),
    ("Listing_URL", "listing_url", T.StringType()),
)

CSV_COLUMNS = (
    ("row_no", "long"), ("listing_url", "string"), ("price_kzt", "long"), ("area_m2", "double"),
    ("rooms", "int"), ("district", "string"), ("address", "string"), ("price_per_m2", "double"),
    ("is_newbuild", "boolean"),
)


def write_listings_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the cleaned listings as headed CSV (replacing the target) and read them back."""
    out = out or S.work_path(spark, "listings_csv")
    cleaned = PC.cleaned_listings(spark, folder).select(*PC.CLEAN_COLUMNS)
    csv_io.write_listings_csv(cleaned, out)
    back = csv_io.read_back_csv(spark, out)
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in CSV_COLUMNS])


def export_listings_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the explorer records as JSON Lines with explicit nulls and read them back."""
    out = out or S.work_path(spark, "listings_json")
    df = FE.market_segment(PC.cleaned_listings(spark, folder))
    present = set(df.columns)
    records = df.select(
        *[(F.col(src) if src in present else F.lit(None)).cast(t).alias(key)
          for key, src, t in LISTING_EXPORT]
    )
    json_io.write_json_lines(records, out)
    schema = T.StructType([T.StructField(k, t) for k, _, t in LISTING_EXPORT])
    return json_io.read_json_lines(spark, out, schema)


def duplicate_listing_groups(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.read_table(spark, folder, tables.LISTING_ROWS).select(
        "row_no", "listing_id", "listing_url", "address",
        N.parse_whole_long("price_kzt").alias("price_kzt"),
        N.parse_decimal("area_m2").alias("area_m2"),
    )
    return DG.duplicate_listing_groups(rows)


# ------------------------------------------------------------------ bundles


def market_answers(df: DataFrame) -> dict[str, DataFrame]:
    """Every market answer over one cleaned table, by name."""
    q1 = M.q1_district_prices(df)
    pearson = M.q2_rooms_pearson(df)
    q3 = M.q3_floor_level_prices(df)
    q4 = M.q4_building_type_prices(df)
    q5 = M.q5_top_microdistricts(df)
    q6 = M.q6_build_year_prices(df)
    return {
        "describe_numeric": ST.describe_numeric(df),
        "correlations": ST.correlation_pairwise(df),
        "q1_district_prices": q1,
        "q2_rooms_pearson": pearson,
        "q2_rooms_spearman": ST.spearman_pair(df, "rooms", "price_per_m2", 4),
        "q2_room_prices": M.q2_room_prices(df),
        "q3_floor_level_prices": q3,
        "q4_building_type_prices": q4,
        "q5_top_microdistricts": q5,
        "q6_build_year_prices": q6,
        "market_findings": M.market_findings(q1, pearson, q3, q4, q5, q6),
    }


def _as_records(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("record"))


def analyze_market(spark: SparkSession, folder: str) -> DataFrame:
    """The full bundle of market answers as (section, record JSON) rows."""
    answers = market_answers(PC.cleaned_listings(spark, folder))
    out = None
    for name, df in answers.items():
        part = _as_records(name, df)
        out = part if out is None else out.unionByName(part)
    return out


CHARTS = (
    "box_stats", "histogram_iqr", "histogram_density_by_segment", "histogram_build_year",
    "kde_by_district", "violin_stats", "hexbin_area_price", "linear_trend", "scatter_points",
    "segment_means", "crosstab_district_segment", "crosstab_room_mix", "pivot_median_price",
    "hierarchy_counts", "category_paths", "top_complexes_by_price", "top_complexes_by_volume",
    "q1_district_prices", "q2_room_prices", "q3_floor_level_prices", "q4_building_type_prices",
    "q6_build_year_prices", "correlation_listwise", "correlation_guarded", "category_shares",
)


def chart_data_bundle(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every table behind the 25 dashboard charts; return (chart, rows, path)."""
    out = out or S.work_path(spark, "charts")
    rows = []
    for name in CHARTS:
        path = f"{out}/{name}"
        getattr(MJ, name)(spark, folder).write.mode("overwrite").parquet(path)
        rows.append((name, path))
    index = spark.createDataFrame(rows, "chart string, path string")
    counts = None
    for name, path in rows:
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("chart"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return index.join(counts, "chart").select("chart", "rows", "path")


def market_report(spark: SparkSession, folder: str) -> DataFrame:
    """Console-style report lines (line_no, text) built from the market answers."""
    df = PC.cleaned_listings(spark, folder)
    q1 = M.q1_district_prices(df)
    pearson = M.q2_rooms_pearson(df)
    q3 = M.q3_floor_level_prices(df)
    q4 = M.q4_building_type_prices(df)
    q5 = M.q5_top_microdistricts(df)
    q6 = M.q6_build_year_prices(df)
    parts = [
        (10, q1.where("position <= 3").select(F.col("position").alias("_k"), F.format_string(
            "%d. %s: %.0f ₸/м² (%d объявлений)", "position", "district", "avg_price_per_m2",
            "listings").alias("text"))),
        (20, M.district_price_gap(q1).where("variant = 'report'").select(F.lit(0).alias("_k"), F.format_string(
            "Разрыв между %s и %s: %.1f%%", "dearest", "cheapest", "gap_pct").alias("text"))),
        (30, M.district_rank(q1).select(F.col("position").alias("_k"), F.format_string(
            "%s: %d место из %d", "district", "position", "district_count").alias("text"))),
        (40, M.correlation_verdict(pearson).select(F.lit(0).alias("_k"), F.format_string(
            "Комнаты и цена за м²: r = %.4f (%s, %s)", "pearson", "strength", "direction").alias("text"))),
        (50, q3.select(F.lit(0).alias("_k"), F.format_string(
            "%s этаж: %.0f ₸ (%d)", "floor_level", "avg_price_kzt", "listings").alias("text"))),
        (60, M.building_type_premium(q4).select(F.lit(0).alias("_k"), F.format_string(
            "Высотки дороже хрущёвок на %.1f%%", "premium_pct").alias("text"))),
        (70, q5.where("position <= 5").select(F.col("position").alias("_k"), F.format_string(
            "%d. %s: %.0f ₸/м²", "position", "microdistrict", "avg_price_per_m2").alias("text"))),
        (80, M.extreme_cohorts(q6).select(F.lit(0).alias("_k"), F.format_string(
            "Дешевле всего %d г. (%.0f), дороже всего %d г. (%.0f)", "low_year", "low_median",
            "high_year", "high_median").alias("text"))),
        (90, M.segment_premium(df).select(F.lit(0).alias("_k"), F.format_string(
            "Новостройки дороже вторички на %.1f%% (медиана)", "premium_pct").alias("text"))),
    ]
    out = None
    for block, part in parts:
        p = part.select(F.lit(block).alias("_b"), "_k", "text")
        out = p if out is None else out.unionByName(p)
    w = Window.orderBy("_b", "_k", "text")
    return out.select(F.row_number().over(w).cast("int").alias("line_no"), "text")



