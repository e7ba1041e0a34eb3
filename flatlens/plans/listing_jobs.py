"""Jobs over the raw listing exports: typing, cleaning stages, quarantine and funnel.

Every function takes a session and a data folder holding ``listing_rows.parquet`` and
``legacy_rows.parquet`` and returns a DataFrame. Per-row parsers read only the columns
they need from the Parquet scan; stage results come from the written cleaning stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlens import profile as P
from flatlens.functions import numeric as N
from flatlens.functions import text as T
from flatlens.operators import cleaning as C
from flatlens.operators.price_history import price_periods
from flatlens.operators.scalars import scalar
from flatlens.plans import cleaning as PC
from flatlens.sources import tables


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.LISTING_ROWS)


def _legacy(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.LEGACY_ROWS)


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned, typed, deduplicated and trimmed listing table."""
    return PC.cleaned_listings(spark, folder).select(*PC.CLEAN_COLUMNS)


def clean_legacy_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Old-layout exports cleaned by the same rules, new builds labelled from text."""
    stage = PC.legacy_stage_path(spark, folder)
    return PC.cleaned_from_stage(spark, stage).select(*PC.LEGACY_CLEAN_COLUMNS)


def cleaning_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every removed raw row with the first stage that removed it."""
    return PC.rejected_listings(spark, folder).select(
        "row_no", "listing_url", F.col("reject_reason").alias("reason")
    )


def cleaning_funnel(spark: SparkSession, folder: str, prof: P.MarketProfile = P.DEFAULT_PROFILE) -> DataFrame:
    """Rows left after each stage, removed counts and shares, and a small-input flag."""
    f = PC.funnel_table(spark, folder, prof)
    w = Window.orderBy("ordinal")
    prev = F.lag("rows_left").over(w)
    first = F.first("rows_left").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    removed = F.coalesce(prev - F.col("rows_left"), F.lit(0))
    return f.select(
        F.col("ordinal").cast("int"),
        "stage",
        F.col("rows_left").cast("long"),
        removed.cast("long").alias("removed"),
        F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(100.0 * removed / prev).alias("removed_pct"),
        (first < prof.small_input_rows).alias("small_input"),
    )


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    cur = C.conform_schema(_rows(spark, folder), "listing")
    old = C.conform_schema(_legacy(spark, folder), "legacy")
    return cur.unionByName(old).select(
        "source", "row_no", "listing_id", "is_newbuild", "title", "price_kzt", "listing_url",
        "detail_fetched", "build_year",
    )


def coerce_boolean(spark: SparkSession, folder: str) -> DataFrame:
    return _rows(spark, folder).select(
        "row_no",
        T.coerce_flag("is_newbuild").alias("is_newbuild"),
        T.coerce_flag("detail_fetched").alias("detail_fetched"),
    )


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return _rows(spark, folder).select(
        "row_no",
        N.parse_whole_long("price_kzt").alias("price_kzt"),
        N.parse_decimal("area_m2").alias("area_m2"),
        N.parse_whole_int("rooms").alias("rooms"),
    )


def null_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    return C.null_out_of_range(_rows(spark, folder).select("row_no", "build_year", "ceiling_height"))


def normalize_text_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return C.normalize_text_nulls(
        _rows(spark, folder).select("row_no", *C.TEXT_FACTS)
    )


def normalize_district(spark: SparkSession, folder: str) -> DataFrame:
    return _rows(spark, folder).select("row_no", T.normalize_district("district").alias("district"))


def fill_constants(spark: SparkSession, folder: str) -> DataFrame:
    return C.fill_constants(_rows(spark, folder).select("row_no", "address", "description_snippet"))


def parse_floor_info(spark: SparkSession, folder: str) -> DataFrame:
    parts = []
    for source, df in (("listing", _rows(spark, folder)), ("legacy", _legacy(spark, folder))):
        cur, tot = T.parse_floor_info("floor_info")
        parts.append(df.select(F.lit(source).alias("source"), "row_no",
                               cur.alias("current_floor"), tot.alias("total_floors")))
    return parts[0].unionByName(parts[1])


def parse_title(spark: SparkSession, folder: str) -> DataFrame:
    return _rows(spark, folder).select(
        "row_no",
        T.parse_title_rooms("title").alias("rooms"),
        T.parse_title_area("title").alias("area_m2"),
        T.parse_title_floor("title").alias("floor_info"),
    )


def infer_newbuild_from_text(spark: SparkSession, folder: str) -> DataFrame:
    return _legacy(spark, folder).select(
        "row_no", T.infer_newbuild("description_snippet", "title").alias("is_newbuild")
    )


def label_legacy_listings(spark: SparkSession, folder: str) -> DataFrame:
    parts = []
    for source, df in (("listing", _rows(spark, folder)), ("legacy", _legacy(spark, folder))):
        raw = C.coerce_flags(C.conform_schema(df))
        labelled = C.label_by_rules(raw, C.has_listing_ids(df))
        parts.append(labelled.select(F.lit(source).alias("source"), "row_no", "is_newbuild", "by_rules"))
    return parts[0].unionByName(parts[1])


def newbuild_rule_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often the text rules agree with the official new-build labels."""
    rows = _rows(spark, folder).select(
        T.coerce_flag("is_newbuild").alias("official"),
        T.infer_newbuild("description_snippet", "title").alias("predicted"),
    )
    g = rows.groupBy("official", "predicted").agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy(F.lit(1)))
    return g.select("official", "predicted", "listings",
                    (100.0 * F.col("listings") / total).alias("share_pct"))


def drop_missing_required(spark: SparkSession, folder: str) -> DataFrame:
    df = C.coerce_numbers(_rows(spark, folder).select("row_no", "price_kzt", "area_m2", "rooms"))
    return df.where(F.col("price_kzt").isNotNull() & F.col("area_m2").isNotNull()).select(
        "row_no", "price_kzt", "area_m2"
    )


def _stage_rows(spark: SparkSession, folder: str, removed: tuple) -> DataFrame:
    st = PC.stored_listings(spark, PC.listing_stage_path(spark, folder))
    return st.where(F.col("reject_reason").isNull() | ~F.col("reject_reason").isin(*removed))


def dedup_by_url(spark: SparkSession, folder: str) -> DataFrame:
    return _stage_rows(spark, folder, ("missing_required", "duplicate_url")).select("row_no", "listing_url")


def dedup_by_content(spark: SparkSession, folder: str) -> DataFrame:
    st = _stage_rows(spark, folder, ("missing_required", "duplicate_url", "duplicate_content"))
    return st.select("row_no", "price_kzt", "area_m2", F.col("address_raw").alias("address"))


def filter_hard_outliers(spark: SparkSession, folder: str) -> DataFrame:
    st = _stage_rows(spark, folder, ("missing_required", "duplicate_url", "duplicate_content",
                                     "hard_outlier"))
    return st.select("row_no", "price_kzt", "area_m2")


def trim_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return PC.cleaned_listings(spark, folder).select("row_no", "price_kzt", "p01", "p99")


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    return PC.cleaned_listings(spark, folder).select(
        "row_no", "rooms", F.col("rooms_imputed").alias("imputed")
    )


def price_per_m2(spark: SparkSession, folder: str) -> DataFrame:
    return PC.cleaned_listings(spark, folder).select(
        "row_no", C.price_per_m2().alias("price_per_m2")
    )


def filter_build_year_window(spark: SparkSession, folder: str, span: int = 2,
                             year_end: int = 2026) -> DataFrame:
    return C.filter_build_year_window(PC.cleaned_listings(spark, folder), span, year_end).select(
        "row_no", "build_year"
    )


def cap_listings(spark: SparkSession, folder: str, n: int = 2000) -> DataFrame:
    """The first n export rows by row_no, before any deduplication."""
    if n < 0:
        raise ValueError("n must be non-negative")
    return _rows(spark, folder).orderBy("row_no").limit(n).select(
        "row_no", "listing_id", "listing_url", "price_kzt"
    )


def completeness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Filled and missing counts per raw column (missing: NULL, blank or a null token)."""
    df = _rows(spark, folder)
    cols = [c for c in df.columns if c != "row_no"]
    tokens = ("", "nan", "NaN", "NA", "None")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        t = T.strip_ws(F.col(c).cast("string"))
        aggs.append(F.count_if(F.col(c).isNull() | t.isin(*tokens)).alias(f"m{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column"),
                 (F.col("_rows") - F.col(f"m{i}")).alias("filled"),
                 F.col(f"m{i}").alias("missing"),
                 F.when(F.col("_rows") > 0, 100.0 * F.col(f"m{i}") / F.col("_rows"))
                 .otherwise(F.lit(0.0)).alias("missing_pct"))
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*rows)))


def approx_distinct_listings(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct counts of ids, URLs and micro-districts."""
    df = _rows(spark, folder)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("listing_id", rsd).alias("distinct_ids"),
        F.approx_count_distinct("listing_url", rsd).alias("distinct_urls"),
        F.approx_count_distinct(T.microdistrict("address"), rsd).alias("distinct_microdistricts"),
    )


def approx_trim_bounds(spark: SparkSession, folder: str, accuracy: int = 100000) -> DataFrame:
    """Sketch-based 1st and 99th price percentiles of the trim step, and the rows they keep."""
    st = _stage_rows(spark, folder, ("missing_required", "duplicate_url", "duplicate_content",
                                     "hard_outlier")).select("price_kzt")
    b = st.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price_kzt", [0.01, 0.99], accuracy).alias("_q"),
    ).select("n", F.col("_q")[0].cast("double").alias("p01"), F.col("_q")[1].cast("double").alias("p99"))
    kept = st.agg(
        F.count_if(F.col("price_kzt").between(scalar(b, "p01"), scalar(b, "p99"))).alias("kept")
    )
    return kept.select(scalar(b, "n").alias("n"), scalar(b, "p01").alias("p01"),
                       scalar(b, "p99").alias("p99"), "kept")


def listing_price_history(spark: SparkSession, folder: str, prof: P.MarketProfile = P.DEFAULT_PROFILE) -> DataFrame:
    """Each listing's asking price through the successive exports: cuts, rises and the current price."""
    priced = _rows(spark, folder).select(
        "listing_id", "row_no", N.parse_whole_long("price_kzt").alias("price_kzt"))
    return price_periods(priced.where((F.col("price_kzt") > 0) & (F.col("price_kzt") <= prof.max_price)))
