"""Cleaning operators: conform layouts, type the text columns, tag and remove bad rows.

The removal stages run in a fixed order, because each one decides which duplicate survives
the next. Instead of filtering stage by stage, :func:`tag_removal_stages` gives every raw
row the first stage that removes it, so the cleaned table, the quarantine of rejected rows
and the row-count funnel all come from one plan.

"Keep the first row per key" is computed as ``min(row_no)`` per key. That aggregate is
combined map-side, so a key holding a large share of all rows (the bare host URL of cards
without a link) collapses to one row per task before the shuffle; the survivors are then
joined back on the unique ``row_no``, which spreads evenly.

Several listing tables can be cleaned in one plan, each on its own: ``scope`` names the columns
that tell them apart. Duplicates, price bounds and medians then stay within one table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlens import profile as P
from flatlens.functions import numeric as N
from flatlens.functions import text as T
from flatlens.operators.quantiles import group_quantiles
from flatlens.operators.scalars import with_scalars

# The 18 raw columns of a listing export, in export order (lower-case names).
RAW_COLUMNS = (
    "listing_id",
    "is_newbuild",
    "title",
    "price_kzt",
    "district",
    "address",
    "floor_info",
    "area_m2",
    "rooms",
    "build_year",
    "residential_complex",
    "house_type",
    "ceiling_height",
    "bathroom",
    "developer",
    "description_snippet",
    "listing_url",
    "detail_fetched",
)
TEXT_FACTS = ("residential_complex", "house_type", "bathroom", "developer")
FLAG_COLUMNS = ("is_newbuild", "detail_fetched")
SEARCH_WINDOW_COLUMNS = ("filter_year_from", "filter_year_to")

# Removal stages in order, with the reason each gives a removed row.
STAGES = (
    ("load", None),
    ("required", "missing_required"),
    ("dedup_url", "duplicate_url"),
    ("dedup", "duplicate_content"),
    ("hard_outliers", "hard_outlier"),
    ("percentiles", "price_tail"),
)


# --------------------------------------------------------------------- layouts


def conform_schema(df: DataFrame, source: str | None = None) -> DataFrame:
    """Bring an export (current or old layout) to the raw layout: row_no, source_file, 18 columns.

    The search-window columns of the old layout are dropped; absent flags become 'False'
    and absent ids and facts NULL. Present columns keep their strings unchanged.
    """
    present = set(df.columns)
    cols = [F.col("row_no").cast("long").alias("row_no")]
    cols.append(
        F.col("source_file") if "source_file" in present else F.lit(None).cast("string").alias("source_file")
    )
    for name in RAW_COLUMNS:
        if name in present:
            cols.append(F.col(name).cast("string").alias(name))
        elif name in FLAG_COLUMNS:
            cols.append(F.lit("False").alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    if source is not None:
        cols.insert(0, F.lit(source).alias("source"))
    return df.select(*cols)


def has_listing_ids(df: DataFrame) -> bool:
    return "listing_id" in df.columns


# --------------------------------------------------------------- typed columns


def coerce_flags(df: DataFrame) -> DataFrame:
    return df.withColumns({c: T.coerce_flag(c) for c in FLAG_COLUMNS if c in df.columns})


def coerce_numbers(df: DataFrame) -> DataFrame:
    """price_kzt as a whole 64-bit number, area_m2 as a double, rooms as a whole int."""
    return df.withColumns(
        {
            "price_kzt": N.parse_whole_long("price_kzt"),
            "area_m2": N.parse_decimal("area_m2"),
            "rooms": N.parse_whole_int("rooms"),
        }
    )


def null_out_of_range(df: DataFrame, prof: P.MarketProfile = P.DEFAULT_PROFILE) -> DataFrame:
    """Implausible build years and ceiling heights become NULL; rows are kept."""
    year = N.parse_whole_int("build_year")
    height = N.parse_decimal("ceiling_height")
    return df.withColumns(
        {
            "build_year": F.when(year.between(prof.min_build_year, prof.max_build_year), year),
            "ceiling_height": F.when(height.between(prof.min_ceiling, prof.max_ceiling), height),
        }
    )


def normalize_text_nulls(df: DataFrame, columns=TEXT_FACTS) -> DataFrame:
    return df.withColumns({c: T.normalize_text_null(c) for c in columns})


def split_floor_info(df: DataFrame) -> DataFrame:
    cur, tot = T.parse_floor_info("floor_info")
    return df.withColumns({"current_floor": cur, "total_floors": tot})


def label_by_rules(df: DataFrame, listing_ids_present: bool) -> DataFrame:
    """New-build labels for exports without official labels.

    A table with a listing_id column keeps its flags, even if all are false. Otherwise the
    text rules decide, but only when no row already carries a true flag.
    """
    rules = T.infer_newbuild("description_snippet", "title")
    if listing_ids_present:
        return df.withColumn("by_rules", F.lit(False))
    any_true = df.agg(F.coalesce(F.bool_or("is_newbuild"), F.lit(False)).alias("_any_new"))
    labelled = with_scalars(df, any_true)
    return labelled.withColumns(
        {
            "is_newbuild": F.when(F.col("_any_new"), F.col("is_newbuild")).otherwise(rules),
            "by_rules": ~F.col("_any_new"),
        }
    ).drop("_any_new")


def parse_listings(
    raw: DataFrame,
    prof: P.MarketProfile = P.DEFAULT_PROFILE,
    listing_ids_present: bool = True,
) -> DataFrame:
    """Raw layout (all strings) to typed columns, in the cleaning order: flags, labels,
    floors, numbers, ranges, text facts. ``district_raw`` keeps the raw district text."""
    df = coerce_flags(raw)
    df = label_by_rules(df, listing_ids_present)
    df = split_floor_info(df)
    df = coerce_numbers(df)
    df = null_out_of_range(df, prof)
    df = normalize_text_nulls(df)
    return df.withColumnRenamed("district", "district_raw")


# ------------------------------------------------------------- removal stages


def keep_first(df: DataFrame, keys, order: str = "row_no") -> DataFrame:
    """The row with the smallest ``order`` per key (NULL keys equal), as a one-column frame."""
    return df.groupBy(*keys).agg(F.min(order).alias(order))


def is_hard_outlier(prof: P.MarketProfile = P.DEFAULT_PROFILE) -> Column:
    area, price = F.col("area_m2"), F.col("price_kzt")
    return ~((area >= prof.min_area) & (price > 0) & (price <= prof.max_price))


def tag_removal_stages(parsed: DataFrame, prof: P.MarketProfile = P.DEFAULT_PROFILE,
                       scope: Sequence[str] = ()) -> DataFrame:
    """Every row with ``reject_reason``: the first of missing_required, duplicate_url,
    duplicate_content and hard_outlier that removes it, NULL if it survives them all."""
    missing = F.col("price_kzt").isNull() | F.col("area_m2").isNull()
    required = parsed.where(~missing)
    # First row per URL, carrying the content key so the content dedup needs no join.
    url_first = required.groupBy(*scope, "listing_url").agg(
        F.min(F.struct("row_no", "price_kzt", "area_m2", "address")).alias("s")
    ).select(*scope, "s.*")
    content_first = keep_first(url_first, [*scope, "price_kzt", "area_m2", "address"])
    row = [*scope, "row_no"]
    url_keep = url_first.select(*row, F.lit(True).alias("_url_first"))
    content_keep = content_first.select(*row, F.lit(True).alias("_content_first"))
    tagged = parsed.join(url_keep, row, "left").join(content_keep, row, "left")
    reason = (
        F.when(missing, F.lit("missing_required"))
        .when(F.col("_url_first").isNull(), F.lit("duplicate_url"))
        .when(F.col("_content_first").isNull(), F.lit("duplicate_content"))
        .when(is_hard_outlier(prof), F.lit("hard_outlier"))
    )
    return tagged.withColumn("reject_reason", reason).drop("_url_first", "_content_first")


def percentile_bounds(df: DataFrame, column: str, low: float, high: float, scope: Sequence[str] = ()) -> DataFrame:
    """(p01, p99): exact linearly interpolated quantiles of ``column``; one row, or one per scope."""
    bounds = group_quantiles(df, [column], (low, high), scope)
    return bounds.select(*scope, F.col(column)[0].alias("p01"), F.col(column)[1].alias("p99"))


def _attached(df: DataFrame, values: DataFrame, scope: Sequence[str]) -> DataFrame:
    """``df`` with the values of its scope: one row for all, or one small row per scope."""
    return df.join(F.broadcast(values), list(scope), "left") if scope else with_scalars(df, values)


def trim_percentiles(tagged: DataFrame, prof: P.MarketProfile = P.DEFAULT_PROFILE,
                     scope: Sequence[str] = ()) -> DataFrame:
    """Tag survivors priced outside [p1, p99] of the survivors as 'price_tail'.

    The bounds are a one-row aggregate, computed once and inlined as scalar values.
    """
    alive = tagged.where(F.col("reject_reason").isNull())
    bounds = percentile_bounds(alive, "price_kzt", prof.trim_low, prof.trim_high, scope)
    out = _attached(tagged, bounds, scope)
    tail = ~F.col("price_kzt").between(F.col("p01"), F.col("p99"))
    return out.withColumn(
        "reject_reason",
        F.when(F.col("reject_reason").isNull() & tail, F.lit("price_tail")).otherwise(
            F.col("reject_reason")
        ),
    )


def impute_median(df: DataFrame, column: str = "rooms", kept: Column | None = None,
                  scope: Sequence[str] = ()) -> DataFrame:
    """Fill NULLs of an integer column with the median of the kept rows, half to even.

    For columns with few distinct values, such as room counts: their counts are merged in one task.
    """
    kept = F.col("reject_reason").isNull() if kept is None else kept
    med = df.where(kept).groupBy(*scope).agg(F.rint(F.median(column)).cast("int").alias("_median"))
    out = _attached(df, med, scope)
    return out.withColumns(
        {
            f"{column}_imputed": F.col(column).isNull() & F.col("_median").isNotNull(),
            column: F.coalesce(F.col(column), F.col("_median")),
        }
    ).drop("_median")


def price_per_m2(price="price_kzt", area="area_m2") -> Column:
    """Price over area, rounded half to even to a whole number; NULL for a zero area."""
    return F.rint(F.try_divide(F.col(price).cast("double"), F.col(area)))


def fill_constants(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "address": F.coalesce(F.col("address"), F.lit(P.UNKNOWN_ADDRESS)),
            "description_snippet": F.coalesce(F.col("description_snippet"), F.lit("")),
        }
    )


def finish_listings(df: DataFrame, prof: P.MarketProfile = P.DEFAULT_PROFILE, scope: Sequence[str] = ()) -> DataFrame:
    """Derived cleaning columns: unit price, district, room median and fill values."""
    df = df.withColumns(
        {
            "price_per_m2": price_per_m2(),
            "district": T.normalize_district("district_raw", prof.districts),
        }
    )
    df = impute_median(df, "rooms", scope=scope).withColumn("address_raw", F.col("address"))
    return fill_constants(df)


def filter_build_year_window(df: DataFrame, span: int = 2, year_end: int = 2026) -> DataFrame:
    """Rows whose build year lies in [year_end - span + 1, year_end]; NULL years fail."""
    if span < 1:
        raise ValueError("span must be at least 1")
    return df.where(F.col("build_year").between(year_end - span + 1, year_end))


def funnel_metrics(reason: Column) -> list[Column]:
    """Aggregates giving the rows left after each stage, from a reject-reason column."""
    out = []
    removed: list[str] = []
    for stage, why in STAGES:
        if why is not None:
            removed.append(why)
        if stage == "dedup_url":
            continue
        alive = reason.isNull() | ~reason.isin(*removed) if removed else F.lit(True)
        out.append(F.count_if(alive).alias(stage))
    return out


FUNNEL_STAGES = tuple(s for s, _ in STAGES if s != "dedup_url")
