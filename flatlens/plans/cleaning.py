"""Cleaning jobs: raw listing exports to the cleaned table, its quarantine and its funnel.

The cleaning plan is written once as a Parquet table partitioned by ``outcome`` ('kept' or
'rejected'), with the rejection reason on every rejected row. Writing it cuts the lineage
of the seven aggregate-then-join-back steps, and every market question then reads the kept
partition (partition pruning) with only the columns it needs (column pruning). Within one
session the written table is reused as long as the source files are unchanged.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flatlens import profile as P
from flatlens import session as S
from flatlens.operators import cleaning as C
from flatlens.sources import csv_io, tables

# Columns of the cleaned listing table, in order.
CLEAN_COLUMNS = (
    "row_no",
    "listing_id",
    "listing_url",
    "is_newbuild",
    "price_kzt",
    "area_m2",
    "rooms",
    "district",
    "address",
    "current_floor",
    "total_floors",
    "build_year",
    "ceiling_height",
    "residential_complex",
    "house_type",
    "bathroom",
    "developer",
    "price_per_m2",
)
LEGACY_CLEAN_COLUMNS = (
    "row_no",
    "listing_url",
    "is_newbuild",
    "price_kzt",
    "area_m2",
    "rooms",
    "district",
    "address",
    "current_floor",
    "total_floors",
    "price_per_m2",
)
# Extra columns kept in the stored table for exports and audits.
STORED_EXTRA = (
    "source_file",
    "title",
    "description_snippet",
    "floor_info",
    "detail_fetched",
    "district_raw",
    "address_raw",
    "rooms_imputed",
    "by_rules",
    "p01",
    "p99",
    "reject_reason",
)

_STAGE_CACHE: dict[tuple, str] = {}


def write_clean_stage(
    raw: DataFrame,
    out_path: str,
    prof: P.MarketProfile = P.DEFAULT_PROFILE,
    listing_ids_present: bool = True,
) -> dict[str, int]:
    """Run the cleaning plan over ``raw`` and write it to ``out_path``."""
    return write_cleaned(C.parse_listings(raw, prof, listing_ids_present), out_path, prof)


def write_cleaned(parsed: DataFrame, out_path: str, prof: P.MarketProfile = P.DEFAULT_PROFILE) -> dict[str, int]:
    """Clean typed listing rows and write the result to ``out_path``.

    Writes ``<out>/listings`` (partitioned by outcome) and ``<out>/funnel``; the row counts
    after each stage are observed during the same write, with no extra pass.
    """
    spark = parsed.sparkSession
    # The first four stages end in two keep-first aggregates and two joins; the trim bounds
    # and the room median each read their result again, so it is written once to the
    # work folder (durable if executors are lost) instead of being recomputed per reader.
    first_stages = C.tag_removal_stages(parsed, prof)
    first_stages = S.materialize(first_stages, S.work_path(spark, "first-stages"))
    tagged = C.finish_listings(C.trim_percentiles(first_stages, prof), prof)
    stored = tagged.select(*CLEAN_COLUMNS, *STORED_EXTRA).withColumn(
        "outcome", F.when(F.col("reject_reason").isNull(), "kept").otherwise("rejected")
    )
    obs = Observation("cleaning_funnel")
    observed = stored.observe(obs, *C.funnel_metrics(F.col("reject_reason")))
    observed.write.mode("overwrite").partitionBy("outcome").parquet(f"{out_path}/listings")
    counts = {k: int(v) for k, v in obs.get.items()}
    funnel_rows = [(i, stage, counts[stage]) for i, stage in enumerate(C.FUNNEL_STAGES)]
    spark.createDataFrame(
        funnel_rows, "ordinal int, stage string, rows_left bigint"
    ).coalesce(1).write.mode("overwrite").parquet(f"{out_path}/funnel")
    return counts


def _stage_path(spark: SparkSession, folder: str, name: str, prof: P.MarketProfile,
                legacy: bool) -> str:
    src = tables.table_path(folder, name)
    key = (spark.sparkContext.applicationId, S.input_signature(spark, src), prof, legacy)
    path = _STAGE_CACHE.get(key)
    if path is not None and S.path_exists(spark, f"{path}/funnel/_SUCCESS"):
        return path
    path = S.work_path(spark, "clean_legacy" if legacy else "clean_listings")
    raw_table = tables.read_table(spark, folder, name)
    raw = C.conform_schema(raw_table)
    write_clean_stage(raw, path, prof, listing_ids_present=C.has_listing_ids(raw_table))
    _STAGE_CACHE[key] = path
    return path


def listing_stage_path(spark: SparkSession, folder: str,
                       prof: P.MarketProfile = P.DEFAULT_PROFILE) -> str:
    """Folder of the written cleaning stage of ``<folder>/listing_rows``."""
    return _stage_path(spark, folder, tables.LISTING_ROWS, prof, legacy=False)


def legacy_stage_path(spark: SparkSession, folder: str,
                      prof: P.MarketProfile = P.DEFAULT_PROFILE) -> str:
    return _stage_path(spark, folder, tables.LEGACY_ROWS, prof, legacy=True)


def stored_listings(spark: SparkSession, stage_path: str) -> DataFrame:
    return spark.read.parquet(f"{stage_path}/listings")


def cleaned_from_stage(spark: SparkSession, stage_path: str) -> DataFrame:
    """Kept rows of a written stage, with all stored columns."""
    return stored_listings(spark, stage_path).where(F.col("outcome") == "kept").drop("outcome")


def cleaned_listings(spark: SparkSession, folder: str,
                     prof: P.MarketProfile = P.DEFAULT_PROFILE) -> DataFrame:
    """The cleaned listing table of a data folder (all stored columns)."""
    return cleaned_from_stage(spark, listing_stage_path(spark, folder, prof))


def rejected_listings(spark: SparkSession, folder: str,
                      prof: P.MarketProfile = P.DEFAULT_PROFILE) -> DataFrame:
    stage = listing_stage_path(spark, folder, prof)
    return stored_listings(spark, stage).where(F.col("outcome") == "rejected").drop("outcome")


def funnel_table(spark: SparkSession, folder: str,
                 prof: P.MarketProfile = P.DEFAULT_PROFILE) -> DataFrame:
    return spark.read.parquet(f"{listing_stage_path(spark, folder, prof)}/funnel")


def clean_csv_exports(spark: SparkSession, exports: str, out: str,
                      prof: P.MarketProfile = P.DEFAULT_PROFILE) -> DataFrame:
    """One cleaned listing table from a folder of CSV exports, old and new layout mixed.

    The table is kept below ``out``, in a folder named for the state of the exports: any later
    session gets it from there while they are unchanged, and changed exports give a new one
    beside it. Files without listing ids get their new-build labels from the text rules.
    """
    state = hashlib.sha256(repr((S.input_signature(spark, exports), prof)).encode()).hexdigest()[:16]
    path = f"{out.rstrip('/')}/{state}"
    if not S.path_exists(spark, f"{path}/funnel/_SUCCESS"):
        rows = csv_io.read_listings_csv(spark, exports, C.RAW_COLUMNS, origin=True)
        rows = S.materialize(rows.withColumn("_ids", F.array_contains("header", "listing_id")).drop("header"),
                             S.work_path(spark, "csv-rows"))
        new, old = (C.parse_listings(rows.where(F.col("_ids") == ids).drop("_ids"), prof, ids) for ids in (True, False))
        write_cleaned(new.unionByName(old), path, prof)
    return cleaned_from_stage(spark, path).select(*CLEAN_COLUMNS)
