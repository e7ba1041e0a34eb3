"""Reading the source tables of a data folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_ROWS = "listing_rows"
LEGACY_ROWS = "legacy_rows"
RESULT_PAGES = "result_pages"
DETAIL_ATTEMPTS = "detail_attempts"
CRAWLS = "crawls"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
