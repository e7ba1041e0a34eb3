"""Written parse stages of the stored pages of a data folder.

HTML parsing is the costliest step of the page jobs, so each page and each detail attempt
is parsed once and written as a Parquet table under the session's checkpoint folder; the
crawl, card, fact and enrichment jobs read those tables. Within one session a stage is
reused while its source file is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens import profile as P
from flatlens import session as S
from flatlens.operators import crawl as CR
from flatlens.operators import enrichment as E
from flatlens.sources import pages as PG
from flatlens.sources import tables

ATTEMPT_KEYS = ("attempt_id", "listing_url", "attempt_no", "fetched_at")
_CACHE: dict[tuple, str] = {}


def _stage(spark: SparkSession, folder: str, table: str, name: str, build) -> DataFrame:
    src = tables.table_path(folder, table)
    key = (spark.sparkContext.applicationId, S.input_signature(spark, src), name)
    path = _CACHE.get(key)
    if path is None or not S.path_exists(spark, f"{path}/_SUCCESS"):
        path = S.work_path(spark, name)
        build(tables.read_table(spark, folder, table)).write.mode("overwrite").parquet(path)
        _CACHE[key] = path
    return spark.read.parquet(path)


def page_items(spark: SparkSession, folder: str, origin: str = P.SITE_ORIGIN) -> DataFrame:
    """Cards and card ids of every successful result-page fetch of the folder."""
    return _stage(spark, folder, tables.RESULT_PAGES, "page_items",
                  lambda pages: CR.page_items(pages, origin))


def detail_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact pairs and owner texts of every successful detail attempt (one row per attempt)."""
    return _stage(spark, folder, tables.DETAIL_ATTEMPTS, "detail_parts",
                  lambda a: E.parsed_once(PG.extract_detail_parts(E.successful_attempts(a), ATTEMPT_KEYS)))


def tried_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every URL with a stored detail attempt."""
    return _stage(spark, folder, tables.DETAIL_ATTEMPTS, "tried_urls",
                  lambda attempts: attempts.select("listing_url").distinct())


def url_details(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of every URL with a stored detail attempt, successful or not."""
    def build(attempts: DataFrame) -> DataFrame:
        facts = E.detail_facts(detail_parts(spark, folder), keep=ATTEMPT_KEYS).drop("developer_source")
        tried = attempts.select(*ATTEMPT_KEYS, F.lit(False).alias("succeeded"))
        return E.details_per_url(facts.withColumn("succeeded", F.lit(True)).unionByName(tried, allowMissingColumns=True))

    return _stage(spark, folder, tables.DETAIL_ATTEMPTS, "url_details", build)


def selected_pages(spark: SparkSession, folder: str, origin: str = P.SITE_ORIGIN) -> DataFrame:
    """The counted pages of every crawl pass (one small row per page), written once.

    Selection reads the page metadata several times (latest fetch, stops, gaps); writing
    its small result lets new-build marks, cards, ingestion and audits share it.
    """
    pages_src = tables.table_path(folder, tables.RESULT_PAGES)
    crawls_src = tables.table_path(folder, tables.CRAWLS)
    key = (spark.sparkContext.applicationId, S.input_signature(spark, pages_src),
           S.input_signature(spark, crawls_src), origin, "selected_pages")
    path = _CACHE.get(key)
    if path is None or not S.path_exists(spark, f"{path}/_SUCCESS"):
        path = S.work_path(spark, "selected_pages")
        CR.select_crawl_pages(
            tables.read_table(spark, folder, tables.RESULT_PAGES),
            tables.read_table(spark, folder, tables.CRAWLS),
            page_items(spark, folder, origin),
        ).write.mode("overwrite").parquet(path)
        _CACHE[key] = path
    return spark.read.parquet(path)
