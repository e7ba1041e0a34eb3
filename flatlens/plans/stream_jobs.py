"""Stream jobs of a data folder: listing cards, attempt deduplication and resumable enrichment.

Each job runs its stream with ``availableNow`` into a sink and checkpoint under the
session's checkpoint folder, then returns the accumulated result table. The folder follows
from the input's path, so running a job again, also in a later session, processes only what
has arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens import profile as P
from flatlens import session as S
from flatlens.operators import enrichment as E
from flatlens.sources import tables
from flatlens.streaming import listing_streams as LS


def stream_listing_cards(spark: SparkSession, folder: str) -> DataFrame:
    pages = tables.table_path(folder, tables.RESULT_PAGES)
    work = S.lasting_path(spark, "card_stream", pages)
    cards = LS.run_card_stream(spark, pages, f"{work}/cards", f"{work}/checkpoint")
    return cards.select(*LS.CARD_STREAM_COLUMNS)


def dedup_detail_attempts_stream(spark: SparkSession, folder: str) -> DataFrame:
    source = tables.table_path(folder, tables.DETAIL_ATTEMPTS)
    work = S.lasting_path(spark, "attempt_stream", source)
    attempts = LS.run_attempt_dedup_stream(spark, source, f"{work}/attempts", f"{work}/checkpoint")
    return attempts.select(*LS.ATTEMPT_COLUMNS)


def resume_enrichment_into(spark: SparkSession, attempts_source: str, listings: DataFrame,
                           work: str, prof: P.MarketProfile = P.DEFAULT_PROFILE,
                           listings_version: str = "listings") -> DataFrame:
    """One resumable enrichment run over ``work``: new attempts are parsed into the
    accumulated fact table, then the per-URL facts and the enriched listings are written.

    Both tables lie in a folder named for the last finished batch and ``listings_version``
    (give another one when the listings change). A run with nothing new finds that folder and
    writes nothing; a run that stops half-way leaves the earlier tables whole.
    """
    checkpoint = f"{work}/checkpoint"
    facts = LS.run_fact_stream(spark, attempts_source, f"{work}/attempt_facts", checkpoint, prof)
    state = f"{work}/tables/{listings_version}-{S.last_batch(spark, checkpoint)}"
    if not S.path_exists(spark, f"{state}/enriched/_SUCCESS"):
        details = S.materialize(E.details_per_url(facts), f"{state}/url_facts")
        E.enrich_missing_facts(listings, details).write.mode("overwrite").parquet(f"{state}/enriched")
    return spark.read.parquet(f"{state}/enriched")


def resume_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    attempts = tables.table_path(folder, tables.DETAIL_ATTEMPTS)
    work = S.lasting_path(spark, "enrichment", attempts)
    listings = tables.read_table(spark, folder, tables.LISTING_ROWS).select(
        "row_no", "listing_url", *P.FACT_COLUMNS, "detail_fetched"
    )
    _, length, changed = S.input_signature(spark, tables.table_path(folder, tables.LISTING_ROWS))
    out = resume_enrichment_into(spark, attempts, listings, work,
                                 listings_version=f"{length}-{changed}")
    return out.select("row_no", "listing_url", *P.FACT_COLUMNS,
                      F.col("detail_fetched").cast("boolean"))
