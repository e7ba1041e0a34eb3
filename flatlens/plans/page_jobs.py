"""Jobs over stored crawl pages and detail fetches: cards, ids, facts, enrichment, ingest.

Each function takes a session and a data folder holding ``result_pages``, ``crawls``,
``detail_attempts`` and ``listing_rows`` and returns one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens import profile as P
from flatlens import session as S
from flatlens.functions import numeric as N
from flatlens.functions import text as T
from flatlens.operators import cleaning as C
from flatlens.operators import complexes
from flatlens.operators import crawl as CR
from flatlens.operators import enrichment as E
from flatlens.operators import lifespans as L
from flatlens.plans import crawl_table, page_stages
from flatlens.sources import pages as PG
from flatlens.sources import tables


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.RESULT_PAGES)


def _crawls(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.CRAWLS)


def _attempts(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.DETAIL_ATTEMPTS)


def _listings(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.LISTING_ROWS)


def all_catalogue_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards of every successful catalogue fetch (a page fetched twice yields both)."""
    items = page_stages.page_items(spark, folder)
    return items.where(F.col("kind") == "card").drop("kind")


def extract_listing_cards(spark: SparkSession, folder: str) -> DataFrame:
    return all_catalogue_cards(spark, folder).select(*PG.CARD_FIELDS)


def parse_price(spark: SparkSession, folder: str) -> DataFrame:
    return all_catalogue_cards(spark, folder).select(
        "page_id", "card_no", N.digits_to_long("price_text").alias("price_kzt")
    )


def parse_location(spark: SparkSession, folder: str) -> DataFrame:
    district, address = T.parse_location("subtitle")
    return all_catalogue_cards(spark, folder).select(
        "page_id", "card_no", district.alias("district"), address.alias("address")
    )


def extract_snippet_facts(spark: SparkSession, folder: str) -> DataFrame:
    facts = T.snippet_facts("description")
    return all_catalogue_cards(spark, folder).select(
        "page_id", "card_no", *[facts[c].alias(c) for c in
                                ("build_year", "residential_complex", "house_type",
                                 "ceiling_height", "bathroom")]
    )


def _selected(spark: SparkSession, folder: str) -> DataFrame:
    return page_stages.selected_pages(spark, folder)


def select_crawl_pages(spark: SparkSession, folder: str) -> DataFrame:
    return _selected(spark, folder)


def harvest_listing_ids(spark: SparkSession, folder: str) -> DataFrame:
    return CR.harvest_listing_ids(_selected(spark, folder), page_stages.page_items(spark, folder))


def _labelled_cards(spark: SparkSession, folder: str) -> DataFrame:
    items = page_stages.page_items(spark, folder)
    selected = _selected(spark, folder)
    return CR.label_newbuild(CR.catalogue_cards(selected, items),
                             CR.harvest_listing_ids(selected, items))


def label_newbuild(spark: SparkSession, folder: str) -> DataFrame:
    return _labelled_cards(spark, folder).select("page_id", "card_no", "listing_id", "is_newbuild")


def crawl_page_audit(spark: SparkSession, folder: str) -> DataFrame:
    return CR.crawl_page_audit(_pages(spark, folder), _selected(spark, folder),
                               page_stages.page_items(spark, folder))


def extract_detail_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Six facts per successful attempt from the fact blocks (or the definition list).

    The developer here is the labelled fact only; the owner-block fallback belongs to
    :func:`extract_developer` and to enrichment.
    """
    facts = E.detail_facts(page_stages.detail_parts(spark, folder))
    return facts.withColumn(
        "developer", F.when(F.col("developer_source") == "facts", F.col("developer"))
    ).drop("developer_source")


def normalize_detail_values(spark: SparkSession, folder: str) -> DataFrame:
    return E.normalized_pairs(page_stages.detail_parts(spark, folder)).select(
        "attempt_id", "pos", "field", "value_text", "value_num"
    )


def extract_developer(spark: SparkSession, folder: str) -> DataFrame:
    return E.detail_facts(page_stages.detail_parts(spark, folder)).select(
        "attempt_id", "developer", F.col("developer_source").alias("source")
    )


def detail_fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return E.detail_fetch_outcomes(_attempts(spark, folder),
                                   page_stages.detail_parts(spark, folder).select("attempt_id"))


def pending_details(spark: SparkSession, folder: str) -> DataFrame:
    return E.pending_details(_listings(spark, folder), page_stages.tried_urls(spark, folder))


def url_facts(spark: SparkSession, folder: str) -> DataFrame:
    return page_stages.url_details(spark, folder).where("succeeded").drop("succeeded")


def enrich_missing_facts(spark: SparkSession, folder: str) -> DataFrame:
    listings = _listings(spark, folder).select("row_no", "listing_url", *P.FACT_COLUMNS, "detail_fetched")
    return E.enrich_missing_facts(listings, page_stages.url_details(spark, folder))


def ingest_listings(spark: SparkSession, folder: str, prof: P.MarketProfile = P.DEFAULT_PROFILE,
                    fetch_details: bool = True) -> DataFrame:
    """Stored pages to the raw listing table (18 columns as text, plus crawl order).

    Cards of the counted catalogue pages are parsed (price, title, location, description
    facts), marked new-build from the same crawl's new-build pages, capped at each crawl's
    listing cap in crawl order, and optionally enriched from detail pages.
    """
    raw = CR.raw_listings(_labelled_cards(spark, folder), _crawls(spark, folder), prof).drop("crawl_pos")
    if not fetch_details:
        return raw
    enriched = E.enrich_missing_facts(raw, page_stages.url_details(spark, folder))
    return enriched.withColumn("detail_fetched", CR.flag_text(F.col("detail_fetched")))


def crawl_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned listings of every stored crawl, from a table that grows by one partition per crawl."""
    out = S.lasting_path(spark, "crawl-listings", tables.table_path(folder, tables.RESULT_PAGES),
                         tables.table_path(folder, tables.CRAWLS))
    return crawl_table.refresh_crawl_table(_pages(spark, folder), _crawls(spark, folder), out)


def market_trend(spark: SparkSession, folder: str) -> DataFrame:
    """How each district's prices moved from crawl to crawl."""
    return crawl_table.market_trend(crawl_listings(spark, folder), _crawls(spark, folder))


def listing_lifespans(spark: SparkSession, folder: str) -> DataFrame:
    """How long every listing stayed on the market, how its price moved, and whether it is gone."""
    crawls, selected = _crawls(spark, folder), _selected(spark, folder)
    complete = L.complete_crawls(_pages(spark, folder), crawls, selected, page_stages.page_items(spark, folder))
    listings = ingest_listings(spark, folder, fetch_details=False)
    return L.listing_lifespans(listings, crawls, L.crawls_followed_up(crawls, complete))


def complex_register(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One agreed profile per residential complex, written as a table and read back."""
    listings = _listings(spark, folder).select("row_no", "listing_id", "listing_url", *P.FACT_COLUMNS, "detail_fetched")
    enriched = E.enrich_missing_facts(listings, page_stages.url_details(spark, folder))
    typed = C.normalize_text_nulls(C.null_out_of_range(enriched))
    return S.materialize(complexes.complex_register(typed), out or S.work_path(spark, "complexes"))
