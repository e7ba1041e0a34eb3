"""Crawl-page operators: which stored result pages count, new-build marks and audits.

A crawl has two passes over numbered result pages: the new-build pass, whose card ids mark
new builds, and the catalogue pass, whose cards become listings. Pages may be fetched
twice, fail, or be empty; :func:`select_crawl_pages` decides per pass which fetches count,
as a crawler walking the pages in order would have.

All operators take ``items``, the parsed page table of
:func:`flatlens.sources.pages.extract_page_items` (cards of catalogue pages, ids of
new-build pages, and a 'page' marker per successful fetch), so each page is parsed once
however many questions are asked of it, and the stored HTML is read only by that parse:
the other jobs read the fetch metadata columns and the markers.
No operator orders a whole pass or crawl in one window; the walk over pages is stated with
grouped minimums and anti-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatlens import profile as P
from flatlens.functions import numeric as N
from flatlens.functions import text as T
from flatlens.sources import pages as PG

MAX_PAGES = 10_000
PASS_KEYS = ["crawl_id", "newbuild_only"]


def is_failed() -> Column:
    return (F.col("http_status") != 200) | F.col("http_status").isNull() | F.col("html").isNull()


def page_items(result_pages: DataFrame, origin: str = P.SITE_ORIGIN) -> DataFrame:
    """Parse every successful fetch once (see :func:`PG.extract_page_items`)."""
    ok = result_pages.where(~is_failed())
    return PG.extract_page_items(ok, origin)


def parsed_fetches(items: DataFrame) -> DataFrame:
    """(page_id, _parsed): fetches that had HTML and were parsed."""
    return items.where(F.col("kind") == "page").select("page_id", F.lit(True).alias("_parsed"))


def _failed_fetch() -> Column:
    """A fetch failed when its status is not 200 or it was never parsed (no HTML)."""
    return ((F.col("http_status") != 200) | F.col("http_status").isNull()
            | F.col("_parsed").isNull())


def _entries(items: DataFrame) -> DataFrame:
    """Card rows and card-id rows, without the per-fetch markers."""
    return items.where(F.col("kind").isin("card", "id"))


def latest_fetches(result_pages: DataFrame) -> DataFrame:
    """One fetch per (crawl, pass, page_no): the latest fetched_at, then the highest page_id."""
    order = F.struct("fetched_at", "page_id")
    return result_pages.groupBy(*PASS_KEYS, "page_no").agg(
        F.max_by("page_id", order).alias("page_id")
    )


def select_crawl_pages(result_pages: DataFrame, crawls: DataFrame, items: DataFrame) -> DataFrame:
    """Per (crawl, pass), the pages that count, walking page_no upward from 1.

    A failed page or a missing page number ends the pass. With a fixed page limit, pages
    beyond it are out and empty pages are skipped; without one, the first empty page ends
    the pass and at most 10,000 pages count.

    The walk is stated without ordering a pass: the page that ends it is the smallest page
    number that stops the walk, either a present page that fails (or is empty, or beyond
    the cap) or the first number missing from the pass (found by an anti-join of each
    page's successor). Both are grouped minimums, combined map-side, so a pass with a very
    large share of all pages never lands in one task.
    """
    meta = result_pages.select("page_id", "http_status").join(parsed_fetches(items), "page_id", "left")
    chosen = latest_fetches(result_pages).join(meta, "page_id").select(
        *PASS_KEYS, "page_no", "page_id", _failed_fetch().alias("_failed"),
    )
    counts = _entries(items).groupBy("page_id").agg(F.count(F.lit(1)).alias("cards"))
    limits = crawls.select("crawl_id", "page_limit")
    pages = chosen.join(counts, "page_id", "left").join(limits, "crawl_id", "left")
    empty = F.coalesce(F.col("cards"), F.lit(0)) == 0
    auto = F.col("page_limit").isNull()
    stops = F.col("_failed") | (auto & empty) | (auto & (F.col("page_no") > MAX_PAGES))
    present = chosen.select(*PASS_KEYS, "page_no")
    candidates = present.select(*PASS_KEYS, (F.col("page_no") + 1).alias("page_no")).unionByName(
        present.select(*PASS_KEYS, F.lit(1).cast(present.schema["page_no"].dataType).alias("page_no"))
    )
    missing = candidates.join(present, [*PASS_KEYS, "page_no"], "left_anti")
    stop = (
        pages.where(stops).select(*PASS_KEYS, "page_no").unionByName(missing)
        .groupBy(*PASS_KEYS).agg(F.min("page_no").alias("_stop"))
    )
    keep = (
        (F.col("page_no") >= 1)
        & (F.col("_stop").isNull() | (F.col("page_no") < F.col("_stop")))
        & (auto | ((F.col("page_no") <= F.col("page_limit")) & ~empty))
    )
    return pages.join(stop, PASS_KEYS, "left").where(keep).select(
        *PASS_KEYS, F.col("page_no").cast("int"), F.col("page_id").cast("long")
    )


def harvest_listing_ids(selected: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (crawl_id, listing_id) of card ids on the counted new-build pages."""
    nb = selected.where(F.col("newbuild_only")).select("page_id", "crawl_id")
    return items.where(F.col("kind") == "id").join(nb, "page_id").select(
        "crawl_id", "listing_id"
    ).distinct()


def catalogue_cards(selected: DataFrame, items: DataFrame) -> DataFrame:
    """Cards of the counted catalogue pages, with crawl_id and page_no."""
    cat = selected.where(~F.col("newbuild_only")).select("page_id", "crawl_id", "page_no")
    cards = items.where(F.col("kind") == "card").drop("kind")
    return cards.join(cat, "page_id")


def label_newbuild(cards: DataFrame, harvested: DataFrame) -> DataFrame:
    """is_newbuild: the card's id is among its own crawl's harvested new-build ids."""
    marks = harvested.select("crawl_id", "listing_id", F.lit(True).alias("_mark"))
    out = cards.join(marks, ["crawl_id", "listing_id"], "left")
    valid = F.col("listing_id").isNotNull() & (F.col("listing_id") != "")
    return out.withColumn("is_newbuild", valid & F.col("_mark").isNotNull()).drop("_mark")


def crawl_positions(cards: DataFrame, span: int = 1024) -> DataFrame:
    """``cards`` with ``crawl_pos``, each card's 1-based position in its crawl's
    (page_no, card_no) order.

    A card's position is the number of cards on the crawl's earlier pages plus its
    card_no. That running count is a prefix sum split by page-number ranges of ``span``
    pages: per-page counts sum within their range, and each range adds the totals of the
    ranges before it. No window holds more than ``span`` pages, or one row per range, even
    when one crawl holds most of the cards.
    """
    per_page = cards.groupBy("crawl_id", "page_no").agg(F.count(F.lit(1)).alias("_k")).withColumn(
        "_b", F.floor(F.col("page_no") / F.lit(span))
    )
    earlier = Window.unboundedPreceding
    ranges = per_page.groupBy("crawl_id", "_b").agg(F.sum("_k").alias("_t")).withColumn(
        "_ro",
        F.coalesce(F.sum("_t").over(Window.partitionBy("crawl_id").orderBy("_b").rowsBetween(earlier, -1)),
                   F.lit(0)),
    )
    in_range = Window.partitionBy("crawl_id", "_b").orderBy("page_no").rowsBetween(earlier, -1)
    offsets = per_page.withColumn("_po", F.coalesce(F.sum("_k").over(in_range), F.lit(0))).join(
        ranges.select("crawl_id", "_b", "_ro"), ["crawl_id", "_b"]
    ).select("crawl_id", "page_no", (F.col("_ro") + F.col("_po")).alias("_off"))
    return cards.join(offsets, ["crawl_id", "page_no"]).withColumn(
        "crawl_pos", (F.col("_off") + F.col("card_no")).cast("long")
    ).drop("_off")


def flag_text(flag: Column) -> Column:
    """A flag spelled as the listing exports spell it: 'True' or 'False'."""
    return F.when(flag, F.lit("True")).otherwise(F.lit("False"))


def raw_listings(cards: DataFrame, crawls: DataFrame, prof: P.MarketProfile = P.DEFAULT_PROFILE) -> DataFrame:
    """Labelled cards as raw listing rows: the 18 columns of an export as text, and crawl order.

    Rows beyond their crawl's listing cap are left out. ``crawl_pos`` numbers the cards of a crawl.
    """
    district, address = T.parse_location("subtitle")
    facts = T.snippet_facts("description", prof)
    rows = cards.select(
        "crawl_id", "page_no", "card_no", "listing_id", "is_newbuild",
        T.strip_ws("title").alias("title"),
        N.digits_to_long("price_text").alias("price_kzt"),
        district.alias("district"), address.alias("address"),
        T.parse_title_floor("title").alias("floor_info"),
        T.parse_title_area("title").alias("area_m2"),
        T.parse_title_rooms("title").alias("rooms"),
        *[facts[c].alias(c) for c in ("build_year", "residential_complex", "house_type",
                                      "ceiling_height", "bathroom")],
        F.lit(None).cast("string").alias("developer"),
        "snippet", "listing_url",
    )
    caps = crawls.select("crawl_id", "listing_cap")
    rows = crawl_positions(rows).join(caps, "crawl_id", "left")
    rows = rows.where(F.col("listing_cap").isNull() | (F.col("crawl_pos") <= F.col("listing_cap")))
    return rows.select(
        "crawl_id", "page_no", "card_no", "crawl_pos", "listing_id",
        flag_text(F.col("is_newbuild")).alias("is_newbuild"), "title",
        F.col("price_kzt").cast("string").alias("price_kzt"), "district", "address", "floor_info",
        F.col("area_m2").cast("string").alias("area_m2"), F.col("rooms").cast("string").alias("rooms"),
        F.col("build_year").cast("string").alias("build_year"), "residential_complex", "house_type",
        F.col("ceiling_height").cast("string").alias("ceiling_height"), "bathroom", "developer",
        F.col("snippet").alias("description_snippet"), "listing_url",
        flag_text(F.lit(False)).alias("detail_fetched"),
    )


def crawl_page_audit(result_pages: DataFrame, selected: DataFrame, items: DataFrame) -> DataFrame:
    """Per (crawl, pass): fetches, failures, refetches, counted pages and their cards."""
    fetches = result_pages.select("page_id", *PASS_KEYS, "page_no", "http_status").join(
        parsed_fetches(items), "page_id", "left"
    )
    base = fetches.groupBy(*PASS_KEYS).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(_failed_fetch()).alias("failed"),
        F.countDistinct("page_no").alias("distinct_pages"),
        F.max("page_no").cast("int").alias("max_page_no"),
    )
    refetched = result_pages.groupBy(*PASS_KEYS, "page_no").agg(F.count(F.lit(1)).alias("_k")).groupBy(
        *PASS_KEYS
    ).agg(F.count_if(F.col("_k") > 1).alias("refetched_pages"))
    counted = selected.groupBy(*PASS_KEYS).agg(F.count(F.lit(1)).alias("counted_pages"))
    on_pages = _entries(items).join(selected.select("page_id", *PASS_KEYS), "page_id")
    cards = on_pages.groupBy(*PASS_KEYS).agg(
        F.when(F.first("newbuild_only"), F.countDistinct("listing_id"))
        .otherwise(F.count(F.lit(1))).alias("cards")
    )
    out = base.join(refetched, PASS_KEYS, "left").join(counted, PASS_KEYS, "left").join(
        cards, PASS_KEYS, "left"
    )
    return out.select(
        F.col("crawl_id").cast("long"), "newbuild_only", "fetches", "failed", "distinct_pages",
        F.coalesce("refetched_pages", F.lit(0)).alias("refetched_pages"),
        F.coalesce("counted_pages", F.lit(0)).alias("counted_pages"),
        F.coalesce("cards", F.lit(0)).cast("long").alias("cards"),
        "max_page_no",
    )
