"""How long listings stay on the market, from all stored crawls of a city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.operators.crawl import MAX_PAGES, latest_fetches, parsed_fetches

DAY_MICROS = 86_400_000_000


def complete_crawls(result_pages: DataFrame, crawls: DataFrame, selected: DataFrame, items: DataFrame) -> DataFrame:
    """(crawl_id) of the crawls that saw all listings of their search: they have no page limit, and
    the page after their last counted catalogue page was fetched and is empty."""
    unlimited = crawls.where(F.col("page_limit").isNull()).select("crawl_id")
    last = selected.where(~F.col("newbuild_only")).groupBy("crawl_id").agg(F.max("page_no").alias("last"))
    end = unlimited.join(last, "crawl_id", "left").select("crawl_id", (F.coalesce("last", F.lit(0)) + 1).alias("page_no"))
    fetched = latest_fetches(result_pages.where(~F.col("newbuild_only"))).join(end.where(F.col("page_no") <= MAX_PAGES), ["crawl_id", "page_no"])
    good = result_pages.where(F.col("http_status") == 200).select("page_id").join(parsed_fetches(items), "page_id", "left_semi")
    # A good page beyond the last counted one can only be an empty one.
    return fetched.join(good, "page_id", "left_semi").select("crawl_id")


def crawls_followed_up(crawls: DataFrame, complete: DataFrame) -> DataFrame:
    """(crawl_id) of the crawls after which a complete one searched the city for at least the same years."""
    window = crawls.select("crawl_id", "city", F.struct("started_at", "crawl_id").alias("at"),
                           (F.col("year_end") - F.col("year_span") + 1).alias("first_year"), F.col("year_end").alias("last_year"))
    # Of all complete crawls with one search window, the latest decides; a city has few windows.
    latest = window.join(complete, "crawl_id", "left_semi").groupBy("city", "first_year", "last_year").agg(F.max("at").alias("at"))
    a, b = window.alias("a"), latest.alias("b")
    later = (F.col("a.city") == F.col("b.city")) & (F.col("b.at") > F.col("a.at"))
    covers = (F.col("b.first_year") <= F.col("a.first_year")) & (F.col("b.last_year") >= F.col("a.last_year"))
    return a.join(b, later & covers, "left_semi").select("crawl_id")


def listing_lifespans(listings: DataFrame, crawls: DataFrame, followed_up: DataFrame) -> DataFrame:
    """One row per city and listing: when it was seen, at what price, and whether it is gone.

    ``listings`` are raw listings of all crawls. A listing is gone when its last crawl is among those
    ``followed_up`` by a crawl that would have shown it. Rows without a listing id are left out.
    """
    seen = listings.where(F.col("listing_id").isNotNull()).join(crawls.select("crawl_id", "city", "started_at"), "crawl_id")
    crawl, price = F.struct("started_at", "crawl_id"), F.col("price_kzt").cast("long")
    # One row per listing and crawl first: its price there is that of its first card.
    per_crawl = seen.groupBy("city", "listing_id", crawl.alias("crawl")).agg(F.min_by(price, F.struct("page_no", "card_no")).alias("price"))
    spans = per_crawl.groupBy("city", "listing_id").agg(
        F.min("crawl").alias("first"), F.max("crawl").alias("last"), F.count(F.lit(1)).alias("crawls_seen"),
        F.min_by("price", "crawl").alias("first_price_kzt"), F.max_by("price", "crawl").alias("last_price_kzt"))
    gone = followed_up.select(F.col("crawl_id").alias("last_crawl"), F.lit(True).alias("gone"))
    days = (F.unix_micros("last.started_at") - F.unix_micros("first.started_at")) / DAY_MICROS
    return spans.withColumn("last_crawl", F.col("last.crawl_id")).join(gone, "last_crawl", "left").select(
        "city", "listing_id", F.col("first.started_at").alias("first_seen"), F.col("last.started_at").alias("last_seen"),
        "crawls_seen", "first_price_kzt", "last_price_kzt", days.alias("days_listed"), F.coalesce("gone", F.lit(False)).alias("gone"))
