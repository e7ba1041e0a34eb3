"""Lifespans of listings, the register of complexes, comparable flats and dashboard documents (all rows are made up)."""

import json
import random
from datetime import datetime, timedelta

from flatlens.operators import complexes, lifespans
from flatlens.plans import analytics_export

DAY = datetime(2026, 3, 1)


def test_lifespans_follow_a_listing_through_the_crawls(spark):
    # Crawl 3 has a page limit, crawl 4 ended at a failed page, crawl 5 searched fewer years.
    crawls = [(n, DAY + timedelta(days=n), "A", 5 if n == 5 else 10, 2026, 3 if n == 3 else None) for n in (1, 2, 3, 4, 5)]
    crawls = spark.createDataFrame(crawls, "crawl_id long, started_at timestamp, city string, year_span int, year_end int, page_limit int")
    pages, selected, items = [], [], []
    for n in (1, 2, 3, 4, 5):
        for page_no in (1, 2):
            page_id, failed = 10 * n + page_no, n == 4 and page_no == 2
            pages.append((page_id, n, False, page_no, DAY, 500 if failed else 200))
            items += [] if failed else [(page_id, "page")]
        selected.append((n, False, 1, 10 * n + 1))
    pages = spark.createDataFrame(pages, "page_id long, crawl_id long, newbuild_only boolean, page_no int, fetched_at timestamp, http_status int")
    selected = spark.createDataFrame(selected, "crawl_id long, newbuild_only boolean, page_no int, page_id long")
    items = spark.createDataFrame(items, "page_id long, kind string")
    complete = lifespans.complete_crawls(pages, crawls, selected, items)
    assert sorted(r.crawl_id for r in complete.collect()) == [1, 2, 5]
    after = lifespans.crawls_followed_up(crawls, complete)
    assert sorted(r.crawl_id for r in after.collect()) == [1]

    cards = [(1, 1, 1, "x", "100"), (1, 1, 2, "x", "999"), (1, 1, 3, "y", "50"), (2, 1, 1, "y", None), (2, 2, 1, "y", "70"), (3, 1, 1, "z", "5")]
    cards = spark.createDataFrame(cards, "crawl_id long, page_no int, card_no int, listing_id string, price_kzt string")
    got = {r.listing_id: r for r in lifespans.listing_lifespans(cards, crawls, after).collect()}
    assert {k: (r.crawls_seen, r.first_price_kzt, r.last_price_kzt, r.days_listed, r.gone) for k, r in got.items()} == {
        "x": (1, 100, 100, 0.0, True), "y": (2, 50, None, 1.0, False), "z": (1, 5, 5, 0.0, False)}


def test_complexes_get_their_most_frequent_facts(spark):
    rows = [("1", ' «Алма  Парк» ', 2020, 2.7, "кирпичный", None), ("1", "алма парк", 2020, 2.7, "кирпичный", None),
            ("2", "АЛМА ПАРК", 2021, 2.7, "монолитный", None), ("3", '"алма парк"', 2021, None, None, None),
            ("4", "« »", 2000, 3.0, "иное", "dev"), ("5", None, 2000, 3.0, "иное", "dev")]
    listings = spark.createDataFrame(rows, "listing_id string, residential_complex string, build_year int, ceiling_height double, "
                                           "house_type string, developer string")
    assert [tuple(r) for r in complexes.complex_register(listings).collect()] == [
        ("алма парк", 3, 2021, "кирпичный", 2.7, None, 2)]


def test_documents_are_read_back_leaf_by_leaf(spark):
    docs = [("a", json.dumps({"x": [{"y": 1.5, "z": None}, "two"], "none": [], "deep": [[3]]})), ("b", json.dumps(["t"]))]
    found = analytics_export.leaves(spark.createDataFrame(docs, "document string, value string"))
    got = sorted((r.document, r.path, r.leaf) for r in found.selectExpr("document", "path", "to_json(leaf) leaf").collect())
    assert got == [("a", "deep.0.0", "3"), ("a", "x.0.y", "1.5"), ("a", "x.0.z", "null"), ("a", "x.1", '"two"'), ("b", "0", '"t"')]


def test_names_in_documents():
    names = ("avg_price_per_m2", "avg_price_kzt", "listings", "price_kzt_mean", "min_price_per_m2")
    assert [analytics_export._label(n) for n in names] == ["avgPricePerM2", "avgPrice", "listings", "Price_KZT_mean", "minPricePerM2"]
