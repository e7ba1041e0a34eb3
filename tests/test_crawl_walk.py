"""Crawl-page selection and crawl order on made-up passes with gaps, failures and refetches."""

import datetime as dt
import random

from flatlens.operators import crawl as CR

RESULT_SCHEMA = ("page_id long, crawl_id long, newbuild_only boolean, page_no int, "
                 "fetched_at timestamp, http_status int, html string")


def _page(ids):
    # Made-up result page: one card per id, plus an advert card without an id.
    cards = "".join(f'<div class="a-card" data-id="{i}"><a class="a-card__title" href="/a/show/{i}">T</a>'
                    f'<div class="a-card__price">1 000</div></div>' for i in ids)
    return f"<html><body><div class='a-card'><a class='a-card__title'>ad</a></div>{cards}</body></html>"


def _random_pages(rnd):
    rows, limits, page_id = [], {}, 0
    t0 = dt.datetime(2026, 1, 1)
    for crawl in range(1, 7):
        limits[crawl] = rnd.choice([None, None, 3, 6, 12])
        for newbuild in (False, True):
            for page_no in range(1, rnd.randint(1, 14)):
                if rnd.random() < 0.08:
                    continue  # a page number never fetched
                for fetch in range(rnd.choice([1, 1, 1, 2, 3])):
                    page_id += 1
                    failed = rnd.random() < 0.1
                    ids = [] if rnd.random() < 0.12 else [crawl * 1000 + page_no * 10 + k
                                                          for k in range(rnd.randint(1, 4))]
                    rows.append((page_id, crawl, newbuild, page_no,
                                 t0 + dt.timedelta(minutes=rnd.randint(0, 50) + 60 * fetch),
                                 503 if failed else 200, None if failed else _page(ids)))
    return rows, limits


def test_crawl_positions_cross_page_ranges(spark):
    rnd = random.Random(5)
    cards = [(crawl, page_no, card_no)
             for crawl in (1, 2, 3)
             for page_no in sorted(rnd.sample(range(1, 40), rnd.randint(1, 15)))
             for card_no in range(1, rnd.randint(1, 5) + 1)]
    df = spark.createDataFrame(cards, "crawl_id long, page_no int, card_no int")
    got = {(r.crawl_id, r.page_no, r.card_no): r.crawl_pos
           for r in CR.crawl_positions(df, span=4).collect()}
    expected = {}
    for crawl in (1, 2, 3):
        ordered = sorted(c for c in cards if c[0] == crawl)
        expected.update({c: i for i, c in enumerate(ordered, 1)})
    assert got == expected
