"""Memory of the page scans: bounded by a few pages, however many one Arrow batch holds."""

import gc
import tracemalloc

import pyarrow as pa

from flatlens.sources import html_dom, pages as PG

# Made-up pages of one card, one id and one fact.
CARD = ("<div class='a-card' data-id='{0}'><a class='a-card__title' href='/{0}'>t</a><div class='a-card__price'>{0}</div>"
        "<div class='a-card__text-preview'>" + "text " * 400 + "</div></div>")
FACT = ("<div class='offer__info-item'><div class='offer__info-title'>Year {0}</div><div class='offer__info-value'>"
        + "2019 " * 400 + "</div></div>")


def peak_and_rows(run, page, count, **columns):
    """Peak bytes of Python objects while one batch of ``count`` pages is read, and the rows it gave."""
    html = pa.array([page.format(i) for i in range(count)])
    batch = pa.RecordBatch.from_pydict({"page_id": pa.array(range(count), pa.int64()), "html": html}
                                       | {name: pa.array([value] * count) for name, value in columns.items()})
    gc.collect()
    tracemalloc.start()
    try:
        rows = sum(len(out) for out in run(iter([batch])))
        return tracemalloc.get_traced_memory()[1], rows
    finally:
        tracemalloc.stop()


def assert_bounded(run, page, rows_per_page, **columns):
    small, few = peak_and_rows(run, page, 50, **columns)
    large, many = peak_and_rows(run, page, 1500, **columns)
    assert (few, many) == (50 * rows_per_page, 1500 * rows_per_page)
    assert large < 2 * small


def test_result_pages_of_a_large_batch_are_read_a_few_at_a_time():
    assert_bounded(PG._page_item_batches(""), CARD, 2, newbuild_only=False)
    assert_bounded(PG._cards_batches(""), CARD, 1)


def test_a_parsed_page_is_freed_without_the_garbage_collector():
    gc.collect()
    gc.disable()
    try:
        assert html_dom.card_ids(html_dom.parse(CARD.format(7) * 500)) == ["7"] * 500
        assert gc.collect() < 100
    finally:
        gc.enable()


def test_detail_pages_of_a_large_batch_are_read_a_few_at_a_time():
    assert_bounded(PG._detail_batches(["page_id"]), FACT, 1)
