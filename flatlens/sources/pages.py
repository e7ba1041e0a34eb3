"""Spark scans of stored HTML pages: listing cards, new-build card ids and detail facts.

The DOM walk is the only per-row Python in the library. It runs in ``mapInArrow`` over
Arrow batches of (key, html) and emits raw strings; the page filters (status, pass,
selected pages) and the column pruning happen before it, so only pages that matter are
parsed. When the input has fewer partitions than the cluster has cores, pages are spread
round-robin first, because parsing is CPU-bound and one Parquet row group can hold many
pages.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlens import profile as P
from flatlens import session as S
from flatlens.sources import html_dom

CARD_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("card_no", T.IntegerType()),
        T.StructField("listing_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("subtitle", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("snippet", T.StringType()),
        T.StructField("listing_url", T.StringType()),
    ]
)
CARD_FIELDS = [f.name for f in CARD_SCHEMA.fields]

PAIR_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("layout", T.StringType()),
            T.StructField("pos", T.IntegerType()),
            T.StructField("label", T.StringType()),
            T.StructField("value", T.StringType()),
        ]
    )
)


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Round-robin the rows when there are fewer partitions than cores."""
    S.ship_package(df.sparkSession)
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


#: Pages that a task holds as Python objects at a time; an Arrow batch can have thousands.
PAGES_AT_ONCE = 32


def _few_pages(batches):
    """All rows of the Arrow batches in short slices, so a task's memory doesn't grow with its batches."""
    for whole in batches:
        for first in range(0, len(whole), PAGES_AT_ONCE):
            yield whole.slice(first, PAGES_AT_ONCE)


def _cards_batches(origin: str):
    arrow_schema = pa.schema(
        [("page_id", pa.int64()), ("card_no", pa.int32())]
        + [(n, pa.string()) for n in CARD_FIELDS[2:]]
    )

    def run(batches):
        for batch in _few_pages(batches):
            ids = batch.column("page_id").to_pylist()
            htmls = batch.column("html").to_pylist()
            cols = {n: [] for n in CARD_FIELDS}
            for pid, html in zip(ids, htmls):
                for card in html_dom.listing_cards(html_dom.parse(html), origin):
                    cols["page_id"].append(pid)
                    for n in CARD_FIELDS[1:]:
                        cols[n].append(card[n])
            yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

    return run


def extract_cards(pages: DataFrame, origin: str = P.SITE_ORIGIN) -> DataFrame:
    """One row per listing card of each page in ``pages`` (columns page_id, html)."""
    src = spread_for_parsing(pages.select(F.col("page_id").cast("long"), "html"))
    return src.mapInArrow(_cards_batches(origin), CARD_SCHEMA)


PAGE_ITEM_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("kind", T.StringType())]
    + CARD_SCHEMA.fields[1:]
)


def _page_item_batches(origin: str):
    names = [f.name for f in PAGE_ITEM_SCHEMA.fields]
    arrow_schema = pa.schema(
        [("page_id", pa.int64()), ("kind", pa.string()), ("card_no", pa.int32())]
        + [(n, pa.string()) for n in names[3:]]
    )

    def run(batches):
        for batch in _few_pages(batches):
            ids = batch.column("page_id").to_pylist()
            newbuild = batch.column("newbuild_only").to_pylist()
            htmls = batch.column("html").to_pylist()
            cols = {n: [] for n in names}
            for pid, nb, html in zip(ids, newbuild, htmls):
                if html is None:
                    continue
                # One marker row per parsed fetch, so later jobs know which fetches succeeded
                # without reading the stored HTML again.
                cols["page_id"].append(pid)
                cols["kind"].append("page")
                for n in names[2:]:
                    cols[n].append(None)
                doc = html_dom.parse(html)
                if nb:
                    for i, cid in enumerate(html_dom.card_ids(doc), start=1):
                        cols["page_id"].append(pid)
                        cols["kind"].append("id")
                        cols["card_no"].append(i)
                        cols["listing_id"].append(cid)
                        for n in names[4:]:
                            cols[n].append(None)
                else:
                    for card in html_dom.listing_cards(doc, origin):
                        cols["page_id"].append(pid)
                        cols["kind"].append("card")
                        for n in names[2:]:
                            cols[n].append(card[n])
            yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

    return run


def extract_page_items(pages: DataFrame, origin: str = P.SITE_ORIGIN) -> DataFrame:
    """Every page parsed once: listing cards of catalogue pages (kind 'card'), card ids of
    new-build pages (kind 'id') and one row of kind 'page' per fetch with HTML, from
    columns page_id, newbuild_only, html."""
    src = spread_for_parsing(
        pages.select(F.col("page_id").cast("long"), "newbuild_only", "html")
    )
    return src.mapInArrow(_page_item_batches(origin), PAGE_ITEM_SCHEMA)


_PAIR_ARROW = pa.list_(
    pa.struct([("layout", pa.string()), ("pos", pa.int32()), ("label", pa.string()),
               ("value", pa.string())])
)


def _detail_batches(keep: list[str]):
    def run(batches):
        for batch in _few_pages(batches):
            htmls = batch.column("html").to_pylist()
            pairs_col, owners_col = [], []
            for html in htmls:
                doc = html_dom.parse(html)
                pairs = html_dom.detail_pairs(doc)
                for i, p in enumerate(pairs, start=1):
                    p["pos"] = i
                pairs_col.append(pairs)
                owners_col.append(html_dom.owner_texts(doc))
            arrays = [batch.column(k) for k in keep]
            arrays += [pa.array(pairs_col, _PAIR_ARROW), pa.array(owners_col, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + ["pairs", "owners"])

    return run


def extract_detail_parts(attempts: DataFrame, keep=("attempt_id", "listing_url")) -> DataFrame:
    """Fact pairs and owner texts of detail pages, next to the ``keep`` columns unchanged.

    ``attempts`` needs the ``keep`` columns and ``html``; a NULL page gives empty arrays.
    """
    keep = list(keep)
    src = spread_for_parsing(attempts.select(*keep, "html"))
    schema = T.StructType(
        [src.schema[k] for k in keep]
        + [T.StructField("pairs", PAIR_TYPE), T.StructField("owners", T.ArrayType(T.StringType()))]
    )
    return src.mapInArrow(_detail_batches(keep), schema)
