"""Cleaning stages on a hand-written export, and the full tables against reference SQL."""

import duckdb
import pytest
from pyspark.sql import functions as F

from flatlens.operators import cleaning as C
from flatlens.operators import market as M
from flatlens.plans import cleaning as PC
from flatlens.plans import oracle_sql as O
from flatlens.session import work_path

COLS = ["row_no", "listing_url", "price_kzt", "area_m2", "address", "district", "rooms"]
# Made-up export rows: each row exercises one cleaning stage.
ROWS = [
    (1, "u1", "30000000", "50", "A", "Медеуский р-н", "2"),
    (2, "u1", "31000000", "50", "B", "Медеуский р-н", "2"),
    (3, "u3", "30000000", "50", "A", "Медеуский р-н", "2"),
    (4, "u4", None, "40", "C", "Медеуский р-н", "1"),
    (5, "u4", "40000000", "50", None, "Медеуский район", None),
    (6, "u6", "20000000", "9.9", "D", None, "1"),
    (7, "u7", "10000000", "20", "E", None, "1"),
    (8, "u8", "90000000", "100", "F", None, "5"),
    (9, "u9", "25000025", "50", "G", None, "4"),
]


@pytest.fixture(scope="module")
def stage(spark):
    df = spark.createDataFrame(ROWS, "row_no long, listing_url string, price_kzt string, "
                                     "area_m2 string, address string, district string, rooms string")
    df = df.withColumn("listing_id", F.col("row_no").cast("string"))
    out = work_path(spark, "test_clean")
    counts = PC.write_clean_stage(C.conform_schema(df), out)
    return out, counts


def test_funnel_counts(stage):
    _, counts = stage
    assert [counts[s] for s in C.FUNNEL_STAGES] == [9, 8, 6, 5, 3]


def test_kept_rows_and_q1(spark, stage):
    out, _ = stage
    kept = PC.cleaned_from_stage(spark, out)
    rows = {r.row_no: r for r in kept.collect()}
    assert sorted(rows) == [1, 5, 9]
    assert rows[1].price_per_m2 == 600000.0
    assert rows[5].price_per_m2 == 800000.0 and rows[5].rooms == 3 and rows[5].address == "Неизвестный"
    assert rows[9].price_per_m2 == 500000.0
    q1 = {r.district: tuple(r)[1:] for r in M.q1_district_prices(kept).collect()}
    assert q1 == {"Медеуский р-н": (700000.0, 700000.0, 2, 1), "Прочее": (500000.0, 500000.0, 1, 2)}


def test_rejects_reasons(spark, stage):
    out, _ = stage
    st = PC.stored_listings(spark, out).where("outcome = 'rejected'")
    got = {r.row_no: r.reject_reason for r in st.collect()}
    assert got == {2: "duplicate_url", 3: "duplicate_content", 4: "missing_required",
                   6: "hard_outlier", 7: "price_tail", 8: "price_tail"}


def _duck(folder, sql):
    con = duckdb.connect()
    for t in ("listing_rows", "legacy_rows", "detail_attempts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


def _norm(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder_key", ["sf0.01", "odd"])
def test_clean_matches_reference_sql(spark, data_root, folder_key):
    folder = f"{data_root}/{folder_key}"
    got = PC.cleaned_listings(spark, folder).select(*PC.CLEAN_COLUMNS).collect()
    assert _norm(got) == _norm(_duck(folder, O.CLEAN_LISTINGS_SQL))


def test_same_result_under_any_partitioning(spark, sf001):
    from flatlens.sources import tables

    raw = tables.read_table(spark, sf001, "listing_rows")
    a = work_path(spark, "part_a")
    b = work_path(spark, "part_b")
    PC.write_clean_stage(C.conform_schema(raw.repartition(1)), a)
    PC.write_clean_stage(C.conform_schema(raw.repartition(13, "address")), b)
    ra = PC.cleaned_from_stage(spark, a).select(*PC.CLEAN_COLUMNS).collect()
    rb = PC.cleaned_from_stage(spark, b).select(*PC.CLEAN_COLUMNS).collect()
    assert _norm(ra) == _norm(rb)
