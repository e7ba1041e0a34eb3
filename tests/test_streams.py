"""Restartable streams: stopping and resuming equals one uninterrupted run."""

import os

from pyspark.sql import functions as F

from flatlens.plans import stream_jobs as SJ
from flatlens.session import last_batch, lasting_path, work_path
from flatlens.sources import tables
from flatlens.streaming import listing_streams as LS


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_attempt_stream_resume_equals_single_run(spark, sf0001, tmp_path):
    attempts = tables.read_table(spark, sf0001, "detail_attempts")
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    first = attempts.where(F.col("attempt_id") % 2 == 0)
    second = attempts.where(F.col("attempt_id") % 2 == 1)
    _land(first, landing, "batch1")
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    LS.run_attempt_dedup_stream(spark, landing + "/*", sink, ck)
    _land(second, landing, "batch2")
    _land(first, landing, "batch3")  # the same attempts delivered again
    out = LS.run_attempt_dedup_stream(spark, landing + "/*", sink, ck)
    again = LS.run_attempt_dedup_stream(spark, landing + "/*", sink, ck)
    expected = attempts.dropDuplicates(["attempt_id"]).count()
    assert out.count() == expected == again.count()
    assert out.select("attempt_id").distinct().count() == expected
    with open(os.path.join(ck, "offsets", "0")) as log:
        assert "RocksDBStateStoreProvider" in log.read()
    assert all(spark.conf.get(key, None) is None for key in LS.STATE_ON_DISK)  # the session is left as it was


def test_enrichment_resume_equals_batch(spark, sf0001, tmp_path):
    from flatlens.plans import page_jobs as PJ

    attempts = tables.read_table(spark, sf0001, "detail_attempts")
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _land(attempts.where(F.col("attempt_id") < 50), landing, "a")
    listings = tables.read_table(spark, sf0001, "listing_rows").select(
        "row_no", "listing_url", "build_year", "residential_complex", "house_type", "ceiling_height",
        "bathroom", "developer", "detail_fetched")
    work = str(tmp_path / "work")
    SJ.resume_enrichment_into(spark, landing + "/*", listings, work)
    _land(attempts.where(F.col("attempt_id") >= 50), landing, "b")
    resumed = SJ.resume_enrichment_into(spark, landing + "/*", listings, work)
    batch = PJ.enrich_missing_facts(spark, sf0001)
    key = sorted(tuple(r) for r in resumed.collect())
    assert key == sorted(tuple(r) for r in batch.collect())
    unchanged = SJ.resume_enrichment_into(spark, landing + "/*", listings, work)
    assert sorted(tuple(r) for r in unchanged.collect()) == key


def test_card_stream_equals_batch(spark, sf0001):
    from flatlens.plans import page_jobs as PJ

    streamed = SJ.stream_listing_cards(spark, sf0001).collect()
    batch = PJ.extract_listing_cards(spark, sf0001).drop("description").collect()
    assert sorted(tuple(r) for r in streamed) == sorted(tuple(r) for r in batch)
    assert work_path(spark, "x") != work_path(spark, "x")


def _files(folder):
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(folder) for n in names}


def test_second_run_reads_and_writes_nothing(spark, sf0001):
    source = tables.table_path(sf0001, tables.DETAIL_ATTEMPTS)
    first = sorted(tuple(r) for r in SJ.resume_enrichment(spark, sf0001).collect())
    work = lasting_path(spark, "enrichment", source).removeprefix("file:")
    batch, before = last_batch(spark, f"{work}/checkpoint"), _files(work)
    again = sorted(tuple(r) for r in SJ.resume_enrichment(spark, sf0001).collect())
    assert again == first and before and _files(work) == before
    assert last_batch(spark, f"{work}/checkpoint") == batch >= 0
