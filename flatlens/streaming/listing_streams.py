"""Restartable streams over arriving result pages and detail-fetch attempts.

Each stream reads Parquet files from a landing path with a declared schema, keeps its
progress in a checkpoint folder, and appends to a Parquet sink. Run with
``availableNow`` it processes exactly the files that arrived since the last run and
stops, so a stopped and resumed run equals one uninterrupted run.

Repeated deliveries are removed with ``dropDuplicates`` on the natural key; no watermark
is used because late rows, however late, must still count. The state is the set of keys
seen. It grows with them, so it is kept on disk (RocksDB), and each run saves only what changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlens import profile as P
from flatlens.operators import enrichment as E
from flatlens.session import is_file
from flatlens.sources import pages as PG

RESULT_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("newbuild_only", T.BooleanType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)
DETAIL_ATTEMPTS_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("listing_url", T.StringType()),
        T.StructField("attempt_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)
CARD_STREAM_COLUMNS = ("page_id", "card_no", "listing_id", "title", "price_text", "subtitle",
                       "snippet", "listing_url")
ATTEMPT_COLUMNS = ("attempt_id", "listing_url", "attempt_no", "fetched_at", "http_status", "error")


#: Where new streams keep their state, unless the session names a provider. A resumed stream keeps its own.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_source(spark: SparkSession, path: str) -> str:
    """A file-source path: a folder as is; a single file as a glob matching only itself."""
    p = path.rstrip("/")
    if not any(ch in p for ch in "*?[{") and is_file(spark, p):
        return p[:-1] + "[" + p[-1] + "]"
    return p


def _read(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    return spark.readStream.schema(schema).parquet(stream_source(spark, source))


def _run(df: DataFrame, sink: str, checkpoint: str) -> None:
    conf = df.sparkSession.conf
    ours = {key: value for key, value in STATE_ON_DISK.items() if conf.get(key, None) is None}
    for key, value in ours.items():
        conf.set(key, value)
    try:  # a started stream has its own copy of the settings
        query = (
            df.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start(sink)
        )
    finally:
        for key in ours:
            conf.unset(key)
    query.awaitTermination()


def run_card_stream(spark: SparkSession, pages_source: str, sink: str, checkpoint: str,
                    origin: str = P.SITE_ORIGIN) -> DataFrame:
    """Append the listing cards of newly arrived successful catalogue pages to ``sink``.

    A page_id seen before adds nothing. Returns the accumulated card table.
    """
    pages = _read(spark, pages_source, RESULT_PAGES_SCHEMA)
    ok = (~F.col("newbuild_only")) & (F.col("http_status") == 200) & F.col("html").isNotNull()
    fresh = pages.where(ok).select("page_id", "html").dropDuplicates(["page_id"])
    cards = PG.extract_cards(fresh, origin).select(*CARD_STREAM_COLUMNS)
    _run(cards, sink, checkpoint)
    return spark.read.schema(cards.schema).parquet(sink)


def run_attempt_dedup_stream(spark: SparkSession, attempts_source: str, sink: str,
                             checkpoint: str) -> DataFrame:
    """Append each newly seen attempt once, however often or late it is delivered."""
    attempts = _read(spark, attempts_source, DETAIL_ATTEMPTS_SCHEMA)
    unique = attempts.dropDuplicates(["attempt_id"])
    _run(unique, sink, checkpoint)
    return spark.read.schema(DETAIL_ATTEMPTS_SCHEMA).parquet(sink)


ATTEMPT_FACTS_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("listing_url", T.StringType()),
        T.StructField("attempt_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("succeeded", T.BooleanType()),
        T.StructField("build_year", T.IntegerType()),
        T.StructField("residential_complex", T.StringType()),
        T.StructField("house_type", T.StringType()),
        T.StructField("ceiling_height", T.DoubleType()),
        T.StructField("bathroom", T.StringType()),
        T.StructField("developer", T.StringType()),
    ]
)


def run_fact_stream(spark: SparkSession, attempts_source: str, sink: str, checkpoint: str,
                    prof: P.MarketProfile = P.DEFAULT_PROFILE) -> DataFrame:
    """Append one row per newly seen attempt: its key columns and, on success, its facts."""
    attempts = _read(spark, attempts_source, DETAIL_ATTEMPTS_SCHEMA).dropDuplicates(["attempt_id"])
    ok = F.coalesce((F.col("http_status") == 200) & F.col("html").isNotNull(), F.lit(False))
    meta = attempts.select("attempt_id", "listing_url", "attempt_no", "fetched_at",
                           ok.alias("succeeded"),
                           F.when(ok, F.col("html")).alias("html"))
    keep = ("attempt_id", "listing_url", "attempt_no", "fetched_at", "succeeded")
    parts = PG.extract_detail_parts(meta, keep)
    facts = E.detail_facts(parts, prof, keep)
    _run(facts.select(*ATTEMPT_FACTS_SCHEMA.fieldNames()), sink, checkpoint)
    return spark.read.schema(ATTEMPT_FACTS_SCHEMA).parquet(sink)
