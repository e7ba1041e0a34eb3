"""The text operators applied to the tables of a data folder: each takes (spark, folder).

The operators return texts, spans, ids and tables; these jobs reduce them to one row of figures
and digests per document, so that runs can be compared without moving the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.llm import (
    bpe,
    exact_dedup,
    lexical_search,
    line_dedup,
    main_text,
    mixing,
    nearest,
    private_data,
    quality,
    simhash,
    toxicity,
    whitening,
)
from flatlens.sources.tables import read_table

#: Share of documents kept out of the training of the two classifiers: one remainder of four.
HELD_OUT = 2
TOXIC_FROM = 0.3
GOOD_FROM = 0.7


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts and digest of the strict spans, and all spans as text."""
    found = private_data.find_private_data(read_table(spark, folder, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
              for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(written(strict), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups: every document with its fingerprint and its group's smallest id."""
    found = simhash.near_copies(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored web page."""
    pages = main_text.extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), count=10)


def _remainder(doc_id):
    return F.crc32(F.col(doc_id).cast("string")) % 4


def _predictions(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", F.coalesce(_remainder("doc_id") == HELD_OUT, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of a quarter of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels").where(_remainder("doc_id") != HELD_OUT))
    return _predictions(toxicity.score_toxicity(docs, model), TOXIC_FROM)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that never saw the labels of a quarter of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels").where(_remainder("doc_id") != HELD_OUT))
    return _predictions(quality.score_quality(docs, model), GOOD_FROM)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading components of all, scaled to variance 1."""
    white = whitening.whiten(read_table(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").cast("long"))


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents most like each benchmark item by their words, to find leaked items."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count per document, with digests of its ids and of the text decoded from them."""
    encoded = bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file())
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents: which one stays for each, and how many there are."""
    return exact_dedup.exact_copies(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that meets its sources' target weights."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that others share: line counts and a digest of what stays."""
    kept = line_dedup.drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
