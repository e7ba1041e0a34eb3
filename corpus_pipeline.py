"""From raw documents to token ids for training: five stages, each on all that the last one kept.

Toxic documents go, lines that many documents share stay in one, one document of each group of
near copies stays, sources are mixed to their target weights, and the mix is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.llm import bpe, jobs, line_dedup, mixing, simhash, tables, toxicity
from flatlens.sources.tables import read_table


def _new_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to be no column of ``docs``."""
    while name in docs.columns:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the threshold, by a model trained on the folder's labels.

    NULL and empty texts are scored as texts without words, and repeated rows each.
    """
    model, score = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels")), _new_name(docs, "score")
    return toxicity.score_toxicity(docs, model, score_col=score).where(F.col(score) < jobs.TOXIC_FROM).drop(score)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that stand in three or more, except in the last of them.

    NULL texts become empty. Rows that repeat an id count as one document and keep the same lines.
    """
    kept = line_dedup.drop_shared_lines(docs).drop("n_lines", "n_dropped")
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every group of near copies: the one with the smallest id.

    Rows are told apart by a number of their own, so repeated rows are reduced to one as well, and
    a row without an id stays where its group has no row with one.
    """
    row = _new_name(docs, "row")
    rows = tables.staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    groups = simhash.near_copies(rows, id_col=row, shingle_words=4, max_bits=4)
    # Only numbers are joined here; the texts move once, in the semi-join.
    ids = rows.select(F.col(row).alias("_row"), F.col("doc_id").alias("_id")).hint("merge")
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(ids, "_row")
    lowest = members.groupBy("component_id").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_row")).alias("low"))
    return rows.join(lowest.select(F.col("low._row").alias(row)), row, "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as many times as the mix takes it; one without words goes by its place in the order."""
    mixed = mixing.mix_sources(docs)
    repeated = mixed.where("copies > 0").withColumn(_new_name(mixed, "copy"), F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids and decoded text of every document of the mix, in place of its text."""
    return bpe.encode_texts(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written and read back."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = tables.staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
