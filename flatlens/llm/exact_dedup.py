"""Exact copies of texts, found with DataFrame functions only and safe against huge groups.

A group of copies may hold a third of all rows, so groups are merged in three steps. Every task
first combines its own copies (the map side of the first aggregate); the results then meet in
salted digest groups, where the salt comes from the task; at last the winners of the salts are
combined per digest. A reducer thus never sees more than one row per task and salt, and then one
row per salt. All steps group by the digest *and* the text itself: the digest spreads and sorts
the rows cheaply, and equal digests of different texts would stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.llm import tables as T

SALTS = 16


def normalised(text) -> F.Column:
    """The text with every run of white space turned into one space; NULL as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), T.SPACE_CLASS + "+", " ")


def copy_groups(texts: DataFrame, salts: int = SALTS) -> DataFrame:
    """(text_sha256, text_check, keep_id, group_size) of every distinct text.

    ``texts`` has columns doc_id, text (normalised), text_sha256 and text_check.
    """
    content = ["text_sha256", "text_check", "text"]
    salted = texts.withColumn("salt", F.spark_partition_id() % salts).groupBy("salt", *content).agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return salted.groupBy(*content).agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")).drop("text")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal if they are identical after white-space runs became one space; NULL counts
    as empty. Of equal texts the smallest id stays. Repeated rows count as copies and share their
    id's decision. Rows without an id are kept only if no copy has one.
    """
    texts = T.keyed_texts(docs, id_col, text_col).select("doc_id", normalised(F.col("text")).alias("text"))
    # Membership is looked up by digest, length and a second hash, so no text is moved for it.
    texts = texts.select("doc_id", "text", F.sha2("text", 256).alias("text_sha256"),
                         F.xxhash64("text", F.length("text")).alias("text_check"))
    groups = T.staged(copy_groups(texts), "copy-groups")
    return texts.drop("text").join(groups, ["text_sha256", "text_check"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")
