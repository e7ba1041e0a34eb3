"""Duplicate-listing groups: connected components of rows linked by shared keys.

Rows are linked by a shared URL (other than the bare host), a shared listing id, or the same
non-NULL (price, area, address). Instead of emitting every pair of rows that share a key, each
row is linked to the first row of each of its keys, which connects the same rows with one link
per row and key. The components of these links are found in a number of rounds that grows with
the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens import profile as P
from flatlens import session as S
from flatlens.operators.components import components


def memberships(rows: DataFrame, bare_url: str = P.SITE_ORIGIN) -> DataFrame:
    """(row_no, key) for every link key a row carries."""
    url = F.when(F.col("listing_url").isNotNull() & (F.col("listing_url") != bare_url),
                 F.concat(F.lit("u:"), F.col("listing_url")))
    lid = F.when(F.col("listing_id").isNotNull(), F.concat(F.lit("i:"), F.col("listing_id")))
    content = F.when(
        F.col("price_kzt").isNotNull() & F.col("area_m2").isNotNull() & F.col("address").isNotNull(),
        F.concat_ws("\u0001", F.lit("c"), F.col("price_kzt").cast("string"),
                    F.col("area_m2").cast("string"), F.col("address")),
    )
    keys = rows.select("row_no", F.array(url, lid, content).alias("_k"))
    return keys.select("row_no", F.explode("_k").alias("key")).where(F.col("key").isNotNull())


def connected_components(rows: DataFrame, member: DataFrame) -> DataFrame:
    """(row_no, group_id): the smallest row_no of each row's component."""
    work = S.work_path(rows.sparkSession, "components")
    first = S.materialize(member.groupBy("key").agg(F.min("row_no").alias("first")), f"{work}/keys")
    links = member.join(first, "key").select(F.col("row_no").alias("a"), F.col("first").alias("b"))
    found = components(links).withColumnRenamed("id", "row_no")
    return rows.select("row_no").join(found, "row_no", "left").select(
        "row_no", F.coalesce("component_id", "row_no").alias("group_id"))


def duplicate_listing_groups(rows: DataFrame) -> DataFrame:
    """(row_no, group_id, group_size) for every row; group_id is the component's smallest row_no."""
    groups = connected_components(rows, memberships(rows))
    groups = S.materialize(groups, S.work_path(rows.sparkSession, "groups"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("row_no", "group_id", "group_size")
