"""Connected components of a link table, by alternating star operations.

Links are rewritten until every vertex points straight at the smallest id it can reach. One
operation points the larger neighbours of a vertex at its smallest neighbour, the other the
smaller ones; both are a grouped minimum and a join, so no component is ever gathered in one
place, and long chains need a number of rounds that grows with the logarithm of their length.
Every round's links are written and read back, which keeps the lineage one round long. The
minimums are written as well: a join of two plain tables is one that Spark can split when a
vertex has a large share of all links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flatlens import session as S


def _written(df: DataFrame) -> DataFrame:
    return S.materialize(df, S.work_path(df.sparkSession, "star"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _written(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _written(down.groupBy("a").agg(F.min("b").alias("low")))
    moved = down.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id of ``links`` (columns a, b) that isn't its component's
    smallest; ids that stand in no link, or only in links to themselves, have no row."""
    spark = links.sparkSession
    work = S.work_path(spark, "links")
    before, round_no = None, 0
    links = _written(links.where("a != b"))
    while True:
        seen = Observation()
        links = _small_star(_large_star(links)).where("a != b").distinct()
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        links.observe(seen, F.count(F.lit(1)).alias("n"), digest.alias("digest")).write.parquet(
            f"{work}/{round_no}")
        links = spark.read.schema("a long, b long").parquet(f"{work}/{round_no}")
        if round_no:
            S.remove_own_output(spark, f"{work}/{round_no - 1}")
        now = (seen.get["n"], seen.get["digest"])
        if now == before or not now[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        before, round_no = now, round_no + 1
