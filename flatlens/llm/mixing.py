"""Mixing sources to target weights by capped water-filling.

All sources together keep their total size. Each source's target is proportional to its weight
but at most ``max_epochs`` times its own size; what a capped source can't take is shared among
the others by weight until no target is above its cap. A target of 2.4 times the source's size
means two whole repetitions of every document and a seeded sample of documents holding 0.4 of
its words.

The sample takes documents in the order of a seeded hash until the missing words are reached, so
a source ends within one document of its target. Because the order is a hash, the whole decision
per source is one number, the last hash taken: documents are never sorted as a whole, and their
texts are never shuffled. The number is found by summing words per hash range first and sorting
only the documents of the range where the target is met.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlens.llm import tables as T

#: Hash ranges per source; one range per source is sorted document by document.
RANGE_BITS = 12


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` with a weight that repeats ``cycle`` over the names by code point, NULL last."""
    ordered = sources.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex()
    rows = ordered.map(lambda row: (*row[0], float(cycle[row[1] % len(cycle)])))
    return rows.toDF(sources.schema.add("weight", "double"))


def water_fill(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """``sources`` (source, source_size, weight) with their ``target`` sizes.

    The level is the target per unit of weight. Each pass recomputes it from the sources below
    their cap; it only rises, so every pass caps at least one more source or is the last.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    cap, level = F.col("source_size") * float(max_epochs), 0.0
    while True:
        open_ = cap > F.col("weight") * F.lit(level)
        taken, weight = sources.agg(F.sum(F.when(~open_, cap)), F.sum(F.when(open_, F.col("weight")))).first()
        risen = (total - (taken or 0.0)) / weight if weight else level
        if risen <= level:
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        level = risen


def mixing_plan(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """(source, source_size, target, whole, start, last): whole repetitions of every document, and
    which ones get one more: those with an order hash up to ``last``, or if that is NULL, before
    ``start``. ``docs`` has columns source, size and order."""
    sources = sources.select(
        "source", "source_size", "target",
        F.floor(F.try_divide("target", "source_size")).cast("int").alias("whole"))
    sources = sources.withColumn("whole", F.coalesce("whole", F.lit(0)))
    missing = F.col("target") - F.col("whole") * F.col("source_size")
    ranges = docs.groupBy("source", F.shiftright("order", 64 - RANGE_BITS).alias("range")).agg(
        F.sum("size").alias("size"))
    running = Window.partitionBy("source").orderBy("range")
    ranges = ranges.withColumn("before", F.sum("size").over(running) - F.col("size"))
    need = sources.select(F.col("source").alias("_s"), missing.alias("missing"))
    # The last range whose start is still within the missing words holds the cut.
    edge = ranges.join(need, F.col("source").eqNullSafe(F.col("_s"))).where("before < missing").groupBy("source").agg(
        F.max_by(F.struct("range", "before", "missing"), "range").alias("edge"))
    edge = edge.select(F.col("source").alias("_s"), "edge.*")
    near = docs.join(edge, F.col("source").eqNullSafe(F.col("_s")) & (F.shiftright("order", 64 - RANGE_BITS) == F.col("range")))
    running = Window.partitionBy("source").orderBy("order")
    # A document is taken if at least half of it fits.
    near = near.withColumn("middle", F.col("before") + F.sum("size").over(running) - F.col("size") / 2)
    cut = near.groupBy(F.col("source").alias("_s")).agg(
        F.max(F.when(F.col("middle") <= F.col("missing"), F.col("order"))).alias("last"),
        F.shiftleft(F.max("range").cast("long"), 64 - RANGE_BITS).alias("start"))
    return sources.join(cut, F.col("source").eqNullSafe(F.col("_s")), "left").select(
        "source", "source_size", "target", "whole", "start", "last")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                cycle: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """``docs`` plus (size, source_size, target, copies): how often the mix takes each row.

    Size is the number of words; NULL and empty texts have none and are taken as often as their
    source's order decides. NULL is a source of its own. The order hash depends on the seed, the id
    and the text's length, so reruns agree; rows that are equal in these share one decision.
    Existing columns with the new names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.length(text_col))
    sized = T.staged(docs.select(F.col(source_col).alias("source"), T.word_count(F.col(text_col)).alias("size"),
                                 order.alias("order")), "sizes")
    sources = T.staged(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    sources = water_fill(T.staged(cyclic_weights(sources, cycle), "weights"), max_epochs)
    plan = T.staged(mixing_plan(sized, sources), "mixing-plan").withColumnRenamed("source", "_source")
    more = F.coalesce(order <= plan["last"], order < plan["start"], F.lit(False))
    return docs.join(plan, docs[source_col].eqNullSafe(plan["_source"])).select(
        *[docs[c] for c in docs.columns], T.word_count(docs[text_col]).alias("size"),
        plan["source_size"], plan["target"], (plan["whole"] + more.cast("int")).alias("copies"))
