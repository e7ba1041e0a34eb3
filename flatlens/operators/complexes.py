"""One agreed profile per residential complex, from all that its listings say about it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Facts that a building has once, whatever its listings say.
NUMBERS, TEXTS = ("build_year", "ceiling_height"), ("house_type", "developer")
_ENDS = r"""(?U)^[\s«»"']+|[\s«»"']+$"""


def complex_key(name: str | Column) -> Column:
    """A complex's name without letter case, quotes around it and uneven spaces; NULL if nothing is left."""
    bare = F.regexp_replace(F.lower(name), _ENDS, "")
    return F.nullif(F.regexp_replace(bare, r"(?U)\s+", " "), F.lit(""))


def complex_register(listings: DataFrame) -> DataFrame:
    """The most frequent value of each fact per complex, and how many facts its listings disagree on.

    ``listings`` has listing_id, residential_complex and the typed facts. Each listing counts once for
    a value, however often it was exported; ties go to the smallest value. Everything is counted by
    hash aggregates that combine before the shuffle, so a complex with very many listings is no
    burden for one task.
    """
    empty = (F.lit(None).cast("double"), F.lit(None).cast("string"))

    def said(fact: str, number: Column, text: Column) -> Column:
        return F.struct(F.lit(fact).alias("fact"), number.alias("number"), text.alias("text"))

    facts = F.array(said("", *empty), *[said(c, F.col(c).cast("double"), empty[1]) for c in NUMBERS],
                    *[said(c, empty[0], F.col(c)) for c in TEXTS])
    rows = listings.select(complex_key("residential_complex").alias("complex_key"), "listing_id", F.inline(facts)).where(
        F.col("complex_key").isNotNull() & ((F.col("fact") == "") | F.col("number").isNotNull() | F.col("text").isNotNull()))
    value = ["complex_key", "fact", "number", "text"]
    votes = rows.distinct().groupBy(*value).agg(F.count("listing_id").alias("votes"))
    best = lambda fact: F.min(F.when(F.col("fact") == fact, F.struct((-F.col("votes")).alias("votes"), "number", "text")))
    profile = votes.groupBy("complex_key").agg(
        F.max(F.when(F.col("fact") == "", F.col("votes"))).alias("listings"), *[best(c).alias(c) for c in NUMBERS + TEXTS],
        *[F.count_if(F.col("fact") == c).alias(f"{c}_values") for c in NUMBERS + TEXTS])
    conflicts = sum((F.col(f"{c}_values") > 1).cast("int") for c in NUMBERS + TEXTS)
    return profile.select("complex_key", "listings", F.col("build_year.number").cast("int").alias("build_year"),
                          F.col("house_type.text").alias("house_type"), F.col("ceiling_height.number").alias("ceiling_height"),
                          F.col("developer.text").alias("developer"), conflicts.cast("int").alias("conflicts"))
