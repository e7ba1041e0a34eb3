"""Asking prices of listings over successive exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_periods(sightings: DataFrame) -> DataFrame:
    """Periods of equal price per listing, from rows (listing_id, row_no, price_kzt).

    Consecutive rows with the same price are one period; a price that comes back later starts
    another. ``change_pct`` compares a period with the one before it.
    """
    in_order = Window.partitionBy("listing_id").orderBy("row_no")
    starts = F.lag("price_kzt").over(in_order).isNull() | (F.lag("price_kzt").over(in_order) != F.col("price_kzt"))
    numbered = sightings.withColumn("_starts", starts.cast("int")).withColumn(
        "period", F.sum("_starts").over(in_order).cast("int"))
    periods = numbered.groupBy("listing_id", "period").agg(
        F.first("price_kzt").alias("price_kzt"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
        F.count(F.lit(1)).alias("sightings"),
    )
    by_period = Window.partitionBy("listing_id").orderBy("period")
    before = F.lag("price_kzt").over(by_period)
    return periods.withColumns({
        "is_current": F.lead("period").over(by_period).isNull(),
        "change_pct": F.lit(100.0) * (F.col("price_kzt") - before) / before,
    })
