"""The JSON documents behind a market dashboard, written by Spark and read back leaf by leaf."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens import session as S
from flatlens.operators import market as M
from flatlens.operators import statistics as ST
from flatlens.operators.scalars import scalar, with_scalars
from flatlens.plans import cleaning as PC
from flatlens.plans.export_jobs import LISTING_EXPORT, export_listings_json, market_answers
from flatlens.sources import json_io

QUESTIONS = (
    ("q1", "Какие районы дороже всего за квадратный метр?"),
    ("q2", "Как число комнат связано с ценой за квадратный метр?"),
    ("q3", "Дороже ли первый и последний этажи?"),
    ("q4", "Как цена зависит от этажности здания?"),
    ("q5", "Какие микрорайоны самые дорогие?"),
    ("q6", "Как цена меняется с годом постройки?"),
)
#: Documents whose texts are free wording, not data.
WORDED = ("insights", "questions")
STATS = {"count": "count", "mean": "mean", "std": "std", "min": "min", "p25": "25%", "p50": "50%", "p75": "75%", "max": "max"}
#: Names of the numeric columns in matrices, as in the listings export.
LABELS = {source: key for key, source, _ in LISTING_EXPORT if source in ST.NUMERIC_COLUMNS}
#: Levels of nesting in the deepest document: summary, describe, values, one row, one value.
LEVELS = 4


def camel(name: str) -> str:
    """avg_price_per_m2 as avgPricePerM2; the currency isn't named."""
    first, *rest = name.replace("_kzt", "").split("_")
    return first + "".join(part.title() for part in rest)


def _label(name: str) -> str:
    """price_kzt_mean as Price_KZT_mean, others in camel case."""
    found = re.fullmatch("(price_kzt|price_per_m2)_(mean|median|count)", name)
    return f"{LABELS[found[1]]}_{found[2]}" if found else camel(name)


def _record(df: DataFrame, without=()) -> Column:
    return F.struct(*[F.col(c).alias(_label(c)) for c in df.columns if c not in without])


def _records(df: DataFrame, *order, without=()) -> DataFrame:
    """All rows of a small answer as one array of records in the given order."""
    keys = [F.expr(key).alias(f"k{i}") for i, key in enumerate(order)]
    rows = F.sort_array(F.collect_list(F.struct(*keys, _record(df, without).alias("record"))))
    return df.agg(F.transform(rows, lambda r: r["record"]).alias("doc"))


def _named(column: str) -> Column:
    return F.create_map(*[F.lit(x) for pair in LABELS.items() for x in pair])[F.col(column)]


def documents(df: DataFrame) -> dict[str, DataFrame]:
    """One row with a column ``doc`` per document, from cleaned listings."""
    answers = {name: json_io.null_non_finite(a) for name, a in market_answers(df).items()}
    labels = [LABELS[c] for c in ST.NUMERIC_COLUMNS]
    stats = answers["describe_numeric"].select(_named("stat_column").alias("x"), F.inline(F.array(*[
        F.struct(F.lit(label).alias("stat"), F.col(c).cast("double").alias("v")) for c, label in STATS.items()])))
    describe = stats.agg(json_io.matrix(stats, "stat", "x", "v", list(STATS.values()), labels).alias("describe"))
    summary = with_scalars(json_io.null_non_finite(M.market_summary(df)), describe)
    pairs = answers["correlations"].select(_named("x").alias("x"), _named("y").alias("y"), "r")
    unit_price_first = sorted(labels, key=lambda label: label != LABELS["price_per_m2"])
    rooms = answers["q2_rooms_pearson"].select("pearson", scalar(answers["q2_rooms_spearman"], "spearman").alias("spearman"),
                                               scalar(_records(answers["q2_room_prices"], "rooms"), "doc").alias("by_room_count"))
    return {
        "summary": summary.select(_record(summary, ("min_build_year", "max_build_year")).alias("doc")),
        "correlations": pairs.agg(json_io.matrix(pairs, "y", "x", "r", unit_price_first).alias("doc")),
        "q1_districts": _records(answers["q1_district_prices"], "position", without=["position"]),
        "q2_rooms": rooms.select(_record(rooms).alias("doc")),
        "q3_floor_level": _records(answers["q3_floor_level_prices"], "-avg_price_kzt", "floor_level"),
        "q4_building_type": _records(answers["q4_building_type_prices"], "building_type"),
        "q5_microdistricts": _records(answers["q5_top_microdistricts"], "position", without=["position"]),
        "q6_build_year": _records(answers["q6_build_year_prices"], "build_year"),
        "insights": answers["market_findings"].agg(
            F.transform(F.sort_array(F.collect_list(F.struct("ordinal", "text"))), lambda r: r["text"]).alias("doc")),
        "questions": df.sparkSession.range(1).select(
            F.struct(*[F.lit(text).alias(name) for name, text in QUESTIONS]).alias("doc")),
    }


def leaves(docs: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(document, path, leaf) of JSON texts (document, value); empty arrays and objects give none."""
    tvf = docs.sparkSession.tvf
    found = docs.select("document", F.lit(None).cast("string").alias("path"), F.parse_json("value").alias("leaf"))
    for _ in range(levels):
        inner = F.coalesce("key", F.col("pos").cast("string"))
        found = found.lateralJoin(tvf.variant_explode_outer(F.col("leaf").outer())).select(
            "document", F.when(F.col("pos").isNull(), F.col("path")).otherwise(F.concat_ws(".", "path", inner)).alias("path"),
            F.when(F.col("pos").isNull(), F.col("leaf")).otherwise(F.col("value")).alias("leaf"))
    return found.where(~F.schema_of_variant("leaf").rlike("^(ARRAY|OBJECT)"))


def export_analytics_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the eleven dashboard documents and return the leaves of all but the listings.

    Below ``out``, ``documents`` holds one JSON text per document and ``listings`` the listings as
    JSON lines. The result has a row (document, path, number, text, wording) per value; free texts
    stand in ``wording``, and a null has none of the three.
    """
    out = (out or S.work_path(spark, "analytics_json")).rstrip("/")
    export_listings_json(spark, folder, f"{out}/listings")
    written = None
    for name, doc in documents(PC.cleaned_listings(spark, folder)).items():
        text = doc.select(F.lit(name).alias("document"), F.to_json("doc", {"ignoreNullFields": "false"}).alias("value"))
        written = text if written is None else written.unionByName(text)
    written.write.mode("overwrite").partitionBy("document").text(f"{out}/documents")
    found = leaves(spark.read.text(f"{out}/documents"))
    kind = F.schema_of_variant("leaf")
    text, worded = F.when(kind == "STRING", F.try_variant_get("leaf", "$", "string")), F.col("document").isin(*WORDED)
    number = F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get("leaf", "$", "double"))
    return found.select("document", "path", number.alias("number"), F.when(~worded, text).alias("text"),
                        F.when(worded, text).alias("wording"))
