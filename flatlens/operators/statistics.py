"""Descriptive statistics and correlations over listing columns.

Each result is one aggregate over the table (partial aggregation on every task, one small
final merge), reshaped into long rows with ``inline``. Correlations use the safe form
``regr_sxy / sqrt(regr_sxx * regr_syy)``, which skips incomplete pairs and returns NULL
instead of failing on a constant column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlens.functions.numeric import round_half_even, safe_corr
from flatlens.operators.quantiles import QUARTILES, group_quantiles
from flatlens.operators.scalars import with_scalars

NUMERIC_COLUMNS = (
    "price_kzt",
    "price_per_m2",
    "area_m2",
    "rooms",
    "current_floor",
    "total_floors",
    "build_year",
    "ceiling_height",
)
LISTWISE_COLUMNS = NUMERIC_COLUMNS[:6]
GUARDED_COLUMNS = NUMERIC_COLUMNS + ("floor_ratio",)


def describe_numeric(df: DataFrame, columns=NUMERIC_COLUMNS, places: int = 2) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    quartiles = group_quantiles(df, columns, QUARTILES)
    wide = with_scalars(df.agg(*aggs), quartiles.toDF(*[f"q{i}" for i in range(len(columns))]))

    def r(c):
        return round_half_even(c, places)

    rows = [
        F.struct(
            F.lit(c).alias("stat_column"),
            F.col(f"n{i}").cast("long").alias("count"),
            r(F.col(f"mean{i}")).alias("mean"),
            r(F.col(f"std{i}")).alias("std"),
            r(F.col(f"min{i}")).alias("min"),
            r(F.col(f"q{i}")[0]).alias("p25"),
            r(F.col(f"q{i}")[1]).alias("p50"),
            r(F.col(f"q{i}")[2]).alias("p75"),
            r(F.col(f"max{i}")).alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def _pair_matrix(df: DataFrame, columns, places: int | None) -> DataFrame:
    """Long (x, y, r) rows for every ordered pair; each pair over its own complete rows.

    Every row gives one (pair, x, y) entry per pair of columns, so a single correlation, grouped by
    pair and combined map-side, covers them all.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    entries = ", ".join(f"struct({no} as _no, double(`{a}`) as _x, double(`{b}`) as _y)" for no, (a, b) in enumerate(pairs))
    found = df.select(F.expr(f"inline(array({entries}))")).groupBy("_no").agg(safe_corr(F.col("_x"), F.col("_y")).alias("r"))
    names = ", ".join(f"struct({no} as _no, '{x}' as x, '{y}' as y)"
                      for no, (a, b) in enumerate(pairs) for x, y in sorted({(a, b), (b, a)}))
    out = df.sparkSession.range(1).select(F.expr(f"inline(array({names}))")).join(F.broadcast(found), "_no", "left")
    return out.select("x", "y", (F.col("r") if places is None else round_half_even(F.col("r"), places)).alias("r"))


def correlation_pairwise(df: DataFrame, columns=NUMERIC_COLUMNS, places: int = 3) -> DataFrame:
    return _pair_matrix(df, columns, places)


def correlation_listwise(df: DataFrame, columns=LISTWISE_COLUMNS, places: int = 2) -> DataFrame:
    return _pair_matrix(df.dropna(subset=list(columns)), columns, places)


def correlation_guarded(df: DataFrame, columns=GUARDED_COLUMNS, min_rows: int = 30,
                        min_std: float = 1e-12) -> DataFrame:
    """Listwise matrix over varying columns only; empty below ``min_rows`` or two columns."""
    complete = df.dropna(subset=list(columns))
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)]
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j >= i:
                aggs.append(
                    safe_corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r{i}_{j}")
                )
    wide = complete.agg(*aggs)
    keep = [F.coalesce(F.col(f"s{i}") > min_std, F.lit(False)) for i in range(len(columns))]
    kept_count = sum((k.cast("int") for k in keep), F.lit(0))
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            k = (min(i, j), max(i, j))
            r = F.col(f"r{k[0]}_{k[1]}")
            r = F.when(F.isnan(r) | r.isNull(), F.lit(0.0)).otherwise(r)
            rows.append(
                F.struct(
                    F.lit(a).alias("x"), F.lit(b).alias("y"), r.alias("r"),
                    (keep[i] & keep[j]).alias("_keep"),
                )
            )
    long = wide.select("_n", kept_count.alias("_k"), F.inline(F.array(*rows)))
    return long.where(
        F.col("_keep") & (F.col("_n") >= min_rows) & (F.col("_k") >= 2)
    ).select("x", "y", "r")


def pearson_pair(df: DataFrame, x: str, y: str, places: int = 4) -> DataFrame:
    """One row: Pearson r of two columns over complete pairs, and the number of pairs."""
    complete = F.col(x).isNotNull() & F.col(y).isNotNull()
    return df.agg(
        round_half_even(safe_corr(F.col(x).cast("double"), F.col(y).cast("double")), places).alias("pearson"),
        F.count_if(complete).alias("pairs"),
    )


def average_ranks(df: DataFrame, column: str, buckets: int | None = None) -> DataFrame:
    """(value, rank): the average 1-based rank of each distinct value (ties share the mean).

    rank = (number of smaller values) + (count + 1) / 2. The running count is a prefix sum
    over the distinct values, split into value ranges: each range sums on its own task and
    adds the total of the ranges before it, which is a small broadcast table. The range
    edges are approximate quantiles fixed once, so every recomputation buckets alike.
    """
    spark: SparkSession = df.sparkSession
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    edges: list = []
    if buckets > 1:
        qs = [i / buckets for i in range(1, buckets)]
        row = counts.agg(F.percentile_approx(column, qs, 10000).alias("e")).first()
        edges = sorted(set(v for v in (row["e"] or []) if v is not None))
    if edges:
        edge_arr = F.array(*[F.lit(e) for e in edges])
        bucket = F.size(F.filter(edge_arr, lambda e: e < F.col(column)))
    else:
        bucket = F.lit(0)
    counts = counts.withColumn("_b", bucket)

    totals = counts.groupBy("_b").agg(F.sum("_c").alias("_t"))
    offsets = totals.withColumn(
        "_off",
        F.coalesce(
            F.sum("_t").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_b", "_off")
    within = Window.partitionBy("_b").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_before", F.coalesce(F.sum("_c").over(within), F.lit(0)))
    ranked = ranked.join(F.broadcast(offsets), "_b")
    return ranked.select(
        F.col(column),
        (F.col("_off") + F.col("_before") + (F.col("_c") + F.lit(1)) / F.lit(2.0)).alias("rank"),
    )


def spearman_pair(df: DataFrame, x: str, y: str, places: int = 4) -> DataFrame:
    """One row: Spearman rho (Pearson of average ranks) over complete pairs, and the pairs."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(x, y)
    pair_counts = pairs.groupBy(x, y).agg(F.count(F.lit(1)).alias("_w"))
    rx = average_ranks(pairs, x).withColumnRenamed("rank", "_rx")
    ry = average_ranks(pairs, y).withColumnRenamed("rank", "_ry")
    joined = pair_counts.join(rx, x).join(ry, y)
    w = F.col("_w").cast("double")
    a, b = F.col("_rx"), F.col("_ry")
    s = joined.agg(
        F.sum(w).alias("n"),
        F.sum(w * a).alias("sa"),
        F.sum(w * b).alias("sb"),
        F.sum(w * a * a).alias("saa"),
        F.sum(w * b * b).alias("sbb"),
        F.sum(w * a * b).alias("sab"),
    )
    n = F.col("n")
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    tiny = F.lit(1e-12)
    rho = F.when((n >= 2) & (sxx > F.col("saa") * tiny) & (syy > F.col("sbb") * tiny),
                 sxy / F.sqrt(sxx * syy))
    return s.select(
        round_half_even(rho, places).alias("spearman"),
        F.coalesce(n, F.lit(0.0)).cast("long").alias("pairs"),
    )
