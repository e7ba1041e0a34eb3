"""Column rules on hand-written values (titles, prices, floors, descriptions, flags)."""

from pyspark.sql import functions as F

from flatlens.functions import numeric as N


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_price(spark):
    got = one_col(spark, ["32 700 000 〒", "договорная", "25.5 млн", None, "1,5 млн"],
                  N.digits_to_long)
    assert got == [32700000, None, 255, None, 15]


def test_numeric_parsing(spark):
    vals = ["123.0", " 42 ", "1,5", "nan", "inf", "1e3", "2.5", "", None, "-7", "1e400"]
    longs = one_col(spark, vals, N.parse_whole_long)
    doubles = one_col(spark, vals, N.parse_decimal)
    assert longs == [123, 42, None, None, None, 1000, None, None, None, -7, None]
    assert doubles == [123.0, 42.0, None, None, None, 1000.0, 2.5, None, None, -7.0, None]


def test_long_integers_keep_all_digits(spark):
    df = spark.createDataFrame([(t,) for t in ("9007199254740993.0", "9223372036854775807", "9223372036854775808", "1e3", "1.5")], "t string")
    assert [r[0] for r in df.select(N.parse_whole_long("t")).collect()] == [9007199254740993, 9223372036854775807, None, 1000, None]
