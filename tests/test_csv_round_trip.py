"""CSV write and read-back keep text exactly: NULL, empty text, commas, quotes, new lines."""

from pyspark.sql import functions as F

from flatlens.sources import csv_io


def test_round_trip_keeps_null_and_empty_apart(spark, tmp_path):
    rows = [
        (1, None, "plain", 10, 1.5, True),
        (2, "", "with, comma", None, None, False),
        (3, " padded ", 'say "hi"', 0, 2.0, None),
        (4, "line\nbreak", "", 12345678901, 0.1, True),
        (5, "Алматы, мкр", "NA", -1, 1e-7, False),
    ]
    schema = "row_no long, a string, b string, n long, x double, f boolean"
    df = spark.createDataFrame(rows, schema)
    out = str(tmp_path / "csv")
    csv_io.write_listings_csv(df, out)
    csv_io.write_listings_csv(df.where(F.col("row_no") > 1), out)  # the second write replaces the first
    back = csv_io.read_back_csv(spark, out)
    typed = back.select(*[F.col(c).cast(t) for c, t in
                          [("row_no", "long"), ("a", "string"), ("b", "string"), ("n", "long"),
                           ("x", "double"), ("f", "boolean")]])
    assert sorted(typed.collect()) == sorted(r for r in df.collect() if r.row_no > 1)


def test_columns_are_found_by_the_header_of_their_own_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\ufefftitle,price_kzt\n"one, ""1""",10\ntwo,NA\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text("Price_KZT,Listing_ID,Title\n30,7,\"three\n3\"\n", encoding="utf-8")
    rows = csv_io.read_listings_csv(spark, str(tmp_path), ["title", "price_kzt", "listing_id", "rooms"])
    assert sorted(tuple(r) for r in rows.collect()) == [
        (0, 'one, "1"', "10", None, None), (1, "two", None, None, None), (2, "three\n3", "30", "7", None)]


def test_whole_numbers_are_written_plainly(spark, tmp_path):
    out = tmp_path / "csv"
    df = spark.createDataFrame([(12345678.0, 54.0, 7), (0.5, None, 8)], "a double, b double, n long").coalesce(1)
    csv_io.write_listings_csv(df, str(out))
    text = next(out.glob("part-*.csv")).read_text(encoding="utf-8")
    assert text.splitlines() == ["a,b,n", "12345678,54,7", "0.5,,8"]
