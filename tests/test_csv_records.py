"""Quoted CSV files cut into many small blocks read as the standard library reads them whole."""

import csv
import io
import random

import pytest

from flatlens.sources import csv_io


@pytest.mark.parametrize("block", ["64b", "1k", "128m"])
def test_files_are_read_by_many_tasks(spark, tmp_path, block):
    pick = random.Random(7)
    pieces = ["a", "Алматы", ", ", '"', "\n", "\n\n", "'", " ", "1", "\r\n", "x" * 90]
    expected = []
    for name in ("a.csv", "b.csv", "c.csv"):
        text = io.StringIO(newline="")
        out = csv.writer(text, lineterminator=pick.choice(["\n", "\r\n"]))
        columns = pick.sample(["title", "price_kzt", *(f"other{i}" for i in range(98))], 100)
        out.writerow(columns)
        for _ in range(60):
            row = [pick.choice(["", "7", "z"]) for _ in columns]
            row[columns.index("title")] = "t" + "".join(pick.choice(pieces) for _ in range(pick.randint(0, 6)))
            out.writerow(row)
            expected.append((len(expected), row[columns.index("title")], row[columns.index("price_kzt")] or None))
        (tmp_path / name).write_text(text.getvalue() + "\n\n", encoding="utf-8", newline="")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        rows = csv_io.read_listings_csv(spark, str(tmp_path), ["title", "price_kzt"])
        assert sorted(map(tuple, rows.collect())) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_a_quote_that_is_never_closed_keeps_the_rest(spark, tmp_path):
    (tmp_path / "a.csv").write_text('title,price_kzt\nok,1\n"open,2\nlast,3\n', encoding="utf-8")
    rows = csv_io.read_listings_csv(spark, str(tmp_path), ["title", "price_kzt"]).collect()
    assert sorted(map(tuple, rows)) == [(0, "ok", "1"), (1, "open,2\nlast,3", None)]
