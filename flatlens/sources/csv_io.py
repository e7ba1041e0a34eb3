"""CSV interchange for listing tables.

Reading: headed UTF-8 files (a leading byte-order mark is dropped), quoted fields may hold
commas, doubled quotes and new lines, and the usual missing-value tokens read as NULL. Every
value stays text. Columns are found by the header of their own file, in any order and letter
case, so exports of different layouts can lie in one folder. Large files are read by many tasks.
The stable row order is (file name, position in file).

Writing: header in every part file, minimal quoting with doubled quotes, NULL as an empty
field, whole numbers without a fraction, replacing the target folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.sources.csv_records import read_records

NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "-nan", "NULL", "null", "None", "<NA>", "#N/A")
BOM = "\ufeff"


def read_listings_csv(spark: SparkSession, path: str, columns, origin: bool = False) -> DataFrame:
    """Read CSV exports as text columns ``columns`` (by header name) plus ``row_no``.

    ``row_no`` counts from 0 across files in file-name order, then line order. Absent
    columns are NULL. With ``origin``, ``source_file`` and ``header`` (the lower-cased column names
    of that file) are added.
    """
    records, files = read_records(spark, path)
    header = F.transform("header", lambda h: F.lower(F.trim(F.ltrim(h, F.lit(BOM)))))
    files = files.select("file", "header_record", "headers", header.alias("header"),
                         F.array(*[F.array_position(header, c.lower()) for c in columns]).alias("places"))
    rows = records.join(F.broadcast(files), "file").where("record > header_record")  # one small row per file
    values = [F.try_element_at("fields", F.nullif(F.col("places")[i], F.lit(0)).cast("int")) for i in range(len(columns))]
    return rows.select((F.col("record") - F.col("headers")).alias("row_no"),
                       *[F.when(~v.isin(*NULL_TOKENS), v).alias(c) for v, c in zip(values, columns)],
                       *([F.col("file").alias("source_file"), "header"] if origin else []))


def _plain_number(c: str):
    """A double as text: whole numbers without a fraction or exponent, others so that they read back."""
    x = F.col(c)
    return F.when((x == F.rint(x)) & (F.abs(x) < 1e15), x.cast("long").cast("string")).otherwise(x.cast("string"))


def write_listings_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headed CSV part files (NULL as an empty field)."""
    doubles = {f.name: _plain_number(f.name) for f in df.schema if f.dataType.typeName() in ("double", "float")}
    (
        df.withColumns(doubles).write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


# Stands for NULL while parsing: the parser gives it for unquoted empty fields, and no
# listing text holds a NUL character, so a quoted empty field stays an empty string.
_UNQUOTED_EMPTY = "\u0000"


def read_back_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV read with every value as text (no type inference).

    The writer puts NULL as an empty field and an empty string as a quoted empty field
    (``""``); reading keeps that difference, so text round-trips exactly.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .csv(path)
    )
