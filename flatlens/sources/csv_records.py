"""Records of quoted CSV files, with large files read by many tasks.

A quoted field may hold new lines, so a task that starts in the middle of a file can't tell whether
its first line begins a record. It can count quotes, though: a line begins a record when the number
of quotes before it in the file is even. A first pass therefore counts, for every block of a file,
its quotes and the records it would hold after an even and after an odd number of quotes. Running
totals over this small table give every block its start and its first record number, and a second
pass cuts the blocks into records. Records that cross a border between blocks are put together from
their parts.
"""

from __future__ import annotations

import csv
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlens import session as S

BLOCK = ["file", "block"]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, block, line): every line, in file order within its block."""
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def _per_block(batches):
    """The batches of one task, regrouped: (file, block, table of its lines)."""
    held, last = [], None
    for batch in batches:
        keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if held and keys[start] != last:
                yield *last, pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield *last, pa.Table.from_batches(held)


def _quotes_and_content(lines: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Quotes before each line of a block, with the total at the end, and which lines aren't blank."""
    line = lines.column("line")
    before = np.concatenate([[0], np.cumsum(pc.count_substring(line, '"').to_numpy())])
    return before, pc.greater(pc.utf8_length(pc.utf8_rtrim(line, "\r")), 0).to_numpy()


def _count(batches):
    for file, block, lines in _per_block(batches):
        before, content = _quotes_and_content(lines)
        even, odd = (content & (before[:-1] % 2 == parity) for parity in (0, 1))
        header = None
        if block == 0 and even.any():
            start, *following = np.flatnonzero(even)[:2].tolist()
            closed = np.flatnonzero(before[start + 1:] % 2 == 0)
            end = min([*following, start + 1 + int(closed[0]) if len(closed) else len(content)])
            header = _fields(["\n".join(lines.column("line")[start:end].to_pylist())])[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array([file]), pa.array([block]), *(pa.array([int(n)]) for n in (before[-1], even.sum(), odd.sum())), pa.array([header], pa.list_(pa.string()))],
            names=["file", "block", "quotes", "even", "odd", "header"])


def _cut(batches):
    """Lines with their record number, and whether the record lies within the block."""
    for _, _, lines in _per_block(batches):
        before, content = _quotes_and_content(lines)
        inside = lines.column("inside")[0].as_py()
        starts = ((before[:-1] + inside) % 2 == 0) & content
        number = lines.column("first")[0].as_py() + np.cumsum(starts) - 1
        wanted = starts | ((before[:-1] + inside) % 2 == 1)
        ends_open = (before[-1] + inside) % 2 == 1
        crossing = np.zeros(len(number), bool)
        if len(number) and inside:
            crossing |= number == lines.column("first")[0].as_py() - 1
        if len(number) and ends_open:
            crossing |= number == number[-1]
        yield lines, number, wanted, crossing


def _fields(records: list[str]) -> pa.Array:
    csv.field_size_limit(sys.maxsize)
    return pa.array([_split(r.removesuffix("\r")) for r in records], pa.list_(pa.string()))


def _split(record: str) -> list[str]:
    try:
        return next(csv.reader([record]), [])
    except csv.Error:  # a carriage return outside quotes
        return next(csv.reader([record.replace("\r", " ")]), [])


def _whole_records(batches):
    for lines, number, wanted, crossing in _cut(batches):
        rows = np.flatnonzero(wanted & ~crossing)
        text, number = lines.column("line").take(pa.array(rows)).to_pylist(), number[rows]
        first = np.flatnonzero(np.r_[True, number[1:] != number[:-1]]) if len(rows) else rows
        ends = np.r_[first[1:], len(rows)].astype(int)
        records = [text[a] if b == a + 1 else "\n".join(text[a:b]) for a, b in zip(first, ends)]
        for at in range(0, len(records), 10_000):
            part = records[at:at + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array([lines.column("file")[0].as_py()] * len(part)), pa.array(number[first][at:at + 10_000], pa.int64()),
                                              _fields(part)], names=["file", "record", "fields"])


def _crossing_parts(batches):
    for lines, number, wanted, crossing in _cut(batches):
        rows = np.flatnonzero(wanted & crossing)
        for record in np.unique(number[rows]):
            own = lines.column("line").take(pa.array(rows[number[rows] == record])).to_pylist()
            yield pa.RecordBatch.from_pydict({"file": [lines.column("file")[0].as_py()], "record": [int(record)],
                                              "block": [lines.column("block")[0].as_py()], "text": ["\n".join(own)]})


def _parse(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _fields(batch.column(2).to_pylist())], names=["file", "record", "fields"])


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """All records of the CSV files below ``path``, and their files.

    The records are (file, record, fields): numbered from 0 over all files, in the order of file
    names and lines, headers included. Blank lines between records don't count; fields are texts
    without their quotes. The files are (file, header, header_record, headers): the fields of a
    file's first record, its number, and how many files with a header there are up to this one.
    """
    S.ship_package(spark)
    lines = _lines(spark, path)
    counted = lines.mapInArrow(_count, "file string, block long, quotes long, even long, odd long, header array<string>")
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counted.withColumn("inside", F.coalesce(F.sum("quotes").over(in_file), F.lit(0)) % 2)
    blocks = blocks.withColumn("own", F.when(F.col("inside") == 0, F.col("even")).otherwise(F.col("odd")))
    # One small row per block, in one order, and written so that all uses agree.
    overall = Window.orderBy(*BLOCK)
    blocks = S.materialize(blocks.select(
        *BLOCK, "inside", ((F.col("inside") + F.col("quotes")) % 2).alias("open"), "header", (F.sum("own").over(overall) - F.col("own")).alias("first"),
        F.count("header").over(overall).alias("headers")), S.work_path(spark, "csv-blocks"))
    placed = lines.join(F.broadcast(blocks.select(*BLOCK, "inside", "first")), BLOCK)
    fields = "file string, record long, fields array<string>"
    records = placed.mapInArrow(_whole_records, fields)
    if blocks.where("open = 1").head(1):
        parts = placed.mapInArrow(_crossing_parts, "file string, record long, block long, text string")
        text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "text"))), lambda p: p["text"]), "\n")
        joined = parts.groupBy("file", "record").agg(text.alias("text"))
        records = records.unionByName(joined.mapInArrow(_parse, fields))
    files = blocks.where("header is not null").select("file", "header", F.col("first").alias("header_record"), "headers")
    return records, files
