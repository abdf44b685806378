"""CSV exports as numbered records, read in parallel also where quoted cells hold line breaks.

A line break ends a record only outside quotes, and a task that begins in the middle of a file can't tell
on which side of a quote it is. So every task counts the records of its lines for both cases and writes the
lines down in chunks. The number of quotes before a task's lines then tells which case holds, and every
chunk is cut into records by itself. Only records that lie in several chunks are put together at the end.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marten.functions.exact import exactly
from marten.functions.text import null_word
from marten.plans.storage import saved

#: Of a chunk: its file and the place where its task began, its number there, and quotes and records before and in it.
CHUNK = "file long, start long, number int, quotes_before long, outside_before long, inside_before long, quotes long, outside long, inside long, lines string"
CHUNK_LINES, CHUNKS_AT_ONCE = 64, 200
#: How one record is parsed; quotes inside quoted cells are doubled, and a backslash is an ordinary character.
DIALECT = {"mode": "FAILFAST", "quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


class BadExport(ValueError):
    """Raised when a CSV file lacks an expected column or ends inside quotes."""


def cut_records(lines: str, inside: int) -> tuple[list[str], int]:
    """The records in some lines, and whether the last one is still open.

    If the lines begin `inside` quotes, the first record is the rest of an earlier one. Blank lines
    between records are no records.
    """
    found: list[list[str]] = [[]] if inside else []
    for line in lines.split("\n"):
        if inside:
            found[-1].append(line)
        elif line.strip("\r"):
            found.append([line])
        inside ^= line.count('"') & 1
    return ["\n".join(record) for record in found], inside


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in CHUNK.split(", ")]
    kinds = [pa.int32() if n == "number" else pa.string() if n == "lines" else pa.int64() for n in names]
    split, number, before = None, 0, np.zeros(3, np.int64)
    for batch in batches:
        files, starts = (batch.column(c).to_numpy() for c in ("file", "start"))
        edges = np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0)) + 1
        edges = np.union1d(edges, np.arange(0, len(batch), CHUNK_LINES)).tolist()
        rows = []
        for a, b in zip(edges, [*edges[1:], len(batch)], strict=True):
            if split != (files[a], starts[a]):
                split, number, before = (files[a], starts[a]), 0, np.zeros(3, np.int64)
            lines = batch.column("value").slice(a, b - a).to_pylist()
            quotes = np.array([line.count('"') for line in lines])
            held = np.array([bool(line.strip("\r")) for line in lines])
            odd = (before[0] + np.cumsum(quotes) - quotes) % 2 == 1
            own = np.array([quotes.sum(), (held & ~odd).sum(), (held & odd).sum()])
            rows.append((*map(int, split), number, *before.tolist(), *own.tolist(), "\n".join(lines)))
            number, before = number + 1, before + own
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _layout(header: str, wanted: list[str], path: str) -> tuple[str, ...]:
    names = tuple(n.strip() for n in next(csv.reader([header.lstrip("﻿").rstrip("\r")]), []))
    if missing := [c for c in wanted if c not in names]:
        raise BadExport(f"{path} has no column {', '.join(missing)}")
    return names


def _records(whole: bool):
    """A function from chunks to their records: those that lie in one chunk, or the pieces of the others."""
    names = ["line_no", "layout", "start", "number", "record"]
    kinds = [pa.int64()] * 4 + [pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, CHUNKS_AT_ONCE) for b in batches for at in range(0, len(b), CHUNKS_AT_ONCE)):
            found = []
            for row in batch.to_pylist():
                inside = (row["open"] + row["quotes_before"]) % 2
                records, open_ = cut_records(row["lines"], inside)
                first = row["first"] + row["inside_before" if row["open"] else "outside_before"] - inside
                header = row["start"] == row["number"] == 0
                for i, record in enumerate(records):
                    in_one = not (i == 0 and inside or i == len(records) - 1 and open_)
                    if in_one == whole and not (header and i == 0):
                        found.append((first + i, row["layout"], row["start"], row["number"], record))
            columns = zip(*found, strict=True) if found else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return run


def read_csv_records(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """(line_no, the columns) for every record of the CSV file or files under `path`, headers aside.

    line_no numbers the records 1..n over all files in the order of their names. Each file begins with a
    header and may have its columns in an order of its own; more columns than the expected ones are left
    out, a lacking one fails the read. Cells that are exactly a null word are null, all other text is
    unchanged; a cell that should be a number and isn't fails the run. Records end at a line feed, also
    after a carriage return.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select("value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    chunks = saved(lines.mapInArrow(_chunks, CHUNK), "csv-lines")
    files = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("path"), F.xxhash64("_metadata.file_path").alias("file"))
    headers = {r.file: r.header for r in chunks.where("start = 0 and number = 0").select("file", F.substring_index("lines", "\n", 1).alias("header")).collect()}
    splits: dict[int, list] = {}
    for row in chunks.groupBy("file", "start").agg(*[F.sum(c).alias(c) for c in ("quotes", "outside", "inside")]).collect():
        splits.setdefault(row.file, []).append(row)  # one row for each of Spark's input splits
    layouts: list[tuple[str, ...]] = []
    places, before = [], 0
    for name, file in sorted(tuple(r) for r in files.collect()):
        layout = _layout(headers.get(file, ""), columns.names, name)
        layouts += [layout] * (layout not in layouts)
        open_, number = 0, before
        for row in sorted(splits[file], key=lambda r: r.start):
            places.append((file, row.start, open_, number, layouts.index(layout)))
            number += row.inside if open_ else row.outside
            open_ = open_ + row.quotes & 1
        if open_:
            raise BadExport(f"{name} ends inside quotes")
        before = number - 1
    # broadcast, as a join by place would sort the whole text of several input splits in one task
    placed = chunks.join(F.broadcast(spark.createDataFrame(places, "file long, start long, open int, first long, layout int")), ["file", "start"])
    schema = "line_no long, layout long, start long, number long, record string"
    cut = placed.where("(open + quotes_before) % 2 = 1 or (open + quotes_before + quotes) % 2 = 1").mapInArrow(_records(False), schema)
    pieces = F.array_sort(F.collect_list(F.struct("start", "number", "record")))
    joined = cut.groupBy("line_no", "layout").agg(F.array_join(pieces["record"], "\n").alias("record"))
    records = placed.mapInArrow(_records(True), schema).select("line_no", "layout", "record").unionByName(joined)
    parts = [_parsed(records.where(F.col("layout") == i) if len(layouts) > 1 else records, names, columns) for i, names in enumerate(layouts)]
    return reduce(DataFrame.unionByName, parts)


def _parsed(records: DataFrame, names: tuple[str, ...], columns: T.StructType) -> DataFrame:
    row = F.from_csv(F.regexp_replace("record", r"\r\z", ""), ", ".join(f"c{i} string" for i in range(len(names))), DIALECT)
    cells = records.select("line_no", row.alias("cells"))
    texts = {f.name: null_word(F.col(f"cells.c{names.index(f.name)}")) for f in columns.fields}
    return cells.select("line_no", *[exactly(texts[f.name], T.StringType(), f.dataType, f.name).alias(f.name) for f in columns.fields])
