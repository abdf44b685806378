"""Bounded blocks of rows for functions that run over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

BLOCK_BYTES = 500_000


def row_blocks(batches: Iterable[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with at most `limit` bytes of text each; a longer text is a slice of its own.

    Null texts come out as empty ones.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy())
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            part = batch.slice(start, end - start)
            yield part, [t or "" for t in part.column(text).to_pylist()]
            start = end


def in_blocks(kind: pa.DataType, work: Callable[[list], Sequence]) -> Callable[[Column], Column]:
    """A column function of texts or bytes that hands `work` bounded blocks of values, nulls as empty ones."""

    @F.arrow_udf(from_arrow_type(kind))
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            blocks = row_blocks([pa.RecordBatch.from_arrays([column], ["value"])], "value")
            yield pa.concat_arrays([pa.array([], kind), *(pa.array(work(values), kind) for _, values in blocks)])

    return run.asNondeterministic()  # so that it runs once for all its readers


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of about `rows` rows that hold whole groups; the batches come sorted by the integer `key`."""
    held: list[pa.RecordBatch] = []
    for batch in (b.slice(i, rows) for b in batches for i in range(0, len(b), rows)):
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if sum(map(len, held)) + len(batch) >= rows:
            last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
            if last or held and held[-1].column(key)[-1].as_py() != keys[0]:
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
                held, batch = [], batch.slice(last)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def with_round_trip(rows: DataFrame, source: str, ids: str, decoded: str, kind: pa.DataType, encode: Callable[[list[str]], Sequence], decode: Callable) -> DataFrame:
    """The rows with the ids of each text and the text decoded from them, both from one Python process a task."""
    both = pa.struct([("ids", kind), ("text", pa.string())])

    def work(texts: list[str]) -> list[dict]:
        return [{"ids": own, "text": decode(own)} for own in encode(texts)]

    coded = rows.withColumn("__coded", in_blocks(both, work)(F.col(source)))
    return coded.withColumns({ids: F.col("__coded.ids"), decoded: F.col("__coded.text")}).drop("__coded")
