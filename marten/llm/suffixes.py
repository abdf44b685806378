"""Removes long byte strings that occur more than once, by the common prefixes of sorted suffixes.

Stretches of text that may share a string are brought together by their anchors. Each task sorts the
suffixes of its stretches and takes their Burrows-Wheeler transform. From the intervals of all strings
of eight bytes, strings grow backward by one byte a step, breadth first. Each step fixes the places
where neighbouring suffixes have just that many bytes in common; after the minimum length, suffixes
that no step has parted from a neighbour start a repeated string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.blocks import row_blocks, whole_groups
from marten.llm.repeats import Passages, byte_values, cut, marks, repeated_segments, single_windows, slices, variants, with_text

STRING = Passages(byte_values, length=400, anchor=64)
#: Different stretches with one anchor that a task sorts together; where there are more, their strings are counted by hash.
SORTED_TOGETHER = 2_000
STRETCHES_AT_ONCE = 1_000
#: Ends a stretch; no UTF-8 text holds this byte.
STOP = 0xFF
WORD = 8


def _classes(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and for each place in it whether a new key starts there."""
    order = np.argsort(key, kind="stable")
    return order, np.concatenate(([True], np.diff(key[order]) != 0))


def _words(data: np.ndarray) -> np.ndarray:
    """The first eight bytes of every suffix as one number."""
    padded = np.concatenate((data, np.zeros(WORD, np.uint8)))
    return np.lib.stride_tricks.sliding_window_view(padded, WORD)[: len(data)].copy().view(">u8").ravel().astype(np.uint64)


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, in the order of at least their first `depth` bytes, by prefix doubling."""
    size = len(data)
    order, fresh = _classes(_words(data))
    head = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    rank = np.empty(size + 1, np.int64)
    rank[order], rank[size] = head, -1
    known = WORD
    while known < depth:
        open_ = ~fresh | ~np.append(fresh[1:], True)
        places = np.flatnonzero(open_)
        if not len(places):
            break
        suffix = order[places]
        moved, new = _classes(rank[suffix] * (size + 2) + rank[np.minimum(suffix + known, size)] + 1)
        suffix = suffix[moved]
        order[places], fresh[places] = suffix, new
        rank[suffix] = np.maximum.accumulate(np.where(new, places, 0))
        known *= 2
    return order


def parted_suffixes(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place in the order (and one past it) whether the suffix there shares under `length` bytes with the one before."""
    size = len(data)
    before = data[order - 1]  # the transform; before the first suffix comes the last byte
    back = np.empty(size, np.int64)  # where the suffix that starts one byte earlier stands
    back[np.argsort(before, kind="stable")] = np.arange(size)
    parted, first_byte = np.ones(size + 1, bool), np.ones(size + 1, bool)
    parted[1:size] = np.diff(_words(data)[order]) != 0
    first_byte[1:size] = np.diff(data[order]) != 0
    starts = np.flatnonzero(parted)
    starts, ends = starts[:-1], starts[1:]
    owner = np.full(size + 2, -1, np.int64)
    for _ in range(WORD, length):
        if not len(starts):
            break
        sizes = ends - starts
        name = np.repeat(np.arange(len(starts)), sizes)
        target = back[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(len(name))]
        owner[target] = name
        opens = target[(owner[target - 1] != name) | first_byte[target]]
        closes = target[(owner[target + 1] != name) | first_byte[target + 1]] + 1
        owner[target] = -1
        starts, ends = np.sort(opens), np.sort(closes)
        new = ~parted[ends] | ~parted[starts]
        parted[ends] = parted[starts] = True
        starts, ends = starts[new], ends[new]
    return parted


def repeated_starts(stretches: list[bytes], length: int) -> list[np.ndarray]:
    """For each stretch and each start of a string of `length` bytes in it whether that string occurs again in any."""
    data = np.frombuffer(b"".join(s + bytes([STOP]) for s in stretches), np.uint8)
    order = sort_suffixes(data, length)
    parted = parted_suffixes(data, order, length)
    again = np.empty(len(data), bool)
    again[order] = ~(parted[:-1] & parted[1:])
    ends = np.cumsum([len(s) + 1 for s in stretches])
    return [again[end - len(s) - 1 : end - length] for s, end in zip(stretches, ends.tolist(), strict=True)]


def _stretches(docs: DataFrame, places: DataFrame, string: Passages) -> DataFrame:
    """The bytes of the places (doc_id, start, windows, anchor, single)."""
    rows = with_text(docs, places).select("doc_id", "text", "marks")
    names = ["doc_id", "start", "anchor", "single", "stretch"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in row_blocks(batches, "text"):
            found = []
            for i, here in enumerate(batch.column("marks").to_pylist()):
                raw = texts[i].encode()
                found += [(i, m["start"], m["anchor"], m["single"], raw[m["start"] : m["start"] + m["windows"] + string.length - 1]) for m in here]
            owner, *rest = zip(*found, strict=True)
            kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
            columns = [pa.array(x, kind) for x, kind in zip(rest, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), *columns], names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, start long, anchor long, single boolean, stretch binary")


def single_strings(docs: DataFrame, places: DataFrame, string: Passages) -> DataFrame:
    """(doc_id, start, windows): runs of strings in the places that occur once, found by sorting suffixes."""
    rows = _stretches(docs, places, string).repartition("anchor").sortWithinPartitions("anchor")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor", STRETCHES_AT_ONCE):
            again = repeated_starts(table.column("stretch").to_pylist(), string.length)
            found = []
            for i, (start, single) in enumerate(zip(table.column("start").to_pylist(), table.column("single").to_pylist(), strict=True)):
                if single:
                    edges = np.flatnonzero(np.diff(np.concatenate(([True], again[i], [True])).astype(np.int8)))
                    found += [(i, start + a, b - a) for a, b in edges.reshape(-1, 2).tolist()]
            owner, start, windows = np.array(found, np.int64).reshape(-1, 3).T
            doc_ids = table.column("doc_id").combine_chunks().take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start), pa.array(windows.astype(np.int32))], ["doc_id", "start", "windows"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, start long, windows int")


def find_repeated_strings(docs: DataFrame, string: Passages = STRING) -> DataFrame:
    """(doc_id, marks): where strings that also start anywhere else are, for every document that has some."""
    segments = repeated_segments(docs, string)
    each = variants(segments)
    place = ["doc_id", "start", "windows"]
    alone = each.where("variants = 1 and single").select(place)
    few = each.where(f"variants between 2 and {SORTED_TOGETHER}").select(*place, "anchor", "single")
    many = each.where(f"variants > {SORTED_TOGETHER}").select(*place, "single")
    kept = alone.unionByName(single_strings(docs, few, string)).unionByName(single_windows(docs, many, string, first=False))
    return marks(segments, kept)


def remove_repeated_strings(docs: DataFrame, string: Passages = STRING) -> DataFrame:
    """(doc_id, kept, units, spans) for every row: its bytes without those in a string that also starts anywhere else.

    Texts count as UTF-8; strings have `string.length` bytes, may overlap, never cross documents and
    are judged on the input, so every copy goes. `kept` is binary, as a cut may fall inside a
    character; `units` counts the bytes before and `spans` holds the removed runs. A null text is
    empty. Rows without a doc_id stay whole and take no part; rows that share a doc_id count as one
    document.
    """
    return cut(docs, find_repeated_strings(docs, string), string, str.encode, b"".join, "binary")


def cut_repeated_strings(docs: DataFrame, string: Passages = STRING) -> DataFrame:
    """The documents without repeated strings, all rows with the columns they had.

    A character that a cut halves goes whole; a text of which nothing stays becomes empty.
    """

    @F.arrow_udf("string")
    def left(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for column in columns:
            out = []
            for part, texts in row_blocks([pa.RecordBatch.from_arrays(list(column), ["text", "marks"])], "text"):
                found = part.column("marks").to_pylist()
                out += [join(slices(string, t.encode(), m)[0]) if m else given for t, m, given in zip(texts, found, part.column("text").to_pylist(), strict=True)]
            yield pa.array(out, pa.string())

    def join(parts: list[bytes]) -> str:
        return "".join(p.decode("utf-8", "ignore") for p in parts)

    found = find_repeated_strings(docs, string).withColumnRenamed("marks", "__marks")
    return docs.join(found, "doc_id", "left").withColumn("text", left("text", "__marks")).select(*[f"`{c}`" for c in docs.columns])


def deduplicate_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without repeated strings, as counts and a digest."""
    out = remove_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return out.select(
        "doc_id", F.col("units").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
