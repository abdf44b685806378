"""Repeated passages of a fixed length over a whole corpus, without shuffling every passage.

A passage (window) of L units, words or bytes, is named after its anchor: the k-unit string in it with the
smallest hash. Equal windows have equal anchors, so windows can repeat only where an anchor does.
Neighbouring windows mostly share their anchor and form one segment. Segments that are equal as a whole
are settled by their hash. Only where segments share an anchor but differ, the windows in them are
compared one by one, and of equal segments only the first is looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marten.llm.blocks import row_blocks
from marten.plans.storage import saved

#: Window starts hashed at once.
SLICE = 1 << 17
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
PLACE = np.uint64((1 << 28) - 1)
SEGMENT = "start long, windows int, anchor long, content long"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RollingHash:
    """Rabin-Karp hashes of any stretch of the values, modulo 2^64."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        if len(values) >= len(self.powers):
            size = 2 * len(values) + 1
            for name, base in (("powers", BASE), ("inverses", INVERSE)):
                steps = np.full(size, base)
                steps[0] = 1
                setattr(RollingHash, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.inverses[start])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every stretch of that length."""
        return _mix((self.sums[length:] - self.sums[:-length]) * self.inverses[: len(self.sums) - length])


def byte_values(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and the number of each text."""
    return np.frombuffer(b"".join(raw), np.uint8), np.array([len(r) for r in raw], np.int64)


def word_values(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts, words ending at ASCII white space, and the number of each text."""
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    sizes = np.array([len(r) + 1 for r in raw], np.int64)
    word = ~((data == 32) | (data - np.uint8(9) < 5))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], word)).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.zeros(len(starts), np.uint64)
    low = 0
    while low < len(starts):  # in slices, so that a long text needs no more memory
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + 2 * SLICE)))
        first = starts[low]
        rolling = RollingHash(BYTE_VALUES[data[first : ends[high - 1]]])
        hashes[low:high] = rolling(starts[low:high] - first, ends[low:high] - first)
        low = high
    return hashes, np.diff(np.searchsorted(starts, np.concatenate(([0], np.cumsum(sizes)))))


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbours, from running minima inside blocks of that width."""
    blocks = np.full((-(-len(x) // width), width), np.iinfo(np.uint64).max)
    blocks.ravel()[: len(x)] = x
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(x) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


@dataclass(frozen=True)
class Passages:
    """Windows of `length` units, with anchors of `anchor` units."""

    values: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    length: int
    anchor: int

    def segments(self, raw: list[bytes]) -> tuple[np.ndarray, ...]:
        """(text, start, windows, anchor, content) of all segments; a segment may be cut anywhere."""
        units, counts = self.values(raw)
        ends = np.cumsum(counts)
        found = []
        for low in range(0, len(units) - self.length + 1, SLICE):
            part = units[low : low + SLICE + self.length - 1]
            rolling = RollingHash(BYTE_VALUES[part] if part.dtype == np.uint8 else part)
            grams = rolling.windows(self.anchor)
            least = _least(grams & ~PLACE | np.arange(len(grams), dtype=np.uint64), self.length - self.anchor + 1)
            place = (least & PLACE).astype(np.int64)
            text = np.searchsorted(ends, np.arange(low, low + len(place)), "right")
            inside = np.arange(low, low + len(place)) + self.length <= ends[text]
            key = np.where(inside, place, -1)
            starts = np.flatnonzero(np.diff(key, prepend=-2))
            windows = np.diff(starts, append=len(key))
            starts, windows = (x[key[starts] >= 0] for x in (starts, windows))
            owner = text[starts]
            content = rolling(starts, starts + windows - 1 + self.length)
            found.append((owner, starts + low - (ends - counts)[owner], windows, grams[key[starts]].view(np.int64), content.view(np.int64)))
        empty = [np.zeros(0, np.int64)] * 5
        return tuple(np.concatenate(x) for x in zip(empty, *found, strict=True))

    def spans(self, marks: Sequence[dict], units: int) -> np.ndarray:
        """Maximal removed runs [start, end) of a text: all marked windows but those marked to keep."""
        windows = units - self.length + 1
        if windows <= 0 or not len(marks):
            return np.zeros((0, 2), np.int64)
        table = np.array([(m["start"], m["start"] + m["windows"], m["keep"]) for m in marks], np.int64)
        table[:, :2] = np.minimum(table[:, :2], windows)
        change = np.zeros((2, units + 1), np.int64)
        for keep in (0, 1):
            own = table[table[:, 2] == keep]
            np.add.at(change[keep], own[:, 0], 1)
            np.add.at(change[keep], own[:, 1], -1)
        marked, kept = np.cumsum(change, axis=1) > 0
        edges = np.flatnonzero(np.diff((marked & ~kept).astype(np.int8), prepend=0))
        start, end = edges[::2], edges[1::2] + self.length - 1
        fresh = np.append(True, start[1:] > end[:-1])[: len(start)]
        return np.stack([start[fresh], end[np.append(fresh[1:], True)[: len(end)]]], axis=1)


def numbered(docs: DataFrame) -> DataFrame:
    """The rows that can take part: those with a doc_id."""
    return docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())


def repeated_segments(docs: DataFrame, passages: Passages) -> DataFrame:
    """(doc_id, start, windows, anchor, content) of all segments whose anchor occurs more than once, written out."""
    rows = numbered(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in row_blocks(batches, "text"):
            text, start, windows, anchor, content = passages.segments([t.encode() for t in texts])
            columns = [batch.column("doc_id").take(pa.array(text)), pa.array(start), pa.array(windows.astype(np.int32)), pa.array(anchor), pa.array(content)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "windows", "anchor", "content"])

    segments = rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, {SEGMENT}")
    # written first, so that the join below reads two plain tables and Spark can split an anchor that is everywhere
    again = saved(segments.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    return saved(segments.join(again, "anchor", "left_semi"), "segments")


def variants(segments: DataFrame) -> DataFrame:
    """A row for each different segment: its first place, whether it is the only one, and how many share the anchor."""
    place = F.struct("doc_id", "start", "windows")
    each = segments.groupBy("anchor", "content").agg(F.min(place).alias("first"), (F.min(place) == F.max(place)).alias("single"))
    shared = each.groupBy("anchor").agg(F.count("*").alias("variants"))
    return each.join(shared, "anchor").select("anchor", "first.*", "single", "variants")


def with_text(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The texts of the documents that have places, with the list of them in `marks`."""
    each = places.groupBy("doc_id").agg(F.collect_list(F.struct(*[c for c in places.columns if c != "doc_id"])).alias("marks"))
    return numbered(docs).join(each, "doc_id")


def single_windows(docs: DataFrame, places: DataFrame, passages: Passages, first: bool) -> DataFrame:
    """(doc_id, start, windows) of the windows in the places that stay, found by counting all their hashes.

    With `first` the first of equal windows stays, else only windows that occur once; the places have
    `single`, which is false where a place stands for several.
    """
    rows = with_text(docs, places.select("doc_id", "start", "windows", "single")).select("doc_id", "text", "marks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in row_blocks(batches, "text"):
            for i, places_here in enumerate(batch.column("marks").to_pylist()):
                units, _ = passages.values([texts[i].encode()])
                for m in places_here:
                    part = units[m["start"] : m["start"] + m["windows"] + passages.length - 1]
                    if len(part) >= passages.length:
                        hashes = RollingHash(BYTE_VALUES[part] if part.dtype == np.uint8 else part).windows(passages.length)
                        starts = pa.array(np.arange(len(hashes)) + m["start"])
                        owner = batch.column("doc_id").take(pa.array(np.full(len(hashes), i)))
                        single = pa.array(np.full(len(hashes), m["single"]))
                        columns = [owner, starts, single, pa.array(hashes.view(np.int64))]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "single", "hash"])

    found = rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, start long, single boolean, hash long")
    place = F.struct("doc_id", "start")
    kept = found.groupBy("hash").agg(F.min(place).alias("place"), (F.min("single") & (F.min(place) == F.max(place))).alias("once"))
    return (kept if first else kept.where("once")).select("place.*", F.lit(1).alias("windows"))


def marks(segments: DataFrame, kept: DataFrame) -> DataFrame:
    """(doc_id, marks): for each document what Passages.spans needs to tell what goes."""
    found = segments.select("doc_id", "start", "windows", F.lit(0).alias("keep")).unionByName(
        kept.select("doc_id", "start", "windows", F.lit(1).alias("keep"))
    )
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "keep")).alias("marks"))


def slices(passages: Passages, units: list | bytes, found: Sequence[dict]) -> tuple[list, list]:
    """What is left of the units, in order, and the removed [start, end) runs."""
    runs = passages.spans(found, len(units)).tolist()
    edges = [0, *(x for run in runs for x in run), len(units)]
    return [units[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)], runs


def cut(docs: DataFrame, found: DataFrame, passages: Passages, split: Callable[[str], list | bytes], join: Callable[[list], str | bytes], kind: str) -> DataFrame:
    """(doc_id, kept, units, spans): what is left of each text, its units before, and the removed [start, end) runs.

    `found` has the marks of documents, `split` gives a text's units and `join` puts the remaining slices
    of them together.
    """
    marked = numbered(docs).join(found, "doc_id", "left")
    without = docs.select("doc_id", "text").where(F.col("doc_id").isNull())  # apart, as they would all meet in one task of the join
    marked = marked.unionByName(without, allowMissingColumns=True)
    schema = f"doc_id {marked.schema['doc_id'].dataType.simpleString()}, kept {kind}, units long, spans array<struct<start:long,end:long>>"
    arrow = {"string": pa.string(), "binary": pa.binary()}[kind]
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in row_blocks(batches, "text"):
            kept, sizes, spans = [], [], []
            for text, own in zip(texts, batch.column("marks").to_pylist(), strict=True):
                units = split(text)
                left, runs = slices(passages, units, own or [])
                kept.append(join(left))
                sizes.append(len(units))
                spans.append([{"start": a, "end": b} for a, b in runs])
            columns = [batch.column("doc_id"), pa.array(kept, arrow), pa.array(sizes, pa.int64()), pa.array(spans, spans_type)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "units", "spans"])

    return marked.select("doc_id", "text", "marks").mapInArrow(run, schema)
