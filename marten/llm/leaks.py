"""Benchmark items that occur in documents, also with small edits.

An item that occurs with at most k edits holds one of k + 1 pieces unchanged. One automaton finds all
pieces of all items in a text; around each hit, Myers' bit-parallel scan gives the edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.blocks import row_blocks

#: Edits allowed for each character of an item.
ERROR_RATE = 0.05
#: Characters of items that one pass over the documents looks for.
ITEM_CHARS = 4_000_000


def fold(text: str) -> str:
    """The text in lower case, each character in its place."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(low if len(low := c.lower()) == 1 else c for c in text)


def best_match(item: str, text: str) -> tuple[int, int]:
    """The fewest edits that turn the item into some part of the text, and where that part ends (Myers 1999)."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, edits = full, 0, len(item)
    best = (edits, 0)
    for end, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        edits += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        best = min(best, (edits, end))
    return best


class ItemFinder:
    """Finds the items, (id, text) pairs, in texts."""

    def __init__(self, items: list[tuple], error_rate: float):
        self.items = [(key, fold(text)) for key, text in items]
        self.budget = [int(len(text) * error_rate) for _, text in self.items]
        self.pieces = ahocorasick.Automaton()
        for n, (_, text) in enumerate(self.items):
            cuts = [len(text) * i // (self.budget[n] + 1) for i in range(self.budget[n] + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                self.pieces.add_word(text[a:b], [*self.pieces.get(text[a:b], []), (n, b)])
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """(item, edits, end) of the best place of each item that occurs within its budget."""
        text, found, seen = fold(text), {}, set()
        for last, hits in self.pieces.iter(text):
            for n, piece_end in hits:
                start, budget = last + 1 - piece_end, self.budget[n]
                item = self.items[n][1]
                if n in found and found[n][0] == 0:
                    continue
                if text.startswith(item, start) and start >= 0:
                    found[n] = (0, start + len(item))
                    continue
                # one window serves all hits that put the item's start at `first` to `first + budget`, in any order
                first = start - start % (budget + 1)
                if (n, first) in seen:
                    continue
                seen.add((n, first))
                low = max(0, first - budget)
                edits, end = best_match(item, text[low : first + len(item) + 2 * budget])
                if edits <= budget:
                    found[n] = min(found.get(n, (edits, low + end)), (edits, low + end))
        return [(n, *place) for n, place in found.items()]


def find_items(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """(doc_id, item_id, edits, end): the best place of every item in every document that holds it.

    An item occurs if at most `error_rate` edits for each of its characters, letter case aside, turn
    it into a part of the text; `end` is the number of characters up to the end of that part. Null and
    empty texts hold nothing and occur nowhere. Items are looked for in passes of ITEM_CHARS characters
    at most, each over all documents, so what is broadcast keeps its size.
    """
    items = items.select("item_id", "text").where(F.length("text") > 0)
    passes = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS))
    dealt = items.withColumn("pass", F.pmod(F.xxhash64("text"), F.lit(passes)))
    found = [_find_pass(docs, dealt.where(F.col("pass") == i), error_rate) for i in range(passes)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _find_pass(docs: DataFrame, items: DataFrame, error_rate: float) -> DataFrame:
    rows = docs.select("doc_id", "text")
    kinds = [rows.schema["doc_id"].dataType, items.schema["item_id"].dataType]
    shared = docs.sparkSession.sparkContext.broadcast(sorted({(r.item_id, r.text) for r in items.collect()}, key=repr))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(shared.value, error_rate) if shared.value else None
        for batch, texts in row_blocks(batches, "text") if finder else ():
            hits = [(i, *hit) for i, text in enumerate(texts) for hit in finder.find(text)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array([h[0] for h in hits], pa.int64())),
                    pa.array([finder.items[h[1]][0] for h in hits], pa.int64()),
                    pa.array([h[2] for h in hits], pa.int32()),
                    pa.array([h[3] for h in hits], pa.int64()),
                ],
                ["doc_id", "item_id", "edits", "end"],
            )

    return rows.mapInArrow(run, f"doc_id {kinds[0].simpleString()}, item_id {kinds[1].simpleString()}, edits int, end long")


def drop_leaked_documents(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The documents that hold none of the items, with the columns they had. Rows without a doc_id stay."""
    leaked = find_items(docs, items, error_rate).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item in every document that holds it, with the number of edits."""
    return find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
