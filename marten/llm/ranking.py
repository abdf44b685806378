"""Ranks documents for many queries at once by weighted terms, over indexes that are ordered by length.

A document's score depends on its length by one whole number m alone. Each task indexes its documents in
strata of equal m, and each stratum's postings by the number of occurrences, so that an impact is computed
once for all documents that share both. The highest impacts bound what any document of a stratum can score:
a query visits the strata from the highest bound down, and stops where the bound falls below its k-th best.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marten.llm.blocks import row_blocks
from marten.llm.terms import term_bytes, term_counts

TERMS = term_bytes(string.ascii_letters + string.digits)
#: Characters of queries that one pass over the documents answers.
QUERY_CHARS = 4_000_000
#: Bytes of text that one index covers.
INDEXED_BYTES = 16_000_000
#: The strata that a query visits first; each further step takes twice as many.
FIRST_STRATA = 8


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at `starts`, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _edges(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins, and the end."""
    changed = reduce(np.logical_or, (np.diff(c) != 0 for c in columns))
    return np.flatnonzero(np.concatenate(([True], changed, [True])))


class StratifiedIndex:
    """An index of documents (doc_id, m) with postings (document, term, count), and the weight of each term."""

    def __init__(self, doc_ids: np.ndarray, m: np.ndarray, document: np.ndarray, term: np.ndarray, count: np.ndarray, weights: np.ndarray):
        self.doc_ids = doc_ids
        values, stratum = np.unique(m, return_inverse=True)
        order = np.lexsort((count, stratum[document], term))
        self.document, term, count = document[order], term[order], count[order]
        stratum = stratum[self.document]
        runs = _edges(term, stratum, count)
        first = runs[:-1]
        impact = weights[term[first]] * (10**9 * count[first] // (1000 * count[first] + 8 * values[stratum[first]]))
        self.impact = np.repeat(impact, np.diff(runs)).astype(float)
        lists = _edges(term, stratum)
        self.starts, self.sizes = lists[:-1], np.diff(lists)
        self.stratum, self.highest = stratum[self.starts], self.impact[lists[1:] - 1]
        self.strata = len(values)
        self.lists = np.searchsorted(term[self.starts], np.arange(len(weights) + 1))

    def search(self, terms: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The k highest scores above 0 and their documents, among those in `best` and those indexed here."""
        own = _ranges(self.lists[terms], self.lists[terms + 1] - self.lists[terms])
        bound = np.bincount(self.stratum[own], self.highest[own], self.strata)
        order = np.argsort(-bound)
        scores, doc_ids = best
        at, step = 0, FIRST_STRATA
        while at < self.strata:
            least = scores[-1] if len(scores) == k else 1
            visited = np.zeros(self.strata, bool)
            visited[order[at : at + step]] = True
            visited &= bound >= least
            if not visited.any():
                break
            lists = own[visited[self.stratum[own]]]
            postings = _ranges(self.starts[lists], self.sizes[lists])
            total = np.bincount(self.document[postings], self.impact[postings])
            found = np.flatnonzero(total >= least)
            scores, doc_ids = np.concatenate((scores, total[found])), np.concatenate((doc_ids, self.doc_ids[found]))
            first = np.lexsort((doc_ids, -scores))[:k]
            scores, doc_ids = scores[first], doc_ids[first]
            at, step = at + step, 2 * step
        return scores, doc_ids


def _frequencies(docs: DataFrame, numbers) -> tuple[int, int, np.ndarray]:
    """The number of documents with terms, of all their terms, and of the documents that hold each numbered term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(numbers.value) + 2, np.int64)
        for _, texts in row_blocks(batches, "text"):
            _, term, _, sizes = term_counts(texts, TERMS, lambda t, get=numbers.value.get: get(t, -1))
            found[:-2] += np.bincount(term, minlength=len(found) - 2)
            found[-2:] += np.count_nonzero(sizes), sizes.sum()
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["number", "n"])

    sums = docs.select("text").mapInArrow(run, "number long, n long").groupBy("number").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(len(numbers.value) + 2, np.int64)
    for row in sums:
        found[row.number] = row.n
    return int(found[-2]), int(found[-1]), found[:-2]


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents with the highest scores above 0 for each item.

    `docs` has an integer doc_id and a text, `items` an integer item_id and a text. Terms are runs of ASCII
    letters and digits and of all characters beyond ASCII, A-Z in lower case. Equal scores go to the
    smaller doc_id. Null and empty texts have no terms and rank nowhere. Rows without an id take no part;
    rows that share an item_id are one item, and rows that share a doc_id are documents of their own.
    Items are answered in passes of QUERY_CHARS characters at most, so what is broadcast keeps its size.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna()
    passes = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS))
    dealt = items.withColumn("pass", F.pmod(F.xxhash64("item_id"), F.lit(passes)))
    return reduce(DataFrame.unionByName, [_rank_pass(docs, dealt.where(F.col("pass") == i), k) for i in range(passes)])


def _rank_pass(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    asked: dict[int, set[bytes]] = {}
    for row in items.collect():
        asked.setdefault(row.item_id, set()).update(row.text.encode().translate(TERMS).split())
    share = docs.sparkSession.sparkContext.broadcast
    numbers = share({t: i for i, t in enumerate(sorted(set().union(*asked.values())))})
    documents, length, holding = _frequencies(docs, numbers)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    queries = share({item: np.array([numbers.value[t] for t in terms], np.int64) for item, terms in asked.items() if terms})

    def index(parts: list[tuple[np.ndarray, ...]]) -> StratifiedIndex:
        doc_ids, sizes, text, term, count = zip(*parts, strict=True)
        before = np.cumsum([0, *map(len, doc_ids)])
        lengths, own = np.unique(np.concatenate(sizes), return_inverse=True)
        m = np.array([100 - 90 + 90 * n * documents // max(length, 1) for n in lengths.tolist()], np.int64)
        document = np.concatenate([t + b for t, b in zip(text, before, strict=False)])
        return StratifiedIndex(np.concatenate(doc_ids), m[own], document, np.concatenate(term), np.concatenate(count), weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = dict.fromkeys(queries.value, (np.zeros(0), np.zeros(0, np.int64)))

        def search(parts: list[tuple[np.ndarray, ...]]) -> None:
            if sum(len(p[2]) for p in parts):
                here = index(parts)
                for item, terms in queries.value.items():
                    best[item] = here.search(terms, k, best[item])

        held, size = [], 0
        for batch, texts in row_blocks(batches, "text"):
            text, term, count, sizes = term_counts(texts, TERMS, lambda t, get=numbers.value.get: get(t, -1))
            held.append((batch.column("doc_id").to_numpy(), sizes, text, term, count))
            size += sum(map(len, texts))
            if size >= INDEXED_BYTES:
                search(held)
                held, size = [], 0
        search(held)
        for item, (scores, doc_ids) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(scores), item)), pa.array(doc_ids), pa.array(scores.astype(np.int64))], ["item_id", "doc_id", "score"])

    found = docs.mapInArrow(run, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def rank_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
