"""How far the sources of a language differ in the words they use.

Spark counts the terms of every source and deals them out in ranges that fit one task. There the counts of
each source form a segment tree over the range's terms. Equal subtrees, of one source or of several, are
one node, so two trees are compared level by level over the different pairs of their nodes, each pair once,
however many places hold it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marten.llm.blocks import row_blocks, whole_groups
from marten.llm.terms import Numbering, term_bytes, term_counts
from marten.plans.storage import saved

TERMS = term_bytes(string.ascii_letters)
#: Documents of a language that must hold a term for it to count.
MIN_DOCS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: Added to every count; shares are whole numbers of 1 / SCALE.
SMOOTHING, SCALE = 2, 10**9
#: Bytes of text read at once, different pairs of group and term that a task adds up, and counts in one task's trees.
BLOCK_BYTES, HELD_PAIRS, TREE_CELLS = 2_000_000, 1_000_000, 1 << 20
LOW = (1 << 22) - 1


class CountTrees:
    """Segment trees over the same terms, one for each row of counts; equal subtrees are one node."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(counts.shape[1] - 1, 0).bit_length()
        padded = np.full((len(counts), width), -1, np.int64)
        padded[:, : counts.shape[1]] = counts
        self.counts, level = np.unique(padded, return_inverse=True)
        self.leaves = level = level.reshape(padded.shape)
        self.levels: list[np.ndarray] = []
        while level.shape[1] > 1:
            nodes, below = np.unique(level[:, ::2] << 22 | level[:, 1::2], return_inverse=True)
            level = below.reshape(len(counts), -1)
            self.levels.append(nodes)
        self.roots = level[:, 0]

    def leaf_pairs(self, tree: int, others: np.ndarray) -> tuple[np.ndarray, ...]:
        """(other, leaf, leaf of other, places): the different pairs of leaves that the tree and each other one have."""
        pairs = others << 44 | self.roots[tree] << 22 | self.roots[others]
        places = np.ones(len(pairs))
        for nodes in reversed(self.levels):
            other, a, b = pairs >> 44 << 44, nodes[pairs >> 22 & LOW], nodes[pairs & LOW]
            below = np.concatenate((other | a >> 22 << 22 | b >> 22, other | (a & LOW) << 22 | b & LOW))
            pairs, same = np.unique(below, return_inverse=True)
            places = np.bincount(same, np.tile(places, 2))
        return pairs >> 44, pairs >> 22 & LOW, pairs & LOW, places.astype(np.int64)


def shares(counts: np.ndarray, whole: int) -> np.ndarray:
    """The smoothed share of each count as a whole number, 0 for places without a term (-1)."""
    return np.array([1 + SCALE * (c + SMOOTHING) // whole if c >= 0 else 0 for c in counts.tolist()], np.int64)


def differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // np.maximum(p + q, 1)


def _term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) with an empty term for each group that occurs, in rows that are yet to be added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, groups = Numbering(), Numbering()
        held = [np.zeros((3, 0), np.int64)]

        def add_up() -> np.ndarray:
            keys, n, docs = np.concatenate(held, axis=1)
            keys, same = np.unique(keys, return_inverse=True)
            return np.stack([keys, *(np.bincount(same, x, len(keys)).astype(np.int64) for x in (n, docs))])

        def rows(sums: np.ndarray) -> pa.RecordBatch:
            names = [pa.array(x, pa.string()) for x in zip(*groups, strict=True)]
            group, term = sums[0] >> 40, sums[0] & (1 << 40) - 1
            columns = [c.take(pa.array(group)) for c in names] + [pa.array([*terms], pa.binary()).take(pa.array(term)).cast(pa.string())]
            return pa.RecordBatch.from_arrays([*columns, pa.array(sums[1]), pa.array(sums[2])], ["lang", "source", "term", "n", "docs"])

        for batch, texts in row_blocks(batches, "text", BLOCK_BYTES):
            group = np.array([groups[g] for g in zip(*(batch.column(c).to_pylist() for c in ("lang", "source")), strict=True)], np.int64)
            text, term, n, _ = term_counts(texts, TERMS, terms.__getitem__)
            held.append(np.stack([group[text] << 40 | term, n, np.ones(len(n), np.int64)]))
            seen = np.unique(group) << 40 | terms[b""]
            held.append(np.stack([seen, *np.zeros((2, len(seen)), np.int64)]))
            if sum(h.shape[1] for h in held) > 2 * HELD_PAIRS:
                held = [add_up()]
                if held[0].shape[1] > HELD_PAIRS:
                    yield rows(held[0])
                    held = [np.zeros((3, 0), np.int64)]
                    terms.clear()
        if groups:
            yield rows(add_up())

    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], "text")
    return named.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each range of terms what it adds to the difference of two sources, and each source's foremost terms."""
    for table in whole_groups(batches, "range", TREE_CELLS):
        keys = table.column("range").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for a, b in zip(edges, edges[1:], strict=False):
            found = _compare_range(table.slice(a, b - a))
            columns = zip(*found, strict=True) if found else [[]] * 5
            kinds = [pa.string()] * 4 + [pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lang", "source", "part", "item", "value"])


def _compare_range(rows: pa.Table) -> list[tuple]:
    heads = rows.filter(pc.is_null(rows.column("term"))).to_pylist()  # the language, without a source, and each of its sources
    heads.sort(key=lambda r: (r["source"] is not None, r["source"]))
    lang, names = heads[0]["lang"], [r["source"] for r in heads]
    number = {name: i for i, name in enumerate(names)}
    rows = rows.filter(pc.is_valid(rows.column("term")))
    coded = rows.column("term").combine_chunks().dictionary_encode()
    term, terms = coded.indices.to_numpy(), coded.dictionary
    counts = np.zeros((len(heads), len(terms)), np.int64)
    counts[[number[s] for s in rows.column("source").to_pylist()], term] = rows.column("n").to_numpy()
    counts[0, term] = rows.column("total").to_numpy()
    order = np.argsort(-counts[0], kind="stable")  # rare terms side by side, so that more subtrees are equal
    terms, counts = terms.take(pa.array(order)), counts[:, order]
    by_name = np.argsort(pc.sort_indices(terms).to_numpy())
    trees = CountTrees(counts)
    p = np.stack([shares(trees.counts, max(r["n"] + SMOOTHING * r["total"], 1)) for r in heads])
    found = []
    for i in range(1, len(heads)):
        other, own_leaf, leaf, places = trees.leaf_pairs(i, np.arange(i + 1, len(heads)))
        values = np.bincount(other, places * differences(p[i, own_leaf], p[other, leaf]), len(heads)).astype(np.int64).tolist()
        found += [(lang, names[x], "pair", names[y], values[j]) for j in range(i + 1, len(heads)) for x, y in ((i, j), (j, i))]
        own, whole = (p[j, trees.leaves[j, : len(terms)]] for j in (i, 0))
        more = np.flatnonzero((counts[i] > 0) & (own > whole))
        value = differences(own[more], whole[more])
        first = np.lexsort((by_name[more], -value))[:TOP_TERMS]
        found += [(lang, names[i], "term", t, v) for t, v in zip(terms.take(pa.array(more[first])).to_pylist(), value[first].tolist(), strict=True)]
    return found


def compare_sources(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of a language differs from the others, and by which terms.

    A source's share of a term is p = 1 + SCALE * (n + 2) // (N + 2 * V), with n its occurrences there, N those
    of all terms and V the terms that at least MIN_DOCS documents of the language hold; other terms don't
    count. Two shares differ by (p - q)^2 // (p + q). Part `pair` has the sum over all terms for every other
    source. Part `term` has the TOP_TERMS terms that are more common in the source than in the whole
    language, and differ most. Terms are runs of letters A-Z, in lower case, and of characters beyond ASCII.

    A null lang or source counts as '', a null text has no terms, and every row is a document, also a
    repeated one. Sources without terms are compared as well. Equal values rank by item.
    """
    group = ["lang", "source"]
    counted = saved(_term_counts(docs).groupBy(*group, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total")).where(F.col("docs") >= MIN_DOCS)
    kept = saved(kept.drop("docs"), "kept-terms")
    counts = saved(counted.drop("docs").join(kept, ["lang", "term"]), "kept-counts")
    sizes = counted.where("term = ''").select(*group).join(counts.groupBy(*group).agg(F.sum("n").alias("n")), group, "left").fillna(0)
    whole = sizes.groupBy("lang").agg(F.sum("n").alias("n"), F.count("*").alias("sources"))
    langs = whole.join(kept.groupBy("lang").agg(F.count("*").alias("total")), "lang", "left").fillna(0)
    ranges = F.greatest(F.lit(1), F.ceil(F.col("total") * (F.col("sources") + 1) / TREE_CELLS))
    langs = saved(langs.withColumn("ranges", ranges.cast("long")), "languages")
    heads = sizes.unionByName(langs.select("lang", F.lit(None).cast("string").alias("source"), "n"))
    heads = heads.join(langs.select("lang", "total", "ranges"), "lang").withColumn("at", F.explode(F.sequence(F.lit(0).cast("long"), F.col("ranges") - 1)))
    rows = counts.join(langs.select("lang", "ranges"), "lang").withColumn("at", F.pmod(F.xxhash64("term"), "ranges"))
    rows = rows.unionByName(heads, allowMissingColumns=True).select(F.xxhash64("lang", "at").alias("range"), *group, "term", "n", "total")
    found = rows.repartition("range").sortWithinPartitions("range").mapInArrow(_compare, "lang string, source string, part string, item string, value long")
    found = found.groupBy(*group, "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy(*group, "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def compare_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents differ, language by language."""
    return compare_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
