"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints of at most r differing bits agree on one of r + 1 bands of their bits. Fingerprints
are therefore dealt to a shard for each value of each band, and each shard builds one BK-tree: a
node's children are keyed by their bit distance to it, so a search follows only the edges within r of
its own distance. A shard reports a spanning tree of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marten.llm.blocks import row_blocks, whole_groups
from marten.llm.components import connected_components
from marten.plans.storage import saved

SEED = 42
BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Fingerprints in one tree; a shard with more is dealt to every pair of its parts.
TREE_SIZE = 20_000
ROWS_AT_ONCE = 50_000
PAIRS_AT_ONCE = 500_000


def fingerprint_texts(texts: list[str], words: int = SHINGLE_WORDS) -> np.ndarray:
    """The signed 64-bit fingerprint of each text: each bit's majority over the hashes of its shingles.

    A-Z count as lower case; words end at ASCII white space. A text of fewer words is one shingle, one
    without words has fingerprint 0.
    """
    hashes, sizes = [], []
    for text in texts:
        own = text.encode().lower().split()
        if len(own) >= words:
            own = list(map(b" ".join, zip(*(own[i:] for i in range(words)), strict=False)))
        elif own:
            own = [b" ".join(own)]
        hashes += [xxh64_intdigest(s, SEED) for s in own]
        sizes.append(len(own))
    sizes = np.array(sizes, np.int64)
    out = np.zeros(len(texts), np.uint64)
    if hashes:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        full = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[full]
        counts = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        out[full] = np.packbits(counts * 2 > sizes[full, None], axis=1, bitorder="little").view("<u8").ravel()
    return out.view(np.int64)


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) for every row; null texts count as empty."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in row_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fingerprint_texts(texts, words))], ["doc_id", "fingerprint"])

    return rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, fingerprint long")


class BKForest:
    """One BK-tree for each group of codes, in flat arrays; codes of a group are next to each other."""

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        self.codes = codes.view(np.uint64)
        first = np.append(True, groups[1:] != groups[:-1])
        self.root = np.flatnonzero(first)[np.cumsum(first) - 1]
        self.sizes = np.bincount(np.cumsum(first) - 1)[np.cumsum(first) - 1]
        waiting = np.flatnonzero(~first)
        at, edges, children = self.root[waiting], [], []
        while len(waiting):
            edge = self._edge(at, self._distance(waiting, at))
            keys, child, inverse = np.unique(edge, return_index=True, return_inverse=True)
            child = waiting[child]
            edges.append(keys)
            children.append(child)
            placed = child[inverse] == waiting
            waiting, at = waiting[~placed], child[inverse][~placed]
        self.edges, self.children = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (edges, children))
        order = np.argsort(self.edges)
        self.edges, self.children = self.edges[order], self.children[order]

    @staticmethod
    def _edge(node: np.ndarray, distance: np.ndarray) -> np.ndarray:
        return node * 2 * BITS + distance

    def _distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.codes[a] ^ self.codes[b]).astype(np.int64)

    def within(self, query: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query and a code of its tree at most `radius` bits apart, level by level."""
        node = self.root[query]
        while len(query):
            distance = self._distance(query, node)
            near = distance <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.edges, self._edge(node, np.maximum(distance - radius, 0)))
            count = np.searchsorted(self.edges, self._edge(node, distance + radius), "right") - low
            query = np.repeat(query, count)
            node = self.children[np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(query))]

    def linked(self, radius: int) -> np.ndarray:
        """For each code the index of one code of its tree that stands for all that links reach from it."""
        top = np.arange(len(self.codes))
        block = np.cumsum(self.sizes) // PAIRS_AT_ONCE
        for query in np.split(top.copy(), np.flatnonzero(np.diff(block)) + 1):
            for a, b in self.within(query, radius):
                while len(a):
                    a, b = top[a], top[b]
                    apart = a != b
                    a, b = a[apart], b[apart]
                    top[np.maximum(a, b)] = np.minimum(a, b)
                    while (top[top] != top).any():
                        top = top[top]
        return top


def near_links(codes: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect whatever chains of at most `radius` differing bits connect.

    `codes` has one column, fingerprint, of different values.
    """
    cuts = [BITS * i // (radius + 1) for i in range(radius + 2)]
    bands = [
        F.shiftrightunsigned("fingerprint", a).bitwiseAND((1 << (b - a)) - 1 if b - a < BITS else -1) for a, b in zip(cuts, cuts[1:], strict=False)
    ]
    dealt = codes.select("fingerprint", F.posexplode(F.array(*bands)).alias("band", "value"))
    parts = dealt.groupBy("band", "value").agg(F.ceil(F.count("*") / TREE_SIZE).alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), "parts")
    shards = dealt.join(parts.where("parts > 1"), ["band", "value"], "left").fillna(1, ["parts"])
    shards = shards.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    shard = F.xxhash64("band", "value", F.least("own", "other"), F.greatest("own", "other"))
    rows = shards.select(shard.alias("shard"), "fingerprint").repartition("shard").sortWithinPartitions("shard", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard", ROWS_AT_ONCE):
            found = table.column("fingerprint").to_numpy()
            top = BKForest(found, table.column("shard").to_numpy()).linked(radius)
            moved = np.flatnonzero(top != np.arange(len(top)))
            yield pa.RecordBatch.from_arrays([pa.array(found[moved]), pa.array(found[top[moved]])], ["a", "b"])

    return rows.mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row; component_id is the smallest doc_id that links reach.

    Documents link if their fingerprints differ in at most `radius` bits; texts without words share
    fingerprint 0. Rows that repeat a doc_id each come back; a group of null ids only has a null id.
    """
    own = saved(fingerprints(docs, words=words), "fingerprints")
    classes = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_links(classes.select("fingerprint"), radius))
    named = classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return own.join(named.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, with the columns it had.

    Rows without a doc_id stay.
    """
    repeats = near_duplicate_groups(docs, words, radius).where("doc_id <> component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints in hexadecimal."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
