"""Approximate nearest neighbours by cosine, over neighbour graphs built by NN-descent.

Spark deals the points to shards of bounded size, and each shard gets a graph of its own. There a point starts
with the nearest of those that random hyperplanes put beside it. Then, round by round, every point looks at the
neighbours of its neighbours and keeps the nearest. A search goes the same way through every shard's graph: it
keeps the nearest points found so far and follows their links until none of them is left unread. The few nearest
over all shards are compared by their vectors at last. As a shard does not grow with the table, neither does the
share of neighbours that a search misses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marten.llm.blocks import whole_groups
from marten.plans.storage import saved

#: Neighbours that a point keeps; as many that name it are added to its links.
DEGREE = 16
#: Building ends when a round renews less than this share of all neighbours.
SETTLED = 0.05
#: Points of a shard, and queries that are searched for in it by one task.
SHARD, ASKED = 16_384, 8192
#: Ways to part the points of a shard by random hyperplanes, and the size of the parts in which all are compared.
WAYS, PART = 2, 2048
#: Nearest points that a search holds, those it reads in one step, and how many of all shards are compared by their vectors.
BREADTH, STEP, RESCORED = 256, 16, 30
#: A pool is a row of numbers, nearest first: the nearness to 2**-22, 32 bits for the point's place and one that says it was read.
EMPTY = -1


@dataclass(frozen=True)
class NeighbourIndex:
    """graphs (shard, node, unit, links), vectors (node, vector) and ids (node, id).

    A node stands for equal vectors.
    """

    graphs: DataFrame
    vectors: DataFrame
    ids: DataFrame
    dimensions: int
    shards: int


def usable(rows: DataFrame, id: str, vector: str, dimensions: int | None = None) -> DataFrame:
    """(id, vector) of the rows that have an id and a vector of finite numbers that is not zero, equal rows once."""
    rows = rows.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).dropna()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    return (rows if dimensions is None else rows.where(F.size("vector") == dimensions)).distinct()


def _with_units(rows: DataFrame, dimensions: int) -> DataFrame:
    """(id, unit): the vectors at length 1, as the bytes of 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)
            x = x / np.abs(x).max(axis=1, keepdims=True, initial=0)
            units = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([u.tobytes() for u in units], pa.binary())], ["id", "unit"])

    return rows.select("id", "vector").mapInArrow(run, "id long, unit binary")


def _units(table: pa.Table, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("unit").to_pylist()), np.float32).reshape(-1, dimensions)


def _pool(near: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (np.rint(np.maximum(near + 1, 0) * 2**22).astype(np.int64) << 33) | (places.astype(np.int64) << 1)


def _places(pool: np.ndarray) -> np.ndarray:
    return (pool >> 1) & 0xFFFFFFFF


def _nearest(pool: np.ndarray, size: int) -> np.ndarray:
    """The `size` nearest different points of each row."""
    pool = np.sort(pool, axis=1)
    pool[:, 1:][pool[:, 1:] == pool[:, :-1]] = EMPTY
    size = min(size, pool.shape[1])
    return np.sort(np.partition(pool, -size, axis=1)[:, -size:], axis=1)[:, ::-1]


def _beside(points: np.ndarray, asking: np.ndarray, size: int) -> np.ndarray:
    """For each asking row a pool of the nearest points that lie on the same sides of random hyperplanes."""
    planes = (len(points) // PART).bit_length()
    normals = np.random.default_rng(planes).normal(size=(WAYS, points.shape[1], planes)).astype(np.float32)
    pools = np.full((len(asking), WAYS * size), EMPTY)
    for way in range(WAYS):
        own, theirs = ((x @ normals[way] > 0) @ (1 << np.arange(planes)) for x in (points, asking))
        for part in np.unique(theirs):
            held, who = np.flatnonzero(own == part), np.flatnonzero(theirs == part)
            count = min(size, len(held))
            for some in np.array_split(who, len(who) * len(held) // 2**21 + 1) if count else []:
                near = asking[some] @ points[held].T
                best = np.argpartition(-near, count - 1, axis=1)[:, :count]
                pools[some, way * size : way * size + count] = _pool(np.take_along_axis(near, best, 1), held[best])
    return _nearest(pools, size)


def _links(pools: np.ndarray) -> np.ndarray:
    """Each point's neighbours and the nearest DEGREE of the points that name it; -1 where there are fewer."""
    links = np.full((len(pools), 2 * DEGREE), -1)
    links[:, :DEGREE][:, : pools.shape[1]] = np.where(pools == EMPTY, -1, _places(pools))
    who, at = np.nonzero(pools != EMPTY)
    named, near = _places(pools[who, at]), pools[who, at] >> 33
    order = np.lexsort((who, -near, named))
    who, named = who[order], named[order]
    rank = np.arange(len(named)) - np.searchsorted(named, named)
    links[named[rank < DEGREE], DEGREE + rank[rank < DEGREE]] = who[rank < DEGREE]
    return links


def _descend(points: np.ndarray) -> np.ndarray:
    """The links of each point after rounds of looking at the neighbours of neighbours."""
    own = np.arange(len(points))
    pools = _beside(points, points, DEGREE + 1)
    pools = _nearest(np.where(_places(pools) == own[:, None], EMPTY, pools), DEGREE)
    while True:
        links, before = _links(pools), pools
        pools = np.full((len(own), DEGREE), EMPTY)
        for some in np.array_split(own, len(own) // 16 + 1):
            near_by = links[some, :DEGREE]
            further = links[near_by].reshape(len(some), -1)
            further[np.repeat(near_by < 0, links.shape[1], axis=1) | (further == some[:, None])] = -1
            further = np.concatenate([links[some], further], axis=1)
            near = (points.take(further, axis=0, mode="wrap") @ points[some][:, :, None])[:, :, 0]
            pools[some] = _nearest(np.where(further < 0, EMPTY, _pool(near, further)), DEGREE)
        renewed = (_places(pools)[:, :, None] != _places(before)[:, None, :]).all(axis=2).sum()
        if renewed <= SETTLED * pools.size:
            return _links(pools)


def _walk(points: np.ndarray, links: np.ndarray, asking: np.ndarray, breadth: int) -> np.ndarray:
    """For each asking row a pool of the nearest points found by following links."""
    pools = np.full((len(asking), breadth), EMPTY)
    first = _beside(points, asking, DEGREE)
    pools[:, : first.shape[1]] = first
    seen = np.zeros(len(asking) * len(points), bool)
    who, at = np.nonzero(pools != EMPTY)
    seen[who * len(points) + _places(pools[who, at])] = True
    while True:
        unread = (pools != EMPTY) & (pools & 1 == 0)
        who, at = np.nonzero(unread & (np.cumsum(unread, axis=1) <= STEP))
        if not len(who):
            return pools
        members = links.take(_places(pools[who, at]), axis=0)
        pools[who, at] |= 1
        new = (members + who[:, None] * len(points))[members >= 0]
        new = np.sort(new[~seen.take(new)])
        new = new[np.diff(new, prepend=-1) != 0]
        seen[new] = True
        who, members = np.divmod(new, len(points))
        near = np.einsum("nd,nd->n", points.take(members, axis=0), asking.take(who, axis=0))
        column = np.arange(len(who)) - np.searchsorted(who, who)
        found = np.full((len(asking), column.max(initial=-1) + 1), EMPTY)
        found[who, column] = _pool(near, members)
        pools = np.sort(np.concatenate([pools, found], axis=1), axis=1)[:, : -breadth - 1 : -1]


def _graphs(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "shard", SHARD):
        shards, nodes, units = table.column("shard").to_numpy(), table.column("node").to_numpy(), _units(table, dimensions)
        for rows in np.split(np.arange(len(shards)), np.flatnonzero(np.diff(shards)) + 1):
            links = _descend(units[rows])
            offsets = np.append(0, np.cumsum((links >= 0).sum(axis=1))).astype(np.int32)
            members = pa.ListArray.from_arrays(offsets, pa.array(nodes[rows][links[links >= 0]]))
            part = table.slice(rows[0], len(rows)).combine_chunks()
            columns = [part.column(c).combine_chunks() for c in ("shard", "node", "unit")]
            yield pa.RecordBatch.from_arrays([*columns, members], ["shard", "node", "unit", "links"])


def build_index(rows: DataFrame, id: str = "id", vector: str = "vector") -> NeighbourIndex:
    """An index of all rows whose vector is usable and has the most common length.

    Equal vectors are one point with all their ids. Null ids, and vectors that are null, zero or hold a
    null or non-finite number, take no part.
    """
    every = saved(usable(rows, id, vector).select(F.xxhash64("vector").alias("node"), "id", "vector"), "vectors")
    lengths = every.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    dimensions = lengths.n if lengths else 1
    ids = every.where(F.size("vector") == dimensions)
    vectors = saved(_first_ids(ids, 1).select("node", "vector"), "vectors")
    shards = vectors.count() // SHARD + 1
    units = _with_units(vectors.withColumnRenamed("node", "id"), dimensions).withColumnRenamed("id", "node")
    dealt = units.select(F.pmod("node", F.lit(shards)).cast("int").alias("shard"), "node", "unit")
    dealt = dealt.repartitionById(shards, "shard").sortWithinPartitions("shard")
    graphs = dealt.mapInArrow(lambda batches: _graphs(batches, dimensions), "shard int, node long, unit binary, links array<long>")
    return NeighbourIndex(saved(graphs, "graphs"), vectors, ids.select("node", "id"), dimensions, shards)


def _first_ids(ids: DataFrame, count: int) -> DataFrame:
    """The rows with the `count` smallest ids of each node; every task leaves out its others before any shuffle."""
    order = Window.partitionBy("node").orderBy("id")
    return ids.withColumn("n", F.row_number().over(order)).where(F.col("n") <= count).drop("n")


def _found(index: NeighbourIndex, asking: DataFrame, size: int) -> DataFrame:
    """(id, node, near): for each asking row (id, unit) the `size` nearest nodes found in each shard."""
    crowds, dimensions = asking.count() // ASKED + 1, index.dimensions
    crowd = F.pmod("id", F.lit(crowds)).cast("int")
    asks = asking.select(F.explode(F.sequence(F.lit(0), F.lit(index.shards - 1))).alias("shard"), crowd.alias("crowd"), "id", "unit", F.lit(None).cast("array<long>").alias("links"))
    held = index.graphs.select("shard", F.explode(F.sequence(F.lit(0), F.lit(crowds - 1))).alias("crowd"), F.col("node").alias("id"), "unit", "links")
    rows = asks.unionByName(held).select((F.col("shard") * crowds + F.col("crowd")).alias("task"), "id", "unit", "links")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", SHARD):
            tasks = table.column("task").to_numpy()
            for at in np.split(np.arange(len(tasks)), np.flatnonzero(np.diff(tasks)) + 1):
                part = table.slice(at[0], len(at))
                points, queries = part.filter(part.column("links").is_valid()).sort_by("id"), part.filter(part.column("links").is_null())
                nodes, ids = points.column("id").to_numpy(), queries.column("id").to_numpy()
                if not len(nodes) or not len(ids):
                    continue
                members = points.column("links").combine_chunks()
                counts = np.diff(members.offsets.to_numpy())
                links = np.full((len(nodes), 2 * DEGREE), -1)
                links[np.arange(2 * DEGREE) < counts[:, None]] = np.searchsorted(nodes, members.flatten().to_numpy())
                units, asked = _units(points, dimensions), _units(queries, dimensions)
                for some in np.array_split(np.arange(len(ids)), len(ids) * max(dimensions, 64) // 32_000 + 1):
                    pools = _walk(units, links, asked[some], max(BREADTH, size))[:, :size]
                    who, column = np.nonzero(pools != EMPTY)
                    pool = pools[who, column]
                    columns = [ids[some[who]], nodes[_places(pool)], (pool >> 33).astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "node", "near"])

    return rows.repartitionById(index.shards * crowds, "task").sortWithinPartitions("task").mapInArrow(run, "id long, node long, near int")


def search_index(index: NeighbourIndex, queries: DataFrame, k: int, id: str = "id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, id, score): the `k` nearest found for each query, its own id left out, by their exact cosine.

    Ties go to the smaller id. Queries that could not be indexed get no rows. Rows that share an id count
    as one, at the best score of any of them.
    """
    asking = usable(queries, id, vector, index.dimensions).withColumnRenamed("id", "query_id")
    asking = saved(asking.select("query_id", F.xxhash64("query_id", "vector").alias("id"), "vector"), "queries")
    size = max(RESCORED, 2 * k)
    found = _found(index, _with_units(asking, index.dimensions), size)
    order = Window.partitionBy("id").orderBy(F.desc("near"), "node")
    few = saved(found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= size), "found")
    near = few.join(asking.withColumnRenamed("vector", "own"), "id").join(index.vectors, "node")
    near = saved(near.select("query_id", "node", cosine("own", "vector").alias("score")), "near")
    named = _first_ids(index.ids.join(near.select("node").distinct(), "node", "left_semi"), k + 1)  # the query's own may be one of them
    scored = near.join(named, "node").where("id <> query_id").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def cosine(a: str, b: str):
    """The cosine of two arrays of doubles."""

    def dot(x: str, y: str):
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth of them."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found = search_index(build_index(rows, "vec_id", "embedding"), rows.where("vec_id % 50 = 0"), 5, "vec_id", "embedding")
    return found.withColumnRenamed("id", "vec_id")
