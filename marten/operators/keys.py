"""Dense surrogate ids 1..n in a given order, computed without a global sort task.

Rows are range-partitioned on the order columns and sorted inside each
partition, and the result is written down (``dense_id`` checkpoints it) so
that the sampled range bounds and the row placement are fixed.  Each partition then knows its rows' local
positions (a narrow step), the per-partition counts (one number per
partition, collected like zipWithIndex does) give every partition its
starting offset, and that small table is broadcast back.  No step ever moves all rows
to one task, which a window ordered over the whole table would do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marten.plans.storage import ensure_checkpoint_dir

# monotonically_increasing_id puts the partition index above bit 33 and the
# record number within the partition below it.
_PARTITION_SHIFT = 33


def in_places(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """The rows range-partitioned in ``order``, each with its partition and its place there.

    Write them down before numbering them: the bounds of the ranges are sampled anew by every run.
    """
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    partition = F.spark_partition_id()
    place = F.monotonically_increasing_id() - F.shiftleft(partition.cast("bigint"), _PARTITION_SHIFT)
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumns({"_pid": partition, "_pos": place})


def number_places(placed: DataFrame, id_col: str, after: int = 0) -> DataFrame:
    """Replace the places of ``in_places`` by ``id_col``, which counts on from ``after`` through all partitions."""
    # One count per partition, the same step zipWithIndex takes: the driver
    # receives as many numbers as there are partitions, never rows.
    counts = sorted(tuple(r) for r in placed.groupBy("_pid").agg(F.count(F.lit(1))).collect())
    running, table = after, []
    for pid, n in counts:
        table.append((pid, running))
        running += n
    offsets = placed.sparkSession.createDataFrame(table or [(0, 0)], "_pid int, _offset bigint")
    number = (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint")
    return placed.join(F.broadcast(offsets), "_pid").withColumn(id_col, number).drop("_pid", "_pos", "_offset")


def dense_id(df: DataFrame, order: list[Column], id_col: str, partitions: int | None = None, after: int = 0) -> DataFrame:
    """Add ``id_col`` = after + 1, after + 2, ... following ``order``; the order must be unique per row.

    ``order`` holds sort expressions (for example ``F.col("name").asc_nulls_last()``).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return number_places(in_places(df, order, partitions).checkpoint(eager=True), id_col, after)


def extend_ids(known: DataFrame, found: DataFrame, keys: list[str], order: list[Column], id_col: str) -> DataFrame:
    """The known rows, and those of ``found`` whose keys are new, numbered on from the highest id.

    Known rows stay as they are; a null key equals a null key.
    """
    given = known.select(*[F.col(k).alias(f"_known_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [found[k].eqNullSafe(given[f"_known_{k}"]) for k in keys])
    highest = known.agg(F.max(id_col)).first()[0] or 0
    new = dense_id(found.join(given, same, "left_anti"), order, id_col, after=highest)
    return known.unionByName(new.select(*known.columns))
