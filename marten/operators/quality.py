"""Data-quality checks over loaded tables, each returning a small result DataFrame.

Checks are joins and grouped counts that run where the data lies: nothing is
collected to the driver except the handful of counts in the results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose ``fk`` is null or equals no parent ``pk`` (plain equality)."""
    keys = parent.select(F.col(pk).alias("_pk")).distinct()
    return child.join(keys, child[fk] == keys["_pk"], "left_anti")


def orphan_count(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    return orphan_rows(child, fk, parent, pk).agg(F.count(F.lit(1)).alias("orphan_rows"))


def null_row_count(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a null in any of ``cols``; a row counts once."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return df.agg(F.count(F.when(any_null, 1)).alias("null_rows"))


def duplicate_key_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with their sizes (null is one value)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)


def unique_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    return duplicate_key_groups(df, keys).agg(F.count(F.lit(1)).alias("violations"))


def not_null_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    return null_row_count(df, cols).select(F.col("null_rows").alias("violations"))


def fk_violations(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows with a non-null ``fk`` missing from the parent (null is allowed)."""
    return orphan_rows(child.where(F.col(fk).isNotNull()), fk, parent, pk).agg(
        F.count(F.lit(1)).alias("violations")
    )


def reconcile(source: DataFrame, target: DataFrame, keys: list[str], value: str) -> DataFrame:
    """source_rows, missing_rows (no target row with equal keys) and
    value_mismatch_rows (target rows with equal keys exist, none with equal value).

    The target is reduced to its distinct keys and distinct (keys, value)
    pairs first (map-side), then flagged onto the source by two joins that
    adaptive execution can split when a key is skewed.
    """
    found = target.select(*keys).distinct().withColumn("_found", F.lit(True))
    exact = target.select(*keys, value).distinct().withColumn("_exact", F.lit(True))
    flagged = source.select(*keys, value).join(found, keys, "left").join(exact, keys + [value], "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count(F.when(F.col("_found").isNull(), 1)).alias("missing_rows"),
        F.count(F.when(F.col("_found") & F.col("_exact").isNull(), 1)).alias("mismatch_rows"),
    )


def md5_sample(df: DataFrame, id_col: str) -> DataFrame:
    """The one row whose id, as decimal text, has the smallest lower-case hex MD5.

    A global min over a (digest, id) struct: partial per task, one row per
    task to combine, deterministic for a given table.
    """
    best = df.select(F.struct(F.md5(F.col(id_col).cast("string")).alias("d"), F.col(id_col).alias("i")).alias("s")).agg(
        F.min("s").alias("s")
    )
    picked = best.where(F.col("s").isNotNull()).select(F.col("s.i").alias(id_col))
    return df.join(picked, id_col, "left_semi")


def spot_check(source: DataFrame, target: DataFrame, id_col: str, keys: list[str], value: str) -> DataFrame:
    """The sampled entry: found by its keys in the target, and with equal value; passed = found.

    The sample is one row, so it is broadcast and the target is never shuffled.
    """
    sample = md5_sample(source, id_col).select(id_col, *keys, F.col(value).alias("_wanted"))
    hits = target.select(*keys, value).join(F.broadcast(sample), keys)
    same = F.coalesce(F.col(value) == F.col("_wanted"), F.lit(False))
    hits = hits.groupBy(id_col).agg(F.max(same).alias("same"))
    found, same = F.col("same").isNotNull(), F.coalesce("same", F.lit(False))
    return sample.select(id_col).join(hits, id_col, "left").select(
        id_col, found.alias("found"), same.alias("streams_match"), found.alias("passed")
    )
