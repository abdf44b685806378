"""Duplicate detection and removal on the chart-entry key.

Every operator here groups by the five-column entry key with partial
(map-side) aggregation, so a key shared by very many rows is reduced inside
each task before any shuffle and never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTRY_KEY = ["artist_id", "track_id", "region_id", "chart_position", "chart_date"]

ENTRY_COLUMNS = ["entry_id", "artist_id", "track_id", "region_id", "chart_position", "chart_date", "streams"]


def key_counts(fact: DataFrame, keys: list[str] = ENTRY_KEY) -> DataFrame:
    """Rows per key value; a null key part is one value."""
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def duplicate_groups(fact: DataFrame, keys: list[str] = ENTRY_KEY) -> DataFrame:
    return key_counts(fact, keys).where(F.col("cnt") > 1)


def mark_duplicates(fact: DataFrame, keys: list[str] = ENTRY_KEY) -> DataFrame:
    """Every row whose key is shared with another row (null-safe on every key part)."""
    groups = duplicate_groups(fact, keys).select(*[F.col(k).alias(f"_g_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [fact[k].eqNullSafe(groups[f"_g_{k}"]) for k in keys])
    return fact.join(groups, cond, "left_semi").select(*ENTRY_COLUMNS)


def dedupe_stats(fact: DataFrame, keys: list[str] = ENTRY_KEY) -> DataFrame:
    """rows_in, duplicate_rows, duplicate_groups, rows_removed, rows_out in one row."""
    c = key_counts(fact, keys)
    dup = F.col("cnt") > 1
    s = c.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum(F.when(dup, F.col("cnt"))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count(F.when(dup, 1)).alias("duplicate_groups"),
    )
    removed = F.col("duplicate_rows") - F.col("duplicate_groups")
    return s.select(
        "rows_in", "duplicate_rows", "duplicate_groups", removed.alias("rows_removed"),
        (F.col("rows_in") - removed).alias("rows_out"),
    )


def duplicate_examples(fact: DataFrame, n: int = 4, keys: list[str] = ENTRY_KEY) -> DataFrame:
    """The ``n`` duplicated rows that come first in file order (smallest entry_id)."""
    return mark_duplicates(fact, keys).orderBy("entry_id").limit(n)


def dedupe_fact(fact: DataFrame, keys: list[str] = ENTRY_KEY) -> DataFrame:
    """One row per key: the most streams, then the smallest entry_id.

    A max over a (streams, -entry_id) struct is an ordinary aggregate, so it
    combines map-side; no window has to hold a whole key group.
    """
    best = fact.groupBy(*keys).agg(
        F.max(F.struct(F.col("streams"), (-F.col("entry_id")).alias("neg_id"))).alias("best")
    )
    return best.select(
        (-F.col("best.neg_id")).alias("entry_id"),
        "artist_id", "track_id", "region_id", "chart_date", "chart_position",
        F.col("best.streams").alias("streams"),
    )
