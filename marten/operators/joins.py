"""Lookup joins against dimension tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    left: DataFrame,
    dim: DataFrame,
    on: list[str],
    how: str = "left",
    null_safe: bool = True,
) -> DataFrame:
    """Join ``dim`` onto ``left`` by the columns ``on`` and keep the left key columns.

    With ``null_safe`` a null key matches a null key (as a data-frame merge
    does); Spark still plans it as an equi-join on the keys, and broadcasts
    the dimension if its measured bytes allow.
    """
    renamed = dim.select(
        *[F.col(k).alias(f"_dim_{k}") for k in on], *[F.col(c) for c in dim.columns if c not in on]
    )
    conds = [
        (left[k].eqNullSafe(renamed[f"_dim_{k}"]) if null_safe else left[k] == renamed[f"_dim_{k}"]) for k in on
    ]
    joined = left.join(renamed, reduce(lambda a, b: a & b, conds), how)
    return joined.drop(*[f"_dim_{k}" for k in on])
