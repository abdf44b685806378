"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marten.plans.storage import saved


def exact_medians(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """(keys, name) for every group with a value: its median, the mean of the middle two if the count is even.

    No group is held or sorted in one task. Equal values are counted first; the different ones are sorted
    by ranges over all tasks, and the counts of a group's parts tell which of them holds its middle. Only
    those parts are looked into. Null values don't count.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(F.count("*").alias("n"))
    order = [*keys, "value"]
    placed = saved(counted.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "values-in-order")
    parts = placed.groupBy(*keys, "part").agg(F.sum("n").alias("own"))
    group = Window.partitionBy(*keys)
    upto = F.sum("own").over(group.orderBy("part"))
    parts = parts.select(*keys, "part", (upto - F.col("own")).alias("before"), upto.alias("upto"), F.sum("own").over(group).alias("total"))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1  # places of the middle two, or twice the middle one
    parts = parts.withColumns({"low": low, "high": high}).where("before < high and low <= upto")
    reached = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "part").orderBy("value"))
    middle = placed.join(parts.select(*keys, "part", "before", "low", "high"), [*keys, "part"]).withColumn("reached", reached)
    middle = middle.where("reached - n < high and low <= reached")
    return middle.groupBy(*keys).agg(((F.min("value") + F.max("value")) / 2).alias(name))
