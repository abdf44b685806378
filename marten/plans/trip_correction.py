"""Replaces a stored month of trips by the corrected file that its publisher issued later."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.functions.money import as_exact
from marten.operators.trips import MASTER_COLUMNS, MASTER_EXCLUDED_DATES, master_trips, pickup_day
from marten.plans.storage import VersionedTables
from marten.plans.trips import TripStore, cleaned_schema, stage_cleaned


def changed_trips(before: DataFrame, after: DataFrame) -> DataFrame:
    """The trips that one side has more often: all columns, `change` ('removed' or 'added') and how many `trips`.

    Trips are alike when all columns are; nulls equal nulls and NaN equals NaN.
    """
    both = before.withColumn("more", F.lit(-1)).unionByName(after.withColumn("more", F.lit(1)))
    more = F.col("more")
    return both.groupBy(*MASTER_COLUMNS).agg(F.sum("more").alias("more")).where(more != 0).select(
        *MASTER_COLUMNS, F.when(more > 0, "added").otherwise("removed").alias("change"), F.abs("more").alias("trips")
    )


def daily_changes(before: DataFrame, after: DataFrame, changes: DataFrame) -> DataFrame:
    """Per pickup day: trips and exact revenue before and after, and the trips removed and added."""
    day = pickup_day(F.col("pickup_datetime")).alias("pickup_day")
    rows = [df.select(day, F.lit(side).alias("side"), F.lit(1).alias("trips"), as_exact(F.col("total_amount")).alias("revenue")) for df, side in ((before, "before"), (after, "after"))]
    rows.append(changes.select(day, F.col("change").alias("side"), "trips", F.lit(None).alias("revenue")))

    def total(value: str, side: str, kind: str):
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(value))), F.lit(0)).cast(kind)

    return rows[0].unionByName(rows[1]).unionByName(rows[2]).groupBy("pickup_day").agg(
        total("trips", "before", "long").alias("trips_before"), total("trips", "after", "long").alias("trips_after"),
        total("trips", "removed", "long").alias("removed"), total("trips", "added", "long").alias("added"),
        total("revenue", "before", "decimal(28,6)").alias("revenue_before"), total("revenue", "after", "decimal(28,6)").alias("revenue_after"),
    )


def correct_month(spark: SparkSession, store: TripStore, raw: DataFrame, period: str, excluded_dates=MASTER_EXCLUDED_DATES) -> DataFrame:
    """Replace the stored trips of ``period`` and its master table by those of the corrected file ``raw``.

    Other periods stay.  The changed trips are kept as a table beside the new master table.  Everything is written
    before anything is committed, so a run that stops leaves the earlier version in place; if it stops between
    the two commits, a rerun completes it.  Marts and summary are to be written again afterwards.
    Returns what changed per day.
    """
    cleaned, masters = VersionedTables(spark, store.cleaned), VersionedTables(spark, store.master(period))
    earlier, new = masters.current(), masters.begin()
    version, given = stage_cleaned(raw, cleaned, [period])
    if not given:
        cleaned.discard(version)
        raise ValueError(f"the corrected file has no trips of {period}")
    trips = spark.read.schema(cleaned_schema(spark)).parquet(cleaned.path(version, "trips"))
    master_trips(trips, period, excluded_dates).write.parquet(masters.path(new, "trips"))
    before, after = (spark.read.parquet(masters.path(v, "trips")) for v in (earlier, new))
    changed_trips(before, after).write.parquet(masters.path(new, "changes"))
    cleaned.commit(version, json.dumps(given))
    masters.commit(new, json.dumps({"corrects": earlier}))
    return daily_changes(before, after, read_changes(spark, store, period))


def read_changes(spark: SparkSession, store: TripStore, period: str) -> DataFrame:
    """The trips that the newest correction of the period removed and added."""
    return spark.read.parquet(VersionedTables(spark, store.master(period)).current_path("changes"))
