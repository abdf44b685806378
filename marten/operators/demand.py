"""Forecasts how many trips start in every zone and hour of a coming week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEK = 7 * 24
#: Weeks of history that a forecast looks back on.
HISTORY_WEEKS = 7
#: How many weeks of its own an hour of a zone needs to count as much as the pattern of all zones.
PATTERN_WEEKS = 8


def hours_from(start: str, ts: Column) -> Column:
    """Full wall-clock hours from midnight of the day `start` to the timestamp, whatever the session's time zone."""
    return F.datediff(F.to_date(ts), F.lit(start).cast("date")) * 24 + F.hour(ts)


def forecast_week(trips: DataFrame, zones: DataFrame, start: str, weeks: int = HISTORY_WEEKS, pattern_weeks: float = PATTERN_WEEKS) -> DataFrame:
    """(pickup_locid, hour, forecast_trips, actual_trips, last_week_trips) for each zone and hour of the week from `start` on.

    trips: (zone, pickup), one row each; those without a pickup time or of zones that `zones` lacks don't count.
    An hour's forecast is the mean of the same hour of the week over the `weeks` before, drawn towards what
    the zone's share of all trips and the weekly pattern of all zones together suggest: most zones have too few
    trips for a pattern of their own. Only trips before `start` bear on it.
    """
    at = F.col("at")
    counted = trips.withColumn("at", hours_from(start, F.col("pickup"))).where(at.between(-weeks * WEEK, WEEK - 1))
    counted = counted.groupBy("zone", F.pmod("at", F.lit(WEEK)).alias("slot")).agg(
        F.count_if(at >= 0).alias("actual_trips"), F.count_if(at.between(-WEEK, -1)).alias("last_week_trips"), F.count_if(at < 0).alias("past"),
    )
    first = F.to_timestamp_ntz(F.lit(f"{start} 00:00:00"))
    hours = F.sequence(first, first + F.expr(f"INTERVAL '{WEEK - 1}' HOUR"), F.expr("INTERVAL '1' HOUR"))
    week = zones.select(F.col("LocationID").alias("zone")).distinct().withColumn("hour", F.explode(hours))
    week = week.withColumn("slot", hours_from(start, F.col("hour"))).join(counted, ["zone", "slot"], "left").fillna(0)
    # one row for each hour of the week
    pattern = week.groupBy("slot").agg(F.sum("past").alias("of_all"))
    pattern = pattern.select("slot", F.try_divide("of_all", F.sum("of_all").over(Window.partitionBy(F.lit(0)))).alias("share"))
    suggested = F.sum("past").over(Window.partitionBy("zone")) / weeks * F.coalesce("share", F.lit(0.0))
    return week.join(pattern, "slot").select(
        F.col("zone").alias("pickup_locid"), "hour", ((F.col("past") + pattern_weeks * suggested) / (weeks + pattern_weeks)).alias("forecast_trips"),
        "actual_trips", "last_week_trips",
    )
