"""Streaming variants of the trips job.

``start_clean_stream`` applies the batch cleaning rules to every arriving row
and appends the result to a period-partitioned Parquet store.  The file sink
keeps a log of committed batches next to the data, and the query's checkpoint
records which input files each batch read, so across restarts every input
row is written exactly once; readers of the store see committed batches only.

``start_daily_summary_stream`` maintains the daily revenue, airport trips and
mileage of one period.  The running sums live in Spark's state store (one
row of state per day, however many trips arrive), so a trip arriving late
still counts toward its own day.  Each micro-batch writes the complete
result as a new version and commits it with a marker; a batch that is rerun
after a crash rewrites the same version, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marten.functions.money import exact_sum, is_number
from marten.operators import trips as ops
from marten.plans.storage import VersionedTables, new_run_dir
from marten.plans.trips import DEFAULT_PERIOD, trips_path
from marten.sources import fs
from marten.streaming.sources import stream_raw_trips


def start_clean_stream(raw_stream: DataFrame, store_path: str, checkpoint: str) -> StreamingQuery:
    """Append cleaned trips, partitioned by period, until the input is drained."""
    return (
        ops.clean_trips(raw_stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("period")
        .option("checkpointLocation", checkpoint)
        .option("path", store_path)
        .trigger(availableNow=True)
        .start()
    )


def daily_totals(raw_stream: DataFrame, period: str = DEFAULT_PERIOD, excluded_dates=ops.MASTER_EXCLUDED_DATES) -> DataFrame:
    """Per non-null pickup day of ``period``: exact revenue, airport trips, exact mileage.

    The rows go through the cleaning and master rules first, exactly as the
    batch job does, so the totals equal the single-pass daily summary.
    """
    master = ops.master_trips(ops.clean_trips(raw_stream), period, excluded_dates)
    fee = F.col("airport_fee")
    airport = is_number(fee) & (fee > 0)
    return (
        master.where(F.col("pickup_datetime").isNotNull())
        .groupBy(ops.pickup_day(F.col("pickup_datetime")).alias("pickup_day"))
        .agg(
            exact_sum(F.col("total_amount")).alias("revenue"),
            F.count(F.when(airport, 1)).alias("n_airport"),
            exact_sum(F.col("trip_distance_miles")).alias("daily_mileage"),
        )
        .select(
            "pickup_day",
            "revenue",
            F.when(F.col("n_airport") > 0, F.col("n_airport")).alias("total_airport_trips"),
            "daily_mileage",
        )
    )


def _batch_version(batch_id: int) -> str:
    return f"{batch_id:015d}"


def start_daily_summary_stream(
    raw_stream: DataFrame, out_root: str, checkpoint: str, period: str = DEFAULT_PERIOD
) -> StreamingQuery:
    """Keep the period's daily summary up to date; results go to committed versions under ``out_root``."""
    totals = daily_totals(raw_stream, period)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables = VersionedTables(spark, out_root)
        version = _batch_version(batch_id)
        batch.write.mode("overwrite").parquet(tables.path(version, "daily_summary"))
        if not fs.exists(spark, f"{out_root}/_commits/{version}"):
            tables.commit(version)

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_daily_summary(spark: SparkSession, out_root: str) -> DataFrame:
    tables = VersionedTables(spark, out_root)
    return spark.read.parquet(tables.current_path("daily_summary")).orderBy("pickup_day")


def trips_stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw trips through the cleaning into a fresh period-partitioned store."""
    run = new_run_dir(spark, "trips-stream-clean")
    start_clean_stream(stream_raw_trips(spark, trips_path(data_dir)), f"{run}/cleaned", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/cleaned")


def trips_stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw trips into the running daily summary of the default period."""
    run = new_run_dir(spark, "trips-stream-daily")
    start_daily_summary_stream(
        stream_raw_trips(spark, trips_path(data_dir)), f"{run}/summary", f"{run}/checkpoint"
    ).awaitTermination()
    return read_daily_summary(spark, f"{run}/summary")
