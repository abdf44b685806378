"""Streaming deduplication of chart lines.

Every arriving line is cleaned as in the batch job (top200 charts only) and
reduced per natural key (artist, track, region, position, date; a null part
is one value) to the line with the most streams, ties to the smallest
line_no.  That choice is a maximum over (streams, -line_no), an associative
aggregate: Spark keeps one row of state per key and emits the keys a batch
changed.  Each batch's changes are written under their batch id (a rerun of
the batch overwrites its own folder), and reading the result takes the same
maximum over all written changes, so a line that arrives late still replaces
an earlier kept one and a restart neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marten.operators.charts import clean_charts
from marten.plans.charts import charts_path
from marten.plans.storage import new_run_dir
from marten.streaming.sources import stream_raw_charts

NATURAL_KEY = ["artist_name", "track_name", "country_name", "chart_position", "chart_date"]
OUTPUT_COLUMNS = ["line_no", *NATURAL_KEY, "streams"]


def best_per_key(lines: DataFrame) -> DataFrame:
    """One row per natural key: most streams, then smallest line_no (works on batches and streams)."""
    best = lines.groupBy(*NATURAL_KEY).agg(
        F.max(F.struct(F.col("streams"), (-F.col("line_no")).alias("neg_line"))).alias("best")
    )
    return best.select(
        (-F.col("best.neg_line")).alias("line_no"), *NATURAL_KEY, F.col("best.streams").alias("streams")
    )


def start_dedupe_stream(raw_stream: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    changed = best_per_key(clean_charts(raw_stream))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return (
        changed.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_deduped(spark: SparkSession, out_path: str) -> DataFrame:
    """The kept line per key over every batch written so far."""
    return best_per_key(spark.read.parquet(out_path).drop("batch_id")).select(*OUTPUT_COLUMNS)


def charts_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw chart export through cleaning and per-key deduplication."""
    run = new_run_dir(spark, "charts-stream-dedupe")
    start_dedupe_stream(
        stream_raw_charts(spark, charts_path(data_dir)), f"{run}/deduped", f"{run}/checkpoint"
    ).awaitTermination()
    return read_deduped(spark, f"{run}/deduped")
