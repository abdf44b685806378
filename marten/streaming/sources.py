"""Stream readers for the raw inputs.

Spark's file stream source watches a folder (or a glob) and picks up every
new file exactly once, recording what it has read in the query's checkpoint.
A path naming a single file is watched as a one-file glob, so the same call
works for a landing folder that keeps receiving monthly files and for one
stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marten.sources import fs
from marten.sources.charts import RAW_CHART_SCHEMA
from marten.sources.trips import RAW_TRIP_SCHEMA


def watch_path(spark: SparkSession, path: str) -> str:
    """A folder stays as it is; a single file becomes a glob that matches only it."""
    path = path.rstrip("/")
    if fs.is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_parquet(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(watch_path(spark, path))


def stream_raw_trips(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_parquet(spark, path, RAW_TRIP_SCHEMA, max_files_per_trigger)


def stream_raw_charts(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_parquet(spark, path, RAW_CHART_SCHEMA, max_files_per_trigger)
