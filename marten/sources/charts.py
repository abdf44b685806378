"""Reader for the raw daily music-chart export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marten.sources.csv_records import read_csv_records
from marten.sources.trips import read_checked

# Declared schema of the raw chart export, in file column order.  line_no is
# the line's position in the export and carries file order.
RAW_CHART_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("rank", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("chart", T.StringType()),
        T.StructField("trend", T.StringType()),
        T.StructField("streams", T.DoubleType()),
    ]
)


def read_raw_charts(spark: SparkSession, path: str) -> DataFrame:
    """Raw chart lines with the 10 declared columns, values untouched."""
    return read_checked(spark, path, RAW_CHART_SCHEMA)


def read_chart_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw chart lines from the CSV export, one file or several, numbered in file order."""
    return read_csv_records(spark, path, T.StructType(RAW_CHART_SCHEMA.fields[1:]))
