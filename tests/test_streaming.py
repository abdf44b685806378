"""Streaming jobs: arrival in several files, in shuffled order, across a restart, equal the batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marten.plans import charts as chart_jobs
from marten.plans import charts_sql
from marten.plans import trips as trip_jobs
from marten.plans import trips_sql
from marten.plans.storage import new_run_dir
from marten.sources.charts import read_raw_charts
from marten.sources.trips import read_raw_trips
from marten.streaming import charts as chart_stream
from marten.streaming import trips as trip_stream
from marten.streaming.sources import stream_raw_charts, stream_raw_trips
from tests.oracle import assert_same

PIECES = 4


def split_into_files(df, folder: str, pieces: int = PIECES) -> list[str]:
    """Write the rows as ``pieces`` files in shuffled order; returns their folders (to land one by one)."""
    shuffled = df.withColumn("_piece", (F.xxhash64(*df.columns) % pieces + pieces) % pieces)
    paths = []
    for p in range(pieces):
        path = f"{folder}/piece={p}"
        shuffled.where(F.col("_piece") == p).drop("_piece").orderBy(F.rand(7)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def land(spark, source: str, landing: str, name: str) -> None:
    """Copy one staged piece into the watched folder as a single new file."""
    spark.read.parquet(source).coalesce(1).write.mode("overwrite").parquet(f"{landing}-staging/{name}")
    from marten.sources import fs

    files = [p for p, *_ in fs.list_data_files(spark, f"{landing}-staging/{name}")]
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(files[0])
    dst = jvm.org.apache.hadoop.fs.Path(f"{landing}/{name}.parquet")
    hfs = dst.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    hfs.mkdirs(dst.getParent())
    assert hfs.rename(src, dst)


@pytest.fixture(scope="module")
def trip_pieces(spark, odd_dir):
    run = new_run_dir(spark, "test-stream-trips")
    return run, split_into_files(read_raw_trips(spark, trip_jobs.trips_path(odd_dir)), f"{run}/pieces")


def test_clean_stream_survives_restart(spark, odd_dir, trip_pieces):
    run, pieces = trip_pieces
    landing, out, ck = f"{run}/landing-clean", f"{run}/cleaned", f"{run}/ck-clean"
    for i, piece in enumerate(pieces[:2]):
        land(spark, piece, landing, f"part{i}")
    trip_stream.start_clean_stream(stream_raw_trips(spark, landing, 1), out, ck).awaitTermination()
    for i, piece in enumerate(pieces[2:], start=2):
        land(spark, piece, landing, f"part{i}")
    # restart from the same checkpoint: already-read files are not read again
    trip_stream.start_clean_stream(stream_raw_trips(spark, landing, 1), out, ck).awaitTermination()
    cleaned = spark.read.parquet(out).select(*trip_jobs.RAW_TRIP_SCHEMA.fieldNames(), "period")
    assert_same(cleaned, odd_dir, trips_sql.CLEANED_TRIPS_SQL)


def test_daily_summary_stream_counts_late_rows(spark, odd_dir, trip_pieces):
    run, pieces = trip_pieces
    landing, out, ck = f"{run}/landing-daily", f"{run}/summary", f"{run}/ck-daily"
    for i, piece in enumerate(pieces[:3]):
        land(spark, piece, landing, f"part{i}")
    trip_stream.start_daily_summary_stream(stream_raw_trips(spark, landing, 1), out, ck).awaitTermination()
    land(spark, pieces[3], landing, "part3")
    trip_stream.start_daily_summary_stream(stream_raw_trips(spark, landing, 1), out, ck).awaitTermination()
    assert_same(trip_stream.read_daily_summary(spark, out), odd_dir, trips_sql.DAILY_SUMMARY_ONE_PASS_SQL,
                ordered=True)


def test_chart_dedupe_stream_lets_late_lines_win(spark, odd_dir):
    run = new_run_dir(spark, "test-stream-charts")
    raw = read_raw_charts(spark, chart_jobs.charts_path(odd_dir))
    # the later half of the export arrives first, so repeats of earlier lines arrive before them
    late_first = [
        raw.where(F.col("line_no") > F.lit(raw.agg(F.percentile_approx("line_no", 0.5)).first()[0])),
        raw.where(F.col("line_no") <= F.lit(raw.agg(F.percentile_approx("line_no", 0.5)).first()[0])),
    ]
    landing, out, ck = f"{run}/landing", f"{run}/deduped", f"{run}/ck"
    for i, part in enumerate(late_first):
        part.coalesce(1).write.parquet(f"{run}/staged/{i}")
        land(spark, f"{run}/staged/{i}", landing, f"part{i}")
        chart_stream.start_dedupe_stream(stream_raw_charts(spark, landing, 1), out, ck).awaitTermination()
    assert_same(chart_stream.read_deduped(spark, out), odd_dir, charts_sql.STREAM_DEDUPED_LINES_SQL)
