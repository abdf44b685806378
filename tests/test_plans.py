"""Physical plans: filters and columns reach the scans, years prune partitions, no all-pairs joins."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marten.operators import charts as chart_ops
from marten.operators import dedupe as dd
from marten.operators import quality as dq
from marten.operators import reports as rp
from marten.operators import trips as ops
from marten.plans import charts as chart_jobs
from marten.plans import trips as trip_jobs
from marten.plans.storage import new_run_dir
from marten.sources.charts import read_raw_charts
from marten.sources.trips import read_raw_trips


def plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    store = chart_jobs.ChartStore(spark, new_run_dir(spark, "test-plans"))
    chart_jobs.run_normalize(spark, chart_jobs.scan_charts(spark, small_dir), store)
    chart_jobs.run_load(spark, store)
    return store


def test_trip_cleaning_pushes_filters_and_prunes_columns(spark, small_dir):
    raw = read_raw_trips(spark, trip_jobs.trips_path(small_dir))
    p = plan(ops.daily_revenue(ops.mart_trip_amount(ops.master_trips(ops.clean_trips(raw), "2025_07"))))
    pushed = [line for line in p.splitlines() if line.startswith("PushedFilters")][0]
    for f in ("IsNotNull(fare_amount)", "GreaterThanOrEqual(fare_amount,0.0)", "GreaterThan(trip_distance,0.1)"):
        assert f in pushed
    read_schema = [line for line in p.splitlines() if line.startswith("ReadSchema")][0]
    assert "total_amount" in read_schema and "tip_amount" not in read_schema and "VendorID" not in read_schema
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_year_report_reads_one_partition(spark, loaded):
    fact, tracks, artists, _ = chart_jobs._report_inputs(spark, loaded)
    p = plan(rp.top_tracks_year(fact, tracks, artists, 2021))
    assert "PartitionFilters: [isnotnull(chart_year" in p and "(chart_year#" in p
    assert "TakeOrderedAndProject" in p


def test_snapshot_prunes_by_year_and_pushes_date_and_region(spark, loaded):
    fact, tracks, artists, regions = chart_jobs._report_inputs(spark, loaded)
    p = plan(rp.chart_snapshot(fact, tracks, artists, regions, dt.date(2021, 12, 7), 3))
    assert "EqualTo(chart_date,2021-12-07)" in p and "EqualTo(region_id,3)" in p
    assert "PartitionFilters: [isnotnull(chart_year" in p


def test_dedupe_is_one_aggregation_with_partial_combine(spark, loaded):
    fact = chart_jobs.read_fact_normalized(spark, loaded)
    p = plan(dd.dedupe_fact(fact))
    assert p.count("HashAggregate") + p.count("ObjectHashAggregate") + p.count("SortAggregate") >= 2
    assert "Window" not in p


def test_small_dimensions_are_broadcast(spark, loaded):
    clean = spark.read.parquet(loaded.clean)
    dims = {n: chart_jobs.read_dimension(spark, loaded, n) for n in chart_jobs.DIMENSIONS}
    from marten.operators.joins import lookup

    joined = lookup(clean, dims["artists"], ["artist_name"])
    p = plan(joined)
    assert "BroadcastHashJoin" in p and "CartesianProduct" not in p


def test_top_k_per_year_never_ranks_a_year_in_one_window(spark, loaded):
    fact, tracks, artists, _ = chart_jobs._report_inputs(spark, loaded)
    p = plan(rp.top_tracks_every_year(fact, tracks, artists))
    # the first window is partitioned by (year, bucket); the second sees at most buckets * k rows per year
    assert p.count("Window ") >= 2 or p.count("Window") >= 2
    assert "_b" in p


def test_daily_rollups_combine_before_the_shuffle(spark, small_dir):
    raw = read_raw_trips(spark, trip_jobs.trips_path(small_dir))
    master = ops.master_trips(ops.clean_trips(raw), "2025_07")
    p = plan(ops.daily_summary_single_pass(master))
    assert "partial_sum" in p and "partial_count" in p
    assert F is not None


def test_chart_filter_reaches_the_scan(spark, small_dir):
    raw = read_raw_charts(spark, chart_jobs.charts_path(small_dir))
    assert "StringContains(chart,top200)" in plan(chart_ops.clean_charts(raw))


def test_spot_check_does_not_shuffle_the_fact(spark, loaded):
    fact = chart_jobs.loaded_table(spark, loaded, "chart_entries")
    clean = chart_jobs.loaded_table(spark, loaded, "chart_entries_clean")
    p = plan(dq.spot_check(clean, fact, "entry_id", dd.ENTRY_KEY, "streams"))
    assert "hashpartitioning(artist_id" not in p and "hashpartitioning(track_id" not in p
