"""The trips job on the odd tables (nulls, NaN, repeats, stray dates) against SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marten.operators import trips as ops
from marten.plans import trips as jobs
from marten.plans import trips_sql as sql
from marten.plans.storage import new_run_dir
from marten.sources.trips import read_raw_trips, read_zones
from tests.oracle import assert_same

PERIOD = "2025_07"


@pytest.fixture(scope="module")
def store(spark, odd_dir):
    """Run the whole trips job once; every stage's table stays in the store."""
    s = jobs.TripStore(new_run_dir(spark, "test-trips"))
    jobs.run_trips(spark, read_raw_trips(spark, jobs.trips_path(odd_dir)), s, PERIOD)
    return s


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    return read_raw_trips(spark, jobs.trips_path(odd_dir))


def test_scan_keeps_every_row(raw, odd_dir):
    assert_same(raw, odd_dir, sql.SCAN_TRIPS_SQL)


def test_cleaned_store_holds_cleaned_rows(spark, store, odd_dir):
    cleaned = jobs.read_cleaned(spark, store).select(*[c for c in jobs.RAW_TRIP_SCHEMA.fieldNames()], "period")
    assert_same(cleaned, odd_dir, sql.CLEANED_TRIPS_SQL)


def test_clean_stats(raw, odd_dir):
    assert_same(ops.clean_stats(raw), odd_dir, sql.CLEANING_REMOVALS_SQL)


def test_source_periods(raw, odd_dir):
    assert_same(ops.source_periods(raw), odd_dir, sql.SOURCE_PERIODS_SQL)


def test_payment_code_counts(raw, odd_dir):
    assert_same(ops.recode_payment_counts(raw), odd_dir, sql.PAYMENT_CODE_COUNTS_SQL)


def test_zone_orphans(spark, raw, odd_dir):
    zones = read_zones(spark, jobs.zones_path(odd_dir))
    assert_same(ops.location_orphans(raw, zones), odd_dir, sql.ZONE_ORPHANS_SQL)


def test_master_table(spark, store, odd_dir):
    assert_same(jobs.read_master(spark, store, PERIOD), odd_dir, sql.MASTER_TRIPS_SQL)


def test_master_creation_fails_when_present(spark, store):
    with pytest.raises(Exception):
        jobs.create_master(spark, store, PERIOD)


def test_master_in_month(spark, store, odd_dir):
    master = jobs.read_master(spark, store, PERIOD)
    assert_same(ops.keep_period_month(master, PERIOD), odd_dir, sql.MASTER_IN_MONTH_SQL)


@pytest.mark.parametrize(
    "mart,statement",
    [
        ("trip_amount", sql.TRIP_AMOUNT_MART_SQL),
        ("airport_trips", sql.AIRPORT_TRIPS_MART_SQL),
        ("trip_mileage", sql.TRIP_MILEAGE_MART_SQL),
        ("payment_types", sql.PAYMENT_TYPES_MART_SQL),
        ("trip_charges", sql.TRIP_CHARGES_MART_SQL),
    ],
)
def test_marts(spark, store, odd_dir, mart, statement):
    assert_same(jobs.read_mart(spark, store, mart, PERIOD), odd_dir, statement)


def test_mart_row_counts(spark, store, odd_dir):
    assert_same(jobs.write_marts(spark, store, PERIOD), odd_dir, sql.MART_ROW_COUNTS_SQL)


def test_daily_rollups(spark, store, odd_dir):
    assert_same(ops.daily_revenue(jobs.read_mart(spark, store, "trip_amount", PERIOD)), odd_dir,
                sql.DAILY_REVENUE_SQL, ordered=True)
    assert_same(ops.daily_airport_trips(jobs.read_mart(spark, store, "airport_trips", PERIOD)), odd_dir,
                sql.DAILY_AIRPORT_TRIPS_SQL, ordered=True)
    assert_same(ops.daily_mileage(jobs.read_mart(spark, store, "trip_mileage", PERIOD)), odd_dir,
                sql.DAILY_MILEAGE_SQL, ordered=True)
    assert_same(ops.daily_revenue_by_payment_type(jobs.read_mart(spark, store, "payment_types", PERIOD)),
                odd_dir, sql.DAILY_REVENUE_BY_PAYMENT_SQL, ordered=True)


def test_daily_summary_full_outer(spark, store, odd_dir):
    summary = jobs.read_daily_summary(spark, store, PERIOD)
    n = assert_same(summary, odd_dir, sql.DAILY_SUMMARY_SQL)
    days = [r["pickup_day"] for r in summary.collect()]
    dated = [d for d in days if d is not None]
    assert dated == sorted(dated) and days[: len(dated)] == dated
    assert n >= len(dated)


def test_single_pass_equals_full_outer_on_dated_rows(spark, store, odd_dir):
    master = jobs.read_master(spark, store, PERIOD)
    one = ops.daily_summary_single_pass(master)
    assert_same(one, odd_dir, sql.DAILY_SUMMARY_ONE_PASS_SQL, ordered=True)
    faithful = jobs.read_daily_summary(spark, store, PERIOD).where(F.col("pickup_day").isNotNull())
    assert one.exceptAll(faithful).count() == 0 and faithful.exceptAll(one).count() == 0


def test_daily_zone_revenue(spark, store, odd_dir):
    zones = read_zones(spark, jobs.zones_path(odd_dir))
    out = ops.daily_zone_revenue(jobs.read_master(spark, store, PERIOD), zones)
    assert_same(out, odd_dir, sql.DAILY_ZONE_REVENUE_SQL, ordered=True)


def test_zone_flows(spark, store, odd_dir):
    zones = read_zones(spark, jobs.zones_path(odd_dir))
    assert_same(ops.zone_flows(jobs.read_master(spark, store, PERIOD), zones), odd_dir, sql.ZONE_FLOWS_SQL)


def test_plausible_mileage(spark, store, odd_dir):
    judged = ops.judged_trips(jobs.read_master(spark, store, PERIOD))
    assert_same(ops.plausible_mileage(judged), odd_dir, sql.PLAUSIBLE_MILEAGE_SQL)
