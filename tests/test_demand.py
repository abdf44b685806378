"""Demand forecasts against the formula worked out trip by trip, and their error on the test tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marten.operators.demand import forecast_week
from marten.plans import trips as jobs

START = dt.datetime(2025, 3, 31)
HOUR = dt.timedelta(hours=1)


def made_up_trips(seed=3):
    rng = random.Random(seed)
    trips = [(rng.choice([1, 1, 1, 2, 9, None]), START + HOUR * rng.uniform(-600, 300)) for _ in range(900)]
    return trips + [(1, None), (1, START), (1, START - dt.timedelta(microseconds=1)), (2, START + 168 * HOUR)]


def forecast(spark, trips):
    trips = spark.createDataFrame(trips, "zone int, pickup timestamp_ntz")
    zones = spark.createDataFrame([(1,), (2,), (3,), (3,)], "LocationID int")
    return {(r.pickup_locid, r.hour): r for r in forecast_week(trips, zones, "2025-03-31", weeks=2, pattern_weeks=3).collect()}


def test_forecast_by_hand(spark):
    """Also in a time zone whose clocks change in the weeks read."""
    trips = made_up_trips()
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        found = forecast(spark, trips)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert set(found) == {(zone, START + HOUR * h) for zone in (1, 2, 3) for h in range(168)}
    at = [(zone, (pickup - START) // HOUR) for zone, pickup in trips if pickup and zone in (1, 2, 3)]
    past = [(zone, h % 168) for zone, h in at if -336 <= h < 0]
    for (zone, hour), row in found.items():
        h = (hour - START) // HOUR
        own, all_day = past.count((zone, h)), sum(slot == h for _, slot in past)
        weekly = sum(z == zone for z, _ in past) / 2
        assert row.actual_trips == at.count((zone, h)) and row.last_week_trips == at.count((zone, h - 168))
        assert row.forecast_trips == pytest.approx((own + 3 * weekly * all_day / len(past)) / (2 + 3))


def test_later_trips_and_no_trips(spark):
    trips = made_up_trips()
    full, earlier = forecast(spark, trips), forecast(spark, [t for t in trips if t[1] and t[1] < START])
    assert all(earlier[k].forecast_trips == pytest.approx(r.forecast_trips) for k, r in full.items())
    assert {r.forecast_trips for r in forecast(spark, []).values()} == {0.0}


def test_better_than_the_week_before(spark, small_dir):
    error = {c: F.sum(F.pow(F.col(c) - F.col("actual_trips"), 2)).alias(c) for c in ("forecast_trips", "last_week_trips")}
    errors = jobs.trips_demand_forecast(spark, small_dir).agg(*error.values()).first()
    assert errors.forecast_trips < 0.75 * errors.last_week_trips
