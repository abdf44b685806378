"""Trip files of older layouts, and medians of groups that lie in many parts; all rows are made up."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from marten.operators.medians import exact_medians
from marten.sources.trips import RAW_TRIP_SCHEMA, SchemaMismatch, read_raw_trips, read_trips_of_any_month


@pytest.fixture(scope="module")
def trips(spark, odd_dir):
    return read_raw_trips(spark, f"{odd_dir}/taxi_trips.parquet").limit(500).cache()


def test_layouts_read_as_one_table(spark, trips, tmp_path):
    wide = {"passenger_count": "double", "RatecodeID": "double", "VendorID": "bigint", "PULocationID": "bigint"}
    older = trips.withColumns({c: F.col(c).cast(t) for c, t in wide.items()}).drop("cbd_congestion_fee").withColumnRenamed("Airport_fee", "airport_fee")
    older.write.parquet(f"{tmp_path}/old")
    trips.write.parquet(f"{tmp_path}/new")
    out = read_trips_of_any_month(spark, str(tmp_path))
    assert out.schema.simpleString() == RAW_TRIP_SCHEMA.simpleString()
    expected = trips.unionByName(trips.withColumn("cbd_congestion_fee", F.lit(None).cast("double")))
    assert sorted(map(str, out.collect())) == sorted(map(str, expected.collect()))


def test_what_no_layout_explains_fails(spark, trips, tmp_path):
    for name, changed in {
        "missing": trips.drop("tip_amount"), "unknown": trips.withColumn("tip", F.lit(1)), "type": trips.withColumn("tpep_pickup_datetime", F.lit("2020")),
    }.items():
        changed.write.parquet(f"{tmp_path}/{name}")
        with pytest.raises(SchemaMismatch):
            read_trips_of_any_month(spark, f"{tmp_path}/{name}")
    for name, value in {"half": F.lit(1.5), "nan": F.lit(float("nan")), "wide": F.lit(2**40)}.items():
        trips.withColumn("VendorID", value).write.parquet(f"{tmp_path}/{name}")
        with pytest.raises(Exception, match="VendorID is not of type int"):
            read_trips_of_any_month(spark, f"{tmp_path}/{name}").collect()


def test_medians_like_a_plain_sort(spark):
    rng = random.Random(4)
    groups = {g: [rng.choice([rng.random() * 10, 1.0, 2.0, -3.5]) for _ in range(size)] for g, size in enumerate([1, 2, 3, 4, 10, 501, 6_000])}
    rows = [(g, "x", v) for g, values in groups.items() for v in values] + [(0, "x", None), (99, "x", None)]
    df = spark.createDataFrame(rows, "g int, h string, v double").repartition(5)
    got = {r.g: r.m for r in exact_medians(df, ["g", "h"], "v", "m").collect()}
    assert got == {g: statistics.median(values) for g, values in groups.items()}
