"""The trips job: raw monthly files -> cleaned store -> master table -> marts -> daily summary.

Each stage reads what the previous stage wrote, so a stage can be rerun on
its own and a failure stops the later stages.  Layout under a store root:

    cleaned/                             cleaned trips: versions, partitioned by period
    master_trips_<yyyy_MM>/              master table of a period (created once, replaced by corrections alone)
    marts/<mart>/period=<yyyy_MM>/       the five subject marts
    implausible_trips/period=<yyyy_MM>/  trips set aside for their times and distance, with the reason
    daily_summary/period=<yyyy_MM>/      the combined daily rollup

The ``(spark, data_dir)`` functions at the end run one job or query over the
tables of ``data_dir`` (``taxi_trips.parquet``, ``taxi_zones.parquet``) and
write into a fresh run folder of the session's work area.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marten.operators import trips as ops
from marten.operators.demand import forecast_week
from marten.operators.profile import column_profile
from marten.plans.storage import VersionedTables, new_run_dir
from marten.sources.files import file_schemas, landing_manifest, schema_report
from marten.sources.trips import RAW_TRIP_SCHEMA, read_raw_trips, read_zones

TRIPS_TABLE = "taxi_trips.parquet"
ZONES_TABLE = "taxi_zones.parquet"

# The period the master, marts and summary are built for by default.
DEFAULT_PERIOD = "2025_07"

# The first day of the week whose demand is forecast by default.
FORECAST_START = "2025-07-25"


def trips_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{TRIPS_TABLE}"


def zones_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{ZONES_TABLE}"


class TripStore:
    """Paths of the trips job's tables under one root folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def cleaned(self) -> str:
        return f"{self.root}/cleaned"

    def master(self, period: str) -> str:
        return f"{self.root}/master_trips_{period}"

    def mart(self, name: str, period: str) -> str:
        return f"{self.root}/marts/{name}/period={period}"

    def implausible(self, period: str) -> str:
        return f"{self.root}/implausible_trips/period={period}"

    def summary(self, period: str) -> str:
        return f"{self.root}/daily_summary/period={period}"


def write_cleaned(raw: DataFrame, store: TripStore, periods: list[str] | None = None) -> None:
    """Clean ``raw`` and replace every period that it has rows of, all at once.

    The rows go to a new version, partitioned by period, and one marker file
    commits it together with the names of its periods.  So a run that stops,
    even while it commits, leaves the stored periods as they were, and a
    period of which cleaning drops every row ends up empty.
    """
    versions = VersionedTables(raw.sparkSession, store.cleaned)
    version, given = stage_cleaned(raw, versions, periods)
    versions.commit(version, json.dumps(given))


def stage_cleaned(raw: DataFrame, versions: VersionedTables, periods: list[str] | None = None) -> tuple[str, list[str | None]]:
    """Write the cleaned rows as a version that is still to be committed; returns it and the periods of ``raw``."""
    given = raw.select(ops.period_of(F.col("source_file")).alias("period")).distinct()
    cleaned = ops.clean_trips(raw)
    if periods:
        given, cleaned = (df.where(F.col("period").isin(list(periods))) for df in (given, cleaned))
    version = versions.begin()
    cleaned.write.partitionBy("period").parquet(versions.path(version, "trips"))
    return version, [r.period for r in given.collect()]


def cleaned_schema(spark: SparkSession) -> T.StructType:
    return ops.clean_trips(spark.createDataFrame([], RAW_TRIP_SCHEMA)).schema


def read_cleaned(spark: SparkSession, store: TripStore) -> DataFrame:
    """The stored trips: of each period what the newest committed run that had it left."""
    versions = VersionedTables(spark, store.cleaned)
    newest = {period: version for version in versions.committed() for period in json.loads(versions.note(version))}
    schema = cleaned_schema(spark)
    stored = spark.createDataFrame([], schema)
    for version in sorted(set(newest.values())):
        own = [period for period, at in newest.items() if at == version]
        kept = F.col("period").isin([p for p in own if p]) | (F.col("period").isNull() & F.lit(None in own))
        stored = stored.unionByName(spark.read.schema(schema).parquet(versions.path(version, "trips")).where(kept))
    return stored


def create_master(
    spark: SparkSession, store: TripStore, period: str, excluded_dates=ops.MASTER_EXCLUDED_DATES
) -> DataFrame:
    """Write the master table of ``period``; fails if a finished one exists, while a stopped build doesn't count."""
    versions = VersionedTables(spark, store.master(period))
    if versions.committed():
        raise FileExistsError(f"the master table of {period} exists already")
    version = versions.begin()
    ops.master_trips(read_cleaned(spark, store), period, excluded_dates).write.parquet(versions.path(version, "trips"))
    versions.commit(version)
    return read_master(spark, store, period)


def read_master(spark: SparkSession, store: TripStore, period: str) -> DataFrame:
    return spark.read.parquet(VersionedTables(spark, store.master(period)).current_path("trips"))


def write_marts(spark: SparkSession, store: TripStore, period: str) -> DataFrame:
    """Write the five marts of the period (replacing earlier ones) and report their row counts.

    Each mart reads only its own columns of the master table; the counts are
    taken from the written files.
    """
    master = read_master(spark, store, period)
    counts = []
    for name, build in ops.MARTS.items():
        build(master).write.mode("overwrite").parquet(store.mart(name, period))
        counts.append((name, spark.read.parquet(store.mart(name, period)).count()))
    return spark.createDataFrame(counts, "mart_name string, row_count bigint")


def read_mart(spark: SparkSession, store: TripStore, name: str, period: str) -> DataFrame:
    return spark.read.parquet(store.mart(name, period))


def write_daily_summary(spark: SparkSession, store: TripStore, period: str) -> DataFrame:
    """Combine the three daily rollups of the marts and store the result."""
    revenue = ops.daily_revenue(read_mart(spark, store, "trip_amount", period))
    airport = ops.daily_airport_trips(read_mart(spark, store, "airport_trips", period))
    mileage = ops.daily_mileage(read_mart(spark, store, "trip_mileage", period))
    ops.combine_daily(revenue, airport, mileage).write.mode("overwrite").parquet(store.summary(period))
    return read_daily_summary(spark, store, period)


def read_daily_summary(spark: SparkSession, store: TripStore, period: str) -> DataFrame:
    return spark.read.parquet(store.summary(period)).orderBy(F.col("pickup_day").asc_nulls_last())


def run_trips(
    spark: SparkSession,
    raw: DataFrame,
    store: TripStore,
    period: str = DEFAULT_PERIOD,
    excluded_dates=ops.MASTER_EXCLUDED_DATES,
) -> DataFrame:
    """Clean every period, then build the master, marts and daily summary of ``period``."""
    write_cleaned(raw, store)
    create_master(spark, store, period, excluded_dates)
    write_marts(spark, store, period)
    return write_daily_summary(spark, store, period)


def _fresh_store(spark: SparkSession) -> TripStore:
    return TripStore(new_run_dir(spark, "trips"))


def _master_store(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> TripStore:
    store = _fresh_store(spark)
    write_cleaned(read_raw_trips(spark, trips_path(data_dir)), store)
    create_master(spark, store, period)
    return store


def _marts_store(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> TripStore:
    store = _master_store(spark, data_dir, period)
    write_marts(spark, store, period)
    return store


# Queries over the tables of a data folder -----------------------------------


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with the declared schema; fails on a missing or retyped column."""
    return read_raw_trips(spark, trips_path(data_dir))


def trips_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected vs actual raw trip columns (reads file footers only)."""
    return schema_report(spark, file_schemas(spark, trips_path(data_dir)), RAW_TRIP_SCHEMA)


def trips_landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw trip file: name, bytes, records, non-empty; fails when no file landed."""
    return landing_manifest(spark, trips_path(data_dir))


def source_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.source_periods(scan_trips(spark, data_dir))


def trips_clean_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_stats(scan_trips(spark, data_dir))


def recode_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.recode_payment_counts(scan_trips(spark, data_dir))


def trips_location_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.location_orphans(scan_trips(spark, data_dir), read_zones(spark, zones_path(data_dir)))


def trips_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every monthly file into a period-partitioned store and read it back."""
    store = _fresh_store(spark)
    write_cleaned(scan_trips(spark, data_dir), store)
    return read_cleaned(spark, store)


def trips_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_master(spark, _master_store(spark, data_dir), DEFAULT_PERIOD)


def trips_keep_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.keep_period_month(trips_master(spark, data_dir), DEFAULT_PERIOD)


def master_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(trips_master(spark, data_dir))


def trips_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _master_store(spark, data_dir)
    return write_marts(spark, store, DEFAULT_PERIOD)


def _mart(name: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return read_mart(spark, _marts_store(spark, data_dir), name, DEFAULT_PERIOD)

    return query


mart_trip_amount = _mart("trip_amount")
mart_airport_trips = _mart("airport_trips")
mart_trip_mileage = _mart("trip_mileage")
mart_payment_types = _mart("payment_types")
mart_trip_charges = _mart("trip_charges")


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_revenue(mart_trip_amount(spark, data_dir))


def daily_airport_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_airport_trips(mart_airport_trips(spark, data_dir))


def daily_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_mileage(mart_trip_mileage(spark, data_dir))


def daily_revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_revenue_by_payment_type(mart_payment_types(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _marts_store(spark, data_dir)
    return write_daily_summary(spark, store, DEFAULT_PERIOD)


def daily_summary_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_summary_single_pass(trips_master(spark, data_dir))


def trips_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job from the raw files to the daily summary, intermediates left in the run folder."""
    return run_trips(spark, scan_trips(spark, data_dir), _fresh_store(spark))


def stored_period_counts(spark: SparkSession, store: TripStore) -> DataFrame:
    """Rows stored per period in the cleaned store."""
    return read_cleaned(spark, store).groupBy("period").agg(F.count(F.lit(1)).alias("cleaned_rows"))


def trips_daily_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup day and pickup zone of the default period: trips and exact revenue, with zone names."""
    zones = read_zones(spark, zones_path(data_dir))
    master = read_master(spark, _master_store(spark, data_dir), DEFAULT_PERIOD)
    return ops.daily_zone_revenue(master, zones)


def trips_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between every pair of zones in the default period, with revenue and median distance and duration."""
    master = read_master(spark, _master_store(spark, data_dir), DEFAULT_PERIOD)
    return ops.zone_flows(master, read_zones(spark, zones_path(data_dir)))


def trips_plausible_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mileage of the default period with and without implausible trips, which go to a quarantine table."""
    store = _master_store(spark, data_dir)
    judged = ops.judged_trips(read_master(spark, store, DEFAULT_PERIOD))
    judged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(store.implausible(DEFAULT_PERIOD))
    return ops.plausible_mileage(judged)


def trips_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips expected, and made, in every zone and hour of the last week of July, from the weeks before."""
    trips = ops.clean_trips(scan_trips(spark, data_dir)).select(F.col("PULocationID").alias("zone"), F.col("tpep_pickup_datetime").alias("pickup"))
    return forecast_week(trips, read_zones(spark, zones_path(data_dir)), FORECAST_START)
