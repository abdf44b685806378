"""Trip operators: cleaning, recoding, master table, subject marts and daily rollups.

Every function takes and returns DataFrames and stays inside built-in Spark
expressions, so Catalyst can push filters and column pruning down to the
parquet scan and whole-stage codegen covers the row work.  The only shuffles
are the daily groupings, which aggregate map-side first (partial aggregation)
and leave at most one row per day and task to exchange, so the hot pickup
zone or vendor never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marten.functions.money import exact_sum, is_number
from marten.operators.medians import exact_medians

# Payment codes of the trip record and their labels.
PAYMENT_LABELS = {
    0: "FlexFare trip",
    1: "Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Void",
}

# Pickup dates that the master table drops (meter clock errors and a stray
# day of the previous month).
MASTER_EXCLUDED_DATES = ("2009-01-01", "2025-06-30")

# Raw name -> master name; columns not listed keep their names.
MASTER_RENAMES = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "trip_distance": "trip_distance_miles",
    "VendorID": "vendorid",
    "RatecodeID": "ratecodeid",
    "PULocationID": "pickup_locid",
    "DOLocationID": "dropoff_locid",
    "Airport_fee": "airport_fee",
}

MASTER_COLUMNS = [
    "vendorid", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance_miles",
    "ratecodeid", "store_and_fwd_flag", "pickup_locid", "dropoff_locid", "payment_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "congestion_surcharge", "airport_fee", "cbd_congestion_fee",
]


def period_of(source_file: Column) -> Column:
    """yellow_tripdata_2025-07.parquet -> 2025_07.

    The third underscore-separated part of the file name, without the
    .parquet suffix, with its hyphen replaced by an underscore; null when the
    name has fewer than three parts.  Plain string functions, no regular
    expression, since it runs on every trip row.
    """
    underscores = F.length(source_file) - F.length(F.replace(source_file, F.lit("_"), F.lit("")))
    third = F.substring_index(F.substring_index(source_file, "_", 3), "_", -1)
    bare = F.when(third.endswith(".parquet"), third.substr(F.lit(1), F.length(third) - F.lit(8))).otherwise(third)
    return F.when(underscores >= 2, F.translate(bare, "-", "_"))


def payment_label(code: Column) -> Column:
    """Payment code -> label; unknown codes become their decimal digits, null stays null."""
    expr = F.when(code.isNull(), F.lit(None).cast("string"))
    for k, v in PAYMENT_LABELS.items():
        expr = expr.when(code == F.lit(k), F.lit(v))
    return expr.otherwise(code.cast("string"))


def keep_condition() -> Column:
    """Row filter of the cleaning: fare a number >= 0 and distance a number > 0.1."""
    fare, dist = F.col("fare_amount"), F.col("trip_distance")
    return is_number(fare) & (fare >= 0) & is_number(dist) & (dist > F.lit(0.1))


def clean_trips(raw: DataFrame) -> DataFrame:
    """Drop negative/missing fares and trips of 0.1 mile or less; add the period label."""
    return raw.where(keep_condition()).withColumn("period", period_of(F.col("source_file")))


def clean_stats(raw: DataFrame) -> DataFrame:
    """Per period: raw rows, rows removed by the fare rule, then by the distance rule, and kept rows."""
    fare, dist = F.col("fare_amount"), F.col("trip_distance")
    fare_bad = ~(is_number(fare) & (fare >= 0))
    dist_bad = ~(is_number(dist) & (dist > F.lit(0.1)))
    out = (
        raw.select(period_of(F.col("source_file")).alias("period"), fare_bad.alias("fb"), dist_bad.alias("db"))
        .groupBy("period")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count(F.when(F.col("fb"), 1)).alias("fare_removed"),
            F.count(F.when(~F.col("fb") & F.col("db"), 1)).alias("distance_removed"),
        )
    )
    return out.withColumn("clean_rows", F.col("raw_rows") - F.col("fare_removed") - F.col("distance_removed"))


def source_periods(raw: DataFrame) -> DataFrame:
    """Distinct source files with their period label and row count."""
    return (
        raw.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("source_file", period_of(F.col("source_file")).alias("period"), "rows")
    )


def recode_payment_counts(raw: DataFrame) -> DataFrame:
    """Trips per raw payment code, with the code's label."""
    return (
        raw.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select("payment_type", payment_label(F.col("payment_type")).alias("payment_label"), "trips")
    )


def master_trips(clean: DataFrame, period: str, excluded_dates=MASTER_EXCLUDED_DATES) -> DataFrame:
    """Master table of one period: renamed lower-case columns and payment labels.

    Rows whose pickup falls on an excluded calendar date are dropped; rows
    with a null pickup are kept.  The period filter sits on the partition
    column of the cleaned store, so a partitioned read prunes other months.
    """
    pickup_date = F.to_date(F.col("tpep_pickup_datetime"))
    excluded = F.array(*[F.lit(d).cast("date") for d in excluded_dates])
    df = clean.where(F.col("period") == F.lit(period)).where(
        F.col("tpep_pickup_datetime").isNull() | ~F.array_contains(excluded, pickup_date)
    )
    cols = []
    for name in df.columns:
        if name in ("source_file", "period"):
            continue
        if name == "payment_type":
            cols.append(payment_label(F.col(name)).alias("payment_type"))
        else:
            cols.append(F.col(name).alias(MASTER_RENAMES.get(name, name)))
    return df.select(*cols).select(*MASTER_COLUMNS)


def keep_period_month(master: DataFrame, period: str) -> DataFrame:
    """Master rows whose pickup lies inside the period's own calendar month.

    Rows with a null pickup are kept, as the date exclusion keeps them.
    """
    start = F.to_timestamp_ntz(F.lit(period.replace("_", "-") + "-01 00:00:00"))
    end = F.timestamp_add("MONTH", F.lit(1), start)
    p = F.col("pickup_datetime")
    return master.where(p.isNull() | ((p >= start) & (p < end)))


def pickup_day(ts: Column) -> Column:
    """Midnight of the timestamp's own calendar day, as a zone-less timestamp.

    Going through the date keeps the wall-clock day whatever the session
    time zone is (truncating directly would pass through the session zone).
    """
    return F.to_date(ts).cast("timestamp_ntz")


def _pickup_day() -> Column:
    return pickup_day(F.col("pickup_datetime")).alias("pickup_day")


def mart_trip_amount(master: DataFrame) -> DataFrame:
    return master.select("trip_distance_miles", "fare_amount", "tip_amount", "total_amount", _pickup_day())


def mart_airport_trips(master: DataFrame) -> DataFrame:
    fee = F.col("airport_fee")
    return master.where(is_number(fee) & (fee > 0)).select(
        _pickup_day(), "passenger_count", "trip_distance_miles", "fare_amount", "tip_amount",
        "total_amount", "airport_fee",
    )


def mart_trip_mileage(master: DataFrame) -> DataFrame:
    return master.select(_pickup_day(), "passenger_count", "pickup_locid", "dropoff_locid", "trip_distance_miles")


def mart_payment_types(master: DataFrame) -> DataFrame:
    return master.select(
        "pickup_datetime", "fare_amount", "tip_amount", "total_amount", "store_and_fwd_flag", "payment_type"
    )


# The nine fee components that add up to a trip's grand total.
CHARGE_COMPONENTS = [
    "fare_amount", "mta_tax", "tip_amount", "extra", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "airport_fee", "cbd_congestion_fee",
]


def mart_trip_charges(master: DataFrame) -> DataFrame:
    total = F.col(CHARGE_COMPONENTS[0])
    for c in CHARGE_COMPONENTS[1:]:
        total = total + F.col(c)
    return master.select("pickup_datetime", *CHARGE_COMPONENTS, total.cast("double").alias("grand_total_fare"))


MARTS = {
    "trip_amount": mart_trip_amount,
    "airport_trips": mart_airport_trips,
    "trip_mileage": mart_trip_mileage,
    "payment_types": mart_payment_types,
    "trip_charges": mart_trip_charges,
}


def daily_revenue(amount_mart: DataFrame) -> DataFrame:
    return (
        amount_mart.groupBy("pickup_day")
        .agg(exact_sum(F.col("total_amount")).alias("revenue"))
        .orderBy(F.col("pickup_day").asc_nulls_last())
    )


def daily_airport_trips(airport_mart: DataFrame) -> DataFrame:
    return (
        airport_mart.groupBy("pickup_day")
        .agg(F.count("airport_fee").alias("total_airport_trips"))
        .orderBy(F.col("pickup_day").asc_nulls_last())
    )


def daily_mileage(mileage_mart: DataFrame) -> DataFrame:
    return (
        mileage_mart.groupBy("pickup_day")
        .agg(exact_sum(F.col("trip_distance_miles")).alias("daily_mileage"))
        .orderBy(F.col("pickup_day").asc_nulls_last())
    )


def combine_daily(revenue: DataFrame, airport: DataFrame, mileage: DataFrame) -> DataFrame:
    """Full outer joins of the three daily rollups; the output day is the revenue side's.

    Revenue joins airport trips on the day, and mileage joins on the first
    non-null of those two days.  Null days never match (plain equality), so each rollup's null-day row
    stays a row of its own, and a day missing from the revenue rollup comes
    out with a null day.  All three inputs hold one row per day, so the joins
    are tiny whatever the trip volume.
    """
    r = revenue.select(F.col("pickup_day").alias("r_day"), "revenue")
    a = airport.select(F.col("pickup_day").alias("a_day"), "total_airport_trips")
    m = mileage.select(F.col("pickup_day").alias("m_day"), "daily_mileage")
    joined = r.join(a, F.col("r_day") == F.col("a_day"), "full_outer").join(
        m, F.coalesce(F.col("r_day"), F.col("a_day")) == F.col("m_day"), "full_outer"
    )
    return joined.select(
        F.col("r_day").alias("pickup_day"), "revenue", "total_airport_trips", "daily_mileage"
    ).orderBy(F.col("pickup_day").asc_nulls_last())


def daily_summary_single_pass(master: DataFrame) -> DataFrame:
    """Daily revenue, airport trips and mileage in one aggregation over the master table."""
    fee = F.col("airport_fee")
    is_airport = is_number(fee) & (fee > 0)
    return (
        master.where(F.col("pickup_datetime").isNotNull())
        .groupBy(_pickup_day())
        .agg(
            exact_sum(F.col("total_amount")).alias("revenue"),
            F.count(F.when(is_airport, 1)).alias("n_airport"),
            exact_sum(F.col("trip_distance_miles")).alias("daily_mileage"),
        )
        .select(
            "pickup_day",
            "revenue",
            F.when(F.col("n_airport") > 0, F.col("n_airport")).alias("total_airport_trips"),
            "daily_mileage",
        )
        .orderBy("pickup_day")
    )


def daily_revenue_by_payment_type(payment_mart: DataFrame) -> DataFrame:
    """Trips and exact revenue per pickup day and payment label."""
    day = _pickup_day()
    return (
        payment_mart.groupBy(day, "payment_type")
        .agg(F.count(F.lit(1)).alias("trips"), exact_sum(F.col("total_amount")).alias("revenue"))
        .orderBy(F.col("pickup_day").asc_nulls_last(), F.col("payment_type").asc_nulls_last())
    )


def location_orphans(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Per role (pickup, dropoff): trips whose zone id is null or absent from the lookup.

    The ids are first reduced to per-id trip counts (a few hundred rows,
    aggregated map-side), so the anti join compares two small sets whatever
    the trip volume, and the hot airport zone never concentrates in a task.
    """
    ids = raw.select(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")).unionByName(
        raw.select(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id"))
    )
    per_id = ids.groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    known = zones.select(F.col("LocationID").alias("known_id")).distinct()
    orphans = per_id.join(known, per_id["location_id"] == known["known_id"], "left_anti")
    per_role = orphans.groupBy("role").agg(
        F.sum("trips").alias("orphan_trips"), F.count("location_id").alias("distinct_orphans")
    )
    roles = raw.sparkSession.createDataFrame([("pickup",), ("dropoff",)], "role string")
    return roles.join(per_role, "role", "left").select(
        "role",
        F.coalesce(F.col("orphan_trips"), F.lit(0)).cast("bigint").alias("orphan_trips"),
        F.coalesce(F.col("distinct_orphans"), F.lit(0)).cast("bigint").alias("distinct_orphans"),
        (F.coalesce(F.col("orphan_trips"), F.lit(0)) == 0).alias("passed"),
    )


def daily_zone_revenue(master: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and exact revenue per pickup day and pickup zone, with the zone's borough and name.

    The trips are reduced to one row per (day, zone) before the zone names
    are joined on, with partial aggregation inside every task first, so the
    hot airport zone never sits whole in one task and the join sees only the
    small aggregated side.
    """
    per = master.groupBy(_pickup_day(), F.col("pickup_locid")).agg(
        F.count(F.lit(1)).alias("trips"), exact_sum(F.col("total_amount")).alias("revenue")
    )
    names = zones.select(
        F.col("LocationID").alias("pickup_locid"), F.col("Borough").alias("borough"), F.col("Zone").alias("zone")
    )
    return (
        per.join(names, "pickup_locid", "left")
        .select("pickup_day", "pickup_locid", "borough", "zone", "trips", "revenue")
        .orderBy(F.col("pickup_day").asc_nulls_last(), F.col("pickup_locid").asc_nulls_last())
    )


def zone_flows(master: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, exact revenue, median miles and median minutes between every pair of zones that occurs.

    The two directions are two rows. Negative durations count, trips without a pickup time have none.
    """
    pair = ["pickup_locid", "dropoff_locid"]
    minutes = F.expr("timestampdiff(MICROSECOND, pickup_datetime, dropoff_datetime)") / 60e6
    trips = master.select(*pair, "total_amount", "trip_distance_miles", minutes.alias("minutes"))
    flows = trips.groupBy(*pair).agg(F.count("*").alias("trips"), exact_sum(F.col("total_amount")).alias("revenue"))
    for value, name in (("trip_distance_miles", "median_miles"), ("minutes", "median_minutes")):
        flows = flows.join(exact_medians(trips, pair, value, name), pair, "left")
    for end in ("pickup", "dropoff"):
        flows = flows.join(zones.select(F.col("LocationID").alias(f"{end}_locid"), F.col("Zone").alias(f"{end}_zone")), f"{end}_locid", "left")
    return flows.select(*pair, "pickup_zone", "dropoff_zone", "trips", "revenue", "median_miles", "median_minutes")


# Faster than this on average, in miles per hour, no taxi goes.
TOP_SPEED = 100


def judged_trips(master: DataFrame) -> DataFrame:
    """The trips with a `reason` if their times and distance can't both be true: 'no_duration' or 'too_fast'.

    Trips without a pickup time can't be judged and have none.
    """
    seconds = F.expr("timestampdiff(MICROSECOND, pickup_datetime, dropoff_datetime)") / 1e6
    too_fast = F.col("trip_distance_miles") * (3600 / TOP_SPEED) > seconds
    return master.withColumn("reason", F.when(seconds <= 0, "no_duration").when(too_fast, "too_fast"))


def plausible_mileage(judged: DataFrame) -> DataFrame:
    """Per pickup day: trips, implausible ones of both kinds, and exact miles with and without them."""
    miles, reason = F.col("trip_distance_miles"), F.col("reason")
    return judged.groupBy(_pickup_day()).agg(
        F.count("*").alias("trips"), F.count_if(reason == "no_duration").alias("no_duration"), F.count_if(reason == "too_fast").alias("too_fast"),
        exact_sum(miles).alias("daily_mileage"),
        F.coalesce(exact_sum(F.when(reason.isNull(), miles)), F.lit(0)).cast("decimal(28,6)").alias("plausible_mileage"),
    )
