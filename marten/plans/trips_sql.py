"""Reference SQL for the trips queries, written for DuckDB over the raw tables.

Each constant states, in plain SQL over ``taxi_trips`` and ``taxi_zones``,
what one query of the trips job returns; the tests run it and compare the
Spark result with it.  The statements restate the rules independently of the
Spark code: NaN guards (NaN compares above every number), null-keeping date
exclusion, exact decimal sums, nulls-last ordering.
"""

from __future__ import annotations

# NaN test that also catches NaN values with a non-standard bit pattern,
# which DuckDB's isnan() does not recognise; DuckDB writes every NaN as 'nan'.
def _isnan(col: str) -> str:
    return f"(lower(CAST({col} AS VARCHAR)) LIKE '%nan%')"


# The period label of a source file name: yellow_tripdata_2025-07.parquet -> 2025_07.
_PERIOD = "replace(replace(split_part(source_file, '_', 3), '.parquet', ''), '-', '_')"

# The cleaning rule: fare a number >= 0, distance a number > 0.1.
_KEEP = (
    f"fare_amount >= 0 AND NOT {_isnan('fare_amount')} "
    f"AND trip_distance > 0.1 AND NOT {_isnan('trip_distance')}"
)

_RAW_COLUMNS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, "
    "source_file"
)

_LABEL = """CASE payment_type
      WHEN 0 THEN 'FlexFare trip' WHEN 1 THEN 'Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
      WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Void'
      ELSE CAST(payment_type AS VARCHAR) END"""


def _exact(col: str) -> str:
    return f"CAST(CASE WHEN {_isnan(col)} THEN NULL ELSE {col} END AS DECIMAL(18,6))"


def _exact_sum(col: str) -> str:
    return f"CAST(SUM({_exact(col)}) AS DECIMAL(28,6))"


_AIRPORT_NAN = _isnan("airport_fee")

_DAY = "CAST(CAST(pickup_datetime AS DATE) AS TIMESTAMP)"

MASTER_CTE = f"""WITH master AS (
  SELECT VendorID AS vendorid, tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance AS trip_distance_miles,
         RatecodeID AS ratecodeid, store_and_fwd_flag, PULocationID AS pickup_locid,
         DOLocationID AS dropoff_locid, {_LABEL} AS payment_type, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee AS airport_fee,
         cbd_congestion_fee
  FROM taxi_trips
  WHERE {_KEEP} AND {_PERIOD} = '2025_07'
    AND (tpep_pickup_datetime IS NULL
         OR CAST(tpep_pickup_datetime AS DATE) NOT IN (DATE '2009-01-01', DATE '2025-06-30'))
)"""

SCAN_TRIPS_SQL = f"SELECT {_RAW_COLUMNS} FROM taxi_trips"

CLEANED_TRIPS_SQL = f"SELECT {_RAW_COLUMNS}, {_PERIOD} AS period FROM taxi_trips WHERE {_KEEP}"

CLEANED_ROWS_PER_PERIOD_SQL = f"""
SELECT {_PERIOD} AS period, COUNT(*) AS cleaned_rows FROM taxi_trips WHERE {_KEEP} GROUP BY 1"""

CLEANING_REMOVALS_SQL = f"""
WITH flagged AS (
  SELECT {_PERIOD} AS period,
         NOT coalesce(fare_amount >= 0 AND NOT {_isnan('fare_amount')}, false) AS fare_bad,
         NOT coalesce(trip_distance > 0.1 AND NOT {_isnan('trip_distance')}, false) AS dist_bad
  FROM taxi_trips
)
SELECT period, COUNT(*) AS raw_rows,
       COUNT(*) FILTER (WHERE fare_bad) AS fare_removed,
       COUNT(*) FILTER (WHERE NOT fare_bad AND dist_bad) AS distance_removed,
       COUNT(*) FILTER (WHERE NOT fare_bad AND NOT dist_bad) AS clean_rows
FROM flagged GROUP BY period"""

SOURCE_PERIODS_SQL = f"""
SELECT source_file, {_PERIOD} AS period, COUNT(*) AS rows FROM taxi_trips GROUP BY source_file"""

PAYMENT_CODE_COUNTS_SQL = f"""
SELECT payment_type, {_LABEL} AS payment_label, COUNT(*) AS trips FROM taxi_trips GROUP BY payment_type"""

ZONE_ORPHANS_SQL = """
WITH ids AS (
  SELECT 'pickup' AS role, PULocationID AS id FROM taxi_trips
  UNION ALL
  SELECT 'dropoff' AS role, DOLocationID AS id FROM taxi_trips
), orphans AS (
  SELECT role, id FROM ids
  WHERE id IS NULL OR NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.LocationID = ids.id)
), roles AS (SELECT 'pickup' AS role UNION ALL SELECT 'dropoff')
SELECT r.role, COUNT(o.role) AS orphan_trips, COUNT(DISTINCT o.id) AS distinct_orphans,
       COUNT(o.role) = 0 AS passed
FROM roles r LEFT JOIN orphans o ON o.role = r.role GROUP BY r.role"""

MASTER_TRIPS_SQL = f"{MASTER_CTE} SELECT * FROM master"

MASTER_IN_MONTH_SQL = f"""{MASTER_CTE}
SELECT * FROM master
WHERE pickup_datetime IS NULL
   OR (pickup_datetime >= TIMESTAMP '2025-07-01 00:00:00' AND pickup_datetime < TIMESTAMP '2025-08-01 00:00:00')"""

TRIP_AMOUNT_MART_SQL = f"""{MASTER_CTE}
SELECT trip_distance_miles, fare_amount, tip_amount, total_amount, {_DAY} AS pickup_day FROM master"""

AIRPORT_TRIPS_MART_SQL = f"""{MASTER_CTE}
SELECT {_DAY} AS pickup_day, passenger_count, trip_distance_miles, fare_amount, tip_amount, total_amount,
       airport_fee
FROM master WHERE airport_fee > 0 AND NOT {_AIRPORT_NAN}"""

TRIP_MILEAGE_MART_SQL = f"""{MASTER_CTE}
SELECT {_DAY} AS pickup_day, passenger_count, pickup_locid, dropoff_locid, trip_distance_miles FROM master"""

PAYMENT_TYPES_MART_SQL = f"""{MASTER_CTE}
SELECT pickup_datetime, fare_amount, tip_amount, total_amount, store_and_fwd_flag, payment_type FROM master"""

TRIP_CHARGES_MART_SQL = f"""{MASTER_CTE}
SELECT pickup_datetime, fare_amount, mta_tax, tip_amount, extra, tolls_amount, improvement_surcharge,
       congestion_surcharge, airport_fee, cbd_congestion_fee,
       fare_amount + mta_tax + tip_amount + extra + tolls_amount + improvement_surcharge
         + congestion_surcharge + airport_fee + cbd_congestion_fee AS grand_total_fare
FROM master"""

MART_ROW_COUNTS_SQL = f"""{MASTER_CTE}
SELECT 'trip_amount' AS mart_name, COUNT(*) AS row_count FROM master
UNION ALL SELECT 'airport_trips', COUNT(*) FROM master WHERE airport_fee > 0 AND NOT {_AIRPORT_NAN}
UNION ALL SELECT 'trip_mileage', COUNT(*) FROM master
UNION ALL SELECT 'payment_types', COUNT(*) FROM master
UNION ALL SELECT 'trip_charges', COUNT(*) FROM master"""

DAILY_REVENUE_SQL = f"""{MASTER_CTE}
SELECT {_DAY} AS pickup_day, {_exact_sum('total_amount')} AS revenue
FROM master GROUP BY 1 ORDER BY 1 NULLS LAST"""

DAILY_AIRPORT_TRIPS_SQL = f"""{MASTER_CTE}
SELECT {_DAY} AS pickup_day, COUNT(airport_fee) AS total_airport_trips
FROM master WHERE airport_fee > 0 AND NOT {_AIRPORT_NAN} GROUP BY 1 ORDER BY 1 NULLS LAST"""

DAILY_MILEAGE_SQL = f"""{MASTER_CTE}
SELECT {_DAY} AS pickup_day, {_exact_sum('trip_distance_miles')} AS daily_mileage
FROM master GROUP BY 1 ORDER BY 1 NULLS LAST"""

# Trips without a pickup time belong to no day, so each of their three sums is a row of its own.
DAILY_SUMMARY_SQL = f"""{MASTER_CTE},
sums AS (
  SELECT {_DAY} AS d, {_exact_sum('total_amount')} AS dollars, {_exact_sum('trip_distance_miles')} AS miles,
         NULLIF(COUNT(*) FILTER (WHERE airport_fee > 0 AND NOT {_AIRPORT_NAN}), 0) AS airport
  FROM master GROUP BY 1
)
SELECT d AS pickup_day, dollars AS revenue, airport AS total_airport_trips, miles AS daily_mileage
FROM sums WHERE d IS NOT NULL
UNION ALL SELECT NULL, dollars, NULL, NULL FROM sums WHERE d IS NULL
UNION ALL SELECT NULL, NULL, airport, NULL FROM sums WHERE d IS NULL AND airport > 0
UNION ALL SELECT NULL, NULL, NULL, miles FROM sums WHERE d IS NULL"""

DAILY_SUMMARY_ONE_PASS_SQL = f"""{MASTER_CTE}
SELECT {_DAY} AS pickup_day, {_exact_sum('total_amount')} AS revenue,
       NULLIF(COUNT(*) FILTER (WHERE airport_fee > 0 AND NOT {_AIRPORT_NAN}), 0) AS total_airport_trips,
       {_exact_sum('trip_distance_miles')} AS daily_mileage
FROM master WHERE pickup_datetime IS NOT NULL GROUP BY 1 ORDER BY 1"""

DAILY_REVENUE_BY_PAYMENT_SQL = f"""{MASTER_CTE}
SELECT {_DAY} AS pickup_day, payment_type, COUNT(*) AS trips, {_exact_sum('total_amount')} AS revenue
FROM master GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""

DAILY_ZONE_REVENUE_SQL = f"""{MASTER_CTE},
per AS (SELECT {_DAY} AS pickup_day, pickup_locid, COUNT(*) AS trips, {_exact_sum('total_amount')} AS revenue
        FROM master GROUP BY 1, 2)
SELECT p.pickup_day, p.pickup_locid, z.Borough AS borough, z.Zone AS zone, p.trips, p.revenue
FROM per p LEFT JOIN taxi_zones z ON z.LocationID = p.pickup_locid
ORDER BY 1 NULLS LAST, 2 NULLS LAST"""

ZONE_FLOWS_SQL = f"""{MASTER_CTE}
SELECT pickup_locid, dropoff_locid, any_value(p.Zone) AS pickup_zone, any_value(d.Zone) AS dropoff_zone, COUNT(*) AS trips,
       {_exact_sum('total_amount')} AS revenue, median(trip_distance_miles) AS median_miles,
       median((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60e6) AS median_minutes
FROM master LEFT JOIN taxi_zones p ON p.LocationID = pickup_locid LEFT JOIN taxi_zones d ON d.LocationID = dropoff_locid
GROUP BY pickup_locid, dropoff_locid"""

PLAUSIBLE_MILEAGE_SQL = f"""{MASTER_CTE},
judged AS (SELECT *, coalesce(dropoff_datetime <= pickup_datetime, false) AS still,
                  coalesce(dropoff_datetime > pickup_datetime AND trip_distance_miles * 36 > epoch(dropoff_datetime - pickup_datetime), false) AS fast FROM master)
SELECT {_DAY} AS pickup_day, COUNT(*) AS trips, count_if(still) AS no_duration, count_if(fast) AS too_fast, {_exact_sum('trip_distance_miles')} AS daily_mileage,
       coalesce({_exact_sum('CASE WHEN NOT still AND NOT fast THEN trip_distance_miles END')}, 0) AS plausible_mileage
FROM judged GROUP BY 1"""
