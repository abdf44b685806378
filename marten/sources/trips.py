"""Readers for raw taxi trip files and the zone lookup.

The raw monthly files are read with their declared schema.  Before any job
runs, the schema found in the files is compared with the declared one and the
read fails when a column is missing or carries another type, instead of
letting Spark coerce it silently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marten.functions.exact import can_change, exactly
from marten.sources import fs
from marten.sources.files import file_schemas, files_by_schema

# Declared schema of a raw yellow-taxi monthly file, in file column order.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)


class SchemaMismatch(ValueError):
    """Raised when a file's columns or types differ from the declared schema."""


def schema_differences(found: T.StructType, declared: T.StructType) -> list[tuple[str, str, str, str]]:
    """Return (column, status, expected_type, actual_type) for every declared column.

    status is 'ok', 'missing' or 'type_mismatch'; columns present in the file
    but not declared are reported as 'unexpected'.
    """
    have = {f.name: f.dataType for f in found.fields}
    out = []
    for f in declared.fields:
        if f.name not in have:
            out.append((f.name, "missing", f.dataType.simpleString(), None))
        elif have[f.name] != f.dataType:
            out.append((f.name, "type_mismatch", f.dataType.simpleString(), have[f.name].simpleString()))
        else:
            out.append((f.name, "ok", f.dataType.simpleString(), have[f.name].simpleString()))
    declared_names = {f.name for f in declared.fields}
    for f in found.fields:
        if f.name not in declared_names:
            out.append((f.name, "unexpected", None, f.dataType.simpleString()))
    return out


def read_checked(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read parquet at ``path`` and return exactly the declared columns.

    Every file has to have them: Spark would fill a column that one file
    lacks with nulls.  The check reads footers only.
    """
    for schema in file_schemas(spark, path):
        bad = [d for d in schema_differences(schema, declared) if d[1] in ("missing", "type_mismatch")]
        if bad:
            raise SchemaMismatch(f"{path}: columns differ from the declared schema: {bad}")
    return spark.read.parquet(path).select(*[f.name for f in declared.fields])


def read_raw_trips(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip records with the 21 declared columns, values untouched."""
    return read_checked(spark, path, RAW_TRIP_SCHEMA)


# Columns that came in with later months; older files don't have them.
LATER_COLUMNS = {"cbd_congestion_fee"}


def read_trips_of_any_month(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip records with the 21 declared columns, from files of the present layout and of older ones.

    Columns are found by name, whatever its case, and numbers may be stored in another type. Only a
    column of LATER_COLUMNS may be missing, and is null then. Any other missing column, an unknown one,
    or a type that can't hold the declared values fails the read; a value that doesn't fit fails the run.
    """
    return reduce(DataFrame.unionByName, [_in_present_layout(spark, *layout) for layout in files_by_schema(spark, path)])


def _in_present_layout(spark: SparkSession, schema: T.StructType, files: list[str]) -> DataFrame:
    found = {f.name.lower(): f for f in schema.fields}
    declared = {f.name.lower(): f for f in RAW_TRIP_SCHEMA.fields}
    bad = [(f.name, "unknown or repeated") for f in schema.fields if f.name.lower() not in declared or found[f.name.lower()] is not f]
    bad += [(f.name, "missing") for c, f in declared.items() if c not in found and f.name not in LATER_COLUMNS]
    bad += [(f.name, f.dataType.simpleString()) for c, f in found.items() if c in declared and not can_change(f.dataType, declared[c].dataType)]
    if bad:
        raise SchemaMismatch(f"{files[0]}: columns fit no known layout: {bad}")
    rows = spark.read.schema(schema).parquet(*map(fs.literal, files))
    kept = [exactly(F.col(found[c].name), found[c].dataType, f.dataType, f.name) if c in found else F.lit(None).cast(f.dataType) for c, f in declared.items()]
    return rows.select(*[c.alias(f.name) for c, f in zip(kept, RAW_TRIP_SCHEMA.fields, strict=True)])


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    return read_checked(spark, path, ZONE_SCHEMA)
