"""Landing checks for raw inputs: per-file manifest and schema comparison."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marten.sources import fs

FOOTERS_AT_ONCE = 16

SCHEMA_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("matches", T.BooleanType()),
    ]
)


class NoInputFiles(FileNotFoundError):
    """Raised when a raw input location holds no data file."""


def landing_manifest(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file under ``path``: base name, size, parsed records, non-empty flag.

    Records are counted by Spark from the files themselves.  An empty file, or
    one that isn't Parquet, holds no record.  Fails when the location holds no file.
    """
    files = fs.list_data_files(spark, path)
    if not files:
        raise NoInputFiles(f"no data file under {path}")
    plain = F.regexp_replace("uri", "^[^:/]+:/+", "/")  # file:/x and file:///x are one
    listing = spark.createDataFrame(files, "path string, uri string, file_bytes long").withColumn("uri", plain)
    records = spark.read.schema("any string").option("recursiveFileLookup", "true").option("ignoreCorruptFiles", "true")
    counts = records.parquet(path).groupBy(F.col("_metadata.file_path").alias("uri")).agg(F.count("*").alias("row_count"))
    counts = counts.withColumn("uri", plain)
    rows = F.coalesce("row_count", F.lit(0))
    return listing.join(counts, "uri", "left").select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        "file_bytes",
        rows.alias("row_count"),
        (rows > 0).alias("non_empty"),
    )


def files_by_schema(spark: SparkSession, path: str) -> list[tuple[T.StructType, list[str]]]:
    """The different schemas of all data files under ``path``, each with its files; reads one footer per file, several at a time."""
    files = [name for name, _, size in fs.list_data_files(spark, path) if size]
    if not files:
        raise NoInputFiles(f"no data file under {path}")
    found: dict[str, tuple[T.StructType, list[str]]] = {}
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for name, schema in zip(files, pool.map(lambda name: spark.read.parquet(fs.literal(name)).schema, files), strict=True):
            found.setdefault(schema.json(), (schema, []))[1].append(name)
    return list(found.values())


def file_schemas(spark: SparkSession, path: str) -> list[T.StructType]:
    """The different schemas of all data files under ``path``."""
    return [schema for schema, _ in files_by_schema(spark, path)]


def schema_report(
    spark: SparkSession, found: list[T.StructType], declared: T.StructType, trim_names: bool = False
) -> DataFrame:
    """Expected vs actual columns: one row per declared column plus one per extra column.

    A column is present if every schema has it, and matches if it has the
    declared type in all of them; else the actual types are listed.  Names
    compare case-insensitively (and after trimming when ``trim_names``).
    """

    def key(name: str) -> str:
        return (name.strip() if trim_names else name).lower()

    types: dict[str, list[str | None]] = {}
    names = {key(f.name): f.name for schema in found for f in reversed(schema.fields)}
    for schema in found:
        own = {key(f.name): f.dataType.simpleString() for f in reversed(schema.fields)}
        for name in [*names, *(key(f.name) for f in declared.fields)]:
            types.setdefault(name, []).append(own.get(name))
    rows = []
    for f in declared.fields:
        expected, actual = f.dataType.simpleString(), types.pop(key(f.name))
        said = ", ".join(sorted({t for t in actual if t})) or None
        rows.append((f.name, expected, said, None not in actual, set(actual) == {expected}))
    rows += [(names[name], None, ", ".join(sorted({t for t in own if t})), None not in own, False) for name, own in types.items()]
    return spark.createDataFrame(rows, SCHEMA_REPORT_SCHEMA)
