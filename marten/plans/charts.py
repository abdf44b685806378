"""The charts job: raw export -> star schema files -> loaded tables -> validation -> reports.

Stages and what they leave under a store root:

    staged/clean/                      cleaned lines in line order (cut of lineage; feeds all later steps)
    normalized/artists.csv/            artist dimension, CSV with header
    normalized/tracks.csv/             track dimension, CSV with header
    normalized/region.csv/             region dimension, CSV with header
    normalized/chart_entries_full/     fact with names, Parquet
    normalized/chart_entries_normalized/  id-only fact, Parquet
    loaded/versions/<v>/...            one committed version per load run:
        artists, tracks, region        typed dimension tables
        chart_entries_clean            deduplicated fact file (all dates)
        chart_entries                  dated fact, partitioned by chart_year
        rejects                        lines without a valid date (quarantine)
    loaded/_commits/<v>                commit marker of a complete load
    validation/                        check results
    validation_log/                    results and alerts of all validation runs that are logged
    reports/<report_name>/             CSV reports

The cleaned lines are written once and read back, so the three dimension
aggregations and the fact do not each rescan and reclean the raw export.  A
load writes every table into a new version folder and commits it with one
marker file; readers take the newest committed version, so a load that stops
part-way is never visible and a rerun never doubles rows.

The ``(spark, data_dir)`` functions at the end run one job or query over the
export in ``data_dir`` (``chart_rows.parquet``) and write into a fresh run
folder of the session's work area.
"""

from __future__ import annotations

import datetime as dt
import json
import warnings
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marten.operators import chart_trends as trends
from marten.operators import charts as ops
from marten.operators import dedupe as dd
from marten.operators import quality as dq
from marten.operators import reports as rp
from marten.operators.keys import in_places, number_places
from marten.operators.profile import column_profile, head, profile_text_lines
from marten.operators.similarity import region_similarity
from marten.plans.storage import VersionedTables, new_run_dir, saved
from marten.sources import fs
from marten.sources.charts import RAW_CHART_SCHEMA, read_chart_csv, read_raw_charts
from marten.sources.files import file_schemas, landing_manifest, schema_report

CHARTS_TABLE = "chart_rows.parquet"
# The export of all regions over fewer days.
WORLD_TABLE = "chart_world.parquet"

# Parameters of the three standing reports.
REPORT_YEAR = 2021
REPORT_DATE = dt.date(2021, 12, 7)
REPORT_REGION_ID = 66
TOP_TRACKS = 10
TOP_ARTISTS = 50
SNAPSHOT_SIZE = 200

# Rows the loaded fact is spread over per output file: each yearly partition is
# split into about this many rows per writer task, so the largest year never
# sits in one task and no year leaves thousands of tiny files.
ROWS_PER_FILE = 2_000_000

ARTISTS_SCHEMA = T.StructType(
    [T.StructField("artist_id", T.LongType()), T.StructField("artist_name", T.StringType())]
)
TRACKS_SCHEMA = T.StructType(
    [
        T.StructField("track_id", T.LongType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("url", T.StringType()),
    ]
)
REGION_SCHEMA = T.StructType(
    [T.StructField("region_id", T.LongType()), T.StructField("country_name", T.StringType())]
)

ENTRY_FIELDS = [
    T.StructField("entry_id", T.LongType()),
    T.StructField("artist_id", T.LongType()),
    T.StructField("track_id", T.LongType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("chart_date", T.DateType()),
    T.StructField("chart_position", T.LongType()),
    T.StructField("streams", T.LongType()),
]

DIMENSIONS = {"artists": ARTISTS_SCHEMA, "tracks": TRACKS_SCHEMA, "region": REGION_SCHEMA}

# Schemas of the loaded tables; reading with them skips schema inference.
LOADED_SCHEMAS = {
    **DIMENSIONS,
    "chart_entries": T.StructType(ENTRY_FIELDS + [T.StructField("chart_year", T.IntegerType())]),
    "chart_entries_clean": T.StructType(ENTRY_FIELDS),
}
LOADED_TABLES = ["artists", "tracks", "region", "chart_entries"]

# CSV dialect of the dimension files: RFC 4180 quoting (a quote inside a
# quoted field is doubled), white space kept as is, a null is an empty
# unquoted field and the empty text a quoted one.  ``read_csv`` reads them
# back apart, so every name returns unchanged.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "multiLine": "true",
    "encoding": "UTF-8",
}


class StageFailed(RuntimeError):
    """Raised when a stage of a job fails its own checks; later stages do not run."""


def charts_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{CHARTS_TABLE}"


class ChartStore:
    """Paths of the charts job's tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.loaded = VersionedTables(spark, f"{self.root}/loaded")

    @property
    def clean(self) -> str:
        return f"{self.root}/staged/clean"

    @property
    def rejected(self) -> str:
        return f"{self.root}/staged/rejects"

    def dim_csv(self, name: str) -> str:
        return f"{self.root}/normalized/{name}.csv"

    @property
    def fact_full(self) -> str:
        return f"{self.root}/normalized/chart_entries_full"

    @property
    def fact_normalized(self) -> str:
        return f"{self.root}/normalized/chart_entries_normalized"

    def load_report(self, version: str, name: str) -> str:
        return f"{self.root}/load_reports/{version}/{name}"

    @property
    def validation(self) -> str:
        return f"{self.root}/validation"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# A quoted empty field is read as this marker and turned back into the empty
# text; an unquoted empty field stays null.  Without the marker Spark's CSV
# reader returns null for both.
_EMPTY_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARKER).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


# Import ---------------------------------------------------------------------


def import_export(spark: SparkSession, csv_path: str, data_dir: str) -> DataFrame:
    """Write the CSV export as the raw chart table of ``data_dir``, which all chart jobs read.

    Fails if the table exists, or if a file of the export lacks an expected column.
    """
    read_chart_csv(spark, csv_path).write.parquet(charts_path(data_dir))
    return read_raw_charts(spark, charts_path(data_dir))


# Normalisation --------------------------------------------------------------


def run_normalize(spark: SparkSession, raw: DataFrame, store: ChartStore) -> DataFrame:
    """Clean the export, build the three dimensions and the fact, write them all.

    Returns the fact with names as written.  Earlier outputs are overwritten.
    """
    in_places(ops.clean_lines(raw), [F.col("line_no").asc()]).write.mode("overwrite").parquet(store.clean)
    clean = spark.read.parquet(store.clean)
    ops.undated_lines(clean).write.mode("overwrite").parquet(store.rejected)

    write_csv(ops.dim_artists(clean), store.dim_csv("artists"))
    artists = read_csv(spark, store.dim_csv("artists"), ARTISTS_SCHEMA)

    write_csv(ops.dim_regions(clean), store.dim_csv("region"))
    regions = read_csv(spark, store.dim_csv("region"), REGION_SCHEMA)

    write_csv(ops.dim_tracks(clean, artists), store.dim_csv("tracks"))
    tracks = read_csv(spark, store.dim_csv("tracks"), TRACKS_SCHEMA)

    fact = ops.build_fact(number_places(clean, "entry_id"), artists, tracks, regions)
    fact.write.mode("overwrite").parquet(store.fact_full)
    full = spark.read.parquet(store.fact_full)
    ops.normalized_fact(full).write.mode("overwrite").parquet(store.fact_normalized)
    return full


def read_dimension(spark: SparkSession, store: ChartStore, name: str) -> DataFrame:
    return read_csv(spark, store.dim_csv(name), DIMENSIONS[name])


def read_fact_normalized(spark: SparkSession, store: ChartStore) -> DataFrame:
    return spark.read.parquet(store.fact_normalized)


# Load -----------------------------------------------------------------------


def _write_partitioned_fact(fact: DataFrame, path: str, rows_hint: int) -> None:
    """Store the dated fact partitioned by chart_year.

    Rows are spread over (chart_year, salt) with the salt sized from the row
    count, so every writer task gets about ROWS_PER_FILE rows of one year: the
    largest year is split over many tasks and no task writes a sliver of
    every year.
    """
    salts = max(1, -(-rows_hint // ROWS_PER_FILE))
    salted = fact.withColumn("_salt", (F.xxhash64("entry_id") % F.lit(salts)).cast("int"))
    (
        salted.repartition("chart_year", "_salt")
        .drop("_salt")
        .write.mode("errorifexists")
        .partitionBy("chart_year")
        .parquet(path)
    )


def missing_sources(spark: SparkSession, store: ChartStore) -> list[str]:
    """The loaded tables whose normalised file is missing."""
    files = {name: store.dim_csv(name) for name in DIMENSIONS} | {"chart_entries": store.fact_normalized}
    return [name for name in LOADED_TABLES if not fs.exists(spark, files[name])]


def run_load(spark: SparkSession, store: ChartStore, on_missing: str = "fail") -> str:
    """Load the normalised charts into a new table version and commit it.

    Dimensions come from their CSV files as typed tables.  The fact is
    deduplicated on the entry key (most streams, then smallest entry_id),
    written whole as the deduplicated fact file, and its dated rows are
    stored partitioned by year.  The quarantine table holds the rejected lines
    with their date as it was written.
    Returns the committed version.

    If a normalised file is missing, the load fails before it changes any
    table; with ``on_missing="skip"`` it warns, and that table becomes empty.
    """
    if on_missing not in ("fail", "skip"):
        raise ValueError(f"on_missing is 'fail' or 'skip', not {on_missing!r}")
    missing = missing_sources(spark, store)
    if missing and on_missing == "fail":
        raise FileNotFoundError(f"no normalised file for {', '.join(missing)}")
    for name in missing:
        warnings.warn(f"no normalised file for {name}: the table is loaded empty", stacklevel=2)
    loaded = store.loaded
    version = loaded.begin()
    for name, schema in DIMENSIONS.items():
        rows = spark.createDataFrame([], schema) if name in missing else read_dimension(spark, store, name)
        rows.write.mode("errorifexists").parquet(loaded.path(version, name))

    no_fact = "chart_entries" in missing
    fact = spark.createDataFrame([], LOADED_SCHEMAS["chart_entries_clean"]) if no_fact else read_fact_normalized(spark, store)
    dd.dedupe_fact(fact).write.mode("errorifexists").parquet(loaded.path(version, "chart_entries_clean"))
    deduped = spark.read.parquet(loaded.path(version, "chart_entries_clean"))
    spark.read.parquet(store.rejected).write.mode("errorifexists").parquet(loaded.path(version, "rejects"))
    _write_partitioned_fact(dated_entries(deduped), loaded.path(version, "chart_entries"), deduped.count())
    loaded.commit(version, json.dumps({"lines": fact.count(), "skipped": missing}))
    write_load_report(spark, store, version)
    return version


def dated_entries(fact: DataFrame) -> DataFrame:
    """The entries that the fact table holds, with their partition column."""
    return fact.where(F.col("chart_date").isNotNull()).select(
        "entry_id", "artist_id", "track_id", "region_id", "chart_date", "chart_position", "streams",
        F.year("chart_date").alias("chart_year"),
    )


def load_summary(spark: SparkSession, store: ChartStore) -> DataFrame:
    """Per table of the newest load: whether its normalised file was there, and its rows."""
    skipped = load_note(store, store.loaded.current()).get("skipped", [])
    found = ~F.col("table_name").isin(skipped)
    return table_row_counts(spark, store).select("table_name", found.alias("file_found"), "rows")


def load_note(store: ChartStore, version: str) -> dict:
    """What a load or delivery said at its commit."""
    return json.loads(store.loaded.note(version) or "{}")


def write_load_report(spark: SparkSession, store: ChartStore, version: str) -> None:
    """Row counts per loaded table and rows and size per yearly partition, next to the load."""
    table_row_counts(spark, store, version).write.mode("overwrite").parquet(store.load_report(version, "row_counts"))
    partition_sizes(spark, store.loaded.path(version, "chart_entries")).write.mode("overwrite").parquet(
        store.load_report(version, "partition_sizes")
    )


def loaded_table(spark: SparkSession, store: ChartStore, name: str, version: str | None = None) -> DataFrame:
    """A table of the newest committed load (or of ``version``) with the columns it is stored with.

    Years of the fact that a delivery left alone are read where an earlier version stored them.
    """
    v = version or store.loaded.current()
    kept = load_note(store, v).get("kept", {}) if name == "chart_entries" else {}
    parts = [stored_table(spark, store.loaded.path(v, name), LOADED_SCHEMAS.get(name))]
    for earlier in sorted(set(kept.values())):
        years = [int(y) for y, at in kept.items() if at == earlier]
        parts.append(stored_table(spark, store.loaded.path(earlier, name), LOADED_SCHEMAS[name]).where(F.col("chart_year").isin(years)))
    return reduce(DataFrame.unionByName, parts)


def stored_table(spark: SparkSession, path: str, declared: T.StructType | None) -> DataFrame:
    """The stored rows under their own schema, so that a missing column is missing and not null.

    Only a partitioned table without rows has no file that tells its schema; it gets the declared one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if declared is None or e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], declared)


def table_row_counts(spark: SparkSession, store: ChartStore, version: str | None = None) -> DataFrame:
    """Rows of each loaded table, one aggregation per table unioned into one result."""
    v = version or store.loaded.current()
    parts = [
        loaded_table(spark, store, t, v).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "rows"
        )
        for t in LOADED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_years(fact: DataFrame) -> DataFrame:
    """Every year from the first to the last year of chart_date, with its entry count (0 when none)."""
    per_year = fact.groupBy("chart_year").agg(F.count(F.lit(1)).alias("rows"))
    bounds = per_year.agg(F.min("chart_year").alias("lo"), F.max("chart_year").alias("hi"))
    years = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("chart_year")
    )
    return (
        years.join(per_year, "chart_year", "left")
        .select(F.col("chart_year").cast("int"), F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
        .orderBy("chart_year")
    )


def partition_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Per stored chart_year partition: rows, data files, bytes and size in MB.

    Row counts come from one aggregation over the stored files; file counts
    and sizes from the file metadata Spark exposes per row, reduced to one
    row per file first.
    """
    stored = spark.read.parquet(path).select(
        "chart_year", F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("b")
    )
    per_file = stored.groupBy("chart_year", "f").agg(F.count(F.lit(1)).alias("n"), F.first("b").alias("b"))
    per_year = per_file.groupBy("chart_year").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum("b").cast("bigint").alias("bytes"),
    )
    return per_year.select(
        F.col("chart_year").cast("int"), "rows", "files", "bytes",
        F.format_number(F.col("bytes") / F.lit(1048576.0), 2).alias("size_mb"),
    ).orderBy("chart_year")


# Validation -----------------------------------------------------------------


def _loaded(spark: SparkSession, store: ChartStore, tables: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The tables of the newest committed load, read once and shared by the checks."""
    if tables is not None:
        return tables
    v = store.loaded.current()
    return {t: loaded_table(spark, store, t, v) for t in LOADED_TABLES + ["chart_entries_clean"]}


def source_entries(tables: dict[str, DataFrame]) -> DataFrame:
    """Deduplicated fact rows with a date: what the loaded fact must hold."""
    return tables["chart_entries_clean"].where(F.col("chart_date").isNotNull())


def dq_row_counts(spark: SparkSession, store: ChartStore, tables=None) -> DataFrame:
    """Per table: records of the file it was loaded from vs rows of the loaded table."""
    t = _loaded(spark, store, tables)
    files = {
        "artists": read_dimension(spark, store, "artists"),
        "tracks": read_dimension(spark, store, "tracks"),
        "region": read_dimension(spark, store, "region"),
        "chart_entries": source_entries(t),
    }
    parts = []
    for name in LOADED_TABLES:
        for side, df in (("file", files[name]), ("table", t[name])):
            parts.append(
                df.agg(F.count(F.lit(1)).alias("n")).select(
                    F.lit(name).alias("table_name"), F.lit(side).alias("side"), "n"
                )
            )
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    out = counts.groupBy("table_name").agg(
        F.sum(F.when(F.col("side") == "file", F.col("n"))).cast("bigint").alias("file_rows"),
        F.sum(F.when(F.col("side") == "table", F.col("n"))).cast("bigint").alias("table_rows"),
    )
    return out.withColumn("match", F.col("file_rows") == F.col("table_rows"))


FK_COLUMNS = [("artist_id", "artists"), ("track_id", "tracks"), ("region_id", "region")]


def dq_orphans(spark: SparkSession, store: ChartStore, tables=None, keys=FK_COLUMNS) -> DataFrame:
    """Per foreign key of the fact: rows whose id is null or missing from its dimension."""
    t = _loaded(spark, store, tables)
    parts = [
        dq.orphan_count(t["chart_entries"], fk, t[parent], fk).select(F.lit(fk).alias("fk_column"), "orphan_rows")
        for fk, parent in keys
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("orphan_rows") == 0)


def dq_nulls(spark: SparkSession, store: ChartStore, tables=None) -> DataFrame:
    fact = _loaded(spark, store, tables)["chart_entries"]
    return dq.null_row_count(fact, ["chart_date", "chart_position", "streams"]).withColumn(
        "passed", F.col("null_rows") == 0
    )


def dq_duplicate_examples(spark: SparkSession, store: ChartStore, n: int = 3, tables=None) -> DataFrame:
    """Up to ``n`` duplicated entry keys of the loaded fact with their sizes, smallest keys first."""
    fact = _loaded(spark, store, tables)["chart_entries"]
    return dq.duplicate_key_groups(fact, dd.ENTRY_KEY).orderBy(*dd.ENTRY_KEY).limit(n)


def dq_duplicates(spark: SparkSession, store: ChartStore, tables=None) -> DataFrame:
    fact = _loaded(spark, store, tables)["chart_entries"]
    groups = dq.duplicate_key_groups(fact, dd.ENTRY_KEY).agg(F.count(F.lit(1)).alias("duplicate_groups"))
    return groups.withColumn("passed", F.col("duplicate_groups") == 0)


def dq_spot_check(spark: SparkSession, store: ChartStore, tables=None) -> DataFrame:
    t = _loaded(spark, store, tables)
    return dq.spot_check(source_entries(t), t["chart_entries"], "entry_id", dd.ENTRY_KEY, "streams")


def dq_reconcile(
    spark: SparkSession, store: ChartStore, sample_every: int | None = None, tables=None
) -> DataFrame:
    """Every source entry (or those with entry_id divisible by ``sample_every``) found in the fact."""
    t = _loaded(spark, store, tables)
    source = source_entries(t)
    if sample_every:
        source = source.where(F.col("entry_id") % F.lit(sample_every) == 0)
    out = dq.reconcile(source, t["chart_entries"], dd.ENTRY_KEY, "streams")
    passed = (F.col("missing_rows") == 0) & (F.col("mismatch_rows") == 0)
    first = "sampled_rows" if sample_every else "source_rows"
    return out.select(
        F.col("source_rows").alias(first), "missing_rows",
        F.col("mismatch_rows").alias("streams_mismatch_rows"), passed.alias("passed"),
    )


def dq_constraints(spark: SparkSession, store: ChartStore, tables=None) -> DataFrame:
    """Declared keys, not-null columns and the track-to-artist link of the loaded tables."""
    t = _loaded(spark, store, tables)
    checks = [
        ("artists_pk_unique", dq.unique_violations(t["artists"], ["artist_id"])),
        ("artists_pk_not_null", dq.not_null_violations(t["artists"], ["artist_id"])),
        ("tracks_pk_unique", dq.unique_violations(t["tracks"], ["track_id"])),
        ("tracks_pk_not_null", dq.not_null_violations(t["tracks"], ["track_id"])),
        ("tracks_artist_fk", dq.fk_violations(t["tracks"], "artist_id", t["artists"], "artist_id")),
        ("region_pk_unique", dq.unique_violations(t["region"], ["region_id"])),
        ("region_pk_not_null", dq.not_null_violations(t["region"], ["region_id"])),
        ("chart_entries_pk_unique", dq.unique_violations(t["chart_entries"], ["entry_id", "chart_date"])),
        ("chart_entries_date_not_null", dq.not_null_violations(t["chart_entries"], ["entry_id", "chart_date"])),
    ]
    out = None
    for name, df in checks:
        part = df.select(F.lit(name).alias("constraint_name"), F.col("violations").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("passed", F.col("violations") == 0)


# The columns of the fact that a check needs; checks that aren't named here only count rows.
CHECK_COLUMNS = {
    **{f"fk_{fk}": [fk] for fk, _ in FK_COLUMNS},
    "nulls": ["chart_date", "chart_position", "streams"],
    "duplicates": dd.ENTRY_KEY,
    "spot_check": [*dd.ENTRY_KEY, "streams"],
}


def schema_differences(spark: SparkSession, store: ChartStore, tables=None) -> DataFrame:
    """The columns of the loaded tables that are missing or of another type than declared."""
    t = _loaded(spark, store, tables)
    rows = []
    for name in LOADED_TABLES:
        found = {f.name: f.dataType.simpleString() for f in t[name].schema}
        declared = {f.name: f.dataType.simpleString() for f in LOADED_SCHEMAS[name]}
        rows += [(name, c, kind, found.get(c)) for c, kind in declared.items() if found.get(c) != kind]
    return spark.createDataFrame(rows, "table_name string, column_name string, expected_type string, actual_type string")


def validation_report(spark: SparkSession, store: ChartStore, schema: bool = False) -> DataFrame:
    """One row per check with its violations, plus an overall row counting failed checks.

    With ``schema`` the first check counts the columns that are missing or of another type.  A check
    that needs a missing column fails with null violations, and the others run.
    """
    t = _loaded(spark, store)

    def orphans(fk: str, parent: str) -> DataFrame:
        return dq_orphans(spark, store, t, [(fk, parent)]).select("orphan_rows")

    found = F.coalesce(F.max("found"), F.lit(False))
    checks = {
        "row_counts": lambda: dq_row_counts(spark, store, tables=t).agg(F.count(F.when(~F.col("match"), 1))),
        **{f"fk_{fk}": lambda fk=fk, parent=parent: orphans(fk, parent) for fk, parent in FK_COLUMNS},
        "nulls": lambda: dq_nulls(spark, store, tables=t).select("null_rows"),
        "duplicates": lambda: dq_duplicates(spark, store, tables=t).select("duplicate_groups"),
        "spot_check": lambda: dq_spot_check(spark, store, tables=t).agg(F.when(found, 0).otherwise(1)),
    }
    if schema:
        checks = {"schema": lambda: schema_differences(spark, store, t).agg(F.count("*"))} | checks
    parts = []
    for name, violations in checks.items():
        runs = set(CHECK_COLUMNS.get(name, [])) <= set(t["chart_entries"].columns)
        counted = violations().toDF("violations") if runs else spark.range(1).select(F.lit(None).alias("violations"))
        parts.append(counted.select(F.lit(name).alias("check"), F.col("violations").cast("bigint")))
    results = reduce(DataFrame.unionByName, parts).withColumn("passed", F.coalesce(F.col("violations") == 0, F.lit(False)))
    overall = results.agg(
        F.lit("overall").alias("check"), F.count(F.when(~F.col("passed"), 1)).cast("bigint").alias("violations")
    ).withColumn("passed", F.col("violations") == 0)
    return results.unionByName(overall).select("check", "passed", "violations")


def run_validate(spark: SparkSession, store: ChartStore, strict: bool = True, schema: bool = False) -> DataFrame:
    """Write the validation report; with ``strict`` an overall FAIL raises.

    With ``schema`` the columns of the loaded tables are checked first: a warning and the table
    ``schema_differences`` beside the report name those that are missing or of another type.
    """
    if schema:
        schema_differences(spark, store).write.mode("overwrite").parquet(store.validation + "/schema_differences")
        for r in spark.read.parquet(store.validation + "/schema_differences").collect():
            warnings.warn(f"{r.table_name}.{r.column_name} should be {r.expected_type} and is {r.actual_type or 'missing'}", stacklevel=2)
    validation_report(spark, store, schema).write.mode("overwrite").parquet(store.validation + "/report")
    if set(dd.ENTRY_KEY) <= set(loaded_table(spark, store, "chart_entries").columns):
        dq_duplicate_examples(spark, store).write.mode("overwrite").parquet(store.validation + "/duplicate_examples")
    report = spark.read.parquet(store.validation + "/report")
    if strict:
        failed = report.where(~F.col("passed")).select("check").collect()
        if failed:
            raise StageFailed("validation failed: " + ", ".join(r["check"] for r in failed))
    return report


# Reports --------------------------------------------------------------------


def _report_inputs(spark: SparkSession, store: ChartStore):
    v = store.loaded.current()
    return tuple(loaded_table(spark, store, name, v) for name in ("chart_entries", "tracks", "artists", "region"))


def top_tracks_report(spark: SparkSession, store: ChartStore, year: int = REPORT_YEAR) -> DataFrame:
    fact, tracks, artists, _ = _report_inputs(spark, store)
    return rp.top_tracks_year(fact, tracks, artists, year, TOP_TRACKS)


def top_artists_report(spark: SparkSession, store: ChartStore, approx: bool = False) -> DataFrame:
    _, tracks, artists, _ = _report_inputs(spark, store)
    return rp.top_artists_by_tracks(artists, tracks, TOP_ARTISTS, approx=approx)


def snapshot_report(
    spark: SparkSession, store: ChartStore, day: dt.date = REPORT_DATE, region_id: int = REPORT_REGION_ID
) -> DataFrame:
    fact, tracks, artists, regions = _report_inputs(spark, store)
    return rp.chart_snapshot(fact, tracks, artists, regions, day, region_id, SNAPSHOT_SIZE)


def report_names(year: int = REPORT_YEAR, day: dt.date = REPORT_DATE, region_id: int = REPORT_REGION_ID):
    return (
        f"top_{TOP_TRACKS}_tracks_{year}",
        f"top_{TOP_ARTISTS}_artists_by_songs",
        f"top_{SNAPSHOT_SIZE}_{day.isoformat()}_region{region_id}",
    )


def run_reports(
    spark: SparkSession,
    store: ChartStore,
    year: int = REPORT_YEAR,
    day: dt.date = REPORT_DATE,
    region_id: int = REPORT_REGION_ID,
) -> DataFrame:
    """Write the three reports as CSV files with header; returns (report_name, row_count).

    Each report is at most a few hundred rows after its ordered limit, so it
    is written as one file in report order.
    """
    reports = [
        top_tracks_report(spark, store, year),
        top_artists_report(spark, store),
        snapshot_report(spark, store, day, region_id),
    ]
    names = report_names(year, day, region_id)
    counts = [(name, write_report(df, store, name).count()) for name, df in zip(names, reports, strict=True)]
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def write_report(df: DataFrame, store: ChartStore, name: str) -> DataFrame:
    """Write a report as one CSV file with header, in its order, and read it back."""
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(store.report(name))
    return read_csv(df.sparkSession, store.report(name), df.schema)


# Whole jobs -----------------------------------------------------------------


def run_charts(spark: SparkSession, raw: DataFrame, store: ChartStore, strict: bool = True) -> DataFrame:
    """Normalise, load, validate and report; a failing stage stops the later ones."""
    run_normalize(spark, raw, store)
    run_load(spark, store)
    report = run_validate(spark, store, strict=strict)
    run_reports(spark, store)
    return report


def _fresh_store(spark: SparkSession) -> ChartStore:
    return ChartStore(spark, new_run_dir(spark, "charts"))


def _normalized_store(spark: SparkSession, data_dir: str) -> ChartStore:
    store = _fresh_store(spark)
    run_normalize(spark, scan_charts(spark, data_dir), store)
    return store


def _loaded_store(spark: SparkSession, data_dir: str) -> ChartStore:
    store = _normalized_store(spark, data_dir)
    run_load(spark, store)
    return store


# Queries over the export of a data folder -----------------------------------


def scan_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw chart lines with the declared schema; fails on a missing or retyped column."""
    return read_raw_charts(spark, charts_path(data_dir))


def charts_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_report(spark, file_schemas(spark, charts_path(data_dir)), RAW_CHART_SCHEMA, trim_names=True)


def charts_landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_manifest(spark, charts_path(data_dir))


def charts_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the raw export; the text profile is written next to it in a run folder."""
    write_text_profile(spark, data_dir, new_run_dir(spark, "charts-profile") + "/initial_data_profile")
    return column_profile(scan_charts(spark, data_dir))


def profile_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return head(scan_charts(spark, data_dir), "line_no", 10)


def write_text_profile(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the text profile (column list, column info, sample lines) as one text file."""
    raw = scan_charts(spark, data_dir)
    lines = profile_text_lines(raw, column_profile(raw), head(raw, "line_no", 5))
    lines.orderBy("section", "k").select("line").coalesce(1).write.mode("overwrite").text(path)
    return spark.read.text(path)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = spark.read.parquet(charts_path(data_dir)).columns
    return spark.createDataFrame(
        ops.header_mapping(cols), "position int, source_name string, column_name string"
    )


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.null_tokens(scan_charts(spark, data_dir))


def filter_chart_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.filter_chart_kind(scan_charts(spark, data_dir))


def parse_chart_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.date_texts(scan_charts(spark, data_dir))


def charts_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_charts(scan_charts(spark, data_dir))


def charts_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines without a valid date, written to a quarantine table of their own."""
    return saved(ops.rejects(scan_charts(spark, data_dir)), "charts-rejects")


def charts_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_normalize(spark, scan_charts(spark, data_dir), _fresh_store(spark))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dimension(spark, _normalized_store(spark, data_dir), "artists")


def dim_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dimension(spark, _normalized_store(spark, data_dir), "region")


def dim_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dimension(spark, _normalized_store(spark, data_dir), "tracks")


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts_normalize(spark, data_dir)


def chart_entries_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fact_normalized(spark, _normalized_store(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return dd.duplicate_groups(chart_entries_normalized(spark, data_dir))


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return dd.mark_duplicates(chart_entries_normalized(spark, data_dir))


def dedupe_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return dd.dedupe_stats(chart_entries_normalized(spark, data_dir))


def duplicate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return dd.duplicate_examples(chart_entries_normalized(spark, data_dir))


def dedupe_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return dd.dedupe_fact(chart_entries_normalized(spark, data_dir))


def charts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_table(spark, _loaded_store(spark, data_dir), "chart_entries")


def load_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_table(spark, _loaded_store(spark, data_dir), "tracks")


def partition_years_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return partition_years(charts_load(spark, data_dir))


def partition_sizes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _loaded_store(spark, data_dir)
    return partition_sizes(spark, store.loaded.current_path("chart_entries"))


def table_row_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_row_counts(spark, _loaded_store(spark, data_dir))


def _on_loaded(check):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return check(spark, _loaded_store(spark, data_dir))

    query.__name__ = check.__name__ + "_query"
    query.__doc__ = check.__doc__
    return query


dq_row_counts_query = _on_loaded(dq_row_counts)
dq_orphans_query = _on_loaded(dq_orphans)
dq_nulls_query = _on_loaded(dq_nulls)
dq_spot_check_query = _on_loaded(dq_spot_check)
dq_reconcile_query = _on_loaded(dq_reconcile)
dq_constraints_query = _on_loaded(dq_constraints)


def dq_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of duplicated entry keys; up to three of them are written beside the validation report."""
    store = _loaded_store(spark, data_dir)
    dq_duplicate_examples(spark, store).write.parquet(store.validation + "/duplicate_examples")
    return dq_duplicates(spark, store)


def top_tracks_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year's top tracks, also written as a CSV report."""
    store = _loaded_store(spark, data_dir)
    return write_report(top_tracks_report(spark, store), store, report_names()[0])


def top_artists_by_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artists with the most tracks, also written as a CSV report."""
    store = _loaded_store(spark, data_dir)
    return write_report(top_artists_report(spark, store), store, report_names()[1])


def chart_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart of one day and region, also written as a CSV report."""
    store = _loaded_store(spark, data_dir)
    return write_report(snapshot_report(spark, store), store, report_names()[2])


def dq_sample_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fixed one-in-a-hundred sample of entry ids with the loaded fact."""
    return dq_reconcile(spark, _loaded_store(spark, data_dir), sample_every=100)


def top_artists_by_tracks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_artists_report(spark, _loaded_store(spark, data_dir), approx=True)


def top_tracks_every_year(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, tracks, artists, _ = _report_inputs(spark, _loaded_store(spark, data_dir))
    return rp.top_tracks_every_year(fact, tracks, artists, TOP_TRACKS)


def chart_snapshot_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, tracks, artists, regions = _report_inputs(spark, _loaded_store(spark, data_dir))
    return rp.chart_snapshot_all_regions(fact, tracks, artists, regions, REPORT_DATE, SNAPSHOT_SIZE)


def charts_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_validate(spark, _loaded_store(spark, data_dir), strict=False)


def charts_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_reports(spark, _loaded_store(spark, data_dir))


def charts_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_charts(spark, scan_charts(spark, data_dir), _fresh_store(spark))


def charts_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned region: first and last chart day and the days without a chart in between."""
    return ops.region_coverage(ops.clean_charts(scan_charts(spark, data_dir)))


def charts_track_url_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(track, artist) pairs of the cleaned lines with more than one url, and the url the load keeps."""
    return ops.track_url_conflicts(ops.clean_charts(scan_charts(spark, data_dir)))


def charts_track_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken run of a track on a region's loaded chart."""
    fact, tracks, artists, regions = _report_inputs(spark, _loaded_store(spark, data_dir))
    return trends.track_runs(fact, tracks, artists, regions)


def charts_monthly_artist_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly streams, share and rank of every artist in every region, for the dashboard."""
    fact, _, artists, regions = _report_inputs(spark, _loaded_store(spark, data_dir))
    return trends.monthly_artist_shares(fact, artists, regions)


def charts_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks, streams and regions of every artist of the loaded charts, joint names split."""
    fact, tracks, artists, _ = _report_inputs(spark, _loaded_store(spark, data_dir))
    return trends.artist_credits(fact, tracks, artists)


def charts_daily_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily chart with position before, movement, peak and days on the chart."""
    fact, tracks, artists, regions = _report_inputs(spark, _loaded_store(spark, data_dir))
    return trends.daily_movement(fact, tracks, artists, regions)


def _world_store(spark: SparkSession, data_dir: str) -> ChartStore:
    """The export of all regions, normalised and loaded."""
    store = _fresh_store(spark)
    run_normalize(spark, read_raw_charts(spark, f"{data_dir.rstrip('/')}/{WORLD_TABLE}"), store)
    run_load(spark, store)
    return store


def charts_hit_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every new hit spread over the regions of the world export."""
    fact, tracks, artists, regions = _report_inputs(spark, _world_store(spark, data_dir))
    return trends.hit_spread(fact, tracks, artists, regions)


def charts_region_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike the listening of every two regions of the world export is."""
    fact, _, _, regions = _report_inputs(spark, _world_store(spark, data_dir))
    return region_similarity(fact, regions)
