"""Raw files as they land: names, empty files and schemas that differ."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from marten.sources.files import NoInputFiles, file_schemas, landing_manifest, schema_report
from marten.sources.trips import RAW_TRIP_SCHEMA, SchemaMismatch, read_raw_trips


def land(df, folder, name):
    """One Parquet file of that name."""
    df.coalesce(1).write.parquet(str(folder / "staged" / name))
    (folder / "in" / "sub").mkdir(parents=True, exist_ok=True)
    shutil.copy(next((folder / "staged" / name).glob("*.parquet")), folder / "in" / name)


@pytest.fixture
def trips(spark, odd_dir):
    return read_raw_trips(spark, f"{odd_dir}/taxi_trips.parquet").limit(50)


def test_manifest_counts_every_file(spark, tmp_path, trips):
    land(trips, tmp_path, "b c+d%20[1].parquet")
    land(trips.limit(0), tmp_path, "none.parquet")
    (tmp_path / "in" / "a.parquet").touch()
    rows = {r.file_name: (r.row_count, r.non_empty) for r in landing_manifest(spark, str(tmp_path / "in")).collect()}
    assert rows == {"b c+d%20[1].parquet": (50, True), "none.parquet": (0, False), "a.parquet": (0, False)}


def test_no_files(spark, tmp_path):
    for check in (landing_manifest, file_schemas, read_raw_trips):
        with pytest.raises(NoInputFiles):
            check(spark, str(tmp_path))


@pytest.mark.parametrize("change", ["missing", "retyped"])
def test_one_file_with_another_schema(spark, tmp_path, trips, change):
    other = trips.drop("extra") if change == "missing" else trips.withColumn("extra", F.col("extra").cast("int"))
    land(trips, tmp_path, "a.parquet")
    land(other, tmp_path, "z [1].parquet")
    with pytest.raises(SchemaMismatch):
        read_raw_trips(spark, str(tmp_path / "in"))
    report = {r.column_name: r for r in schema_report(spark, file_schemas(spark, str(tmp_path / "in")), RAW_TRIP_SCHEMA).collect()}
    assert [name for name, r in report.items() if not r.matches] == ["extra"]
    assert report["extra"].present == (change == "retyped")
    assert report["extra"].actual_type == ("double" if change == "missing" else "double, int")
