"""CSV records against Python's own CSV reader; all cells are made up, many to be hard to read."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import types as T

from marten.sources.csv_records import BadExport, read_csv_records

COLUMNS = T.StructType().add("title", "string").add("rank", "long").add("streams", "double")
CELLS = ["plain", " padded ", 'a "quoted" word', '"', '""', "a,b", "two\nlines", "CR LF\r\nbreak", "back\\slash\\", 'end\\"', "NA", "nan", "na", "", "é ü　", "\n\n", "x\n" * 40, ",", "\ttab"]


def write(path, rows, header=("title", "rank", "streams"), end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        out = csv.writer(file, lineterminator=end)
        out.writerow(header)
        out.writerows(rows)


def expected(rows):
    null = {"NA", "nan", ""}
    return [(i, None if t in null else t, r, None if s == "NaN" else float(s)) for i, (t, r, s) in enumerate(rows, 1)]


def made_up(size, seed=1):
    rng = random.Random(seed)
    return [(rng.choice(CELLS), rng.randrange(200), rng.choice(["1.0", "NaN", "2500"])) for _ in range(size)]


@pytest.mark.parametrize("split", ["300b", "100m"])
def test_records_keep_their_order_over_files_and_splits(spark, tmp_path, split):
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        rows, at = made_up(900), 0
        for i, size in enumerate([400, 1, 0, 200, 299]):
            write(tmp_path / f"part-{i}.csv", rows[at : at + size], end="\r\n" if i == 3 else "\n")
            at += size
        assert sorted(map(tuple, read_csv_records(spark, str(tmp_path), COLUMNS).collect())) == expected(rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_other_column_orders_and_more_columns(spark, tmp_path):
    write(tmp_path / "a.csv", [("x", 1, "2.0")])
    write(tmp_path / "b.csv", [("5.0", "more", 2, "y\nz")], header=("streams", "other", "rank", "title"))
    assert sorted(map(tuple, read_csv_records(spark, str(tmp_path), COLUMNS).collect())) == [(1, "x", 1, 2.0), (2, "y\nz", 2, 5.0)]


def test_lines_are_not_sorted_to_be_numbered(spark, tmp_path, capsys):
    write(tmp_path / "a.csv", made_up(50))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the text were too long to be broadcast itself
    try:
        read_csv_records(spark, str(tmp_path), COLUMNS).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_what_fails(spark, tmp_path):
    write(tmp_path / "short.csv", [("x", 1)], header=("title", "rank"))
    with pytest.raises(BadExport, match="streams"):
        read_csv_records(spark, str(tmp_path / "short.csv"), COLUMNS)
    write(tmp_path / "text.csv", [("x", "first", "1.0")])
    with pytest.raises(Exception, match="rank is not of type bigint: first"):
        read_csv_records(spark, str(tmp_path / "text.csv"), COLUMNS).collect()
    (tmp_path / "open.csv").write_text('title,rank,streams\n"x,1,2.0\n')
    with pytest.raises(BadExport, match="inside quotes"):
        read_csv_records(spark, str(tmp_path / "open.csv"), COLUMNS)
    (tmp_path / "cells.csv").write_text("title,rank,streams\nx,1\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv_records(spark, str(tmp_path / "cells.csv"), COLUMNS).collect()
