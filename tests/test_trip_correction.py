"""Corrections of a stored month, against counts of whole rows; the corrected file is made up."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marten.plans import trips as jobs
from marten.plans.storage import VersionedTables, new_run_dir
from marten.plans.trip_correction import correct_month, read_changes
from tests.oracle import normalized

JUNE, JULY = "2025_06", "2025_07"


def rows(df):
    return Counter(normalized(map(tuple, df.collect())))


def test_corrected_month(spark, odd_dir, monkeypatch):
    raw, store = jobs.scan_trips(spark, odd_dir), jobs.TripStore(new_run_dir(spark, "test-correction"))
    jobs.write_cleaned(raw, store)
    jobs.create_master(spark, store, JULY)
    before, stored = rows(jobs.read_master(spark, store, JULY)), rows(jobs.read_cleaned(spark, store))

    july = raw.where(F.col("source_file").contains("2025-07"))
    new = july.where("VendorID <> 1").unionByName(july.where("PULocationID = 132"))
    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(VersionedTables, "commit", lambda *a: (_ for _ in ()).throw(OSError("lost at the commit")))
        correct_month(spark, store, new, JULY)
    assert rows(jobs.read_master(spark, store, JULY)) == before and rows(jobs.read_cleaned(spark, store)) == stored

    report = correct_month(spark, store, new, JULY).collect()
    after = rows(jobs.read_master(spark, store, JULY))
    changes = {"removed": Counter(), "added": Counter()}
    for *trip, change, trips in normalized(map(tuple, read_changes(spark, store, JULY).collect())):
        changes[change][tuple(trip)] += trips
    assert changes == {"removed": before - after, "added": after - before} and all(changes.values())
    assert all(r.trips_after == r.trips_before - r.removed + r.added for r in report)
    assert sum(r.removed for r in report) == (before - after).total() and sum(r.trips_before for r in report) == before.total()
    kept = rows(jobs.read_cleaned(spark, store).where(F.col("period") == JUNE))
    assert kept == Counter({row: n for row, n in stored.items() if row[-1] == JUNE})

    again = correct_month(spark, store, new, JULY).collect()
    assert again and all(r.removed == r.added == 0 and r.revenue_before == r.revenue_after for r in again)
    with pytest.raises(ValueError, match=JULY):
        correct_month(spark, store, raw.where(F.col("source_file").contains("2025-06")), JULY)
