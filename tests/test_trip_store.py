"""Trip periods and master tables when runs stop or drop everything."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marten.plans import trips as jobs
from marten.plans.storage import VersionedTables, new_run_dir

JUNE, JULY = "2025_06", "2025_07"


def counts(spark, store):
    return {r.period: r.cleaned_rows for r in jobs.stored_period_counts(spark, store).collect()}


def test_reruns(spark, odd_dir, monkeypatch):
    raw = jobs.scan_trips(spark, odd_dir)
    store = jobs.TripStore(new_run_dir(spark, "test-trips"))
    jobs.write_cleaned(raw, store)
    before = counts(spark, store)
    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(VersionedTables, "commit", lambda *a: (_ for _ in ()).throw(OSError("lost at the commit")))
        jobs.write_cleaned(raw.limit(3), store)
    assert counts(spark, store) == before and set(before) == {JUNE, JULY}
    jobs.write_cleaned(raw.withColumn("fare_amount", F.lit(-1.0)), store, [JULY])
    assert counts(spark, store) == {JUNE: before[JUNE]}
    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(VersionedTables, "commit", lambda *a: (_ for _ in ()).throw(OSError("lost at the commit")))
        jobs.create_master(spark, store, JUNE)
    assert jobs.create_master(spark, store, JUNE).count() > 0
    with pytest.raises(FileExistsError):
        jobs.create_master(spark, store, JUNE)
