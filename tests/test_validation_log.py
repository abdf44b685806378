"""The log of validation runs, with made-up reports."""

from __future__ import annotations

import warnings

import pytest

from marten.plans.charts import ChartStore
from marten.plans.storage import VersionedTables, new_run_dir
from marten.plans.validation_log import ValidationLog


def test_runs_changes_and_alerts(spark, monkeypatch):
    log = ValidationLog(spark, ChartStore(spark, new_run_dir(spark, "test-log")))

    def add(run_no, **violations):
        rows = [(check, n == 0, n) for check, n in violations.items()]
        log.add(run_no, spark.createDataFrame(rows, "check string, passed boolean, violations long"))

    assert log.results().count() == log.alerts().count() == 0
    with pytest.warns(UserWarning, match="run 1: nulls broke with 2 violations"):
        add(1, nulls=2, orphans=0)
    with pytest.warns(UserWarning, match="run 4: orphans broke"):
        add(4, nulls=5, orphans=1, extra=0)
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        add(5, nulls=0, orphans=3)
        add(4, nulls=0, orphans=0)
        add(5, nulls=9, orphans=0)
    expected = {
        (1, "nulls", False, 2, "broken"), (1, "orphans", True, 0, "same"),
        (4, "nulls", False, 5, "same"), (4, "orphans", False, 1, "broken"), (4, "extra", True, 0, "same"),
        (5, "nulls", True, 0, "fixed"), (5, "orphans", False, 3, "same"),
    }
    assert sorted(map(tuple, log.results().collect())) == sorted(expected)
    assert sorted(map(tuple, log.alerts().collect())) == [(1, "nulls", 2), (4, "orphans", 1)]
    with pytest.raises(ValueError, match="older"):
        add(3, nulls=0)
    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(VersionedTables, "commit", lambda *a: (_ for _ in ()).throw(OSError("lost at the commit")))
        add(6, nulls=1)
    assert log.results().count() == len(expected) and log.alerts().count() == 2
