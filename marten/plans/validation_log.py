"""Keeps the results of all validation runs, and an alert for every check that broke."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.plans.charts import ChartStore, run_validate
from marten.plans.storage import VersionedTables

RESULTS_SCHEMA = "run_no long, check string, passed boolean, violations long, change string"
ALERTS_SCHEMA = "run_no long, check string, violations long"


def compared(report: DataFrame, last: DataFrame) -> DataFrame:
    """The report with the `change` of each check since the last run: 'broken', 'fixed' or 'same'.

    A check that the last run didn't have counts as passed before.
    """
    before = F.coalesce("before", F.lit(True))
    change = F.when(before & ~F.col("passed"), "broken").when(~before & F.col("passed"), "fixed").otherwise("same")
    return report.join(last.select("check", F.col("passed").alias("before")), "check", "left").withColumn("change", change).drop("before")


class ValidationLog:
    """The runs of one store. Each run is added whole or not at all, and only once."""

    def __init__(self, spark: SparkSession, store: ChartStore):
        self.spark, self.store = spark, store
        self.tables = VersionedTables(spark, f"{store.root}/validation_log")

    def runs(self) -> dict[int, str]:
        """The number of every run with the version that holds it; if two have added the same one, the first counts."""
        found: dict[int, str] = {}
        for version in sorted(self.tables.committed()):
            found.setdefault(int(self.tables.note(version)), version)
        return found

    def results(self) -> DataFrame:
        """(run_no, check, passed, violations, change) of all runs."""
        return self._read("results", RESULTS_SCHEMA, list(self.runs().values()))

    def alerts(self) -> DataFrame:
        """(run_no, check, violations) of every check that broke in a run."""
        return self._read("alerts", ALERTS_SCHEMA, list(self.runs().values()))

    def add(self, run_no: int, report: DataFrame) -> None:
        """Add a run's report and warn of each check that broke; a run that the log has already changes nothing."""
        runs = self.runs()
        if run_no in runs:
            return
        if runs and run_no < max(runs):
            raise ValueError(f"run {run_no} is older than the last one in the log, {max(runs)}")
        last = self._read("results", RESULTS_SCHEMA, [runs[max(runs)]] if runs else [])
        version = self.tables.begin()
        rows = compared(report, last).select(F.lit(run_no).cast("long").alias("run_no"), "check", "passed", "violations", "change")
        rows.write.parquet(self.tables.path(version, "results"))
        broken = self._read("results", RESULTS_SCHEMA, [version]).where("change = 'broken'").select("run_no", "check", "violations")
        broken.write.parquet(self.tables.path(version, "alerts"))
        self.tables.commit(version, str(run_no))
        for alert in self._read("alerts", ALERTS_SCHEMA, [version]).collect():
            warnings.warn(f"run {run_no}: {alert.check} broke with {alert.violations} violations", stacklevel=2)

    def validate(self, run_no: int) -> None:
        """Validate the newest load and add the results as this run, unless the log has it."""
        if run_no not in self.runs():
            self.add(run_no, run_validate(self.spark, self.store, strict=False))

    def _read(self, table: str, schema: str, versions: list[str]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.tables.path(v, table) for v in versions])
