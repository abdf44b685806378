"""The charts job on the odd tables (null words, padding, bad dates, repeated lines) against SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marten.operators import chart_trends as trends
from marten.operators import charts as ops
from marten.operators import dedupe as dd
from marten.plans import charts as jobs
from marten.plans import charts_sql as sql
from marten.plans.storage import new_run_dir
from marten.sources.charts import read_raw_charts
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    return read_raw_charts(spark, jobs.charts_path(odd_dir))


@pytest.fixture(scope="module")
def store(spark, raw):
    """Normalise and load once; validation and reports read the committed load."""
    s = jobs.ChartStore(spark, new_run_dir(spark, "test-charts"))
    jobs.run_normalize(spark, raw, s)
    jobs.run_load(spark, s)
    return s


def test_scan_and_head(raw, odd_dir):
    assert_same(raw, odd_dir, sql.RAW_CHART_LINES_SQL)
    assert_same(jobs.head(raw, "line_no", 10), odd_dir, sql.PROFILE_HEAD_SQL, ordered=True)


def test_null_words_and_kind_filter(raw, odd_dir):
    assert_same(ops.null_tokens(raw), odd_dir, sql.CHART_NULL_WORDS_SQL)
    assert_same(ops.filter_chart_kind(raw), odd_dir, sql.TOP200_LINES_SQL)


def test_date_texts(raw, odd_dir):
    assert_same(ops.date_texts(raw), odd_dir, sql.DATE_TEXTS_SQL)


def test_clean_and_rejects(raw, odd_dir):
    assert_same(ops.clean_charts(raw), odd_dir, sql.CLEAN_CHART_LINES_SQL)
    assert_same(ops.rejects(raw), odd_dir, sql.UNDATED_LINES_SQL)


def test_dimensions(spark, store, odd_dir):
    assert_same(jobs.read_dimension(spark, store, "artists"), odd_dir, sql.ARTIST_DIMENSION_SQL)
    assert_same(jobs.read_dimension(spark, store, "region"), odd_dir, sql.REGION_DIMENSION_SQL)
    assert_same(jobs.read_dimension(spark, store, "tracks"), odd_dir, sql.TRACK_DIMENSION_SQL)


def test_fact_files(spark, store, odd_dir):
    assert_same(spark.read.parquet(store.fact_full), odd_dir, sql.FACT_WITH_NAMES_SQL)
    assert_same(jobs.read_fact_normalized(spark, store), odd_dir, sql.FACT_IDS_SQL)


def test_duplicates_and_dedupe(spark, store, odd_dir):
    fact = jobs.read_fact_normalized(spark, store)
    assert_same(dd.duplicate_groups(fact), odd_dir, sql.DUPLICATE_KEY_GROUPS_SQL)
    assert_same(dd.mark_duplicates(fact), odd_dir, sql.DUPLICATED_ENTRIES_SQL)
    assert_same(dd.duplicate_examples(fact), odd_dir, sql.FIRST_DUPLICATED_ENTRIES_SQL, ordered=True)
    assert_same(dd.dedupe_stats(fact), odd_dir, sql.DEDUPE_SUMMARY_SQL)
    assert_same(dd.dedupe_fact(fact), odd_dir, sql.DEDUPED_FACT_SQL)


def test_dedupe_is_idempotent(spark, store):
    once = dd.dedupe_fact(jobs.read_fact_normalized(spark, store))
    twice = dd.dedupe_fact(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_loaded_tables(spark, store, odd_dir):
    fact = jobs.loaded_table(spark, store, "chart_entries").select(
        "entry_id", "artist_id", "track_id", "region_id", "chart_date", "chart_position", "streams", "chart_year"
    )
    assert_same(fact, odd_dir, sql.LOADED_FACT_SQL)
    assert_same(jobs.loaded_table(spark, store, "tracks"), odd_dir, sql.TRACK_DIMENSION_SQL)
    assert_same(jobs.table_row_counts(spark, store), odd_dir, sql.LOADED_ROW_COUNTS_SQL)
    assert_same(jobs.partition_years(jobs.loaded_table(spark, store, "chart_entries")), odd_dir,
                sql.YEAR_PARTITIONS_SQL, ordered=True)


def test_quarantine_holds_the_rejected_lines(spark, raw, store):
    rejected = sorted(map(str, ops.rejects(raw).collect()))
    assert sorted(map(str, jobs.loaded_table(spark, store, "rejects").collect())) == rejected and rejected


def test_partition_sizes_match_rows(spark, store):
    sizes = jobs.partition_sizes(spark, store.loaded.current_path("chart_entries"))
    years = jobs.partition_years(jobs.loaded_table(spark, store, "chart_entries")).where("rows > 0")
    assert sorted(r[:2] for r in sizes.select("chart_year", "rows").collect()) == sorted(
        tuple(r) for r in years.collect()
    )
    assert all(r["files"] >= 1 and r["bytes"] > 0 for r in sizes.collect())


def test_quality_checks(spark, store, odd_dir):
    assert_same(jobs.dq_row_counts(spark, store), odd_dir, sql.ROW_COUNT_CHECK_SQL)
    assert_same(jobs.dq_orphans(spark, store), odd_dir, sql.ORPHAN_CHECK_SQL)
    assert_same(jobs.dq_nulls(spark, store), odd_dir, sql.NULL_CHECK_SQL)
    assert_same(jobs.dq_duplicates(spark, store), odd_dir, sql.DUPLICATE_CHECK_SQL)
    assert_same(jobs.dq_spot_check(spark, store), odd_dir, sql.SPOT_CHECK_SQL)
    assert_same(jobs.dq_reconcile(spark, store), odd_dir, sql.RECONCILE_ALL_SQL)
    assert_same(jobs.dq_reconcile(spark, store, sample_every=100), odd_dir, sql.RECONCILE_SAMPLE_SQL)
    assert_same(jobs.dq_constraints(spark, store), odd_dir, sql.CONSTRAINT_CHECK_SQL)
    assert_same(jobs.validation_report(spark, store), odd_dir, sql.VALIDATION_SUMMARY_SQL)


def test_written_reports(spark, store):
    """The CSV files say what the reports say."""
    written = {r.report_name: r.row_count for r in jobs.run_reports(spark, store).collect()}
    tracks, artists, snapshot = jobs.report_names()
    assert written == {tracks: 10, artists: min(50, jobs.loaded_table(spark, store, "artists").select("artist_name").distinct().count()), snapshot: 0}
    top = jobs.top_tracks_report(spark, store)
    assert jobs.write_report(top, store, tracks).collect() == top.collect()


def test_snapshot_of_a_present_region(spark, store, odd_dir):
    """The standing region id may be absent; a region that charts on the day gives its chart."""
    fact = jobs.loaded_table(spark, store, "chart_entries")
    day, region = fact.groupBy("chart_date", "region_id").count().orderBy(F.desc("count"), "chart_date").first()[:2]
    snap = jobs.snapshot_report(spark, store, day, region).collect()
    assert 0 < len(snap) <= 200
    positions = [(r["chart_position"], r["entry_id"]) for r in snap]
    assert positions == sorted(positions)


def test_load_rerun_after_stop(spark, raw, odd_dir, monkeypatch):
    s = jobs.ChartStore(spark, new_run_dir(spark, "test-charts-rerun"))
    jobs.run_normalize(spark, raw, s)
    jobs.run_load(spark, s)
    with monkeypatch.context() as stop:
        stop.delattr(jobs, "_write_partitioned_fact")
        with pytest.raises(NameError):
            jobs.run_load(spark, s)
    assert_same(jobs.table_row_counts(spark, s), odd_dir, sql.LOADED_ROW_COUNTS_SQL)
    jobs.run_load(spark, s)
    assert_same(jobs.table_row_counts(spark, s), odd_dir, sql.LOADED_ROW_COUNTS_SQL)


def test_strict_validation_fails_on_damaged_load(spark, store):
    """A fact with an orphan id and a repeated key must fail the checks."""
    v = store.loaded.current()
    fact = jobs.loaded_table(spark, store, "chart_entries", v)
    damaged = fact.unionByName(fact.limit(1)).unionByName(
        fact.limit(1).withColumn("artist_id", F.lit(-1).cast("bigint")).withColumn("entry_id", F.lit(-1).cast("bigint"))
    )
    bad = jobs.ChartStore(spark, new_run_dir(spark, "test-charts-damaged"))
    bad_v = bad.loaded.begin()
    for t in ["artists", "tracks", "region", "chart_entries_clean"]:
        jobs.loaded_table(spark, store, t, v).write.parquet(bad.loaded.path(bad_v, t))
    damaged.write.partitionBy("chart_year").parquet(bad.loaded.path(bad_v, "chart_entries"))
    bad.loaded.commit(bad_v)
    for name in jobs.DIMENSIONS:
        jobs.write_csv(jobs.read_dimension(spark, store, name), bad.dim_csv(name))
    report = {r["check"]: r for r in jobs.validation_report(spark, bad).collect()}
    assert not report["fk_artist_id"]["passed"] and not report["duplicates"]["passed"]
    assert not report["row_counts"]["passed"] and not report["overall"]["passed"]
    with pytest.raises(jobs.StageFailed):
        jobs.run_validate(spark, bad, strict=True)


def test_region_coverage(raw, odd_dir):
    assert_same(ops.region_coverage(ops.clean_charts(raw)), odd_dir, sql.REGION_COVERAGE_SQL)


def test_track_url_conflicts(raw, odd_dir):
    assert_same(ops.track_url_conflicts(ops.clean_charts(raw)), odd_dir, sql.TRACK_URL_CONFLICTS_SQL)


def test_runs_shares_and_credits(spark, store, odd_dir):
    fact, tracks, artists, regions = jobs._report_inputs(spark, store)
    runs = trends.track_runs(fact, tracks, artists, regions)
    assert_same(runs, odd_dir, sql.TRACK_RUNS_SQL)
    assert runs.agg(F.sum("streams")).first()[0] == fact.agg(F.sum("streams")).first()[0]
    assert_same(trends.monthly_artist_shares(fact, artists, regions), odd_dir, sql.MONTHLY_ARTIST_SHARES_SQL)
    assert_same(trends.artist_credits(fact, tracks, artists), odd_dir, sql.ARTIST_CREDITS_SQL)
    assert_same(trends.daily_movement(fact, tracks, artists, regions), odd_dir, sql.DAILY_MOVEMENT_SQL)


def test_hit_spread(spark, small_dir):
    assert assert_same(jobs.charts_hit_spread(spark, small_dir), small_dir, sql.HIT_SPREAD_SQL) > 0


def test_missing_files_stop_the_load_or_leave_empty_tables(spark, raw, odd_dir):
    class Lacking(jobs.ChartStore):
        lost = set()

        def dim_csv(self, name):
            return super().dim_csv(name) + ("-lost" if name in self.lost else "")

    s = Lacking(spark, new_run_dir(spark, "test-charts-missing"))
    jobs.run_normalize(spark, raw, s)
    full = jobs.run_load(spark, s)
    s.lost = {"region", "tracks"}
    with pytest.raises(FileNotFoundError, match="tracks, region"):
        jobs.run_load(spark, s)
    assert s.loaded.current() == full
    with pytest.warns(UserWarning, match="region"):
        jobs.run_load(spark, s, on_missing="skip")
    before = {r.table_name: r.rows for r in jobs.table_row_counts(spark, s, full).collect()}
    assert {tuple(r) for r in jobs.load_summary(spark, s).collect()} == {
        ("artists", True, before["artists"]), ("tracks", False, 0), ("region", False, 0), ("chart_entries", True, before["chart_entries"]),
    }


def test_validation_without_a_column(spark, store):
    v = store.loaded.current()
    bad = jobs.ChartStore(spark, new_run_dir(spark, "test-charts-column"))
    bad_v = bad.loaded.begin()
    for t in ["artists", "region", "chart_entries_clean"]:
        jobs.loaded_table(spark, store, t, v).write.parquet(bad.loaded.path(bad_v, t))
    jobs.loaded_table(spark, store, "tracks", v).withColumn("url", F.lit(1)).write.parquet(bad.loaded.path(bad_v, "tracks"))
    jobs.loaded_table(spark, store, "chart_entries", v).drop("streams").write.partitionBy("chart_year").parquet(bad.loaded.path(bad_v, "chart_entries"))
    bad.loaded.commit(bad_v)
    for name in jobs.DIMENSIONS:
        jobs.write_csv(jobs.read_dimension(spark, store, name), bad.dim_csv(name))
    with pytest.warns(UserWarning, match="chart_entries.streams should be bigint and is missing"):
        report = {r["check"]: (r["passed"], r["violations"]) for r in jobs.run_validate(spark, bad, strict=False, schema=True).collect()}
    assert report == {
        "schema": (False, 2), "row_counts": (True, 0), "fk_artist_id": (True, 0), "fk_track_id": (True, 0), "fk_region_id": (True, 0),
        "nulls": (False, None), "duplicates": (True, 0), "spot_check": (False, None), "overall": (False, 3),
    }
    good = {r["check"]: r["passed"] for r in jobs.validation_report(spark, store, schema=True).collect()}
    assert len(good) == 9 and all(good.values())


def test_reports_keep_empty_names_apart_from_missing_ones(spark, store):
    rows = spark.createDataFrame([("", "1"), (None, "2"), ("x", "3")], "track_name string, total_streams string")
    assert sorted(map(tuple, jobs.write_report(rows, store, "names").collect()), key=str) == [("", "1"), ("x", "3"), (None, "2")]
