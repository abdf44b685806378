"""Extends loaded chart tables by a further delivery of the export, without loading the old lines again.

Artists, tracks and regions keep their ids, and new ones are numbered on. Of the fact only the years with
new entries are written anew; the others are read where an earlier version stored them. All tables change
at one commit, so a delivery that stops on the way changes none.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.operators import charts as ops
from marten.operators import dedupe as dd
from marten.operators.keys import in_places, number_places
from marten.plans.charts import ChartStore, _write_partitioned_fact, dated_entries, load_note, loaded_table
from marten.plans.storage import saved
from marten.sources import fs


def stored_years(spark: SparkSession, store: ChartStore, version: str) -> dict[str, str]:
    """The version that stores each year of the fact, as seen from ``version``."""
    folders = fs.list_children(spark, store.loaded.path(version, "chart_entries"))
    own = {f.removeprefix("chart_year="): version for f in folders if f.startswith("chart_year=")}
    return load_note(store, version).get("kept", {}) | own


def run_delivery(spark: SparkSession, store: ChartStore, raw: DataFrame) -> str:
    """Add the raw lines of a delivery to the newest loaded tables; returns the version that holds them.

    New artists and tracks are numbered in the order of their first lines, new regions in name order, and
    entries on from the number of lines loaded so far. An entry key that is loaded already keeps the entry
    with the most streams, then the smallest id. Undated lines join the quarantine. A delivery that adds
    nothing, such as a repeated one, leaves the newest version as it is.

    ``chart_entries_clean`` holds the deduplicated entries of this delivery alone, so the checks that
    compare a whole load with its normalised files don't apply to extended tables.
    """
    loaded = store.loaded
    old = loaded.current()
    lines_before = load_note(store, old)["lines"]
    before = {name: loaded_table(spark, store, name, old) for name in ("artists", "tracks", "region", "rejects", "chart_entries")}
    clean = saved(in_places(ops.clean_lines(raw), [F.col("line_no").asc()]), "delivery")
    version = loaded.begin()

    def write(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(loaded.path(version, name))
        return spark.read.parquet(loaded.path(version, name))

    artists = write("artists", ops.more_artists(before["artists"], clean))
    regions = write("region", ops.more_regions(before["region"], clean))
    tracks = write("tracks", ops.more_tracks(before["tracks"], clean, artists))
    new_rejects = ops.undated_lines(clean).join(before["rejects"], "line_no", "left_anti")
    rejects = write("rejects", before["rejects"].unionByName(new_rejects))

    fact = ops.build_fact(number_places(clean, "entry_id", after=lines_before), artists, tracks, regions)
    new = write("chart_entries_clean", dd.dedupe_fact(ops.normalized_fact(fact)))
    years = [str(r.chart_year) for r in dated_entries(new).select("chart_year").distinct().collect()]
    same_years = before["chart_entries"].where(F.col("chart_year").isin([int(y) for y in years]))
    merged = dated_entries(dd.dedupe_fact(same_years.drop("chart_year").unionByName(new.where("chart_date is not null"))))
    _write_partitioned_fact(merged, loaded.path(version, "chart_entries"), same_years.count() + new.count())

    tables = {"artists": artists, "region": regions, "tracks": tracks, "rejects": rejects}
    added = sum(after.count() - before[name].count() for name, after in tables.items())
    if not added and (not years or spark.read.parquet(loaded.path(version, "chart_entries")).where(F.col("entry_id") > lines_before).isEmpty()):
        loaded.discard(version)
        return old
    kept = {y: at for y, at in stored_years(spark, store, old).items() if y not in years}
    loaded.commit(version, json.dumps({"lines": lines_before + clean.count(), "kept": kept}))
    return version
