"""Similarity of regions against SQL over the world export, and on made-up entries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marten.operators.similarity import region_similarity
from marten.plans import charts as jobs
from marten.plans.charts_sql import REGION_SIMILARITY_SQL
from tests.oracle import sql_rows

ENTRIES = "region_id long, track_id long, streams long"


def test_world_export(spark, small_dir):
    want = {row[:2]: row[2:] for row in sql_rows(small_dir, REGION_SIMILARITY_SQL)}
    found = {tuple(row)[:2]: tuple(row)[2:] for row in jobs.charts_region_similarity(spark, small_dir).collect()}
    assert len(found) == 72 * 71 // 2 and found.keys() == want.keys()
    for pair, (*names_and_tracks, similarity) in want.items():
        assert list(found[pair][:-1]) == names_and_tracks and found[pair][-1] == pytest.approx(similarity, rel=1e-9)


def test_made_up_regions(spark):
    """Region 7 shares no track, 9 has no streams, 11 no name, and some entries no region."""
    fact = spark.createDataFrame([(2, 1, 3), (2, 1, 1), (2, 2, 3), (5, 1, 8), (7, 3, 1), (9, 1, 0), (11, 2, 5), (None, 1, 9)], ENTRIES)
    regions = spark.createDataFrame([(2, "A"), (5, "B"), (7, "C"), (9, "D"), (11, None), (12, "no entries")], "region_id long, country_name string")

    def similar(fact):
        return {(r.region_id_a, r.region_id_b): r for r in region_similarity(fact, regions).collect()}

    found = similar(fact)
    assert len(found) == 10
    assert tuple(found[2, 5]) == (2, 5, "A", "B", 1, pytest.approx(0.8)) and tuple(found[2, 11]) == (2, 11, "A", None, 1, pytest.approx(0.6))
    assert tuple(found[5, 7])[4:] == (0, 0.0) and tuple(found[5, 9])[4:] == (1, None) and tuple(found[7, 9])[4:] == (0, None)
    scaled = similar(fact.withColumn("streams", F.col("streams") * F.when(F.col("region_id") == 2, 1000).otherwise(1)))
    assert all(scaled[k].similarity == (r.similarity and pytest.approx(r.similarity)) for k, r in found.items())
    assert similar(fact.limit(0)) == {}
