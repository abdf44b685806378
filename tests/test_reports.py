"""Chart reports on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from marten.operators import reports

DAY = dt.date(2021, 12, 7)


@pytest.fixture(scope="module")
def star(spark):
    """(fact, tracks, artists, regions): two artists share a name, and track 9 is unknown."""
    fact = [
        (1, 1, 1, 7, DAY, 2, 1_000, 2021), (2, 1, 1, 7, dt.date(2021, 1, 1), 1, 500, 2021), (3, 2, 2, 7, DAY, 1, 2_500, 2021),
        (4, 3, 3, 8, DAY, 1, 700, 2021), (5, 2, 4, 7, dt.date(2020, 5, 5), 1, 9_000, 2020), (6, 1, 9, 7, DAY, 3, 99_999, 2021),
    ]
    return (
        spark.createDataFrame(fact, "entry_id long, artist_id long, track_id long, region_id long, chart_date date, chart_position long, streams long, chart_year int"),
        spark.createDataFrame([(1, "Song", 1), (2, "Tune", 2), (3, "Song", 3), (4, "Old", 2)], "track_id long, track_name string, artist_id long"),
        spark.createDataFrame([(1, "Ann"), (2, "Bo"), (3, "Ann")], "artist_id long, artist_name string"),
        spark.createDataFrame([(7, "Here"), (8, "There")], "region_id long, country_name string"),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_tracks(star):
    fact, tracks, artists, _ = star
    assert rows(reports.top_tracks_year(fact, tracks, artists, 2021)) == [("Tune", "Bo", "2,500"), ("Song", "Ann", "2,200")]
    assert sorted(rows(reports.top_tracks_every_year(fact, tracks, artists, 1))) == [(2020, 1, "Old", "Bo", 9_000), (2021, 1, "Tune", "Bo", 2_500)]


def test_names_are_joined_after_summing(star):
    fact, tracks, artists, _ = star
    plan = reports.top_tracks_year(fact, tracks, artists, 2021)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") > plan.rindex("Join")


def test_top_artists(star):
    _, tracks, artists, _ = star
    assert rows(reports.top_artists_by_tracks(artists, tracks)) == [("Ann", 2), ("Bo", 2)]


def test_snapshots(star):
    first, second, unknown = (3, DAY, 1, 2, 2, "Tune", "Bo", 7, "Here", "2,500"), (1, DAY, 2, 1, 1, "Song", "Ann", 7, "Here", "1,000"), (6, DAY, 3, None, 1, None, "Ann", 7, "Here", "99,999")
    assert rows(reports.chart_snapshot(*star, DAY, 7)) == [first, second, unknown]
    assert sorted(rows(reports.chart_snapshot_all_regions(*star, DAY, 1))) == [(7, "Here", 1, 3, 2, "Tune", "Bo", 2_500), (8, "There", 1, 4, 3, "Song", "Ann", 700)]
