"""Deliveries against ids and entries worked out line by line; all lines are made up."""

from __future__ import annotations

import random

import pytest

from marten.plans import chart_delivery, charts as jobs
from marten.plans.chart_delivery import run_delivery
from marten.plans.storage import new_run_dir
from marten.sources.charts import RAW_CHART_SCHEMA

TABLES = ["artists", "tracks", "region", "chart_entries", "rejects"]


def lines(seed, size, years, first_line):
    rng = random.Random(seed)
    out = []
    for i in range(size):
        title, artist = f"Song {rng.randrange(12 + seed)}", rng.choice(["Ann", "Bo", None, "Cy, Ann", f"New {seed}"])
        day = rng.choice([f"{rng.choice(years)}-03-0{rng.randrange(1, 4)}"] * 9 + ["not-a-date"])
        region = rng.choice(["Peru", None, "Global", f"Land {seed}"])
        out.append((first_line + i, title, rng.randrange(1, 4), day, artist, f"u{i}-{seed}", region, "top200", "SAME_POSITION", float(rng.randrange(5))))
    return out


class ByHand:
    """The tables as plain dictionaries."""

    def __init__(self):
        self.artists, self.tracks, self.regions, self.urls, self.facts, self.rejects, self.lines = {}, {}, {}, {}, {}, set(), 0

    def deliver(self, rows):
        for name in sorted({r[6] for r in rows} - set(self.regions), key=lambda n: (n is None, n)):
            self.regions[name] = len(self.regions) + 1
        for line_no, title, rank, day, artist, url, region, _, _, streams in rows:
            artist_id = self.artists.setdefault(artist, len(self.artists) + 1)
            track_id = self.tracks.setdefault((title, artist_id), len(self.tracks) + 1)
            self.urls.setdefault(track_id, url)
            self.lines += 1
            if day == "not-a-date":
                self.rejects.add((line_no, day))
                continue
            key = (artist_id, track_id, self.regions[region], day, rank)
            self.facts[key] = max(self.facts.get(key, (-1, 0)), (int(streams), -self.lines))

    def tables(self):
        return {
            "artists": {(i, n) for n, i in self.artists.items()},
            "tracks": {(i, t, a, self.urls[i]) for (t, a), i in self.tracks.items()},
            "region": {(i, n) for n, i in self.regions.items()},
            "rejects": self.rejects,
            "chart_entries": {(-neg, *key, streams, int(key[3][:4])) for key, (streams, neg) in self.facts.items()},
        }


def stored(spark, store):
    found = {}
    for name in TABLES:
        rows = jobs.loaded_table(spark, store, name)
        rows = rows.select("line_no", "date") if name == "rejects" else rows
        rows = rows.select("entry_id", "artist_id", "track_id", "region_id", rows.chart_date.cast("string"), "chart_position", "streams", "chart_year") if name == "chart_entries" else rows
        found[name] = [tuple(r) for r in rows.collect()]
        assert len(found[name]) == len(set(found[name]))
    return {name: set(rows) for name, rows in found.items()}


def test_deliveries_extend_repeat_and_stop(spark, monkeypatch):
    store = jobs.ChartStore(spark, new_run_dir(spark, "test-delivery"))
    parts = [lines(1, 150, [2018, 2019, 2020], 1), lines(2, 120, [2020, 2021], 1_000), lines(3, 40, [2018], 500)]
    first, second, third = (spark.createDataFrame(p, RAW_CHART_SCHEMA) for p in parts)
    expected = ByHand()
    jobs.run_normalize(spark, first, store)
    jobs.run_load(spark, store)
    expected.deliver(parts[0])
    assert stored(spark, store) == expected.tables()

    with monkeypatch.context() as stop:
        stop.delattr(chart_delivery, "_write_partitioned_fact")
        with pytest.raises(NameError):
            run_delivery(spark, store, second)
    assert stored(spark, store) == expected.tables()

    version = run_delivery(spark, store, second)
    expected.deliver(parts[1])
    assert stored(spark, store) == expected.tables()
    assert run_delivery(spark, store, second) == run_delivery(spark, store, second.limit(0)) == version == store.loaded.current()
    assert stored(spark, store) == expected.tables()

    run_delivery(spark, store, third)
    expected.deliver(parts[2])
    assert stored(spark, store) == expected.tables()
    kept = set(jobs.load_note(store, store.loaded.current())["kept"])
    assert kept == {"2019", "2020", "2021"}
