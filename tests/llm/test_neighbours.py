"""Nearest neighbours found through the graph against comparing with every vector."""

from __future__ import annotations

import numpy as np

from marten.llm import neighbours
from marten.llm.neighbours import build_index, search_index

SCHEMA = "id long, vector array<double>, node string"


def brute_force(rows, queries, k):
    out = {}
    vectors = {i: np.array(v) for i, v in rows}
    for q in queries:
        own = vectors[q]
        scores = [(-round(float(own @ v / np.linalg.norm(own) / np.linalg.norm(v)), 12), i) for i, v in vectors.items() if i != q]
        out[q] = sorted(scores)[:k]
    return out


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 24))
    points = centres[rng.integers(0, 8, 3000)] + rng.normal(size=(3000, 24)) * 0.7
    points[100:400] = points[7]  # one vector many times
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = search_index(build_index(df), df.where("id % 20 = 0"), 5).collect()
    expected = brute_force(rows, range(0, 3000, 20), 5)
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((-round(r.score, 12), r.id))
    assert set(got) == set(expected) and all(len(v) == 5 and v == sorted(v) for v in got.values())
    assert np.mean([len(set(got[q]) & set(expected[q])) / 5 for q in expected]) > 0.95
    assert got[120] == expected[120]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [1.0, None]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, []),
            (9, [0.0, 3.0]), (9, [0.0, 3.0]), (None, [1.0, 1.0]), (10, [1.0, 1.0, 1.0]), (11, [-1.0, 0.0]), (9, [1.0, 0.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = search_index(build_index(df), df, 5).collect()
    assert {(r.query_id, r.id) for r in found} == {(a, b) for a in (1, 2, 9, 11) for b in (1, 2, 9, 11) if a != b}
    assert [(r.rank, r.id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == 1] == [(1, 2, 1.0), (2, 9, 1.0), (3, 11, -1.0)]
    assert search_index(build_index(df.limit(0)), df, 5).count() == 0


def test_all_of_many_equal_vectors_are_found(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(100, 140)] + [(i, rng.normal(size=3).tolist()) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    found = search_index(build_index(df), df.where("id = 103"), 25).orderBy("rank").collect()
    assert [r.id for r in found] == [i for i in range(100, 126) if i != 103]


def test_points_and_queries_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 500)
    monkeypatch.setattr(neighbours, "ASKED", 40)
    points = np.random.default_rng(7).normal(size=(4000, 32))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    index = build_index(df)
    assert max(r["count"] for r in index.graphs.groupBy("shard").count().collect()) < 700
    expected, got = brute_force(rows, range(0, 4000, 20), 5), {}
    for r in search_index(index, df.where("id % 20 = 0"), 5).collect():
        got.setdefault(r.query_id, set()).add(r.id)
    assert np.mean([len(got[q] & {i for _, i in expected[q]}) / 5 for q in expected]) > 0.95
