"""Ranked documents against scores worked out one by one."""

from __future__ import annotations

import math
import re

from made_up import corpus

from marten.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def by_hand(docs, items, k):
    docs = [(i, own) for i, text in docs if i is not None and (own := terms(text))]
    count, length = len(docs), sum(len(own) for _, own in docs)
    out = {}
    for item in {i for i, t in items if i is not None}:
        asked = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for doc_id, own in docs:
            m, score = 10 + 90 * len(own) * count // length, 0
            for t in asked:
                tf, df = own.count(t), sum(t in other for _, other in docs)
                score += math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score:
                scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1):
            out[item, rank] = (doc_id, -score)
    return out


def found(spark, docs, items, k):
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id int, text string, score int")
    rows = ranking.rank_documents(docs, spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"), k).collect()
    assert len({(r.item_id, r.rank) for r in rows}) == len(rows)
    return {(r.item_id, r.rank): (r.doc_id, r.score) for r in rows}


DOCS = [*corpus(), (900, "Été 42 x7 ÉTÉ é"), (901, "Stone,stone;STONE"), (902, "river " * 30_000 + "stone"), (900, "stone 42")]
ITEMS = [(1, "river stone"), (2, "Candle market candle"), (2, "GARDEN 日本語のテキスト"), (3, None), (4, "unheard"), (5, "42 été x7"), (None, "river"), (6, "")]


def test_same_as_scoring_every_document(spark, monkeypatch):
    for k in (1, 4, 500):
        assert found(spark, DOCS, ITEMS, k) == by_hand(DOCS, ITEMS, k)
    monkeypatch.setattr(ranking, "QUERY_CHARS", 30)
    monkeypatch.setattr(ranking, "INDEXED_BYTES", 400)
    assert found(spark, DOCS, ITEMS, 4) == by_hand(DOCS, ITEMS, 4)


def test_empty_tables(spark):
    assert found(spark, [], ITEMS, 3) == found(spark, DOCS, [], 3) == found(spark, [(1, None), (2, "")], ITEMS, 3) == {}
