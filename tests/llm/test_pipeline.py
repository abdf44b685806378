"""The corpus pipeline end to end; all texts are made up."""

from __future__ import annotations

import importlib.util
import random
from pathlib import Path

import pytest
from made_up import ODD_TEXTS, sentence
from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def pipeline():
    spec = importlib.util.spec_from_file_location("corpus_pipeline", Path(__file__).parents[2] / "corpus_pipeline.py")
    module = importlib.util.module_from_spec(spec)
    spec.loader.exec_module(module)
    return module


def write(spark, folder, docs, labels, items):
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_what_it_should(spark, tmp_path, pipeline):
    rng = random.Random(7)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ra", "so") for b in ("ta", "ven", "dor", "lim", "sk", "no")]
    texts = {i: sentence(rng, 150, words) for i in range(60)}
    bad = {i: "$$ click >>> win!!! " * 30 + str(i) for i in range(60, 100)}
    shared = sentence(rng, 100, words)
    item, own = sentence(rng, 20, words), sentence(rng, 60, words)
    texts |= {200: texts[3], 201: texts[3].upper(), 202: own + " " + shared, 203: texts[5][::-1] + " " + shared, 204: sentence(rng, 50, words) + " " + item}
    docs = [(i, t, "en", "web", len(t)) for i, t in (texts | bad).items()] + [(None, None, None, None, None)]
    labels = [(i, int(i < 60), 0) for i in range(0, 100, 2)]
    write(spark, tmp_path / "in", docs, labels, [(1, item)])
    out = {r.doc_id: r for r in pipeline.run(spark, str(tmp_path / "in")).collect()}
    assert set(out) - {None} == (set(texts) - {200, 201, 204})
    assert out[202].text.strip() == own and out[202].n_chars == len(out[202].text)
    assert out[7].text == texts[7] and all(r.reversible and r.n_tokens > 1 for i, r in out.items() if i is not None)


def test_short_words_long_texts_and_clashing_columns(spark, tmp_path, pipeline):
    rng = random.Random(11)
    letters = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst"]
    passage, long = sentence(rng, 51, letters), sentence(rng, 150_000, letters)
    own = {i: sentence(rng, 40, letters) for i in range(4)}
    texts = own | {1: f"{own[1]} {passage} {own[0][::-1]}", 2: f"{passage} {own[2]}", 3: f"{own[3]} {passage}", 4: f"{long} {passage}", 5: None, 6: ""}
    write(spark, tmp_path / "in", [(i, t, "en", "web", len(t or "")) for i, t in texts.items()], [], [(1, "no such thing")])
    docs = spark.read.parquet(f"{tmp_path}/in/documents.parquet")
    clashing = {c: F.lit("given") for c in ("n_tokens", "reversible", "__marks", "__row", "marks", "score")}
    docs.withColumns(clashing).write.parquet(f"{tmp_path}/more/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tmp_path}/in/{name}.parquet").write.parquet(f"{tmp_path}/more/{name}.parquet")
    rows = {r.doc_id: r for r in pipeline.run(spark, f"{tmp_path}/more").collect()}
    left = {0: own[0], 1: own[1] + own[0][::-1], 2: own[2], 3: own[3], 4: long, 5: ""}  # the spaces around a passage may go with it
    assert {i: (r.text or "").replace(" ", "") for i, r in rows.items()} == {i: t.replace(" ", "") for i, t in left.items()}
    assert all(r.marks == r.score == "given" and r.reversible is True for r in rows.values())


def test_odd_and_empty_tables(spark, tmp_path, pipeline):
    docs = [(i, t, None, None, None) for i, t in enumerate(ODD_TEXTS)] + [(2, "again", None, None, 5)]
    write(spark, tmp_path / "odd", docs, [(1, None, None)], [(None, None)])
    assert pipeline.run(spark, str(tmp_path / "odd")).count() >= 5
    write(spark, tmp_path / "none", [], [], [])
    assert pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_rows_that_share_or_lack_an_id(spark, tmp_path, pipeline):
    rng = random.Random(3)
    one, two, three, four, five = (sentence(rng, 60) for _ in range(5))
    item = sentence(rng, 12, ["amber", "basil", "cedar", "delta"])
    rows = [(1, one), (1, one), (1, two), (2, three), (2, f"{four} {item}"), (3, two), (None, five), (None, five), (None, f"{item} {four[::-1]}")]
    write(spark, tmp_path / "in", [(i, t, "en", "web", len(t)) for i, t in rows], [], [(1, item)])
    out = pipeline.run(spark, str(tmp_path / "in"))
    assert sorted((r.doc_id or 0, r.text) for r in out.collect()) == sorted([(1, one), (1, two), (2, three), (0, five)])
    assert out.columns == [*(c.split()[0] for c in COLUMNS.split(", ")), "token_ids", "n_tokens", "reversible"]
