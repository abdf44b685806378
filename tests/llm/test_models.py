"""Held-out accuracy of the learnt scores, and what they say of odd rows."""

from __future__ import annotations

import os
import random

import pytest
from made_up import ODD_TEXTS, sentence
from pyspark.sql import functions as F

from marten.llm.language import UNDETERMINED, PhraseCounter, identify_language, sample_texts
from marten.llm.quality import AttentionModel, fit_quality, keep_good_documents, score_quality


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    return [spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels")]


def test_language_of_held_out_documents(documents):
    docs = documents[0].where("lang is not null")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    out = identify_language(docs.where(held), sample_texts(docs.where(~held)), "doc_id", "lang", (F.length("text") > 200).alias("long"))
    right = {r.long: r.share for r in out.groupBy("long").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("share")).collect()}
    assert right[True] > 0.97, right


def test_phrases_against_plain_search():
    rng = random.Random(4)
    sample = sentence(rng, 80)
    text = sentence(rng, 30) + "Qq"

    def phrases(text):
        count, at = 1, 0
        while at < len(text):
            size = next((n for n in range(len(text) - at, 0, -1) if text[at : at + n] in sample), 0)
            at += max(size, 1)
            count += at < len(text)
        return count

    assert abs(PhraseCounter({"x": sample}).phrases([text[:200].lower()])[0, 0] - phrases(text[:200].lower())) <= 1


def test_letters_of_many_scripts_are_told_apart():
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 1200)]
    counter = PhraseCounter({"x": "".join(letters[:600]), "y": "".join(letters[600:])})
    assert counter.phrases(["".join(letters[500:560]), "".join(letters[1100:1160])]).tolist() == [[1, 61], [61, 1]]


def test_language_of_odd_texts(spark):
    rows = [*enumerate([*ODD_TEXTS, "123 456", "river river"]), (None, "stone"), (3, "stone")]
    df = spark.createDataFrame([(*r, "zz") for r in rows], "doc_id long, text string, lang_pred string")
    out = identify_language(df, {"a": "river stone", "b": "flod sten"}, "doc_id", "text").collect()
    assert len(out) == len(rows)
    for r in out:
        assert (r.lang_pred == UNDETERMINED) == (not any(map(str.isalpha, r.text or ""))) and 0 <= r.score <= 1
    assert {r.lang_pred for r in identify_language(df, {}, "doc_id").collect()} == {UNDETERMINED}
    assert sample_texts(df.limit(0).withColumn("lang", F.lit("x"))) == {}


def test_quality_of_held_out_documents(documents):
    docs, labels = documents
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = fit_quality(docs, labels.where(~held))
    rows = score_quality(docs, model, "doc_id").join(labels.where(held), "doc_id").collect()
    good, bad = ([r.quality_score for r in rows if r.quality == q] for q in (1, 0))
    above = sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad)
    assert above > 0.9, above


def test_attention_prefers_the_telling_passage():
    rng = random.Random(9)
    texts = [sentence(rng, 300) + (" buy now click here " * 30 if i % 2 else "") + sentence(rng, 300) for i in range(200)]
    model = AttentionModel.fit(texts, [1 - i % 2 for i in range(200)])
    scores = model.score(texts)
    assert min(scores[::2]) > max(scores[1::2])


def test_quality_of_odd_texts(spark):
    rows = [*enumerate(ODD_TEXTS), (None, "stone"), (3, "stone"), (3, "x" * 200_000)]
    df = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, quality_score double")
    labels = spark.createDataFrame([(1, 1), (3, 0), (None, 1), (4, None)], "doc_id long, quality int")
    out = score_quality(df, fit_quality(df, labels), "doc_id").collect()
    assert len(out) == len(rows) and all(0 <= r.quality_score <= 1 for r in out)
    kept = keep_good_documents(df, labels.limit(0))
    assert kept.columns == df.columns and kept.count() == len(rows)
