"""The attention model against a plain version of it, and its slopes against small steps; texts are made up."""

from __future__ import annotations

import math
import random

import numpy as np
from made_up import sentence
from pyspark.sql import functions as F

from marten.llm.quality import FEATURES, HIDDEN, PASSAGE_BYTES, SAMPLE_PASSAGES, AttentionModel, encode_passages, fit_quality, spread_passages


def model(rng):
    shapes = {"v": (FEATURES + 1, HIDDEN), "u": (FEATURES + 1, HIDDEN), "w": (HIDDEN,), "c": (FEATURES + 1,), "b": (1,)}
    return AttentionModel(**{k: rng.normal(0, 0.5, s) for k, s in shapes.items()})


def texts():
    rng = random.Random(9)
    return ["", "x", *(sentence(rng, n) for n in (5, 200, 700))]


def plain_score(m, passages):
    logits, votes = [], []
    for x in passages:
        hidden = [math.tanh(x @ m.v[:, h]) / (1 + math.exp(-(x @ m.u[:, h]))) for h in range(HIDDEN)]
        logits.append(math.exp(sum(a * b for a, b in zip(hidden, m.w, strict=True))))
        votes.append(float(x @ m.c))
    return 1 / (1 + math.exp(-(sum(a * v for a, v in zip(logits, votes, strict=True)) / sum(logits) + m.b[0])))


def test_scores_like_a_plain_sum():
    m = model(np.random.default_rng(1))
    x, passages = encode_passages(texts())
    ends = np.cumsum(passages)
    expected = [plain_score(m, x[e - n : e].astype(float)) for e, n in zip(ends, passages, strict=True)]
    assert np.allclose(m.score(texts()), expected, atol=1e-6)


def test_slopes_like_small_steps():
    m, y = model(np.random.default_rng(2)), np.array([0, 1, 1, 0, 1.0])
    x, passages = encode_passages(texts())
    x = x.astype(float)

    def loss():
        p = m.parts(x, passages)[-1]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    used = int(np.argmax(x.sum(axis=0)))
    slopes = m._slopes(x, passages, y)
    for name, at in (("v", (used, 3)), ("u", (used, 5)), ("w", (2,)), ("c", (used,)), ("b", (0,))):
        values, step = getattr(m, name), 1e-5
        values[at] += step
        high = loss()
        values[at] -= 2 * step
        assert math.isclose((high - loss()) / (2 * step), slopes[name][at], rel_tol=1e-3, abs_tol=1e-7), name
        values[at] += step


def test_long_documents_teach_too(spark):
    rng = random.Random(5)
    rows = [(i, ("good clean prose " if i % 2 else "win $$$ now!!! ") * rng.randint(2_000, 3_000), i % 2) for i in range(24)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    m = fit_quality(df, df.select("doc_id", "quality"))
    assert m.score(["good clean prose " * 9])[0] > 0.7 > 0.3 > m.score(["win $$$ now!!! " * 9])[0]
    spread = df.select(spread_passages(F.col("text")).alias("t"), "text").collect()
    assert all(len(r.t) == SAMPLE_PASSAGES * PASSAGE_BYTES and r.t[:600] == r.text[:600] and r.t[-600:] == r.text[-600:] for r in spread)
