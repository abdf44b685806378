"""Document quality by attention over passages.

A document is a bag of passages. Each passage is encoded as a hashed histogram of its three-byte
strings; a gated attention learns from document labels alone which passages decide, and a logistic
output scores the weighted passage representation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.blocks import in_blocks

PASSAGE_BYTES = 600
FEATURES = 1024
HIDDEN = 16
#: Labelled documents that the model is fitted on, and the passages that a longer one of them gives.
SAMPLE_DOCS = 4_000
SAMPLE_PASSAGES = 33
#: Steps of the fit, each on 64 documents.
STEPS = 1_600
THRESHOLD = 0.3


def encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row for each passage, its histogram and the share of repeats in it, and each text's number of passages (one at least)."""
    raw = [t.encode() for t in texts]
    sizes = np.array([len(r) for r in raw], np.int64)
    passages = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    data = np.frombuffer(b"\0\0".join(raw) + b"\0\0", np.uint8).astype(np.uint32)
    real = np.arange(sizes.sum()) + np.repeat(2 * np.arange(len(texts)), sizes)
    mixed = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(22)
    mixed = mixed[real]
    firsts = np.cumsum(passages) - passages
    passage = np.repeat(firsts, sizes) + (np.arange(len(mixed)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) // PASSAGE_BYTES
    counts = np.bincount(passage * FEATURES + mixed, minlength=int(passages.sum()) * FEATURES)
    counts = counts.reshape(-1, FEATURES).astype(np.float32)
    length = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    repeats = 1 - (counts > 0).sum(axis=1, keepdims=True) / length
    return np.hstack([np.sqrt(counts / length), repeats.astype(np.float32)]), passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Gated attention: weight of a passage ~ exp(w . (tanh(x V) * sigmoid(x U))), score sigmoid(z c + b)."""

    v: np.ndarray
    u: np.ndarray
    w: np.ndarray
    c: np.ndarray
    b: np.ndarray

    def parts(self, x: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, ...]:
        starts = np.cumsum(passages) - passages
        tanh, gate = np.tanh(x @ self.v), _sigmoid(x @ self.u)
        logit = (tanh * gate) @ self.w
        weight = np.exp(logit - np.repeat(np.maximum.reduceat(logit, starts), passages))
        weight /= np.repeat(np.add.reduceat(weight, starts), passages)
        vote = x @ self.c
        return tanh, gate, weight, vote, _sigmoid(np.add.reduceat(weight * vote, starts) + self.b)

    def score(self, texts: list[str]) -> np.ndarray:
        return self.parts(*encode_passages(texts))[-1].astype(float) if texts else np.zeros(0)

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], seed: int = 7) -> AttentionModel:
        """Adam on the log loss over whole documents; without texts every score is one half."""
        rng = np.random.default_rng(seed)
        shapes = {"v": (FEATURES + 1, HIDDEN), "u": (FEATURES + 1, HIDDEN), "w": (HIDDEN,), "c": (FEATURES + 1,), "b": (1,)}
        model = cls(**{k: rng.normal(0, 0.3 if k in "vuw" else 0, s).astype(np.float32) for k, s in shapes.items()})
        y, moments = np.array(labels, np.float32), {k: [0.0, 0.0] for k in shapes}
        groups = [encode_passages(texts[i : i + 64]) for i in range(0, len(texts), 64)]
        for step in range(1, STEPS + 1) if groups else ():
            g = rng.integers(len(groups))
            for k, slope in model._slopes(*groups[g], y[g * 64 : g * 64 + 64]).items():
                m = moments[k]
                m[0], m[1] = 0.9 * m[0] + 0.1 * slope, 0.99 * m[1] + 0.01 * slope**2
                change = m[0] / (1 - 0.9**step) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
                setattr(model, k, (getattr(model, k) - 0.02 * change).astype(np.float32))
        return model

    def _slopes(self, x: np.ndarray, passages: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        tanh, gate, weight, vote, score = self.parts(x, passages)
        error = (score - y) / len(y)
        own = np.repeat(error, passages)
        mean = np.repeat(np.add.reduceat(weight * vote, np.cumsum(passages) - passages), passages)
        logit = own * weight * (vote - mean)
        hidden = logit[:, None] * self.w
        return {
            "v": x.T @ (hidden * gate * (1 - tanh**2)),
            "u": x.T @ (hidden * tanh * gate * (1 - gate)),
            "w": (tanh * gate).T @ logit,
            "c": x.T @ (own * weight),
            "b": error.sum(keepdims=True),
        }


def spread_passages(text: Column) -> Column:
    """The text, or of a text with more than SAMPLE_PASSAGES passages so many of them, spread from its start to its end."""
    step = (F.length(text) - PASSAGE_BYTES) / (SAMPLE_PASSAGES - 1)
    places = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_PASSAGES - 1)), lambda i: (1 + i * step).cast("int"))
    parts = F.transform(places, lambda at: F.substr(text, at, F.lit(PASSAGE_BYTES)))
    return F.when(F.length(text) <= SAMPLE_PASSAGES * PASSAGE_BYTES, text).otherwise(F.array_join(parts, ""))


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality") -> AttentionModel:
    """A model fitted on at most SAMPLE_DOCS labelled documents, chosen by a hash of their id.

    Of very long ones it reads SAMPLE_PASSAGES passages from start to end. `labels` holds doc_id and the
    label (0 or 1). Null labels, ids and texts are left out; a repeated document counts as often as it occurs.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    few = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    rows = docs.select("doc_id", F.col(text).alias("text")).where("text is not null").join(F.broadcast(few), "doc_id")
    sample = rows.select(spread_passages(F.col("text")).alias("text"), "label").orderBy(F.xxhash64("text", "label")).limit(SAMPLE_DOCS).collect()
    return AttentionModel.fit([r.text for r in sample], [r.label for r in sample])


def score_quality(docs: DataFrame, model: AttentionModel, *keep: str | Column, text: str = "text", score: str = "quality_score") -> DataFrame:
    """The `keep` columns of every row with one named `score`, from 0 to 1 (higher: better), over the whole text.

    A null text counts as empty; an empty one is a single passage without features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scores = in_blocks(pa.float64(), lambda texts: shared.value.score(texts))
    return docs.select(*keep, scores(F.col(text)).alias(score))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least `threshold`, with the columns they had."""
    names = [f"`{c}`" for c in docs.columns]
    scored = score_quality(docs, fit_quality(docs, labels), *names, score="__score")
    return scored.where(F.col("__score") >= threshold).select(*names)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_quality(docs, fit_quality(docs, labels.where(~held_out)), "doc_id", held_out.alias("held_out"))
    return scored.select(
        "doc_id", "held_out", F.col("quality_score").alias("score"), (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted")
    )
