"""Removes word passages that were already said earlier in the corpus."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.repeats import Passages, cut, marks, repeated_segments, single_windows, variants, word_values

WINDOW = Passages(word_values, length=20, anchor=6)


def remove_repeated_windows(docs: DataFrame, window: Passages = WINDOW) -> DataFrame:
    """(doc_id, kept, units, spans) for every row: its words without those in a window that also starts earlier.

    Earlier is a smaller doc_id, or the same document further up; windows are judged on the input.
    `kept` joins the remaining words by a space, `units` counts the words before, and `spans` holds
    the removed runs as word positions. Null texts have no words. Rows without a doc_id stay whole and
    take no part; rows that share a doc_id count as one document.
    """
    segments = repeated_segments(docs, window)
    each = variants(segments)
    places = each.where("variants > 1").select("doc_id", "start", "windows", "single")
    alone = each.where("variants = 1").select("doc_id", "start", "windows")
    kept = alone.unionByName(single_windows(docs, places, window, first=True))
    return cut(docs, marks(segments, kept), window, lambda text: text.encode().split(), lambda parts: b" ".join(chain(*parts)).decode(), "string")


def deduplicate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without repeated windows, as counts and a digest."""
    out = remove_repeated_windows(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return out.select("doc_id", F.col("units").alias("n_words"), removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
