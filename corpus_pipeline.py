"""Turns raw documents into token sequences for language-model training, one stage after another.

Bad documents go, then near duplicates, then long strings that documents share, then documents that hold
benchmark items; what is left is encoded. Every stage reads what the one before it wrote. The first one
names each row, and the others decide by that name, as a doc_id may be missing or repeat.

Null and empty texts pass through all stages, but only one of them is left, as they are copies of each other.
Texts are always judged and encoded whole, however long. Columns that `documents` has beyond those that the
stages use stay, unless they are named like one that the stages add: `token_ids`, `n_tokens`, `reversible`
and names that begin with two underscores are dropped at the start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.leaks import drop_leaked_documents
from marten.llm.pieces import default_model, encode_and_decode
from marten.llm.quality import keep_good_documents
from marten.llm.repeats import Passages, byte_values
from marten.llm.simhash import drop_near_duplicates
from marten.llm.suffixes import cut_repeated_strings
from marten.plans.storage import new_run_dir

#: The column that names each row, from the first stage to the last but one.
ROW = "__row"
#: What the last stage adds.
TOKENS = ["token_ids", "n_tokens", "reversible"]
#: Shared strings go from this many bytes on: fifty words or so, if they are short.
SHARED = Passages(byte_values, length=200, anchor=40)


def by_row(docs: DataFrame, work: Callable[[DataFrame], DataFrame], name: str | Column = ROW) -> DataFrame:
    """What `work` makes of the documents if `name` stands for the doc_id."""
    named = docs.withColumns({"__doc_id": F.col("doc_id"), "doc_id": F.col(name) if isinstance(name, str) else name})
    return work(named).withColumn("doc_id", F.col("__doc_id")).drop("__doc_id")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a classifier fitted on `labels` doesn't reject, each row with a name of its own."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).withColumn(ROW, F.monotonically_increasing_id())


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest doc_id, if any has one."""
    return by_row(docs, drop_near_duplicates, F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW))


def cut_shared_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the strings of SHARED that occur more than once; n_chars follows the text."""
    return by_row(docs, lambda rows: cut_repeated_strings(rows, SHARED)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no item of `benchmark`."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return by_row(docs, lambda rows: drop_leaked_documents(rows, items))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with `token_ids` (little-endian 32-bit integers), their number, and whether decoding gives the text back."""
    return encode_and_decode(docs, default_model(), decoded="__decoded").select(
        *[f"`{c}`" for c in docs.columns if c != ROW], "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        (F.col("__decoded") == F.coalesce("text", F.lit(""))).alias("reversible"),
    )


STAGES = [
    ("good documents", keep_good),
    ("near duplicates", drop_copies),
    ("shared strings", cut_shared_strings),
    ("benchmark items", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`, each written out before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    docs = docs.drop(*TOKENS, *[c for c in docs.columns if c.startswith("__")])
    for _, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(path := new_run_dir(spark, "corpus"))
        docs = spark.read.parquet(path)
    return docs
