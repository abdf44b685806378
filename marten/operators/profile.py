"""Column profiles: position, type and non-null count of every column in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, data_type, non_null_count, row_count.

    All counts come from a single aggregation (count of each column plus
    count of rows), which Spark combines map-side; the one-row result is then
    unpivoted.  NaN counts as a value, empty text too.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)],
    )
    parts = []
    for i, f in enumerate(fields):
        parts.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_c{i}").alias("non_null_count"),
            )
        )
    return counts.select(F.explode(F.array(*parts)).alias("p"), "_rows").select(
        "p.position", "p.column_name", "p.data_type", "p.non_null_count", F.col("_rows").alias("row_count")
    )


def head(df: DataFrame, order_col: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col``, columns as stored."""
    return df.orderBy(F.col(order_col).asc()).limit(n)


def profile_text_lines(df: DataFrame, profile: DataFrame, sample: DataFrame) -> DataFrame:
    """Lines of a text profile: column list, per-column info and sample rows.

    Only the small profile and sample frames are formatted; the data itself
    has already been reduced to them.
    """
    cols = F.lit("columns: " + ", ".join(df.columns))
    info = profile.select(
        F.format_string("%d %s %s non-null=%d of %d", "position", "column_name", "data_type", "non_null_count", "row_count").alias("line"),
        F.lit(1).alias("section"), F.col("position").cast("bigint").alias("k"),
    )
    sample_lines = sample.select(
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in sample.columns])).alias("line"),
        F.lit(2).alias("section"),
        F.col(sample.columns[0]).cast("bigint").alias("k"),
    )
    header = df.sparkSession.range(1).select(cols.alias("line"), F.lit(0).alias("section"), F.lit(0).cast("bigint").alias("k"))
    return header.unionByName(info).unionByName(sample_lines)
