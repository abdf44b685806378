"""Compares the listening of regions pair by pair."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCTS_SCHEMA = "region_id_a long, region_id_b long, product double, shared_tracks long"


def region_similarity(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """For each pair of regions with entries: their names, tracks in common, and the cosine of their streams by track.

    The cosine is null if a region has no streams. Every task multiplies the matrix of its tracks and all regions
    with itself and returns one row for each pair of regions, however many tracks it has; so the ids of the
    regions, whose square is the size of the result, go to all tasks. Entries without a region don't count.
    """
    fact = fact.where(F.col("region_id").isNotNull())
    ids = np.array(sorted(r.region_id for r in fact.select("region_id").distinct().collect()), np.int64)

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(ids), len(ids)))
        for batch in batches:
            entries = batch.column("entries")
            track, entry = np.repeat(np.arange(len(entries)), entries.value_lengths()), entries.flatten()
            region = np.searchsorted(ids, entry.field("region_id"))
            weights = np.zeros((2, len(entries), len(ids)))
            weights[0, track, region] = entry.field("streams")
            weights[1, track, region] = 1
            sums += weights.transpose(0, 2, 1) @ weights
        a, b = np.triu_indices(len(ids))
        columns = [ids[a], ids[b], sums[0, a, b], sums[1, a, b].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["region_id_a", "region_id_b", "product", "shared_tracks"])

    # at most one entry for each region
    tracks = fact.groupBy("track_id", "region_id").agg(F.sum("streams").cast("double").alias("streams"))
    tracks = tracks.groupBy("track_id").agg(F.collect_list(F.struct("region_id", "streams")).alias("entries")).select("entries")
    pairs = tracks.mapInArrow(products, PRODUCTS_SCHEMA).groupBy("region_id_a", "region_id_b")
    pairs = pairs.agg(F.sum("product").alias("product"), F.sum("shared_tracks").alias("shared_tracks"))
    own = pairs.where("region_id_a = region_id_b").select(F.col("region_id_a").alias("region_id"), F.sqrt("product").alias("length"))
    own = own.join(regions, "region_id", "left")
    found = pairs.where("region_id_a < region_id_b")
    for end in ("a", "b"):
        names = {"region_id": f"region_id_{end}", "length": f"length_{end}", "country_name": f"country_{end}"}
        found = found.join(own.withColumnsRenamed(names), f"region_id_{end}")
    return found.select(
        "region_id_a", "region_id_b", "country_a", "country_b", "shared_tracks",
        F.try_divide("product", F.col("length_a") * F.col("length_b")).alias("similarity"),
    )
