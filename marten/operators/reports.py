"""Chart reports over the loaded star schema.

Year and date predicates always add the ``chart_year`` partition column, so
the scan reads only the matching yearly partition; predicates on
``chart_date`` alone would not prune.  Top-k outputs use ordered limits
(executed as a per-task top-k followed by a merge), and per-group top-k
first cuts every group inside hash buckets before the final ranking so no
group is ranked in one task in full.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marten.functions.format import thousands

# Buckets each year's groups are spread over before the final per-year top-k.
TOPK_BUCKETS = 64


def in_year(fact: DataFrame, year: int) -> DataFrame:
    return fact.where((F.col("chart_year") == F.lit(year)) & (F.year("chart_date") == F.lit(year)))


def on_date(fact: DataFrame, day: dt.date) -> DataFrame:
    return fact.where((F.col("chart_year") == F.lit(day.year)) & (F.col("chart_date") == F.lit(day)))


def _named_totals(fact: DataFrame, tracks: DataFrame, artists: DataFrame, *keys: str) -> DataFrame:
    """Streams summed by the keys, track name and the track's artist name, as `total`.

    Summed by track first, so that the joins take a row per track and not per chart entry.
    """
    per_track = fact.groupBy(*keys, "track_id").agg(F.sum("streams").alias("total"))
    t = tracks.select("track_id", "track_name", F.col("artist_id").alias("_track_artist"))
    a = artists.select(F.col("artist_id").alias("_track_artist"), "artist_name")
    named = per_track.join(t, "track_id").join(a, "_track_artist")
    return named.groupBy(*keys, "track_name", "artist_name").agg(F.sum("total").alias("total"))


def _ties():
    return [F.col("track_name").asc_nulls_last(), F.col("artist_name").asc_nulls_last()]


def top_tracks_year(fact, tracks, artists, year: int, k: int = 10) -> DataFrame:
    """The k (track_name, artist_name) groups with the most streams in ``year``."""
    totals = _named_totals(in_year(fact, year), tracks, artists)
    top = totals.orderBy(F.col("total").desc_nulls_first(), *_ties()).limit(k)
    return top.select("track_name", "artist_name", thousands(F.col("total")).alias("total_streams"))


def top_tracks_every_year(fact, tracks, artists, k: int = 10) -> DataFrame:
    """Per loaded year, the k groups of ``top_tracks_year`` with their rank."""
    totals = _named_totals(fact, tracks, artists, "chart_year").withColumnRenamed("total", "total_streams")
    order = [F.col("total_streams").desc_nulls_first(), *_ties()]
    bucket = F.abs(F.xxhash64("track_name", "artist_name")) % F.lit(TOPK_BUCKETS)
    pre = (
        totals.withColumn("_b", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy("chart_year", "_b").orderBy(*order)))
        .where(F.col("_r") <= k)
    )
    ranked = pre.withColumn("rank", F.row_number().over(Window.partitionBy("chart_year").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "chart_year", "rank", "track_name", "artist_name", F.col("total_streams").cast("bigint")
    )


def top_artists_by_tracks(artists, tracks, k: int = 50, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """The k artist names with the most distinct tracks (exact, or HyperLogLog++ estimate)."""
    joined = tracks.select("track_id", "artist_id").join(artists.select("artist_id", "artist_name"), "artist_id")
    count = F.approx_count_distinct("track_id", rsd) if approx else F.count_distinct("track_id")
    per = joined.groupBy("artist_name").agg(count.cast("bigint").alias("unique_song_count"))
    return per.orderBy(F.col("unique_song_count").desc(), F.col("artist_name").asc_nulls_last()).limit(k)


def _snapshot_rows(fact, tracks, artists, regions):
    return (
        fact.join(tracks.select("track_id", "track_name", F.col("track_id").alias("dim_track_id")), "track_id", "left")
        .join(artists.select("artist_id", "artist_name", F.col("artist_id").alias("dim_artist_id")), "artist_id", "left")
        .join(regions.select("region_id", "country_name", F.col("region_id").alias("dim_region_id")), "region_id", "left")
    )


def chart_snapshot(fact, tracks, artists, regions, day: dt.date, region_id: int, k: int = 200) -> DataFrame:
    """First k entries of one date and region by position, names joined, streams formatted."""
    rows = on_date(fact, day).where(F.col("region_id") == F.lit(region_id))
    top = rows.orderBy(F.col("chart_position").asc_nulls_last(), F.col("entry_id").asc()).limit(k)
    named = _snapshot_rows(top, tracks, artists, regions)
    return named.select(
        "entry_id", "chart_date", "chart_position",
        F.col("dim_track_id").alias("track_id"), F.col("dim_artist_id").alias("artist_id"),
        "track_name", "artist_name", F.col("dim_region_id").alias("region_id"), "country_name",
        thousands(F.col("streams")).alias("streams"),
    ).orderBy(F.col("chart_position").asc_nulls_last(), "entry_id")


def chart_snapshot_all_regions(fact, tracks, artists, regions, day: dt.date, k: int = 200) -> DataFrame:
    """For every region charting on ``day``: its first k entries by position."""
    w = Window.partitionBy("region_id").orderBy(F.col("chart_position").asc_nulls_last(), F.col("entry_id").asc())
    rows = on_date(fact, day).withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    named = _snapshot_rows(rows, tracks, artists, regions)
    return named.select(
        "region_id", "country_name", "chart_position", "entry_id", F.col("dim_track_id").alias("track_id"),
        "track_name", "artist_name", "streams",
    )
