"""What happens on the charts over time, and who is behind it: runs of tracks, monthly shares, single credits.

All of them read the loaded star schema. Chart entries are summed to the grain of the result before any
window or name is joined, so the largest region never lies in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marten.functions.text import strip_space


def named(rows: DataFrame, names: DataFrame, key: str) -> DataFrame:
    """The rows with the columns of a dimension; ids without a row there get nulls."""
    return rows.join(names, key, "left")


def on_chart_days(fact: DataFrame) -> DataFrame:
    """(region_id, chart_date, track_id, day, position, streams): a track's days on a region's chart.

    `day` numbers the region's chart days, those with entries of it, so a day on which the region has no
    chart leaves no gap. Several entries of a track on one day are one row.
    """
    daily = fact.groupBy("region_id", "chart_date", "track_id").agg(F.min("chart_position").alias("position"), F.sum("streams").alias("streams"))
    days = fact.select("region_id", "chart_date").distinct()
    days = days.withColumn("day", F.row_number().over(Window.partitionBy("region_id").orderBy("chart_date")))
    return daily.join(days, ["region_id", "chart_date"])


def with_names(rows: DataFrame, tracks: DataFrame, artists: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """The rows with the name of their track and of the track's artist, and that of their region if asked."""
    by_track = tracks.select("track_id", "track_name", F.col("artist_id").alias("of_artist"))
    by_artist = artists.select(F.col("artist_id").alias("of_artist"), "artist_name")
    rows = named(named(rows, by_track, "track_id"), by_artist, "of_artist").drop("of_artist")
    return rows if regions is None else named(rows, regions, "region_id")


def track_runs(fact: DataFrame, tracks: DataFrame, artists: DataFrame, regions: DataFrame) -> DataFrame:
    """The longest runs of successive chart days of a region on which a track is in its chart.

    Numbering all chart days and the track's own, both in order, gives the same difference for all days
    of a run.
    """
    own = Window.partitionBy("region_id", "track_id").orderBy("chart_date")
    runs = on_chart_days(fact).withColumn("run", F.col("day") - F.row_number().over(own))
    runs = runs.groupBy("region_id", "track_id", "run").agg(
        F.min("chart_date").alias("run_start"), F.max("chart_date").alias("run_end"), F.count("*").alias("chart_days"),
        F.min("position").alias("peak_position"), F.sum("streams").alias("streams"),
    )
    return with_names(runs, tracks, artists, regions).select(
        "region_id", "track_id", "run_start", "run_end", "chart_days", "peak_position", "streams", "country_name", "track_name", "artist_name"
    )


def daily_movement(fact: DataFrame, tracks: DataFrame, artists: DataFrame, regions: DataFrame) -> DataFrame:
    """Every daily chart with each track's position on the chart day before, its movement, peak and days so far."""
    own = Window.partitionBy("region_id", "track_id").orderBy("chart_date")
    before, now = F.col("previous_position"), F.col("chart_position")
    rows = on_chart_days(fact).withColumnRenamed("position", "chart_position").withColumns({
        "previous_position": F.when(F.col("day") - F.lag("day").over(own) == 1, F.lag("chart_position").over(own)),
        "peak_position": F.min("chart_position").over(own),
        "days_on_chart": F.row_number().over(own).cast("long"),
    })
    movement = F.when(before.isNull(), "NEW_ENTRY").when(now < before, "MOVE_UP").when(now > before, "MOVE_DOWN").otherwise("SAME_POSITION")
    return with_names(rows.withColumn("movement", movement), tracks, artists, regions).select(
        "region_id", "chart_date", "track_id", "country_name", "track_name", "artist_name", "chart_position", "streams",
        "previous_position", "movement", "peak_position", "days_on_chart",
    )


def hit_spread(fact: DataFrame, tracks: DataFrame, artists: DataFrame, regions: DataFrame, not_a_market: str = "Global") -> DataFrame:
    """Where each new track charted first, how many regions it reached, and in how many days.

    A track enters a region on its first chart day there. Tracks that chart on the first day of all have no
    known start and are left out, and so is the chart of all regions together.
    """
    worldwide = regions.where(F.col("country_name") == not_a_market).select("region_id")
    entries = fact.join(worldwide, "region_id", "left_anti").groupBy("track_id", "region_id").agg(F.min("chart_date").alias("entered"))
    start = entries.agg(F.min("entered")).first()[0]
    # at most one entry for each region
    spread = entries.groupBy("track_id").agg(F.array_sort(F.collect_list(F.struct("entered", "region_id"))).alias("entries"))
    first, count = F.col("entries")[0]["entered"], F.size("entries")
    half = F.element_at("entries", F.ceil(count / 2).cast("int"))["entered"]
    spread = spread.where(first > F.lit(start)).select(
        "track_id", first.alias("first_date"),
        F.transform(F.filter("entries", lambda e: e["entered"] == first), lambda e: e["region_id"]).alias("first_regions"),
        count.cast("long").alias("regions"), F.datediff(half, first).cast("long").alias("days_to_half"),
        F.datediff(F.element_at("entries", -1)["entered"], first).cast("long").alias("days_to_last"),
    )
    return with_names(spread, tracks, artists).select(
        "track_id", "track_name", "artist_name", "first_date", "first_regions", "regions", "days_to_half", "days_to_last"
    )


def monthly_artist_shares(fact: DataFrame, artists: DataFrame, regions: DataFrame) -> DataFrame:
    """Each artist's streams, share and rank in every region and month, and the rank in the chart month before.

    The month before is the region's latest earlier one with entries, however long ago.
    """
    month = F.trunc("chart_date", "month").alias("month")
    sums = fact.groupBy(month, "region_id", "artist_id").agg(F.sum("streams").alias("streams"))
    place = Window.partitionBy("region_id", "month")
    ranked = sums.withColumn("artist_rank", F.rank().over(place.orderBy(F.desc("streams"))).cast("long"))
    totals = sums.groupBy("region_id", "month").agg(F.sum("streams").alias("total"))
    totals = totals.withColumn("before", F.lag("month").over(Window.partitionBy("region_id").orderBy("month")))
    shares = ranked.join(totals, ["region_id", "month"])
    earlier = ranked.select("region_id", "artist_id", F.col("month").alias("before"), F.col("artist_rank").alias("previous_rank"))
    shares = shares.join(earlier, ["region_id", "artist_id", "before"], "left")
    return named(named(shares, artists, "artist_id"), regions, "region_id").select(
        "month", "region_id", "artist_id", "country_name", "artist_name", "streams",
        F.when(F.col("total") != 0, F.col("streams") / F.col("total")).alias("share"), "artist_rank", "previous_rank",
    )


def artist_credits(fact: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Tracks, lead tracks, streams and regions of every single artist named by a track.

    Joint names are split at commas and stripped; a name counts once for a track, and each credited
    artist gets the track's streams in full. Tracks that never charted count as tracks.
    """
    parts = F.filter(F.transform(F.split("artist_name", ","), strip_space), lambda name: name != "")
    credits = tracks.select("track_id", "artist_id").join(artists, "artist_id")
    credits = credits.select("track_id", F.posexplode(F.array_distinct(parts)).alias("place", "artist_name"))
    catalogue = credits.groupBy("artist_name").agg(F.count("*").alias("tracks"), F.count_if(F.col("place") == 0).alias("lead_tracks"))
    charted = fact.groupBy("track_id", "region_id").agg(F.sum("streams").alias("streams")).join(credits, "track_id")
    charted = charted.groupBy("artist_name", "region_id").agg(F.sum("streams").alias("streams"))
    charted = charted.groupBy("artist_name").agg(F.sum("streams").alias("streams"), F.count("*").alias("regions"))
    return catalogue.join(charted, "artist_name", "left").select(
        "artist_name", "tracks", "lead_tracks", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("streams", "regions")]
    )
