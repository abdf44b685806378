"""Chart operators: cleaning of the raw export, the three dimensions and the entry fact.

The raw export is cleaned with narrow projections only.  Dimensions are small
aggregations (map-side combined) numbered with ``dense_id``; the fact is the
cleaned lines, numbered in line order, linked to the dimensions with
null-safe lookups, so a line with a null name still gets the id of the
null-name dimension row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marten.functions.text import null_word, parse_iso_date, strip_space, whole_number_or_zero
from marten.operators.joins import lookup
from marten.operators.keys import dense_id, extend_ids

# Fixed renames of the export's columns, applied before header normalisation.
HEADER_RENAMES = {
    "title": "track_name",
    "rank": "chart_position",
    "date": "chart_date",
    "artist": "artist_name",
    "region": "country_name",
}

# The chart kind kept by the cleaning.
KEPT_CHART = "top200"

CLEAN_COLUMNS = [
    "line_no", "track_name", "chart_position", "chart_date", "artist_name", "url", "country_name",
    "chart", "trend", "streams",
]

FACT_COLUMNS = [
    "entry_id", "artist_id", "track_id", "artist_name", "track_name", "region_id", "country_name",
    "chart_date", "chart_position", "streams",
]

NORMALIZED_FACT_COLUMNS = [
    "entry_id", "artist_id", "track_id", "region_id", "chart_date", "chart_position", "streams",
]


def normalize_header(name: str) -> str:
    """Fixed rename first (exact match), then trim, lower case and spaces to '_'."""
    renamed = HEADER_RENAMES.get(name, name)
    return renamed.strip().lower().replace(" ", "_")


def header_mapping(columns: list[str]) -> list[tuple[int, str, str]]:
    """(1-based position, stored name, cleaned name) for every column."""
    return [(i + 1, c, normalize_header(c)) for i, c in enumerate(columns)]


def with_null_words(raw: DataFrame) -> DataFrame:
    """Every text column with the CSV null words turned into nulls."""
    cols = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        cols.append(null_word(c).alias(f.name) if f.dataType.simpleString() == "string" else c)
    return raw.select(*cols)


def null_tokens(raw: DataFrame) -> DataFrame:
    return with_null_words(raw).select("line_no", "title", "artist", "region", "date", "chart")


def kept_lines(raw: DataFrame) -> DataFrame:
    """Lines whose chart text contains the kept kind, case-sensitively; null never matches.

    No null word contains it, so the raw column decides and the filter reaches the scan.
    """
    return raw.where(F.col("chart").contains(KEPT_CHART))


def filter_chart_kind(raw: DataFrame) -> DataFrame:
    return with_null_words(kept_lines(raw)).select("line_no", "chart")


def clean_charts(raw: DataFrame) -> DataFrame:
    """Null words -> kept charts only -> renamed columns -> stripped names, dates, streams."""
    return clean_lines(raw).drop("date")


def clean_lines(raw: DataFrame) -> DataFrame:
    """The cleaned charts, with the date as it was written in ``date``."""
    df = with_null_words(kept_lines(raw))
    df = df.toDF(*[normalize_header(c) for c in df.columns])
    return df.select(
        "line_no",
        strip_space(F.col("track_name")).alias("track_name"),
        F.col("chart_position"),
        parse_iso_date(F.col("chart_date")).alias("chart_date"),
        strip_space(F.col("artist_name")).alias("artist_name"),
        "url",
        strip_space(F.col("country_name")).alias("country_name"),
        "chart",
        "trend",
        whole_number_or_zero(F.col("streams")).alias("streams"),
        F.col("chart_date").alias("date"),
    )


def date_texts(raw: DataFrame) -> DataFrame:
    """Each distinct raw date text with its parsed date and its number of lines."""
    return raw.groupBy(F.col("date").alias("date_text")).agg(F.count(F.lit(1)).alias("lines")).select(
        "date_text", parse_iso_date(F.col("date_text")).alias("chart_date"), "lines"
    )


def rejects(raw: DataFrame) -> DataFrame:
    """Kept-chart lines whose date does not parse, with the raw date text (after null words)."""
    return undated_lines(clean_lines(raw))


def undated_lines(lines: DataFrame) -> DataFrame:
    """Those of ``clean_lines`` that the dated fact can't hold, and why."""
    return lines.where(F.col("chart_date").isNull()).select("line_no", "date", F.lit("invalid_date").alias("reason"))


def artists_found(clean: DataFrame) -> DataFrame:
    """Each artist text with the first line that has it."""
    return clean.groupBy("artist_name").agg(F.min("line_no").alias("line_no"))


def tracks_found(clean: DataFrame, artists: DataFrame) -> DataFrame:
    """Each (track_name, artist_id) pair with the first line that has it, and that line's url."""
    first = clean.groupBy("track_name", "artist_name").agg(F.min(F.struct("line_no", "url")).alias("first"))
    return lookup(first, artists, ["artist_name"]).select("track_name", "artist_id", "first.*")


def dim_artists(clean: DataFrame) -> DataFrame:
    """Distinct artist texts numbered by first appearance (smallest line_no)."""
    return dense_id(artists_found(clean), [F.col("line_no").asc()], "artist_id").select("artist_id", "artist_name")


def dim_regions(clean: DataFrame) -> DataFrame:
    """Distinct region names numbered in code-point order, null last."""
    names = clean.select("country_name").distinct()
    return dense_id(names, [F.col("country_name").asc_nulls_last()], "region_id").select("region_id", "country_name")


def dim_tracks(clean: DataFrame, artists: DataFrame) -> DataFrame:
    """Distinct (track_name, artist_id) pairs with the url of their first line, numbered by it."""
    return dense_id(tracks_found(clean, artists), [F.col("line_no").asc()], "track_id").select("track_id", "track_name", "artist_id", "url")


def more_artists(known: DataFrame, clean: DataFrame) -> DataFrame:
    """The artist dimension with the lines' new artists, numbered on in the order of ``dim_artists``."""
    return extend_ids(known, artists_found(clean), ["artist_name"], [F.col("line_no").asc()], "artist_id")


def more_regions(known: DataFrame, clean: DataFrame) -> DataFrame:
    names = clean.select("country_name").distinct()
    return extend_ids(known, names, ["country_name"], [F.col("country_name").asc_nulls_last()], "region_id")


def more_tracks(known: DataFrame, clean: DataFrame, artists: DataFrame) -> DataFrame:
    """The track dimension with the lines' new tracks; known ones keep their url."""
    return extend_ids(known, tracks_found(clean, artists), ["track_name", "artist_id"], [F.col("line_no").asc()], "track_id")


def build_fact(
    numbered: DataFrame,
    artists: DataFrame,
    tracks: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Every cleaned line, which has its ``entry_id``, with its artist, track and region ids."""
    with_artist = lookup(numbered, artists, ["artist_name"])
    with_region = lookup(with_artist, regions, ["country_name"])
    with_track = lookup(
        with_region,
        tracks.select("track_id", "track_name", "artist_id"),
        ["track_name", "artist_id"],
    )
    return with_track.select(*FACT_COLUMNS)


def normalized_fact(fact: DataFrame) -> DataFrame:
    return fact.select(*NORMALIZED_FACT_COLUMNS)


def region_coverage(clean: DataFrame) -> DataFrame:
    """Per region: first and last chart day, days with a chart, and days without one in between.

    Lines are first reduced to distinct (region, day) pairs, with partial
    aggregation, so the largest region is never counted in one task.
    """
    days = clean.where(F.col("chart_date").isNotNull()).select("country_name", "chart_date").distinct()
    per = days.groupBy("country_name").agg(
        F.min("chart_date").alias("first_day"),
        F.max("chart_date").alias("last_day"),
        F.count(F.lit(1)).alias("chart_days"),
    )
    span = F.datediff(F.col("last_day"), F.col("first_day")) + F.lit(1)
    return per.select(
        "country_name", "first_day", "last_day", "chart_days", (span - F.col("chart_days")).cast("bigint").alias("missing_days")
    )


def track_url_conflicts(clean: DataFrame) -> DataFrame:
    """(track, artist) pairs whose lines carry more than one url, as a data-quality report.

    The track dimension keeps the url of a pair's first line, so every pair
    listed here loses urls in the load.  A null url counts as one value.
    Lines are first reduced to distinct (track, artist, url) triples with
    partial aggregation, so a pair with millions of lines is combined on the
    map side and never counted in one task.
    """
    triples = clean.groupBy("track_name", "artist_name", "url").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line")
    )
    pairs = triples.groupBy("track_name", "artist_name").agg(
        F.count(F.lit(1)).alias("url_count"),
        F.sum("lines").alias("line_count"),
        F.min(F.struct("first_line", "url")).alias("first"),
    )
    return pairs.where(F.col("url_count") > 1).select(
        "track_name",
        "artist_name",
        F.col("url_count").cast("bigint").alias("url_count"),
        F.col("line_count").cast("bigint").alias("line_count"),
        F.col("first.url").alias("kept_url"),
    )
