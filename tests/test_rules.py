"""Rules of the jobs on small rows built here, odd cases included."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from marten.functions.text import null_word, parse_iso_date, strip_space, whole_number_or_zero
from marten.operators import charts as chart_ops
from marten.operators import dedupe as dd
from marten.operators import reports as rp
from marten.operators import trips as ops
from marten.operators.keys import dense_id
from marten.plans import charts as chart_jobs
from marten.plans.storage import new_run_dir
from marten.sources.trips import RAW_TRIP_SCHEMA

NAN = float("nan")


def raw_trips(spark, rows):
    """Raw trip rows from (fare, distance, pickup, payment, airport_fee, source_file) tuples."""
    full = []
    for fare, dist, pickup, pay, fee, src in rows:
        full.append(
            (2, pickup, pickup, 1, dist, 1, "N", 132, 10, pay, fare, 0.0, 0.5, 1.0, 0.0, 1.0, 10.0, 2.5, fee, 0.0, src)
        )
    return spark.createDataFrame(full, RAW_TRIP_SCHEMA)


JULY = "yellow_tripdata_2025-07.parquet"


def test_cleaning_bounds_and_nan(spark):
    t = dt.datetime(2025, 7, 3, 10)
    rows = [
        (0.0, 0.11, t, 1, 0.0, JULY),   # fare 0 kept
        (-1.0, 5.0, t, 1, 0.0, JULY),   # negative fare dropped
        (None, 5.0, t, 1, 0.0, JULY),   # missing fare dropped
        (NAN, 5.0, t, 1, 0.0, JULY),    # NaN fare dropped
        (5.0, 0.1, t, 1, 0.0, JULY),    # exactly 0.1 mile dropped
        (5.0, NAN, t, 1, 0.0, JULY),    # NaN distance dropped
        (5.0, None, t, 1, 0.0, JULY),   # missing distance dropped
        (5.0, 0.2, t, 1, 0.0, JULY),    # kept
        (5.0, 0.2, t, 1, 0.0, JULY),    # repeated row kept twice
    ]
    out = ops.clean_trips(raw_trips(spark, rows)).collect()
    assert len(out) == 3
    assert {r["period"] for r in out} == {"2025_07"}
    stats = ops.clean_stats(raw_trips(spark, rows)).collect()[0]
    assert (stats["raw_rows"], stats["fare_removed"], stats["distance_removed"], stats["clean_rows"]) == (9, 3, 3, 3)


def test_payment_labels_pass_unknown_codes_as_digits(spark):
    df = spark.createDataFrame([(0,), (1,), (6,), (7,), (99,), (None,)], "c bigint")
    got = [r[0] for r in df.select(ops.payment_label(F.col("c"))).collect()]
    assert got == ["FlexFare trip", "Card", "Void", "7", "99", None]


def test_master_drops_excluded_dates_but_keeps_null_pickups(spark):
    rows = [
        (5.0, 1.0, dt.datetime(2009, 1, 1, 3), 1, 0.0, JULY),
        (5.0, 1.0, dt.datetime(2025, 6, 30, 23, 59), 1, 0.0, JULY),
        (5.0, 1.0, None, 1, 0.0, JULY),
        (5.0, 1.0, dt.datetime(2025, 7, 1, 0, 0), 7, 0.0, JULY),
        (5.0, 1.0, dt.datetime(2025, 8, 1, 0, 0), None, 0.0, JULY),
        (5.0, 1.0, dt.datetime(2025, 7, 2), 1, 0.0, "yellow_tripdata_2025-06.parquet"),
    ]
    master = ops.master_trips(ops.clean_trips(raw_trips(spark, rows)), "2025_07")
    assert master.columns == ops.MASTER_COLUMNS
    got = sorted(((r["pickup_datetime"] is None, r["payment_type"]) for r in master.collect()), key=str)
    assert got == [(False, "7"), (False, None), (True, "Card")]
    in_month = ops.keep_period_month(master, "2025_07").collect()
    assert len(in_month) == 2  # the 2025-08-01 pickup leaves


def test_charges_total_is_null_or_nan_with_any_term(spark):
    rows = [
        (5.0, 1.0, dt.datetime(2025, 7, 3), 1, 1.75, JULY),
        (5.0, 1.0, dt.datetime(2025, 7, 3), 0, None, JULY),
        (5.0, 1.0, dt.datetime(2025, 7, 3), 1, NAN, JULY),
    ]
    master = ops.master_trips(ops.clean_trips(raw_trips(spark, rows)), "2025_07")
    totals = sorted((r[0] for r in ops.mart_trip_charges(master).select("grand_total_fare").collect()),
                    key=lambda v: (v is None, str(v)))
    assert totals[0] == 5.0 + 0.5 + 1.0 + 0.0 + 0.0 + 1.0 + 2.5 + 1.75 + 0.0
    assert math.isnan(totals[1]) and totals[2] is None


def test_daily_summary_keeps_null_day_rows_apart(spark):
    day = dt.datetime(2025, 7, 3)
    revenue = spark.createDataFrame([(day, Decimal("1.5")), (None, Decimal("2.0"))], "pickup_day timestamp_ntz, revenue decimal(28,6)")
    airport = spark.createDataFrame([(None, 3), (dt.datetime(2025, 7, 4), 1)], "pickup_day timestamp_ntz, total_airport_trips bigint")
    mileage = spark.createDataFrame([(day, Decimal("7")), (None, Decimal("8"))], "pickup_day timestamp_ntz, daily_mileage decimal(28,6)")
    rows = ops.combine_daily(revenue, airport, mileage).collect()
    assert rows[0]["pickup_day"] == day and rows[0]["total_airport_trips"] is None
    nulls = sorted((tuple(r)[1:] for r in rows[1:]), key=str)
    assert all(r["pickup_day"] is None for r in rows[1:])
    assert len(rows) == 5  # day-3 row, R's null row, A's null row, A's 07-04 row, M's null row
    assert (Decimal("2.000000"), None, None) in [tuple(x) for x in nulls]


def test_single_pass_counts_no_airport_day_as_null(spark):
    rows = [(5.0, 1.0, dt.datetime(2025, 7, 3), 1, 0.0, JULY), (5.0, 1.0, dt.datetime(2025, 7, 4), 1, 1.75, JULY)]
    master = ops.master_trips(ops.clean_trips(raw_trips(spark, rows)), "2025_07")
    got = {r["pickup_day"].day: r["total_airport_trips"] for r in ops.daily_summary_single_pass(master).collect()}
    assert got == {3: None, 4: 1}


def test_null_words_are_exact_and_strip_is_unicode(spark):
    df = spark.createDataFrame([("NA",), (" NA",), ("None",), ("",), ("nan",), ("Nan",), (None,)], "t string")
    assert [r[0] for r in df.select(null_word(F.col("t"))).collect()] == [None, " NA", None, None, None, "Nan", None]
    # made-up names padded with tab, no-break and ideographic spaces
    names = spark.createDataFrame([("\tA  B ",), ("　Ça va ",), ("   ",), ("x",)], "t string")
    assert [r[0] for r in names.select(strip_space(F.col("t"))).collect()] == ["A  B", "Ça va", "", "x"]


def test_date_parse_is_tolerant(spark):
    texts = ["2019-02-28", "2019-02-30", "2020-13-01", "0000-00-00", "not-a-date", "", "2020-1-05", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_date(F.col("t"))).collect()]
    assert got == [dt.date(2019, 2, 28)] + [None] * 7


def test_streams_zero_fill_and_truncate(spark):
    df = spark.createDataFrame([(None,), (NAN,), (12.9,), (-3.7,)], "s double")
    assert [r[0] for r in df.select(whole_number_or_zero(F.col("s"))).collect()] == [0, 0, 12, -3]


def test_header_renames_run_before_normalisation():
    assert chart_ops.normalize_header("title") == "track_name"
    assert chart_ops.normalize_header(" Title ") == "title"
    assert chart_ops.normalize_header("Chart Kind") == "chart_kind"


def test_dense_id_is_exact_over_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k")).repartition(13)
    out = dense_id(df, [F.col("k").asc()], "rid", partitions=7)
    rows = out.collect()
    assert sorted(r["rid"] for r in rows) == list(range(1, 5001))
    assert all(r["rid"] == r["k"] + 1 for r in rows)


def clean_lines(spark, rows):
    return spark.createDataFrame(
        rows, "line_no bigint, track_name string, artist_name string, url string, country_name string"
    )


def test_dimensions_follow_first_appearance_and_code_points(spark):
    rows = [
        (1, "Song", "B", "u1", "Peru"),
        (2, "Song", "A", "u2", None),
        (3, "Song", "B", "u3", "Global"),   # same pair, later url ignored
        (4, None, None, "u4", "Éire"),
        (5, "Other", "A, B", "u5", "global"),
    ]
    clean = clean_lines(spark, rows)
    artists = {r["artist_name"]: r["artist_id"] for r in chart_ops.dim_artists(clean).collect()}
    assert artists == {"B": 1, "A": 2, None: 3, "A, B": 4}
    regions = [r["country_name"] for r in chart_ops.dim_regions(clean).orderBy("region_id").collect()]
    assert regions == ["Global", "Peru", "global", "Éire", None]
    tracks = [tuple(r) for r in chart_ops.dim_tracks(clean, chart_ops.dim_artists(clean)).orderBy("track_id").collect()]
    assert tracks == [(1, "Song", 1, "u1"), (2, "Song", 2, "u2"), (3, None, 3, "u4"), (4, "Other", 4, "u5")]


def test_dedupe_keeps_most_streams_then_smallest_id(spark):
    cols = "entry_id bigint, artist_id bigint, track_id bigint, region_id bigint, chart_position bigint, chart_date date, streams bigint"
    d = dt.date(2021, 1, 1)
    fact = spark.createDataFrame(
        [(1, 1, 1, 1, 1, d, 10), (2, 1, 1, 1, 1, d, 30), (3, 1, 1, 1, 1, d, 30), (4, 1, 1, 1, 1, None, 5),
         (5, 1, 1, 1, 1, None, 6), (6, 2, 2, 2, 2, d, 1)],
        cols,
    )
    kept = sorted(r["entry_id"] for r in dd.dedupe_fact(fact).collect())
    assert kept == [2, 5, 6]
    stats = dd.dedupe_stats(fact).collect()[0].asDict()
    assert stats == {"rows_in": 6, "duplicate_rows": 5, "duplicate_groups": 2, "rows_removed": 3, "rows_out": 3}
    assert sorted(r["entry_id"] for r in dd.mark_duplicates(fact).collect()) == [1, 2, 3, 4, 5]


def test_dimension_csv_round_trip_keeps_texts(spark):
    # made-up names with commas, quotes, padding-free inner spaces, accents, empty text and a null
    rows = [(1, 'Say "Hi", Now', 1, "u,1"), (2, "", 2, "u2"), (3, None, 3, None), (4, "Ñandú  Ñ", 4, "u4"),
            (5, "日本語 (feat. X)", 5, 'u"5'), (6, "a\\", 6, "u6")]
    df = spark.createDataFrame(rows, chart_jobs.TRACKS_SCHEMA)
    path = new_run_dir(spark, "test-csv") + "/tracks.csv"
    chart_jobs.write_csv(df, path)
    back = sorted(tuple(r) for r in chart_jobs.read_csv(spark, path, chart_jobs.TRACKS_SCHEMA).collect())
    assert back == sorted(rows)


def test_top_tracks_groups_by_names_and_formats(spark):
    fact = spark.createDataFrame(
        [(1, 1, 2021, dt.date(2021, 3, 1), 1000), (2, 2, 2021, dt.date(2021, 3, 1), 234567),
         (3, 3, 2021, dt.date(2021, 3, 2), 1000000), (4, 1, 2020, dt.date(2020, 3, 2), 99)],
        "entry_id bigint, track_id bigint, chart_year int, chart_date date, streams bigint",
    )
    tracks = spark.createDataFrame([(1, "Hit", 10), (2, "Hit", 11), (3, "Other", 12)], "track_id bigint, track_name string, artist_id bigint")
    artists = spark.createDataFrame([(10, "Star"), (11, "Star"), (12, None)], "artist_id bigint, artist_name string")
    got = [tuple(r) for r in rp.top_tracks_year(fact, tracks, artists, 2021).collect()]
    assert got == [("Other", None, "1,000,000"), ("Hit", "Star", "235,567")]


def test_track_url_conflicts_against_brute_force(spark):
    rows = [
        (1, "Song", "B", "u1", "Peru"),
        (2, "Song", "B", "u2", "Peru"),
        (3, "Song", "B", None, "Peru"),     # a null url is one more value
        (4, "Song", "A", "u1", "Peru"),     # same track, other artist: no conflict
        (5, None, None, "u5", "Peru"),
        (6, None, None, "u6", "Peru"),      # null names pair with each other
        (7, "Solo", "C", "u7", "Peru"),
        (8, "Solo", "C", "u7", "Chile"),    # one url over many lines: no conflict
    ] + [(100 + i, "Hot", "H", f"h{i % 2}", "Peru") for i in range(500)]
    clean = clean_lines(spark, rows)
    got = {(r["track_name"], r["artist_name"]): (r["url_count"], r["line_count"], r["kept_url"])
           for r in chart_ops.track_url_conflicts(clean).collect()}
    by_pair = {}
    for line_no, track, artist, url, _ in rows:
        by_pair.setdefault((track, artist), []).append((line_no, url))
    want = {}
    for pair, lines in by_pair.items():
        urls = {u for _, u in lines}
        if len(urls) > 1:
            want[pair] = (len(urls), len(lines), min(lines)[1])
    assert got == want
    assert got[("Song", "B")] == (3, 3, "u1") and got[("Hot", "H")] == (2, 500, "h0")
