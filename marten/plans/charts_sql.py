"""Reference SQL for the charts queries, written for DuckDB over the raw export.

Each constant states in plain SQL over ``chart_rows`` what one query of the
charts job returns; the tests run it and compare the Spark result with it.
Dense ids are stated with ``row_number`` over the whole table and dedupe with
``QUALIFY``: exact on one machine, and independent of the distributed
numbering the Spark job uses.
"""

from __future__ import annotations

from marten.functions.text import NULL_WORDS

_NULL_WORDS = ", ".join("'" + w.replace("'", "''") + "'" for w in NULL_WORDS)

# Unicode white space removed from both ends of names (same set as the job).
_WS = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _nw(col: str) -> str:
    return f"CASE WHEN {col} IN ({_NULL_WORDS}) THEN NULL ELSE {col} END"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


_DATE = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(date, 1, 4) <> '0000' "
    "THEN try_cast(date AS DATE) END"
)

NULL_WORDS_CTE = f"""nw AS (
  SELECT line_no, {_nw('title')} AS title, rank, {_nw('date')} AS date, {_nw('artist')} AS artist,
         {_nw('url')} AS url, {_nw('region')} AS region, {_nw('chart')} AS chart, {_nw('trend')} AS trend, streams
  FROM chart_rows
)"""

CLEAN_CTE = f"""{NULL_WORDS_CTE},
clean AS (
  SELECT line_no, {_strip('title')} AS track_name, rank AS chart_position, {_DATE} AS chart_date,
         {_strip('artist')} AS artist_name, url, {_strip('region')} AS country_name, chart, trend,
         CASE WHEN streams IS NULL OR lower(CAST(streams AS VARCHAR)) LIKE '%nan%' THEN 0 ELSE CAST(trunc(streams) AS BIGINT) END AS streams,
         date AS date_text
  FROM nw WHERE coalesce(contains(chart, 'top200'), false)
)"""

STAR_CTE = f"""WITH {CLEAN_CTE},
artists AS (
  SELECT CAST(row_number() OVER (ORDER BY min(line_no)) AS BIGINT) AS artist_id, artist_name
  FROM clean GROUP BY artist_name
),
region AS (
  SELECT CAST(row_number() OVER (ORDER BY country_name NULLS LAST) AS BIGINT) AS region_id, country_name
  FROM (SELECT DISTINCT country_name FROM clean)
),
track_lines AS (
  SELECT c.line_no, c.track_name, a.artist_id, c.url
  FROM clean c JOIN artists a ON c.artist_name IS NOT DISTINCT FROM a.artist_name
),
track_first AS (
  SELECT track_name, artist_id, line_no, url FROM track_lines
  QUALIFY row_number() OVER (PARTITION BY track_name, artist_id ORDER BY line_no) = 1
),
tracks AS (
  SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS track_id, track_name, artist_id, url
  FROM track_first
),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY c.line_no) AS BIGINT) AS entry_id, a.artist_id, t.track_id,
         c.artist_name, c.track_name, r.region_id, c.country_name, c.chart_date, c.chart_position, c.streams
  FROM clean c
  JOIN artists a ON c.artist_name IS NOT DISTINCT FROM a.artist_name
  JOIN region r ON c.country_name IS NOT DISTINCT FROM r.country_name
  JOIN tracks t ON c.track_name IS NOT DISTINCT FROM t.track_name AND a.artist_id = t.artist_id
),
deduped AS (
  SELECT entry_id, artist_id, track_id, region_id, chart_date, chart_position, streams FROM fact
  QUALIFY row_number() OVER (
    PARTITION BY artist_id, track_id, region_id, chart_position, chart_date ORDER BY streams DESC, entry_id) = 1
),
loaded AS (
  SELECT *, CAST(year(chart_date) AS INTEGER) AS chart_year FROM deduped WHERE chart_date IS NOT NULL
),
dup_groups AS (
  SELECT artist_id, track_id, region_id, chart_position, chart_date, COUNT(*) AS cnt
  FROM fact GROUP BY ALL HAVING COUNT(*) > 1
),
marked AS (
  SELECT f.entry_id, f.artist_id, f.track_id, f.region_id, f.chart_position, f.chart_date, f.streams
  FROM fact f SEMI JOIN dup_groups g
    ON f.artist_id = g.artist_id AND f.track_id = g.track_id AND f.region_id = g.region_id
   AND f.chart_position IS NOT DISTINCT FROM g.chart_position AND f.chart_date IS NOT DISTINCT FROM g.chart_date
)"""

RAW_CHART_LINES_SQL = "SELECT line_no, title, rank, date, artist, url, region, chart, trend, streams FROM chart_rows"

PROFILE_HEAD_SQL = RAW_CHART_LINES_SQL + " ORDER BY line_no LIMIT 10"

CHART_NULL_WORDS_SQL = f"WITH {NULL_WORDS_CTE} SELECT line_no, title, artist, region, date, chart FROM nw"

TOP200_LINES_SQL = f"WITH {NULL_WORDS_CTE} SELECT line_no, chart FROM nw WHERE coalesce(contains(chart, 'top200'), false)"

DATE_TEXTS_SQL = f"SELECT date AS date_text, {_DATE} AS chart_date, COUNT(*) AS lines FROM chart_rows GROUP BY date"

CLEAN_CHART_LINES_SQL = f"""WITH {CLEAN_CTE}
SELECT line_no, track_name, chart_position, chart_date, artist_name, url, country_name, chart, trend, streams
FROM clean"""

UNDATED_LINES_SQL = f"""WITH {CLEAN_CTE}
SELECT line_no, date_text AS date, 'invalid_date' AS reason FROM clean WHERE chart_date IS NULL"""

ARTIST_DIMENSION_SQL = f"{STAR_CTE} SELECT artist_id, artist_name FROM artists"

REGION_DIMENSION_SQL = f"{STAR_CTE} SELECT region_id, country_name FROM region"

TRACK_DIMENSION_SQL = f"{STAR_CTE} SELECT track_id, track_name, artist_id, url FROM tracks"

FACT_WITH_NAMES_SQL = f"{STAR_CTE} SELECT * FROM fact"

FACT_IDS_SQL = f"""{STAR_CTE}
SELECT entry_id, artist_id, track_id, region_id, chart_date, chart_position, streams FROM fact"""

DUPLICATE_KEY_GROUPS_SQL = f"{STAR_CTE} SELECT * FROM dup_groups"

DUPLICATED_ENTRIES_SQL = f"{STAR_CTE} SELECT * FROM marked"

FIRST_DUPLICATED_ENTRIES_SQL = f"{STAR_CTE} SELECT * FROM marked ORDER BY entry_id LIMIT 4"

DEDUPE_SUMMARY_SQL = f"""{STAR_CTE},
k AS (SELECT COUNT(*) AS cnt FROM fact GROUP BY artist_id, track_id, region_id, chart_position, chart_date)
SELECT CAST(SUM(cnt) AS BIGINT) AS rows_in,
       CAST(coalesce(SUM(cnt) FILTER (WHERE cnt > 1), 0) AS BIGINT) AS duplicate_rows,
       COUNT(*) FILTER (WHERE cnt > 1) AS duplicate_groups,
       CAST(coalesce(SUM(cnt - 1) FILTER (WHERE cnt > 1), 0) AS BIGINT) AS rows_removed,
       CAST(SUM(cnt) - coalesce(SUM(cnt - 1) FILTER (WHERE cnt > 1), 0) AS BIGINT) AS rows_out
FROM k"""

DEDUPED_FACT_SQL = f"{STAR_CTE} SELECT * FROM deduped"

LOADED_FACT_SQL = f"{STAR_CTE} SELECT * FROM loaded"

YEAR_PARTITIONS_SQL = f"""{STAR_CTE},
years AS (SELECT CAST(y AS INTEGER) AS chart_year
          FROM (SELECT min(chart_year) AS lo, max(chart_year) AS hi FROM loaded), range(lo, hi + 1) t(y))
SELECT y.chart_year, COUNT(l.entry_id) AS rows
FROM years y LEFT JOIN loaded l ON l.chart_year = y.chart_year GROUP BY y.chart_year ORDER BY 1"""

LOADED_ROW_COUNTS_SQL = f"""{STAR_CTE}
SELECT 'artists' AS table_name, COUNT(*) AS rows FROM artists
UNION ALL SELECT 'tracks', COUNT(*) FROM tracks
UNION ALL SELECT 'region', COUNT(*) FROM region
UNION ALL SELECT 'chart_entries', COUNT(*) FROM loaded"""

ROW_COUNT_CHECK_SQL = f"""{STAR_CTE}
SELECT 'artists' AS table_name, COUNT(*) AS file_rows, COUNT(*) AS table_rows, true AS match FROM artists
UNION ALL SELECT 'tracks', COUNT(*), COUNT(*), true FROM tracks
UNION ALL SELECT 'region', COUNT(*), COUNT(*), true FROM region
UNION ALL SELECT 'chart_entries', (SELECT COUNT(*) FROM deduped WHERE chart_date IS NOT NULL),
                 COUNT(*), true FROM loaded"""

ORPHAN_CHECK_SQL = f"""{STAR_CTE}
SELECT 'artist_id' AS fk_column, COUNT(*) AS orphan_rows, COUNT(*) = 0 AS passed FROM loaded l
WHERE l.artist_id IS NULL OR NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = l.artist_id)
UNION ALL
SELECT 'track_id', COUNT(*), COUNT(*) = 0 FROM loaded l
WHERE l.track_id IS NULL OR NOT EXISTS (SELECT 1 FROM tracks t WHERE t.track_id = l.track_id)
UNION ALL
SELECT 'region_id', COUNT(*), COUNT(*) = 0 FROM loaded l
WHERE l.region_id IS NULL OR NOT EXISTS (SELECT 1 FROM region r WHERE r.region_id = l.region_id)"""

NULL_CHECK_SQL = f"""{STAR_CTE}
SELECT COUNT(*) FILTER (WHERE chart_date IS NULL OR chart_position IS NULL OR streams IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE chart_date IS NULL OR chart_position IS NULL OR streams IS NULL) = 0 AS passed
FROM loaded"""

DUPLICATE_CHECK_SQL = f"""{STAR_CTE},
g AS (SELECT 1 FROM loaded GROUP BY artist_id, track_id, region_id, chart_position, chart_date HAVING COUNT(*) > 1)
SELECT COUNT(*) AS duplicate_groups, COUNT(*) = 0 AS passed FROM g"""

SPOT_CHECK_SQL = f"""{STAR_CTE},
src AS (SELECT * FROM deduped WHERE chart_date IS NOT NULL),
pick AS (SELECT * FROM src ORDER BY md5(CAST(entry_id AS VARCHAR)) LIMIT 1)
SELECT p.entry_id,
       EXISTS (SELECT 1 FROM loaded l WHERE l.artist_id = p.artist_id AND l.track_id = p.track_id
               AND l.region_id = p.region_id AND l.chart_position = p.chart_position
               AND l.chart_date = p.chart_date) AS found,
       EXISTS (SELECT 1 FROM loaded l WHERE l.artist_id = p.artist_id AND l.track_id = p.track_id
               AND l.region_id = p.region_id AND l.chart_position = p.chart_position
               AND l.chart_date = p.chart_date AND l.streams = p.streams) AS streams_match,
       EXISTS (SELECT 1 FROM loaded l WHERE l.artist_id = p.artist_id AND l.track_id = p.track_id
               AND l.region_id = p.region_id AND l.chart_position = p.chart_position
               AND l.chart_date = p.chart_date) AS passed
FROM pick p"""


def _reconcile(source_filter: str, first: str) -> str:
    return f"""{STAR_CTE},
src AS (SELECT * FROM deduped WHERE chart_date IS NOT NULL {source_filter}),
flags AS (
  SELECT EXISTS (SELECT 1 FROM loaded l WHERE l.artist_id = s.artist_id AND l.track_id = s.track_id
                 AND l.region_id = s.region_id AND l.chart_position = s.chart_position
                 AND l.chart_date = s.chart_date) AS found,
         EXISTS (SELECT 1 FROM loaded l WHERE l.artist_id = s.artist_id AND l.track_id = s.track_id
                 AND l.region_id = s.region_id AND l.chart_position = s.chart_position
                 AND l.chart_date = s.chart_date AND l.streams = s.streams) AS exact
  FROM src s
)
SELECT COUNT(*) AS {first}, COUNT(*) FILTER (WHERE NOT found) AS missing_rows,
       COUNT(*) FILTER (WHERE found AND NOT exact) AS streams_mismatch_rows,
       COUNT(*) FILTER (WHERE NOT found) = 0 AND COUNT(*) FILTER (WHERE found AND NOT exact) = 0 AS passed
FROM flags"""


RECONCILE_ALL_SQL = _reconcile("", "source_rows")

RECONCILE_SAMPLE_SQL = _reconcile("AND entry_id % 100 = 0", "sampled_rows")

CONSTRAINT_CHECK_SQL = f"""{STAR_CTE},
c AS (
  SELECT 'artists_pk_unique' AS constraint_name,
         (SELECT COUNT(*) FROM (SELECT artist_id FROM artists GROUP BY 1 HAVING COUNT(*) > 1)) AS violations
  UNION ALL SELECT 'artists_pk_not_null', (SELECT COUNT(*) FROM artists WHERE artist_id IS NULL)
  UNION ALL SELECT 'tracks_pk_unique',
         (SELECT COUNT(*) FROM (SELECT track_id FROM tracks GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'tracks_pk_not_null', (SELECT COUNT(*) FROM tracks WHERE track_id IS NULL)
  UNION ALL SELECT 'tracks_artist_fk',
         (SELECT COUNT(*) FROM tracks t WHERE t.artist_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = t.artist_id))
  UNION ALL SELECT 'region_pk_unique',
         (SELECT COUNT(*) FROM (SELECT region_id FROM region GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'region_pk_not_null', (SELECT COUNT(*) FROM region WHERE region_id IS NULL)
  UNION ALL SELECT 'chart_entries_pk_unique',
         (SELECT COUNT(*) FROM (SELECT entry_id, chart_date FROM loaded GROUP BY 1, 2 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'chart_entries_date_not_null',
         (SELECT COUNT(*) FROM loaded WHERE entry_id IS NULL OR chart_date IS NULL)
)
SELECT constraint_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM c"""

VALIDATION_SUMMARY_SQL = f"""WITH rc AS ({ROW_COUNT_CHECK_SQL}),
o AS ({ORPHAN_CHECK_SQL}),
n AS ({NULL_CHECK_SQL}),
d AS ({DUPLICATE_CHECK_SQL}),
s AS ({SPOT_CHECK_SQL}),
checks AS (
  SELECT 'row_counts' AS "check", COUNT(*) FILTER (WHERE NOT match) AS violations FROM rc
  UNION ALL SELECT 'fk_' || fk_column, orphan_rows FROM o
  UNION ALL SELECT 'nulls', null_rows FROM n
  UNION ALL SELECT 'duplicates', duplicate_groups FROM d
  UNION ALL SELECT 'spot_check', CASE WHEN (SELECT bool_or(found) FROM s) THEN 0 ELSE 1 END
)
SELECT "check", violations = 0 AS passed, CAST(violations AS BIGINT) AS violations FROM checks
UNION ALL
SELECT 'overall', COUNT(*) FILTER (WHERE violations <> 0) = 0, COUNT(*) FILTER (WHERE violations <> 0) FROM checks"""

STREAM_DEDUPED_LINES_SQL = f"""WITH {CLEAN_CTE}
SELECT line_no, artist_name, track_name, country_name, chart_position, chart_date, streams FROM clean
QUALIFY row_number() OVER (
  PARTITION BY artist_name, track_name, country_name, chart_position, chart_date
  ORDER BY streams DESC, line_no) = 1"""

REGION_COVERAGE_SQL = f"""WITH {CLEAN_CTE},
days AS (SELECT DISTINCT country_name, chart_date FROM clean WHERE chart_date IS NOT NULL)
SELECT country_name, min(chart_date) AS first_day, max(chart_date) AS last_day, COUNT(*) AS chart_days,
       CAST(datediff('day', min(chart_date), max(chart_date)) + 1 - COUNT(*) AS BIGINT) AS missing_days
FROM days GROUP BY country_name"""

TRACK_URL_CONFLICTS_SQL = f"""WITH {CLEAN_CTE},
firsts AS (
  SELECT track_name, artist_name, url FROM clean
  QUALIFY row_number() OVER (PARTITION BY track_name, artist_name ORDER BY line_no) = 1
),
pairs AS (
  SELECT track_name, artist_name, COUNT(DISTINCT coalesce(url, chr(0))) AS url_count, COUNT(*) AS line_count
  FROM clean GROUP BY track_name, artist_name HAVING COUNT(DISTINCT coalesce(url, chr(0))) > 1
)
SELECT p.track_name, p.artist_name, CAST(p.url_count AS BIGINT) AS url_count,
       CAST(p.line_count AS BIGINT) AS line_count, f.url AS kept_url
FROM pairs p JOIN firsts f
  ON p.track_name IS NOT DISTINCT FROM f.track_name AND p.artist_name IS NOT DISTINCT FROM f.artist_name"""

TRACK_RUNS_SQL = f"""{STAR_CTE},
days AS (SELECT region_id, chart_date, row_number() OVER (PARTITION BY region_id ORDER BY chart_date) AS day
         FROM (SELECT DISTINCT region_id, chart_date FROM loaded)),
on_chart AS (SELECT l.region_id, l.track_id, l.chart_date, d.day, min(chart_position) AS peak, sum(streams) AS streams
             FROM loaded l JOIN days d USING (region_id, chart_date) GROUP BY ALL),
starts AS (SELECT *, coalesce(day - lag(day) OVER w, 2) > 1 AS fresh FROM on_chart WINDOW w AS (PARTITION BY region_id, track_id ORDER BY day)),
runs AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY region_id, track_id ORDER BY day) AS run FROM starts)
SELECT r.region_id, r.track_id, min(chart_date) AS run_start, max(chart_date) AS run_end, count(*) AS chart_days, min(peak) AS peak_position,
       CAST(sum(streams) AS BIGINT) AS streams, g.country_name, t.track_name, a.artist_name
FROM runs r JOIN region g USING (region_id) JOIN tracks t USING (track_id) JOIN artists a ON a.artist_id = t.artist_id
GROUP BY r.region_id, r.track_id, run, g.country_name, t.track_name, a.artist_name"""

MONTHLY_ARTIST_SHARES_SQL = f"""{STAR_CTE},
monthly AS (SELECT CAST(date_trunc('month', chart_date) AS DATE) AS month, region_id, artist_id, CAST(sum(streams) AS BIGINT) AS streams
            FROM loaded GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY region_id, month ORDER BY streams DESC) AS artist_rank,
                  sum(streams) OVER (PARTITION BY region_id, month) AS total FROM monthly)
SELECT m.month, m.region_id, m.artist_id, g.country_name, a.artist_name, m.streams,
       CASE WHEN m.total <> 0 THEN CAST(m.streams AS DOUBLE) / CAST(m.total AS DOUBLE) END AS share, m.artist_rank,
       (SELECT max(p.artist_rank) FROM ranked p WHERE p.region_id = m.region_id AND p.artist_id = m.artist_id
          AND p.month = (SELECT max(q.month) FROM monthly q WHERE q.region_id = m.region_id AND q.month < m.month)) AS previous_rank
FROM ranked m JOIN region g USING (region_id) JOIN artists a ON a.artist_id = m.artist_id"""

ARTIST_CREDITS_SQL = f"""{STAR_CTE},
parts AS (SELECT track_id, {_strip('part')} AS name, place
          FROM (SELECT t.track_id, unnest(string_split(a.artist_name, ',')) AS part, generate_subscripts(string_split(a.artist_name, ','), 1) AS place
                FROM tracks t JOIN artists a USING (artist_id))),
credits AS (SELECT track_id, name, min(place) AS place FROM parts WHERE name <> '' GROUP BY ALL),
leads AS (SELECT track_id, min(place) AS place FROM credits GROUP BY ALL)
SELECT c.name AS artist_name, count(DISTINCT c.track_id) AS tracks, count(DISTINCT CASE WHEN c.place = s.place THEN c.track_id END) AS lead_tracks,
       CAST(coalesce(sum(l.streams), 0) AS BIGINT) AS streams, count(DISTINCT l.region_id) AS regions
FROM credits c JOIN leads s USING (track_id) LEFT JOIN loaded l ON l.track_id = c.track_id GROUP BY c.name"""

DAILY_MOVEMENT_SQL = f"""{STAR_CTE},
days AS (SELECT region_id, chart_date, lag(chart_date) OVER (PARTITION BY region_id ORDER BY chart_date) AS before
         FROM (SELECT DISTINCT region_id, chart_date FROM loaded)),
daily AS (SELECT region_id, chart_date, track_id, min(chart_position) AS chart_position, CAST(sum(streams) AS BIGINT) AS streams FROM loaded GROUP BY ALL)
SELECT d.region_id, d.chart_date, d.track_id, g.country_name, t.track_name, a.artist_name, d.chart_position, d.streams, p.chart_position AS previous_position,
       CASE WHEN p.chart_position IS NULL THEN 'NEW_ENTRY' WHEN d.chart_position < p.chart_position THEN 'MOVE_UP'
            WHEN d.chart_position > p.chart_position THEN 'MOVE_DOWN' ELSE 'SAME_POSITION' END AS movement,
       min(d.chart_position) OVER w AS peak_position, count(*) OVER w AS days_on_chart
FROM daily d JOIN days USING (region_id, chart_date)
LEFT JOIN daily p ON p.region_id = d.region_id AND p.track_id = d.track_id AND p.chart_date = days.before
JOIN region g ON g.region_id = d.region_id JOIN tracks t ON t.track_id = d.track_id JOIN artists a ON a.artist_id = t.artist_id
WINDOW w AS (PARTITION BY d.region_id, d.track_id ORDER BY d.chart_date)"""

# Over the world export in place of the regional one.
HIT_SPREAD_SQL = f"""{STAR_CTE.replace("FROM chart_rows", "FROM chart_world")},
entries AS (SELECT track_id, region_id, min(chart_date) AS entered FROM loaded
            WHERE region_id NOT IN (SELECT region_id FROM region WHERE country_name = 'Global') GROUP BY ALL),
steps AS (SELECT *, min(entered) OVER t AS first_date, count(*) OVER t AS regions, count(*) OVER (PARTITION BY track_id ORDER BY entered) AS reached
          FROM entries WINDOW t AS (PARTITION BY track_id))
SELECT s.track_id, any_value(t.track_name) AS track_name, any_value(a.artist_name) AS artist_name, first_date,
       list(region_id ORDER BY region_id) FILTER (WHERE entered = first_date) AS first_regions, regions,
       min(entered) FILTER (WHERE 2 * reached >= regions) - first_date AS days_to_half, max(entered) - first_date AS days_to_last
FROM steps s JOIN tracks t USING (track_id) JOIN artists a ON a.artist_id = t.artist_id
WHERE first_date > (SELECT min(entered) FROM entries) GROUP BY s.track_id, first_date, regions"""

# Over the world export in place of the regional one.
REGION_SIMILARITY_SQL = f"""{STAR_CTE.replace("FROM chart_rows", "FROM chart_world")},
weights AS (SELECT region_id, track_id, CAST(sum(streams) AS DOUBLE) AS w FROM loaded GROUP BY ALL),
own AS (SELECT region_id, sqrt(sum(w * w)) AS length FROM weights GROUP BY ALL),
shared AS (SELECT a.region_id AS a, b.region_id AS b, count(*) AS tracks, sum(a.w * b.w) AS product
           FROM weights a JOIN weights b ON a.track_id = b.track_id AND a.region_id < b.region_id GROUP BY ALL)
SELECT x.region_id AS region_id_a, y.region_id AS region_id_b, g.country_name AS country_a, h.country_name AS country_b,
       coalesce(s.tracks, 0) AS shared_tracks, CASE WHEN x.length > 0 AND y.length > 0 THEN coalesce(s.product, 0) / (x.length * y.length) END AS similarity
FROM own x JOIN own y ON x.region_id < y.region_id LEFT JOIN shared s ON s.a = x.region_id AND s.b = y.region_id
JOIN region g ON g.region_id = x.region_id JOIN region h ON h.region_id = y.region_id"""
