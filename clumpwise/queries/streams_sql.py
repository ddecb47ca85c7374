"""Reference SQL for the results of :mod:`clumpwise.queries.streams` once all events are processed."""

from clumpwise import songs
from clumpwise.queries import inputs_sql as sql

EVENTS = f"(SELECT DISTINCT ON (event_id) * FROM song_feed WHERE playlist_genre IN ({sql.GENRES}))"
KNOWN_GENRE_SONGS = f"(FROM songs WHERE playlist_genre IN ({sql.GENRES}))"
VALID_POINT_EVENTS = sql.filter_valid(
    "(SELECT DISTINCT ON (event_id) event_id AS id, features FROM point_feed)", 14
)
HAS_INVALID_MEASURE = " OR ".join(
    f"{sql.parse_decimal(name)} IS NULL" for name in songs.MEASURES
)

LINE_STATUSES = f"""
SELECT file_name, CASE
    WHEN coalesce(raw_line, '') = '' THEN 'blank'
    WHEN raw_line = '{sql.HEADER}' THEN 'header'
    WHEN (playlist_genre IN ({sql.GENRES})) IS NOT TRUE THEN 'bad_genre'
    WHEN {HAS_INVALID_MEASURE} THEN 'bad_measure'
    WHEN {sql.YEAR} IS NULL THEN 'bad_year'
    ELSE 'accepted' END AS status, count(*) AS n_lines
FROM {sql.PARSED_LINES} GROUP BY 1, 2"""

CURRENT_SONGS = f"""
SELECT row_id, event_id, {sql.COLUMNS} FROM song_feed
QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY fetched_at DESC NULLS LAST, event_id DESC) = 1
UNION ALL
SELECT row_id, NULL, {sql.COLUMNS} FROM songs ANTI JOIN song_feed USING (row_id)"""

DAILY_GENRE_POPULARITY = f"""
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day, playlist_genre,
    count(*) AS n_events, avg({sql.finite_or_null("track_popularity")}) AS mean_popularity
FROM {EVENTS} WHERE fetched_at IS NOT NULL GROUP BY 1, 2"""

FEATURE_DRIFT = f"""
WITH feed AS (
    SELECT measure, count(value) AS n, avg(value) AS feed_mean, stddev_samp(value) AS feed_std
    FROM {sql.finite_measures(EVENTS)} GROUP BY measure),
base AS (
    SELECT measure, avg(value) AS base_mean, stddev_samp(value) AS base_std
    FROM {sql.finite_measures(KNOWN_GENRE_SONGS)} GROUP BY measure)
SELECT measure, coalesce(n, 0) AS n_values, feed_mean, feed_std, base_mean, base_std,
    (feed_mean - base_mean) / nullif(base_std, 0) AS shift
FROM {sql.MEASURE_NAMES} LEFT JOIN feed USING (measure) LEFT JOIN base USING (measure)"""

EVENT_CLUSTERS = f"""
WITH stored AS MATERIALIZED (FROM {sql.STANDARD_CLUSTERS} WHERE role = 'core'),
arrivals AS MATERIALIZED {VALID_POINT_EVENTS},
labels AS (
    SELECT e.id AS event_id, coalesce(arg_min(c.cluster_id, c.id), -1) AS cluster_id
    FROM arrivals e LEFT JOIN stored c ON list_distance(e.features, c.features) < 2 GROUP BY e.id)
SELECT DISTINCT event_id, id,
    CASE WHEN cluster_id IS NULL THEN 'invalid' WHEN cluster_id = -1 THEN 'noise'
        ELSE 'assigned' END AS status, cluster_id
FROM point_feed LEFT JOIN labels USING (event_id)"""

EVENT_DENSITIES = f"""
SELECT src AS event_id, count(*) AS n_within, count(*) >= 20 AS is_core
FROM {sql.close_pairs(VALID_POINT_EVENTS, 2)} GROUP BY src"""

RUN_TIMES = f"""
SELECT log_name, cores, percentage, count(*) AS n_runs, avg(runtime) AS mean_runtime,
    stddev_samp(runtime) AS std_runtime, min(runtime) AS min_runtime, max(runtime) AS max_runtime
FROM {sql.RUNS} GROUP BY log_name, cores, percentage"""
