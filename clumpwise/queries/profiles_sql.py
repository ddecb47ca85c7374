"""Reference SQL for the queries in :mod:`clumpwise.queries.profiles`."""

from clumpwise import songs
from clumpwise.queries import inputs_sql as sql

MEASURE_VALUES = sql.finite_measures("songs")
STATISTICS = """avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS maximum"""


def _ranking_sql(key: str, name: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY mean_popularity DESC, {name})::INTEGER AS place, *
    FROM (
        SELECT {key} AS {name}, count(*) AS n_rows, avg(track_popularity) AS mean_popularity
        FROM songs WHERE {key} IS NOT NULL AND isfinite(track_popularity) GROUP BY {key})"""


def _correlation_sql(x: str, y: str) -> str:
    return f"""
    WITH v AS (SELECT row_id, measure, value FROM {MEASURE_VALUES} WHERE value IS NOT NULL),
    observations AS (
        SELECT a.measure AS measure_a, b.measure AS measure_b, {x} AS x, {y} AS y
        FROM v a JOIN v b USING (row_id)),
    cells AS (
        SELECT measure AS measure_a, unnest({list(songs.MEASURES)}) AS measure_b
        FROM {sql.MEASURE_NAMES})
    SELECT measure_a, measure_b, count(x) AS n_rows,
        if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
    FROM cells LEFT JOIN observations USING (measure_a, measure_b)
    GROUP BY measure_a, measure_b"""


def _average_rank_sql(value_expr: str) -> str:
    window = f"OVER (PARTITION BY a.measure, b.measure ORDER BY {value_expr})"
    return f"(rank() {window} + count(*) {window}) / 2"


def _column_overview_sql(name: str) -> str:
    value_expr = f"if(isnan({name}), NULL, {name})" if name in songs.MEASURES else name
    return f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, n_rows - count({value_expr}) AS n_missing,
        count(DISTINCT {value_expr}) + least(n_missing, 1) AS n_distinct
    FROM songs"""


COLUMN_PROFILE = f"""
WITH fields AS (
    SELECT column_name, if({sql.COLUMN_KIND} = 'numeric', {sql.parse_decimal("field")}, NULL) AS value,
        if({sql.COLUMN_KIND} = 'numeric', value IS NOT NULL, field IS NOT NULL) AS present
    FROM {sql.WELL_FORMED_RECORD_FIELDS})
SELECT column_name, {sql.COLUMN_KIND} AS kind, count(*) FILTER (present) AS n_present,
    count(*) FILTER (NOT present) AS n_missing, {STATISTICS}
FROM {sql.COLUMN_NAMES} LEFT JOIN fields USING (column_name) GROUP BY column_name"""

TABLE_OVERVIEW = f"""
SELECT column_name, ordinal, {sql.COLUMN_KIND} AS kind, n_rows, n_missing, n_distinct
FROM {sql.COLUMN_NAMES}
JOIN ({" UNION ALL ".join(map(_column_overview_sql, songs.COLUMNS))}) USING (column_name)"""

SONGS_PER_YEAR = f"""
SELECT {sql.YEAR} AS release_year, count(*) AS n_rows,
    avg({sql.finite_or_null("track_popularity")}) AS mean_popularity
FROM songs GROUP BY 1"""

MEASURE_SUMMARY = f"""
SELECT measure, count(value) AS n_values, {STATISTICS} FROM {MEASURE_VALUES} GROUP BY measure"""

GENRE_MEASURE_SUMMARY = f"""
SELECT playlist_genre, measure, count(value) AS n_values, {STATISTICS}
FROM {MEASURE_VALUES} WHERE playlist_genre IN ({sql.GENRES}) GROUP BY playlist_genre, measure"""

HISTOGRAMS = f"""
WITH v AS (FROM {MEASURE_VALUES} WHERE value IS NOT NULL),
ranges AS (
    SELECT measure, if(min(value) = max(value), 0.5, 0) AS padding,
        min(value) - padding AS lo, max(value) + padding AS hi
    FROM v GROUP BY measure),
counts AS (
    SELECT measure, least(floor((value - lo) / (hi - lo) * 50), 49)::INTEGER AS bin, count(*) AS n
    FROM v JOIN ranges USING (measure) GROUP BY 1, 2)
SELECT measure, bin, lo + bin * (hi - lo) / 50 AS lower_edge,
    lo + (bin + 1) * (hi - lo) / 50 AS upper_edge, coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(50))::INTEGER AS bin FROM ranges)
LEFT JOIN counts USING (measure, bin)"""

GENRE_BREAKDOWN = """
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY layer) AS layer_share
FROM (
    SELECT 'genre' AS layer, playlist_genre, NULL AS playlist_subgenre, count(*) AS n_rows
    FROM songs GROUP BY playlist_genre
    UNION ALL
    SELECT 'subgenre', playlist_genre, playlist_subgenre, count(*)
    FROM songs WHERE playlist_subgenre IS NOT NULL GROUP BY playlist_genre, playlist_subgenre)
WHERE playlist_genre IS NOT NULL"""

PEARSON_MATRIX = _correlation_sql("a.value", "b.value")
SPEARMAN_MATRIX = _correlation_sql(
    _average_rank_sql("a.value"), _average_rank_sql("b.value")
)

TOP_ARTISTS = f"{_ranking_sql('track_artist', 'track_artist')} QUALIFY place <= 10"
TOP_ALBUMS = (
    f"{_ranking_sql('track_album_name', 'track_album_name')} QUALIFY place <= 10"
)
GENRE_RANKINGS = f"""
SELECT 'genre' AS ranking, * FROM ({_ranking_sql("playlist_genre", "category")})
UNION ALL
SELECT 'subgenre', * FROM ({_ranking_sql("playlist_subgenre", "category")}) WHERE place <= 10"""
