"""Reference SQL for :mod:`clumpwise.queries.features`, excluding queries that require PCA."""

from clumpwise import songs
from clumpwise.queries import inputs_sql as sql

USABLE_SONGS = f"""(
    SELECT *, {sql.YEAR} AS release_year FROM songs
    WHERE playlist_genre IN ({sql.GENRES}) AND release_year IS NOT NULL
        AND {" AND ".join(f"isfinite({name})" for name in songs.MEASURES)})"""


def one_hot(column: str, table: str) -> str:
    """Build SQL that one-hot encodes ``column`` using its values in ``table``, most frequent first."""
    ordered_values = f"""(
        SELECT coalesce(list(v ORDER BY n DESC, v), [])
        FROM (SELECT {column} AS v, count(*) AS n FROM {table} WHERE v IS NOT NULL GROUP BY v))"""
    return f"""(
        SELECT [({column} IS NOT DISTINCT FROM v)::DOUBLE FOR v IN known]
        FROM (SELECT {ordered_values} AS known))"""


def standardize(vectors: str) -> str:
    """Build SQL returning ``id`` and ``features`` scaled to zero mean and unit variance."""
    return f"""(
    WITH x AS (
        SELECT id, unnest(features) AS x, generate_subscripts(features, 1) AS axis FROM {vectors}),
    axes AS (
        SELECT axis, avg(x) AS mean, if(min(x) < max(x), stddev_samp(x), NULL) AS std
        FROM x GROUP BY axis)
    SELECT id, list(coalesce((x - mean) / std, 0) ORDER BY axis) AS features
    FROM x JOIN axes USING (axis) GROUP BY id)"""


CATEGORY_INDEX = f"""
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY value IS NULL, count(*) DESC, value)
        ::INTEGER - 1 AS category_index,
    value AS category, count(*) AS n_rows
FROM {sql.unpivot("songs", "playlist_genre, playlist_subgenre", "column_name")}
GROUP BY column_name, value"""

ONE_HOT_VECTORS = f"""
WITH used AS (FROM songs WHERE playlist_genre IN ({sql.GENRES}))
SELECT row_id, {one_hot("playlist_genre", "used")} AS genre_vector,
    {one_hot("playlist_subgenre", "used")} AS subgenre_vector
FROM used"""

STANDARDIZED_FEATURES = f"""
WITH used AS {USABLE_SONGS},
raw AS (
    SELECT row_id AS id,
        [{sql.MEASURES}] || {one_hot("playlist_genre", "used")} || [release_year] AS features
    FROM used)
SELECT id AS row_id, raw.features, z.features AS scaled
FROM raw JOIN {standardize("raw")} z USING (id)"""

ENCODED_COLUMNS = "playlist_genre, playlist_subgenre, track_artist"

ENCODED_EVENTS = f"""
WITH fitted AS (
    SELECT column_name, value,
        (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::INT
            AS place
    FROM songs UNPIVOT (value FOR column_name IN ({ENCODED_COLUMNS})) GROUP BY column_name, value),
cells AS (
    SELECT DISTINCT event_id, column_name, value
    FROM song_feed UNPIVOT INCLUDE NULLS (value FOR column_name IN ({ENCODED_COLUMNS}))),
sizes AS (SELECT column_name, count(*)::INT AS size FROM fitted GROUP BY column_name)
SELECT event_id, column_name,
    CASE WHEN place IS NOT NULL THEN 'known' WHEN value IS NULL THEN 'missing' ELSE 'unseen' END
        AS status,
    coalesce(place, size, 0) AS category_index,
    coalesce(size, 0) AS vector_size,
    if(place IS NULL, [], [place]) AS active_indexes
FROM cells LEFT JOIN fitted USING (column_name, value) LEFT JOIN sizes USING (column_name)"""
