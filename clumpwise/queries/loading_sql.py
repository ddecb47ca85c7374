"""Reference SQL for :mod:`clumpwise.queries.loading`."""

from clumpwise import songs
from clumpwise.queries import inputs_sql as sql

CSV_TEXT_RECORDS = f"SELECT {sql.COLUMNS} FROM {sql.RECORDS}"

INFERRED_TYPES = rf"""
WITH kinds AS (
    SELECT column_name, CASE
        WHEN field IS NULL THEN 'missing'
        WHEN regexp_full_match(field, ' *[+-]?\d+ *')
            AND try_cast(trim(field) AS BIGINT) IS NOT NULL THEN 'whole'
        WHEN {sql.parse_decimal("field")} IS NOT NULL THEN 'decimal'
        ELSE 'text' END AS kind
    FROM {sql.WELL_FORMED_RECORD_FIELDS})
SELECT column_name, ordinal,
    count(*) FILTER (kind = 'missing') AS n_missing,
    count(*) FILTER (kind = 'whole') AS n_whole,
    count(*) FILTER (kind = 'decimal') AS n_decimal,
    count(*) FILTER (kind = 'text') AS n_text,
    CASE WHEN n_text > 0 THEN 'string' WHEN n_decimal > 0 THEN 'double'
        WHEN n_whole > 0 THEN 'bigint' ELSE 'string' END AS inferred_type
FROM {sql.COLUMN_NAMES} LEFT JOIN kinds USING (column_name)
GROUP BY column_name, ordinal"""

CAST_FAILURES = f"""
SELECT file_name, measure,
    count(*) FILTER (value IS NULL) AS n_empty,
    count(number) AS n_numbers,
    count(value) FILTER (number IS NULL) AS n_failed,
    min(line_id) FILTER (value IS NOT NULL AND number IS NULL) AS first_failed_line
FROM (
    SELECT *, {sql.parse_decimal("value")} AS number
    FROM {sql.unpivot(sql.RECORDS, sql.MEASURES, "measure")})
GROUP BY file_name, measure"""

CLEAN_SONGS = f"""
SELECT line_id AS id, {", ".join(f"{sql.parse_decimal(name)} AS {name}" for name in songs.MEASURES)},
    {sql.YEAR} AS release_year, playlist_genre, playlist_subgenre
FROM {sql.RECORDS} WHERE playlist_genre IN ({sql.GENRES})"""

LOADED_RUNS = f"""
SELECT line_id, log_name, cores IS NOT NULL AS is_valid, cores, percentage, runtime
FROM run_log_lines LEFT JOIN {sql.RUNS} USING (line_id, log_name)"""

SCALING_CURVES = f"""
WITH means AS (
    SELECT log_name, if(log_name = 'sizeup', NULL, cores) AS cores,
        if(log_name = 'speedup', NULL, percentage) AS percentage,
        count(*) AS n_runs, avg(runtime) AS mean_runtime
    FROM {sql.RUNS} WHERE log_name IN ('speedup', 'sizeup', 'scaleup') GROUP BY 1, 2, 3),
baselines AS (
    SELECT log_name, mean_runtime AS baseline FROM means
    WHERE coalesce(cores, 1) = 1 AND coalesce(percentage, 0.1) = 0.1)
SELECT means.*,
    if(log_name = 'sizeup', mean_runtime / nullif(baseline, 0), baseline / nullif(mean_runtime, 0))
        AS ratio,
    CASE log_name WHEN 'speedup' THEN cores WHEN 'sizeup' THEN 10 * percentage ELSE 1 END AS ideal
FROM means LEFT JOIN baselines USING (log_name)"""

GENRE_VALUES = f"""
SELECT *, count(*) OVER () AS n_values_before,
    count(*) FILTER (allowed) OVER () AS n_values_after
FROM (
    SELECT playlist_genre, count(*) AS n_rows, (playlist_genre IN ({sql.GENRES})) IS TRUE AS allowed
    FROM songs GROUP BY playlist_genre)"""

ROW_IDS = """
SELECT row_id, track_id, playlist_id,
    row_number() OVER (ORDER BY track_id NULLS LAST, playlist_id NULLS LAST, row_id) - 1 AS id
FROM songs"""

FIRST_SONGS = "SELECT * FROM songs ORDER BY row_id LIMIT 10"

NESTED_SAMPLES = f"""
SELECT * FROM (
    SELECT unnest([10, 20, 40, 80, 100]) AS sample_percent, id, {sql.SAMPLE_HASH} AS draw FROM points)
WHERE draw * 100 < sample_percent * 4294967296"""

INVALID_POINTS = f"""
SELECT id, CASE WHEN features IS NULL THEN 'null_vector'
        WHEN len(features) != 14 THEN 'wrong_width'
        WHEN list_count(features) < 14 THEN 'null_coordinate' ELSE 'not_finite' END AS reason,
    len(features)::INTEGER AS width
FROM points WHERE {sql.is_valid(14)} IS NOT TRUE"""
