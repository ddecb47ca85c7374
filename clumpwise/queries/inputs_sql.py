"""Shared SQL fragments for the ``*_sql`` modules.

Those modules are deliberately naive DuckDB reference implementations of the queries, written
against one view per table. Tests use them to check the query results; the library never runs them.
"""

from clumpwise import songs

GENRES = ", ".join(f"'{genre}'" for genre in songs.GENRES)
MEASURES = ", ".join(songs.MEASURES)
COLUMNS = ", ".join(songs.COLUMNS)
HEADER = ",".join(songs.COLUMNS)
SAMPLE_HASH = f"('0x' || md5('{songs.SEED}:' || id)[:8])::BIGINT"
YEAR = "try_cast(regexp_extract(track_album_release_date, '^[0-9]{4}') AS INTEGER)"
MEASURE_NAMES = f"(SELECT unnest({list(songs.MEASURES)}) AS measure)"
COLUMN_NAMES = f"""(
    SELECT unnest({list(songs.COLUMNS)}) AS column_name,
        unnest(range(1, 24))::INTEGER AS ordinal)"""
COLUMN_KIND = f"if(column_name IN {songs.MEASURES}, 'numeric', 'text')"


def finite_or_null(expr: str) -> str:
    """Build SQL that returns ``expr`` if it is finite, otherwise null."""
    return f"if(isfinite({expr}), {expr}, NULL)"


def parse_decimal(expr: str) -> str:
    """Build SQL that parses a string as a finite decimal number, returning null on failure."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    parsed = finite_or_null(f"try_cast(trim({expr}) AS DOUBLE)")
    return f"if(regexp_full_match({expr}, '{pattern}'), {parsed}, NULL)"


def unpivot(table: str, columns: str, name_column: str) -> str:
    """Build SQL that unpivots ``columns`` into ``name_column`` and ``value``, keeping nulls."""
    return (
        f"(FROM {table} UNPIVOT INCLUDE NULLS (value FOR {name_column} IN ({columns})))"
    )


def finite_measures(table: str) -> str:
    """Build SQL with one row per song and ``measure``, replacing non-finite values with null."""
    unpivoted = unpivot(table, MEASURES, "measure")
    return f"(SELECT * REPLACE ({finite_or_null('value')} AS value) FROM {unpivoted})"


def is_valid(width: int) -> str:
    """Build a SQL predicate checking that ``features`` has ``width`` elements, all finite."""
    return f"(len(features) = {width} AND len([x FOR x IN features IF isfinite(x)]) = {width})"


def filter_valid(table: str, width: int) -> str:
    """Build SQL that filters a point table to rows with a valid vector."""
    return f"(FROM {table} WHERE {is_valid(width)})"


def close_pairs(points: str, epsilon: float | str) -> str:
    """Build SQL for all ordered pairs of points closer than ``epsilon``, including self-pairs."""
    return f"""(
    WITH p AS MATERIALIZED (FROM {points})
    SELECT a.id AS src, b.id AS dst, list_distance(a.features, b.features) AS distance
    FROM p a JOIN p b ON list_distance(a.features, b.features) < {epsilon})"""


def components(vertices: str, edges: str) -> str:
    """Build SQL that labels each vertex with the minimum id in its connected component.

    ``edges`` must list every edge in both directions.
    """
    return f"""(
    WITH RECURSIVE reached(id, label) AS (
        SELECT id, id FROM {vertices} WHERE id NOT IN (SELECT src FROM {edges} WHERE dst < src)
        UNION
        SELECT dst, label FROM reached JOIN {edges} ON src = id AND dst > label)
    SELECT id, min(label) AS component FROM reached GROUP BY id)"""


def dbscan(points: str, epsilon: float, min_pts: int, pair_filter: str = "true") -> str:
    """Build SQL that runs DBSCAN, adding ``cluster_id`` and ``role`` to the points.

    ``dst`` counts as a neighbour of ``src`` only if the ``pair_filter`` predicate holds.
    """
    return f"""(
    WITH seen AS MATERIALIZED (FROM {close_pairs(points, epsilon)} WHERE {pair_filter}),
    cores AS MATERIALIZED (SELECT src AS id FROM seen GROUP BY src HAVING count(*) >= {min_pts}),
    from_core AS MATERIALIZED (FROM seen WHERE src IN (FROM cores)),
    links AS MATERIALIZED (
        SELECT DISTINCT unnest([src, dst]) AS src, unnest([dst, from_core.src]) AS dst
        FROM from_core WHERE from_core.dst IN (FROM cores)),
    named AS MATERIALIZED {components("cores", "links")},
    hosts AS (SELECT dst AS id, min(src) AS host FROM from_core GROUP BY dst)
    SELECT q.*, coalesce(own.component, other.component, -1) AS cluster_id,
        CASE WHEN own.id IS NOT NULL THEN 'core' WHEN host IS NOT NULL THEN 'border'
            ELSE 'noise' END AS role
    FROM {points} q
    LEFT JOIN named own ON own.id = q.id
    LEFT JOIN hosts ON hosts.id = q.id
    LEFT JOIN named other ON other.id = host)"""


POINTS = filter_valid("points", 14)
PLANE_POINTS = filter_valid("plane_points", 2)
EMBEDDINGS = filter_valid(
    "(SELECT vec_id AS id, embedding::DOUBLE[] AS features FROM embeddings)", 64
)
STANDARD_CLUSTERS = dbscan(POINTS, songs.EPSILON, songs.MIN_PTS)

QUOTED_FIELD_PATTERN = '"((?:[^"]|"")*)"?'
PARSED_LINES = f"""(
    SELECT *, {", ".join(f"nullif(f[{i}], '') AS {c}" for i, c in enumerate(songs.COLUMNS, 1))}
    FROM (
        SELECT *, [
            replace(regexp_extract(x, '^{QUOTED_FIELD_PATTERN}', 1), '""', '"')
                || regexp_replace(x, '^{QUOTED_FIELD_PATTERN}', '')
            FOR x IN regexp_extract_all(raw_line || ',', '((?:{QUOTED_FIELD_PATTERN})?[^,]*),', 1)] AS f
        FROM song_lines))"""
RECORDS = f"(FROM {PARSED_LINES} WHERE raw_line NOT IN ('', '{HEADER}'))"
WELL_FORMED_RECORD_FIELDS = f"""(
    SELECT column_name, if(value IN ('NA', 'n/a', 'NaN', 'null'), NULL, value) AS field
    FROM {unpivot(f"(FROM {RECORDS} WHERE len(f) = 23)", COLUMNS, "column_name")})"""

RUNS = rf"""(
    FROM (
        SELECT line_id, log_name, try_cast(trim(f[1]) AS INTEGER) AS cores,
            {parse_decimal("f[2]")} AS percentage, {parse_decimal("f[3]")} AS runtime
        FROM (SELECT *, string_split(raw_line, ',') AS f FROM run_log_lines)
        WHERE len(f) = 3 AND regexp_full_match(f[1], ' *\d+ *'))
    WHERE cores IS NOT NULL AND percentage IS NOT NULL AND runtime IS NOT NULL)"""
