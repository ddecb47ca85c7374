"""Reference SQL for the queries in :mod:`clumpwise.queries.neighbors`."""

from clumpwise.queries import inputs_sql as sql

CLOSE_PAIRS = f"SELECT * FROM {sql.close_pairs(sql.POINTS, 2)} WHERE src < dst"
CLOSE_EMBEDDING_PAIRS = (
    f"SELECT * FROM {sql.close_pairs(sql.EMBEDDINGS, 1.15)} WHERE src < dst"
)

NEIGHBOR_SETS = f"""
SELECT src AS id, coalesce(list(dst ORDER BY dst) FILTER (dst != src), []) AS neighbors,
    count(*) - 1 AS n_neighbors
FROM {sql.close_pairs(sql.POINTS, 2)} GROUP BY src"""

PLANE_DENSITIES = f"""
SELECT src AS id, count(*) AS n_within, count(*) >= 5 AS is_core
FROM {sql.close_pairs(sql.PLANE_POINTS, 1.2)} GROUP BY src"""

PIVOT_RINGS = f"""
WITH p AS MATERIALIZED {sql.POINTS}
SELECT id, floor(pivot_dist / 2)::BIGINT + if(is_home, 0, 1) AS ring, is_home, pivot_dist
FROM (
    SELECT id, unnest([true, false]) AS is_home,
        list_distance(features, (SELECT arg_min(features, id) FROM p)) AS pivot_dist
    FROM p)"""

RING_CANDIDATE_COUNTS = f"""
WITH members AS MATERIALIZED ({PIVOT_RINGS}),
near AS MATERIALIZED ({CLOSE_PAIRS}),
shared AS (
    SELECT a.ring, count(*) AS n
    FROM near JOIN members a ON a.id = src JOIN members b ON b.id = dst AND b.ring = a.ring
    GROUP BY a.ring)
SELECT ring, count(*) AS n_members, count(*) * (count(*) - 1) // 2 AS n_candidates,
    coalesce(any_value(n), 0) AS n_close
FROM members LEFT JOIN shared USING (ring) GROUP BY ring"""

K_DISTANCES = f"""
SELECT id, min_pts, least_distances[min_pts] AS k_distance
FROM (
    SELECT src AS id, unnest([5, 10, 20]) AS min_pts, min(distance, 20) AS least_distances
    FROM {sql.close_pairs(sql.POINTS, "'inf'::DOUBLE")} GROUP BY src)"""
