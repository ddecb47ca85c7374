"""Reference SQL for :mod:`clumpwise.queries.evaluation`, where a single statement suffices."""

from clumpwise.queries import inputs_sql as sql

LABELS = f"""(
    SELECT id, label_column, value AS label
    FROM {sql.unpivot("point_labels", "playlist_genre, playlist_subgenre", "label_column")})"""
LABEL_COLUMNS = (
    "(SELECT unnest(['playlist_genre', 'playlist_subgenre']) AS label_column)"
)
LABELLED_POINTS = (
    f"(FROM {sql.POINTS} JOIN {LABELS} USING (id) WHERE label IS NOT NULL)"
)
CLUSTERS_CTE = f"clusters AS MATERIALIZED {sql.STANDARD_CLUSTERS}"


def _group_stats_sql(points: str, keys: str) -> str:
    """Build SQL for each group's size, centroid, scatter and within-group sum of squares."""
    centroid = ", ".join(f"avg(features[{axis}])" for axis in range(1, 15))
    return f"""(
    WITH members AS MATERIALIZED (FROM {points})
    SELECT {keys}, centroid, count(*) AS n_points,
        avg(list_distance(features, centroid)) AS scatter,
        sum(list_distance(features, centroid) ** 2) AS squares
    FROM members
    JOIN (SELECT {keys}, [{centroid}] AS centroid FROM members GROUP BY {keys}) USING ({keys})
    GROUP BY {keys}, centroid)"""


CLUSTER_SHAPES = f"""
WITH {CLUSTERS_CTE}
SELECT cluster_id, n_points, count(*) FILTER (role = 'core') AS n_core, centroid, scatter
FROM clusters JOIN {_group_stats_sql("clusters", "cluster_id")} USING (cluster_id)
WHERE cluster_id != -1 GROUP BY ALL"""

CORE_LABELS = f"""
WITH near AS MATERIALIZED {sql.close_pairs(sql.POINTS, 2)},
cores AS (SELECT src AS label FROM near GROUP BY src HAVING count(*) >= 20)
SELECT src AS id, count(*) >= 20 AS is_core, count(label) AS n_labels, min(label) AS first_label
FROM near LEFT JOIN cores ON dst = label GROUP BY src"""

NOISE_OUTLIERS = f"""
WITH {CLUSTERS_CTE},
around AS (
    SELECT n.id, c.id AS other, c.role, c.cluster_id, list_distance(n.features, c.features) AS d
    FROM clusters n JOIN clusters c ON n.role = 'noise')
SELECT id, count(*) FILTER (d < 2) - 1 AS n_neighbors,
    arg_min(other, (d, other)) FILTER (role = 'core') AS nearest_core,
    arg_min(cluster_id, (d, other)) FILTER (role = 'core') AS nearest_cluster,
    min(d) FILTER (role = 'core') AS distance
FROM around GROUP BY id"""

AMBIGUOUS_BORDERS = f"""
WITH {CLUSTERS_CTE}
SELECT b.id, count(*) AS n_core_neighbors,
    list_sort(list(DISTINCT c.cluster_id)) AS candidate_clusters, b.cluster_id
FROM clusters b JOIN clusters c ON list_distance(b.features, c.features) < 2
WHERE b.role = 'border' AND c.role = 'core'
GROUP BY b.id, b.cluster_id HAVING count(DISTINCT c.cluster_id) > 1"""

VARIANCE_RATIOS = f"""
WITH sums AS (
    SELECT label_column, coalesce(sum(g.n_points), 0)::BIGINT AS n_points, count(label) AS n_groups,
        coalesce(sum(g.n_points * list_distance(g.centroid, whole.centroid) ** 2), 0) AS between_ss,
        coalesce(sum(g.squares), 0) AS within_ss
    FROM {LABEL_COLUMNS}
    LEFT JOIN {_group_stats_sql(LABELLED_POINTS, "label_column, label")} g USING (label_column)
    LEFT JOIN {_group_stats_sql(LABELLED_POINTS, "label_column")} whole USING (label_column)
    GROUP BY label_column)
SELECT *, CASE WHEN n_groups < 2 OR n_groups >= n_points THEN NULL WHEN within_ss = 0 THEN 1
    ELSE (between_ss / (n_groups - 1)) / (within_ss / (n_points - n_groups)) END AS score
FROM sums"""

GROUP_OVERLAPS = f"""
WITH g AS MATERIALIZED {_group_stats_sql(LABELLED_POINTS, "label_column, label")},
ratios AS (
    SELECT label_column, a.label, a.n_points, a.scatter,
        CASE WHEN count(*) >= 2 AND sum(b.n_points) > count(*) THEN coalesce(
            max((a.scatter + b.scatter) / nullif(list_distance(a.centroid, b.centroid), 0)), 0)
        END AS worst_ratio
    FROM g a JOIN g b USING (label_column) GROUP BY label_column, a.label, a.n_points, a.scatter)
SELECT *, avg(worst_ratio) OVER (PARTITION BY label_column) AS score FROM ratios"""

SILHOUETTES = f"""
WITH p AS MATERIALIZED (FROM {LABELLED_POINTS} WHERE label_column = 'playlist_genre'),
means AS (
    SELECT a.id, a.label, b.label AS other, count(*) AS n,
        avg(list_distance(a.features, b.features)) FILTER (a.id != b.id) AS mean
    FROM p a JOIN p b USING (label_column) GROUP BY a.id, a.label, b.label),
each AS (
    SELECT id, label AS playlist_genre,
        min(mean) FILTER (other = label) AS own_distance,
        min(mean) FILTER (other != label) AS other_distance,
        CASE WHEN count(*) >= 2 AND sum(n) > count(*) THEN coalesce(
            (other_distance - own_distance) / nullif(greatest(own_distance, other_distance), 0), 0)
        END AS silhouette
    FROM means GROUP BY id, label)
SELECT *, avg(silhouette) OVER () AS score FROM each"""

CONTINGENCY = f"""
SELECT label_column, cluster_id, label, count(*) AS n_points,
    count(*) / sum(count(*)) OVER (PARTITION BY label_column, cluster_id) AS cluster_share,
    count(*) / sum(count(*)) OVER (PARTITION BY label_column, label) AS label_share
FROM {sql.STANDARD_CLUSTERS} JOIN {LABELS} USING (id) GROUP BY label_column, cluster_id, label"""

LABEL_AGREEMENT = f"""
WITH cells AS (
    SELECT label_column, n_points AS n,
        sum(n_points) OVER (PARTITION BY label_column, cluster_id) AS of_cluster,
        sum(n_points) OVER (PARTITION BY label_column, label) AS of_label,
        row_number() OVER (PARTITION BY label_column, cluster_id ORDER BY n_points DESC) AS place
    FROM ({CONTINGENCY}) WHERE cluster_id != -1 AND label IS NOT NULL),
pairs AS (
    SELECT label_column, coalesce(sum(n), 0)::BIGINT AS n_points, sum(n) FILTER (place = 1) AS top,
        sum(n * (n - 1)) / 2 AS agreeing, sum(n * (of_cluster - 1)) / 2 AS a,
        sum(n * (of_label - 1)) / 2 AS b, a * b / (n_points * (n_points - 1) / 2) AS expected
    FROM {LABEL_COLUMNS} LEFT JOIN cells USING (label_column) GROUP BY label_column)
SELECT label_column, n_points, if(n_points > 1, top / n_points, NULL) AS purity,
    if(n_points > 1, coalesce((agreeing - expected) / nullif((a + b) / 2 - expected, 0), 1), NULL)
        AS adjusted_rand
FROM pairs"""
