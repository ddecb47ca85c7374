"""Reference SQL for :mod:`clumpwise.queries.clusters`, excluding queries that require PCA."""

from clumpwise.queries import inputs_sql as sql
from clumpwise.queries.features_sql import one_hot, standardize

TRUNCATED_POINTS = sql.filter_valid(
    "(SELECT id, features[:3] AS features FROM points)", 3
)

POINT_CLUSTERS = f"SELECT id, cluster_id, role FROM {sql.STANDARD_CLUSTERS}"
FORWARD_CLUSTERS = f"""
SELECT id, cluster_id, role FROM {sql.dbscan(sql.POINTS, 2, 20, "src <= dst")}"""
PLANE_CLUSTERS = (
    f"SELECT id, cluster_id, role FROM {sql.dbscan(sql.PLANE_POINTS, 1.2, 5)}"
)
LEADING_DIMENSION_CLUSTERS = (
    f"SELECT id, cluster_id, role FROM {sql.dbscan(TRUNCATED_POINTS, 1.2, 5)}"
)
EMBEDDING_CLUSTERS = f"""
SELECT id AS vec_id, cluster_id, role FROM {sql.dbscan(sql.EMBEDDINGS, 1.15, 4)}"""

SAME_GENRE = """
(SELECT playlist_genre FROM labelled WHERE id = src)
    = (SELECT playlist_genre FROM labelled WHERE id = dst)"""
CLUSTERS_PER_GENRE = f"""
WITH labelled AS MATERIALIZED (
    FROM {sql.POINTS} JOIN point_labels USING (id) WHERE playlist_genre IS NOT NULL)
SELECT id, playlist_genre, cluster_id, role
FROM {sql.dbscan("labelled", 1.7, 10, SAME_GENRE)}"""

PART_CLUSTERS = f"""
WITH used AS (FROM part WHERE isfinite(p_size::DOUBLE) AND isfinite(p_retailprice)),
raw AS (
    SELECT p_partkey AS id, [p_size, p_retailprice] || {one_hot("p_type", "used")} AS features
    FROM used),
scaled AS MATERIALIZED {standardize("raw")}
SELECT id AS p_partkey, cluster_id, role FROM {sql.dbscan("scaled", 0.25, 5)}"""

RESUMED_CLUSTERS = f"SELECT id, cluster_id, role FROM {sql.dbscan(sql.POINTS, 1.6, 10)}"

UPDATED_CLUSTERS = f"""
WITH winners AS (
    SELECT id, features FROM point_feed
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY sent_at DESC NULLS LAST, event_id DESC) = 1),
merged AS MATERIALIZED (FROM winners UNION ALL FROM points ANTI JOIN winners USING (id))
SELECT id, now.cluster_id, now.role, earlier.cluster_id AS previous_cluster_id
FROM {sql.dbscan(sql.filter_valid("merged", 14), 2, 20)} now
LEFT JOIN {sql.STANDARD_CLUSTERS} earlier USING (id)"""

EXTENDED_CLUSTERS = f"""
WITH marked AS MATERIALIZED (SELECT *, {sql.SAMPLE_HASH} < 2147483648 AS in_sample FROM {sql.POINTS}),
learnt AS MATERIALIZED (
    FROM {sql.dbscan("(FROM marked WHERE in_sample)", 2, 20)} WHERE role = 'core')
SELECT m.id, m.in_sample, coalesce(arg_min(c.cluster_id, c.id), -1) AS cluster_id
FROM marked m LEFT JOIN learnt c ON list_distance(m.features, c.features) < 2
GROUP BY m.id, m.in_sample"""

CONNECTED_COMPONENTS = f"""
WITH sound AS (
    FROM label_edges WHERE src IN (FROM label_vertices) AND dst IN (FROM label_vertices)),
links AS MATERIALIZED (SELECT src, dst FROM sound UNION SELECT dst, src FROM sound)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size
FROM {sql.components("label_vertices", "links")}"""
