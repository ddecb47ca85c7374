"""Test each query that can be expressed in SQL against its reference SQL."""

import pytest

from clumpwise.queries import (
    clusters,
    clusters_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    neighbors,
    neighbors_sql,
    profiles,
    profiles_sql,
    streams,
    streams_sql,
)
from tests.support.compare import assert_matches_sql

REFERENCE_SQL = {
    loading.csv_read_strings: loading_sql.CSV_TEXT_RECORDS,
    loading.csv_infer_types: loading_sql.INFERRED_TYPES,
    loading.cast_failures: loading_sql.CAST_FAILURES,
    loading.song_cleaning_job: loading_sql.CLEAN_SONGS,
    loading.run_log_load: loading_sql.LOADED_RUNS,
    loading.scaling_report_job: loading_sql.SCALING_CURVES,
    loading.genre_check: loading_sql.GENRE_VALUES,
    loading.assign_row_ids: loading_sql.ROW_IDS,
    loading.preview_rows: loading_sql.FIRST_SONGS,
    loading.nested_samples: loading_sql.NESTED_SAMPLES,
    loading.validate_points: loading_sql.INVALID_POINTS,
    profiles.song_profile_job: profiles_sql.COLUMN_PROFILE,
    profiles.table_overview: profiles_sql.TABLE_OVERVIEW,
    profiles.release_year_summary: profiles_sql.SONGS_PER_YEAR,
    profiles.measure_summary: profiles_sql.MEASURE_SUMMARY,
    profiles.genre_measure_summary: profiles_sql.GENRE_MEASURE_SUMMARY,
    profiles.measure_histograms: profiles_sql.HISTOGRAMS,
    profiles.genre_breakdown: profiles_sql.GENRE_BREAKDOWN,
    profiles.pearson_matrix: profiles_sql.PEARSON_MATRIX,
    profiles.spearman_matrix: profiles_sql.SPEARMAN_MATRIX,
    profiles.top_artists: profiles_sql.TOP_ARTISTS,
    profiles.top_albums: profiles_sql.TOP_ALBUMS,
    profiles.genre_popularity_ranking: profiles_sql.GENRE_RANKINGS,
    features.category_index: features_sql.CATEGORY_INDEX,
    features.one_hot_categories: features_sql.ONE_HOT_VECTORS,
    features.encode_new_rows: features_sql.ENCODED_EVENTS,
    features.standardize_features: features_sql.STANDARDIZED_FEATURES,
    neighbors.epsilon_pairs: neighbors_sql.CLOSE_PAIRS,
    neighbors.epsilon_pairs_wide: neighbors_sql.CLOSE_EMBEDDING_PAIRS,
    neighbors.neighbor_sets: neighbors_sql.NEIGHBOR_SETS,
    neighbors.core_points: neighbors_sql.PLANE_DENSITIES,
    neighbors.pivot_rings: neighbors_sql.PIVOT_RINGS,
    neighbors.ring_candidate_counts: neighbors_sql.RING_CANDIDATE_COUNTS,
    neighbors.k_distances: neighbors_sql.K_DISTANCES,
    clusters.dbscan_points: clusters_sql.POINT_CLUSTERS,
    clusters.dbscan_leading_dims: clusters_sql.LEADING_DIMENSION_CLUSTERS,
    clusters.dbscan_forward: clusters_sql.FORWARD_CLUSTERS,
    clusters.dbscan_plane: clusters_sql.PLANE_CLUSTERS,
    clusters.dbscan_embeddings: clusters_sql.EMBEDDING_CLUSTERS,
    clusters.dbscan_per_genre: clusters_sql.CLUSTERS_PER_GENRE,
    clusters.dbscan_mixed_columns: clusters_sql.PART_CLUSTERS,
    clusters.dbscan_restart: clusters_sql.RESUMED_CLUSTERS,
    clusters.dbscan_upsert: clusters_sql.UPDATED_CLUSTERS,
    clusters.extend_sample_clusters: clusters_sql.EXTENDED_CLUSTERS,
    clusters.connected_components: clusters_sql.CONNECTED_COMPONENTS,
    evaluation.cluster_sizes: evaluation_sql.CLUSTER_SHAPES,
    evaluation.core_labels: evaluation_sql.CORE_LABELS,
    evaluation.noise_outliers: evaluation_sql.NOISE_OUTLIERS,
    evaluation.ambiguous_borders: evaluation_sql.AMBIGUOUS_BORDERS,
    evaluation.calinski_harabasz: evaluation_sql.VARIANCE_RATIOS,
    evaluation.davies_bouldin: evaluation_sql.GROUP_OVERLAPS,
    evaluation.silhouette: evaluation_sql.SILHOUETTES,
    evaluation.cluster_contingency: evaluation_sql.CONTINGENCY,
    evaluation.cluster_label_agreement: evaluation_sql.LABEL_AGREEMENT,
    streams.stream_song_cleaning: streams_sql.LINE_STATUSES,
    streams.stream_song_upsert: streams_sql.CURRENT_SONGS,
    streams.stream_genre_popularity: streams_sql.DAILY_GENRE_POPULARITY,
    streams.stream_feature_drift: streams_sql.FEATURE_DRIFT,
    streams.stream_assign_clusters: streams_sql.EVENT_CLUSTERS,
    streams.stream_core_points: streams_sql.EVENT_DENSITIES,
    streams.stream_run_times: streams_sql.RUN_TIMES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, database, query):
    assert_matches_sql(query(spark, tables), database, REFERENCE_SQL[query])
