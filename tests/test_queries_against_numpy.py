"""Test exact queries that cannot be expressed in SQL against brute-force NumPy implementations."""

from collections import Counter
from itertools import groupby

import numpy as np

from clumpwise import songs
from clumpwise.queries import clusters, evaluation, features, neighbors
from tests.support import brute_force
from tests.support.compare import assert_rows

SWEEP_PARAMS = list(enumerate([(2.0, 20), (1.7, 10), (1.6, 10), (1.2, 5)], 1))
GENRE_POSITIONS = list(range(13, 19))
MODE_POSITION = 5


def test_song_clustering_job(spark, tables):
    valid_songs, points = brute_force.compute_song_pca_points(
        brute_force.parse_song_lines(tables)
    )
    sample_mask = brute_force.compute_sample_mask(valid_songs.id, 0.5)
    valid_songs = valid_songs[sample_mask]
    clustering = brute_force.dbscan(valid_songs.id, points[sample_mask], 2, 20)
    expected = zip(
        valid_songs.id,
        *clustering,
        valid_songs.playlist_genre,
        valid_songs.playlist_subgenre,
    )
    assert_rows(clusters.song_clustering_job(spark, tables), expected)


def test_timed_clustering_job(spark, tables):
    valid_songs, points = brute_force.compute_song_pca_points(
        brute_force.parse_song_lines(tables)
    )
    labels, roles = brute_force.dbscan(valid_songs.id, points, 2, 20, forward=True)
    expected = [
        row for row in zip(valid_songs.id, labels, roles == "core") if row[1] >= 0
    ]
    assert_rows(clusters.timed_clustering_job(spark, tables), expected)


def test_song_cluster_scores_job(spark, tables):
    valid_songs, points = brute_force.compute_song_pca_points(
        brute_force.load_song_table(tables)
    )
    sample_mask = brute_force.compute_sample_mask(valid_songs.id, 0.5)
    labels, roles = brute_force.dbscan(
        valid_songs.id[sample_mask], points[sample_mask], 2, 20
    )
    n_clusters, _, _, n_noise, _ = brute_force.summarize_clusters(labels, roles)
    expected = (
        len(labels),
        n_clusters,
        n_noise,
        *brute_force.compute_quality_scores(points[sample_mask], labels),
    )
    assert_rows(evaluation.song_cluster_scores_job(spark, tables), [expected])


def test_song_cluster_profiles(spark, tables):
    valid_songs, raw_features = brute_force.extract_song_features(
        brute_force.load_song_table(tables)
    )
    labels, _ = brute_force.dbscan(
        valid_songs.id, brute_force.Pca(raw_features).project(raw_features), 2, 20
    )
    expected = []
    for cluster_id in np.unique(labels):
        genre_counts = (
            valid_songs.playlist_genre[labels == cluster_id].value_counts().sort_index()
        )
        means = raw_features[labels == cluster_id].mean(axis=0)
        size = genre_counts.sum()
        expected.append(
            (
                cluster_id,
                size,
                genre_counts.idxmax(),
                genre_counts.max() / size,
                means[-1],
                means[:13],
            )
        )
    assert_rows(evaluation.song_cluster_profiles(spark, tables), expected)


def test_feature_ablation(spark, tables):
    valid_songs, raw_features = brute_force.extract_song_features(
        brute_force.load_song_table(tables)
    )
    variants = {
        "all": [],
        "no_genre": GENRE_POSITIONS,
        "no_genre_mode": [*GENRE_POSITIONS, MODE_POSITION],
    }
    expected = []
    for name, dropped_positions in variants.items():
        feature_subset = np.delete(raw_features, dropped_positions, axis=1)
        clustering = brute_force.dbscan(
            valid_songs.id,
            brute_force.Pca(feature_subset).project(feature_subset),
            2,
            20,
        )
        expected.append((name, *brute_force.summarize_clusters(*clustering)))
    assert_rows(evaluation.feature_ablation(spark, tables), expected)


def compute_sweep_clusterings(tables):
    valid_songs, raw_features = brute_force.extract_song_features(
        brute_force.load_song_table(tables)
    )
    feature_subset = np.delete(raw_features, [*GENRE_POSITIONS, MODE_POSITION], axis=1)
    scaled = brute_force.Pca(feature_subset).standardize(feature_subset)
    for run_number, params in SWEEP_PARAMS:
        yield (run_number, *params), *brute_force.dbscan(
            valid_songs.id, scaled, *params
        )


def test_parameter_sweep(spark, tables):
    expected = [
        (*key, *brute_force.summarize_clusters(*result))
        for key, *result in compute_sweep_clusterings(tables)
    ]
    assert_rows(evaluation.parameter_sweep(spark, tables), expected)


def test_sweep_cluster_sizes(spark, tables):
    expected = [
        (
            *key,
            cluster_id,
            size,
            (roles[labels == cluster_id] == "core").sum(),
            size / len(labels),
        )
        for key, labels, roles in compute_sweep_clusterings(tables)
        for cluster_id, size in zip(*np.unique(labels, return_counts=True))
    ]
    assert_rows(evaluation.sweep_cluster_sizes(spark, tables), expected)


def test_cluster_history_job(spark, tables, database):
    def compute_cores_by_cluster(vectors):
        full_length = {
            key: np.array(v, float) for key, v in vectors.items() if v and len(v) == 14
        }
        ids = np.array(
            [key for key, vector in full_length.items() if np.isfinite(vector).all()]
        )
        labels, roles = brute_force.dbscan(
            ids, np.array([full_length[key] for key in ids]), 2, 20
        )
        ids, labels = ids[roles == "core"], labels[roles == "core"]
        return {
            cluster_id: set(ids[labels == cluster_id])
            for cluster_id in set(labels.tolist())
        }

    vectors = dict(database.sql("SELECT id, features FROM points").fetchall())
    events = database.sql(
        """SELECT date_trunc('week', make_timestamp(epoch_us(sent_at)))::DATE, id, features
        FROM point_feed WHERE sent_at IS NOT NULL ORDER BY sent_at, event_id"""
    ).fetchall()
    expected, current = [], compute_cores_by_cluster(vectors)
    for week, week_events in groupby(events, lambda event: event[0]):
        vectors.update(event[1:] for event in week_events)
        previous, current = current, compute_cores_by_cluster(vectors)
        parents = {
            c: sorted(p for p in previous if previous[p] & current[c]) for c in current
        }
        child_counts = Counter(
            parent for parent_ids in parents.values() for parent in parent_ids
        )
        for cluster_id, parent_ids in parents.items():
            single_parent_change = (
                "split"
                if parent_ids and child_counts[parent_ids[0]] > 1
                else "continued"
            )
            change = {0: "new", 1: single_parent_change}.get(len(parent_ids), "merged")
            expected.append(
                (week, cluster_id, len(current[cluster_id]), parent_ids, change)
            )
        expected += [
            (week, cluster_id, 0, [], "ended")
            for cluster_id in previous.keys() - child_counts
        ]
    assert_rows(clusters.cluster_history_job(spark, tables), expected)


def test_parameter_selection(spark, tables):
    ids, vectors = brute_force.valid_points(tables)
    rows = []
    for run_number, params in SWEEP_PARAMS:
        labels, roles = brute_force.dbscan(ids, vectors, *params)
        n_clusters, _, _, n_noise, _ = brute_force.summarize_clusters(labels, roles)
        score, _, _ = brute_force.compute_quality_scores(vectors, labels)
        rows.append((run_number, *params, n_clusters, n_noise, score))
    best = max(
        (row for row in rows if row[-1] is not None),
        key=lambda row: row[-1],
        default=None,
    )
    assert_rows(
        evaluation.parameter_selection(spark, tables), [(*r, r is best) for r in rows]
    )


def test_sample_size_sweep(spark, tables):
    ids, vectors = brute_force.valid_points(tables)
    expected = []
    for percent in (10, 20, 40, 80, 100):
        sample_mask = brute_force.compute_sample_mask(ids, percent / 100)
        n_pairs = np.triu(
            brute_force.distance_matrix(vectors[sample_mask]) < 2, 1
        ).sum()
        clustering = brute_force.dbscan(ids[sample_mask], vectors[sample_mask], 2, 20)
        n_clusters, n_core, _, n_noise, _ = brute_force.summarize_clusters(*clustering)
        expected.append(
            (percent, sample_mask.sum(), n_pairs, n_clusters, n_core, n_noise)
        )
    assert_rows(evaluation.sample_size_sweep(spark, tables), expected)


def test_cluster_quality_scores(spark, tables):
    ids, vectors = brute_force.valid_points(tables)
    labels, _ = brute_force.dbscan(ids, vectors, 2, 20)
    expected = []
    for name, mask in ("with_noise", labels >= -1), ("without_noise", labels >= 0):
        scores = brute_force.compute_quality_scores(vectors[mask], labels[mask])
        expected.append((name, mask.sum(), len(set(labels[mask])), *scores))
    assert_rows(evaluation.cluster_quality_scores(spark, tables), expected)


def test_similar_songs(spark, tables):
    valid_songs, points = brute_force.compute_song_pca_points(
        brute_force.load_song_table(tables)
    )
    ids = valid_songs.id.to_numpy()
    track_ids = valid_songs.track_id.to_numpy()
    expected = []
    for i, distances in enumerate(brute_force.distance_matrix(points)):
        is_other_track = (
            ids != ids[i] if track_ids[i] is None else track_ids != track_ids[i]
        )
        candidates = np.flatnonzero((distances < 2) & is_other_track)
        for rank in range(1, min(len(candidates), 5) + 1):
            tied = candidates[
                distances[candidates] <= distances[candidates].min() + 1e-12
            ]
            nearest = tied[np.argmin(ids[tied])]
            expected.append((ids[i], rank, ids[nearest], distances[nearest]))
            candidates = candidates[candidates != nearest]
    assert_rows(neighbors.similar_songs(spark, tables), expected)


def test_prepare_points(spark, tables):
    valid_songs, points = brute_force.compute_song_pca_points(
        brute_force.load_song_table(tables)
    )
    expected = zip(valid_songs.id, points, np.linalg.norm(points, axis=1))
    assert_rows(features.prepare_points(spark, tables), expected)


def test_pca_map_2d(spark, tables):
    valid_songs, points = brute_force.compute_song_pca_points(
        brute_force.load_song_table(tables)
    )
    expected = zip(
        valid_songs.id,
        *points.T[:2],
        valid_songs.playlist_genre,
        valid_songs.playlist_subgenre,
    )
    assert_rows(features.pca_map_2d(spark, tables), expected)


def test_pca_explained_variance(spark, tables):
    variance_ratios = brute_force.Pca(
        brute_force.extract_song_features(brute_force.load_song_table(tables))[1]
    ).shares
    expected = zip(
        range(1, 21),
        variance_ratios,
        variance_ratios.cumsum(),
        variance_ratios.cumsum() - variance_ratios < 0.8,
    )
    report = features.pca_explained_variance(spark, tables)
    assert_rows(report, expected)
    assert report.filter("component = 20").first().variance_share == 0


def test_pca_loadings(spark, tables):
    loadings = brute_force.Pca(
        brute_force.extract_song_features(brute_force.load_song_table(tables))[1]
    ).axes
    feature_names = [
        *songs.MEASURES,
        *(f"genre={genre}" for genre in songs.GENRES),
        "release_year",
    ]
    expected = [
        (i + 1, name, loadings[i, j])
        for i in range(14)
        for j, name in enumerate(feature_names)
    ]
    assert_rows(features.pca_loadings(spark, tables), expected)


def test_pca_to_variance_target(spark, tables):
    ids, vectors = brute_force.valid_points(tables, "embeddings", 64)
    pca = brute_force.Pca(vectors)
    n_components = np.argmax(pca.shares.cumsum() >= 0.8) + 1
    reduced = pca.project(vectors, n_components)
    residuals = pca.standardize(vectors) - reduced @ pca.axes[:n_components]
    norms = (np.linalg.norm(matrix, axis=1) for matrix in (reduced, residuals))
    expected = zip(ids, [n_components] * len(ids), reduced, *norms)
    assert_rows(features.pca_to_variance_target(spark, tables), expected)


def test_project_new_songs(spark, tables):
    pca = brute_force.Pca(
        brute_force.extract_song_features(brute_force.load_song_table(tables))[1]
    )
    feed = brute_force.load_song_table(tables, "song_feed").drop_duplicates("event_id")
    events, raw_features = brute_force.extract_song_features(feed, any_genre=True)
    points = pca.project(raw_features)
    expected = zip(
        events.event_id, events.row_id, points, np.linalg.norm(points, axis=1)
    )
    assert_rows(features.project_new_songs(spark, tables), expected)
