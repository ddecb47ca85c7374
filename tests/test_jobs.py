"""Tests for batch job outputs, reported counts and rerun behavior."""

import datetime
import json

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from clumpwise.operators.dbscan import Density, dbscan
from clumpwise.plans import (
    point_clustering,
    scaling,
    song_cleaning,
    song_clustering,
    song_features,
    song_profile,
)
from clumpwise.plans.cluster_history import compute_cluster_changes
from clumpwise.plans.cluster_store import ClusterStore
from clumpwise.plans.resumable import ResumableClustering
from clumpwise.queries import loading
from clumpwise.session import get_parallelism
from clumpwise.sources.tables import read_table, create_local_table
from clumpwise.streaming.point_jobs import FEED_SCHEMA
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.shapes import create_points_df, shape


@pytest.fixture
def small(spark, data_root):
    return lambda table_name: read_table(spark, str(data_root / "sf0.001"), table_name)


def read_job_counts(output_dir, job_name):
    return json.loads((output_dir / f"{job_name}_counts.json").read_text())


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_cleaning_is_idempotent(spark, small, tmp_path):
    first_run_rows = song_cleaning.run_cleaning(
        small("song_lines"), str(tmp_path)
    ).collect()
    assert_rows(
        song_cleaning.run_cleaning(small("song_lines"), str(tmp_path)), first_run_rows
    )
    categories = [
        (row.id, row.playlist_genre, row.playlist_subgenre) for row in first_run_rows
    ]
    assert_rows(read_table(spark, str(tmp_path), "song_categories"), categories)
    n_raw_genres = read_table(spark, str(tmp_path), "genre_report").count()
    assert read_job_counts(tmp_path, "cleaning") == {
        "genres_before": n_raw_genres,
        "genres_after": len({row.playlist_genre for row in first_run_rows}),
    }


def test_log_load_is_idempotent_and_quarantines_malformed_lines(spark, tmp_path):
    rows = [
        (1, "speedup", "2, 0.10,3"),
        (2, "speedup", "2,0.1,nan"),
        (3, "other", None),
    ]
    lines_df = create_local_table(
        spark, rows, "line_id bigint, log_name string, raw_line string"
    )
    for _ in range(2):
        scaling.run_log_load(lines_df, str(tmp_path))
    assert_rows(
        read_table(spark, str(tmp_path), "runs"), [(1, "speedup", True, 2, 0.1, 3.0)]
    )
    assert_rows(
        read_table(spark, str(tmp_path), "quarantined_lines").drop("is_valid"), rows[1:]
    )


def test_scaling_ratio_is_null_for_missing_baseline_or_zero_divisor(spark, tmp_path):
    runs = [
        ("speedup", line) for line in ("1,1.0,10", "1,1.0,14", "2,1.0,8", "4,1.0,0")
    ]
    runs += [("sizeup", "8,0.2,5"), ("sizeup", "8,0.1"), ("warmup", "1,0.1,1")]
    lines_df = create_local_table(spark, runs, "log_name string, raw_line string")
    expected = [
        ("speedup", 1, None, 2, 12.0, 1.0, 1.0),
        ("speedup", 2, None, 1, 8.0, 1.5, 2.0),
        ("speedup", 4, None, 1, 0.0, None, 4.0),
        ("sizeup", None, 0.2, 1, 5.0, None, 2.0),
    ]
    assert_rows(scaling.run_scaling_report(lines_df, str(tmp_path)), expected)
    assert read_job_counts(tmp_path, "scaling") == {"lines_skipped": 2}


def test_clustering_filters_invalid_vectors_and_rejects_duplicate_ids(spark, tmp_path):
    vectors = [[0.0], [0.5], None, [], [None], [float("inf")]]
    points_df = create_local_table(
        spark, enumerate(vectors), "id bigint, features array<double>"
    )
    assignments_df = point_clustering.run_clustering(
        points_df, Density(1.0, 2), 1, str(tmp_path)
    )
    assert_rows(assignments_df, [(0, 0, "core"), (1, 0, "core")])
    assert read_job_counts(tmp_path, "validation") == {"invalid_vectors": 4}
    with pytest.raises(ValueError, match="unique"):
        point_clustering.run_clustering(
            points_df.union(points_df), Density(1.0, 2), 1, str(tmp_path)
        )


def test_clustering_rejects_reserved_noise_id(spark, tmp_path):
    points_df = create_points_df(spark, [-1, 0], [[0.0], [0.5]])
    with pytest.raises(ValueError, match="nor -1"):
        point_clustering.run_clustering(points_df, Density(1.0, 2), 1, str(tmp_path))
    with pytest.raises(SparkRuntimeException, match="reserved for noise"):
        dbscan(points_df, Density(1.0, 2))


def test_validation_writes_valid_points(spark, tmp_path):
    points_df = create_local_table(
        spark, [(1, [0.5]), (2, [])], "id bigint, features array<double>"
    )
    point_clustering.run_validation(points_df, 1, str(tmp_path))
    assert_rows(read_table(spark, str(tmp_path), "valid_points"), [(1, [0.5])])


def test_preparation_writes_labels_and_counts_dropped_rows(spark, small, tmp_path):
    songs_df = song_features.normalize_catalogue(small("songs"))
    points_df = song_features.run_preparation(songs_df, str(tmp_path))
    labels = (
        songs_df.join(points_df, "id")
        .select("id", "playlist_genre", "playlist_subgenre")
        .collect()
    )
    assert_rows(read_table(spark, str(tmp_path), "point_labels"), labels)
    n_dropped = songs_df.count() - len(labels)
    assert read_job_counts(tmp_path, "preparation") == {
        "kept": len(labels),
        "left_out": n_dropped,
    }
    assert labels and n_dropped


def test_song_jobs_write_cluster_sizes_and_cluster_map(spark, small, tmp_path):
    params = Density(2.5, 5)
    clustering_dir = str(tmp_path / "first")
    scoring_dir = str(tmp_path / "second")
    clustered_df = song_clustering.run_song_clustering(
        small("song_lines"), clustering_dir, rule=params
    )
    songs_df = song_features.normalize_catalogue(small("songs"))
    song_clustering.run_song_scoring(songs_df, scoring_dir, rule=params)
    cluster_map_df = read_table(spark, scoring_dir, "cluster_map")
    assert cluster_map_df.columns[:4] == ["id", "pca1", "pca2", "cluster_id"]
    for df, output_dir in (clustered_df, clustering_dir), (cluster_map_df, scoring_dir):
        sizes_df = read_table(spark, output_dir, "cluster_sizes").select(
            "cluster_id", "n_points"
        )
        assert_rows(sizes_df, df.groupBy("cluster_id").count().collect())


def test_persisted_samples_include_feature_vectors(spark, small, data_root):
    files = loading.nested_samples(spark, str(data_root / "sf0.001")).inputFiles()
    full_sample_df = spark.read.parquet(
        *(file for file in files if "percent=100" in file)
    )
    assert_rows(full_sample_df.select("id", "features"), small("points").collect())


@pytest.mark.parametrize("epsilon", [0.5, 4.0])
def test_high_cardinality_clustering_matches_one_hot_encoding(spark, epsilon):
    rng = np.random.default_rng(0)
    categories = (
        ["a"] * 500
        + ["b"] * 450
        + ["c"] * 60
        + [None] * 40
        + [f"k{n}" for n in range(1500)]
    )
    sizes = rng.normal(size=len(categories))
    rows = zip(range(len(categories)), sizes, categories)
    input_df = create_local_table(spark, rows, "key int, size double, kind string")
    # When categories differ, each one-hot column adds its inverse variance to the squared distance.
    frequency = np.array(
        [categories.count(category) / len(categories) for category in categories]
    )
    inverse_variance = (
        np.not_equal(categories, None)
        * (1 - 1 / len(categories))
        / (frequency * (1 - frequency))
    )
    sq_distances = np.not_equal.outer(categories, categories) * np.add.outer(
        inverse_variance, inverse_variance
    )
    sq_distances += np.subtract.outer(sizes, sizes) ** 2 / sizes.var(ddof=1)
    expected = brute_force.dbscan_from_adjacency(
        np.arange(len(categories)), np.sqrt(sq_distances) < epsilon, 5
    )
    result_df = point_clustering.cluster_table(
        input_df, "key", ["size"], ["kind"], Density(epsilon, 5)
    )
    assert_rows(result_df, zip(range(len(categories)), *expected))
    assert (expected[0][0] == expected[0][500]) == (epsilon > 1)


def test_profile_writes_chart_tables(spark, small, tmp_path):
    song_profile.run_profile(small("song_lines"), str(tmp_path))
    outputs = {
        path.stem: spark.read.parquet(str(path)) for path in tmp_path.glob("*.parquet")
    }
    assert (outputs["histograms"].count(), outputs["spearman"].count()) == (
        13 * 50,
        13 * 13,
    )
    assert {row.layer for row in outputs["genre_counts"].collect()} == {
        "genre",
        "subgenre",
    }
    ranking_sizes = dict(
        outputs["popularity_rankings"].groupBy("ranking").count().collect()
    )
    assert (
        ranking_sizes.keys() == song_profile.RANKINGS.keys()
        and ranking_sizes["artist"] == 10
    )


def test_timed_run_appends_to_log_and_rejects_unavailable_cores(spark, small, tmp_path):
    log_path = tmp_path / "speedup.csv"
    n_cores = get_parallelism(spark)
    log_path.write_text("1,1.0,9.5\n")
    with pytest.raises(ValueError, match="needs such a session"):
        song_clustering.run_timed_clustering(
            small("song_lines"), n_cores + 1, 0.8, str(log_path)
        )
    song_clustering.run_timed_clustering(
        small("song_lines"), n_cores, 0.8, str(log_path)
    )
    existing_line, appended_line = log_path.read_text().splitlines()
    assert (
        existing_line == "1,1.0,9.5"
        and float(appended_line.removeprefix(f"{n_cores},0.8,")) > 0
    )


def test_parameter_selection_writes_assignments_for_best_parameters(spark, tmp_path):
    ids, vectors = shape("clumps")
    param_grid = [(0.01, 5), (1.5, 5), (1.5, 5), (0.8, 5)]
    points_df = create_points_df(spark, ids, vectors)
    report_df = point_clustering.run_parameter_selection(
        points_df, param_grid, str(tmp_path)
    )
    assert [row.is_best for row in sorted(report_df.collect())] == [
        False,
        True,
        False,
        False,
    ]
    expected = zip(ids, *brute_force.dbscan(ids, vectors, 1.5, 5))
    assert_rows(read_table(spark, str(tmp_path), "assignments"), expected)


def test_interrupted_run_resumes_from_checkpoint_and_publishes_once(spark, tmp_path):
    ids, vectors = shape("clumps")
    points_df = create_points_df(spark, ids, vectors)
    params = Density(1.0, 6)
    ResumableClustering(points_df, params, 6, str(tmp_path)).find_cores()
    assert not (tmp_path / "assignments.parquet").exists()
    checkpoint_mtimes = get_file_mtimes(tmp_path)
    # Simulate partial output left by a failed write.
    (tmp_path / "progress" / "patch_clusters.parquet").mkdir()
    (tmp_path / "progress" / "patch_clusters.parquet" / "part-0.parquet").write_text(
        "torn"
    )

    for mismatched_args in (points_df, Density(1.1, 6)), (
        points_df.filter("id > 0"),
        params,
    ):
        with pytest.raises(ValueError, match="holds progress"):
            ResumableClustering(*mismatched_args, 6, str(tmp_path))

    result_df = ResumableClustering(points_df, params, 6, str(tmp_path)).finish()
    assert_rows(result_df, zip(ids, *brute_force.dbscan(ids, vectors, 1.0, 6)))
    final_mtimes = get_file_mtimes(tmp_path)
    assert checkpoint_mtimes.items() <= final_mtimes.items()
    ResumableClustering(points_df, params, 6, str(tmp_path)).finish()
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_incremental_merges_and_splits_match_full_recompute(spark, tmp_path):
    rng = np.random.default_rng(5)
    chains = [[x, y] for y in (50.0, 52.4) for x in np.arange(0, 9, 0.45)]
    vectors = dict(enumerate([*chains, *rng.uniform(0, 26, (900, 2)).tolist()]))
    store = ClusterStore(
        spark, str(tmp_path), 1.0, min_pts=4, dimensions=2, snapshot_interval=2
    )
    store.create(create_points_df(spark, vectors, list(vectors.values())))
    unchanged_df = store.apply(create_local_table(spark, [], FEED_SCHEMA))
    assert unchanged_df.filter("previous_cluster_id = cluster_id").count() == len(
        vectors
    )

    def recompute_clusters():
        labels, roles = brute_force.dbscan(
            list(vectors), np.array(list(vectors.values())), 1.0, 4
        )
        return dict(zip(vectors, labels)), roles

    merge_changes = {1000 + step: [0.5, 50 + 0.4 * step] for step in range(1, 6)}
    split_changes = {9: None, 10: [1.0]}
    for day, changes in enumerate([merge_changes, split_changes], 1):
        random_moves = {
            int(key): rng.uniform(0, 26, 2).tolist()
            for key in rng.integers(40, 990, 25)
        }
        event_time = datetime.datetime(2025, 3, day)
        events = [
            (day * 10_000 + key, event_time, key, vector)
            for key, vector in (changes | random_moves).items()
        ]
        before, _ = recompute_clusters()
        vectors = {
            k: v
            for k, v in (vectors | changes | random_moves).items()
            if v and len(v) == 2
        }
        after, roles = recompute_clusters()
        updated_df = store.apply(create_local_table(spark, events, FEED_SCHEMA)).dropna(
            subset="role"
        )
        expected = zip(after, after.values(), roles, map(before.get, after))
        assert_rows(
            updated_df.select("id", "cluster_id", "role", "previous_cluster_id"),
            expected,
        )
        assert after[3] == after[30] and (after[3] == after[15]) == (
            changes is merge_changes
        )

    initial_count, delta_count, snapshot_count = (
        read_table(spark, str(tmp_path), f"version-{n:06d}").count() for n in range(3)
    )
    assert delta_count < initial_count / 2 and snapshot_count > initial_count
    mtimes_before_replay = get_file_mtimes(tmp_path)
    stale_event = (99_999, None, 9, [4.0, 50.0])
    store.apply(create_local_table(spark, [*events, stale_event], FEED_SCHEMA))
    assert get_file_mtimes(tmp_path) == mtimes_before_replay


def test_classifies_changes_between_two_clusterings(spark):
    def create_assignments_df(core_ids_by_cluster):
        rows = [
            (point_id, min(ids), "core")
            for ids in core_ids_by_cluster
            for point_id in ids
        ] + [(99, 1, "border")]
        return create_local_table(
            spark, rows, "id bigint, cluster_id bigint, role string"
        )

    before_df = create_assignments_df([[1, 2], [3], [4], [5, 6], [7]])
    after_df = create_assignments_df([[2, 8], [3, 4], [5], [6], [9]])
    expected = [
        (2, 2, [1], "continued"),
        (3, 2, [3, 4], "merged"),
        (5, 1, [5], "split"),
        (6, 1, [5], "split"),
        (7, 0, [], "ended"),
        (9, 1, [], "new"),
    ]
    assert_rows(compute_cluster_changes(before_df, after_df), expected)
