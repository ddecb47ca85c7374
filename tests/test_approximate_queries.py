"""Tests that the approximate queries stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from clumpwise import songs
from clumpwise.queries import (
    clusters,
    evaluation,
    evaluation_sql,
    loading,
    neighbors,
    neighbors_sql,
    profiles,
    profiles_sql,
)
from tests.support import brute_force


def test_bernoulli_sample_is_uniform_and_deterministic(spark, tables):
    ids = pd.read_parquet(f"{tables}/points.parquet").id
    sample_ids, rerun_ids = (
        loading.bernoulli_sample(spark, tables).toPandas().id for _ in range(2)
    )
    assert sample_ids.is_unique and set(sample_ids) == set(rerun_ids) <= set(ids)
    for subset in (ids, ids[ids % 2 == 0], ids[ids < ids.median()]):
        assert abs(subset.isin(sample_ids).sum() - len(subset) / 2) <= 3 * math.sqrt(
            len(subset)
        )


def test_approx_quartiles_are_within_rank_error(spark, tables):
    songs_pdf = brute_force.load_song_table(tables)
    rows = profiles.quartiles_approx(spark, tables).collect()
    assert sorted(row.measure for row in rows) == sorted(songs.MEASURES)
    for row in rows:
        values = songs_pdf[row.measure][np.isfinite(songs_pdf[row.measure])]
        n = len(values)
        assert (row.n_values, row.minimum, row.maximum) == (
            n,
            values.min(),
            values.max(),
        )
        for p, estimate in (0.25, row.q1), (0.5, row.median), (0.75, row.q3):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (p + 0.001) * n + 1
            assert (values <= estimate).sum() >= (p - 0.001) * n - 1


def test_distinct_counts_are_within_five_percent(spark, tables):
    songs_pdf = brute_force.load_song_table(tables)
    rows = profiles.distinct_counts_approx(spark, tables).collect()
    assert sorted(row.column_name for row in rows) == sorted(songs.TEXT_COLUMNS)
    for column, n_non_null, n_distinct in rows:
        assert n_non_null == songs_pdf[column].count()
        assert n_distinct == pytest.approx(songs_pdf[column].nunique(), rel=0.05, abs=2)


def test_spearman_correlations_are_within_tolerance(spark, tables, database):
    exact = sorted(database.sql(profiles_sql.SPEARMAN_MATRIX).fetchall())
    estimates = sorted(profiles.spearman_approx(spark, tables).collect())
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in exact], abs=0.01
    )


def test_mean_silhouette_scores_are_within_tolerance(spark, tables, database):
    per_genre_sql = f"""
        SELECT playlist_genre, count(*), avg(silhouette)
        FROM ({evaluation_sql.SILHOUETTES}) GROUP BY playlist_genre"""
    exact = sorted(database.sql(per_genre_sql).fetchall())
    estimates = sorted(evaluation.silhouette_approx(spark, tables).collect())
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert [row[2] for row in estimates] == pytest.approx(
        [row[2] for row in exact], abs=0.02
    )


def test_pair_counts_are_within_ten_percent(spark, tables):
    _, points = brute_force.compute_song_pca_points(brute_force.load_song_table(tables))
    distances = brute_force.distance_matrix(points)
    rows = sorted(neighbors.pair_count_estimate(spark, tables).collect())
    assert [row[:2] for row in rows] == [
        (radius, len(points)) for radius in (1.2, 1.6, 1.7, 2.0)
    ]
    for radius, n_points, n_pairs in rows:
        assert n_pairs == pytest.approx(
            ((distances < radius).sum() - n_points) / 2, rel=0.1, abs=100
        )


def test_approx_pairs_have_no_false_positives_and_high_recall(spark, tables, database):
    exact = {
        (a, b): d for a, b, d in database.sql(neighbors_sql.CLOSE_PAIRS).fetchall()
    }
    rows = neighbors.epsilon_pairs_approx(spark, tables).collect()
    actual = {(a, b): d for a, b, d in rows}
    assert len(rows) == len(actual) >= 0.95 * len(exact)
    assert all(
        math.isclose(exact[pair], d, abs_tol=1e-12) for pair, d in actual.items()
    )
    assert all(pair in actual for pair, d in exact.items() if d == 0)


def test_approx_dbscan_is_bounded_by_exact_results_at_inner_and_outer_radii(
    spark, tables
):
    songs_pdf, points = brute_force.compute_song_pca_points(
        brute_force.load_song_table(tables)
    )
    ids = songs_pdf.id.to_numpy()
    distances = brute_force.distance_matrix(points)
    result = clusters.dbscan_approx(spark, tables).toPandas().set_index("row_id")
    assert sorted(result.index) == sorted(ids)
    labels = result.cluster_id[ids].to_numpy()
    roles = result.role[ids].to_numpy()
    inner_labels, inner_roles = brute_force.dbscan(ids, points, 2.0, 20)
    outer_labels, outer_roles = brute_force.dbscan(ids, points, 2.2, 20)
    is_core = roles == "core"
    must_be_core = inner_roles == "core"

    assert is_core[must_be_core].all() and (outer_roles[is_core] == "core").all()
    assert (
        pd.Series(labels[must_be_core]).groupby(inner_labels[must_be_core]).nunique()
        == 1
    ).all()
    assert (
        pd.Series(outer_labels[is_core]).groupby(labels[is_core]).nunique() == 1
    ).all()
    min_core_ids = pd.Series(ids[is_core]).groupby(labels[is_core]).min()
    assert (min_core_ids == min_core_ids.index).all()
    has_core_neighbor = ((distances < 2.2) & is_core & (labels[:, None] == labels)).any(
        axis=1
    )
    assert has_core_neighbor[roles == "border"].all()
    assert not ((distances < 2) & is_core)[roles == "noise"].any()
    assert ((labels == -1) == (roles == "noise")).all()
