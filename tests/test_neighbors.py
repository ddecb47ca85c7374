"""Test distance joins against full distance matrices, with low limits to exercise every size-bounded path."""

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, lit

from clumpwise import settings
from clumpwise.operators.core_index import CoreIndex
from clumpwise.operators.neighbors import (
    flag_core_points,
    find_epsilon_pairs,
    store_keyed_points,
    tile_weighted_sites,
)
from clumpwise.operators.pair_estimates import (
    find_approximate_pairs,
    estimate_pair_counts,
)
from clumpwise.operators.rings import assign_pivot_rings
from clumpwise.operators.tiles import Tiles
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.shapes import create_1d_points_df, create_points_df, shape


@pytest.mark.parametrize("name", ["lattice", "pile_and_crowd", "wide", "extremes"])
def test_epsilon_pairs_match_brute_force(spark, tiny_limits, name):
    ids, vectors = shape(name)
    distances = brute_force.distance_matrix(vectors)
    i, j = np.nonzero((distances < 1) & (ids[:, None] < ids))
    pairs = find_epsilon_pairs(create_points_df(spark, ids, vectors), 1)
    assert_rows(pairs, zip(ids[i], ids[j], distances[i, j]))


@pytest.mark.parametrize("name", ["lattice", "pile_and_crowd", "wide", "extremes"])
def test_neighbor_counts_match_brute_force(spark, tiny_limits, name):
    ids, vectors = shape(name)
    counts = (brute_force.distance_matrix(vectors) < 1).sum(axis=1)
    assert_rows(
        flag_core_points(create_points_df(spark, ids, vectors), 1, 6),
        zip(ids, counts, counts >= 6),
    )


def test_assigns_new_points_to_cluster_of_lowest_id_core_neighbor(
    spark, tiny_limits, tmp_path
):
    ids, vectors = shape("pile_and_crowd")
    cores = create_points_df(spark, ids, vectors, cluster_id=ids + 1).withColumn(
        "role", lit("core")
    )
    CoreIndex.build(cores).save(str(tmp_path), "cores")
    new_vectors = np.random.default_rng(1).normal(size=(200, 2)) * 4
    is_neighbor = brute_force.distance_matrix(new_vectors, vectors) < 1
    expected = [
        (key, ids[row].min() + 1 if row.any() else -1)
        for key, row in enumerate(is_neighbor)
    ]
    index = CoreIndex.load(spark, str(tmp_path), "cores")
    assert_rows(
        index.assign(create_points_df(spark, range(200), new_vectors), 1).drop(
            "features"
        ),
        expected,
    )


def test_tile_sizes_stay_bounded_with_many_duplicate_vectors(spark, tiny_limits):
    ids, vectors = shape("pile_and_crowd")
    tiles = Tiles.split(store_keyed_points(create_points_df(spark, ids, vectors)))
    sizes = [row["count"] for row in tiles.points.groupBy("tile").count().collect()]
    assert len(tiles.cuts) > 1 and len(sizes) <= tiles.max_tiles
    assert sum(sizes) == len(ids) and max(sizes) <= 1.5 * settings.TILE_ROWS.get(spark)


def test_dense_region_is_counted_without_replicating_points_to_tiles(
    spark, tiny_limits
):
    dense_vectors = np.random.default_rng(0).normal(size=(600, 2)) * 0.01
    keyed_points = store_keyed_points(
        create_points_df(spark, range(600), dense_vectors)
    )
    probes = keyed_points.withColumn("reach", lit(1.0))
    routed_probes, _ = tile_weighted_sites(keyed_points).route_or_enclose(probes, "sum")
    assert routed_probes.isEmpty()


def test_approximate_pairs_meet_recall_target_when_full_search_radius_is_needed(spark):
    positions = np.random.default_rng(0).uniform(0, 4, 3000)
    n_true = ((np.abs(positions[:, None] - positions) < 1).sum() - len(positions)) / 2
    assert (
        0.95 * n_true
        <= find_approximate_pairs(create_1d_points_df(spark, positions), 1).count()
        <= n_true
    )


def test_sampled_pair_estimate_accounts_for_duplicate_points(spark):
    positions = np.sort(
        np.r_[np.random.default_rng(0).normal(size=40_000) * 900, np.zeros(700)]
    )
    for radius, _, n_pairs in estimate_pair_counts(
        create_1d_points_df(spark, positions), [0.5, 2]
    ).collect():
        forward_counts = np.searchsorted(positions, positions + radius) - np.arange(
            1, len(positions) + 1
        )
        assert n_pairs == pytest.approx(forward_counts.sum(), rel=0.1)


def test_neighbors_share_a_pivot_ring(spark):
    ids, vectors = shape("extremes")
    rings_df = assign_pivot_rings(create_points_df(spark, ids, vectors), 1)
    rings_by_id = dict(rings_df.groupBy("id").agg(collect_list("ring")).collect())
    for i, j in zip(*np.nonzero(brute_force.distance_matrix(vectors) < 1)):
        assert set(rings_by_id[ids[i]]) & set(rings_by_id[ids[j]])
