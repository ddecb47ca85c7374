"""Property and memory tests for executor-side kernels, using generated inputs and no SparkSession."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clumpwise.kernels import density, forest, geometry, search
from clumpwise.kernels.arrow import to_list_array
from tests.support import brute_force

DETERMINISTIC_SETTINGS = settings(
    deadline=None, derandomize=True, database=None, max_examples=40
)


def make_arrow_block(vectors, **columns):
    extra_columns = {
        name: np.broadcast_to(value, len(vectors)) for name, value in columns.items()
    }
    return pa.table(
        {"id": np.arange(len(vectors)), "features": to_list_array(vectors)}
        | extra_columns
    )


def run_with_peak_memory(outputs):
    """Consume a kernel's generator and return its single output and peak memory usage in bytes."""
    tracemalloc.start()
    try:
        (output,) = outputs
        return output, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_collinear_blobs(n_blobs, points_per_blob, n_dims):
    """Generate tight Gaussian blobs 10 units apart along the first axis, with rows ordered by blob."""
    vectors = (
        np.random.default_rng(0).normal(size=(n_blobs * points_per_blob, n_dims)) / 100
    )
    vectors[:, 0] += 10 * np.arange(n_blobs).repeat(points_per_blob)
    return vectors


@st.composite
def lattices(draw):
    """Generate grid points of varying scale and offset, and a radius equal to many pair distances."""
    rng = np.random.default_rng(draw(st.integers(0, 1000)))
    size = draw(st.integers(1, 1300)), draw(st.integers(1, 5))
    step = draw(st.sampled_from([1e-30, 1e-3, 0.1, 1.0, 1e25]))
    offset = draw(st.sampled_from([0, 1e4, 1e9]))
    return (rng.integers(-9, 10, size) + offset) * step, draw(
        st.sampled_from([1, 2, 5])
    ) * step


@DETERMINISTIC_SETTINGS
@given(lattices())
def test_pair_search_is_exact_and_has_no_duplicates(case):
    vectors, radius = case
    radii = np.full(len(vectors), radius)
    pair_counts = np.zeros((len(vectors),) * 2, int)
    for pairs in geometry.iter_pair_batches(vectors.T, vectors.T, radii, radii):
        np.add.at(pair_counts, pairs, 1)
    assert (pair_counts == (brute_force.distance_matrix(vectors) < radius)).all()


def test_pair_search_reuses_gathered_probes_across_leaves():
    take_sizes = []

    class TakeSpyArray(np.ndarray):
        def take(self, indices, axis):
            take_sizes.append(len(indices))
            return np.asarray(self).take(indices, axis)

    rng = np.random.default_rng(0)
    radii = np.full(300, 2.5)
    probes = rng.normal(size=(300, 13))
    targets = rng.normal(size=(9000, 13))
    ((i, j),) = geometry.iter_pair_batches(
        probes.T.view(TakeSpyArray), targets.T, radii, radii
    )
    expected = np.argwhere(brute_force.distance_matrix(probes, targets) < 2.5)
    assert sorted(np.c_[i, j].tolist()) == expected.tolist()
    assert sum(take_sizes) < 3 * 300


@DETERMINISTIC_SETTINGS
@given(lattices())
def test_pair_search_handles_widely_varying_radii(case):
    vectors, radius = case
    radii = radius * np.resize([1e-9, 0.2, 1, 3, np.inf], len(vectors))
    pair_counts = np.zeros((len(vectors),) * 2, int)
    for pairs in geometry.iter_pair_batches(vectors.T, vectors.T, radii, radii):
        np.add.at(pair_counts, pairs, 1)
    assert (
        pair_counts == (brute_force.distance_matrix(vectors) < radii[:, None])
    ).all()


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("gap", [0.99, 1.0, 1.01])
def test_local_clusters_match_brute_force_on_two_dense_rotated_hyperplanes(
    gap, forward
):
    rng = np.random.default_rng(3)
    hyperplanes = np.c_[
        rng.normal(size=(4000, 3)) * 1.5, rng.integers(2, size=4000) * gap
    ]
    vectors = hyperplanes @ np.linalg.qr(rng.normal(size=(4, 4)))[0]
    tile = make_arrow_block(vectors, weight=1, reach=1.0, min_pts=8)
    (result,) = density.find_patches(tile, forward=forward, stretch=1.0)
    labels, roles = brute_force.dbscan(np.arange(4000), vectors, 1.0, 8, forward)
    assert (result["proven"] == (roles == "core")).all()
    assert (result["patch"] == labels)[roles == "core"].all()


@DETERMINISTIC_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
def test_union_find_uses_minimum_member_as_root(edges):
    expected, roots = np.arange(30), np.arange(30)
    for a, b in edges:
        low, high = sorted(expected[[a, b]])
        expected[expected == high] = low
    forest.merge(roots, *np.array(edges).T)
    assert (roots == expected).all()


def test_pair_distances_use_bounded_memory_in_high_dimensions():
    rng = np.random.default_rng(0)
    vectors, (i, j) = rng.normal(size=(64, 300)), rng.integers(300, size=(2, 200_000))
    tracemalloc.start()
    distances = geometry.pair_distances(vectors, vectors, i, j)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.allclose(
        distances, brute_force.distance_matrix(vectors.T)[i, j], rtol=1e-14, atol=0
    )
    assert peak_bytes < 10 * distances.nbytes


@pytest.mark.parametrize("n_patches", [1, 100])
def test_cross_tile_core_linking_avoids_extra_tile_copies(n_patches):
    vectors = make_collinear_blobs(30_000, 1, 64)
    patch_ids = np.arange(len(vectors)) % n_patches
    shared_columns = {
        "proven": True,
        "reach": 1.0,
        "mutual": False,
        "home": 0,
        "tile": 1,
    }
    blocks = make_arrow_block(
        vectors, patch=patch_ids + n_patches, **shared_columns
    ), make_arrow_block(vectors, patch=patch_ids, **shared_columns)
    edges, peak_bytes = run_with_peak_memory(
        density.find_contacts(*blocks, forward=False, stretch=1.1)
    )
    assert dict(zip(edges["src"], edges["dst"])) == {
        n + n_patches: n for n in range(n_patches)
    }
    assert peak_bytes < 3.75 * vectors.nbytes


def test_star_edges_memory_is_proportional_to_input_size():
    src = np.arange(400_000) % 50_000
    edges = pa.table(
        {"grp": np.repeat(["a", "b"], 200_000), "src": src, "dst": src // 10 * 10}
    )
    stars, peak_bytes = run_with_peak_memory(forest.star_edges(edges))
    expected = [(grp, n, n // 10 * 10) for grp in "ab" for n in range(50_000) if n % 10]
    assert list(zip(stars["grp"].to_pylist(), stars["src"], stars["dst"])) == expected
    assert peak_bytes < 4 * edges.nbytes


def test_local_clustering_does_not_buffer_all_pairs_for_many_small_blobs():
    tile = make_arrow_block(
        make_collinear_blobs(200, 100, 2), weight=1, reach=1.0, min_pts=20
    )
    result, peak_bytes = run_with_peak_memory(
        density.find_patches(tile, forward=False, stretch=1.0)
    )
    assert result["proven"].all()
    assert np.array_equal(result["patch"], np.arange(20_000) // 100 * 100)
    assert peak_bytes < 16e6


def test_knn_prunes_candidates_early_for_distant_probes():
    rng = np.random.default_rng(0)
    probes = 20 * rng.normal(size=(6000, 14))
    centers = 20 * rng.normal(size=(80, 14))
    targets = centers.repeat(200, axis=0) + rng.normal(size=(16_000, 14))
    result, peak_bytes = run_with_peak_memory(
        search.KnnKernel(1, 0.0)(
            make_arrow_block(probes, reach=np.inf), make_arrow_block(targets)
        )
    )
    nearest_ids = result["found"].flatten().field("neighbor").to_numpy()
    assert len(nearest_ids) == len(probes)
    assert np.array_equal(
        nearest_ids[::200],
        brute_force.distance_matrix(probes[::200], targets).argmin(1),
    )
    assert peak_bytes < 25e6
