"""Tests for DBSCAN on small hand-computed cases and on adversarial point distributions."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col

from clumpwise import settings
from clumpwise.operators import dense_links
from clumpwise.operators.dbscan import Density, dbscan
from clumpwise.operators.points import as_points
from clumpwise.sources.tables import create_local_table
from tests.support import brute_force
from tests.support.compare import assert_rows
from tests.support.shapes import SHAPE_GENERATORS, create_points_df, shape

SHARED_BORDER_POSITIONS = [1, 3, 0, 0.25, 0.5, 3.5, 3.75, 4, 2]
# Each case: positions by id, epsilon, min_pts, expected labels under the mutual and forward rules.
HAND_COMPUTED_CASES = {
    "direction matters": ([0, 1, 2], 1.5, 3, [1, 1, 1], [-1, -1, -1]),
    "same points renumbered": ([1, 0, 2], 1.5, 3, [0, 0, 0], [0, 0, 0]),
    "distance exactly the radius": ([0, 2], 2, 2, [-1, -1], [-1, -1]),
    "identical points": ([0, 0, 0, 0], 1, 3, [0, 0, 0, 0], [0, 0, 0, 0]),
    "a pair counts once": ([0, 0.5], 1, 3, [-1, -1], [-1, -1]),
    "a lone pair": ([0, 1.75, 2.25, 9], 1, 2, [-1, 1, 1, -1], [-1, 1, 1, -1]),
    "isolated point": ([0, 1, 10], 1.5, 1, [0, 0, 2], [0, 0, -1]),
    "shared border": (
        SHARED_BORDER_POSITIONS,
        1.25,
        4,
        *[[0, 1, 0, 0, 0, 1, 1, 1, 0]] * 2,
    ),
}


def create_hand_computed_df(spark):
    rows = [
        (
            name,
            point_id,
            [float(x)],
            float(epsilon),
            min_pts,
            mutual_labels[point_id],
            forward_labels[point_id],
        )
        for name, (
            positions,
            epsilon,
            min_pts,
            mutual_labels,
            forward_labels,
        ) in HAND_COMPUTED_CASES.items()
        for point_id, x in enumerate(positions)
    ]
    schema = "name string, id long, features array<double>, epsilon double, needs int"
    return create_local_table(spark, rows, f"{schema}, mutual int, forward int")


def test_hand_computed_cases(spark):
    cases_df = create_hand_computed_df(spark)
    rows = dbscan(
        cases_df, Density(col("epsilon"), col("needs")), by=["name"]
    ).collect()
    assert len(rows) == cases_df.count()
    assert [row for row in rows if row.cluster_id != row.mutual] == []


@pytest.mark.parametrize("min_pts", [1, 2, 3, 4])
def test_hand_computed_cases_with_forward_rule(spark, min_pts):
    cases_df = create_hand_computed_df(spark).filter(col("needs") == min_pts)
    rows = dbscan(
        cases_df, Density(col("epsilon"), min_pts, True), by=["name"]
    ).collect()
    assert len(rows) == cases_df.count()
    assert [row for row in rows if row.cluster_id != row.forward] == []


@pytest.mark.parametrize(
    "name, forward",
    [
        *((name, False) for name in SHAPE_GENERATORS),
        ("lattice", True),
        ("pile_and_crowd", True),
    ],
)
def test_matches_brute_force_with_many_small_tiles(spark, tiny_limits, name, forward):
    ids, vectors = shape(name)
    clustered_df = dbscan(
        create_points_df(spark, ids, vectors), Density(1.0, 6, forward)
    )
    expected = zip(ids, *brute_force.dbscan(ids, vectors, 1.0, 6, forward))
    assert_rows(clustered_df.drop("features"), expected)


@pytest.mark.parametrize("n_giants", [3, 64])
def test_dense_linking_preserves_connectivity(
    spark, tiny_limits, monkeypatch, n_giants
):
    """Cluster three rotated planes, two joined by a single pair of points, and a chain with gaps."""
    rng = np.random.default_rng(2)
    planes = np.c_[rng.uniform(0, 2, (600, 2)), rng.integers(3, size=600) * 1.2]
    chain = np.c_[np.cumsum(rng.exponential(0.25, 200)) + 9, np.zeros((200, 2))]
    bridge = [[1, 1, 0.15], [1, 1, 1.05]]
    vectors = (
        np.vstack([planes, bridge, chain]) @ np.linalg.qr(rng.normal(size=(3, 3)))[0]
    )
    ids = rng.permutation(len(vectors))
    monkeypatch.setattr(dense_links, "N_GIANTS", n_giants)
    monkeypatch.setattr(
        settings, "CORE_VISITS", replace(settings.CORE_VISITS, default=0)
    )
    clustered_df = dbscan(create_points_df(spark, ids, vectors), Density(1.0, 4))
    assert_rows(
        clustered_df.drop("features"),
        zip(ids, *brute_force.dbscan(ids, vectors, 1.0, 4)),
    )


def test_clusters_each_group_independently_including_null_key(spark, tiny_limits):
    ids, vectors = shape("clumps")
    groups = np.array([[None, None, 1, 1, 1, 2][i % 6] for i in range(len(ids))])
    expected = []
    for group in (None, 1, 2):
        mask = groups == group
        expected += zip(
            ids[mask], *brute_force.dbscan(ids[mask], vectors[mask], 1.2, 4)
        )
    clustered_df = dbscan(
        create_points_df(spark, ids, vectors, kind=groups), Density(1.2, 4), by=["kind"]
    )
    assert_rows(clustered_df.select("id", "cluster_id", "role"), expected)


def test_accepts_ml_vectors(spark):
    rows = [
        (7, Vectors.dense(0.0, 0.5)),
        (8, Vectors.sparse(2, {})),
        (9, Vectors.dense(5.0, 5.0)),
    ]
    points_df = as_points(spark.createDataFrame(rows, ["key", "value"]), "key", "value")
    clustered_df = dbscan(points_df, Density(1.0, 2)).drop("features")
    assert_rows(clustered_df, [(7, 7, "core"), (8, 7, "core"), (9, -1, "noise")])


@pytest.mark.parametrize(
    "epsilon, min_pts", [(0, 5), (-1, 5), (float("nan"), 5), (1, 0)]
)
def test_rejects_invalid_parameters(epsilon, min_pts):
    with pytest.raises(ValueError):
        Density(epsilon, min_pts)
