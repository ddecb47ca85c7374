"""Tests for connected components, including worst cases for plain label propagation."""

import numpy as np

from clumpwise.operators.components import connected_components
from clumpwise.sources.tables import create_local_table
from tests.support.compare import assert_rows


def test_contracts_long_paths_and_star_graph(spark, tiny_limits):
    rng = np.random.default_rng(0)
    shuffled_path, star, isolated = np.split(rng.permutation(1600) - 800, [1000, 1590])
    sorted_path = np.arange(2**62, 2**62 + 300)
    edges = [
        *zip(shuffled_path, shuffled_path[1:]),
        *zip(sorted_path[1:], sorted_path),
        *((star[0], leaf) for leaf in star),
    ]
    components = [shuffled_path, sorted_path, star, *isolated[:, None]]
    result_df = connected_components(
        create_local_table(spark, zip(np.concatenate(components)), "id bigint"),
        create_local_table(spark, edges, "src bigint, dst bigint"),
    )
    assert_rows(
        result_df,
        [
            (vertex, members.min(), len(members))
            for members in components
            for vertex in members
        ],
    )


def test_ignores_edges_with_null_or_unknown_endpoints(spark):
    edges = [
        (1, 9),
        (9, 2),
        (3, None),
        (None, 4),
        (None, None),
        (5, 4),
        (4, 5),
        (5, 4),
        (2, 2),
    ]
    result_df = connected_components(
        create_local_table(spark, zip(range(1, 6)), "id bigint"),
        create_local_table(spark, edges, "src bigint, dst bigint"),
    )
    assert_rows(result_df, [(1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 4, 2), (5, 4, 2)])


def test_computes_components_per_group(spark):
    vertices = [(run, vertex) for run in "ab" for vertex in (1, 2, 3)]
    result_df = connected_components(
        create_local_table(spark, vertices, "run string, id bigint"),
        create_local_table(
            spark, [("a", 1, 2), ("b", 2, 3)], "run string, src bigint, dst bigint"
        ),
        by=["run"],
    )
    component_ids = [1, 1, 3, 1, 2, 2]
    assert_rows(
        result_df.drop("component_size"),
        [(*v, c) for v, c in zip(vertices, component_ids)],
    )
