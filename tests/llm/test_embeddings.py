"""Test embedding near-duplicate detection against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from clumpwise.llm.embeddings import CellIndexConfig, cosine_components
from tests.support.compare import assert_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def generate_test_vectors():
    """Generate random vectors, neighbors close to the threshold, and a near-duplicate cluster."""
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(2_000, 32))
    neighbors = base_vectors[:1_000] + rng.normal(scale=0.3, size=(1_000, 32))
    dense_cluster = base_vectors[-1] + rng.normal(scale=0.1, size=(300, 32))
    return np.vstack([base_vectors, neighbors, dense_cluster])


@pytest.mark.parametrize(
    "index", [CellIndexConfig(), CellIndexConfig(cell_rows=32, max_fanout=16)]
)
def test_recall_against_all_pairs(table, index):
    vectors = generate_test_vectors()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_counts = (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    result_df = cosine_components(
        table(enumerate(vectors.tolist()), SCHEMA), index=index
    )
    n_links = result_df.toArrow().sort_by("vec_id")["n_links"].to_numpy()
    assert (n_links <= exact_counts).all() and (exact_counts == 1).sum() > 1_000
    assert (
        n_links[exact_counts == 1].mean() >= 0.95
        and n_links.sum() >= 0.99 * exact_counts.sum()
    )


def test_edge_case_vectors_transitive_links_and_split_cluster(table, tiny_blocks):
    def vector_at_angle(degrees, length=1.0):
        return [
            length * math.cos(math.radians(degrees)),
            length * math.sin(math.radians(degrees)),
        ]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ]
    rows = [
        (3, vector_at_angle(0, 1e300)),
        (1, vector_at_angle(15, 1e-300)),
        (2, vector_at_angle(30)),
        (4, vector_at_angle(50)),
    ]
    expected = [(3, 1, 1, False), (1, 2, 1, True), (2, 1, 1, False), (4, 0, 4, True)]
    # The cosine similarity of this pair is 19 / 20, exactly the threshold.
    rows += [(5, [1.0, 0.0, 0.0, 0.0, 0.0]), (6, [19.0, 6.0, 1.0, 1.0, 1.0])]
    expected += [(5, 1, 5, True), (6, 1, 5, False)]
    rows += [
        (7, vector_at_angle(90)),
        (7, vector_at_angle(90)),
        (None, vector_at_angle(90)),
        (None, vector_at_angle(135)),
    ]
    expected += [
        (7, 2, 7, True),
        (7, 2, 7, False),
        (None, 2, 7, False),
        (None, 0, None, True),
    ]
    rows += [(100 + n, vector_at_angle(200 + n % 50 / 10)) for n in range(70)]
    expected += [(100 + n, 69, 100, n == 0) for n in range(70)]
    rows += list(enumerate(invalid_vectors, 20))
    expected += [
        (vec_id, 0, vec_id, True) for vec_id, _ in enumerate(invalid_vectors, 20)
    ]
    assert_rows(cosine_components(table(rows, SCHEMA)), expected)


def test_empty_table(table):
    assert cosine_components(table([], SCHEMA)).collect() == []
