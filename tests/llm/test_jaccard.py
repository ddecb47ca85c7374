"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clumpwise.llm import duplicates
from clumpwise.llm.blocks import map_bundles
from clumpwise.llm.jaccard import drop_near_duplicates, jaccard_components
from clumpwise.llm.kernels.overlap import IncidenceMatrix
from clumpwise.llm.kernels.ragged import lengths_to_offsets
from tests.llm import plain
from tests.llm.samples import build_corpus, apply_random_edits, prose
from tests.support.compare import assert_rows

# Sharing 9 of 10 3-word shingles is exactly at the threshold; 8 of 9 is just below it.
NUMBERED_WORDS = [f"n{n}" for n in range(12)]
NEAR_THRESHOLD_ROWS = [(9100 + n, " ".join(NUMBERED_WORDS[:n])) for n in (10, 11, 12)]


@given(st.integers(0, 10**6), st.floats(0, 1))
@settings(max_examples=25, deadline=None)
def test_sparse_product_matches_dense_product(seed, density):
    rng = np.random.default_rng(seed)
    matrix = rng.random((90, 200)) < density * rng.random(200) ** 4
    incidence = IncidenceMatrix(
        np.nonzero(matrix)[1] * 7 - 300, lengths_to_offsets(matrix.sum(axis=1))
    )
    left, right = np.arange(50), np.arange(30, 90)
    assert (
        incidence.overlaps(left, right) == matrix[left].astype(int) @ matrix[right].T
    ).all()


def test_links_match_brute_force_when_large_clusters_are_split(table, tiny_blocks):
    rows = build_corpus() + NEAR_THRESHOLD_ROWS
    expected = plain.jaccard_rows(rows, 3, 90)
    assert [row[2:] for row in expected[-3:]] == [(9110, 0), (9111, 1), (9111, 1)]
    assert_rows(jaccard_components(table(rows), width=3, threshold=0.9), expected)


def test_keeps_one_row_per_component_with_all_columns(table):
    rows = build_corpus()
    docs = table(rows)
    deduplicated_df = drop_near_duplicates(docs)
    component_ids = [result[2] for result in plain.jaccard_rows(rows, 5, 80)]
    representatives = {
        row for row, component_id in zip(rows, component_ids) if row[0] == component_id
    }
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(deduplicated_df, [(*row, *docs.columns[2:]) for row in representatives])


def test_skipping_connected_pairs_preserves_links_between_clusters(table, tiny_blocks):
    chain = [prose("drift", 150)]
    for step in range(6):
        chain.append(apply_random_edits(chain[-1], step, 2))
    texts = chain + [
        apply_random_edits(chain[end], n, 1 + n % 4)
        for end in (0, -1)
        for n in range(80)
    ]
    rows = list(enumerate(texts))
    representative_ids = {(result[2],) for result in plain.jaccard_rows(rows, 5, 80)}
    assert 1 < len(representative_ids) < 50
    assert_rows(drop_near_duplicates(table(rows)).select("doc_id"), representative_ids)


def test_deduplicates_large_cluster_with_linear_work(table, tiny_blocks, monkeypatch):
    tile_row_counts = []

    def spy_map_bundles(tiles, *args):
        tile_row_counts.append(tiles.count())
        return map_bundles(tiles, *args)

    monkeypatch.setattr(duplicates, "map_bundles", spy_map_bundles)
    rows = [(n, f"{prose('crowd', 100)} page{n}") for n in range(140)]
    assert_rows(drop_near_duplicates(table(rows)).select("doc_id"), [(0,)])
    assert len(rows) <= sum(tile_row_counts) < 3 * len(rows)


def test_empty_table(table):
    assert jaccard_components(table([])).collect() == []


def test_rejects_out_of_range_threshold(table):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(table([]), threshold=0)
