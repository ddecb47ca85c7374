"""Matrix operations on chunks of vectors; Spark sums the per-chunk partial aggregates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clumpwise.kernels.arrow import (
    Columns,
    to_sparse_entries,
    to_list_array,
    to_coordinate_matrix,
)


def cross_products(chunk: pa.Table, origin: np.ndarray) -> Iterator[Columns]:
    """Compute the Gram matrix of the vectors' offsets from ``origin``, prefixed by a constant 1."""
    offsets = np.vstack(
        [np.ones(chunk.num_rows), to_coordinate_matrix(chunk) - origin[:, None]]
    )
    yield to_sparse_entries(offsets @ offsets.T)


def make_affine_transform(centre: np.ndarray, matrix: np.ndarray):
    """Return a function mapping each vector ``x`` of an Arrow array to ``(x - centre) @ matrix``."""

    def apply(vectors: pa.Array) -> pa.Array:
        offsets = (
            vectors.flatten().to_numpy().reshape(len(vectors), len(centre)) - centre
        )
        # Avoid a matrix product, which can round identical rows differently depending on position.
        transformed = np.zeros((len(vectors), matrix.shape[1]))
        for offset, weights in zip(offsets.T, matrix):
            transformed += offset[:, None] * weights
        return to_list_array(transformed)

    return apply


def _assign_bins(
    chunk: pa.Table, edges: list[np.ndarray]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each value's bin index and a mask of the non-missing values.

    Odd bins hold values equal to an edge; even bins hold values between edges.
    """
    values = to_coordinate_matrix(chunk, "values")
    bins = [
        np.searchsorted(e, v) + np.searchsorted(e, v, "right")
        for e, v in zip(edges, values)
    ]
    return bins, ~np.isnan(values)


def bin_counts(
    chunk: pa.Table, edges: list[np.ndarray], n_bins: int
) -> Iterator[Columns]:
    """Compute a histogram for each pair of measures.

    Entry ``[a, b, bin]`` counts the rows where measure ``a`` is in that bin and ``b`` is present.
    """
    bins, present = _assign_bins(chunk, edges)
    counts = [
        [np.bincount(bins_a[has_a & has_b], minlength=n_bins) for has_b in present]
        for bins_a, has_a in zip(bins, present)
    ]
    yield to_sparse_entries(np.array(counts, dtype=float))


def rank_products(
    chunk: pa.Table, edges: list[np.ndarray], ranks: np.ndarray
) -> Iterator[Columns]:
    """Sum the products of binned ranks for each pair of measures.

    Entry ``[a, b]`` covers the rows that have both measures, using ranks from ``ranks[a, b, bin]``.
    """
    bins, present = _assign_bins(chunk, edges)
    products = np.zeros(ranks.shape[:2])
    for a, b in zip(*np.triu_indices(len(bins))):
        both_present = present[a] & present[b]
        products[a, b] = (
            ranks[a, b, bins[a][both_present]] @ ranks[b, a, bins[b][both_present]]
        )
    yield to_sparse_entries(products)


def exact_rank_sums(chunk: pa.Table, slots: list[int]) -> Iterator[Columns]:
    """Compute the partial sums for the exact rank correlation of each pair of measures.

    Entry ``[:, a, b]`` holds the count of rows that have both measures, and the sums of ``x * y``
    and ``x * x`` over those rows.

    The chunk is in long format, with one row per source row and measure. A source row's rank ``x``
    in measure ``a``, among the rows that have ``b``, is ``ranks[slots[b]]``; for ``y``, swap ``a``
    and ``b``.
    """
    n_measures = len(slots)
    ranks = (
        pc.list_flatten(chunk["ranks"])
        .to_numpy()
        .reshape(chunk.num_rows // n_measures, n_measures, -1)
    )
    present = ~np.isnan(chunk["value"].to_numpy().reshape(-1, n_measures))
    both_present = present[:, :, None] & present[:, None, :]
    x = np.where(both_present, ranks[:, :, slots], 0.0)
    sums = (
        both_present.sum(axis=0),
        np.einsum("nab,nba->ab", x, x),
        np.einsum("nab,nab->ab", x, x),
    )
    yield to_sparse_entries(np.array(sums))
