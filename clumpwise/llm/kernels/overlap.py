"""Blockwise multiplication of sparse binary matrices, and linking of matching items."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clumpwise.kernels.arrow import Columns
from clumpwise.kernels.forest import merge
from clumpwise.llm.kernels.ragged import (
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    run_offsets,
)

# Sorting by size puts similar-sized items in one chunk, so size filters can prune whole columns.
ROW_ORDER = "cell", "low", "high", "block", "size"
CHUNK_ROWS = 512
# Use dense multiplication for columns that contribute to more than this fraction of the output.
DENSE_COLUMN_FRACTION = 1 / 256
BATCH_VALUES = 2**21

Matcher = Callable[[np.ndarray, np.ndarray], np.ndarray]


class IncidenceMatrix(NamedTuple):
    """A sparse binary matrix in CSR layout, storing the distinct column keys of each row."""

    keys: np.ndarray
    bounds: np.ndarray

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        keys = self.keys[concat_ranges(self.bounds[rows], lengths)]
        return np.repeat(np.arange(len(rows)), lengths), keys

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the keys shared by each pair of left and right rows: ``A[left] @ A[right].T``."""
        (left_rows, left_keys), (right_rows, right_keys) = map(
            self._entries, (left, right)
        )
        keys, columns = np.unique(
            np.concatenate([left_keys, right_keys]), return_inverse=True
        )
        left_columns, right_columns = np.split(columns, [len(left_keys)])
        n_pairs = np.bincount(left_columns, minlength=len(keys)) * np.bincount(
            right_columns, minlength=len(keys)
        )
        product = np.zeros((len(left), len(right)), np.int64)
        is_dense = n_pairs > DENSE_COLUMN_FRACTION * product.size
        for mask, accumulate in (is_dense, _add_dense), (
            ~is_dense & (n_pairs > 0),
            _add_sparse,
        ):
            if mask.any():
                new_index = np.cumsum(mask) - 1
                left_mask = mask[left_columns]
                right_mask = mask[right_columns]
                accumulate(
                    product,
                    left_rows[left_mask],
                    new_index[left_columns[left_mask]],
                    right_rows[right_mask],
                    new_index[right_columns[right_mask]],
                )
        return product


def _add_dense(product, left_rows, left_columns, right_rows, right_columns) -> None:
    """Accumulate high-frequency columns into ``product`` by multiplying dense blocks."""
    n_columns = left_columns.max() + 1
    width = min(n_columns, max(BATCH_VALUES // max(product.shape), 1))

    def build_dense_block(
        n_rows: int, rows: np.ndarray, columns: np.ndarray, start: int
    ) -> np.ndarray:
        in_block = (columns >= start) & (columns < start + width)
        matrix = np.zeros((n_rows, width), np.float32)
        matrix[rows[in_block], columns[in_block] - start] = 1
        return matrix

    for start in range(0, n_columns, width):
        left = build_dense_block(product.shape[0], left_rows, left_columns, start)
        right = build_dense_block(product.shape[1], right_rows, right_columns, start)
        product += (left @ right.T).astype(np.int64)


def _add_sparse(product, left_rows, left_columns, right_rows, right_columns) -> None:
    """Accumulate low-frequency columns into ``product`` via an inverted index of the right rows."""
    postings = right_rows[np.argsort(right_columns)]
    offsets = lengths_to_offsets(np.bincount(right_columns))
    lengths = np.diff(offsets)[left_columns]
    for start, stop in pairwise(
        run_offsets(run_start_mask(np.cumsum(lengths) // BATCH_VALUES))
    ):
        matched_rows = postings[
            concat_ranges(offsets[left_columns[start:stop]], lengths[start:stop])
        ]
        rows = np.repeat(left_rows[start:stop], lengths[start:stop])
        np.add.at(product.ravel(), rows * product.shape[1] + matched_rows, 1)


def _iter_row_chunks(
    blocks: np.ndarray, low: int, high: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of left and right row indices covering a tile sorted by block."""
    n_low = np.count_nonzero(blocks == low)
    for start in range(0, n_low, CHUNK_ROWS):
        right = np.arange(start + 1 if low == high else n_low, len(blocks))
        if len(right):
            yield np.arange(start, min(start + CHUNK_ROWS, n_low)), right


def link_tiles(
    matcher: Callable[[pa.Table], Matcher], bundle: pa.Table
) -> Iterator[Columns]:
    """Compare blocks ``low`` and ``high`` of each ``cell`` and aggregate the matches locally.

    Emits one row per linked ``item`` per tile: ``n_links`` sums the ``copies`` of its matches, and
    ``root`` is the representative of its connected component within the tile. Items that share
    several ``cells`` are linked only in the lowest one, to avoid double counting.
    """
    bundle = bundle.sort_by([(key, "ascending") for key in ROW_ORDER])
    item, copies, cell, low, high, block = (
        bundle[name].to_numpy()
        for name in ("item", "copies", "cell", "low", "high", "block")
    )
    n_lower_cells = pc.list_value_length(bundle["lesser_cells"]).to_numpy()
    lower_cells = IncidenceMatrix(
        pc.list_flatten(bundle["lesser_cells"]).to_numpy(),
        lengths_to_offsets(n_lower_cells),
    )
    match = matcher(bundle)
    n_links = np.zeros(len(item), np.int64)
    roots = item.copy()

    for start, stop in pairwise(
        run_offsets(run_start_mask(cell) | run_start_mask(low) | run_start_mask(high))
    ):
        tile_roots = np.arange(stop - start)
        for left, right in _iter_row_chunks(block[start:stop], low[start], high[start]):
            is_match = match(left + start, right + start) & (left[:, None] < right)
            if is_match.any() and n_lower_cells[left + start].any():
                is_match &= lower_cells.overlaps(left + start, right + start) == 0
            n_links[left + start] += is_match @ copies[right + start]
            n_links[right + start] += copies[left + start] @ is_match
            left_idx, right_idx = np.nonzero(is_match)
            merge(tile_roots, left[left_idx], right[right_idx])
        roots[start:stop] = item[start + tile_roots]
    has_links = n_links > 0
    yield {
        "item": item[has_links],
        "root": roots[has_links],
        "n_links": n_links[has_links],
    }
