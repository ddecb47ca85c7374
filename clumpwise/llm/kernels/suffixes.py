"""Suffix array kernels for finding byte windows that also occur in an earlier document."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from clumpwise.kernels.arrow import Columns
from clumpwise.llm.kernels.ragged import (
    run_start_mask,
    parent_indices,
    run_offsets,
    unpack_lists,
)
from clumpwise.llm.kernels.words import sliding_uint64_view

# Two ranks and a position are packed into one 63-bit sort key.
POSITION_BITS = 21
LEADING_BYTES = 4
LANE_BYTES = 32


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start offsets, sorted by at least their first ``depth`` bytes.

    Uses prefix doubling (Larsson and Sadakane, 2007): a suffix's rank is the position of its group,
    and each pass sorts only the groups that are still tied, by the ranks ``step`` bytes ahead.
    """
    n = len(data)
    if n >= 2**POSITION_BITS:
        raise ValueError(
            f"a shard must be smaller than {2**POSITION_BITS} bytes, got {n}"
        )
    symbols = np.concatenate(
        [data.astype(np.int64) + 1, np.zeros(LEADING_BYTES, np.int64)]
    )
    keys = np.zeros(n, np.int64)
    for k in range(LEADING_BYTES):
        keys = keys << 9 | symbols[k : k + n]

    suffix_array = np.empty(n, np.int64)
    rank = np.zeros(n + depth, np.int64)
    positions = suffixes = np.arange(n)
    step = LEADING_BYTES
    while True:
        packed_keys = np.sort(keys << POSITION_BITS | suffixes)
        suffix_array[positions] = suffixes = packed_keys & (2**POSITION_BITS - 1)
        is_group_start = run_start_mask(packed_keys >> POSITION_BITS)
        if step >= depth or is_group_start.all():
            return suffix_array
        rank[suffixes] = group_rank = (
            np.maximum.accumulate(positions * is_group_start) + 1
        )
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = group_rank[tied] << POSITION_BITS | rank[suffixes + step]
        step *= 2


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) with its predecessor, capped at ``limit``.

    Follows Kasai et al. (2001): in text order, the LCP length drops by at most one per suffix, so
    the comparison resumes from there. The text is split into lanes that are processed in lockstep.
    """
    n, chunks = len(data), sliding_uint64_view(data)
    predecessors = np.empty(n, np.int64)
    lcp = np.zeros(n, np.int64)
    predecessors[suffix_array] = np.append(n, suffix_array)[:-1]
    for step in range(LANE_BYTES):
        starts = np.arange(step, n, LANE_BYTES)
        pred_starts = predecessors[starts]
        prev_lcp = lcp[starts - 1]
        # Order is arbitrary beyond the limit, so a capped LCP carries over only for the same pair.
        matched = np.maximum(prev_lcp - 1, 0) * (
            (prev_lcp < limit) | (pred_starts == predecessors[starts - 1] + 1)
        )
        max_lcp = np.minimum(limit, n - np.maximum(starts, pred_starts))
        lanes = np.flatnonzero(matched < max_lcp)
        while len(lanes):
            diff_bits = (
                chunks[starts[lanes] + matched[lanes]]
                ^ chunks[pred_starts[lanes] + matched[lanes]]
            )
            n_equal = np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3
            matched[lanes] += n_equal
            lanes = lanes[(n_equal == 8) & (matched[lanes] < max_lcp[lanes])]
        lcp[starts] = np.minimum(matched, max_lcp)
    return lcp[suffix_array]


class MergedWindows:
    """A sorted index of the distinct windows in all merged shards, each with its first document."""

    def __init__(self, data: np.ndarray, width: int):
        self._windows = np.ndarray(
            len(data) - width + 1, f"S{width}", data, strides=(1,)
        )
        self._starts = np.empty(0, np.int64)
        self._first_docs = np.empty(0, np.int64)

    def _search(self, queries: np.ndarray) -> np.ndarray:
        """Return the left insertion point of each query window, using vectorized binary search."""
        n = len(self._starts)
        lower_bound = np.zeros(len(queries), np.int64)
        for bit in reversed(range(n.bit_length())):
            probe = np.minimum(lower_bound + 2**bit, n)
            lower_bound = np.where(
                self._windows[self._starts[probe - 1]] < queries, probe, lower_bound
            )
        return lower_bound

    def merge(self, starts: np.ndarray, first_docs: np.ndarray) -> np.ndarray:
        """Add a later shard's sorted distinct windows; return their first documents overall."""
        queries = self._windows[starts]
        positions = self._search(queries)
        exists = positions < len(self._starts)
        exists[exists] = (
            self._windows[self._starts[positions[exists]]] == queries[exists]
        )
        first_docs = first_docs.copy()
        first_docs[exists] = self._first_docs[positions[exists]]
        self._starts = np.insert(self._starts, positions[~exists], starts[~exists])
        self._first_docs = np.insert(
            self._first_docs, positions[~exists], first_docs[~exists]
        )
        return first_docs


def find_repeats(width: int, shard_bytes: int, pieces: pa.Table) -> Iterator[Columns]:
    """Yield the spans of each piece covered by windows that also occur in a smaller ``doc_id``.

    Identical windows always belong to pieces of the same ``family``, so a shard only needs to be
    merged with the earlier shards that contain the start of its first family.
    """
    pieces = pieces.sort_by([("family", "ascending"), ("doc_id", "ascending")])
    data, offsets = unpack_lists(pieces["bytes"])
    family = pieces["family"].to_numpy()
    doc_id = pieces["doc_id"].to_numpy()
    windows_by_family = {}
    for low, high in pairwise(run_offsets(run_start_mask(offsets[:-1] // shard_bytes))):
        shard_offset = offsets[low]
        shard = data[offsets[low] : offsets[high]]
        byte_to_piece = parent_indices(offsets[low : high + 1]) + low
        suffix_array = build_suffix_array(shard, width)
        window_ids = np.cumsum(build_lcp_array(shard, suffix_array, width) < width)
        fits_in_piece = (
            shard_offset + suffix_array + width
            <= offsets[byte_to_piece[suffix_array] + 1]
        )
        suffix_array = suffix_array[fits_in_piece]
        group_offsets = run_offsets(run_start_mask(window_ids[fits_in_piece]))
        window_docs = doc_id[byte_to_piece[suffix_array]]
        distinct_starts = suffix_array[group_offsets[:-1]]
        first_docs = np.minimum.reduceat(window_docs, group_offsets[:-1])

        boundary_families = {family[low], family[high - 1]}
        windows_by_family = {
            key: windows_by_family.get(key) or MergedWindows(data, width)
            for key in boundary_families
        }
        for key, merged in windows_by_family.items():
            in_family = family[byte_to_piece[distinct_starts]] == key
            first_docs[in_family] = merged.merge(
                shard_offset + distinct_starts[in_family], first_docs[in_family]
            )

        is_duplicate = np.zeros(len(shard) + 2, bool)
        is_duplicate[suffix_array + 1] = window_docs > np.repeat(
            first_docs, np.diff(group_offsets)
        )
        starts, stops = np.flatnonzero(np.diff(is_duplicate)).reshape(-1, 2).T
        piece_indices = byte_to_piece[starts]
        yield {
            "block": pieces["block"].take(piece_indices),
            "piece": pieces["piece"].take(piece_indices),
            "start": shard_offset + starts - offsets[piece_indices],
            "length": stops - starts + width - 1,
        }
