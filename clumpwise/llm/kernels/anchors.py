"""Content-based partitioning of byte windows, so that identical windows reach the same task.

A window's *anchor* is its minimizer: the minimum hash of the k-grams it contains (Schleimer,
Wilkerson and Aiken, 2003). Identical windows share an anchor, and adjacent windows usually do too.
A window whose anchor is unique in the corpus therefore has no duplicate, and the remaining windows
can be shuffled as long contiguous spans (*stretches*).
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clumpwise.kernels.arrow import Columns
from clumpwise.llm.kernels.ragged import (
    lengths_to_offsets,
    run_start_mask,
    parent_indices,
    pack_lists,
    concat_ranges,
    run_offsets,
    unpack_lists,
)
from clumpwise.llm.kernels.tally import (
    merge_lookup_responses,
    build_lookup_requests,
    saturating_cast,
)
from clumpwise.llm.kernels.words import GOLDEN_RATIO_64, mix64

# Documents are split into zones of this many windows. A span never crosses a zone boundary.
ZONE_BYTES = 4096
BATCH_BYTES = 2**15
BATCH_WINDOWS = 2**16
# Routing modes for an anchor's windows. Any larger value is the hash of a zone with that anchor.
UNIQUE, BY_ANCHOR, BY_WINDOW = range(3)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share a zone and an anchor."""

    start: np.ndarray
    n_windows: np.ndarray
    row: np.ndarray
    zone: np.ndarray
    anchor: np.ndarray


def _sliding_reduce(values: np.ndarray, size: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``size`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * GOLDEN_RATIO_64
    hashes ^= hashes >> 29
    hashes += right
    return hashes


def _rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    return (
        _sliding_reduce(data.astype(np.uint64), size, _combine_hashes) * GOLDEN_RATIO_64
    )


def _find_anchor_runs(data: np.ndarray, offsets: np.ndarray, width: int) -> AnchorRuns:
    n_windows = np.maximum(np.diff(offsets) - width + 1, 0)
    n_zones = -(-n_windows // ZONE_BYTES)
    zone_starts = np.repeat(offsets[:-1], n_zones) + ZONE_BYTES * concat_ranges(
        0 * n_zones, n_zones
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[zone_starts] = is_boundary[offsets[:-1] + n_windows] = True

    kgram_size = max(3 * width // 5, 1)
    n_starts = max(len(data) - width + 1, 0)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_min_hash = None
    for batch_start in range(0, n_starts, BATCH_BYTES):
        hashes = _rolling_hashes(
            data[batch_start : batch_start + BATCH_BYTES + width - 1], kgram_size
        )
        min_hashes = _sliding_reduce(hashes, width - kgram_size + 1, np.minimum)
        is_run_start = run_start_mask(min_hashes)
        is_run_start[0], prev_min_hash = min_hashes[0] != prev_min_hash, min_hashes[-1]
        positions = np.flatnonzero(
            is_run_start | is_boundary[batch_start : batch_start + len(min_hashes)]
        )
        starts.append(batch_start + positions)
        anchors.append(mix64(min_hashes[positions]))

    start = np.concatenate(starts)
    row = parent_indices(np.searchsorted(start, offsets))
    start_in_doc = start - offsets[row]
    length = np.diff(start, append=n_starts)
    runs = start, length, row, start_in_doc // ZONE_BYTES, np.concatenate(anchors)
    within_document = start_in_doc < n_windows[row]
    return AnchorRuns(*(column[within_document] for column in runs))


def count_anchors(width: int, n_buckets: int, block: pa.Table) -> Iterator[Columns]:
    """Emit lookup requests for a block's anchors, with each one's count and minimum zone hash."""
    runs = _find_anchor_runs(*unpack_lists(block["text"]), width)
    doc_hashes = mix64(block["doc_id"].to_numpy().view(np.uint64))
    zone_hashes = mix64(doc_hashes[runs.row] + runs.zone.view(np.uint64)).astype(
        np.uint32
    )
    order = np.argsort(runs.anchor)
    group_starts = np.flatnonzero(run_start_mask(runs.anchor[order]))
    anchors = runs.anchor[order[group_starts]]
    # Periodic text produces long runs of one anchor, so add an occurrence per ``width`` windows.
    counts = np.add.reduceat(1 + runs.n_windows[order] // width, group_starts)
    yield build_lookup_requests(
        anchors,
        n_buckets,
        keys=anchors.astype(np.uint32),
        counts=saturating_cast(counts, np.uint16),
        zones=np.minimum.reduceat(
            np.maximum(zone_hashes[order], BY_WINDOW + 1), group_starts
        ),
    )


def choose_routes(busy: int, hot: int, bucket: pa.Table) -> Iterator[Columns]:
    """Return the route for each requested anchor. Key collisions only cause extra comparisons.

    The anchors of a passage share their minimum zone hash, so its copies are shuffled intact to one
    task. To limit skew, anchors with a count above ``busy`` are partitioned by anchor instead, and
    those with a count above ``hot`` by window.
    """
    keys, offsets = unpack_lists(bucket["keys"], np.uint32)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.bincount(inverse, unpack_lists(bucket["counts"], np.uint16)[0])
    routes = np.full(len(unique_keys), np.iinfo(np.uint32).max, np.uint32)
    np.minimum.at(routes, inverse, unpack_lists(bucket["zones"], np.uint32)[0])
    routes[totals > busy], routes[totals > hot], routes[totals == 1] = (
        BY_ANCHOR,
        BY_WINDOW,
        UNIQUE,
    )
    yield {"block": bucket["block"], "answers": pack_lists(routes[inverse], offsets)}


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    view = memoryview(data)
    ranges = zip(starts.tolist(), (starts + lengths).tolist())
    return pa.array(
        [bytes(view[start:stop]) for start, stop in ranges], pa.large_binary()
    )


def _first_occurrence_indices(substrings: pa.Array) -> np.ndarray:
    """Return the index of the first occurrence of each substring."""
    codes = substrings.dictionary_encode().indices.to_numpy()
    return np.unique(codes, return_index=True)[1][codes]


def _split_into_windows(
    texts: pa.Array, doc_id: np.ndarray, width: int
) -> tuple[np.ndarray, Columns]:
    """Split spans into windows, coalescing consecutive windows seen in an earlier document.

    Returns the index of each piece's source span, and the piece columns. Identical pieces share a
    ``piece`` ID, and only the first occurrence has non-null ``bytes``.
    """
    data, offsets = unpack_lists(texts)
    n_windows = np.diff(offsets) - width + 1
    positions = concat_ranges(offsets[:-1], n_windows)
    span_idx = parent_indices(lengths_to_offsets(n_windows))
    windows = _extract_substrings(data, positions, width)
    first_seen = _first_occurrence_indices(windows)
    is_repeated = doc_id[span_idx] > doc_id[span_idx[first_seen]]
    piece_offsets = run_offsets(
        ~is_repeated | run_start_mask(is_repeated) | run_start_mask(span_idx)
    )
    piece_starts = piece_offsets[:-1]
    return span_idx[piece_starts], {
        "piece": first_seen[piece_starts],
        "family": _rolling_hashes(data, width)[positions[piece_starts]].view(np.int64),
        "bytes": pc.if_else(
            first_seen[piece_starts] == piece_starts, windows.take(piece_starts), None
        ),
        "start": positions[piece_starts] - offsets[span_idx[piece_starts]],
        "length": np.diff(piece_offsets) + width - 1,
        "repeated": is_repeated[piece_starts],
    }


def cut_stretches(width: int, replies: pa.Table, block: pa.Table) -> Iterator[Columns]:
    """Extract a block's candidate duplicate spans as two kinds of rows.

    An occurrence row has a ``document`` and gives the position of a span (``stretch``) in it. A
    ``piece`` row has a partition key (``family``) and represents a distinct span or, for hot
    anchors, a single window. Either kind is marked ``repeated`` if an earlier document in the block
    has an exact copy. Only pieces with non-null ``bytes`` are shuffled for comparison.
    """
    block = block.sort_by("doc_id")
    data, offsets = unpack_lists(block["text"])
    runs = _find_anchor_runs(data, offsets, width)
    route = merge_lookup_responses(replies, np.uint32)[
        np.unique(runs.anchor, return_inverse=True)[1]
    ]
    runs, route = (
        AnchorRuns(*(column[route != UNIQUE] for column in runs)),
        route[route != UNIQUE],
    )
    partition_key = np.where(route > BY_WINDOW, route, runs.anchor).view(np.int64)
    n_skipped = runs.start - lengths_to_offsets(runs.n_windows)[:-1]
    first_runs = np.flatnonzero(
        run_start_mask(partition_key)
        | run_start_mask(n_skipped)
        | run_start_mask(runs.zone)
    )

    start, row, partition_key, route = (
        column[first_runs] for column in (runs.start, runs.row, partition_key, route)
    )
    n_windows = np.add.reduceat(runs.n_windows, first_runs)
    length = n_windows + width - 1
    doc_id = block["doc_id"].to_numpy()[row]
    texts = _extract_substrings(data, start, length)
    span_ids = _first_occurrence_indices(texts)

    def build_rows(ids: np.ndarray, **columns) -> Columns:
        keys = {"block": pa.repeat(block["block"][0], len(ids)), "stretch": ids}
        null_columns = dict.fromkeys(
            ("document", "piece", "family", "bytes"), pa.nulls(len(ids))
        )
        return keys | {"doc_id": doc_id[ids]} | null_columns | columns

    yield build_rows(
        span_ids,
        document=block["document"].take(row),
        start=start - offsets[row],
        length=length,
        repeated=doc_id > doc_id[span_ids],
    )
    unique_ids = np.flatnonzero(span_ids == np.arange(len(span_ids)))
    unsplit_ids = unique_ids[route[unique_ids] != BY_WINDOW]
    hot_ids = unique_ids[route[unique_ids] == BY_WINDOW]
    yield build_rows(
        unsplit_ids,
        piece=unsplit_ids,
        family=partition_key[unsplit_ids],
        bytes=texts.take(unsplit_ids),
        start=np.zeros_like(unsplit_ids),
        length=length[unsplit_ids],
        repeated=np.zeros(len(unsplit_ids), bool),
    )
    for batch_start, batch_stop in pairwise(
        run_offsets(run_start_mask(np.cumsum(n_windows[hot_ids]) // BATCH_WINDOWS))
    ):
        batch_ids = hot_ids[batch_start:batch_stop]
        span_idx, pieces = _split_into_windows(
            texts.take(batch_ids), doc_id[batch_ids], width
        )
        pieces["piece"] += (batch_start + 1) << 32
        yield build_rows(batch_ids[span_idx], **pieces)
