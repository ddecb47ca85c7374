"""Removing byte spans from texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clumpwise.kernels.arrow import Columns
from clumpwise.llm.kernels.ragged import lengths_to_offsets, pack_lists, unpack_lists

MAX_TRAILING_BYTES = 3


def cut_spans(whole_characters: bool, docs: pa.Table) -> Columns:
    """Merge overlapping or adjacent ``spans`` per ``text`` and return the other bytes as ``kept``."""
    data, offsets = unpack_lists(docs["text"])
    span_lists = docs["spans"].combine_chunks()
    row = pc.list_parent_indices(span_lists).to_numpy()
    start, stop = (
        offsets[row] + span_lists.flatten().field(name).to_numpy()
        for name in ("start", "stop")
    )
    for _ in range(MAX_TRAILING_BYTES if whole_characters else 0):
        start -= (start > offsets[row]) & (data[start] & 0xC0 == 0x80)
        stop += (stop < offsets[row + 1]) & (
            data[np.minimum(stop, len(data) - 1)] & 0xC0 == 0x80
        )

    order = np.argsort(start)
    row, start, stop = row[order], start[order], np.maximum.accumulate(stop[order])
    is_run_start = np.ones(len(row), bool)
    is_run_start[1:] = (start[1:] > stop[:-1]) | (row[1:] != row[:-1])
    row, start, stop = (
        row[is_run_start],
        start[is_run_start],
        stop[np.roll(is_run_start, -1)],
    )
    span_offsets = np.searchsorted(row, np.arange(len(offsets)))

    boundaries = np.concatenate(
        [[0], np.stack([start, stop], axis=1).ravel(), [len(data)]]
    )
    remaining_bytes = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    spans = pa.StructArray.from_arrays(
        [start - offsets[row], stop - offsets[row]], ["start", "stop"]
    )
    return {
        "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        "kept": pack_lists(
            remaining_bytes, offsets - lengths_to_offsets(stop - start)[span_offsets]
        ),
    }
