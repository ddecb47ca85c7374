"""Kernels for corpus-wide fingerprint lookups from text blocks.

A block sends each distinct fingerprint once, to the bucket selected by its high bits. Responses
preserve the request order, so the fingerprints do not need to be shuffled back.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from clumpwise.kernels.arrow import Columns
from clumpwise.llm.kernels.ragged import (
    run_start_mask,
    pack_lists,
    run_offsets,
    unpack_lists,
)


def build_lookup_requests(
    fingerprints: np.ndarray, n_buckets: int, **fields: np.ndarray
) -> Columns:
    """Partition the fields, which align with the sorted fingerprints, into one row per ``bucket``."""
    buckets = ((fingerprints >> 32) * np.uint64(n_buckets)) >> 32
    offsets = run_offsets(run_start_mask(buckets))
    columns = {name: pack_lists(values, offsets) for name, values in fields.items()}
    return {"bucket": buckets[offsets[:-1]], **columns}


def saturating_cast(counts: np.ndarray, dtype) -> np.ndarray:
    """Cast counts to a narrower type, clamping them to its maximum value."""
    return np.minimum(counts.astype(np.int64), np.iinfo(dtype).max).astype(dtype)


def total_counts(key_type, count_type, bucket: pa.Table) -> Iterator[Columns]:
    """For each of the requested ``keys``, return the sum of its ``counts`` over all blocks."""
    keys, offsets = unpack_lists(bucket["keys"], key_type)
    counts, _ = unpack_lists(bucket["counts"], count_type)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = saturating_cast(np.bincount(key_indices, counts), count_type)
    yield {
        "block": bucket["block"],
        "answers": pack_lists(totals[key_indices], offsets),
    }


def merge_lookup_responses(responses: pa.Table, dtype) -> np.ndarray:
    """Concatenate a block's lookup responses in the order of its sorted fingerprints."""
    return unpack_lists(responses.sort_by("bucket")["answers"], dtype)[0]
