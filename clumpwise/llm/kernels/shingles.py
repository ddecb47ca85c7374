"""Word shingle sets, with size and prefix filtering for Jaccard similarity joins."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clumpwise.kernels.arrow import Columns
from clumpwise.llm.kernels.overlap import IncidenceMatrix, Matcher
from clumpwise.llm.kernels.ragged import (
    lengths_to_offsets,
    run_start_mask,
    parent_indices,
    pack_lists,
    concat_ranges,
    segment_sums,
    unpack_lists,
)
from clumpwise.llm.kernels.tally import (
    merge_lookup_responses,
    build_lookup_requests,
    saturating_cast,
)
from clumpwise.llm.kernels.words import GOLDEN_RATIO_64, mix64, hash_words

# Collisions between truncated keys in a bucket only overestimate a shingle's frequency.
KEY_TYPE, COUNT_TYPE = np.uint32, np.uint16


def _hash_shingles(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and row index. Short texts are zero-padded to one shingle."""
    word_hashes, offsets = hash_words(texts)
    n_words = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(n_words)) * width
    padded = np.zeros(len(word_hashes) + (len(n_words) + 1) * width, np.uint64)
    padded[concat_ranges(starts, n_words)] = word_hashes
    hashes = padded[:-width].copy()
    for k in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[k : k - width]
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    return mix64(hashes[concat_ranges(starts, n_shingles)]), parent_indices(
        lengths_to_offsets(n_shingles)
    )


def _build_incidence_matrix(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and the COO indices of the text-by-shingle matrix."""
    hashes, rows = _hash_shingles(texts, width)
    shingles, columns = np.unique(hashes, return_inverse=True)
    packed_indices = np.sort(rows << 32 | columns)
    packed_indices = packed_indices[run_start_mask(packed_indices)]
    return shingles, packed_indices >> 32, packed_indices & 0xFFFFFFFF


def count_shingles(width: int, n_buckets: int, block: pa.Table) -> Iterator[Columns]:
    """Emit lookup requests for a block's shingles, with their document frequency in the block."""
    shingles, _, columns = _build_incidence_matrix(block["text"], width)
    counts = saturating_cast(np.bincount(columns), COUNT_TYPE)
    yield build_lookup_requests(
        shingles, n_buckets, keys=shingles.astype(KEY_TYPE), counts=counts
    )


def describe_sets(
    width: int, threshold: Fraction, replies: pa.Table, block: pa.Table
) -> Iterator[Columns]:
    """Compute the ``size``, 128-bit ``digest`` and join columns of each document's shingle set.

    A match requires an overlap of at least ``threshold * size``. If a set shares that many shingles
    with the rest of the corpus, its first document in the block gets the shared ``shingles``,
    rarest first, and the ``prefix`` of them that any match must intersect (prefix filtering).
    """
    shingles, rows, columns = _build_incidence_matrix(block["text"], width)
    offsets = np.searchsorted(rows, np.arange(block.num_rows + 1))
    size = np.diff(offsets)
    digests = np.stack(
        [
            segment_sums(hashes[columns], offsets)
            for hashes in (shingles, mix64(shingles))
        ],
        axis=1,
    )
    is_first = np.zeros(block.num_rows, bool)
    is_first[np.unique(digests, axis=0, return_index=True)[1]] = True

    doc_freq = merge_lookup_responses(replies, COUNT_TYPE)[columns]
    n_shared = segment_sums(doc_freq > 1, offsets)
    min_overlap = -(-size * threshold.numerator // threshold.denominator)
    is_candidate = is_first & (size > 0) & (n_shared >= min_overlap)
    entries = np.flatnonzero(is_candidate[rows] & (doc_freq > 1))
    entries = entries[np.lexsort((doc_freq[entries], rows[entries]))]
    shared = shingles[columns[entries]].view(np.int64)
    shared_offsets = lengths_to_offsets(n_shared * is_candidate)
    n_prefix = (n_shared - min_overlap + 1) * is_candidate
    prefix = shared[concat_ranges(shared_offsets[:-1], n_prefix)]
    prefix_offsets = lengths_to_offsets(n_prefix)
    yield {
        "id": block["doc_id"],
        "document": block["document"],
        "size": size,
        "digest": pc.if_else(
            size > 0, pack_lists(digests.ravel(), 2 * np.arange(len(offsets))), None
        ),
        "shingles": pc.if_else(is_candidate, pack_lists(shared, shared_offsets), None),
        "prefix": pa.LargeListArray.from_arrays(
            prefix_offsets, prefix, mask=pa.array(~is_candidate)
        ),
    }


def jaccard_matcher(threshold: Fraction, sets: pa.Table) -> Matcher:
    """Build a matcher for set pairs with Jaccard similarity of at least ``threshold``."""
    incidence = IncidenceMatrix(*unpack_lists(sets["shingles"], np.int64))
    size = sets["size"].to_numpy()
    numerator = threshold.numerator
    denominator = threshold.denominator

    def match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_size = size[left, None]
        right_size = size[right]
        is_match = denominator * np.minimum(
            left_size, right_size
        ) >= numerator * np.maximum(left_size, right_size)
        rows = is_match.any(axis=1)
        columns = is_match.any(axis=0)
        overlap = incidence.overlaps(left[rows], right[columns])
        is_match[np.ix_(rows, columns)] = (
            denominator + numerator
        ) * overlap >= numerator * (left_size[rows] + right_size[columns])
        return is_match

    return match
