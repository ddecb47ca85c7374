"""Vectorized word hashing that avoids creating a Python object per word."""

import numpy as np
import pyarrow as pa
import xxhash

from clumpwise.llm.kernels.ragged import unpack_lists

# The odd multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Longer words are rare enough to be hashed individually.
SHORT_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including the end, with zero padding."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def _find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts


def hash_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, and the offsets that delimit each text's hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased before hashing.
    """
    data, offsets = unpack_lists(texts)
    starts, lengths = _find_word_spans(data, offsets)
    data = data + (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
    chunks = sliding_uint64_view(data)
    masks = np.array([256**n - 1 for n in range(9)], np.uint64)

    hashes = (
        mix64(chunks[starts] & masks[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(lengths > 8)
    for n_hashed in range(8, SHORT_WORD_BYTES, 8):
        chunk = (
            chunks[starts[pending] + n_hashed]
            & masks[np.minimum(lengths[pending] - n_hashed, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[lengths[pending] > n_hashed + 8]
    for index, start, length in zip(
        pending.tolist(), starts[pending].tolist(), lengths[pending].tolist()
    ):
        hashes[index] = xxhash.xxh3_64_intdigest(data[start : start + length])
    return hashes, np.searchsorted(starts, offsets)
