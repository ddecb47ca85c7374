"""Text encoding with a public tokenizer, cached so that each distinct word is encoded only once.

A *safe split point* is the position before a space or line feed that follows a non-whitespace
character. Whitespace-based pre-tokenizers always split there and use no context from the other
side, so the substrings between these points get the same token IDs alone as in the full text.
"""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clumpwise.llm.kernels.ragged import pack_lists, iter_strings, unpack_lists

MAX_CACHED_WORDS = 1_500_000
BATCH_WORDS = 4096
# The second-to-last byte in the UTF-8 encoding of each non-ASCII whitespace character.
UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
VALIDATION_TEXT = "It's 2 o'clock,  said  Zoë.\n\n  (Yes?)\nNo \n"


def find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets together with safe split points at nearly all word boundaries."""
    separators = np.flatnonzero((data[2:] == 0x20) | (data[2:] == 0x0A)) + 2
    prev_byte = data[separators - 1]
    may_be_space = np.isin(np.arange(256), UNICODE_SPACE_BYTES)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[separators] = (prev_byte > 0x20) & (
        (prev_byte < 0x80) | ~may_be_space[data[separators - 2]]
    )
    is_split[offsets] = True
    return np.flatnonzero(is_split)


class CachingEncoder:
    """A tokenizer, loaded from its JSON definition, with a bounded cache of encoded words."""

    def __init__(self, definition: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = pa.array([], pa.large_binary())
        expected_ids = self._tokenizer.encode(
            VALIDATION_TEXT, add_special_tokens=False
        ).ids
        if self.encode(pa.array([VALIDATION_TEXT]))[0].tolist() != expected_ids:
            raise ValueError(
                "the tokenizer must encode the words of a text independently"
            )

    def _encode_new(self, words: pa.Array) -> list[pa.Array]:
        batches = []
        for start in range(0, len(words), BATCH_WORDS):
            texts = list(iter_strings(words.slice(start, BATCH_WORDS)))
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
            )
            batches.append(pack_lists(ids.values.to_numpy(), ids.offsets.to_numpy()))
        return batches

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, adding any misses. ``words`` must be distinct."""
        if len(self._words) > MAX_CACHED_WORDS:
            # Frequent words tend to be cached first, so evict the newer half.
            self._words, self._ids = (
                array[: len(array) // 2] for array in (self._words, self._ids)
            )
        query_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[query_indices] = np.arange(len(query_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(query_indices) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, *self._encode_new(words.take(misses))])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return cache_indices

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs, without special tokens, and the per-text offsets."""
        data, offsets = unpack_lists(texts)
        split_points = find_safe_split_points(data, offsets)
        words = pack_lists(data, split_points).dictionary_encode()
        cache_indices = self._places(words.dictionary)[: len(words.dictionary)]
        ids, word_offsets = unpack_lists(
            self._ids.take(cache_indices).take(words.indices), np.uint32
        )
        return ids, word_offsets[np.searchsorted(split_points, offsets)]


def get_worker_encoder(broadcast) -> CachingEncoder:
    """Return the encoder for a broadcast definition. Workers reuse it and its cache across tasks."""
    state = broadcast.value
    if "encoder" not in state:
        state["encoder"] = CachingEncoder(state["definition"])
    return state["encoder"]
