"""The scaled forward-backward algorithm (Rabiner, 1989), vectorized over batches of sequences."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from clumpwise.kernels.arrow import Columns
from clumpwise.llm.kernels.ragged import (
    lengths_to_offsets,
    run_start_mask,
    parent_indices,
    concat_ranges,
    segment_sums,
    unpack_lists,
)
from clumpwise.llm.kernels.tally import merge_lookup_responses, build_lookup_requests
from clumpwise.llm.kernels.words import hash_words

END_SYMBOL = 0
# Symbol 0 is reserved for end-of-text; words are hashed to the remaining symbols.
N_SYMBOLS = 2**16


def tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes followed by ``END_SYMBOL``, and the per-text offsets."""
    word_hashes, offsets = hash_words(texts)
    return np.insert(word_hashes, offsets[1:], END_SYMBOL), offsets + np.arange(
        len(offsets)
    )


def hashes_to_symbols(hashes: np.ndarray) -> np.ndarray:
    """Map each token hash to its emission symbol."""
    return (hashes % np.uint64(N_SYMBOLS - 1) + (hashes != END_SYMBOL)).view(np.int64)


class PackedSequences:
    """A time-major layout of sequences, longest first, so each time step is a contiguous slice."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        step_offsets = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        self.steps = list(pairwise(step_offsets.tolist()))
        self.places = step_offsets[
            concat_ranges(np.zeros_like(lengths), lengths)
        ] + np.repeat(rank, lengths)

    def arrange(self, values: np.ndarray) -> np.ndarray:
        """Reorder sequence-major values into the time-major positions given by ``places``."""
        packed = np.empty_like(values)
        packed[self.places] = values
        return packed


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by its initial state, transition and emission probabilities."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def forward(
        self, symbols: np.ndarray, layout: PackedSequences, posteriors=None
    ) -> np.ndarray:
        """Return P(symbol | prefix) per symbol; write filtered state ``posteriors`` if given."""
        scales = np.empty(len(symbols), self.emissions.dtype)
        predicted = self.initial[None]
        ones = np.ones_like(self.initial)
        for start, stop in layout.steps:
            joint = self.emissions.take(symbols[start:stop], 0)
            joint *= predicted[: stop - start]
            scales[start:stop] = total = joint.dot(ones)
            joint /= total[:, None]
            if posteriors is not None:
                posteriors[start:stop] = joint
            predicted = joint.dot(self.transitions)
        return scales

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Baum-Welch initial, transition and emission counts, one column per state."""
        layout = PackedSequences(offsets)
        symbols = layout.arrange(symbols)
        posteriors = np.empty((len(symbols), len(self.initial)), self.emissions.dtype)
        scales = self.forward(symbols, layout, posteriors)
        transition_weights = np.zeros(self.transitions.shape)
        next_message = posteriors[:0]
        for start, stop in reversed(layout.steps):
            step_posteriors = posteriors[start:stop]
            transition_weights += step_posteriors[: len(next_message)].T @ next_message
            backward = np.ones_like(step_posteriors)
            backward[: len(next_message)] = next_message @ self.transitions.T
            step_posteriors *= backward
            next_message = backward * self.emissions.take(symbols[start:stop], 0)
            next_message /= scales[start:stop, None]
        emission_counts = [
            np.bincount(symbols, weights, len(self.emissions))
            for weights in posteriors.T
        ]
        initial_counts = posteriors[: len(offsets) - 1].sum(axis=0, dtype=float)
        return np.vstack(
            [
                initial_counts,
                transition_weights * self.transitions,
                np.stack(emission_counts, axis=1),
            ]
        )


def count_expectations(
    model: HiddenMarkovModel, segment: int, tables: Iterator[pa.Table]
) -> Iterator[Columns]:
    """Sum the expected counts over a partition and emit the nonzero rows, indexed by ``row``."""
    model = HiddenMarkovModel(
        *(param.astype(np.float32) for param in vars(model).values())
    )
    n_states = len(model.initial)
    counts = np.zeros((1 + n_states + N_SYMBOLS, n_states))
    for table in tables:
        hashes, offsets = tokens(table["text"])
        n_segments = -(-np.diff(offsets) // segment)
        relative_starts = segment * concat_ranges(np.zeros_like(n_segments), n_segments)
        segment_offsets = np.append(
            np.repeat(offsets[:-1], n_segments) + relative_starts, len(hashes)
        )
        counts += model.expected_counts(hashes_to_symbols(hashes), segment_offsets)
    rows = np.flatnonzero(counts.any(axis=1))
    yield {"row": rows, **{f"state{k}": counts[rows, k] for k in range(n_states)}}


def list_tokens(n_buckets: int, tables: Iterator[pa.Table]) -> Iterator[Columns]:
    """Emit each table's distinct tokens and their counts, grouped by hash bucket."""
    for table in tables:
        unique_hashes, counts = np.unique(tokens(table["text"])[0], return_counts=True)
        yield build_lookup_requests(
            unique_hashes, n_buckets, keys=unique_hashes, counts=counts
        )


def count_symbols(bucket: pa.Table) -> Iterator[Columns]:
    """Count the total and distinct tokens per ``symbol`` in a bucket."""
    hashes, _ = unpack_lists(bucket["keys"], np.uint64)
    n_tokens = np.bincount(
        hashes_to_symbols(hashes), unpack_lists(bucket["counts"], np.int64)[0]
    )
    hashes = np.sort(hashes)
    symbol, n_types = np.unique(
        hashes_to_symbols(hashes[run_start_mask(hashes)]), return_counts=True
    )
    yield {"symbol": symbol, "n_tokens": n_tokens[symbol], "n_types": n_types}


def count_tokens(n_buckets: int, block: pa.Table) -> Iterator[Columns]:
    """Emit lookup requests for a block's tokens, with their counts in its training texts."""
    hashes, offsets = tokens(block["text"])
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    is_train = np.repeat(~block["held_out"].to_numpy(), np.diff(offsets))
    counts = np.bincount(inverse[is_train], minlength=len(unique_hashes))
    yield build_lookup_requests(
        unique_hashes, n_buckets, keys=unique_hashes, counts=counts
    )


@dataclass(frozen=True)
class WordModel:
    """An HMM over symbols, with add-one smoothed counts for the words that share a symbol.

    ``mass`` holds, per symbol, the sum of count + 1 over its words. One extra unit of mass is
    reserved for out-of-vocabulary words, which all states emit with the same probability.
    """

    states: HiddenMarkovModel
    mass: np.ndarray
    n_tokens: int

    def score(self, replies: pa.Table, block: pa.Table) -> Iterator[Columns]:
        """Compute each full text's exact log10 probability under this model and a unigram model."""
        hashes, offsets = tokens(block["text"])
        counts = merge_lookup_responses(replies, np.int64)[
            np.unique(hashes, return_inverse=True)[1]
        ]
        mass = np.append(self.mass, 1)
        total_mass = self.mass.sum() + 1
        symbols = np.where(counts > 0, hashes_to_symbols(hashes), N_SYMBOLS)
        oov_probs = np.full_like(self.states.initial, 1 / total_mass)
        emissions = np.vstack([self.states.emissions * (1 - oov_probs), oov_probs])
        hmm = HiddenMarkovModel(self.states.initial, self.states.transitions, emissions)

        layout = PackedSequences(offsets)
        rows = parent_indices(offsets)
        symbol_probs = hmm.forward(layout.arrange(symbols), layout)[layout.places]
        yield {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums(counts > 0, offsets),
            "train_tokens": np.full(block.num_rows, self.n_tokens),
            "base_score": np.bincount(rows, np.log10((counts + 1) / total_mass)),
            "score": np.bincount(
                rows, np.log10(symbol_probs * (counts + 1) / mass[symbols])
            ),
        }
