"""Tests for the hidden Markov model against brute-force path sums and unigram counts."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from clumpwise.llm.kernels.markov import PackedSequences, HiddenMarkovModel
from clumpwise.llm.kernels.ragged import lengths_to_offsets
from clumpwise.llm.kernels.words import hash_words
from clumpwise.llm.likelihood import score_likelihood
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, SYLLABLES, prose
from tests.support.compare import assert_rows

SEQUENCES = [[2], [0, 1, 3, 3, 2], [1, 1], [3, 0, 2, 1, 0]]
ROWS = [
    (3 * n + k, prose(n, 150, lang))
    for n in range(60)
    for k, lang in enumerate(SYLLABLES)
]
FRAGMENTS = st.lists(
    st.sampled_from(["a", "A", "É", "é", "\0", " ", "\n", "\x0b", "abcdefgh"])
)


@given(st.lists(st.none() | FRAGMENTS.map("".join)))
@settings(max_examples=100, deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(texts, pa.string()))
    words = [word for text in texts for word in plain.tokenize(text)]
    assert np.diff(offsets).tolist() == [len(plain.tokenize(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_forward_backward_matches_sum_over_all_paths():
    dirichlet = np.random.default_rng(1).dirichlet
    model = HiddenMarkovModel(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )
    counts, likelihoods = np.zeros((1 + 3 + 4, 3)), []
    for symbols in SEQUENCES:
        sequence_counts = np.zeros_like(counts)
        for path in product(range(3), repeat=len(symbols)):
            cells = [(0, path[0]), *((1 + a, b) for a, b in pairwise(path))]
            cells += [(4 + symbol, state) for symbol, state in zip(symbols, path)]
            path_prob = math.prod(
                np.vstack(list(vars(model).values()))[cell] for cell in cells
            )
            np.add.at(sequence_counts, tuple(zip(*cells)), path_prob)
        likelihoods.append(sequence_counts[0].sum())
        counts += sequence_counts / likelihoods[-1]

    symbols, offsets = np.concatenate(SEQUENCES), lengths_to_offsets(
        list(map(len, SEQUENCES))
    )
    layout = PackedSequences(offsets)
    token_probs = model.forward(layout.arrange(symbols), layout)[layout.places]
    np.testing.assert_allclose(
        np.multiply.reduceat(token_probs, offsets[:-1]), likelihoods
    )
    np.testing.assert_allclose(model.expected_counts(symbols, offsets), counts)


def test_single_state_scores_match_unigram_model(table, tiny_blocks):
    rows = [*ROWS[:40], *EDGE_CASE_ROWS, (7000, "never seen before")]
    held_out = [doc_id is not None and doc_id % 7 == 0 for doc_id, _ in rows]
    tokenized = [[*plain.tokenize(text), None] for _, text in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total() + len(counts) + 1
    expected = []
    for (doc_id, _), tokens, is_held_out in zip(rows, tokenized, held_out):
        base_score = sum(math.log10((counts[token] + 1) / total) for token in tokens)
        n_known = sum(token in counts for token in tokens)
        expected.append(
            (
                doc_id,
                is_held_out,
                len(tokens),
                n_known,
                counts.total(),
                base_score,
                True,
            )
        )

    scored_df = score_likelihood(
        table(rows), col("doc_id") % 7 == 0, n_states=1, n_passes=1
    )
    assert_rows(
        scored_df.withColumn("score", expr("abs(score / base_score - 1) < 1e-5")),
        expected,
    )


def test_hmm_beats_unigrams_and_penalizes_interleaved_languages(table):
    word_lists = [prose("unseen", 60, lang).split() for lang in SYLLABLES]
    concatenated = " ".join(word for words in word_lists for word in words)
    interleaved = " ".join(word for words in zip(*word_lists) for word in words)
    docs_df = table([*ROWS, (1000, concatenated), (1001, interleaved)])
    scored = {
        row.doc_id: row
        for row in score_likelihood(docs_df, col("doc_id") >= 150).collect()
    }
    assert all(
        row.score > row.base_score for doc_id, row in scored.items() if doc_id != 1001
    )
    assert math.isclose(scored[1000].base_score, scored[1001].base_score)
    assert scored[1001].score < scored[1000].score - 50


def test_empty_training_set(table):
    assert score_likelihood(table([]), lit(False), n_passes=1).collect() == []
    scored_df = score_likelihood(table([(1, "a b")]), lit(True), n_passes=1)
    assert_rows(scored_df, [(1, True, 3, 0, 0, 0.0, 0.0)])
