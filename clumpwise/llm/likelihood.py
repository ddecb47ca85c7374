"""Score texts by their exact likelihood under a hidden Markov model of the corpus.

A state emits a word in two steps: first the word's hashed *symbol*, then one of the words with
that symbol, weighted by its exact corpus count. This keeps the trained, broadcast model at a fixed
size, while the vocabulary is unbounded and stays distributed. With one state, the model reduces to
a unigram model with add-one smoothing.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from clumpwise.llm.blocks import (
    TextBlocks,
    repartition_round_robin,
    map_partitions_with_kernel,
)
from clumpwise.llm.kernels import markov
from clumpwise.llm.kernels.markov import N_SYMBOLS, HiddenMarkovModel, WordModel
from clumpwise.llm.kernels.tally import total_counts
from clumpwise.operators.tasks import map_groups

SCORE_SCHEMA = """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,
    train_tokens bigint, base_score double, score double"""
# An initial state duration of about 50 tokens helps states quickly specialize by language and topic.
INITIAL_SELF_TRANSITION_PROB = 0.98


def _normalize_counts(counts: np.ndarray, axis: int) -> np.ndarray:
    return counts / np.maximum(
        counts.sum(axis=axis, keepdims=True), np.finfo(float).tiny
    )


def _init_random_model(n_states: int) -> HiddenMarkovModel:
    emissions = np.random.default_rng(0).lognormal(size=(N_SYMBOLS, n_states))
    transitions = (
        INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
        + (1 - INITIAL_SELF_TRANSITION_PROB) / n_states
    )
    return HiddenMarkovModel(
        np.full(n_states, 1 / n_states), transitions, _normalize_counts(emissions, 0)
    )


def _sum_partial_matrices(partials_df: DataFrame, n_rows: int) -> np.ndarray:
    """Sum partial matrices whose first column is the row index. Only the sum is collected."""
    key, *columns = partials_df.columns
    row_indices, *totals = partials_df.groupBy(key).sum(*columns).toArrow().columns
    matrix = np.zeros((n_rows, len(columns)))
    matrix[row_indices.to_numpy()] = np.stack(
        [total.to_numpy() for total in totals], axis=1
    )
    return matrix


def _count_symbols(texts: DataFrame, n_buckets: int) -> np.ndarray:
    """Return the total and distinct token counts for each symbol."""
    token_schema = "bucket int, keys binary, counts binary"
    tokens_df = map_partitions_with_kernel(
        texts, partial(markov.list_tokens, n_buckets), token_schema
    )
    symbol_schema = "symbol int, n_tokens bigint, n_types bigint"
    partials_df = map_groups(
        repartition_round_robin(tokens_df, "bucket", n_buckets),
        ["bucket"],
        markov.count_symbols,
        symbol_schema,
    )
    return _sum_partial_matrices(partials_df.drop("bucket"), N_SYMBOLS)


def _compute_expected_counts(
    texts: DataFrame, model: HiddenMarkovModel, segment_length: int
) -> list[np.ndarray]:
    """Run the E-step: sum the expected start, transition and emission counts over all partitions."""
    n_states = len(model.initial)
    schema = ", ".join(["row int", *(f"state{k} double" for k in range(n_states))])
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)
    kernel = markov.count_expectations
    partials_df = map_partitions_with_kernel(
        texts,
        lambda tables: kernel(broadcast_model.value, segment_length, tables),
        schema,
    )
    return np.split(
        _sum_partial_matrices(partials_df, 1 + n_states + N_SYMBOLS), [1, 1 + n_states]
    )


def fit_word_model(
    texts: DataFrame, n_buckets: int, n_states: int, n_passes: int, segment_length: int
) -> WordModel:
    """Run Baum-Welch on all of ``text``, counting the vocabulary in ``n_buckets`` partitions."""
    if min(n_states, n_passes, segment_length) < 1:
        raise ValueError("states, passes and the segment must each be at least 1")
    n_tokens, n_types = _count_symbols(texts, n_buckets).T
    model = _init_random_model(n_states)
    for _ in range(n_passes):
        starts, transitions, emissions = _compute_expected_counts(
            texts, model, segment_length
        )
        # Add-one smoothing: split one pseudocount per distinct word across states by occupancy.
        smoothed = emissions + np.outer(
            n_types, _normalize_counts(emissions.sum(axis=0) + 1, 0)
        )
        model = HiddenMarkovModel(
            _normalize_counts(starts[0] + 1, 0),
            _normalize_counts(transitions + 1, 1),
            _normalize_counts(smoothed, 0),
        )
    return WordModel(model, n_tokens + n_types, int(n_tokens.sum()))


def score_likelihood(
    docs: DataFrame,
    held_out: Column,
    n_states: int = 8,
    n_passes: int = 4,
    segment_length: int = 512,
) -> DataFrame:
    """Train on all rows where ``held_out`` is not true, then score every row.

    Texts are split on ASCII whitespace, ASCII letters are lowercased, and an end-of-text token is
    appended; null is treated as empty. Training reads every token but restarts the chain every
    ``segment_length`` tokens; scoring never restarts it. Duplicate rows are each counted, and other
    columns are ignored. Returns ``doc_id``, ``held_out`` and:

    ``n_tokens``, ``n_known``  the text's token count, and how many of its tokens occur in training
    ``train_tokens``           the total number of training tokens
    ``base_score``, ``score``  log10 of the text's probability under add-one unigrams and under the
                               Markov model; both are 0 if there is no training data
    """
    held_out = held_out.eqNullSafe(True).alias("held_out")
    flagged_df = docs.select(col("doc_id").cast("bigint"), "text", held_out)
    blocks = TextBlocks(flagged_df)
    train_df = flagged_df.filter("NOT held_out").select("text")
    model = fit_word_model(train_df, blocks.count, n_states, n_passes, segment_length)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    sum_counts = partial(total_counts, np.uint64, np.int64)
    counts = blocks.ask(markov.count_tokens, "keys binary, counts binary", sum_counts)
    return blocks.with_replies(
        counts, lambda *tables: broadcast_model.value.score(*tables), SCORE_SCHEMA
    )
