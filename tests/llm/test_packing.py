"""Tests for sequence packing: plan size against the lower bound, and pack/unpack round trips."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clumpwise.llm.packing import pack_pieces, assemble_sequences, tokenize_and_split
from clumpwise.llm.patterns import best_fit_decreasing, plan_packing
from clumpwise.llm.tokenizer import resolve_tokenizer_path
from tests.llm.samples import build_corpus

TOKENIZER_FILE = "word_bpe_49k.json"


@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=40))
@settings(max_examples=25, deadline=None)
def test_plan_has_exactly_one_slot_per_piece(counts):
    histogram = np.array([0, *counts])
    slot_counts = np.zeros_like(histogram)
    for pattern, count in plan_packing(histogram).items():
        assert count > 0 and 0 < sum(pattern) <= len(counts)
        np.add.at(slot_counts, list(pattern), count)
    assert (slot_counts == histogram).all()


def test_pattern_packing_beats_best_fit_decreasing():
    histogram = np.bincount([44, 31, 25] * 600, minlength=101)
    assert (
        plan_packing(histogram).total(),
        best_fit_decreasing(histogram).total(),
    ) == (600, 650)


def test_long_tailed_corpus_packs_close_to_lower_bound():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 100_000).astype(int) % 2048 + 1
    assert (
        plan_packing(np.bincount(lengths, minlength=2049)).total()
        < 1.001 * lengths.sum() / 2048
    )


def test_sequences_unpack_to_original_pieces(table, tiny_blocks):
    rows, capacity = build_corpus(), 512
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, tuple(ids[n : n + capacity])) for n in range(0, len(ids), capacity)
        )

    packed_df = pack_pieces(
        tokenize_and_split(
            table(rows), resolve_tokenizer_path(TOKENIZER_FILE), capacity
        ),
        capacity,
    )
    sequences = assemble_sequences(packed_df).collect()
    unpacked = Counter()
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) <= capacity and row.offsets[0] == 0
        unpacked.update(zip(row.doc_ids, map(tuple, np.split(ids, row.offsets[1:]))))
    assert unpacked == expected
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))


def test_preserves_extra_columns_and_overwrites_output_columns(table):
    schema = "doc_id bigint, piece int, length int, offset string"
    pieces_df = table([(1, 0, 3, "x"), (None, None, 5, "y")], schema)
    packed_df = pack_pieces(pieces_df, capacity=8)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id"]
    assert {(row.length, row.offset, row.row) for row in packed_df.collect()} == {
        (5, 0, "row"),
        (3, 5, "row"),
    }
    with pytest.raises(ValueError, match="length from 1 to 4"):
        pack_pieces(pieces_df, capacity=4)


def test_empty_table(table):
    assert (
        pack_pieces(
            tokenize_and_split(table([]), resolve_tokenizer_path(TOKENIZER_FILE))
        ).collect()
        == []
    )
