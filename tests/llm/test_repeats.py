"""Tests for suffix arrays and substring deduplication against brute-force references."""

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clumpwise.llm.kernels.suffixes import build_lcp_array, build_suffix_array
from clumpwise.llm.repeats import remove_repeated_spans, find_repeated_spans
from tests.llm import plain
from tests.llm.samples import build_corpus, prose
from tests.support.compare import assert_rows

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"a" * 20]), min_size=1
)


@given(REPETITIVE_CHUNKS.map(b"".join), st.integers(2, 70))
@settings(max_examples=150, deadline=None)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def expected_spans(rows, width):
    for (doc_id, _), (data, repeat_mask) in zip(
        rows, plain.find_repeated_bytes(rows, width)
    ):
        yield doc_id, len(data), plain.find_true_runs(repeat_mask), data[
            ~repeat_mask
        ].tobytes()


@pytest.mark.parametrize("width", [50, 9])
def test_spans_match_brute_force_with_multiple_shards_and_skew(
    table, tiny_blocks, width
):
    long_text = prose("long", 2_000)
    rows = [
        *build_corpus(),
        (9200, long_text),
        (9201, f"x {long_text[700:]}"),
        (9202, "and round " + "x" * 90),
    ]
    assert_rows(find_repeated_spans(table(rows), width), expected_spans(rows, width))


def test_spans_match_brute_force_with_single_shard(table):
    assert_rows(
        find_repeated_spans(table(build_corpus())), expected_spans(build_corpus(), 50)
    )


def test_removal_preserves_utf8_boundaries_and_extra_columns(table):
    # In UTF-8, "é" and "è" share their first byte, and "é" and "©" share their last.
    rows = [
        (1, "é12345é"),
        (2, "a©12345èb"),
        (3, "12345"),
        (4, "1234"),
        (5, None),
        (6, ""),
    ]
    docs_df = table([*rows, (7, "abcdeabcde")])
    expected = [(1, "é12345é"), (2, "ab"), *rows[3:], (7, "abcdeabcde")]
    assert_rows(
        remove_repeated_spans(docs_df, width=5),
        [(*row, *docs_df.columns[2:]) for row in expected],
    )


def test_tables_without_repeats(table):
    assert find_repeated_spans(table([])).collect() == []
    rows = [(1, prose(1, 30)), (2, "short")]
    assert_rows(find_repeated_spans(table(rows)), expected_spans(rows, 50))
