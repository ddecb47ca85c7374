"""Tests for incremental token counts against a full re-encoding of the edited texts."""

import os
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import raise_error, spark_partition_id
from tokenizers import Tokenizer, pre_tokenizers

from clumpwise.llm.kernels.encoder import CachingEncoder, get_worker_encoder
from clumpwise.llm.kernels.token_tree import LEAF_CHARS, edit_trees, plant_trees
from clumpwise.llm.token_counts import apply_edits, count_tokens
from clumpwise.llm.tokenizer import resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, prose
from tests.support.compare import assert_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
EDIT_SCHEMA = "doc_id bigint, edit_no int, position int, n_deleted int, inserted string"
SPACES = [" ", "  ", "\n", "\xa0", "\u2003", "\x1c", "\x85"]
FRAGMENTS = [*SPACES, "'s", "'", "é", "\u0301", "ΟΣ", "中。", "42", "😀"]
TEXTS = st.lists(st.sampled_from([*FRAGMENTS, prose(0, 40), prose(1, 120, "cc")])).map(
    "".join
)
EDIT = st.tuples(st.integers(-5, 3000), st.sampled_from([0, 1, 3, 700]), TEXTS)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    """Return a reference tokenizer and a stub broadcast variable holding its definition."""
    definition = (TOKENIZER_DIR / request.param).read_text()
    return Tokenizer.from_str(definition), SimpleNamespace(
        value={"definition": definition}
    )


def apply_edit(text, position, n_deleted, inserted):
    position = max(position, 0)
    return text[:position] + (inserted or "") + text[position + (n_deleted or 0) :]


@given(texts=st.lists(TEXTS, max_size=4))
@settings(max_examples=60, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    tokenizer, broadcast = tokenizers
    ids, offsets = get_worker_encoder(broadcast).encode(pa.array(texts, pa.string()))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert (
            ids[start:stop].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@given(text=TEXTS, batches=st.lists(st.lists(EDIT, max_size=6), max_size=3))
@settings(max_examples=60, deadline=None)
def test_incremental_counts_match_full_encoding_after_edits(tokenizers, text, batches):
    tokenizer, broadcast = tokenizers
    (state,) = plant_trees(broadcast, [pa.table({"doc_id": [1], "text": [text]})])
    for edits in [[], *batches]:
        columns = zip((None, None, text), *edits)
        data = dict(zip(("position", "n_deleted", "text"), map(list, columns)))
        data |= {
            "doc_id": [1] * (1 + len(edits)),
            "tree": state["tree"] + [None] * len(edits),
        }
        (state,) = edit_trees(
            broadcast, [pa.table(data | {"slice": [0] * (1 + len(edits))})]
        )
        for edit in edits:
            text = apply_edit(text, *edit)
        assert state["text"] == [text.encode()]
        assert state["n_tokens"] == [
            len(tokenizer.encode(text, add_special_tokens=False))
        ]


def test_rejects_tokenizer_that_does_not_encode_words_independently():
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    with pytest.raises(ValueError, match="independently"):
        CachingEncoder(tokenizer.to_str())


def test_edge_case_rows_and_edits(table, tiny_blocks):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    long_text = prose("long", 20_000)
    rows = [*EDGE_CASE_ROWS, (1, long_text), (2, prose(2, 200))]
    edits = [(1, 0, 70_000, 3, " new  words"), (9001, 0, 5, 5, "from nothing")]
    edits += [(9007, None, 0, None, "<"), (9007, 1, 0, 2, None), (9007, 1, 9, 0, "tie")]
    edits += [
        (9008, 0, -3, 4, "both "),
        *((2, n, n * 37 % 900, n % 3, "ab ") for n in range(400)),
    ]
    ignored_edits = [(None, 0, 0, 1, "x"), (9004, 0, None, 1, "x"), (555, 0, 0, 1, "x")]
    counts_df = count_tokens(table(rows), path)
    result_df = apply_edits(
        counts_df, table(ignored_edits + edits[::-1], EDIT_SCHEMA), path
    )

    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))
    expected = []
    for doc_id, text in rows:
        text = text or ""
        for edit in edits:
            text = apply_edit(text, *edit[2:]) if edit[0] == doc_id else text
        expected.append(
            (
                doc_id,
                text,
                len(tokenizer.encode(text, add_special_tokens=False)),
                doc_id == 2,
            )
        )
    is_heavily_reencoded = result_df["n_encoded"] > 3 * LEAF_CHARS
    assert_rows(
        result_df.select("doc_id", "text", "n_tokens", is_heavily_reencoded), expected
    )
    assert apply_edits(
        count_tokens(table([]), path), table(edits, EDIT_SCHEMA), path
    ).isEmpty()


@pytest.fixture
def separate_tasks(spark, tiny_blocks):
    """Disable AQE partition coalescing, which would merge these small shuffles into one task."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_skewed_key_is_split_across_partitions_and_fully_edited(table, separate_tasks):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = [(doc_id, prose(n % 2, 150)) for doc_id in (7, None) for n in range(300)] + [
        (8, "lone")
    ]
    edits_df = table(
        [(7, 0, 0, 0, "ab "), (7, 1, 1, 1, ""), (8, 0, 0, 0, "a ")], EDIT_SCHEMA
    )
    result = apply_edits(count_tokens(table(rows), path), edits_df, path)
    result = result.select(
        "doc_id", "text", spark_partition_id().alias("task")
    ).collect()
    expected = [(doc_id, f"a {text}" if doc_id else text) for doc_id, text in rows]
    assert Counter(row[:2] for row in result) == Counter(expected)
    assert max(Counter((row.doc_id, row.task) for row in result).values()) < 150


def test_sizing_from_source_keeps_token_counts_lazy(table):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    docs_df = table(EDGE_CASE_ROWS)
    failing_df = docs_df.withColumn(
        "text", raise_error("encoded too early").cast("string")
    )
    result_df = apply_edits(
        count_tokens(failing_df, path), table([], EDIT_SCHEMA), path, source=docs_df
    )
    with pytest.raises(Exception, match="encoded too early"):
        result_df.collect()
