"""Test that a row duplicated across a third of a table neither skews blocks nor changes results."""

from clumpwise.llm import settings
from clumpwise.llm.blocks import TextBlocks
from clumpwise.llm.jaccard import jaccard_components
from clumpwise.llm.repeats import find_repeated_spans
from tests.llm import plain
from tests.llm.samples import apply_random_edits, prose
from tests.llm.test_repeats import expected_spans
from tests.support.compare import assert_rows

DUPLICATE_TEXT = prose("repeated", 100)
ROWS = [(n, prose(n, 100)) for n in range(60)] + [
    (60, apply_random_edits(DUPLICATE_TEXT, 0, 1)),
    (99, DUPLICATE_TEXT),
]
ROWS += [(70, DUPLICATE_TEXT), (None, DUPLICATE_TEXT)] * 100


def test_duplicate_rows_are_distributed_across_blocks(spark, table, tiny_blocks):
    def get_block_size(replies, block):
        yield {"n_rows": [block.num_rows], "n_bytes": [block["text"].nbytes]}

    blocks = TextBlocks(table(ROWS).select("doc_id", "text"))
    empty_replies = table([], "block int").select("block")
    sizes = blocks.with_replies(
        empty_replies, get_block_size, "n_rows int, n_bytes int"
    ).toPandas()
    assert sizes.n_rows.sum() == len(ROWS)
    assert (
        sizes.n_bytes.max()
        < 2 * settings.BLOCK_BYTES.get(spark)
        < 100 * len(DUPLICATE_TEXT)
    )


def test_duplicate_rows_are_linked_across_blocks(table, tiny_blocks):
    assert_rows(jaccard_components(table(ROWS)), plain.jaccard_rows(ROWS, 5, 80))


def test_duplicate_rows_across_blocks_do_not_mark_each_other_as_repeated(
    table, tiny_blocks
):
    assert_rows(find_repeated_spans(table(ROWS)), expected_spans(ROWS, 50))
