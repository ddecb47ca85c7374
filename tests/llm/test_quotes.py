"""Tests for quotation linking against hand-computed results. All messages are synthetic."""

import random

from clumpwise.llm.quotes import link_quotations, build_transcripts
from tests.llm.samples import prose
from tests.support.compare import assert_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CODE_BLOCK_MESSAGE = "Try:\n```\n>>> 1 + 1\n```"
THREAD = [
    "Shall we meet on Monday?\nOr is Friday better?",
    "Ann wrote:\n> Shall we meet\n> on Monday? Or is\n> Friday better?\n\nMonday suits me.",
    "> or is FRIDAY better\r\nNot for me.",
    "> > Shall we meet on Monday?\n>\n> Monday suits me.\nThen Monday.\n> Nobody said this.\nBye.",
    CODE_BLOCK_MESSAGE,
    "> A lost message.\n>> Not for me.\nA pity.",
    "> Said only later.",
    "Said only later.",
]


def test_sorts_thread_in_reply_order_and_strips_quotations(table):
    rows = [(1, turn, "user", text) for turn, text in enumerate(THREAD)]
    rows += [(2, 0, "user", "> Monday suits me.\nA quotation from elsewhere.")]
    rows += [
        (None, 5, None, None),
        (None, None, "user", " "),
        (None, 7, "assistant", ""),
    ] * 2
    rows += [
        (3, 0, "user", prose(0, 20_000)),
        (3, 1, "user", f"{'>' * 3000} {prose(0, 20_000)}"),
    ]
    linked_df = link_quotations(table(rows, SCHEMA))
    expected = [
        (1, 0, 0, "user", THREAD[0], None, 0, []),
        (1, 1, 1, "user", "Monday suits me.", 0, 1, [(1, 0)]),
        (1, 2, 3, "user", "Then Monday.\nBye.", 1, 2, [(1, 1), (2, 0)]),
        (1, 3, 4, "user", CODE_BLOCK_MESSAGE, 3, 0, []),
        (1, 4, 2, "user", "Not for me.", 0, 1, [(1, 0)]),
        (1, 5, 5, "user", "A pity.", 2, 2, [(2, 2)]),
        (1, 6, 6, "user", "", 5, 1, []),
        (1, 7, 7, "user", "Said only later.", 6, 0, []),
        (2, 0, 0, "user", "A quotation from elsewhere.", None, 1, []),
        (3, 0, 0, "user", prose(0, 20_000), None, 0, []),
        (3, 1, 1, "user", "", 0, 3000, [(3000, 0)]),
    ]
    expected += 2 * [
        (None, 0, 5, None, None, None, 0, []),
        (None, 1, 7, "assistant", "", 5, 0, []),
        (None, 2, None, "user", " ", 7, 0, []),
    ]
    assert_rows(linked_df, expected)
    transcripts_df = build_transcripts(
        linked_df.filter("conv_id IS NULL"), max_messages=2
    )
    first_chunk = "<|im_start|>unknown\n<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert_rows(
        transcripts_df,
        [(None, 0, 2, first_chunk), (None, 1, 1, "<|im_start|>user\n <|im_end|>\n")],
    )


def test_large_tree_with_heavily_quoted_root_is_ordered_depth_first(table, tiny_limits):
    rng = random.Random(0)
    parents = {
        turn: rng.choice([0, turn - 1, rng.randrange(turn)]) for turn in range(1, 100)
    }
    rows = [
        (1, turn, "user", f"> Point {parent}.\nPoint {turn}.")
        for turn, parent in parents.items()
    ]
    rows += [
        (1, 0, "user", "Point 0."),
        (2, 0, "user", "A tie."),
        (2, 0, "user", "Another."),
    ]

    def walk(turn):
        yield turn
        for child in (child for child, parent in parents.items() if parent == turn):
            yield from walk(child)

    expected = [
        (1, position, turn, parents.get(turn)) for position, turn in enumerate(walk(0))
    ]
    linked_df = link_quotations(table(rows, SCHEMA)).select(
        "conv_id", "position", "turn", "reply_to"
    )
    assert_rows(linked_df, [*expected, (2, 0, 0, None), (2, 1, 0, 0)])


def test_empty_table(table):
    assert build_transcripts(link_quotations(table([], SCHEMA))).collect() == []
