"""Test benchmark contamination detection against a brute-force n-gram search."""

from clumpwise.llm import contamination
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, apply_random_edits, prose
from tests.support.compare import assert_rows

ITEM_SCHEMA = "item_id bigint, text string"
PASSAGE = prose("item", 40, "bb")
BENCHMARK_ITEMS = [
    (10, PASSAGE),
    (9, f"{prose('lead', 5)} {PASSAGE[:200]}"),
    (3, "Short, odd item"),
    (3, "LONE"),
    (None, "item without id"),
    (4, None),
    (5, " ?! "),
    (6, "é 42"),
]
ROWS = [
    (1, f"{prose(1, 30)} {PASSAGE.replace(' ', ', ').title()} {prose(2, 30)}"),
    (2, apply_random_edits(PASSAGE, 0, 1)),
    (3, " ".join(PASSAGE.split()[:12])),
    (4, f"{prose(4, 57)} short-ODD_item"),
    (5, f"{prose(5, 58)} short odd item"),
    (6, "an item without id, É 42, é 420 and (é:42) short odd"),
    *((100 + n, PASSAGE) for n in range(30)),
    *EDGE_CASE_ROWS,
]


def test_matches_brute_force_despite_hash_collisions(table, tiny_limits, monkeypatch):
    monkeypatch.setattr(contamination, "SET_ROWS", 2)
    expected = list(plain.compute_contamination_rows(ROWS, BENCHMARK_ITEMS, 13))
    assert [row[-1] for row in expected[1:5]] == [True, False, True, False]
    assert_rows(
        contamination.find_contamination(
            table(ROWS), table(BENCHMARK_ITEMS, ITEM_SCHEMA)
        ),
        expected,
    )


def test_drops_contaminated_rows_and_preserves_clean_rows(table):
    docs = table(ROWS)
    reports = plain.compute_contamination_rows(ROWS, BENCHMARK_ITEMS, 13)
    clean_rows = [
        (*row, *docs.columns[2:])
        for row, report in zip(ROWS, reports)
        if not report[-1]
    ]
    assert_rows(
        contamination.drop_contaminated(docs, table(BENCHMARK_ITEMS, ITEM_SCHEMA)),
        clean_rows,
    )


def test_removes_benchmark_spans_from_original_text(table):
    expected_by_input = {
        "> Keep This, short odd ITEM; and this. Lone": "> Keep This, and this. ",
        "lone": "",
        "Nothing here!": "Nothing here!",
        "": "",
        None: None,
    }
    docs = table(enumerate(expected_by_input))
    result_df = contamination.remove_benchmark_spans(
        docs, table(BENCHMARK_ITEMS, ITEM_SCHEMA)
    )
    assert_rows(
        result_df,
        [(*row, *docs.columns[2:]) for row in enumerate(expected_by_input.values())],
    )


def test_empty_tables(table):
    assert (
        contamination.find_contamination(
            table([]), table(BENCHMARK_ITEMS, ITEM_SCHEMA)
        ).collect()
        == []
    )
    result_df = contamination.find_contamination(
        table([(1, "lone")]), table([], ITEM_SCHEMA)
    )
    assert_rows(result_df, [(1, 1, 0, [], [], False)])
