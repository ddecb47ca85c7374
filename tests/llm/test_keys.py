"""Test that results are joined back to duplicate rows without skewing a single task."""

import pytest
from pyspark.sql.functions import spark_partition_id

from clumpwise.llm.contamination import find_contamination
from clumpwise.llm.jaccard import drop_near_duplicates
from clumpwise.llm.quotes import link_quotations
from clumpwise.llm.repeats import find_repeated_spans
from clumpwise.sources.scratch import checkpoint
from tests.llm import plain
from tests.llm.samples import prose
from tests.llm.test_contamination import ITEM_SCHEMA
from tests.llm.test_repeats import expected_spans
from tests.support.compare import assert_rows

N_REPEATS = 100
DUPLICATE_TEXT = prose("repeated", 30)
ROWS = [(n, prose(n, 30)) for n in range(20)] + [(20, DUPLICATE_TEXT)]
ROWS += [(70, DUPLICATE_TEXT), (None, None)] * N_REPEATS
SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(autouse=True)
def shuffled_joins(spark, tiny_limits):
    """Disable AQE and automatic broadcast joins, which would hide key skew on small inputs."""
    for key, value in SHUFFLE_JOIN_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in SHUFFLE_JOIN_CONF:
        spark.conf.unset(key)


def assert_rows_without_skew(df, expected):
    checkpointed_df = checkpoint(df)
    assert_rows(checkpointed_df, expected)
    assert (
        max(
            n
            for _, n in checkpointed_df.groupBy(spark_partition_id()).count().collect()
        )
        < N_REPEATS
    )


def test_find_repeated_spans_avoids_skew(table):
    assert_rows_without_skew(
        find_repeated_spans(table(ROWS).repartition(4)), expected_spans(ROWS, 50)
    )


def test_find_contamination_avoids_skew(table):
    items = [(1, DUPLICATE_TEXT)]
    result_df = find_contamination(
        table(ROWS).repartition(4), table(items, ITEM_SCHEMA)
    )
    assert_rows_without_skew(
        result_df, list(plain.compute_contamination_rows(ROWS, items, 13))
    )


def test_link_quotations_avoids_skew(table):
    # These chat turns are synthetic test data.
    rows = [(1, turn, "user", f"note {turn}") for turn in range(3)]
    rows += [(conv_id, 0, "user", "hello") for conv_id in range(2, 14)]
    rows += [(1, 3, "user", "> note 0\nagreed")] * N_REPEATS
    messages = table(
        rows, "conv_id bigint, turn int, role string, text string"
    ).repartition(4)
    expected = [(1, 0, "note 0"), (1, 1, "note 1"), (1, 2, "note 2")]
    expected += [(conv_id, 0, "hello") for conv_id in range(2, 14)] + [
        (1, 3, "agreed")
    ] * N_REPEATS
    assert_rows_without_skew(
        link_quotations(messages).select("conv_id", "position", "text"), expected
    )


def test_retained_rows_are_partially_deduplicated_before_shuffle(table, capsys):
    deduplicated_df = drop_near_duplicates(table(ROWS).repartition(4))
    assert_rows(deduplicated_df.select("doc_id", "text"), [*ROWS[:21], (None, None)])
    deduplicated_df.explain()
    downstream_plan, upstream_plan = capsys.readouterr().out.split(
        "row_number(), 1, Partial"
    )
    assert "Exchange" in downstream_plan and "BroadcastHashJoin" in upstream_plan
