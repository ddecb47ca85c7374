"""Tests for reporting and encoding operators against small, hand-computed examples."""

import math

from clumpwise.operators.agreement import build_contingency_table
from clumpwise.operators.casting import count_cast_failures
from clumpwise.operators.categories import count_by_hierarchy, rank_by_mean
from clumpwise.operators.encoder import CategoryEncoder
from clumpwise.operators.neighbors import find_neighbor_sets
from clumpwise.sources.tables import create_local_table
from tests.support.compare import assert_rows

PLAYS = [
    ("b", "x", 4.0),
    ("b", "y", 2.0),
    ("a", "x", 3.0),
    ("c", None, 9.0),
    ("c", "x", math.nan),
]
PLAY_SCHEMA = "artist string, album string, score double"
CLUSTERED_ROWS = [
    (1, 1, "core", 0.0, "x"),
    (2, 1, "border", 2.0, "y"),
    (3, -1, "noise", 9.0, "x"),
]
CLUSTERED_SCHEMA = "id bigint, cluster_id bigint, role string, x double, kind string"


def test_rank_by_mean_breaks_ties_by_name(spark):
    plays_df = create_local_table(spark, [*PLAYS, (None, "x", 99.0)], PLAY_SCHEMA)
    expected = [(1, "c", 1, 9.0), (2, "a", 1, 3.0), (3, "b", 2, 3.0)]
    assert_rows(rank_by_mean(plays_df, "artist", "score"), expected)
    assert_rows(rank_by_mean(plays_df, "artist", "score", top=2), expected[:2])


def test_count_by_hierarchy_computes_proportions_per_level(spark):
    result_df = count_by_hierarchy(
        create_local_table(spark, PLAYS, PLAY_SCHEMA), "artist", "album", ("top", "sub")
    )
    top_level_rows = [
        ("top", "a", None, 1, 0.2),
        ("top", "b", None, 2, 0.4),
        ("top", "c", None, 2, 0.4),
    ]
    assert_rows(
        result_df,
        top_level_rows + [("sub", *pair, 1, 0.25) for pair in ("ax", "bx", "by", "cx")],
    )


def test_count_cast_failures_reports_first_failing_line(spark):
    rows = [("f", 9, "1e3"), ("f", 8, "NA"), ("f", 7, None), ("f", 6, "0,3")]
    fields_df = create_local_table(
        spark, rows, "file_name string, line_id bigint, tempo string"
    )
    assert_rows(count_cast_failures(fields_df, ["tempo"]), [("f", "tempo", 1, 1, 2, 6)])


def test_saved_encoder_encodes_new_rows_without_refitting(spark, tiny_limits, tmp_path):
    values = ["b", "b", "", "B", None, *(f"rare {n}" for n in range(30))]
    train_df = create_local_table(
        spark, [(value, None) for value in values], "kind string, size int"
    )
    CategoryEncoder.fit(train_df, ["kind", "size"]).save(str(tmp_path))
    rows = [(1, "B", 7), (2, "new", None), *[(3, "b", None)] * 25]
    new_df = create_local_table(spark, rows, "id int, kind string, size int")
    expected = [(1, "kind", "known", 2, 33, [2]), (1, "size", "unseen", 0, 0, [])]
    expected += [(2, "kind", "unseen", 33, 33, []), (2, "size", "missing", 0, 0, [])]
    expected += [
        (3, "kind", "known", 0, 33, [0]),
        (3, "size", "missing", 0, 0, []),
    ] * 25
    assert_rows(
        CategoryEncoder.load(spark, str(tmp_path)).encode(new_df, ["id"]), expected
    )
