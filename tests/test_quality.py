"""Test cluster quality scores and label agreement metrics."""

import numpy as np
import pytest

from clumpwise.operators.agreement import compute_label_agreement
from clumpwise.sources.tables import create_local_table
from tests.support.compare import assert_rows
from tests.support.shapes import shape

# Each case holds positions, labels, and hand-computed Calinski-Harabasz, Davies-Bouldin and silhouette scores.
HAND_COMPUTED_CASES = {
    "two pairs": ([0, 2, 10, 12], [0, 0, 2, 2], (50.0, 0.2, 0.797980)),
    "and a lone point": (
        [0, 2, 10, 12, 30],
        [0, 0, 2, 2, -1],
        (140.2, 0.150877, 0.638384),
    ),
    "no spread": ([0.1, 0.1, 0.1, 0.7, 0.7, 0.7], [0, 0, 0, 1, 1, 1], (1.0, 0.0, 1.0)),
    "all in one spot": ([0.1, 0.1, 0.1, 0.1], [0, 0, 1, 1], (1.0, 0.0, 0.0)),
    "same centroid": ([-1, 1, -3, 3], [0, 0, 1, 1], (0.0, 0.0, -1 / 12)),
    "one group": ([0, 1, 2], [5, 5, 5], (None, None, None)),
    "a group each": ([0, 1, 2], [0, 1, 2], (None, None, None)),
}


def test_label_agreement(spark):
    rows = [
        (0, "x", "p", "u", None),
        (0, "x", "q", "u", None),
        (5, "y", "p", "u", None),
        (5, "y", "q", "u", "only"),
        (-1, "x", "p", "v", "noise"),
    ]
    label_cols = ["same", "crossed", "constant", "sparse"]
    clustered_df = create_local_table(
        spark, rows, "cluster_id long," + " string,".join(label_cols) + " string"
    )
    expected = [
        ("same", 4, 1.0, 1.0),
        ("crossed", 4, 0.5, -0.5),
        ("constant", 4, 1.0, 0.0),
        ("sparse", 1, None, None),
    ]
    assert_rows(compute_label_agreement(clustered_df, label_cols), expected)
