"""Test profiles, ranks and correlations on small tables with missing values, ties and constants."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from clumpwise.operators import correlation
from clumpwise.operators.joins import join_summary
from clumpwise.operators.ranking import with_row_number, with_running_totals
from tests.support.compare import assert_rows


@pytest.fixture
def many_ranges(spark):
    """Disable partition coalescing so that small sorts span all shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_numbers_and_running_totals_span_range_partitions(spark, many_ranges):
    rng = np.random.default_rng(0)
    groups = rng.choice(["hot", "hot", "hot", "b", None], 500)
    pdf = pd.DataFrame(
        {"g": groups, "key": rng.permutation(500), "n": rng.integers(9, size=500)}
    )
    df = spark.createDataFrame(pdf)
    pdf = pdf.sort_values("key", ascending=False)
    grouped = pdf.groupby("g", dropna=False).n

    numbered_df = with_row_number(df, "place", [desc("key")], ["g"])
    assert_rows(numbered_df.select("key", "place"), zip(pdf.key, grouped.cumcount()))
    totals_df = with_running_totals(df, ["n"], [desc("key")], ["g"])
    expected = zip(pdf.key, grouped.cumsum() - pdf.n, grouped.transform("sum"))
    assert_rows(totals_df.select("key", "n_before", "n_total"), expected)


def test_hot_key_is_joined_without_a_shuffle(spark, tiny_limits):
    df = spark.range(300).withColumn("key", expr("if(id < 100, 0, id)"))
    joined_df = join_summary(df, df.groupBy("key").count(), ["key"], "count")
    assert_rows(joined_df, [(0, i, 100) if i < 100 else (i, i, 1) for i in range(300)])
    hot_key_partitions = (
        joined_df.select("key", spark_partition_id()).where("key = 0").distinct()
    )
    assert hot_key_partitions.count() > 1


@pytest.fixture(scope="module")
def measures():
    """Return skewed, tied and constant measures; ``narrow`` is non-null only for a small range of ``x``."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=4000)
    return pd.DataFrame(
        {
            "x": x,
            "skewed": np.where(
                rng.random(4000) < 0.3, np.nan, np.exp(x + rng.normal(size=4000))
            ),
            "tied": (x + rng.normal(size=4000) > 2).astype(float),
            "narrow": np.where(
                np.abs(x) < 0.004, rng.normal(size=4000) + 200 * x, np.nan
            ),
            "constant": 0.1,
            "absent": np.nan,
        }
    )


@pytest.mark.parametrize(
    "operator, method, error",
    [
        (correlation.pearson_matrix, "pearson", 1e-9),
        (correlation.spearman_matrix, "spearman", 1e-9),
        (correlation.approximate_spearman_matrix, "spearman", 0.01),
    ],
)
def test_correlations_match_pandas(
    spark, tiny_limits, many_ranges, measures, operator, method, error
):
    expected = measures.corr(method)
    rows = operator(spark.createDataFrame(measures), list(measures)).collect()
    assert len({row[:2] for row in rows}) == len(rows) == expected.size
    for a, b, n_rows, actual_corr in rows:
        assert n_rows == (measures[a].notna() & measures[b].notna()).sum()
        expected_corr = None if math.isnan(expected[a][b]) else expected[a][b]
        assert actual_corr == pytest.approx(expected_corr, abs=error), (a, b)
