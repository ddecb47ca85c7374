"""Evaluate clusters against labels that were held out of the clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from clumpwise.functions.numbers import count_unordered_pairs
from clumpwise.operators.dbscan import NOISE
from clumpwise.operators.joins import join_summary
from clumpwise.operators.points import encode_group_key
from clumpwise.operators.profiling import one_row_each
from clumpwise.sources.scratch import checkpoint


def _cells(clustered: DataFrame, label_columns: Sequence[str]) -> DataFrame:
    labels = clustered.unpivot(
        ["cluster_id"], list(label_columns), "label_column", "label"
    )
    return checkpoint(
        labels.groupBy("label_column", "cluster_id", "label").agg(
            count("*").alias("n_points")
        )
    )


def build_contingency_table(
    clustered: DataFrame, label_columns: Sequence[str]
) -> DataFrame:
    """Count the points per ``label_column``, ``cluster_id`` and ``label``, including nulls.

    ``cluster_share`` and ``label_share`` give each count as a fraction of its cluster's total and
    of its label's total.
    """
    cells = shares = _cells(clustered, label_columns)
    for group_column, share_column in ("cluster_id", "cluster_share"), (
        "label",
        "label_share",
    ):
        key = encode_group_key(["label_column", group_column])
        aggregates = F.sum("n_points").alias("total"), count("*").alias("n_cells")
        totals = checkpoint(cells.groupBy(key).agg(*aggregates))
        shares = join_summary(
            shares.select("*", key), totals, ["grp"], "n_cells"
        ).select(*shares.columns, (col("n_points") / col("total")).alias(share_column))
    return shares


def compute_label_agreement(
    clustered: DataFrame, label_columns: Sequence[str]
) -> DataFrame:
    """Compute ``purity`` and ``adjusted_rand`` (Hubert and Arabie, 1985) per ``label_column``.

    Noise points and null labels are excluded. Both metrics are null for fewer than two points.
    """
    cells = _cells(clustered.filter(col("cluster_id") != NOISE), label_columns).dropna()
    size = F.sum("n_points").alias("size")
    agreeing_pairs = F.sum(count_unordered_pairs(col("n_points"))).alias("both")
    cluster_stats = (
        cells.groupBy("label_column", "cluster_id")
        .agg(size, F.max("n_points").alias("top"), agreeing_pairs)
        .groupBy("label_column")
        .agg(
            F.sum("size").alias("n_points"),
            F.sum("top").alias("n_top"),
            F.sum("both").alias("in_both"),
            F.sum(count_unordered_pairs(col("size"))).alias("in_cluster"),
        )
    )
    label_stats = (
        cells.groupBy("label_column", "label")
        .agg(size)
        .groupBy("label_column")
        .agg(F.sum(count_unordered_pairs(col("size"))).alias("in_label"))
    )
    pair_counts = cluster_stats.join(broadcast(label_stats), "label_column").withColumn(
        "in_all", count_unordered_pairs(col("n_points"))
    )
    is_trivial = "in_cluster = in_label AND in_cluster IN (0, in_all)"
    expected_index = "double(in_cluster) * double(in_label) / double(in_all)"
    max_index = "(double(in_cluster) + double(in_label)) / 2"
    adjusted_rand = f"if({is_trivial}, 1d, try_divide(double(in_both) - {expected_index}, {max_index} - {expected_index}))"
    metrics = pair_counts.selectExpr(
        "label_column",
        "n_points",
        "if(n_points > 1, n_top / n_points, NULL) AS purity",
        f"if(n_points > 1, {adjusted_rand}, NULL) AS adjusted_rand",
    )
    return one_row_each(metrics, "label_column", label_columns, ["n_points"])
