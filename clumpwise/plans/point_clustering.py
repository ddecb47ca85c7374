"""Clustering jobs for arbitrary point sets and tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, lit, when

from clumpwise.functions.numbers import all_finite
from clumpwise.operators.categories import (
    collect_values_by_frequency,
    indicator_columns,
)
from clumpwise.operators.cluster_reports import clustering_totals
from clumpwise.operators.dbscan import Density, dbscan
from clumpwise.operators.experiments import (
    Settings,
    cluster_at_settings,
    settings_table,
)
from clumpwise.operators.grouping import Grouping
from clumpwise.operators.pca import FeatureSpace
from clumpwise.operators.points import (
    find_invalid_points,
    truncate_vectors,
    require_unique_ids,
    valid_points,
)
from clumpwise.operators.quality import calinski_harabasz
from clumpwise.sources.job_files import report_counts
from clumpwise.sources.scratch import checkpoint
from clumpwise.sources.tables import write_table

# Scores of identical clusterings can differ by this much because summation order is nondeterministic.
TIE_TOLERANCE = 1e-11


def quarantine_invalid(
    points: DataFrame, dimensions: int, output_dir: str
) -> DataFrame:
    """Write rows with an invalid vector, along with the reason, to ``quarantined_points``."""
    quarantined = write_table(
        find_invalid_points(points, dimensions), output_dir, "quarantined_points"
    )
    report_counts(
        points.sparkSession,
        output_dir,
        "validation",
        invalid_vectors=quarantined.count(),
    )
    return quarantined


def run_validation(points: DataFrame, dimensions: int, output_dir: str) -> DataFrame:
    """Split a point set into ``valid_points`` and ``quarantined_points``; return the latter."""
    write_table(valid_points(points, dimensions), output_dir, "valid_points")
    return quarantine_invalid(points, dimensions, output_dir)


def run_clustering(
    points: DataFrame,
    rule: Density,
    dimensions: int,
    output_dir: str,
    truncate: bool = False,
) -> DataFrame:
    """Cluster the valid rows of a point set, then write and return ``assignments``.

    A vector must have exactly ``dimensions`` coordinates. With ``truncate``, longer vectors are
    accepted and their extra coordinates ignored. Invalid rows are quarantined.
    """
    if dimensions < 1:
        raise ValueError(f"dimensions must be at least 1, got {dimensions}")
    require_unique_ids(points)
    if truncate:
        points = truncate_vectors(points, dimensions)
    quarantine_invalid(points, dimensions, output_dir)
    clustered = dbscan(valid_points(points, dimensions), rule)
    return write_table(
        clustered.select("id", "cluster_id", "role"), output_dir, "assignments"
    )


def _find_bridgeable_values(df: DataFrame, column: str, radius: float) -> list:
    """Return the values whose one-hot 0 and 1 are less than ``radius`` apart once standardised.

    Such a value must cover a large share of the rows, so there are at most about ``radius ** 2``.
    """
    n_rows = df.count()
    n = col("count").cast("double")
    value_counts = df.filter(col(column).isNotNull()).groupBy(column).count()
    within_radius = n * (n_rows - n) * (radius * (1 + TIE_TOLERANCE)) ** 2 > float(
        n_rows
    ) * (n_rows - 1)
    return [
        row[column]
        for row in value_counts.filter(within_radius).orderBy(column).collect()
    ]


def cluster_table(
    df: DataFrame,
    id_column: str,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
    rule: Density,
    n_components: int | None = None,
    max_values: int = 1000,
) -> DataFrame:
    """Cluster the rows of an arbitrary table, skipping those with non-finite numeric values.

    Categorical columns are one-hot encoded and all features are standardised. Rows that differ in
    a category are then farther apart than the radius unless the values are very frequent, so the
    other values are used as grouping keys instead of features. This is exact at any cardinality.

    With ``n_components``, the features are also reduced by PCA. This requires the covariance of
    all one-hot columns, so each categorical column is limited to ``max_values`` distinct values.

    Returns the id column, ``cluster_id`` and ``role``.
    """
    valid_df = df.filter(all_finite(numeric_columns))
    feature_columns = [col(name).cast("double") for name in numeric_columns]
    group_keys = {}
    for index, name in enumerate(categorical_columns):
        if n_components is None:
            values = _find_bridgeable_values(valid_df, name, rule.epsilon)
            group_keys[f"category{index}"] = when(~col(name).isin(values), col(name))
        else:
            values = collect_values_by_frequency(valid_df, name, max_values)
        feature_columns += indicator_columns(name, values)
    feature_columns = feature_columns or [lit(0.0)]
    raw_points = valid_df.select(
        col(id_column).cast("bigint").alias("id"),
        array(*feature_columns).alias("features"),
        *(expr.alias(name) for name, expr in group_keys.items()),
    )
    feature_space = FeatureSpace.fit(raw_points, len(feature_columns))
    transform = (
        feature_space.standardize
        if n_components is None
        else feature_space.projection(n_components)
    )
    points = checkpoint(raw_points.withColumn("features", transform(col("features"))))
    clustered = dbscan(points, rule, by=list(group_keys))
    return clustered.select(col("id").alias(id_column), "cluster_id", "role")


def run_parameter_selection(
    points: DataFrame, settings: Settings, output_dir: str
) -> DataFrame:
    """Score each setting by its Calinski-Harabasz index and write the best one's ``assignments``.

    Noise is scored as an additional cluster, and ties go to the earlier setting. If no setting can
    be scored, ``is_best`` is false for every row and ``assignments`` is empty.
    """
    settings_df = settings_table(points.sparkSession, settings)
    clustered = checkpoint(cluster_at_settings(points, settings))
    totals = clustering_totals(clustered, ["setting"]).select(
        "setting", "n_clusters", "n_noise"
    )
    scores_df = calinski_harabasz(Grouping(clustered, "cluster_id", ["setting"]))
    report = checkpoint(
        settings_df.join(broadcast(totals), "setting", "left")
        .fillna(0)
        .join(broadcast(scores_df.select("setting", "score")), "setting", "left")
    )
    scores = dict(report.select("setting", "score").dropna().collect())
    best_score = max(scores.values(), default=0)
    tied = [
        setting
        for setting, score in scores.items()
        if math.isclose(score, best_score, rel_tol=TIE_TOLERANCE)
    ]
    is_best = col("setting") == min(tied, default=0)
    write_table(
        clustered.filter(is_best).select("id", "cluster_id", "role"),
        output_dir,
        "assignments",
    )
    return report.withColumn("is_best", is_best)
