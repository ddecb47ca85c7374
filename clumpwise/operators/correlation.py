"""Pairwise-complete correlation matrices: each pair uses the rows where both measures are finite.

Each matrix has one row per ordered pair: ``measure_a``, ``measure_b``, ``n_rows`` and
``correlation``, which is null if either measure is constant on those rows.
"""

from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    nvl,
    posexplode,
)

from clumpwise.functions.numbers import finite_or_null
from clumpwise.kernels.moments import bin_counts, exact_rank_sums, rank_products
from clumpwise.operators.joins import fits_broadcast, join_summary
from clumpwise.operators.profiling import measure_values
from clumpwise.operators.ranking import with_running_totals
from clumpwise.operators.tasks import sum_arrays
from clumpwise.sources.scratch import checkpoint
from clumpwise.sources.tables import create_local_table

MATRIX_SCHEMA = "measure_a string, measure_b string, n_rows bigint, correlation double"


def _to_value_arrays(frame: DataFrame, measures: Sequence[str]) -> DataFrame:
    return frame.select(
        array(*(finite_or_null(col(m)) for m in measures)).alias("values")
    )


def pearson_matrix(frame: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation matrix in a single scan."""
    rows = _to_value_arrays(frame, measures)
    last_index = len(measures) - 1
    both_vary = "min(x) < max(x) AND min(y) < max(y)"
    pearson_sql = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    upper_triangle = (
        rows.selectExpr("*", f"explode(sequence(0, {last_index})) AS a")
        .selectExpr("*", f"explode(sequence(a, {last_index})) AS b")
        .selectExpr("a", "b", "values[a] AS x", "values[b] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            count("*").alias("n_rows"),
            expr(f"if({both_vary}, {pearson_sql}, NULL) AS r"),
        )
    )
    pairs = create_local_table(
        rows.sparkSession,
        [
            (m, n, min(i, j), max(i, j))
            for (i, m), (j, n) in product(enumerate(measures), repeat=2)
        ],
        "measure_a string, measure_b string, a int, b int",
    )
    return pairs.join(broadcast(upper_triangle), ["a", "b"], "left").selectExpr(
        "measure_a",
        "measure_b",
        "nvl(n_rows, 0) AS n_rows",
        "if(abs(r) > 1, signum(r), r) AS correlation",
    )


def _build_rank_table(cells: DataFrame, incomplete_indices: list[int]) -> DataFrame:
    """Compute ``ranks``, doubled and centred on 0, per measure ``a`` and distinct ``value``.

    The first rank is over all rows. There is one more per measure in ``incomplete_indices``, over
    the rows where that measure is present.
    """
    count_columns = [f"with_{slot}" for slot in range(1 + len(incomplete_indices))]
    predicates = ["true", *(f"NOT isnan(values[{b}])" for b in incomplete_indices)]
    counts = cells.groupBy("a", "value").agg(
        count("*").alias("n_cells"),
        *(
            expr(f"count_if(NOT isnan(value) AND {p}) AS {n}")
            for p, n in zip(predicates, count_columns)
        ),
    )
    ranks_sql = ", ".join(
        f"2 * {name}_before + {name} - {name}_total" for name in count_columns
    )
    cumulative = with_running_totals(counts, count_columns, ["value"], ["a"])
    return checkpoint(
        cumulative.selectExpr("a", "value", "n_cells", f"array({ranks_sql}) AS ranks")
    )


def spearman_matrix(frame: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the exact Spearman correlation matrix, using average ranks for ties.

    Each distinct value is ranked once from cumulative counts, and again for every measure with
    missing values, since those determine which rows are included. If the rank table is small enough
    to broadcast, ranks are joined to the rows and summed within each partition, without a shuffle.
    """
    values = [finite_or_null(col(name)) for name in measures]
    n_measures = len(measures)
    null_counts = frame.select([count_if(value.isNull()) for value in values]).first()
    incomplete_indices = [b for b, n_nulls in enumerate(null_counts) if n_nulls]
    rows = frame.select(
        array(*(nvl(value, lit(np.nan)) for value in values)).alias("values")
    )
    cell = posexplode("values").alias("a", "value")
    ranks = _build_rank_table(rows.select("values", cell), incomplete_indices)

    rows = rows.withColumn("row", monotonically_increasing_id())
    if fits_broadcast(ranks):
        cells = rows.select("row", cell).join(broadcast(ranks), ["a", "value"])
    else:
        cells = join_summary(
            checkpoint(rows).select("row", cell), ranks, ["a", "value"], "n_cells"
        )
        cells = cells.repartition("row")
    kernel = partial(
        exact_rank_sums,
        slots=list(np.cumsum(np.sign(null_counts)) * np.sign(null_counts)),
    )
    sorted_cells = cells.sortWithinPartitions("row", "a").select("value", "ranks")
    n_rows, products, squares = sum_arrays(
        sorted_cells, kernel, (3, n_measures, n_measures), n_measures, n_measures
    )
    matrix = [
        (
            measures[a],
            measures[b],
            int(n_rows[a, b]),
            _correlation_from_sums(products, squares, a, b),
        )
        for a, b in product(range(n_measures), repeat=2)
    ]
    return create_local_table(frame.sparkSession, matrix, MATRIX_SCHEMA)


def _correlation_from_sums(
    products: np.ndarray, squares: np.ndarray, a: int, b: int
) -> float | None:
    """Compute two measures' correlation from the sums of products and squares of centred ranks."""
    denominator = np.sqrt(squares[a, b] * squares[b, a])
    return (
        np.clip(products[min(a, b), max(a, b)] / denominator, -1, 1)
        if denominator
        else None
    )


def _compute_quantile_edges(
    frame: DataFrame, measures: Sequence[str], n_steps: int
) -> list[np.ndarray]:
    probabilities = ", ".join(f"{step / n_steps}d" for step in range(n_steps + 1))
    sketch = expr(f"percentile_approx(value, array({probabilities}), {20 * n_steps})")
    quantiles = dict(
        measure_values(frame, measures).groupBy("measure").agg(sketch).collect()
    )
    return [np.unique(quantiles.get(measure) or []) for measure in measures]


def approximate_spearman_matrix(
    frame: DataFrame, measures: Sequence[str], error: float = 0.01
) -> DataFrame:
    """Estimate Spearman correlations to within ``error``, in three scans without shuffling rows.

    Values between two adjacent quantiles are treated as tied. This rotates each rank vector by an
    angle that the bin counts bound, and a correlation changes by at most the sum of its two angles.
    Measures in a pair whose bound exceeds ``error`` fall back to exact ranking.
    """
    rows = _to_value_arrays(frame, measures)
    n_measures = len(measures)
    edges = _compute_quantile_edges(frame, measures, int(3 / error))
    n_bins = 2 * max(map(len, edges)) + 1
    count_kernel = partial(bin_counts, edges=edges, n_bins=n_bins)
    counts = sum_arrays(
        rows, count_kernel, (n_measures, n_measures, n_bins), n_measures
    )
    n_rows = counts.sum(axis=2)
    ranks = counts.cumsum(axis=2) - counts / 2 - n_rows[..., None] / 2
    product_kernel = partial(rank_products, edges=edges, ranks=ranks)
    products = sum_arrays(rows, product_kernel, (n_measures, n_measures), n_measures)

    between_bin_ss = (counts * ranks**2).sum(axis=2)
    max_within_bin_ss = (counts[..., ::2] ** 3 - counts[..., ::2]).sum(axis=2) / 12
    angle = np.arctan2(np.sqrt(max_within_bin_ss), np.sqrt(between_bin_ss))
    needs_exact = (angle + angle.T > error).any(axis=1)

    estimates = [
        (
            measures[a],
            measures[b],
            int(n_rows[a, b]),
            _correlation_from_sums(products, between_bin_ss, a, b),
        )
        for a, b in product(range(n_measures), repeat=2)
        if not (needs_exact[a] and needs_exact[b])
    ]
    matrix = create_local_table(frame.sparkSession, estimates, MATRIX_SCHEMA)
    if needs_exact.any():
        matrix = matrix.union(
            spearman_matrix(frame, np.compress(needs_exact, measures).tolist())
        )
    return matrix
