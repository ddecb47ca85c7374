"""Counting, ranking and encoding of categorical columns. Values compare exactly, by code point."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    lit,
    row_number,
    when,
)

from clumpwise.functions.numbers import is_finite
from clumpwise.operators.joins import join_summary
from clumpwise.operators.points import encode_group_key
from clumpwise.operators.ranking import with_row_number
from clumpwise.sources.scratch import checkpoint


def allow_list_report(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and an ``allowed`` flag for each distinct value, including null.

    Every row also has the number of distinct values before and after applying the allow list.
    """
    is_allowed = coalesce(col(column).isin(*allowed), lit(False)).alias("allowed")
    counts = checkpoint(df.groupBy(column).agg(count("*").alias("n_rows"), is_allowed))
    return counts.withColumns(
        {
            "n_values_before": counts.select(count("allowed")).scalar(),
            "n_values_after": counts.select(count_if("allowed")).scalar(),
        }
    )


def count_by_hierarchy(
    df: DataFrame, parent: str, child: str, layers: tuple[str, str]
) -> DataFrame:
    """Return ``n_rows`` and ``layer_share`` per parent (first layer) and parent-child pair (second)."""
    parent_layer, child_layer = layers
    counts = (
        df.filter(col(parent).isNotNull())
        .groupingSets([[parent], [parent, child]], parent, child)
        .agg(
            when(grouping(child) == 1, parent_layer)
            .otherwise(child_layer)
            .alias("layer"),
            count("*").alias("n_rows"),
        )
        .filter((col("layer") == parent_layer) | col(child).isNotNull())
    )
    totals = counts.groupBy("layer").agg(F.sum("n_rows").alias("total"))
    return counts.join(broadcast(totals), "layer").select(
        "layer",
        parent,
        child,
        "n_rows",
        (col("n_rows") / col("total")).alias("layer_share"),
    )


def rank_by_mean(
    df: DataFrame, key: str, measure: str, top: int | None = None
) -> DataFrame:
    """Rank groups by descending mean, breaking ties by key.

    Returns ``place`` (1-based), the key, ``n_rows`` and ``mean``. Null keys and non-finite values
    are excluded. ``top`` limits the result to the highest-ranked groups.
    """
    means = (
        df.filter(col(key).isNotNull() & is_finite(col(measure)))
        .groupBy(key)
        .agg(count("*").alias("n_rows"), avg(measure).alias("mean"))
    )
    order = [desc("mean"), col(key)]
    if top is None:
        ranked = with_row_number(means, "place", order)
        rank = col("place") + 1
    else:
        ranked = means.orderBy(order).limit(top)
        rank = row_number().over(Window.orderBy(order))
    return ranked.select(rank.cast("int").alias("place"), *means.columns)


def build_category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's values from 0 by descending ``n_rows``, then by value, with null last."""
    counts = (
        df.select([col(name).cast("string") for name in columns])
        .unpivot([], list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(count("*").alias("n_rows"))
    )
    order = [col("category").isNull(), desc("n_rows"), col("category")]
    return with_row_number(counts, "category_index", order, ["column_name"]).select(
        "column_name", col("category_index").cast("int"), "category", "n_rows"
    )


def _one_hot_vector(index: Column, size: int) -> Column:
    zeros = array_repeat(lit(0.0), size)
    return F.slice(array_insert(zeros, index + 1, lit(1.0)), 1, size)


def one_hot_encode(df: DataFrame, output_columns: dict[str, str]) -> DataFrame:
    """Add a one-hot vector for each ``column: output``, indexed by :func:`build_category_index`.

    A column with k distinct values gives a vector of length k. Null is encoded as all zeros.
    """
    index = checkpoint(build_category_index(df, list(output_columns)))
    cardinalities = dict(index.groupBy("column_name").agg(count("category")).collect())
    for column, output in output_columns.items():
        lookup = index.filter(col("column_name") == column).select(
            encode_group_key(["category"]),
            "category_index",
            col("n_rows").alias("category_rows"),
        )
        keyed = df.select("*", encode_group_key([column]))
        vector = _one_hot_vector(
            col("category_index"), cardinalities.get(column, 0)
        ).alias(output)
        df = join_summary(keyed, lookup, ["grp"], "category_rows").select(
            *df.columns, vector
        )
    return df


def collect_values_by_frequency(df: DataFrame, column: str, limit: int) -> list:
    """Collect a column's distinct non-null values in :func:`build_category_index` order.

    Raises ``ValueError`` if there are more than ``limit`` of them.
    """
    counts = (
        df.filter(col(column).isNotNull()).groupBy(column).agg(count("*").alias("n"))
    )
    rows = counts.orderBy(desc("n"), column).take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"{column} has over {limit} values, too many for one coordinate each"
        )
    return [row[column] for row in rows]


def indicator_columns(column: str, values: Sequence) -> list[Column]:
    """Return one indicator per value: 1.0 where the column equals it (null-safe), otherwise 0.0."""
    return [col(column).eqNullSafe(value).cast("double") for value in values]
