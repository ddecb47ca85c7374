"""Row numbers and running totals for tables or groups that are too large for one task.

A plain window sends a whole group to one task. Here the rows are range-partitioned by the sort
order. A window over one total per range gives the offsets, and each range adds its own rows to
its offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from clumpwise.operators.points import encode_group_key
from clumpwise.sources.scratch import checkpoint

RANGE_KEYS = ["grp", "sort_range"]
# Number of low bits in which ``monotonically_increasing_id`` stores the row index in a partition.
ROW_BITS = 33


def _with_sort_range(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    numbered_df = sorted_df.select(
        "*", encode_group_key(by), monotonically_increasing_id().alias("sort_row")
    )
    return checkpoint(numbered_df).withColumn(
        "sort_range", shiftright("sort_row", ROW_BITS)
    )


def _preceding_rows_window(keys: Sequence[str], order: str) -> Window:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_over(column: str, window: Window) -> Column:
    return coalesce(F.sum(column).over(window), lit(0))


def with_row_number(
    df: DataFrame,
    output_column: str,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a consecutive, zero-based row number within each group, sorted by ``order``.

    The ordering should have no ties. The numbers are then deterministic, and rows that share a
    leading sort key are still spread across tasks.
    """
    partitioned_df = _with_sort_range(df, order, by)
    range_stats = partitioned_df.groupBy(RANGE_KEYS).agg(
        count("*").alias("n"), F.min("sort_row").alias("first")
    )
    offset = _sum_over("n", _preceding_rows_window(["grp"], "sort_range")) - col(
        "first"
    )
    offsets = range_stats.select(*RANGE_KEYS, offset.alias("sort_shift"))
    # Without groups there is only one offset per partition, so the offsets can be broadcast.
    joined_df = partitioned_df.join(offsets if by else broadcast(offsets), RANGE_KEYS)
    return joined_df.select(
        *df.columns, (col("sort_row") + col("sort_shift")).alias(output_column)
    )


def with_running_totals(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each column's exclusive running sum (``_before``) and total (``_total``) per group."""
    partitioned_df = _with_sort_range(df, order, by)
    preceding_ranges = _preceding_rows_window(["grp"], "sort_range")
    group_window = Window.partitionBy("grp")
    offsets = (
        partitioned_df.groupBy(RANGE_KEYS)
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            *RANGE_KEYS,
            *(
                _sum_over(name, preceding_ranges).alias(f"{name}_offset")
                for name in columns
            ),
            *(_sum_over(name, group_window).alias(f"{name}_total") for name in columns),
        )
    )
    preceding_rows = _preceding_rows_window(RANGE_KEYS, "sort_row")
    running_sums = [
        (col(f"{name}_offset") + _sum_over(name, preceding_rows)).alias(
            f"{name}_before"
        )
        for name in columns
    ]
    total_columns = [f"{name}_total" for name in columns]
    return partitioned_df.join(offsets, RANGE_KEYS).select(
        *df.columns, *running_sums, *total_columns
    )
