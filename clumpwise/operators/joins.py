"""Skew-aware joins that keep tasks balanced when a join key is hot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from clumpwise import settings
from clumpwise.sources.scratch import checkpoint

# Bounds the hot-key broadcast: fewer than n keys can each hold over 1/n of a table's rows.
MAX_HOT_KEYS = 10_000
# Bytes of string, binary or array data that count as one narrow row toward the broadcast limit.
ROW_BYTES = 128


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows``, an upper bound on the row count, is within the limit."""
    is_small = max_rows <= settings.BROADCAST_ROWS.get(df.sparkSession)
    return broadcast(df) if is_small else df


def _relative_row_size(df: DataFrame) -> Column:
    """Estimate each row's size as a multiple of a narrow row."""
    row_size = lit(1)
    for field in df.schema:
        if isinstance(field.dataType, ArrayType):
            row_size += zeroifnull(array_size(field.name)) * 8 / ROW_BYTES
        elif isinstance(field.dataType, StringType | BinaryType):
            row_size += zeroifnull(octet_length(field.name)) / ROW_BYTES
    return row_size


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a materialized DataFrame and return whether its size is within the broadcast limit."""
    (total_size,) = df.select(F.sum(_relative_row_size(df))).first()
    return (total_size or 0) <= settings.BROADCAST_ROWS.get(df.sparkSession)


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Join ``df`` to its materialized summary, whose ``count_column`` is the row count per key.

    A small summary is broadcast in full. Otherwise only the hot keys are broadcast, which avoids
    shuffling their rows, and the remaining keys use a shuffle join.
    """
    spark, keys = df.sparkSession, list(keys)
    summary_size, n_rows, max_key_rows = summary_df.select(
        F.sum(_relative_row_size(summary_df)), F.sum(count_column), F.max(count_column)
    ).first()
    if (summary_size or 0) <= settings.BROADCAST_ROWS.get(spark):
        return df.join(broadcast(summary_df), keys)

    if any(isinstance(summary_df.schema[key].dataType, ArrayType) for key in keys):
        # Sorting by an array is slow; a leading hash key resolves nearly every comparison.
        df, summary_df = (
            side.withColumn("key_hash", xxhash64(*keys)) for side in (df, summary_df)
        )
        keys = ["key_hash", *keys]
    hot_key_threshold = max(settings.HOT_KEY_ROWS.get(spark), n_rows // MAX_HOT_KEYS)
    if max_key_rows <= hot_key_threshold:
        return df.join(summary_df, keys).drop("key_hash")
    hot_keys_df = summary_df.filter(col(count_column) > hot_key_threshold)
    non_skewed_df = df.join(
        broadcast(hot_keys_df.select(keys)), keys, "left_anti"
    ).join(summary_df, keys)
    return (
        df.join(broadcast(hot_keys_df), keys)
        .unionByName(non_skewed_df)
        .drop("key_hash")
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join two materialized DataFrames on non-null keys that are unique on one side.

    If ``lookup_df`` is too large to broadcast, it is joined to the row counts per key and passed
    to :func:`join_summary`, so that no single task receives all rows of a hot key.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    key_counts = df.groupBy(keys).agg(count("*").alias("rows_of_key"))
    summary_df = checkpoint(key_counts.join(lookup_df, keys, how))
    return join_summary(df, summary_df, keys, "rows_of_key").drop("rows_of_key")
