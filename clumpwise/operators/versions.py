"""Deduplication of late, repeated or out-of-order records to their latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, row_number


def latest(frame: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Return the latest record per key by the ``version`` columns, treating null as the oldest.

    Spark also applies the one-row limit before the shuffle, so a key may have any number of rows.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(
        *map(desc_nulls_last, version)
    )
    return (
        frame.withColumn("age", row_number().over(latest_first_window))
        .filter("age = 1")
        .drop("age")
    )
