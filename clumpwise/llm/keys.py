"""Join keys and helpers for joining computed results back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from clumpwise.operators.joins import join_lookup
from clumpwise.settings import HOT_KEY_ROWS


def document_key() -> Column:
    """Build ``document``, a non-null join key that uses a text hash to resolve null or duplicate ids."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("document")


def join_results(
    df: DataFrame,
    results_df: DataFrame,
    how: str = "left",
    key: str = "document",
    id_fields: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Join each row to the single result for its ``key``, handling skew from duplicate rows.

    Rows are first counted by the key's ``id_fields``, which avoids reading the text. A key can be
    hot only if its id is, so only then are full keys counted and hot keys joined without a shuffle.
    """
    id_counts_df = df.groupBy([col(key)[name] for name in id_fields]).count()
    (max_count,) = id_counts_df.select(F.max("count")).first()
    if (max_count or 0) <= HOT_KEY_ROWS.get(df.sparkSession):
        return df.join(results_df, key, how)
    return join_lookup(df, results_df, [key], how)
