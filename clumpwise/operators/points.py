"""Point sets: DataFrames with a unique ``id`` and a ``features`` vector."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, from_json, lit, to_json

from clumpwise.functions.vectors import (
    to_double_array,
    is_valid_vector,
    invalid_vector_reason,
)

# Cluster label for noise points. Clusters are labeled by point id, so this id is reserved.
NOISE = -1


def as_points(
    df: DataFrame, id_column: str = "id", vector_column: str = "features"
) -> DataFrame:
    """Convert any DataFrame with an id and an array or ML vector column to a point set."""
    return df.select(
        col(id_column).cast("bigint").alias("id"),
        to_double_array(df, vector_column).alias("features"),
    )


def truncate_vectors(points: DataFrame, dimensions: int) -> DataFrame:
    """Truncate each vector to its first ``dimensions`` elements."""
    return points.withColumn("features", F.slice("features", 1, dimensions))


def valid_points(points: DataFrame, width: int) -> DataFrame:
    """Return the rows whose vector consists of exactly ``width`` finite numbers."""
    return points.filter(is_valid_vector(col("features"), width))


def find_invalid_points(points: DataFrame, width: int) -> DataFrame:
    """Return the rows with an invalid vector, with the failure ``reason`` and actual ``width``."""
    return points.filter(~is_valid_vector(col("features"), width)).withColumns(
        {
            "reason": invalid_vector_reason(col("features"), width),
            "width": array_size("features"),
        }
    )


def require_unique_ids(points: DataFrame) -> None:
    """Raise ``ValueError`` if any id is null, duplicated, or equal to the noise label."""
    violation = (
        points.groupBy("id")
        .count()
        .filter(f"count > 1 OR id IS NULL OR id = {NOISE}")
        .first()
    )
    if violation is not None:
        detail = f"{violation['count']} rows have {violation.id}"
        raise ValueError(
            f"ids must be unique and neither null nor {NOISE}, but {detail}"
        )


def encode_group_key(by: Sequence[str] = ()) -> Column:
    """Encode any number of grouping columns as a single non-null string column, ``grp``."""
    if not by:
        return lit("").alias("grp")
    return to_json(array(*(col(name).cast("string") for name in by))).alias("grp")


def decode_group_key(source_df: DataFrame, by: Sequence[str]) -> list[Column]:
    """Invert :func:`encode_group_key`: parse ``grp`` into the grouping columns of ``source_df``."""
    values = from_json("grp", "array<string>")
    return [
        values[i].cast(source_df.schema[name].dataType).alias(name)
        for i, name in enumerate(by)
    ]


def require_valid_radius(epsilon: float) -> None:
    """Raise ``ValueError`` unless the radius is positive."""
    if not epsilon > 0:
        raise ValueError(f"the radius must be greater than 0, got {epsilon}")
