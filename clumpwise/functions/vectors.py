"""Expressions over vectors stored as ``array<double>``."""

import math

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    col,
    exists,
    isnull,
    lit,
    size,
    sqrt,
    when,
    zip_with,
)

from clumpwise.functions.numbers import is_finite


def to_double_array(df: DataFrame, column: str) -> Column:
    """Convert a column of ML vectors or numeric arrays to ``array<double>``."""
    if isinstance(df.schema[column].dataType, VectorUDT):
        return vector_to_array(col(column))
    return col(column).cast("array<double>")


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that a vector has exactly ``dimensions`` elements, all finite. Never returns null."""
    # array_contains returns null if there is no match and an element is null, so this also
    # rejects null elements.
    is_complete = (size(vector) == dimensions) & ~array_contains(vector, math.nan)
    is_bounded = is_finite(array_min(vector)) & is_finite(array_max(vector))
    return (is_complete & is_bounded).eqNullSafe(True)


def invalid_vector_reason(vector: Column, dimensions: int) -> Column:
    """Return the reason code of the first validation check that an invalid vector fails."""
    return (
        when(vector.isNull(), "null_vector")
        .when(size(vector) != dimensions, "wrong_width")
        .when(exists(vector, isnull), "null_coordinate")
        .otherwise("not_finite")
    )


def squared_norm(vector: Column) -> Column:
    """Return the sum of the squared coordinates, accumulated in coordinate order."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def norm(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(squared_norm(vector))


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two vectors of equal length."""
    return squared_norm(zip_with(left, right, lambda a, b: a - b))


def distance(left: Column, right: Column, dimensions: int | None = None) -> Column:
    """Return the Euclidean distance, using only the first ``dimensions`` coordinates if given."""
    if dimensions is not None:
        left = F.slice(left, 1, dimensions)
        right = F.slice(right, 1, dimensions)
    return sqrt(squared_distance(left, right))
