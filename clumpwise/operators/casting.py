"""Type inference and casting for text columns, with checks for values that would cast to null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, expr, lit, when

from clumpwise.functions.numbers import parse_decimal, parse_whole
from clumpwise.operators.profiling import one_row_each

# Placeholder strings that exported files use for missing values.
NULL_MARKERS = ("NA", "n/a", "NaN", "null")
PARSERS = {"bigint": parse_whole, "double": parse_decimal}


def unless_missing(text: Column) -> Column:
    """Return the text, or null if it is one of ``NULL_MARKERS``."""
    return when(~text.isin(*NULL_MARKERS), text)


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each text column's values by kind and infer the narrowest type that fits them all."""
    text = col("text")
    kind = (
        when(unless_missing(text).isNull(), "n_missing")
        .when(parse_whole(text).isNotNull(), "n_whole")
        .when(parse_decimal(text).isNotNull(), "n_decimal")
        .otherwise("n_text")
    )
    count_columns = ["n_missing", "n_whole", "n_decimal", "n_text"]
    counts = (
        df.unpivot([], list(columns), "column_name", "text")
        .withColumn("kind", kind)
        .groupBy("column_name")
        .pivot("kind", count_columns)
        .count()
    )
    inferred_type = (
        when(expr("n_text > 0 OR n_whole + n_decimal = 0"), "string")
        .when(col("n_decimal") > 0, "double")
        .otherwise("bigint")
    )
    ordinal = array_position(lit(list(columns)), col("column_name")).cast("int")
    return one_row_each(counts, "column_name", columns, count_columns).select(
        "column_name",
        ordinal.alias("ordinal"),
        *count_columns,
        inferred_type.alias("inferred_type")
    )


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to ``string``, ``bigint`` or ``double``; invalid values become null."""
    return df.withColumns(
        {
            name: PARSERS.get(dtype, unless_missing)(col(name))
            for name, dtype in types.items()
        }
    )


def count_cast_failures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count empty, numeric and unparseable values per ``file_name`` and ``measure``."""
    unpivoted = df.unpivot(["file_name", "line_id"], list(measures), "measure", "text")
    cast_failed = col("text").isNotNull() & parse_decimal(col("text")).isNull()
    return (
        unpivoted.withColumn("failed_line", when(cast_failed, col("line_id")))
        .groupBy("file_name", "measure")
        .agg(
            (count("*") - count("text")).alias("n_empty"),
            (count("text") - count("failed_line")).alias("n_numbers"),
            count("failed_line").alias("n_failed"),
            F.min("failed_line").alias("first_failed_line"),
        )
    )
