"""Expressions that parse and validate numbers. None fails on bad input, even in ANSI mode."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_extract, stddev_samp, when

# Spaces may surround a number. ``\z`` is used because ``$`` also matches before a line break.
DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DIGITS_PATTERN = r"^ *[0-9]+ *\z"
YEAR_PATTERN = r"^[0-9]{4}"


def is_finite(value: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def all_finite(columns: Sequence[str]) -> Column:
    """Check that all the named columns are finite. Returns null or false if any is null."""
    return expr(
        " AND ".join(f"abs(`{name}`) < double('inf')" for name in columns) or "true"
    )


def finite_or_null(value: Column) -> Column:
    """Cast a value to double, replacing NaN and infinity with null."""
    number = value.cast("double")
    return when(is_finite(number), number)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent, or return null."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_whole(text: Column) -> Column:
    """Parse a signed 64-bit integer, or return null."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_count(text: Column) -> Column:
    """Parse unsigned digits as a 32-bit integer, or return null."""
    return when(text.rlike(DIGITS_PATTERN), text.try_cast("int"))


def leading_year(date: Column) -> Column:
    """Extract the year from a date or a string that starts with four digits, or return null."""
    return regexp_extract(date.cast("string"), YEAR_PATTERN, 0).try_cast("int")


def sample_std(value: Column | str) -> Column:
    """Aggregate a column to its sample standard deviation.

    Returns exactly 0 for a constant column and null for fewer than two values.
    """
    stddev = when(F.min(value) == F.max(value), 0.0).otherwise(stddev_samp(value))
    return when(F.count(value) > 1, stddev)


def count_unordered_pairs(count: Column) -> Column:
    """Return the number of unordered pairs among ``count`` items, as an exact decimal."""
    n = count.cast("decimal(19,0)")
    return (n * (n - 1) / 2).cast("decimal(38,0)")
