"""Run logs: headerless CSV with one ``cores,percentage,runtime`` line per timed run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract, when

from clumpwise.functions.numbers import parse_count, parse_decimal
from clumpwise.sources.csv_lines import NO_QUOTE_OPTIONS, read_lines, with_fields
from clumpwise.sources.files import StoragePath

# ``percentage`` is a fraction of the data and ``runtime`` is in seconds.
RUN_FIELDS = {
    "cores": parse_count,
    "percentage": parse_decimal,
    "runtime": parse_decimal,
}


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read log files as lines, with ``log_name`` set to the file name's alphabetic prefix."""
    log_name = regexp_extract("file_name", "^[A-Za-z]*", 0).alias("log_name")
    return read_lines(spark, path).select("line_id", log_name, "raw_line")


def parse_runs(lines_df: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the three typed fields, which are all null for a malformed line."""
    typed_df = with_fields(lines_df, list(RUN_FIELDS), NO_QUOTE_OPTIONS).withColumns(
        {name: parse(col(name)) for name, parse in RUN_FIELDS.items()}
    )
    is_valid_sql = " AND ".join(
        ["is_whole", *(f"{name} IS NOT NULL" for name in RUN_FIELDS)]
    )
    return typed_df.withColumn("is_valid", expr(is_valid_sql)).select(
        *lines_df.columns,
        "is_valid",
        *(when(col("is_valid"), col(name)).alias(name) for name in RUN_FIELDS),
    )


def append_run(
    spark: SparkSession, path: str, cores: int, fraction: float, seconds: float
) -> None:
    """Append one run to a log file."""
    StoragePath(spark, path).append_text(f"{cores},{fraction},{seconds}\n")
