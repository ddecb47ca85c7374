"""Read and parse CSV as a table of lines: ``line_id``, ``file_name`` and ``raw_line``.

Records never span lines, so files are splittable and a malformed line cannot affect other records.
Keeping the raw text also lets a job quarantine rejected lines verbatim.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_csv,
    inline_outer,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    to_csv,
    when,
)

from clumpwise.operators.joins import join_lookup
from clumpwise.operators.points import encode_group_key
from clumpwise.operators.ranking import with_row_number
from clumpwise.sources.csv_headers import (
    positional_field_names,
    fields_by_name,
    match_headers,
)
from clumpwise.sources.scratch import checkpoint

# Quotes inside a quoted field are escaped by doubling; backslash and NUL are literal characters.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# The CSV writer trims whitespace by default, so disable that.
VERBATIM_OPTIONS = QUOTE_ESCAPE_OPTIONS | {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
NO_QUOTE_OPTIONS = {"quote": ""}
# Matches complete fields followed by a field truncated right after its opening quote.
TRAILING_OPEN_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"\z'


def read_text_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read ``file_name`` and ``raw_line`` for every line of a file or, recursively, a directory.

    Lines are split on LF, CR or CRLF unless ``line_end`` is given.
    """
    text_df = spark.read.text(path, lineSep=line_end, recursiveFileLookup=True)
    return text_df.select("_metadata.file_name", col("value").alias("raw_line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_text_lines`, but add a ``line_id`` that is deterministic across clusters.

    For files in a subdirectory, ``file_name`` includes the subdirectory.
    """
    sort_keys = ["file_path", "file_block_start", "position"]
    lines_df = read_text_lines(spark, path).select(
        "*",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("position"),
    )
    root_pattern = re.escape(path.rstrip("/").rpartition("/")[2])
    relative_path = concat(
        regexp_extract("file_path", f".*/{root_pattern}/(.*/)?", 1), "file_name"
    )
    numbered_df = with_row_number(lines_df, "line_id", sort_keys)
    return numbered_df.select("line_id", relative_path.alias("file_name"), "raw_line")


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write non-null lines as text, partitioned by ``file_name`` so large files span many parts."""
    non_null_df = lines_df.filter(col("raw_line").isNotNull()).select(
        "file_name", "raw_line"
    )
    non_null_df.write.partitionBy("file_name").text(path)


def extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return a checkpointed table of each ``file_name`` and its first non-blank line as ``header``."""
    first_line = min_by("raw_line", "line_id").alias("header")
    return checkpoint(lines_df.filter(~is_blank()).groupBy("file_name").agg(first_line))


def is_blank() -> Column:
    """Return whether a line is null or empty."""
    return coalesce("raw_line", lit("")) == ""


def is_header(columns: Sequence[str]) -> Column:
    """Return whether a line is the header, which may repeat in concatenated files."""
    return col("raw_line") == ",".join(columns)


def with_fields(
    lines_df: DataFrame,
    columns: Sequence[str],
    csv_options: dict[str, str] = QUOTE_ESCAPE_OPTIONS,
) -> DataFrame:
    """Add a string column per field, and ``is_whole``: whether the field count matches ``columns``.

    Empty and missing fields are null, and extra fields are ignored.
    """
    line = col("raw_line")
    # The parser would keep a trailing open quote as text; close it so it parses as an empty field.
    is_truncated = line.endswith('"') & line.rlike(TRAILING_OPEN_QUOTE_PATTERN)
    repaired_line = when(is_truncated, concat(line, lit('"'))).otherwise(line)
    schema = ", ".join(f"`{name}` string" for name in (*columns, "miscounted"))
    record = from_csv(
        repaired_line, schema, csv_options | {"columnNameOfCorruptRecord": "miscounted"}
    )
    # Use a generator so each line is parsed once; a plain struct would be reparsed by each filter.
    parsed_df = lines_df.select("*", inline_outer(array(record)))
    is_well_formed = ~is_blank() & col("miscounted").isNull()
    return parsed_df.withColumn("is_whole", is_well_formed).drop("miscounted")


def parse_records(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse CSV lines using :func:`with_fields`, skipping blank lines and headers."""
    return with_fields(lines_df.filter(~is_blank() & ~is_header(columns)), columns)


def parse_records_by_header(
    lines_df: DataFrame,
    files_df: DataFrame,
    columns: Sequence[str],
    delimiter: str = ",",
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like :func:`parse_records`, but map fields by each file's own ``header`` in ``files_df``.

    Returns ``line_id``, ``file_name``, ``is_whole``, and a ``record`` struct holding the columns.
    """
    headers, layouts_df = match_headers(files_df, delimiter, columns, aliases)
    join_key = encode_group_key(["file_name"])
    csv_options = QUOTE_ESCAPE_OPTIONS | {"sep": delimiter}
    layouts_df = layouts_df.select(join_key, "header", "width", "places")
    rows_df = join_lookup(lines_df.select("*", join_key), layouts_df, ["grp"])
    rows_df = rows_df.filter(~is_blank() & (col("raw_line") != col("header")))

    def parse_for_width(width: int) -> DataFrame:
        parsed_df = with_fields(
            rows_df.filter(col("width") == width),
            positional_field_names(width),
            csv_options,
        )
        record = struct(fields_by_name(width, columns)).alias("record")
        return parsed_df.select("line_id", "file_name", "is_whole", record)

    return reduce(
        DataFrame.union,
        map(parse_for_width, {header.width for header in headers} or {1}),
    )


def normalize_lines(
    lines_df: DataFrame,
    columns: Sequence[str],
    delimiter: str = ",",
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rewrite lines from files with headers as comma-delimited CSV in the order of ``columns``.

    A line whose field count does not match its header gets an extra field, so it stays malformed.
    """
    files_df = extract_headers(lines_df)
    if (
        delimiter == ","
        and files_df.filter(col("header") != ",".join(columns)).isEmpty()
    ):
        return lines_df
    line = concat(
        to_csv("record", VERBATIM_OPTIONS), when(col("is_whole"), "").otherwise(",")
    )
    records_df = parse_records_by_header(
        lines_df, files_df, columns, delimiter, aliases
    )
    return records_df.select("line_id", "file_name", line.alias("raw_line"))
