"""Load arbitrary CSV files with header rows into typed tables."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    lit,
    min_by,
    monotonically_increasing_id,
)

from clumpwise.operators.casting import PARSERS, infer_types, cast_columns
from clumpwise.operators.joins import join_lookup
from clumpwise.sources import csv_lines
from clumpwise.sources.csv_headers import (
    Header,
    positional_field_names,
    fields_by_name,
    parse_header_names,
    match_headers,
    infer_common_header,
)
from clumpwise.sources.job_files import report_counts
from clumpwise.sources.scratch import checkpoint
from clumpwise.sources.tables import create_local_table, write_table

REPORT_SCHEMA = (
    "export_name string, header string, absent array<string>, unknown array<string>"
)


def run_typed_load(
    lines: DataFrame,
    output_dir: str,
    delimiter: str = ",",
    columns_if_empty: Sequence[str] = (),
) -> DataFrame:
    """Infer the schema, write ``column_types`` and ``typed_records``, and return ``column_types``.

    Types are inferred from all well-formed records. Column names come from the most common header,
    and each file is parsed using its own header. Lines with too few or too many fields are skipped
    and counted; if every record is malformed, ``ValueError`` is raised.
    """
    header, file_headers = infer_common_header(
        csv_lines.extract_headers(lines), delimiter
    )
    columns = (
        parse_header_names(header, delimiter) if header else list(columns_if_empty)
    )
    if not columns:
        raise ValueError(
            "the files are empty, so there is no header to name the columns"
        )
    field_names = positional_field_names(len(columns))
    records = checkpoint(
        csv_lines.parse_records_by_header(lines, file_headers, columns, delimiter)
    )
    counts = Counter(dict(records.groupBy("is_whole").count().collect()))
    if counts[False] and not counts[True]:
        raise ValueError(
            f"none of the {counts[False]} records has as many fields as its header"
        )
    report_counts(
        lines.sparkSession,
        output_dir,
        "load",
        loaded=counts[True],
        skipped=counts[False],
    )

    fields = records.filter("is_whole").select("record.*").toDF(*field_names)
    name_column = {"column_name": element_at(lit(columns), col("ordinal"))}
    types_df = write_table(
        infer_types(fields, field_names).withColumns(name_column),
        output_dir,
        "column_types",
    )
    types = {
        field_names[row.ordinal - 1]: row.inferred_type for row in types_df.collect()
    }
    write_table(cast_columns(fields, types).toDF(*columns), output_dir, "typed_records")
    return types_df


class CsvExport(NamedTuple):
    """A CSV file, or a directory of CSV files, with header rows."""

    path: str
    delimiter: str = ","


def read_export(
    spark: SparkSession,
    export: CsvExport,
    columns: Sequence[str],
    aliases: Mapping[str, str] | None,
) -> tuple[DataFrame, list[Header]]:
    """Return the ``columns`` of an export as strings, along with the headers found.

    Each file is parsed using its own header. Quoted fields may contain line breaks, so files are
    not splittable and each is read by a single task.
    """
    first_blocks = spark.read.text(export.path).filter(
        "_metadata.file_block_start = 0 AND value != ''"
    )
    file_headers = checkpoint(
        first_blocks.select(
            "_metadata.file_path", "value", monotonically_increasing_id().alias("line")
        )
        .groupBy("file_path")
        .agg(min_by("value", "line").alias("header"))
    )
    headers, layouts = match_headers(file_headers, export.delimiter, columns, aliases)
    n_fields = max((header.width for header in headers), default=1)
    reader = spark.read.options(
        **csv_lines.QUOTE_ESCAPE_OPTIONS, header=True, multiLine=True
    )
    schema = ", ".join(f"{name} string" for name in positional_field_names(n_fields))
    records = reader.csv(export.path, schema, export.delimiter).select(
        "*", "_metadata.file_path"
    )
    with_positions = join_lookup(
        records, layouts.select("file_path", "places"), ["file_path"]
    )
    return with_positions.select(fields_by_name(n_fields, columns)), headers


def run_export_merge(
    spark: SparkSession,
    exports: Mapping[str, CsvExport],
    types: Mapping[str, str],
    output_dir: str,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union exports with different delimiters, column orders and column names into ``merged_records``.

    ``types`` maps each target column to ``string``, ``bigint`` or ``double``. Empty fields, missing
    fields and non-finite numbers become null; strings are left unchanged. Each row is tagged with
    its ``export_name``, and ``header_report`` lists the missing and unknown columns of each header.
    """
    typed_columns = [
        PARSERS.get(dtype, coalesce)(col(f"`{c}`")).alias(c)
        for c, dtype in types.items()
    ]
    export_dfs, report_rows = [], []
    for name, export in exports.items():
        fields, headers = read_export(spark, export, list(types), aliases)
        export_dfs.append(fields.select(lit(name).alias("export_name"), *typed_columns))
        report_rows += [
            (name, header.line, header.absent, header.unknown) for header in headers
        ]
    write_table(
        create_local_table(spark, report_rows, REPORT_SCHEMA),
        output_dir,
        "header_report",
    )
    return write_table(
        reduce(DataFrame.union, export_dfs), output_dir, "merged_records"
    )
