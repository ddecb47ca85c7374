"""Map CSV header names to the columns that a job expects."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    broadcast,
    col,
    desc,
    exists,
    get,
    lit,
    lower,
    size,
    split,
    transform,
    translate,
    trim,
    when,
)

from clumpwise.functions.numbers import parse_decimal
from clumpwise.sources.tables import create_local_table

# More distinct first lines than this indicates that the files have no headers.
MAX_HEADERS = 10_000
LAYOUT_SCHEMA = "header string, width int, places array<int>"


def _normalize_name(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def parse_header_names(line: str, delimiter: str) -> list[str]:
    """Split a header line into names, suffixing empty or duplicate names with their position."""
    names = next(csv.reader([line.removeprefix("\ufeff")], delimiter=delimiter), [])
    keys = list(map(_normalize_name, names))
    return [
        name if key and keys.index(key) == position else f"{name}_c{position}"
        for position, (name, key) in enumerate(zip(names, keys))
    ]


class Header(NamedTuple):
    """A header ``line`` of ``width`` fields; ``places`` holds each expected column's position."""

    line: str
    width: int
    places: list[int | None]
    absent: list[str]
    unknown: list[str]

    @classmethod
    def match(
        cls,
        line: str,
        delimiter: str,
        columns: Sequence[str],
        aliases: Mapping[str, str],
    ) -> Header:
        """Match header names to ``columns`` or ``aliases``, ignoring case and space vs. underscore."""
        names = parse_header_names(line, delimiter)
        alias_map = {
            _normalize_name(alias): _normalize_name(column)
            for alias, column in aliases.items()
        }
        keys = [
            alias_map.get(_normalize_name(name), _normalize_name(name))
            for name in names
        ]
        positions = [
            keys.index(key) if key in keys else None
            for key in map(_normalize_name, columns)
        ]
        missing = [
            column for column, position in zip(columns, positions) if position is None
        ]
        if len(missing) == len(columns):
            raise ValueError(
                f"the header {line[:200]!r} names none of the columns {list(columns)}"
            )
        unknown = [
            name for position, name in enumerate(names) if position not in positions
        ]
        return cls(line, len(names), positions, missing, unknown)


def infer_common_header(
    files_df: DataFrame, delimiter: str
) -> tuple[str | None, DataFrame]:
    """Return the most common ``header``, and ``files_df`` with it filled in for headerless files.

    A first line with a numeric field is chosen only if every file's first line has one. A first
    line that shares no name with the common header is treated as a data row.
    """
    fields = split(translate(lower("header"), '"\ufeff', ""), f"\\Q{delimiter}\\E")
    has_number = exists(fields, lambda field: parse_decimal(field).isNotNull())
    sort_keys = has_number, desc("count"), size(fields).desc(), "header"
    most_common = files_df.groupBy("header").count().orderBy(*sort_keys).first()
    if most_common is None:
        return None, files_df
    names = transform(fields, lambda field: translate(trim(field), " ", "_"))
    common_names = lit(
        [
            _normalize_name(name)
            for name in parse_header_names(most_common.header, delimiter)
        ]
    )
    header = when(arrays_overlap(names, common_names), col("header")).otherwise(
        most_common.header
    )
    return most_common.header, files_df.withColumn("header", header)


def match_headers(
    files_df: DataFrame,
    delimiter: str,
    columns: Sequence[str],
    aliases: Mapping[str, str] | None,
) -> tuple[list[Header], DataFrame]:
    """Return the distinct headers, and ``files_df`` with ``width`` and ``places`` columns added.

    ``files_df`` should already be materialized. Raises ``ValueError`` if a header matches none of
    the columns, since its file would load as all nulls.
    """
    header_rows = files_df.select("header").distinct().take(MAX_HEADERS + 1)
    if len(header_rows) > MAX_HEADERS:
        raise ValueError(f"the files start with over {MAX_HEADERS} different lines")
    headers = [
        Header.match(line, delimiter, columns, aliases or {})
        for (line,) in sorted(header_rows)
    ]
    layouts_df = create_local_table(files_df.sparkSession, headers, LAYOUT_SCHEMA)
    return headers, files_df.join(broadcast(layouts_df), "header")


def positional_field_names(num_fields: int) -> list[str]:
    """Return positional field names: ``field0``, ``field1``, and so on."""
    return [f"field{position}" for position in range(num_fields)]


def fields_by_name(num_fields: int, columns: Sequence[str]) -> list[Column]:
    """Return an expression per column that selects its field by the position in ``places``."""
    fields = array(*positional_field_names(num_fields))
    return [get(fields, col("places")[i]).alias(name) for i, name in enumerate(columns)]
