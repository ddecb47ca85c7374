"""Parse and clean raw song CSV lines into typed tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clumpwise import songs
from clumpwise.functions.numbers import leading_year
from clumpwise.operators.casting import cast_columns
from clumpwise.operators.categories import allow_list_report
from clumpwise.sources import csv_lines
from clumpwise.sources.job_files import report_counts
from clumpwise.sources.scratch import checkpoint
from clumpwise.sources.tables import write_table

CLEAN_COLUMNS = ("id", *songs.MEASURES, songs.YEAR, *songs.CATEGORIES)


def cast_song_fields(fields: DataFrame) -> DataFrame:
    """Cast the measures to double and add ``id`` and the year; unparseable values become null."""
    return cast_columns(fields, dict.fromkeys(songs.MEASURES, "double")).withColumns(
        {"id": col("line_id"), songs.YEAR: leading_year(col(songs.RELEASE_DATE))}
    )


def _parse_typed_records(lines: DataFrame) -> DataFrame:
    return cast_song_fields(csv_lines.parse_records(lines, songs.COLUMNS)).select(
        *CLEAN_COLUMNS
    )


def _filter_known_genres(records: DataFrame) -> DataFrame:
    return records.filter(col(songs.GENRE).isin(*songs.GENRES))


def clean_songs(lines: DataFrame) -> DataFrame:
    """Return typed records with a known genre, dropping the columns that only identify a song.

    Truncated lines and lines with shifted fields have no known genre, so the genre filter also
    removes corrupt records.
    """
    return _filter_known_genres(_parse_typed_records(lines))


def clean_and_report(lines: DataFrame, output_dir: str) -> DataFrame:
    """Return the same records as :func:`clean_songs` and write ``genre_report``.

    The parsed records are checkpointed so that both share a single parse. The report lists every
    genre value found and whether it passes the filter.
    """
    records = checkpoint(_parse_typed_records(lines))
    genre_summary = allow_list_report(records, songs.GENRE, songs.GENRES)
    report = write_table(genre_summary, output_dir, "genre_report")
    n_before, n_after = report.select("n_values_before", "n_values_after").first() or (
        0,
        0,
    )
    report_counts(
        lines.sparkSession,
        output_dir,
        "cleaning",
        genres_before=n_before,
        genres_after=n_after,
    )
    return _filter_known_genres(records)


def run_cleaning(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write ``clean_songs``, ``song_categories`` and ``genre_report``; return ``clean_songs``."""
    cleaned = write_table(
        clean_and_report(lines, output_dir), output_dir, "clean_songs"
    )
    write_table(cleaned.select("id", *songs.CATEGORIES), output_dir, "song_categories")
    return cleaned
