"""Queries that load, validate and sample the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from clumpwise import songs
from clumpwise.operators import casting, sampling
from clumpwise.operators.categories import allow_list_report
from clumpwise.operators.ranking import with_row_number
from clumpwise.plans import csv_loading, point_clustering, scaling, song_cleaning
from clumpwise.queries import inputs
from clumpwise.sources import csv_lines
from clumpwise.sources.scratch import new_scratch_path
from clumpwise.sources.tables import read_table, write_table


def csv_read_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Export the song lines as CSV files and read them back as 23 string columns."""
    csv_path = new_scratch_path(spark, "song_csv")
    csv_lines.write_lines(read_table(spark, folder, "song_lines"), csv_path)
    lines = csv_lines.read_text_lines(spark, csv_path, line_end="\n")
    return csv_lines.parse_records(lines, songs.COLUMNS).select(*songs.COLUMNS)


def csv_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the narrowest type for each CSV column and report the supporting field counts."""
    lines = inputs.song_lines(spark, folder)
    output_path = new_scratch_path(spark, "typed")
    return csv_loading.run_typed_load(
        lines, output_path, columns_if_empty=songs.COLUMNS
    )


def cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values that a numeric cast would silently lose, per file and measure."""
    records = csv_lines.parse_records(inputs.song_lines(spark, folder), songs.COLUMNS)
    return casting.count_cast_failures(records, songs.MEASURES)


def song_cleaning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the typed songs table, dropping corrupt records and identifier columns."""
    return song_cleaning.run_cleaning(
        inputs.song_lines(spark, folder), new_scratch_path(spark, "clean")
    )


def run_log_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the run logs, parsing valid lines into typed columns and quarantining the rest."""
    lines = read_table(spark, folder, "run_log_lines")
    return scaling.run_log_load(lines, new_scratch_path(spark, "runs"))


def scaling_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report the measured and ideal speed-up, size-up and scale-up of the logged runs."""
    lines = read_table(spark, folder, "run_log_lines")
    return scaling.run_scaling_report(lines, new_scratch_path(spark, "scaling"))


def genre_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report each distinct genre and whether it is in the allow list used for cleaning."""
    return allow_list_report(
        read_table(spark, folder, "songs"), songs.GENRE, songs.GENRES
    )


def assign_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive ids in natural key order, so they match across runs and Spark clusters."""
    keys = read_table(spark, folder, "songs").select(
        "row_id", "track_id", "playlist_id"
    )
    sort_order = [asc_nulls_last("track_id"), asc_nulls_last("playlist_id"), "row_id"]
    return with_row_number(keys, "id", sort_order)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten song records with all columns."""
    return sampling.first_rows(
        read_table(spark, folder, "songs"), "row_id", songs.TOP_N
    )


def bernoulli_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a seeded 50% Bernoulli sample of the points."""
    points = read_table(spark, folder, "points")
    return sampling.bernoulli_sample(points, songs.SAMPLE_FRACTION, songs.SEED)


def nested_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Write nested samples and their vectors for scaling runs, partitioned by sample size."""
    points = read_table(spark, folder, "points")
    samples = sampling.nested_samples(points, songs.SAMPLE_PERCENTS, songs.SEED)
    stored = write_table(
        samples, new_scratch_path(spark, "nested"), "samples", ["sample_percent"]
    )
    return stored.select("sample_percent", "id", "draw")


def validate_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return invalid points with their rejection reason; valid points are written separately."""
    points = read_table(spark, folder, "points")
    output_path = new_scratch_path(spark, "validation")
    return point_clustering.run_validation(
        points, inputs.POINT_WIDTH, output_path
    ).drop("features")
