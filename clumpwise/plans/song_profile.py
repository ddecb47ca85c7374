"""Profile song CSV files and build the summary tables for exploratory charts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, lit

from clumpwise import songs
from clumpwise.operators.casting import cast_columns
from clumpwise.operators.categories import count_by_hierarchy, rank_by_mean
from clumpwise.operators.correlation import spearman_matrix
from clumpwise.operators.profiling import describe, histograms
from clumpwise.sources import csv_lines
from clumpwise.sources.job_files import report_counts
from clumpwise.sources.scratch import checkpoint
from clumpwise.sources.tables import create_local_table, write_tables

# Grouping column and top-N limit for each ranking; the genre ranking has no limit.
RANKINGS = {
    "artist": ("track_artist", songs.TOP_N),
    "album": ("track_album_name", songs.TOP_N),
    "genre": (songs.GENRE, None),
    "subgenre": (songs.SUBGENRE, songs.TOP_N),
}


def rank_by_popularity(songs_df: DataFrame, ranking_name: str) -> DataFrame:
    """Compute one of the ``RANKINGS``, ranked by ``mean_popularity``."""
    group_key, top_n = RANKINGS[ranking_name]
    ranked = rank_by_mean(songs_df, group_key, songs.POPULARITY, top_n)
    return ranked.withColumnRenamed("mean", "mean_popularity")


def popularity_rankings(songs_df: DataFrame, *ranking_names: str) -> DataFrame:
    """Union several rankings, with the name in ``ranking`` and the grouping key in ``category``."""
    ranking_dfs = [
        rank_by_popularity(songs_df, name)
        .withColumnRenamed(RANKINGS[name][0], "category")
        .select(lit(name).alias("ranking"), "*")
        for name in ranking_names
    ]
    return reduce(DataFrame.unionByName, ranking_dfs)


def genre_counts(songs_df: DataFrame) -> DataFrame:
    """Count songs per genre and per subgenre within each genre, for a nested pie chart."""
    return count_by_hierarchy(
        songs_df, songs.GENRE, songs.SUBGENRE, layers=("genre", "subgenre")
    )


def _profile_columns(songs_df: DataFrame, n_records: int) -> DataFrame:
    non_null_counts = songs_df.select([count(name) for name in songs.COLUMNS]).first()
    column_counts = create_local_table(
        songs_df.sparkSession,
        [
            (name, "numeric" if name in songs.MEASURES else "text", n, n_records - n)
            for name, n in zip(songs.COLUMNS, non_null_counts)
        ],
        "column_name string, kind string, n_present bigint, n_missing bigint",
    )
    statistics = describe(songs_df, songs.MEASURES).withColumnRenamed(
        "measure", "column_name"
    )
    return column_counts.join(
        broadcast(statistics.drop("n_values")), "column_name", "left"
    )


def run_profile(lines: DataFrame, output_dir: str) -> DataFrame:
    """Profile the well-formed records in ``lines``, then write and return ``column_profile``.

    Also writes ``histograms``, ``genre_counts``, ``spearman`` and ``popularity_rankings``.
    """
    types = {
        name: "double" if name in songs.MEASURES else "string" for name in songs.COLUMNS
    }
    fields = (
        csv_lines.parse_records(lines, songs.COLUMNS)
        .filter("is_whole")
        .select(*songs.COLUMNS)
    )
    songs_df = checkpoint(cast_columns(fields, types))
    n_records = songs_df.count()
    n_skipped = lines.count() - n_records
    report_counts(
        lines.sparkSession,
        output_dir,
        "profile",
        records=n_records,
        lines_skipped=n_skipped,
    )
    report_builders = {
        "column_profile": lambda: _profile_columns(songs_df, n_records),
        "histograms": lambda: histograms(
            songs_df, songs.MEASURES, songs.HISTOGRAM_BINS
        ),
        "genre_counts": lambda: genre_counts(songs_df),
        "spearman": lambda: spearman_matrix(songs_df, songs.MEASURES),
        "popularity_rankings": lambda: popularity_rankings(songs_df, *RANKINGS),
    }
    return write_tables(lines.sparkSession, report_builders, output_dir)[
        "column_profile"
    ]
