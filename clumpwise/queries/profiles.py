"""Song profiling queries: distributions, category breakdowns, correlations and rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from clumpwise import songs
from clumpwise.functions.numbers import finite_or_null
from clumpwise.operators import correlation, profiling
from clumpwise.plans import song_profile
from clumpwise.queries import inputs
from clumpwise.sources.scratch import new_scratch_path
from clumpwise.sources.tables import read_table, repartition_if_small


def _read_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "songs").select(*songs.COLUMNS)


def _read_measures(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    return repartition_if_small(
        _read_records(spark, folder).select(*songs.MEASURES, *extra_columns)
    )


def song_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return a profile of every raw CSV column and also write the other exploration tables."""
    return song_profile.run_profile(
        inputs.song_lines(spark, folder), new_scratch_path(spark, "profile")
    )


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's kind, missing count and distinct count, to help spot ID columns."""
    return profiling.overview(repartition_if_small(_read_records(spark, folder)))


def distinct_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct count of each text column."""
    songs_df = _read_records(spark, folder)
    return profiling.approximate_distinct_counts(
        songs_df, profiling.text_columns(songs_df)
    )


def release_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return song count and mean popularity per release year; unparseable dates group under null."""
    mean_popularity = avg(finite_or_null(col(songs.POPULARITY))).alias(
        "mean_popularity"
    )
    by_year = inputs.read_catalogue(spark, folder).groupBy(songs.YEAR)
    return by_year.agg(count("*").alias("n_rows"), mean_popularity)


def measure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, standard deviation, min, max and exact quartiles of each measure."""
    return profiling.describe(_read_measures(spark, folder), songs.MEASURES)


def genre_measure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each measure per known genre, to compare audio features across genres."""
    known_genre_df = _read_measures(spark, folder, songs.GENRE).filter(
        col(songs.GENRE).isin(*songs.GENRES)
    )
    return profiling.describe(known_genre_df, songs.MEASURES, by=[songs.GENRE])


def quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each measure's quartiles with a quantile sketch, avoiding a sort."""
    return profiling.approximate_quartiles(
        _read_measures(spark, folder), songs.MEASURES
    )


def measure_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of each measure with 50 equal-width bins."""
    return profiling.histograms(
        _read_records(spark, folder), songs.MEASURES, songs.HISTOGRAM_BINS
    )


def genre_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return song counts and shares by genre, and by subgenre within genre."""
    return song_profile.genre_counts(_read_records(spark, folder))


def pearson_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Pearson correlation matrix of all measures, to help spot redundant features."""
    return correlation.pearson_matrix(_read_measures(spark, folder), songs.MEASURES)


def spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact Spearman rank correlation matrix of all measures."""
    return correlation.spearman_matrix(_read_measures(spark, folder), songs.MEASURES)


def spearman_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the Spearman correlation matrix to two decimals, enough for a heat map."""
    return correlation.approximate_spearman_matrix(
        _read_records(spark, folder), songs.MEASURES
    )


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten artists by mean popularity."""
    return song_profile.rank_by_popularity(_read_records(spark, folder), "artist")


def top_albums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten album titles by mean popularity."""
    return song_profile.rank_by_popularity(_read_records(spark, folder), "album")


def genre_popularity_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all genres and the top ten subgenres by mean popularity."""
    return song_profile.popularity_rankings(
        _read_records(spark, folder), "genre", "subgenre"
    )
