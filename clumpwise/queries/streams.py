"""Streaming queries. Each replays a stored feed through a job, with a stop and restart midway."""

from pyspark.sql import DataFrame, SparkSession

from clumpwise.plans.song_clustering import STANDARD_RULE
from clumpwise.queries.inputs import POINT_WIDTH
from clumpwise.sources.scratch import new_scratch_path
from clumpwise.sources.tables import read_table
from clumpwise.streaming.point_jobs import ClusterAssignment, CoreTracking
from clumpwise.streaming.run_jobs import RunTimes
from clumpwise.streaming.song_jobs import (
    FeatureDrift,
    GenrePopularity,
    SongCleaning,
    SongUpsert,
)


def stream_song_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Count each file's lines by status: accepted, or the reason for rejection."""
    job = SongCleaning(spark, new_scratch_path(spark, "song_cleaning"))
    return job.replay(read_table(spark, folder, "song_lines"))


def stream_song_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the song table after upserting all refetched and new records."""
    job = SongUpsert(
        spark,
        new_scratch_path(spark, "song_upsert"),
        read_table(spark, folder, "songs"),
    )
    return job.replay(read_table(spark, folder, "song_feed"))


def stream_genre_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and mean popularity of fetched songs per day and genre."""
    job = GenrePopularity(spark, new_scratch_path(spark, "genre_popularity"))
    return job.replay(read_table(spark, folder, "song_feed"))


def stream_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the feed's feature drift from the catalogue, to signal when to refit the scaler."""
    job = FeatureDrift(
        spark, new_scratch_path(spark, "drift"), read_table(spark, folder, "songs")
    )
    return job.replay(read_table(spark, folder, "song_feed"))


def stream_assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each incoming vector to an existing cluster, or mark it as noise or invalid."""
    points_df = read_table(spark, folder, "points")
    work_dir = new_scratch_path(spark, "assignment")
    job = ClusterAssignment(spark, work_dir, points_df, STANDARD_RULE, POINT_WIDTH)
    return job.replay(read_table(spark, folder, "point_feed"))


def stream_core_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each streamed vector's neighborhood size within the feed, to detect new clusters."""
    job = CoreTracking(
        spark, new_scratch_path(spark, "core_tracking"), STANDARD_RULE, POINT_WIDTH
    )
    return job.replay(read_table(spark, folder, "point_feed"))


def stream_run_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each configuration's mean runtime and its spread across repeated runs."""
    job = RunTimes(spark, new_scratch_path(spark, "run_times"))
    return job.replay(read_table(spark, folder, "run_log_lines"))
