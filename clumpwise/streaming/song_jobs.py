"""Streaming jobs over raw song CSV lines and song records.

Events can be duplicated or arbitrarily late, so no watermark is used: jobs that deduplicate events
keep every ``event_id`` in their state. Use the RocksDB state store on a cluster.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, count, expr, lit, when

from clumpwise import songs
from clumpwise.functions.numbers import all_finite, finite_or_null, sample_std
from clumpwise.operators.profiling import measure_values, one_row_each
from clumpwise.operators.versions import latest
from clumpwise.plans.song_cleaning import cast_song_fields
from clumpwise.sources import csv_lines
from clumpwise.sources.scratch import checkpoint
from clumpwise.streaming.batch_table import (
    INITIAL_BATCH_ID,
    BatchTable,
    merge_latest_by_key,
)
from clumpwise.streaming.job import StreamJob, once_per_event

LINE_SCHEMA = "line_id bigint, file_name string, raw_line string"
ACCEPTED_SCHEMA = (
    f"line_id bigint, file_name string, {songs.TYPED_SCHEMA}, {songs.YEAR} int"
)
QUARANTINE_SCHEMA = f"{LINE_SCHEMA}, status string"
FEED_SCHEMA = (
    f"event_id bigint, fetched_at timestamp, row_id bigint, {songs.TYPED_SCHEMA}"
)


class SongCleaning(StreamJob):
    """Appends valid CSV records to ``accepted`` and all other lines to ``quarantined``."""

    input_schema = LINE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.accepted = BatchTable(spark, f"{folder}/accepted", ACCEPTED_SCHEMA)
        self.quarantined = BatchTable(spark, f"{folder}/quarantined", QUARANTINE_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        status = (
            when(csv_lines.is_blank(), "blank")
            .when(csv_lines.is_header(songs.COLUMNS), "header")
            .when(~col(songs.GENRE).isin(*songs.GENRES).eqNullSafe(True), "bad_genre")
            .when(~all_finite(songs.MEASURES).eqNullSafe(True), "bad_measure")
            .when(col(songs.YEAR).isNull(), "bad_year")
            .otherwise("accepted")
        )
        typed_df = cast_song_fields(csv_lines.with_fields(stream, songs.COLUMNS))
        return typed_df.withColumn("status", status)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint(batch_df)
        self.accepted.write(parsed_df.filter("status = 'accepted'"), batch_id)
        self.quarantined.write(parsed_df.filter("status != 'accepted'"), batch_id)

    def result(self) -> DataFrame:
        """Return ``n_lines`` per ``file_name`` and ``status``."""
        accepted_df = self.accepted.read().select(
            "file_name", lit("accepted").alias("status")
        )
        lines_df = accepted_df.union(
            self.quarantined.read().select("file_name", "status")
        )
        return lines_df.groupBy("file_name", "status").agg(count("*").alias("n_lines"))


class SongUpsert(StreamJob):
    """Upserts events into a song table, keeping the latest ``fetched_at`` per ``row_id``.
    Ties go to the highest ``event_id``, and any event supersedes the initial catalog row.
    """

    input_schema = FEED_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, catalog_df: DataFrame):
        super().__init__(spark, folder)
        self._winners = partial(
            latest, keys=["row_id"], version=["fetched_at", "event_id"]
        )
        self.table = BatchTable(spark, f"{folder}/songs", FEED_SCHEMA, self._winners)
        if not self.table.batch_ids():
            null_event_exprs = [
                "bigint(NULL) AS event_id",
                "timestamp(NULL) AS fetched_at",
            ]
            self.table.write(
                catalog_df.selectExpr("*", *null_event_exprs), INITIAL_BATCH_ID
            )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(self._winners(batch_df), batch_id)

    def result(self) -> DataFrame:
        """Return the current songs, each with the ``event_id`` that last updated it."""
        return self.table.read().select("row_id", "event_id", *songs.COLUMNS)


class GenrePopularity(StreamJob):
    """Counts events and averages their popularity per UTC day and genre."""

    input_schema = FEED_SCHEMA
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchTable(
            spark,
            f"{folder}/daily",
            f"fetch_day date, {songs.GENRE} string, n_events bigint, mean_popularity double",
            merge_latest_by_key(["fetch_day", songs.GENRE]),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # Derive the date from epoch seconds so it does not depend on the session time zone.
        utc_date = expr(
            "date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400)))"
        )
        return (
            stream.filter(
                col("fetched_at").isNotNull() & col(songs.GENRE).isin(*songs.GENRES)
            )
            .select(
                "event_id", utc_date.alias("fetch_day"), songs.GENRE, songs.POPULARITY
            )
            .transform(once_per_event)
            .groupBy("fetch_day", songs.GENRE)
            .agg(
                count("*").alias("n_events"),
                avg(finite_or_null(col(songs.POPULARITY))).alias("mean_popularity"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return ``n_events`` and ``mean_popularity`` per ``fetch_day`` and genre."""
        return self.table.read()


def _compute_measure_stats(df: DataFrame) -> DataFrame:
    valid_genre_df = df.filter(col(songs.GENRE).isin(*songs.GENRES))
    return (
        measure_values(valid_genre_df, songs.MEASURES)
        .groupBy("measure")
        .agg(
            count("value").alias("n_values"),
            avg("value").alias("mean"),
            sample_std("value").alias("std"),
        )
    )


class FeatureDrift(StreamJob):
    """Compares the feed's running statistics with the baseline from the training catalog."""

    input_schema = FEED_SCHEMA
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, catalog_df: DataFrame):
        super().__init__(spark, folder)
        self._base = checkpoint(
            _compute_measure_stats(catalog_df).selectExpr(
                "measure", "mean AS base_mean", "std AS base_std"
            )
        )
        self.table = BatchTable(
            spark,
            f"{folder}/statistics",
            "measure string, n_values bigint, mean double, std double",
            merge_latest_by_key(["measure"]),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = stream.select("event_id", songs.GENRE, *songs.MEASURES)
        return _compute_measure_stats(once_per_event(events))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return feed and baseline statistics per ``measure``.

        ``shift`` is the difference in means, in baseline standard deviations.
        """
        feed_stats = self.table.read().withColumnsRenamed(
            {"mean": "feed_mean", "std": "feed_std"}
        )
        return (
            one_row_each(feed_stats, "measure", songs.MEASURES, ["n_values"])
            .join(broadcast(self._base), "measure", "left")
            .withColumn("shift", expr("try_divide(feed_mean - base_mean, base_std)"))
        )
