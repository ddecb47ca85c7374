"""Test that streaming jobs neither lose nor duplicate rows when they fail after writing a batch."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException

from clumpwise.operators.dbscan import Density
from clumpwise.operators.neighbors import store_keyed_points
from clumpwise.queries import streams_sql
from clumpwise.sources.tables import read_table, create_local_table
from clumpwise.streaming import song_jobs
from clumpwise.streaming.batch_table import BatchTable, merge_latest_by_key
from clumpwise.streaming.point_history import PointHistory
from clumpwise.streaming.point_jobs import FEED_SCHEMA, ClusterAssignment, CoreTracking
from clumpwise.streaming.run_jobs import RunTimes
from tests.support.compare import assert_matches_sql, assert_rows, create_duckdb_views
from tests.support.shapes import create_1d_points_df

DENSITY_PARAMS = Density(2.0, 20)
# Job class -> (source table, extra constructor arguments with tables given by name, reference SQL).
JOBS = {
    song_jobs.SongCleaning: ("song_lines", [], streams_sql.LINE_STATUSES),
    song_jobs.SongUpsert: ("song_feed", ["songs"], streams_sql.CURRENT_SONGS),
    song_jobs.GenrePopularity: ("song_feed", [], streams_sql.DAILY_GENRE_POPULARITY),
    song_jobs.FeatureDrift: ("song_feed", ["songs"], streams_sql.FEATURE_DRIFT),
    ClusterAssignment: (
        "point_feed",
        ["points", DENSITY_PARAMS, 14],
        streams_sql.EVENT_CLUSTERS,
    ),
    CoreTracking: ("point_feed", [DENSITY_PARAMS, 14], streams_sql.EVENT_DENSITIES),
    RunTimes: ("run_log_lines", [], streams_sql.RUN_TIMES),
}


@pytest.mark.parametrize("job_class", JOBS, ids=lambda job_class: job_class.__name__)
def test_batch_retry_is_idempotent(spark, data_root, tmp_path, job_class):
    source_table, job_args, reference_sql = JOBS[job_class]
    data_dir = str(data_root / "sf0.001")
    input_dir = str(tmp_path / "in")
    work_dir = str(tmp_path / "job")
    job_args = [
        read_table(spark, data_dir, arg) if isinstance(arg, str) else arg
        for arg in job_args
    ]

    class FailingJob(job_class):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            raise RuntimeError("lost before the batch was committed")

    first_batch, second_batch = read_table(spark, data_dir, source_table).randomSplit(
        [1.0, 1.0], seed=3
    )
    first_batch.write.parquet(input_dir)
    job_class(spark, work_dir, *job_args).catch_up(input_dir)
    second_batch.write.mode("append").parquet(input_dir)
    with pytest.raises(StreamingQueryException, match="lost before"):
        FailingJob(spark, work_dir, *job_args).catch_up(input_dir)

    resumed_job = job_class(spark, work_dir, *job_args)
    resumed_job.catch_up(input_dir)
    assert_matches_sql(
        resumed_job.result(), create_duckdb_views(data_dir), reference_sql
    )


def test_daily_aggregates_use_utc_regardless_of_session_time_zone(spark, tmp_path):
    midnight = datetime.datetime(2025, 3, 2, tzinfo=datetime.UTC)
    timestamps = [midnight - datetime.timedelta(microseconds=1), midnight]
    rows = [
        (key, timestamp, key, *[None] * 9, "pop")
        for key, timestamp in enumerate(timestamps)
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        job = song_jobs.GenrePopularity(spark, str(tmp_path))
        daily_df = job.replay(
            create_local_table(spark, rows, song_jobs.FEED_SCHEMA), n_deliveries=1
        )
        assert_rows(
            daily_df, [(datetime.date(2025, 3, day), "pop", 1, None) for day in (1, 2)]
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_read_starts_at_latest_snapshot_and_skips_incomplete_batch(spark, tmp_path):
    schema = "key int, value int"
    table = BatchTable(
        spark, str(tmp_path), schema, merge_latest_by_key(["key"]), snapshot_interval=2
    )
    for batch_id in range(4):
        table.write(
            create_local_table(spark, [(batch_id, batch_id), (9, batch_id)], schema),
            batch_id,
        )
    (tmp_path / "batch_4.parquet").mkdir()
    assert_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (9, 3)])
    assert_rows(table.read(before=2), [(0, 0), (1, 1), (9, 1)])
    assert {path.split("/")[-2][:7] for path in table.read().inputFiles()} == {
        "batch_2",
        "batch_3",
    }


def test_history_is_compacted_and_reads_are_pruned_to_nearby_points(
    spark, tiny_limits, tmp_path
):
    history = PointHistory(spark, str(tmp_path))
    points = store_keyed_points(create_1d_points_df(spark, range(240)))
    for batch_id in range(3):
        history.add(points.filter(f"id % 3 = {batch_id}"), batch_id)
    nearby_df = history.near(
        store_keyed_points(create_1d_points_df(spark, [100])), reach=2, before=3
    )
    ids = [row.id for row in nearby_df.collect()]
    assert {99, 100, 101} <= set(ids) and len(ids) == len(set(ids)) < 100
    assert {path.split("/")[-3] for path in nearby_df.inputFiles()} == {
        "run_2.parquet",
        "run_3.parquet",
    }


def test_new_events_increment_neighbor_counts_of_earlier_events(spark, tmp_path):
    job = CoreTracking(spark, str(tmp_path), Density(1.0, 3), 1)
    input_dir = str(tmp_path / "in")
    for positions in {1: 0.0, 2: 5.0}, {1: 0.0, 3: 0.6, 4: -0.6, 5: None}:
        events = [(key, None, 7, [x]) for key, x in positions.items()]
        create_local_table(spark, events, FEED_SCHEMA).write.mode("append").parquet(
            input_dir
        )
        job.catch_up(input_dir)
    assert_rows(
        job.result(), [(1, 3, True), (2, 1, False), (3, 2, False), (4, 2, False)]
    )
