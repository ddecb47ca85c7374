"""Streaming jobs over vector events. Redelivered events are deduplicated."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from clumpwise.operators.core_index import CoreIndex
from clumpwise.operators.dbscan import NOISE, Density, dbscan
from clumpwise.operators.neighbors import count_neighbors
from clumpwise.operators.points import as_points, encode_group_key, valid_points
from clumpwise.sources.job_files import bind_folder_parameters
from clumpwise.sources.scratch import checkpoint
from clumpwise.sources.tables import is_write_complete
from clumpwise.streaming.batch_table import BatchTable
from clumpwise.streaming.job import StreamJob, once_per_event
from clumpwise.streaming.point_history import PointHistory

FEED_SCHEMA = "event_id bigint, sent_at timestamp, id bigint, features array<double>"
LABEL_SCHEMA = "event_id bigint, id bigint, status string, cluster_id bigint"


class ClusterAssignment(StreamJob):
    """Assigns each event to a cluster of ``points``, which are clustered once and then saved."""

    input_schema = FEED_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        points: DataFrame,
        rule: Density,
        dimensions: int,
    ):
        super().__init__(spark, folder)
        self._epsilon = rule.epsilon
        self._dimensions = dimensions
        bind_folder_parameters(spark, folder, asdict(rule) | {"dimensions": dimensions})
        if not is_write_complete(spark, folder, "cores"):
            CoreIndex.build(dbscan(valid_points(points, dimensions), rule)).save(
                folder, "cores"
            )
        self._cores = CoreIndex.load(spark, folder, "cores")
        self.events = BatchTable(spark, f"{folder}/events", FEED_SCHEMA)
        self.labels = BatchTable(spark, f"{folder}/labels", LABEL_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return once_per_event(stream)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        events = self.events.write(batch_df, batch_id)
        points = valid_points(as_points(events, "event_id"), self._dimensions)
        assignments = self._cores.assign(points, self._epsilon).selectExpr(
            "id AS event_id", "cluster_id"
        )
        status = (
            when(col("cluster_id").isNull(), "invalid")
            .when(col("cluster_id") == NOISE, "noise")
            .otherwise("assigned")
        )
        labeled_df = events.join(assignments, "event_id", "left").withColumn(
            "status", status
        )
        self.labels.write(labeled_df, batch_id)

    def result(self) -> DataFrame:
        """Return ``id``, ``status`` and ``cluster_id`` for each ``event_id``."""
        return self.labels.read()


def _sum_count_deltas(gains: DataFrame) -> DataFrame:
    return gains.groupBy("id").agg(
        F.sum("n_within").alias("n_within"), F.max("batch_id").alias("batch_id")
    )


class CoreTracking(StreamJob):
    """Incrementally updates the neighbor count of every valid event as new events arrive.

    Each batch writes only count deltas. It reads only nearby tiles of the point history and never
    computes distances between two historical points.
    """

    input_schema = FEED_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, rule: Density, dimensions: int
    ):
        super().__init__(spark, folder)
        self._rule = rule
        self._dimensions = dimensions
        self.points = PointHistory(spark, f"{folder}/points")
        self.counts = BatchTable(
            spark, f"{folder}/counts", "id bigint, n_within bigint", _sum_count_deltas
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        points = valid_points(as_points(stream, "event_id"), self._dimensions)
        return once_per_event(points, "id").select(encode_group_key(), "*")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_points = checkpoint(batch_df)
        epsilon = self._rule.epsilon
        nearby_points = self.points.near(new_points, epsilon, before=batch_id)
        count_deltas = count_neighbors(
            new_points.union(nearby_points), new_points, epsilon
        )
        if batch_id:
            count_deltas = checkpoint(count_deltas)
            affected_points = nearby_points.join(count_deltas, "id", "left_semi")
            count_deltas = count_deltas.union(
                count_neighbors(new_points, affected_points, epsilon)
            )
        self.points.add(new_points, batch_id)
        self.counts.write(count_deltas, batch_id)

    def result(self) -> DataFrame:
        """Return ``n_within`` (including the event itself) and ``is_core`` per ``event_id``."""
        is_core = (col("n_within") >= self._rule.min_pts).alias("is_core")
        return self.counts.read().select(
            col("id").alias("event_id"), "n_within", is_core
        )
