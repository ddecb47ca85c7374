"""Assignment of new points to existing clusters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clumpwise.operators.dbscan import NOISE
from clumpwise.operators.joins import broadcast_if_small
from clumpwise.operators.neighbors import aggregate_neighbors, store_keyed_points
from clumpwise.operators.points import encode_group_key
from clumpwise.operators.tiles import Tiles
from clumpwise.sources.scratch import checkpoint
from clumpwise.sources.tables import read_table, write_table


@dataclass(frozen=True)
class CoreIndex:
    """Spatial index of a clustering's distinct core vectors, each with its ``cluster_id``."""

    tiles: Tiles

    @classmethod
    def build(cls, clustered: DataFrame) -> CoreIndex:
        """Index the core points in the output of :func:`~clumpwise.operators.dbscan.dbscan`."""
        cores = (
            clustered.filter(col("role") == "core")
            .groupBy(encode_group_key(), "features", "cluster_id")
            .agg(F.min("id").alias("id"))
        )
        return cls(Tiles.split(checkpoint(cores.withColumn("value", col("id")))))

    @classmethod
    def load(cls, spark: SparkSession, directory: str, name: str) -> CoreIndex:
        """Read an index written by :meth:`save`."""
        return cls(Tiles.load(read_table(spark, directory, name)))

    def save(self, directory: str, name: str) -> None:
        """Write the index as a table."""
        write_table(self.tiles.points, directory, name)

    def assign(self, points: DataFrame, epsilon: float) -> DataFrame:
        """Label each valid point with the ``cluster_id`` of the lowest-id core within ``epsilon``.

        Points with no core in range get ``NOISE``. The existing clusters are not updated.
        """
        cluster_lookup = self.tiles.points.select("value", "cluster_id")
        matches = aggregate_neighbors(
            store_keyed_points(points), self.tiles, epsilon, "min"
        ).join(broadcast_if_small(cluster_lookup, self.tiles.n_points), "value")
        labelled = points.join(matches.select("id", "cluster_id"), "id", "left")
        return labelled.fillna({"cluster_id": NOISE})
