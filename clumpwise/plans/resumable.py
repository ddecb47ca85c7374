"""A clustering job that another Spark application can resume after a stop or failure."""

import logging
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame

from clumpwise.operators import dbscan
from clumpwise.operators.points import valid_points
from clumpwise.operators.tiles import Tiles
from clumpwise.sources.files import StoragePath
from clumpwise.sources.job_files import bind_folder_parameters
from clumpwise.sources.tables import (
    is_write_complete,
    read_table,
    table_path,
    write_table,
)

log = logging.getLogger(__name__)

RESULT_TABLE = "assignments"


class ResumableClustering:
    """Checkpoints each stage as a table under ``<folder>/progress`` and skips completed stages.

    The folder is bound to the run's parameters and input fingerprint; reopening it with different
    ones raises ``ValueError``. The result is published to ``<folder>/assignments.parquet`` only
    once it is fully written.
    """

    def __init__(
        self, points: DataFrame, rule: dbscan.Density, dimensions: int, folder: str
    ):
        self._spark = points.sparkSession
        self._points = valid_points(points, dimensions).select("id", "features")
        self._rule = rule
        self._folder = folder
        self._progress = f"{folder}/progress"
        fingerprint = self._points.selectExpr(
            "count(*)", "bit_xor(xxhash64(id, features))"
        ).first()
        parameters = asdict(rule) | {
            "dimensions": dimensions,
            "input": list(fingerprint),
        }
        bind_folder_parameters(self._spark, self._progress, parameters)

    def find_cores(self) -> dbscan.DensityGraph:
        """Identify the core points by running the distance stages, which dominate the cost."""
        sites = Tiles.load(
            self._stage(
                "sites", lambda: dbscan.find_patches(self._points, self._rule).points
            )
        )
        contacts = self._stage(
            "contacts", lambda: dbscan.find_contacts(sites, self._rule)
        )
        non_core_sites = self._stage(
            "sparse_sites", lambda: dbscan.find_non_core_sites(contacts)
        )
        return dbscan.DensityGraph(sites, contacts, non_core_sites)

    def finish(self) -> DataFrame:
        """Run any remaining stages and return the published ``id``, ``cluster_id`` and ``role``."""
        if not is_write_complete(self._spark, self._folder, RESULT_TABLE):
            self._stage(RESULT_TABLE, self._assignments)
            staging_path = StoragePath(
                self._spark, table_path(self._progress, RESULT_TABLE)
            )
            staging_path.rename(table_path(self._folder, RESULT_TABLE))
        return read_table(self._spark, self._folder, RESULT_TABLE)

    def _assignments(self) -> DataFrame:
        graph = self.find_cores()
        sites = graph.label_sites(
            self._stage("patch_clusters", graph.patch_clusters), self._rule
        )
        return dbscan.join_sites_to_points(
            self._points, sites, ["cluster_id", "role"]
        ).drop("features")

    def _stage(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        if is_write_complete(self._spark, self._progress, name):
            log.info("stage %s is already done", name)
            return read_table(self._spark, self._progress, name)
        return write_table(compute(), self._progress, name)
