"""Versioned storage for clustered points, with upserts and incremental reclustering."""

from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from clumpwise.functions.vectors import is_valid_vector
from clumpwise.operators.dbscan import NOISE, Density, dbscan
from clumpwise.operators.joins import broadcast_if_small, join_lookup
from clumpwise.operators.neighbors import (
    aggregate_neighbors,
    store_keyed_points,
    tile_weighted_sites,
)
from clumpwise.operators.points import encode_group_key, valid_points
from clumpwise.operators.versions import latest
from clumpwise.sources.files import StoragePath
from clumpwise.sources.job_files import bind_folder_parameters
from clumpwise.sources.scratch import checkpoint
from clumpwise.sources.tables import is_write_complete, table_path, write_table

NEVER_CORE = 2**62
POINT_COLUMNS = ["id", "features", "sent_at", "event_id"]
VERSION_SCHEMA = """id bigint, features array<double>, sent_at timestamp, event_id bigint,
    cluster_id bigint, role string, previous_cluster_id bigint, version int"""


def _upsert_rows(target: DataFrame, updates: DataFrame, max_updates: int) -> DataFrame:
    """Upsert ``updates``, which has at most ``max_updates`` rows, into ``target`` by ``id``."""
    unchanged = target.join(
        broadcast_if_small(updates.select("id"), max_updates), "id", "left_anti"
    )
    return unchanged.unionByName(updates)


@dataclass(frozen=True)
class ClusterStore:
    """A versioned table with ``id``, ``features``, ``cluster_id`` and ``role``.

    Each row also stores the ``sent_at`` and ``event_id`` of its latest event, and
    ``previous_cluster_id``, its cluster before the last update. Invalid vectors are retained as
    tombstones with a null cluster, so that a late-arriving older event cannot restore the point.

    An update reclusters only the affected points and writes only the changed rows. Every
    ``snapshot_interval``-th version is a full snapshot instead, and reads start from the latest
    one. Incomplete versions are ignored, so a failed update leaves the previous version current.
    """

    spark: SparkSession
    folder: str
    epsilon: float
    min_pts: int
    dimensions: int
    snapshot_interval: int = 16

    def __post_init__(self) -> None:
        rule = Density(self.epsilon, self.min_pts)
        storage_params = {
            "dimensions": self.dimensions,
            "snapshot_interval": self.snapshot_interval,
        }
        bind_folder_parameters(self.spark, self.folder, asdict(rule) | storage_params)

    def create(self, points: DataFrame) -> DataFrame:
        """Cluster the points and write them as the first version."""
        if self._n_versions():
            raise ValueError(f"{self.folder} already holds a clustered point set")
        rule = Density(self.epsilon, self.min_pts)
        clustered = dbscan(valid_points(points, self.dimensions), rule)
        labeled = points.join(
            clustered.select("id", "cluster_id", "role"), "id", "left"
        )
        null_event_columns = dict.fromkeys(("sent_at", "event_id"), lit(None))
        self._write(
            labeled.withColumns(
                null_event_columns | {"previous_cluster_id": col("cluster_id")}
            )
        )
        return self.current()

    def current(self) -> DataFrame:
        """Return the table as of the latest complete version."""
        last_version = self._n_versions() - 1
        snapshot_version = last_version - last_version % self.snapshot_interval
        df = self._read([snapshot_version])
        if last_version > snapshot_version:
            updates = self._read(range(snapshot_version + 1, last_version + 1))
            df = _upsert_rows(df, latest(updates, ["id"], ["version"]), updates.count())
        previous_cluster_id = expr(
            f"if(version = {last_version}, previous_cluster_id, cluster_id)"
        )
        return df.withColumn("previous_cluster_id", previous_cluster_id).drop("version")

    def apply(self, events: DataFrame) -> DataFrame:
        """Upsert events (``event_id``, ``sent_at``, ``id``, ``features``) and update the clusters.

        Events are deduplicated per id by latest ``sent_at``, then highest ``event_id``, and applied
        only if newer than the stored row, so replaying a feed is idempotent. The resulting clusters
        match a full recomputation.
        """
        stored = self.current()
        old_rows = stored.select("id", struct("*").alias("old"))
        changes = checkpoint(
            latest(events, ["id"], ["sent_at", "event_id"])
            .join(old_rows, "id", "left")
            .filter(
                struct("sent_at", "event_id") > struct("old.sent_at", "old.event_id")
            )
            .select(
                *POINT_COLUMNS,
                "old.cluster_id",
                "old.role",
                col("old.features").alias("vacated"),
            )
        )
        n_changes = changes.count()
        if not n_changes:
            return stored

        columns = encode_group_key(), *POINT_COLUMNS, "cluster_id", "role"
        merged = _upsert_rows(
            stored.select(*columns), changes.select(*columns), n_changes
        )
        invalid = changes.filter(~is_valid_vector(col("features"), self.dimensions))
        changed_ids = broadcast_if_small(
            changes.select("id", lit(True).alias("moved")), n_changes
        )
        is_changed = (
            "moved OR cluster_id != previous_cluster_id OR role != previous_role"
        )
        updates = (
            self._cluster_affected(merged, changes)
            .join(changed_ids, "id", "left")
            .filter(is_changed)
            .select(stored.columns)
            .unionByName(
                invalid.selectExpr(*POINT_COLUMNS, "cluster_id AS previous_cluster_id"),
                True,
            )
        )
        if self._n_versions() % self.snapshot_interval == 0:
            updates = checkpoint(updates)
            unchanged = stored.withColumn("previous_cluster_id", col("cluster_id"))
            updates = _upsert_rows(unchanged, updates, updates.count())
        self._write(updates)
        return self.current()

    def _cluster_affected(self, merged: DataFrame, changes: DataFrame) -> DataFrame:
        """Recluster only the points that the old or new position of a changed vector can affect.

        Points within one radius of such a position may gain or lose core status, those within two
        may lose the core point they are assigned to, and those within three may be its replacement.
        All of these are reclustered, along with every member of their previous clusters. Beyond
        the first radius, a point's stored role is used instead of its neighbor count.
        """
        points = valid_points(merged, self.dimensions)
        positions = changes.select(
            explode(array("features", "vacated")).alias("features")
        )
        indexed_positions = valid_points(positions, self.dimensions).withColumn(
            "id", monotonically_increasing_id()
        )
        sites = tile_weighted_sites(store_keyed_points(indexed_positions))

        def find_ids_within(candidates: DataFrame, n_radii: float) -> DataFrame:
            query_points = candidates.select("grp", "id", "features")
            return aggregate_neighbors(
                query_points, sites, n_radii * self.epsilon, "sum"
            ).select("id")

        nearby_points = checkpoint(
            points.join(find_ids_within(points, 3.001), "id", "left_semi")
        )
        in_cluster = coalesce("cluster_id", lit(NOISE)) != NOISE
        affected_clusters = nearby_points.select("cluster_id").union(
            changes.select("cluster_id")
        )
        affected_clusters = checkpoint(affected_clusters.filter(in_cluster).distinct())
        members = join_lookup(
            points.filter(in_cluster), affected_clusters, ["cluster_id"]
        )
        affected_points = members.unionByName(nearby_points.filter(~in_cluster))

        neighbor_ids = find_ids_within(nearby_points, 1).withColumn("near", lit(True))
        min_pts = when(col("near"), self.min_pts).when(col("role") == "core", 1)
        region = affected_points.join(neighbor_ids, "id", "left").select(
            *POINT_COLUMNS,
            col("cluster_id").alias("previous_cluster_id"),
            col("role").alias("previous_role"),
            min_pts.otherwise(NEVER_CORE).alias("needs"),
        )
        return dbscan(checkpoint(region), Density(self.epsilon, col("needs")))

    def _read(self, versions: Iterable[int]) -> DataFrame:
        paths = (table_path(self.folder, self._name(version)) for version in versions)
        return self.spark.read.schema(VERSION_SCHEMA).parquet(*paths)

    def _write(self, df: DataFrame) -> None:
        version = self._n_versions()
        columns = (
            col(f.name).cast(f.dataType) for f in StructType.fromDDL(VERSION_SCHEMA)
        )
        versioned = df.withColumn("version", lit(version)).select(*columns)
        write_table(versioned, self.folder, self._name(version))

    def _n_versions(self) -> int:
        names = StoragePath(self.spark, self.folder).names()
        count = sum(name.startswith("version-") for name in names)
        last_incomplete = count and not is_write_complete(
            self.spark, self.folder, self._name(count - 1)
        )
        return count - 1 if last_incomplete else count

    @staticmethod
    def _name(version: int) -> str:
        return f"version-{version:06d}"
