"""Exact DBSCAN (Ester, Kriegel, Sander and Xu, 1996) without materialising all neighbour pairs.

The number of pairs grows quadratically with density, so the algorithm needs only a few of them:

1. Identical vectors are deduplicated into one weighted *site*.
2. Each tile counts neighbours among its own sites, stopping at ``min_pts``. This identifies most
   cores (flagged ``proven``), which the tile groups into local connected components, or *patches*.
   Every other site is a singleton patch.
3. For each pair of nearby tiles, the sites of one are routed to the other. Proven cores only link
   patches. Unproven sites, which have few neighbours in their own tile, get a list of *contacts*:
   their neighbours aggregated by patch. If the cores would be replicated to too many tiles, most
   are pruned first; see :mod:`clumpwise.operators.dense_links`.
4. The contacts determine the remaining cores, the clusters are the connected components of the core
   patches, and every other site is assigned to the cluster of its lowest-id core neighbour.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    min_by,
    raise_error,
    row_number,
    when,
    xxhash64,
)

from clumpwise.kernels import density
from clumpwise.operators import dense_links
from clumpwise.operators.components import label_components
from clumpwise.operators.joins import broadcast_if_small, join_summary
from clumpwise.operators.points import NOISE, encode_group_key, require_valid_radius
from clumpwise.operators.tiles import Tiles, is_canonical_direction
from clumpwise.sources.scratch import checkpoint

SITE_KEY_COLUMNS = ["grp", "features"]
FINGERPRINT_COLUMNS = ["fingerprint_low", "fingerprint_high"]
CONTACT_SCHEMA = (
    "src bigint, dst bigint, weight bigint, first_id bigint, min_pts bigint"
)


@dataclass(frozen=True)
class Density:
    """Core point criterion: at least ``min_pts`` points, including itself, closer than ``epsilon``.

    Both may be columns of the points, as long as ``epsilon`` is constant within a group and
    ``min_pts`` is the same for identical vectors.

    With ``forward``, only neighbours with higher ids count: a point needs at least one to be a
    core, and only those can be its border points. With ``slack``, a pair up to that fraction beyond
    the radius may also count. More cores are then proven within their tile and need no contact list.
    """

    epsilon: float | Column
    min_pts: int | Column
    forward: bool = False
    slack: float = 0.0

    def __post_init__(self) -> None:
        if not isinstance(self.epsilon, Column):
            require_valid_radius(self.epsilon)
        if isinstance(self.min_pts, Column):
            if self.forward:
                raise ValueError("the forward rule needs one min_pts for all points")
        elif self.min_pts < 1:
            raise ValueError(f"min_pts must be at least 1, got {self.min_pts}")
        if self.slack < 0:
            raise ValueError(f"slack must not be negative, got {self.slack}")

    @property
    def kernel_options(self) -> dict:
        """Arguments for the per-tile kernels. The slack bound is exclusive, even after rounding."""
        return {"forward": self.forward, "stretch": 1 + 0.999 * self.slack}


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add a 128-bit hash of the vector as a join key, to avoid shuffling the vector itself."""
    return df.withColumns(
        {name: xxhash64(lit(name), "features") for name in FINGERPRINT_COLUMNS}
    )


def _deduplicate_to_sites(
    points: DataFrame, rule: Density, by: Sequence[str]
) -> DataFrame:
    """Deduplicate vectors into sites, each covering its duplicates from ``id`` to ``last_id``."""
    min_pts = max(rule.min_pts, 2) if rule.forward else rule.min_pts
    reserved_id_error = raise_error(f"the id {NOISE} is reserved for noise")
    keyed = points.select(
        encode_group_key(by),
        when(col("id") == NOISE, reserved_id_error).otherwise(col("id")).alias("id"),
        "features",
        lit(rule.epsilon).cast("double").alias("reach"),
        lit(min_pts).cast("bigint").alias("min_pts"),
    )
    deduplicated = keyed.groupBy(*SITE_KEY_COLUMNS, "reach", "min_pts").agg(
        F.min("id").alias("id"),
        F.max("id").alias("last_id"),
        count("*").alias("n_copies"),
    )
    if not rule.forward:
        return deduplicated.withColumn("weight", col("n_copies"))

    # Among duplicates, the highest ids each have a different neighbour count, so they remain
    # separate sites. All lower ids are cores and share a single site.
    window = Window.partitionBy(xxhash64(*SITE_KEY_COLUMNS), *SITE_KEY_COLUMNS)
    id_rank = row_number().over(window.orderBy(desc("id")))
    ranked = keyed.select(
        *SITE_KEY_COLUMNS, col("id").alias("last_id"), id_rank.alias("from_top")
    )
    first_id = when(col("from_top") == min_pts, col("id")).otherwise(col("last_id"))
    return (
        ranked.filter(col("from_top") <= min_pts)
        .join(deduplicated.drop("last_id"), SITE_KEY_COLUMNS)
        .withColumns({"id": first_id, "weight": lit(1).cast("bigint")})
        .drop("from_top")
    )


def find_patches(points: DataFrame, rule: Density, by: Sequence[str] = ()) -> Tiles:
    """Return tiled sites with ``proven`` and ``patch``, the patch's minimum id (steps 1 and 2)."""
    tiles = Tiles.split(checkpoint(_deduplicate_to_sites(points, rule, by)))
    kernel = partial(density.find_patches, **rule.kernel_options)
    return tiles.annotate(kernel, "proven boolean, patch bigint, tile_spread double")


def route_tile_pairs_once(sites: Tiles) -> DataFrame:
    """Route sites so that each tile pair is compared once; ``mutual`` rows cover both directions."""
    routed = sites.route(sites.points.withColumnRenamed("tile", "home"))
    return routed.withColumn("mutual", is_canonical_direction()).filter(
        "mutual OR (tile = home AND NOT proven)"
    )


def find_contacts(sites: Tiles, rule: Density) -> DataFrame:
    """Return the edges between neighbouring patches ``src`` and ``dst`` (step 3).

    If ``src`` is an unproven site, the row also has its ``min_pts``, and the total ``weight`` and
    lowest id (``first_id``) of its neighbours in ``dst``.
    """
    sites = replace(sites, points=sites.points.drop("last_id", "n_copies"))
    kernel = partial(density.find_contacts, **rule.kernel_options)

    def compute_contacts(routed: DataFrame, targets: Tiles = sites) -> DataFrame:
        return targets.meet(routed, targets.n_points, kernel, CONTACT_SCHEMA).drop(
            "tile"
        )

    def mark_one_way(routed: DataFrame) -> DataFrame:
        return routed.withColumn("mutual", lit(False))

    probes = sites.points.withColumnRenamed("tile", "home")
    proven = probes.filter("proven")
    if not dense_links.is_dense(sites, proven):
        return compute_contacts(route_tile_pairs_once(sites))

    sampled_probes = mark_one_way(dense_links.route_sampled_probes(sites, proven))
    sampled_contacts = checkpoint(
        compute_contacts(sampled_probes, dense_links.sample_target_sites(sites))
    )
    remaining = dense_links.route_remaining_probes(
        sites, proven, label_components(sampled_contacts)
    )
    unproven = sites.route(probes.filter("NOT proven")).withColumn(
        "mutual", is_canonical_direction()
    )
    return sampled_contacts.union(
        compute_contacts(unproven.unionByName(mark_one_way(remaining)))
    )


def find_non_core_sites(contacts: DataFrame) -> DataFrame:
    """Return the non-core sites with their neighbour count, ``n_within``."""
    counts = (
        contacts.filter(col("min_pts").isNotNull())
        .groupBy("grp", col("src").alias("id"), "min_pts")
        .agg(F.sum("weight").alias("n_within"))
    )
    return counts.filter("n_within < min_pts").drop("min_pts")


@dataclass(frozen=True)
class DensityGraph:
    """Checkpointed results of all distance computations; later steps only join and aggregate."""

    sites: Tiles
    contacts: DataFrame
    sparse_sites: DataFrame

    @classmethod
    def build(
        cls, points: DataFrame, rule: Density, by: Sequence[str] = ()
    ) -> DensityGraph:
        """Compute the sites, contacts and non-core sites of ``points``."""
        sites = find_patches(points, rule, by)
        contacts = checkpoint(find_contacts(sites, rule))
        return cls(sites, contacts, checkpoint(find_non_core_sites(contacts)))

    def patch_clusters(self) -> DataFrame:
        """Return the ``component`` of each core patch (``id``) except each cluster's lowest."""
        return label_components(self._core_contacts("left_anti").filter("src != dst"))

    def border_claims(self, patch_clusters: DataFrame) -> DataFrame:
        """Return ``n_cores`` and ``first_id`` per border site ``id`` and adjacent ``cluster_id``."""
        border_contacts = self._with_cluster(
            self._core_contacts("left_semi"), "dst", patch_clusters
        )
        return border_contacts.groupBy("grp", col("src").alias("id"), "cluster_id").agg(
            F.sum("weight").alias("n_cores"), F.min("first_id").alias("first_id")
        )

    def label_sites(self, patch_clusters: DataFrame, rule: Density) -> DataFrame:
        """Return the sites with ``cluster_id``, ``role`` and ``n_within`` (null for cores)."""
        border_contacts = self._core_contacts("left_semi")
        if rule.forward:
            border_contacts = border_contacts.filter("first_id < src")
        assigned_patches = border_contacts.groupBy("grp", col("src").alias("id")).agg(
            min_by("dst", "first_id").alias("host")
        )
        is_core = col("n_within").isNull()
        role = (
            when(is_core, "core")
            .when(col("host").isNotNull(), "border")
            .otherwise("noise")
        )
        sites = (
            with_fingerprint(self.sites.points)
            .join(self._per_site(self.sparse_sites), ["grp", "id"], "left")
            .join(self._per_site(assigned_patches), ["grp", "id"], "left")
            .withColumn("role", role)
            .withColumn("patch", coalesce("host", "patch"))
        )
        # Noise joins on its own patch id, because a null join key would skew it all into one task.
        labelled = self._with_cluster(sites, "patch", patch_clusters)
        return labelled.withColumn(
            "cluster_id", expr(f"if(role = 'noise', {NOISE}, cluster_id)")
        )

    def _per_site(self, df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, self.sites.n_points)

    def _core_contacts(self, src_join_type: str) -> DataFrame:
        """Return contacts to core patches, from non-core sites (semi join) or cores (anti join)."""
        non_core = self._per_site(self.sparse_sites.select("grp", "id"))
        core_contacts = self.contacts.join(
            non_core.toDF("grp", "dst"), ["grp", "dst"], "left_anti"
        )
        return core_contacts.join(
            non_core.toDF("grp", "src"), ["grp", "src"], src_join_type
        )

    def _with_cluster(
        self, df: DataFrame, patch: str, patch_clusters: DataFrame
    ) -> DataFrame:
        lookup = self._per_site(patch_clusters.withColumnRenamed("id", patch))
        joined = df.join(lookup, ["grp", patch], "left")
        return joined.withColumn("cluster_id", coalesce("component", patch))


def join_sites_to_points(
    points: DataFrame, sites: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Join ``columns`` of each site back to its original points, dropping unmatched points.

    The sites must have the columns added by :func:`with_fingerprint`.
    """
    keys = [*FINGERPRINT_COLUMNS, "grp"]
    first_id = col("id").alias("first_id")
    summary = checkpoint(sites.select(*keys, first_id, "last_id", "n_copies", *columns))
    keyed = with_fingerprint(points.select("*", encode_group_key(by)))
    joined = join_summary(keyed, summary, keys, "n_copies")
    return joined.filter("id BETWEEN first_id AND last_id").select(
        *points.columns, *columns
    )


def dbscan(
    points: DataFrame, rule: Density, by: Sequence[str] = (), with_counts: bool = False
) -> DataFrame:
    """Add ``cluster_id`` and ``role`` (core, border or noise) to a set of valid points.

    A cluster's id is its lowest core id, and noise points get ``NOISE``. With ``by``, each group
    is clustered independently, all in one job. ``with_counts`` also adds ``n_within``, the
    neighbour count of each border or noise point. The input is read twice, so persist it first
    if it is expensive to compute.
    """
    graph = DensityGraph.build(points, rule, by)
    sites = graph.label_sites(graph.patch_clusters(), rule)
    columns = (
        ["cluster_id", "role", "n_within"] if with_counts else ["cluster_id", "role"]
    )
    return join_sites_to_points(points, sites, columns, by)
