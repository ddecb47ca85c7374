"""Spatial partitioning: the basis of every distance join in the library.

Points are split into *tiles* of roughly equal row count, so dense regions get more tiles.
A *probe* (query point) is joined only to the tiles whose bounding box lies within its ``reach``,
and a kernel then compares each tile with the probes routed to it. DataFrames have these columns:

``grp``       the group key; points in different groups are never compared
``id``        unique within a group
``features``  a valid vector
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    size,
)

from clumpwise import settings
from clumpwise.functions.draws import uniform_hash
from clumpwise.kernels.arrow import Kernel
from clumpwise.kernels.geometry import choose_cuts
from clumpwise.operators.boxes import (
    MAX_AXES,
    BoxTree,
    end_codegen_stage,
    select_widest_axes,
)
from clumpwise.operators.joins import broadcast_if_small
from clumpwise.operators.tasks import (
    union_probes_and_targets,
    map_groups_round_robin,
    map_groups,
    cogroup_round_robin,
)
from clumpwise.session import get_parallelism
from clumpwise.sources.scratch import checkpoint

TILE_KEYS = ["grp", "tile"]
MIN_TILE_ROWS = 128
SAMPLE_ROWS_PER_TILE = 64
MIN_SAMPLE_ROWS = 2048
CUTS_SCHEMA = "cut_axis array<int>, cut_value array<double>, cut_id array<bigint>"
# Number of cuts that count as one narrow row in a broadcast, and that fit in one codegen method.
CUTS_PER_ROW = 8
CUTS_PER_STAGE = 5
# Up to this many rows, skew is harmless even if every probe is routed to the same tile.
MIN_SKEW_CHECK_ROWS = 100_000
LOAD_SAMPLE_ROWS = 20_000
LOAD_SAMPLE_FRACTION = 1 / 16


def is_canonical_direction() -> Column:
    """Select exactly one direction between ``home`` and another ``tile``, balanced across tiles."""
    return expr("home != tile AND (home < tile) = ((home + tile) % 2 = 0)")


def _rows_for_width(n_rows: int, width: int) -> int:
    return max(1, n_rows * MAX_AXES // max(width, MAX_AXES))


def _tile_sizes(points: DataFrame) -> DataFrame:
    width = F.max(size("features")).alias("width")
    return points.groupBy(TILE_KEYS).agg(count("*").alias("count"), width)


@dataclass(frozen=True)
class _TileSplits:
    """The cuts that bisect each oversized tile up to ``depth`` times."""

    table: DataFrame
    depth: int

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        tile_sizes: DataFrame,
        n_regions: int,
        capacity: int,
        depth: int,
    ) -> _TileSplits:
        """Choose cuts from a bounded sample of each of at most ``n_regions`` oversized tiles."""
        split_depth = least(ceil(log2(col("count") / capacity)), lit(depth)).cast("int")
        oversized_tiles = tile_sizes.filter(col("count") > capacity).withColumn(
            "n_halvings", split_depth
        )
        sample_size = greatest(
            SAMPLE_ROWS_PER_TILE * F.pow(2, "n_halvings"), lit(MIN_SAMPLE_ROWS)
        )
        sample_df = (
            points.join(broadcast_if_small(oversized_tiles, n_regions), TILE_KEYS)
            .filter(uniform_hash("id", "cuts") * col("count") < sample_size)
            .select(*TILE_KEYS, "id", "n_halvings", "features")
        )
        cuts_df = checkpoint(map_groups(sample_df, TILE_KEYS, choose_cuts, CUTS_SCHEMA))
        return cls(
            broadcast_if_small(cuts_df, n_regions * math.ceil(2**depth / CUTS_PER_ROW)),
            depth,
        )

    def apply(self, points: DataFrame) -> DataFrame:
        """Append one bit per cut to each point's tile number, recording which side it lies on."""
        coordinate = "get(features, get(cut_axis, node))"
        cut_value = "get(cut_value, node)"
        is_above_cut = f"{coordinate} > {cut_value} OR ({coordinate} = {cut_value} AND id > get(cut_id, node))"
        traversal_df = points.join(self.table, TILE_KEYS, "left").withColumn(
            "node", lit(1)
        )
        for level in range(self.depth):
            if level and level % CUTS_PER_STAGE == 0:
                traversal_df = end_codegen_stage(traversal_df)
            traversal_df = traversal_df.withColumn(
                "node", expr(f"2 * node + if({is_above_cut}, 1, 0)")
            )
        tile = expr(f"shiftleft(tile - 1, {self.depth}) + node")
        return traversal_df.withColumn("tile", tile).select(points.columns)


@dataclass(frozen=True)
class Tiles:
    """Points with a ``depth``-bit ``tile`` number; tiles sharing a prefix are spatially close."""

    points: DataFrame
    width: int
    n_points: int
    n_groups: int
    max_tiles: int
    depth: int
    cuts: tuple[_TileSplits, ...] = ()
    scale: int = 1

    @classmethod
    def split(
        cls, points: DataFrame, capacity: int | None = None, scale: int = 1
    ) -> Tiles:
        """Partition ``points`` into tiles. They are scanned repeatedly, so should be materialized.

        Each pass samples the regions that are still too large and bisects them recursively,
        so three passes are enough for trillions of points. The points are not shuffled as long
        as the cuts are small enough to broadcast. If ``capacity`` (in rows) is omitted, tiles are
        small enough for every core to get one. ``scale`` multiplies the limits on rows per tile
        and on probes per task.
        """
        spark = points.sparkSession
        points = points.withColumn("tile", lit(0).cast("bigint"))
        tile_sizes = checkpoint(_tile_sizes(points))
        n_groups, n_points, largest_tile_rows, width = tile_sizes.selectExpr(
            "count(*)", "nvl(sum(count), 0)", "nvl(max(count), 0)", "nvl(max(width), 1)"
        ).first()
        rows_per_core = max(MIN_TILE_ROWS, math.ceil(n_points / get_parallelism(spark)))
        max_rows = _rows_for_width(scale * settings.TILE_ROWS.get(spark), width)
        capacity = capacity or min(rows_per_core, max_rows)
        # Use a lower fan-out per pass for wider vectors, so that samples take no more memory.
        max_fanout = _rows_for_width(2 ** settings.SPLIT_DEPTH.get(spark), width)
        max_depth = max(1, max_fanout.bit_length() - 1)
        max_split_tiles = 2 * n_points // capacity

        splits, n_regions = [], n_groups
        while largest_tile_rows > capacity:
            required_depth = math.ceil(math.log2(largest_tile_rows / capacity))
            depth = min(required_depth, max_depth)
            splits.append(
                _TileSplits.fit(
                    points, tile_sizes, min(n_regions, max_split_tiles), capacity, depth
                )
            )
            points = splits[-1].apply(points)
            if depth == required_depth:
                break
            tile_sizes = checkpoint(_tile_sizes(points))
            n_regions, largest_tile_rows = tile_sizes.selectExpr(
                "count(*)", "max(count)"
            ).first()
        depth = sum(split.depth for split in splits)
        max_tiles = n_regions + max_split_tiles
        return cls(
            points, width, n_points, n_groups, max_tiles, depth, tuple(splits), scale
        )

    @classmethod
    def load(cls, points: DataFrame) -> Tiles:
        """Build an instance from materialized points that already have a ``tile`` column."""
        stats = _tile_sizes(points).selectExpr(
            "nvl(max(width), 1) AS width",
            "nvl(sum(count), 0) AS n_points",
            "count(DISTINCT grp) AS n_groups",
            "count(*) AS max_tiles",
            "length(bin(nvl(max(tile), 0))) AS depth",
        )
        return cls(points, **stats.first().asDict())

    def per_tile(self, df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
        """Run a kernel on each tile's rows of ``df``, which should have about one row per point."""
        return map_groups_round_robin(
            df, TILE_KEYS, *self._turns(TILE_KEYS, self.n_points), kernel, schema
        )

    def annotate(self, kernel: Kernel, added_schema: str) -> Tiles:
        """Run a kernel on each tile separately and checkpoint the points with the added columns."""
        schema = f"{self.points.drop(*TILE_KEYS).schema.toDDL()}, {added_schema}"
        return replace(
            self, points=checkpoint(self.per_tile(self.points, kernel, schema))
        )

    def locate(self, probes: DataFrame) -> DataFrame:
        """Assign each probe to a single ``tile`` using the cuts fitted by :meth:`split`."""
        initial_df = probes.withColumn("tile", lit(0).cast("bigint"))
        return reduce(lambda df, split: split.apply(df), self.cuts, initial_df)

    def route(self, probes: DataFrame) -> DataFrame:
        """Return one row per probe and ``tile`` whose bounding box is within the probe's ``reach``."""
        return self._boxes.route(probes)

    def route_or_enclose(
        self, probes: DataFrame, fold: str
    ) -> tuple[DataFrame, DataFrame]:
        """Like :meth:`route`, but skip bounding boxes that lie entirely within a probe's reach.

        For those boxes, the second DataFrame holds ``grp``, ``id`` and the sum or minimum of the
        points' ``value``. Dense regions are thus aggregated per box rather than per pair.
        """
        return self._boxes.route_or_enclose(probes, fold)

    def meet(
        self, routed_probes: DataFrame, n_probes: int, kernel: Kernel, schema: str
    ) -> DataFrame:
        """Run ``kernel(probes, targets)`` on each tile and the probes routed to it.

        Hot tiles are salted: the tile is replicated, and each copy handles one slice of its probes.
        """
        df = union_probes_and_targets(routed_probes, self.points)
        keys = TILE_KEYS
        n_rows = self.n_points
        max_probe_rows = _rows_for_width(
            settings.PROBE_ROWS.get(df.sparkSession), self.width
        )
        if max(n_probes, self.n_points) > min(max_probe_rows, MIN_SKEW_CHECK_ROWS):
            df, n_routed_rows = self._in_slices(
                df, n_probes, self.scale * max_probe_rows
            )
            keys = [*TILE_KEYS, "slice"]
            n_rows = n_rows + n_routed_rows
        batch_rows = _rows_for_width(
            settings.BATCH_ROWS.get(df.sparkSession), self.width
        )
        group_index, n_tasks = self._turns(keys, n_rows)
        return cogroup_round_robin(
            df, keys, group_index, n_tasks, kernel, schema, batch_rows
        ).drop("slice")

    def _in_slices(
        self, df: DataFrame, n_probes: int, max_probe_rows: int
    ) -> tuple[DataFrame, int]:
        """Salt each probe with one ``slice`` of its tile and replicate targets to every slice.

        Also returns the number of routed probe rows. With few probes, the count is exact and tiles
        without probes are dropped. Otherwise a sample is enough to detect the hot tiles.
        """
        sample_fraction = min(
            1.0,
            max(LOAD_SAMPLE_ROWS, LOAD_SAMPLE_FRACTION * self.n_points)
            / max(n_probes, 1),
        )
        sampled_probes = df.filter(
            col("is_probe") & (uniform_hash("id", "load") < sample_fraction)
        )
        tile_load = checkpoint(
            sampled_probes.groupBy(TILE_KEYS).agg(
                (count("*") / sample_fraction).alias("visits")
            )
        )
        n_probed_tiles, n_routed_rows = tile_load.selectExpr(
            "count(*)", "nvl(bigint(sum(visits)), 0)"
        ).first()
        max_rows_per_core = 1.5 * n_routed_rows / get_parallelism(df.sparkSession)
        slice_rows = min(max_probe_rows, max(LOAD_SAMPLE_ROWS, max_rows_per_core))

        slice_counts = tile_load.select(
            *TILE_KEYS, ceil(col("visits") / slice_rows).alias("n_slices")
        )
        if sample_fraction == 1:
            joined_df = df.join(
                broadcast_if_small(slice_counts, n_probed_tiles), TILE_KEYS
            )
        else:
            hot_tiles = broadcast_if_small(
                slice_counts.filter("n_slices > 1"), int(n_routed_rows / slice_rows)
            )
            joined_df = df.join(hot_tiles, TILE_KEYS, "left").fillna({"n_slices": 1})
        salt_expr = "if(is_probe, array(pmod(xxhash64(id), n_slices)), sequence(0, n_slices - 1))"
        return (
            joined_df.withColumn("slice", explode(expr(salt_expr))).drop("n_slices"),
            n_routed_rows,
        )

    def _turns(self, keys: list[str], n_rows: int) -> tuple[Column, int]:
        """Return the group index and the number of tasks for round-robin partitioning."""
        n_cores = get_parallelism(self.points.sparkSession)
        tile_rows = _rows_for_width(settings.TILE_ROWS.default, self.width)
        # Each group's tiles start at a hashed offset, so extra tasks are needed to limit collisions.
        n_tasks = max(min(self.n_groups, 3) * n_cores, 2 * n_rows // tile_rows)
        return col("tile") + F.hash(*(key for key in keys if key != "tile")), n_tasks

    @cached_property
    def _boxes(self) -> BoxTree:
        axes = select_widest_axes(self.points, self.width, self.n_points)
        return BoxTree.measure(
            self.points, axes, self.width, self.depth, self.max_tiles
        )
