"""Bounding box hierarchy over tiles, and the joins that route probe points to nearby tiles."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    percentile,
    posexplode,
    shiftright,
)

from clumpwise import settings
from clumpwise.functions.draws import uniform_hash
from clumpwise.operators.joins import broadcast_if_small
from clumpwise.sources.scratch import checkpoint

# Maximum number of axes per box; those with the widest spread are used. The distance over a subset
# of axes is a lower bound on the full distance, so no neighbour is missed.
MAX_AXES = 16
AXES_SAMPLE_ROWS = 2048
# Each parent has at most 2**4 children, so a probe tests a few dozen boxes instead of all of them.
MAX_FANOUT_BITS = 4
# Relative floating-point tolerance, always applied in favour of including a tile.
MARGIN = 1e-12


def end_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without shuffling.

    The JVM does not JIT-compile methods over 8,000 bytes, and two box tests in one exceed that.
    """
    return df.coalesce(2**31 - 1)


def select_widest_axes(
    points: DataFrame, n_dims: int, n_points: int
) -> tuple[int, ...]:
    """Return up to ``MAX_AXES`` axes with the widest 10th-90th percentile range in a sample."""
    if n_dims <= MAX_AXES:
        return tuple(range(n_dims))
    sample = points.filter(uniform_hash("id", "axes") * n_points < AXES_SAMPLE_ROWS)
    spreads = (
        sample.select(posexplode("features").alias("axis", "x"))
        .groupBy("axis")
        .agg((percentile("x", 0.9) - percentile("x", 0.1)).alias("spread"))
    )
    widest = spreads.orderBy(desc("spread"), "axis").take(MAX_AXES)
    return tuple(sorted(row.axis for row in widest))


def _box_distance_sql(axes: Sequence[int]) -> str:
    """Return SQL for the distance from a probe to a box, written without branches for speed."""
    gaps = [f"(abs(x{axis} - centre{axis}) - half{axis})" for axis in axes]
    return f"sqrt(0.5d * ({' + '.join(f'{g} * ({g} + abs({g}))' for g in gaps)}))"


def _to_centred_boxes(bounds: DataFrame, axes: Sequence[int], n_dims: int) -> DataFrame:
    """Add each box's per-axis ``centre`` and ``half`` width, and its ``diagonal``."""
    columns = []
    for axis in axes:
        lo, hi = f"0.5d * lo{axis}", f"0.5d * hi{axis}"
        half_width = f"{hi} - {lo} + {MARGIN}d * (abs({hi}) + abs({lo}))"
        # Non-nullable columns produce much smaller generated code.
        columns.append(f"nvl({lo} + {hi}, 0d) AS centre{axis}")
        columns.append(f"least({half_width}, {sys.float_info.max}d) AS half{axis}")
    sum_of_squares = " + ".join(f"half{axis} * half{axis}" for axis in axes)
    diagonal = (
        expr(f"2 * sqrt({sum_of_squares})") if n_dims <= MAX_AXES else lit(math.inf)
    )
    return bounds.selectExpr("*", *columns).withColumn("diagonal", diagonal)


@dataclass(frozen=True)
class BoxTree:
    """Bounding boxes by level, from the root to single tiles; one per ``grp`` and ``tile`` prefix."""

    levels: list[DataFrame]
    axes: Sequence[int]
    fanout_bits: int

    @classmethod
    def measure(
        cls,
        points: DataFrame,
        axes: Sequence[int],
        n_dims: int,
        depth: int,
        max_tiles: int,
    ) -> BoxTree:
        """Build the tree from tiled points, with per-box sum and minimum of ``value`` if present."""
        n_levels = max(1, math.ceil(depth / MAX_FANOUT_BITS))
        fanout_bits = math.ceil(depth / n_levels)
        agg_specs = [("min", f"features[{axis}]", f"lo{axis}") for axis in axes]
        agg_specs += [("max", f"features[{axis}]", f"hi{axis}") for axis in axes]
        if "value" in points.columns:
            agg_specs += [("try_sum", "value", "box_sum"), ("min", "value", "box_min")]
        point_aggs = [
            expr(f"{func}({source}) AS {name}") for func, source, name in agg_specs
        ]
        box_aggs = [expr(f"{func}({name}) AS {name}") for func, _, name in agg_specs]
        bounds = points.groupBy("grp", "tile").agg(*point_aggs)
        levels = []
        for level in range(n_levels):
            if level:
                parent = shiftright("tile", fanout_bits).alias("tile")
                bounds = levels[0].groupBy("grp", parent).agg(*box_aggs)
            # Checkpoint after deriving the columns: pushing a filter down through so many of them
            # makes the optimiser infer exponentially many constraints.
            levels.insert(0, checkpoint(_to_centred_boxes(bounds, axes, n_dims)))

        is_small = max_tiles <= settings.BROADCAST_ROWS.get(points.sparkSession)
        hinted_levels = [
            broadcast_if_small(df, max_tiles if is_small else df.count())
            for df in levels
        ]
        return cls(hinted_levels, axes, fanout_bits)

    def route(self, probes: DataFrame) -> DataFrame:
        """Return one row per probe and ``tile`` whose box is within the probe's ``reach``."""
        candidates = self._start(probes)
        is_near = f"{_box_distance_sql(self.axes)} <= {1 + MARGIN}d * reach"
        for boxes in self.levels:
            candidates = self._descend(candidates, boxes).filter(is_near)
        return end_codegen_stage(candidates.select(*probes.columns, "tile"))

    def route_or_enclose(
        self, probes: DataFrame, fold: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return probe-tile pairs partly within reach, and aggregates of fully enclosed boxes."""
        # A box is partly within reach if its distance is between reach - diagonal and reach. Using
        # the offset from that range's midpoint lets each predicate compute the distance only once.
        half_range = "least(diagonal / 2, reach)"
        offset = f"{_box_distance_sql(self.axes)} - (reach - {half_range})"
        tolerance = f"({half_range} + {MARGIN}d * reach)"
        candidates, enclosed_dfs = self._start(probes), []
        for boxes in self.levels:
            pairs = self._descend(candidates, boxes)
            enclosed = pairs.filter(f"diagonal < reach AND {offset} < -{tolerance}")
            enclosed_dfs.append(
                enclosed.selectExpr("grp", "id", f"box_{fold} AS value")
            )
            candidates = pairs.filter(f"abs({offset}) <= {tolerance}")
        candidates = end_codegen_stage(candidates.select(*probes.columns, "tile"))
        return candidates, reduce(DataFrame.unionByName, enclosed_dfs)

    def _start(self, probes: DataFrame) -> DataFrame:
        return probes.selectExpr(
            "*", *(f"nvl(features[{a}], 0d) AS x{a}" for a in self.axes)
        )

    def _descend(self, candidates: DataFrame, boxes: DataFrame) -> DataFrame:
        """Join each probe to the ``boxes`` whose parent it matched at the previous level."""
        if boxes is self.levels[0]:
            return end_codegen_stage(candidates).join(boxes, "grp")
        keyed = candidates.withColumn("parent", col("tile")).drop(
            *boxes.drop("grp").columns
        )
        children = boxes.withColumn("parent", shiftright("tile", self.fanout_bits))
        return end_codegen_stage(keyed).join(children, ["grp", "parent"])
