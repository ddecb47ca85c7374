"""Linking of core patches in dense data, without replicating every core to every nearby tile.

When tiles are not much wider than the radius, every core is near a large fraction of them, and
routing it to all would amplify the shuffle thousands of times. In such data, a small sample of
probes routed just across their tile boundaries already merges nearly all patches into a few
components. Only links between *different* components can then be missing, and each such pair is
searched only from its smaller side, so:

* a core skips tiles that contain no larger component, and the largest component is not routed;
* a core of another giant component is routed only if it is within reach of the oriented bounding
  box (``hull``) of a larger one;
* if only one box is within reach, the core is routed only to that component's tiles that face it.
"""

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, collect_set, least, struct

from clumpwise import settings
from clumpwise.functions.draws import uniform_hash
from clumpwise.kernels.hulls import (
    PCA_SAMPLE_SIZE,
    OrientedBox,
    choose_frame,
    keep_exposed,
    measure_extents,
)
from clumpwise.operators.joins import broadcast_if_small, join_summary
from clumpwise.operators.tasks import CHUNK_VALUES, map_chunks, map_groups
from clumpwise.operators.tiles import TILE_KEYS, Tiles, is_canonical_direction
from clumpwise.sources.scratch import checkpoint
from clumpwise.sources.tables import create_local_table

DENSITY_SAMPLE_SITES = 2000
PROBE_SAMPLE_FRACTION = 1 / 32
# Fraction of a tile's cores that sampled probes are compared with. Missed links are found later.
TARGET_SAMPLE_FRACTION = 1 / 8
# Routing radius of a sampled probe, relative to the spread of its tile's points.
SAMPLE_RADIUS_FACTOR = 0.25
N_GIANTS = 64
# Cap on the total values in all boxes, which are sent to every task. Each box has width**2 values.
MAX_BOX_VALUES = 2**20
COMPONENT_KEY_COLUMNS = ["grp", "component"]
SEARCH_BALL_SCHEMA = "aim array<double>, aim_reach double, sought int"


def is_dense(sites: Tiles, probes: DataFrame) -> bool:
    """Estimate from a sample whether the proven ``probes`` would be routed to too many tiles."""
    max_fanout = settings.CORE_VISITS.get(probes.sparkSession)
    if 2**sites.depth <= 2 * max_fanout:
        return False
    sample_size = min(DENSITY_SAMPLE_SITES, sites.n_points)
    sample = probes.filter(uniform_hash("id", "trial") * sites.n_points < sample_size)
    return (
        sites.route(sample).filter(is_canonical_direction()).count()
        > max_fanout * sample_size
    )


def route_sampled_probes(sites: Tiles, probes: DataFrame) -> DataFrame:
    """Route a sample of proven ``probes``, plus each patch's lowest-id site, to adjacent tiles."""
    is_sampled = (uniform_hash("id", "scouts") < PROBE_SAMPLE_FRACTION) | (
        col("id") == col("patch")
    )
    routing_radius = least("reach", SAMPLE_RADIUS_FACTOR * col("tile_spread"))
    sample = probes.filter(is_sampled).withColumns(
        {"radius": col("reach"), "reach": routing_radius}
    )
    routed = sites.route(sample).filter("tile != home")
    return routed.withColumn("reach", col("radius")).drop("radius")


def sample_target_sites(sites: Tiles) -> Tiles:
    """Restrict the tiles to a sample of their proven sites, plus each patch's lowest-id site."""
    is_sampled = (uniform_hash("id", "hosts") < TARGET_SAMPLE_FRACTION) | (
        col("id") == col("patch")
    )
    targets = sites.points.filter(col("proven") & is_sampled)
    return replace(
        sites, points=targets, n_points=int(TARGET_SAMPLE_FRACTION * sites.n_points)
    )


def _compute_oriented_boxes(cores: DataFrame, chunk_rows: int) -> list[OrientedBox]:
    """Compute one oriented bounding box per ``hull`` index, enclosing all cores with that index."""
    is_sampled = uniform_hash("id", "hull") * col("size") < PCA_SAMPLE_SIZE
    sample = cores.filter(is_sampled | (col("id") == col("component")))
    schema = "origin array<double>, axes array<array<double>>"
    boxes = [
        OrientedBox(row.grp, np.array(row.origin)[:, None], np.array(row.axes))
        for row in sorted(
            map_groups(sample, ["hull", "grp"], choose_frame, schema).collect()
        )
    ]
    kernel = partial(measure_extents, hulls=boxes)
    extents = (
        map_chunks(
            cores, kernel, "hull int, axis int, lo double, hi double", chunk_rows
        )
        .groupBy("hull", "axis")
        .agg(F.min("lo"), F.max("hi"))
    )
    bounds = np.array([row[2:] for row in sorted(extents.collect())]).reshape(
        len(boxes), -1, 2
    )
    return [
        box._replace(lo=extent[:, :1], hi=extent[:, 1:])
        for box, extent in zip(boxes, bounds)
    ]


def _swap_search_ball(cores: DataFrame) -> DataFrame:
    """Swap each core's ``features`` and ``reach`` with the centre and radius of its search ball."""
    renames = {
        "features": "aim",
        "aim": "features",
        "reach": "aim_reach",
        "aim_reach": "reach",
    }
    return cores.toDF(*(renames.get(name, name) for name in cores.columns))


def route_remaining_probes(
    sites: Tiles, probes: DataFrame, known_components: DataFrame
) -> DataFrame:
    """Route the proven ``probes`` that could still link two of the known patch components."""
    patches = (
        probes.groupBy("grp", "home", "patch")
        .count()
        .join(
            known_components.withColumnRenamed("id", "patch"), ["grp", "patch"], "left"
        )
        .withColumn("component", coalesce("component", "patch"))
    )
    sizes = patches.groupBy(COMPONENT_KEY_COLUMNS).agg(F.sum("count").alias("size"))
    patches = checkpoint(patches.join(sizes, COMPONENT_KEY_COLUMNS))
    sort_key = struct("size", "component")
    cores = join_summary(probes, patches.drop("home"), ["grp", "patch"], "count").drop(
        "count"
    )

    n_largest = min(N_GIANTS, MAX_BOX_VALUES // sites.width**2)
    largest = (
        patches.select(*COMPONENT_KEY_COLUMNS, "size")
        .distinct()
        .orderBy(sort_key.desc())
        .take(n_largest)
    )
    rows = [(row.grp, row.component, index) for index, row in enumerate(largest)]
    box_lookup = create_local_table(
        probes.sparkSession, rows, "grp string, component bigint, hull int"
    )
    indexed_cores = cores.join(broadcast(box_lookup), COMPONENT_KEY_COLUMNS, "left")
    chunk_rows = min(
        settings.BATCH_ROWS.get(probes.sparkSession), CHUNK_VALUES // sites.width
    )
    boxes = (
        _compute_oriented_boxes(indexed_cores.filter("hull IS NOT NULL"), chunk_rows)
        if largest
        else []
    )
    kernel = partial(keep_exposed, hulls=boxes)
    schema = f"{cores.schema.toDDL()}, {SEARCH_BALL_SCHEMA}"
    candidates = checkpoint(map_chunks(indexed_cores, kernel, schema, chunk_rows))

    tile_summary = (
        patches.join(broadcast(box_lookup), COMPONENT_KEY_COLUMNS, "left")
        .groupBy("grp", col("home").alias("tile"))
        .agg(F.max(sort_key).alias("top"), collect_set("hull").alias("hulls"))
    )
    return (
        _swap_search_ball(
            sites.route(
                _swap_search_ball(candidates.withColumn("patch", col("component")))
            )
        )
        .join(broadcast_if_small(tile_summary, sites.max_tiles), TILE_KEYS)
        .filter((sort_key < col("top")) & (col("tile") != col("home")))
        .filter("sought IS NULL OR array_contains(hulls, sought)")
        .select(*probes.columns, "tile")
    )
