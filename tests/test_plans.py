"""Test the physical plan properties that the operators need to scale to large inputs."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from clumpwise import settings
from clumpwise.operators import components, dbscan, dense_links
from clumpwise.operators.dbscan import (
    Density,
    find_contacts,
    find_patches,
    route_tile_pairs_once,
)
from clumpwise.operators.neighbors import (
    flag_core_points,
    find_epsilon_pairs,
    store_keyed_points,
    route_to_neighbor_tiles,
)
from clumpwise.operators.pair_estimates import estimate_min_reach
from clumpwise.operators.tiles import Tiles
from clumpwise.operators.versions import latest
from clumpwise.queries import features, profiles
from clumpwise.sources.scratch import checkpoint, get_scratch_folder
from tests.support import brute_force
from tests.support.shapes import create_points_df, shape

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000


def get_query_plan(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


def contacts(points):
    density = Density(1.0, 5)
    return find_contacts(find_patches(points, density), density)


@pytest.mark.parametrize(
    "operator",
    [
        contacts,
        lambda points: find_epsilon_pairs(points, 1),
        lambda points: flag_core_points(points, 1, 5),
    ],
    ids=["contacts", "pairs", "counts"],
)
def test_distance_joins_are_equi_joins_within_codegen_size_limit(
    spark, tiny_limits, capsys, operator
):
    df = operator(create_points_df(spark, *shape("wide")))
    df.collect()
    plan = get_query_plan(df, capsys, "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < HUGE_METHOD_LIMIT
    )
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


@pytest.fixture
def fixed_plans(spark, tiny_limits):
    """Disable adaptive query execution, which would mask key skew on inputs this small."""
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield
    spark.conf.set("spark.sql.adaptive.enabled", True)


def test_label_join_does_not_shuffle_feature_vectors(
    spark, fixed_plans, capsys, monkeypatch
):
    points = checkpoint(create_points_df(spark, *shape("clumps")))
    density = Density(1.0, 5)
    graph = dbscan.DensityGraph.build(points, density)
    sites = graph.label_sites(graph.patch_clusters(), density)
    plans = []

    def record_plan_and_checkpoint(df):
        plans.append(get_query_plan(df, capsys))
        return checkpoint(df)

    monkeypatch.setattr(dbscan, "checkpoint", record_plan_and_checkpoint)
    labeled_df = dbscan.join_sites_to_points(points, sites, ["cluster_id"]).drop(
        "features"
    )
    assert record_plan_and_checkpoint(labeled_df).count() == 300
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    assert shuffle_inputs and not any(
        "features" in columns for columns in shuffle_inputs
    )


def test_high_degree_vertex_does_not_skew_partitions(spark, fixed_plans, monkeypatch):
    partition_sizes = []

    def checkpoint_and_record_sizes(df):
        checkpointed_df = checkpoint(df)
        partition_sizes.extend(
            n
            for _, n in checkpointed_df.groupBy(spark_partition_id()).count().collect()
        )
        return checkpointed_df

    monkeypatch.setattr(components, "checkpoint", checkpoint_and_record_sizes)
    vertices = spark.range(0, 1000, numPartitions=8)
    components_df = components.connected_components(
        vertices, vertices.selectExpr("0L src", "id dst")
    )
    assert (
        checkpoint_and_record_sizes(components_df).where("component = 0").count()
        == 1000
    )
    assert max(partition_sizes) < 600


def test_tiles_can_split_on_trailing_dimensions(spark):
    vectors = np.random.default_rng(0).normal(scale=0.05, size=(800, 40))
    vectors[:, 37] += np.arange(800) // 10 * 3
    tiles = Tiles.split(
        store_keyed_points(create_points_df(spark, range(800), vectors)), capacity=100
    )
    assert (
        tiles.depth == 3
        and route_to_neighbor_tiles(tiles, tiles.points, 1.0).count() == 800
    )


def test_tile_pairs_are_routed_in_one_direction_only(spark, tiny_limits):
    sites = find_patches(create_points_df(spark, *shape("wide")), Density(1.0, 5))
    tile_pairs = set(
        route_tile_pairs_once(sites)
        .where("home != tile")
        .select("home", "tile")
        .collect()
    )
    assert tile_pairs and not any(pair[::-1] in tile_pairs for pair in tile_pairs)


@pytest.fixture
def meetings(spark, monkeypatch):
    """Force the sampling pass even with few tiles, and record each tile join's probe and target row counts."""
    row_counts, original_meet = [], Tiles.meet

    def record_counts_and_join(tiles, probes, *args):
        row_counts.append((probes.count(), tiles.points.count()))
        return original_meet(tiles, probes, *args)

    monkeypatch.setattr(Tiles, "meet", record_counts_and_join)
    spark.conf.set(settings.CORE_VISITS.key, 0)
    spark.conf.set(settings.TILE_ROWS.key, 128)
    yield row_counts
    spark.conf.unset(settings.CORE_VISITS.key)
    spark.conf.unset(settings.TILE_ROWS.key)


def test_dense_tiles_are_fully_shuffled_only_once(spark, meetings):
    contacts(
        create_points_df(
            spark, range(2000), np.random.default_rng(0).uniform(0, 4, (2000, 3))
        )
    )
    (_, n_sampled_targets), (_, n_full_targets) = meetings
    assert n_sampled_targets < 500 and n_full_targets == 2000


def test_cores_on_close_parallel_planes_are_routed_only_to_adjacent_tiles(
    spark, meetings
):
    rng = np.random.default_rng(0)
    ids = np.arange(4000)
    vectors = np.c_[rng.uniform(0, 2.5, (4000, 4)), ids % 2 * 0.995]
    actual = dbscan.dbscan(
        create_points_df(spark, ids, vectors), Density(1.0, 5)
    ).toPandas()
    expected, _ = brute_force.dbscan(ids, vectors, 1.0, 5)
    assert (actual.sort_values("id").cluster_id == expected).all()

    sites = find_patches(create_points_df(spark, ids, vectors), Density(1.0, 5))
    probes = sites.points.withColumnRenamed("tile", "home").withColumn(
        "patch", col("id")
    )
    known_components = checkpoint(probes.selectExpr("grp", "id", "id % 2 AS component"))
    routes = (
        dense_links.route_remaining_probes(sites, probes, known_components)
        .select("id", "tile")
        .collect()
    )
    assert len(routes) < 4000
    tile_by_id = dict(sites.points.select("id", "tile").collect())
    edges = 2 * np.argwhere(
        brute_force.distance_matrix(vectors[::2], vectors[1::2]) < 1
    ) + [0, 1]
    required_routes = {
        (a, tile_by_id[b]) for a, b in edges.tolist() if tile_by_id[a] != tile_by_id[b]
    }
    assert required_routes and required_routes <= set(map(tuple, routes))


def test_approximations_reduce_routed_rows_and_contacts(spark):
    points = create_points_df(
        spark, range(3000), np.random.default_rng(0).normal(size=(3000, 10))
    )
    tiles = Tiles.split(store_keyed_points(points), capacity=100)
    radii = estimate_min_reach(tiles, 2.2, recall=0.95), 2.2
    n_approximate, n_exact = (
        route_to_neighbor_tiles(tiles, tiles.points, radius).count() for radius in radii
    )
    assert n_approximate < 0.8 * n_exact
    densities = Density(2.2, 10, slack=0.1), Density(2.2, 10)
    n_approximate, n_exact = (
        find_contacts(find_patches(points, d), d).count() for d in densities
    )
    assert n_approximate < 0.6 * n_exact


def test_latest_applies_partial_window_limit_before_shuffle(spark, capsys):
    events = spark.range(10).selectExpr("id DIV 3 AS key", "id AS version")
    assert "row_number(), 1, Partial" in get_query_plan(
        latest(events, ["key"], ["version"]), capsys
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_root, capsys):
    data_dir = str(data_root / "sf0.001")
    ranking_plan = get_query_plan(profiles.top_artists(spark, data_dir), capsys)
    assert (
        "ReadSchema: struct<track_artist:string,track_popularity:double>"
        in ranking_plan
    )
    assert "TakeOrderedAndProject" in ranking_plan
    pca_plan = get_query_plan(features.pca_map_2d(spark, data_dir), capsys)
    assert "In(playlist_genre" in pca_plan
    assert "track_name" not in pca_plan and "Exchange" not in pca_plan


def test_chained_checkpoints_do_not_inflate_size_estimates(spark, capsys):
    df = spark.range(10)
    for _ in range(5):
        df = checkpoint(df.join(df, "id"))
    assert df.count() == 10
    assert "E+" not in get_query_plan(df, capsys, "cost")


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_scratch_folder(spark)


def test_scratch_folder_requires_checkpoint_dir_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(spark)
