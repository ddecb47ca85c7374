"""Shared stages of the near-duplicate joins: exact deduplication, linking, connected components.

Identical rows are deduplicated into one *item*. Candidate matches share a *cell* (a blocking key),
and a cell of any size is compared in tiles of two size-bounded blocks. Pairs never leave a task: a
tile emits only each item's link count and the root of its local connected component.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clumpwise.llm import settings
from clumpwise.llm.blocks import choose_group_count, map_bundles
from clumpwise.llm.kernels.overlap import Matcher, link_tiles
from clumpwise.operators.components import label_components
from clumpwise.operators.joins import join_summary
from clumpwise.operators.points import encode_group_key
from clumpwise.sources.scratch import checkpoint, store

# Per-item overhead in a block, measured in values. This also bounds a block's row count.
ITEM_OVERHEAD_VALUES = 256
# Sentinel group id for a cell's small components, which share blocks. Never a valid item id.
NO_HOT_GROUP = -1
LINK_SCHEMA = "item bigint, root bigint, n_links bigint"


def _compute_group_stats(
    members: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each group's member count ``n``, total ``load`` and required ``n_blocks``."""
    load = F.sum(col("size") + ITEM_OVERHEAD_VALUES).alias("load")
    n_blocks = ceil(col("load") / settings.TILE_VALUES.get(members.sparkSession))
    groups = members.groupBy(keys).agg(count("*").alias("n"), load, *extra_aggs)
    return groups.withColumn("n_blocks", least("n", n_blocks))


def _assign_block(item: str) -> Column:
    return pmod(xxhash64(item), "n_blocks")


def _links_to_edges(links: DataFrame) -> DataFrame:
    return (
        links.filter("item != root")
        .select(encode_group_key(), "item", "root")
        .toDF("grp", "src", "dst")
    )


class CandidateCells:
    """Pairwise comparison of materialized items that share at least one of their ``cells``.

    ``size`` is the number of values in an item, and ``matcher(rows)`` returns a function that
    finds the linked pairs between two subsets of those rows.
    """

    def __init__(self, items: DataFrame, matcher: Callable[[pa.Table], Matcher]):
        self._matcher = matcher
        self._columns = ["cell", *items.drop("cells").columns]
        members = items.withColumn("cell", explode("cells"))
        most_copied = max_by("item", "copies").alias("most_copied")
        self._cells = checkpoint(
            _compute_group_stats(members, ["cell"], most_copied).filter("n > 1")
        )
        members = join_summary(members, self._cells, ["cell"], "n")
        self._members = members.withColumn("block", _assign_block("item"))

    def all_links(self) -> DataFrame:
        """Compare every pair of blocks in each cell, counting each link exactly once."""
        lower_cells = F.filter("cells", lambda other: other < col("cell"))
        other_blocks = expr("sequence(0, n_blocks - 1)")
        (total_load,) = self._cells.selectExpr("sum(load * n_blocks)").first()
        return self._compare(self._members, other_blocks, total_load, lower_cells)

    def spanning_links(self) -> DataFrame:
        """Return enough links to preserve the connected components. Link counts are not valid.

        One pivot block per cell (``scouts``) is compared with every block in the cell. This
        connects a large cluster of near duplicates in linear time, so its members need no further
        pairwise comparison.
        """
        members = self._members.withColumn("scouts", _assign_block("most_copied"))
        other_blocks = expr(
            "if(block = scouts, sequence(0, n_blocks - 1), array(scouts))"
        )
        totals = self._cells.selectExpr(
            "sum(load * least(n_blocks, 2))", "max(n_blocks) > 1"
        )
        total_load, has_multi_block_cells = totals.first()
        pivot_links = self._compare(members, other_blocks, total_load)
        if not has_multi_block_cells:
            return pivot_links
        labels = label_components(_links_to_edges(pivot_links)).select(
            col("id").alias("item"), "component"
        )
        remaining = (
            members.filter("block != scouts")
            .select(self._columns)
            .join(labels, "item", "left")
        )
        remaining = store(
            remaining.withColumn("component", coalesce("component", "item"))
        )
        return pivot_links.union(self._between_components(remaining))

    def _between_components(self, members: DataFrame) -> DataFrame:
        """Give each large ``component`` in a cell its own blocks and skip comparisons within it."""
        component_stats = checkpoint(
            _compute_group_stats(members, ["cell", "component"])
        )
        hot_group = when(col("n_blocks") > 1, col("component")).otherwise(NO_HOT_GROUP)
        members = join_summary(members, component_stats, ["cell", "component"], "n")
        members = members.select(*self._columns, hot_group.alias("crowd"))

        cell_window = Window.partitionBy("cell")
        n_blocks = col("n_blocks")
        group_stats = checkpoint(
            _compute_group_stats(members, ["cell", "crowd"])
            .withColumn(
                "first_block",
                F.sum(n_blocks).over(cell_window.orderBy("crowd")) - n_blocks,
            )
            .withColumn(
                "n_skipped", when(col("crowd") == NO_HOT_GROUP, 0).otherwise(n_blocks)
            )
            .withColumn(
                "n_others", F.sum(n_blocks).over(cell_window) - col("n_skipped")
            )
            .filter("n_others > 0")
        )
        members = join_summary(members, group_stats, ["cell", "crowd"], "n")
        members = members.withColumn(
            "block", col("first_block") + _assign_block("item")
        )
        other_blocks = "transform(sequence(0, n_others - 1), k -> if(k < first_block, k, k + n_skipped))"
        (total_load,) = group_stats.selectExpr("sum(load * n_others)").first()
        return self._compare(members, expr(other_blocks), total_load)

    def _compare(
        self,
        members: DataFrame,
        other_blocks: Column,
        total_load: int | None,
        lower_cells: Column | None = None,
    ) -> DataFrame:
        """Compare each member's ``block`` with its ``other_blocks``.

        ``total_load`` is the load summed over all tiles. Pairs that share one of their
        ``lower_cells`` are skipped, because that cell handles them.
        """
        spark = members.sparkSession
        lower_cells = (
            array().cast("array<bigint>") if lower_cells is None else lower_cells
        )
        tiles = members.withColumn("other", explode(other_blocks)).select(
            *self._columns,
            "block",
            lower_cells.alias("lesser_cells"),
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
        )
        n_bundles = choose_group_count(
            spark, total_load, settings.TILE_VALUES.get(spark)
        )
        kernel = partial(link_tiles, self._matcher)
        return store(
            map_bundles(tiles, ["cell", "low", "high"], n_bundles, kernel, LINK_SCHEMA)
        )


class ExactDuplicates:
    """Groups rows with an ``id`` by content ``digest``. Rows with a null digest never link."""

    def __init__(self, rows: DataFrame):
        self._rows = store(rows.withColumn("row", monotonically_increasing_id()))
        self._linkable = self._rows.filter("digest IS NOT NULL")
        self._items = store(
            self._linkable.groupBy("digest").agg(
                F.min("row").alias("item"),
                count("*").alias("copies"),
                F.min(struct(isnull("id").alias("unnamed"), "id", "row")).alias(
                    "leader"
                ),
            )
        )

    def distinct(self, *columns: str) -> DataFrame:
        """Return one row per ``item``, with its ``copies`` count and its first row's ``columns``."""
        first_rows = self._rows.select(col("row").alias("item"), *columns).dropna()
        return first_rows.join(self._items.select("item", "copies"), "item")

    def components(self, links: DataFrame) -> DataFrame:
        """Return all rows with ``n_links``, ``component_id`` and ``kept``, given the item links.

        Exact duplicates link to each other. A component is identified by its smallest id, and
        exactly one row with that id is marked ``kept``.
        """
        labels = label_components(_links_to_edges(links))
        link_counts = links.groupBy("item").agg(F.sum("n_links").alias("partners"))
        items = checkpoint(
            self._items.join(link_counts, "item", "left")
            .join(labels.select(col("id").alias("item"), "component"), "item", "left")
            .withColumn("component", coalesce("component", "item"))
        )
        representatives = checkpoint(
            items.groupBy("component").agg(
                F.min("leader").alias("leader"), count("*").alias("n")
            )
        )
        n_links = (col("copies") - 1 + zeroifnull("partners")).alias("n_links")
        labeled_items = join_summary(
            items.drop("leader"), representatives, ["component"], "n"
        )
        results_by_digest = checkpoint(
            labeled_items.select("digest", "copies", "leader", n_links)
        )

        linkable_rows = join_summary(
            self._linkable, results_by_digest, ["digest"], "copies"
        ).select(
            *self._rows.columns,
            "n_links",
            col("leader.id").alias("component_id"),
            (col("row") == col("leader.row")).alias("kept"),
        )
        unlinkable_rows = self._rows.filter("digest IS NULL").select(
            "*", lit(0), "id", lit(True)
        )
        return linkable_rows.union(unlinkable_rows)
