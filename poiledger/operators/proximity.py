"""Exact radius searches around points: aggregations and existence checks."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiledger.functions.geometry import chord_m, cartesian_coordinates
from poiledger.operators.cell_tree import MAX_LEAF_ITEMS, CellTree
from poiledger.operators.sets import union
from poiledger.workspace import prepare_lookup_table, checkpoint_dataframe


def aggregate_sites(
    points: DataFrame, keys: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Group nodes by coordinates and ``keys`` into checkpointed sites with ``x``, ``y`` and ``z``.

    Each site has the minimum ``node_id`` as ``item_id``, the node count as ``weight``, and the
    aggregates in ``extra_aggs``. Co-located nodes therefore cost no more to search than a single node.
    """
    aggs = {"item_id": F.min("node_id"), "weight": F.count("*"), **extra_aggs}
    sites = points.groupBy(*keys, "lon", "lat").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    return checkpoint_dataframe(sites.withColumns(cartesian_coordinates()))


def build_probes(points: DataFrame, radius_m: float) -> DataFrame:
    """Replace ``lon`` and ``lat`` with Cartesian coordinates and ``reach``, the chord for surface distance ``radius_m``."""
    return points.withColumns(
        {**cartesian_coordinates(), "reach": F.lit(chord_m(radius_m))}
    ).drop("lon", "lat")


def build_radius_tree(
    sites: DataFrame,
    radius_m: float,
    keys: Sequence[str] = (),
    leaf_items: int = MAX_LEAF_ITEMS,
) -> CellTree:
    """Build a tree for fixed-radius searches. Sites in the same top-level cell are within ``radius_m`` of each other."""
    return CellTree(
        sites.drop("lon", "lat"), chord_m(radius_m) / 2, keys, leaf_items=leaf_items
    )


class RadiusSearch(NamedTuple):
    """The result of a radius search: the cells containing the items within each probe's radius."""

    tree: CellTree
    ends: DataFrame
    probe_columns: list[str]

    def partial_totals(
        self,
        sum_columns: Sequence[str],
        by: Sequence[str] = (),
        only: Column | None = None,
    ) -> DataFrame:
        """Return partial sums of ``sum_columns`` per probe and ``by``, over the items within the probe's radius.

        A dense cell that lies entirely within the radius is pre-aggregated to one row per value of
        ``by`` instead of one per item. ``only`` filters the items to include.
        """
        item_filter = F.lit(True) if only is None else only
        columns = [*self.probe_columns, *by, *sum_columns]
        item_rows = self.tree.with_items_in_reach(
            self.ends, [*by, *sum_columns], item_filter
        ).select(columns)
        if not self.tree.has_crowded_cells:
            return item_rows
        dense_cell_items = self.tree.crowded_cell_items().where(item_filter)
        cell_totals = dense_cell_items.groupBy("cell", *by).agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )
        return item_rows.unionByName(
            self.ends.where("whole")
            .join(prepare_lookup_table(cell_totals), "cell")
            .select(columns)
        )


def search_within_radius(probes: DataFrame, tree: CellTree) -> RadiusSearch:
    def flag_contained_cells(pairs: DataFrame) -> DataFrame:
        return pairs.withColumn(
            "whole", F.col("crowded") & (tree.greatest_gap() <= F.col("reach"))
        )

    terminal_pairs = tree.descend(
        tree.top_cells_near(probes), tree.in_reach(), flag_contained_cells
    )
    return RadiusSearch(tree, terminal_pairs, probes.columns)


def distinct_matches(
    probes: DataFrame, tree: CellTree, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct values of ``columns`` over all probe-item pairs within the probe's radius.

    ``columns`` may include probe columns and ``top_item``, the minimum id in the item's top-level cell.
    The search for a combination of values stops as soon as one pair guarantees a match.
    """
    columns = list(columns)
    matches = []

    def prune_matched(pairs: DataFrame) -> DataFrame:
        matches.append(
            prepare_lookup_table(
                pairs.where(tree.greatest_gap() <= F.col("reach"))
                .select(columns)
                .distinct()
            )
        )
        return pairs.join(matches[-1], columns, "left_anti")

    top_pairs = tree.top_cells_near(probes).withColumn("top_item", F.col("first_item"))
    terminal_pairs = tree.descend(top_pairs, tree.in_reach(), prune_matched)
    return union(
        [
            tree.with_leaf_items(terminal_pairs).where(tree.in_reach()).select(columns),
            *matches,
        ]
    ).distinct()
