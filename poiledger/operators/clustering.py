"""Exact grid-based DBSCAN clustering on the sphere (Gan and Tao, SIGMOD 2015).

Cells are small enough that all nodes in a cell are neighbours. If a cell has enough nodes, they are
all core points without a search, and clusters are built from edges between cells instead of nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiledger.functions.geometry import chord_m
from poiledger.operators.cell_tree import MAX_LEAF_ITEMS, CellTree
from poiledger.operators.components import connected_components
from poiledger.operators.proximity import (
    build_radius_tree,
    aggregate_sites,
    search_within_radius,
    distinct_matches,
)
from poiledger.workspace import prepare_lookup_table, checkpoint_dataframe


def density_clusters(
    nodes: DataFrame,
    radius_m: float,
    min_nodes: int,
    keys: Sequence[str] = (),
    leaf_items: int = MAX_LEAF_ITEMS,
) -> DataFrame:
    """Add ``is_core`` and ``cluster_id`` to nodes with a unique ``node_id``, ``lon`` and ``lat``.

    Nodes with equal ``keys`` are neighbours if they are at most ``radius_m`` apart. A core node has
    at least ``min_nodes`` neighbours, including itself. Each connected component of core nodes forms
    a cluster, identified by its minimum ``node_id``. A non-core node gets the minimum cluster id
    among its core neighbours, or null if it has none.
    """
    sites = aggregate_sites(nodes, keys)
    search_radius = F.lit(chord_m(radius_m)).alias("reach")
    if min_nodes > 1:
        probes = sites.select("*", search_radius).withColumnsRenamed(
            {"item_id": "site_id", "weight": "nodes"}
        )
        flagged_sites = _mark_core_points(
            probes, build_radius_tree(sites, radius_m, keys, leaf_items), min_nodes
        )
        sites = checkpoint_dataframe(
            flagged_sites.withColumnRenamed("site_id", "item_id").drop("reach", "nodes")
        )
    else:
        sites = sites.withColumn("is_core", F.lit(True))

    core_tree = build_radius_tree(
        sites.where("is_core").drop("is_core"), radius_m, keys, leaf_items
    )
    # Merge a cell's core sites into one unit, identified by their minimum id. Each non-core site is its own unit.
    units = (
        sites.withColumn("cell", core_tree.cell(0))
        .join(core_tree.levels[0].select("cell", "first_item"), "cell", "left")
        .withColumn("unit", F.expr("if(is_core, first_item, item_id)"))
    )
    probes = units.select(*keys, "unit", "is_core", *core_tree.axes, search_radius)
    edges = checkpoint_dataframe(
        distinct_matches(probes, core_tree, ["unit", "is_core", "top_item"])
    )
    components = connected_components(
        edges.where("is_core").selectExpr("unit AS a", "top_item AS b")
    )
    clusters = (
        edges.join(components.toDF("top_item", "component"), "top_item", "left")
        .groupBy("unit")
        .agg(F.min(F.coalesce("component", "top_item")).alias("cluster_id"))
    )
    join_keys = [*keys, "lon", "lat"]
    site_labels = units.join(prepare_lookup_table(clusters), "unit", "left").select(
        *join_keys, "is_core", "cluster_id"
    )
    return nodes.join(prepare_lookup_table(site_labels), join_keys).select(
        *nodes.columns, "is_core", "cluster_id"
    )


def _mark_core_points(probes: DataFrame, tree: CellTree, min_nodes: int) -> DataFrame:
    keyed_probes = probes.withColumn("cell", tree.cell(0))
    dense_cells = (
        keyed_probes.groupBy("cell")
        .agg(F.sum("nodes").alias("total"))
        .where(F.col("total") >= min_nodes)
    )
    dense_cells = prepare_lookup_table(dense_cells.select("cell"))
    dense_probes = (
        keyed_probes.join(dense_cells, "cell", "left_semi")
        .drop("cell")
        .withColumn("is_core", F.lit(True))
    )
    sparse_probes = keyed_probes.join(dense_cells, "cell", "left_anti").drop("cell")
    grouped_weights = (
        search_within_radius(sparse_probes, tree)
        .partial_totals(["weight"])
        .groupBy(probes.columns)
    )
    return dense_probes.unionByName(
        grouped_weights.agg((F.sum("weight") >= min_nodes).alias("is_core"))
    )
