"""Exact nearest-neighbour joins, with or without a maximum distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poiledger.functions.geometry import (
    BOUNDS,
    EARTH_RADIUS_M,
    great_circle_m,
    is_valid_box,
    cartesian_coordinates,
)
from poiledger.operators.cell_tree import BoxTree, CellTree
from poiledger.workspace import checkpoint_dataframe

# Unbounded searches start from continent-sized cells. A high fan-out keeps the tree shallow.
TOP_CELL_M = 2.0**20
SPLIT_BITS = 4
LEAF_ITEMS = 256

BOX_TILE_DEGREES = 0.25
GAP_DECIMALS = 9


def nearest_nodes(
    nodes: DataFrame,
    targets: DataFrame,
    k: int,
    carry: Sequence[str] = (),
    skip_itself: bool = True,
    leaf_items: int = LEAF_ITEMS,
) -> DataFrame:
    """Find each node's ``k`` nearest targets at any distance. Both inputs have ``node_id``, ``lon`` and ``lat``.

    Returns ``node_id``, a 1-based ``neighbour_no``, ``neighbour_id``, ``distance_m`` and the target
    columns in ``carry``. Distances are compared to the millimetre, with ties broken by lowest id.
    """
    search_k = k + 1 if skip_itself else k
    # Among targets with identical coordinates, only the lowest ids can be selected. Spark applies this
    # window limit within each task before the shuffle, so a dense location does not cause skew.
    rank_at_location = F.row_number().over(
        Window.partitionBy("lon", "lat").orderBy("node_id")
    )
    eligible_targets = (
        targets.withColumn("place", rank_at_location)
        .where(F.col("place") <= search_k)
        .withColumns(cartesian_coordinates())
    )
    items = checkpoint_dataframe(
        eligible_targets.selectExpr(
            "node_id AS item_id", "lon AS item_lon", "lat AS item_lat", *"xyz", *carry
        )
    )
    tree = CellTree(items, TOP_CELL_M, split_bits=SPLIT_BITS, leaf_items=leaf_items)

    probe_cols = {**cartesian_coordinates(), "reach": F.lit(2 * EARTH_RADIUS_M + 1)}
    probes = nodes.select("node_id", "lon", "lat").withColumns(probe_cols)
    candidates = nearest_candidates(probes, tree, "node_id", search_k, tolerance=0.002)
    if skip_itself:
        candidates = candidates.where("item_id <> node_id")
    distance_window = Window.partitionBy("node_id").orderBy(
        F.rint(F.col("distance_m") * 1000), "item_id"
    )
    return (
        candidates.withColumn(
            "distance_m", great_circle_m("lon", "lat", "item_lon", "item_lat")
        )
        .withColumn("neighbour_no", F.row_number().over(distance_window))
        .where(F.col("neighbour_no") <= k)
        .selectExpr(
            "node_id", "neighbour_no", "item_id AS neighbour_id", "distance_m", *carry
        )
    )


def nearest_boxes(
    nodes: DataFrame,
    boxes: DataFrame,
    max_distance: float,
    leaf_items: int = LEAF_ITEMS,
) -> DataFrame:
    """Find the nearest box within ``max_distance`` (planar, in degrees) for nodes that lie outside all boxes.

    Returns ``node_id``, ``box_ordinal``, ``plz`` and ``gap_degrees``; the last three are null if no
    box is in range. Distances are compared to nine decimals, with ties broken by lowest ordinal.
    """
    tolerance = 2 * 10.0**-GAP_DECIMALS
    tree = BoxTree(
        checkpoint_dataframe(_boundary_pieces(boxes)),
        BOX_TILE_DEGREES,
        leaf_items=leaf_items,
    )
    points = nodes.selectExpr("node_id", "lon AS w", "lat AS s", "lon AS e", "lat AS n")
    probes = checkpoint_dataframe(
        points.withColumn("reach", F.lit(max_distance + tolerance))
    )
    nearest = (
        nearest_candidates(probes, tree, "node_id", 1, tolerance)
        .withColumn("gap", F.round("gap", GAP_DECIMALS))
        .where(F.col("gap") <= max_distance)
        .groupBy("node_id")
        .agg(F.min(F.struct("gap", "item_id", "plz")).alias("box"))
    )
    return probes.join(nearest, "node_id", "left").selectExpr(
        "node_id", "box.item_id AS box_ordinal", "box.plz", "box.gap AS gap_degrees"
    )


def nearest_candidates(
    probes: DataFrame, tree: CellTree, probe_key: str, k: int, tolerance: float
) -> DataFrame:
    """Return (probe, item) pairs that include each probe's ``k`` nearest items, with the distance in ``gap``.

    Items up to ``tolerance`` farther away are also included so that the caller can rank by rounded
    distance, but never items beyond the probe's ``reach``. ``probe_key`` uniquely identifies a probe.
    """

    def tighten_search_radius(pairs: DataFrame) -> DataFrame:
        upper_bound = F.min(F.when(F.col("items") >= k, tree.greatest_gap())).over(
            Window.partitionBy(probe_key)
        )
        return pairs.withColumn(
            "reach", F.least("reach", upper_bound + tolerance)
        ).where(tree.in_reach())

    probes = _with_initial_bound(probes, tree, k, tolerance)
    terminal_pairs = tree.descend(
        tree.top_cells_near(probes), tree.in_reach(), tighten_search_radius
    )
    return (
        tree.with_leaf_items(terminal_pairs)
        .where(tree.in_reach())
        .withColumn("gap", tree.least_gap())
    )


def _with_initial_bound(
    probes: DataFrame, tree: CellTree, k: int, tolerance: float
) -> DataFrame:
    """Tighten each probe's search radius using its leaf and sibling cells, which usually prunes most of the search.

    Items are hashed into ``k`` buckets. A radius that covers one item from each bucket covers at
    least ``k`` items, and can be computed with min aggregates instead of a sort.
    """
    neighbours = tree.close_company(probes).withColumn("gap", tree.greatest_gap())
    bucket_bounds_sql = ", ".join(
        f"coalesce(min(if(items >= {k} OR items > 0 AND class = {bucket}, gap, NULL)), reach)"
        for bucket in range(k)
    )
    bounds = (
        neighbours.withColumn("class", F.pmod(F.hash("first_item"), k))
        .groupBy(probes.columns)
        .agg(F.expr(f"array_max(array({bucket_bounds_sql}))").alias("bound"))
    )
    return bounds.withColumn(
        "reach", F.least("reach", F.col("bound") + tolerance)
    ).drop("bound")


def _boundary_pieces(boxes: DataFrame) -> DataFrame:
    """Clip each box to its boundary tiles. From outside, the distance to a box equals that to its nearest piece.

    Identical pieces are deduplicated, keeping the one with the lowest box ordinal.
    """
    west, south, east, north = (
        F.floor(F.col(bound) / BOX_TILE_DEGREES) for bound in BOUNDS
    )
    is_x_boundary = (F.col("tile_x") == west) | (F.col("tile_x") == east)
    tiles = (
        boxes.where(is_valid_box())
        .withColumn("tile_x", F.explode(F.sequence(west, east)))
        .withColumn(
            "tile_y",
            F.explode(
                F.when(is_x_boundary, F.sequence(south, north)).otherwise(
                    F.array(south, north)
                )
            ),
        )
    )
    clipped_bounds = []
    for axis, min_col, max_col in (("x", "w", "e"), ("y", "s", "n")):
        tile_start = F.col(f"tile_{axis}") * BOX_TILE_DEGREES
        clipped_bounds.append(F.greatest(f"{axis}min", tile_start).alias(min_col))
        # Subtract an epsilon to keep all four edges of a piece in the same top-level cell.
        clipped_bounds.append(
            F.least(f"{axis}max", tile_start + (BOX_TILE_DEGREES - 1e-13)).alias(
                max_col
            )
        )
    return tiles.groupBy(*clipped_bounds).agg(
        F.min("ordinal").alias("item_id"), F.min_by("plz", "ordinal").alias("plz")
    )
