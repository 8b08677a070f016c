"""Count each box's earlier overlaps and find its first containing box, without enumerating pairs in dense cells.

Boxes are grouped into tiers by size. Each box probes the :class:`BoxTree` cells of its own tier and of
all larger tiers. If it overlaps every box in a dense cell, those boxes are counted in bulk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poiledger.functions.geometry import BOUNDS, is_valid_box
from poiledger.operators.cell_tree import MAX_LEAF_ITEMS, BoxTree
from poiledger.operators.running import sum_before, with_running_aggregates
from poiledger.workspace import checkpoint_dataframe, checkpoint_with_metrics

MAX_SEGMENTS = 65_536

# A box of tier t is less than 2**t degrees wide and high, which is the size of that tier's root cells.
_TIER = "int(4 * ceil((log2(greatest(xmax - xmin, ymax - ymin, 0.01D) * 1.001D) - 2) / 4) + 2)"
_IN_TIER_UNITS = [
    f"{bound} / pow(2, tier) AS {axis}" for bound, axis in zip(BOUNDS, BoxTree.axes)
]

# Spatial predicates comparing a cell's boxes with the probe box.
_SOME_MAY_OVERLAP = "wmin <= e AND emax >= w AND smin <= n AND nmax >= s"
_ALL_OVERLAP = "wmax <= e AND emin >= w AND smax <= n AND nmin >= s"
_SOME_MAY_CONTAIN = "wmin <= w AND emax >= e AND smin <= s AND nmax >= n"
_FIRST_CONTAINS = "first_w <= w AND first_e >= e AND first_s <= s AND first_n >= n"


def find_earlier_overlaps(
    boxes: DataFrame, leaf_items: int = MAX_LEAF_ITEMS
) -> DataFrame:
    """Return ``ordinal``, ``plz``, ``earlier_overlaps`` and ``hidden_by`` for each valid box.

    ``earlier_overlaps`` counts the lower-ordinal boxes that intersect it, including at the boundary.
    ``hidden_by`` is the ordinal of the first of those that fully contains it, or null if none does.
    """
    boxes, tree, pairs, segment_span = _search(boxes, leaf_items)
    return (
        boxes.join(_overlap_counts(pairs, tree, segment_span), "ordinal", "left")
        .join(_first_containing_boxes(pairs, tree), "ordinal", "left")
        .select(
            "ordinal",
            "plz",
            F.zeroifnull("overlaps").alias("earlier_overlaps"),
            "hidden_by",
        )
    )


def find_overlapping_pairs(boxes: DataFrame) -> DataFrame:
    """Return the ``earlier`` and ``later`` ordinals of each intersecting pair. Deduplicate boxes before calling."""
    _, tree, pairs, _ = _search(boxes, MAX_LEAF_ITEMS)
    terminal_pairs = tree.descend(pairs, F.expr(_SOME_MAY_OVERLAP), lambda pairs: pairs)
    return (
        tree.with_leaf_items(terminal_pairs)
        .where(f"{_SOME_MAY_OVERLAP} AND (item_id < ordinal OR is_visitor)")
        .selectExpr(
            "least(ordinal, item_id) AS earlier", "greatest(ordinal, item_id) AS later"
        )
    )


def _search(
    boxes: DataFrame, leaf_items: int
) -> tuple[DataFrame, BoxTree, DataFrame, int]:
    """Return the checkpointed valid boxes, their tree, the probe/root-cell pairs and the ordinal span per segment."""
    boxes, metrics = checkpoint_with_metrics(
        boxes.where(is_valid_box()).selectExpr(
            "ordinal", "plz", *BOUNDS, f"{_TIER} AS tier"
        ),
        tiers="collect_set(tier)",
        span=f"coalesce(max(ordinal) div {MAX_SEGMENTS} - min(ordinal) div {MAX_SEGMENTS}, 0)",
    )
    items = boxes.selectExpr("ordinal AS item_id", "tier", *_IN_TIER_UNITS)
    tree = BoxTree(items, 1.0, ["tier"], leaf_items=leaf_items)
    probes = (
        boxes.withColumnRenamed("tier", "own_tier")
        .withColumn("tier", F.explode(F.lit(list(metrics["tiers"]) or [0])))
        .where("tier >= own_tier")
        .selectExpr("ordinal", "tier", "tier > own_tier AS is_visitor", *_IN_TIER_UNITS)
    )
    return boxes, tree, _root_cell_pairs(probes, tree), metrics["span"]


def _root_cell_pairs(probes: DataFrame, tree: BoxTree) -> DataFrame:
    """Join each probe to the root cells whose boxes start inside it or less than one cell before it."""
    blocks = probes.selectExpr(
        "*", "explode(sequence(floor((w - 1) / 4), floor(e / 4))) AS block_x"
    )
    blocks = blocks.selectExpr(
        "*", "explode(sequence(floor((s - 1) / 4), floor(n / 4))) AS block_y"
    )
    cells = tree.levels[0].selectExpr(
        "*", "cell.tier", "floor(wmin / 4) AS block_x", "floor(smin / 4) AS block_y"
    )
    return blocks.join(cells, ["tier", "block_x", "block_y"]).drop(
        "tier", "block_x", "block_y"
    )


def _overlap_counts(pairs: DataFrame, tree: BoxTree, segment_span: int) -> DataFrame:
    """Count ``overlaps`` per ``ordinal``. A cross-tier probe also counts towards later, larger boxes it overlaps."""

    def flag_fully_overlapping_cells(pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("whole", F.expr(f"crowded AND {_ALL_OVERLAP}"))

    terminal_pairs = flag_fully_overlapping_cells(
        tree.descend(pairs, F.expr(_SOME_MAY_OVERLAP), flag_fully_overlapping_cells)
    )
    counts = (
        tree.with_leaf_items(terminal_pairs)
        .where(f"{_SOME_MAY_OVERLAP} AND (item_id < ordinal OR is_visitor)")
        .selectExpr("greatest(ordinal, item_id) AS ordinal", "1L AS overlaps")
    )
    if tree.has_crowded_cells:
        counts = counts.unionByName(
            _whole_cell_counts(terminal_pairs, tree, segment_span)
        )
    return counts.groupBy("ordinal").agg(F.sum("overlaps").alias("overlaps"))


def _whole_cell_counts(
    terminal_pairs: DataFrame, tree: BoxTree, segment_span: int
) -> DataFrame:
    """Count overlaps in fully overlapping cells using running counts of boxes and probes ordered by ordinal."""
    probes = terminal_pairs.where("whole").select("cell", "ordinal", "is_visitor")
    members = tree.crowded_cell_items().selectExpr(
        "cell", "item_id AS ordinal", "true AS is_member"
    )
    running_counts = {
        "members": sum_before(F.expr("int(is_member)")),
        "visitors": sum_before(F.expr("int(is_visitor)")),
    }
    cell_entries = checkpoint_dataframe(
        probes.join(members, ["cell", "ordinal"], "full")
    )
    return with_running_aggregates(
        cell_entries, ["cell"], "ordinal", running_counts, min_span=segment_span
    ).selectExpr(
        "ordinal",
        "if(is_visitor IS NULL, 0, members) + if(is_member, visitors, 0) AS overlaps",
    )


def _first_containing_boxes(pairs: DataFrame, tree: BoxTree) -> DataFrame:
    """Return ``hidden_by`` per contained ``ordinal``. Each match prunes the cells that have only later boxes."""
    first_contains_probe = F.expr(_FIRST_CONTAINS)

    def tighten_upper_bound(pairs: DataFrame) -> DataFrame:
        best_ordinal = F.min(F.when(first_contains_probe, F.col("first_item"))).over(
            Window.partitionBy("ordinal")
        )
        return pairs.withColumns(
            {"whole": first_contains_probe, "bar": F.least("bar", best_ordinal)}
        ).where("first_item <= bar")

    is_candidate = F.expr(f"first_item < bar AND {_SOME_MAY_CONTAIN}")
    terminal_pairs = tree.descend(
        pairs.withColumn("bar", F.col("ordinal")), is_candidate, tighten_upper_bound
    )
    terminal_pairs = terminal_pairs.withColumn("whole", first_contains_probe)
    first_item_matches = terminal_pairs.where("whole").selectExpr(
        "ordinal", "first_item AS item_id"
    )
    leaf_matches = (
        tree.with_leaf_items(terminal_pairs)
        .where(f"item_id < bar AND {_SOME_MAY_CONTAIN}")
        .select("ordinal", "item_id")
    )
    return (
        first_item_matches.unionByName(leaf_matches)
        .groupBy("ordinal")
        .agg(F.min("item_id").alias("hidden_by"))
    )
