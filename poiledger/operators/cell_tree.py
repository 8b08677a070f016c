"""Adaptive hierarchical grid index used by all proximity joins.

On a uniform grid, a dense cell joins all of its items with everything nearby. This index splits
dense cells recursively and stores the bounding box of each cell's items. A search joins its probes
with one level at a time, and can prune or fully accept a cell using only its bounding box.
Individual items are compared only in leaf cells. Without dense cells, the tree has a single level.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poiledger.operators.sets import union
from poiledger.workspace import (
    broadcast_if_small,
    prepare_lookup_table,
    checkpoint_dataframe,
    checkpoint_with_metrics,
    estimated_bytes_sql,
)

MAX_LEAF_ITEMS = 64
# Stop splitting at cells 2**30 times narrower than the top level, far below map precision.
MAX_SPLIT_BITS = 30


class CellTree:
    """Multi-level grid index over ``items``, which should be checkpointed because every level reads them.

    Each item has an ``item_id`` and one coordinate per axis. Items with different ``keys`` never share
    a cell. A split divides each axis into ``2 ** split_bits`` parts. Each level has these columns:

    * ``cell`` and ``parent``: the keys of the cell and of its parent;
    * ``items`` and ``first_item``: the item count and the minimum item id;
    * ``<axis>min`` and ``<axis>max``: the bounding box. Item rows store their coordinates the same way;
    * ``crowded``: whether the item count exceeds ``leaf_items``;
    * ``split``: whether the cell has children. Items with identical coordinates cannot be split.

    Each probe has one coordinate per axis, the ``keys``, and ``reach``, its search radius.
    """

    axes: Sequence[str] = ("x", "y", "z")

    def __init__(
        self,
        items: DataFrame,
        cell_size: float,
        keys: Sequence[str] = (),
        split_bits: int = 2,
        leaf_items: int = MAX_LEAF_ITEMS,
    ):
        self.keys = keys
        self.levels: list[DataFrame] = []
        self._cell_size = cell_size
        self._split_bits = split_bits
        self._leaf_items = leaf_items
        self._stored_levels: list[DataFrame] = []
        self._in_leaves: list[DataFrame] = []
        self._in_crowded_cells: list[DataFrame] = []

        bounds = {
            f"{axis}{suffix}": F.col(axis)
            for axis in self.axes
            for suffix in ("min", "max")
        }
        remaining = items = items.withColumns(bounds).drop(*self.axes)
        while remaining is not None:
            remaining = self._add_level(items, remaining)

    @property
    def has_crowded_cells(self) -> bool:
        return bool(self._in_crowded_cells)

    def leaf_items(self) -> DataFrame:
        """Return one row per item, with its leaf ``cell``."""
        return union(self._in_leaves).drop(*self.keys)

    def crowded_cell_items(self) -> DataFrame:
        """Return one row per item and crowded ``cell`` containing it. Requires ``has_crowded_cells``."""
        return union(self._in_crowded_cells).drop(*self.keys)

    def cell(self, level: int, suffix: str = "") -> Column:
        """Return a probe's cell key at ``level``. Level -1 holds the parents of the top-level cells."""
        return self._cell_key(
            level,
            [f"floor({axis}{suffix} / {self._size(level)!r}D)" for axis in self.axes],
        )

    def least_gap(self) -> Column:
        """Return a lower bound on the distance from the row's probe to any item in its bounding box."""
        return _euclidean_norm(
            [
                f"greatest({axis}min - {axis}, {axis} - {axis}max, 0D)"
                for axis in self.axes
            ]
        )

    def greatest_gap(self) -> Column:
        """Return an upper bound on the distance from the row's probe to any item in its bounding box."""
        return _euclidean_norm(
            [f"greatest({axis} - {axis}min, {axis}max - {axis})" for axis in self.axes]
        )

    def in_reach(self) -> Column:
        return self.least_gap() <= F.col("reach")

    def top_cells_near(self, probes: DataFrame) -> DataFrame:
        """Join each probe with nearby top-level cells, a superset of those within its search radius."""
        parent_size, expanded = self._size(-1), probes
        for axis in self.axes:
            first, last = (
                f"floor(({axis} {sign} reach * 1.000001D) / {parent_size!r}D)"
                for sign in "-+"
            )
            expanded = expanded.withColumn(
                f"near_{axis}", F.expr(f"explode(sequence({first}, {last}))")
            )
        parent = self._cell_key(-1, [f"near_{axis}" for axis in self.axes])
        return expanded.select(*probes.columns, parent.alias("parent")).join(
            self.levels[0], "parent"
        )

    def close_company(self, probes: DataFrame) -> DataFrame:
        """Join each probe with the items in its leaf cell and with the cells that share that leaf's parent.

        Items appear as single-item cells. Unmatched probes are kept with a null ``items`` column.
        """
        probe_cols = probes.columns
        cells = union(self._stored_levels)
        probes = probes.withColumn("depth", F.lit(0))
        if len(self.levels) > 1:
            split_cells = prepare_lookup_table(
                cells.where("split").select("cell", "split")
            )
            for level in range(len(self.levels) - 1):
                probes = probes.withColumn("cell", self.cell(level)).join(
                    split_cells, "cell", "left"
                )
                probes = probes.selectExpr(
                    *probe_cols, "depth + int(split IS NOT NULL) AS depth"
                )
        cell_path = F.array(
            *(self.cell(level) for level in range(-1, len(self.levels)))
        )
        keyed_probes = probes.select(
            *probe_cols,
            F.explode(F.slice(cell_path, F.col("depth") + 1, 2)).alias("parent"),
        )

        bound_cols = [
            f"{axis}{suffix}" for axis in self.axes for suffix in ("min", "max")
        ]
        items = self.leaf_items().selectExpr(
            "cell AS parent", "item_id AS first_item", "1L AS items", *bound_cols
        )
        return keyed_probes.join(
            items.unionByName(cells.select(items.columns)), "parent", "left"
        )

    def descend(
        self,
        pairs: DataFrame,
        condition: Column,
        prune: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Traverse the tree from (probe, top-level cell) pairs and return the terminal pairs.

        Each level keeps only the pairs matching ``condition``. Before the last level, ``prune`` may
        also drop pairs, update probe columns, or set ``whole`` to stop at a split cell.
        """
        pairs = pairs.withColumn("whole", F.lit(False))
        terminal_pairs = []
        for child_cells in self.levels[1:]:
            pairs = checkpoint_dataframe(prune(pairs.where(condition)))
            terminal_pairs.append(pairs.where("whole OR NOT split"))
            frontier = self._without_summary(pairs.where("split AND NOT whole"))
            pairs = frontier.withColumnRenamed("cell", "parent").join(
                child_cells, "parent"
            )
        return union([*terminal_pairs, pairs.where(condition)])

    def with_leaf_items(self, terminal_pairs: DataFrame) -> DataFrame:
        """Join the terminal pairs not marked ``whole`` with the items in their cell."""
        return self._without_summary(
            terminal_pairs.where("NOT whole").drop("whole")
        ).join(self.leaf_items(), "cell")

    def with_items_in_reach(
        self, terminal_pairs: DataFrame, columns: Sequence[str], item_filter: Column
    ) -> DataFrame:
        """Like :meth:`with_leaf_items`, but return only in-range points matching ``item_filter``, with ``columns``.

        Each leaf's items are collected into an array so that a probe joins the leaf as a single row.
        """
        # Bucket oversized leaves (many items with identical coordinates) into several rows.
        num_buckets = F.ceil(
            F.count("*").over(Window.partitionBy("cell")) / self._leaf_items
        )
        item_struct = F.struct(*(f"{axis}min" for axis in self.axes), *columns)
        items = (
            self.leaf_items()
            .where(item_filter)
            .withColumn("part", F.pmod(F.xxhash64("item_id"), num_buckets))
        )
        leaves = prepare_lookup_table(
            items.groupBy("cell", "part")
            .agg(F.collect_list(item_struct).alias("listed"))
            .drop("part")
        )
        pairs = self._without_summary(terminal_pairs.where("NOT whole").drop("whole"))
        # Exploding and then filtering stays in whole-stage codegen, unlike a higher-order function on the array.
        candidates = pairs.join(leaves, "cell").select(
            *pairs.columns, F.inline("listed")
        )
        return candidates.where(
            _euclidean_norm([f"({axis}min - {axis})" for axis in self.axes])
            <= F.col("reach")
        )

    def _add_level(self, items: DataFrame, remaining: DataFrame) -> DataFrame | None:
        """Assign the ``remaining`` items to cells and return those that need another level, or None."""
        cell = self.cell(len(self.levels), "min")
        assigned_items = remaining.withColumn("cell", cell)
        cells = self._summarise(assigned_items, len(self.levels))
        cells, metrics = checkpoint_with_metrics(
            cells,
            size=estimated_bytes_sql(cells),
            all="count(*)",
            crowded="sum(int(crowded))",
            split="sum(int(split))",
        )
        self._stored_levels.append(cells)
        self.levels.append(broadcast_if_small(cells, metrics["size"]))

        def get_flagged_cells(flag: str) -> DataFrame:
            size_bytes = metrics["size"] * metrics[flag] // metrics["all"]
            return broadcast_if_small(cells.where(flag).select("cell"), size_bytes)

        # Start from all items again to keep the plan one join deep regardless of the number of levels.
        items = items.withColumn("cell", cell)
        if metrics["crowded"]:
            self._in_crowded_cells.append(
                items.join(get_flagged_cells("crowded"), "cell", "left_semi")
            )
        if not metrics["split"]:
            self._in_leaves.append(assigned_items)
            return None
        self._in_leaves.append(
            assigned_items.join(get_flagged_cells("split"), "cell", "left_anti")
        )
        return items.join(get_flagged_cells("split"), "cell", "left_semi")

    def _summarise(self, assigned_items: DataFrame, level: int) -> DataFrame:
        can_split = (level + 1) * self._split_bits <= MAX_SPLIT_BITS
        has_extent = " OR ".join(f"{axis}min < {axis}max" for axis in self.axes)
        parent_coordinates = [
            f"shiftright(cell.{axis}, {self._split_bits})" for axis in self.axes
        ]
        return (
            assigned_items.groupBy("cell")
            .agg(*map(F.expr, self._summaries()))
            .withColumn("crowded", F.col("items") > self._leaf_items)
            .withColumn("split", F.expr(f"{can_split} AND crowded AND ({has_extent})"))
            .withColumn(
                "parent", self._cell_key(level - 1, parent_coordinates, "cell.")
            )
        )

    def _summaries(self) -> list[str]:
        bounds = [
            f"{agg}({axis}{agg}) AS {axis}{agg}"
            for axis in self.axes
            for agg in ("min", "max")
        ]
        return ["count(*) AS items", "min(item_id) AS first_item", *bounds]

    def _without_summary(self, pairs: DataFrame) -> DataFrame:
        return pairs.drop(*(name for name in self.levels[0].columns if name != "cell"))

    def _cell_key(
        self, level: int, coordinates: Sequence[str], key_prefix: str = ""
    ) -> Column:
        fields = [
            f"{coordinate} AS {axis}"
            for axis, coordinate in zip(self.axes, coordinates)
        ]
        fields += [f"{key_prefix}{key} AS {key}" for key in self.keys]
        return F.expr(f"struct({', '.join(fields)}, {level} AS level)")

    def _size(self, level: int) -> float:
        return self._cell_size * 2.0 ** (-level * self._split_bits)


class BoxTree(CellTree):
    """Grid index over boxes, each treated as a 4D point of its west, south, east and north edges.

    A cell therefore holds boxes of similar position and size, and overlapping boxes are split like
    any dense set of points. Probes are also boxes. Each cell stores its lowest-id box as ``first_<axis>``.
    """

    axes = ("w", "s", "e", "n")

    def least_gap(self) -> Column:
        return _euclidean_norm(
            ["greatest(wmin - e, w - emax, 0D)", "greatest(smin - n, s - nmax, 0D)"]
        )

    def greatest_gap(self) -> Column:
        return _euclidean_norm(
            ["greatest(wmax - e, w - emin, 0D)", "greatest(smax - n, s - nmin, 0D)"]
        )

    def _summaries(self) -> list[str]:
        return [
            *super()._summaries(),
            *(f"min_by({axis}min, item_id) AS first_{axis}" for axis in self.axes),
        ]


def _euclidean_norm(components: Sequence[str]) -> Column:
    return F.expr(
        "sqrt("
        + " + ".join(f"{component} * {component}" for component in components)
        + ")"
    )
