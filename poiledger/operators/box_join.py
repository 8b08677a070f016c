"""Point-in-box spatial joins implemented as equi-joins on grid cells.

Each box is indexed under every cell it intersects, and each point is joined on its own cell. Boxes of
very different sizes use different grid levels, so none spans more than 9 x 9 cells. Cell sizes are
powers of two, so cell indices are computed without rounding error.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poiledger.functions.geometry import BOUNDS, box_contains, is_valid_box
from poiledger.operators.running import get_max_segment_rows
from poiledger.operators.sets import union
from poiledger.workspace import (
    broadcast_if_small,
    fits_broadcast,
    prepare_lookup_table,
    prepare_lookup_table_or_none,
    checkpoint_dataframe,
    checkpoint_with_metrics,
    estimated_bytes_sql,
)

# A box of scale s is at most 2**s degrees wide and high; a grid of level l has cells of 2**l degrees.
MIN_SCALE = -20
SCALES_PER_GRID = 4
CELL_KEYS = ["grid_level", "grid_x", "grid_y"]

# Expansion factor for estimating the broadcast index size. The index is not built if the estimate is too large.
TYPICAL_CELLS_PER_BOX = 8
# A broadcast lookup scans the cell's entire candidate list, so longer lists are truncated.
# Only points that a truncated list cannot resolve fall back to the shuffle join.
MAX_LIST_LENGTH = 256
# In-memory size of an index entry without a postcode: its cell, an ordinal and four bounds.
ENTRY_BYTES = 88

# A cell is split into 4 x 4 subcells if it has more boxes than this, and 16 times as many positions.
DENSE_CELL_THRESHOLD = 32
SPLIT_BITS = 2
FINEST_LEVEL = -32


class BoxIndex:
    """Spatial index over boxes with a unique ``ordinal``, a ``plz`` and four bounds.

    Bounds are inclusive. A box with an inverted or missing bound matches no points.
    ``extra_cols`` lists additional columns to keep in each ``box``. ``first_without_postcode`` is the
    lowest ordinal whose ``plz`` is null or blank, if any.
    """

    def __init__(
        self,
        boxes: DataFrame,
        *extra_cols: str,
        crowded_boxes: int = DENSE_CELL_THRESHOLD,
    ):
        scale_sql = (
            f"int(ceil(log2(greatest(xmax - xmin, ymax - ymin, pow(2, {MIN_SCALE})))))"
        )
        boxes_with_scale = boxes.select(
            F.struct("ordinal", "plz", *BOUNDS, *extra_cols).alias("box"),
            F.when(is_valid_box(), F.expr(scale_sql)).alias("scale"),
        )
        checkpointed, metrics = checkpoint_with_metrics(
            boxes_with_scale,
            size=estimated_bytes_sql(boxes_with_scale),
            finest="coalesce(percentile_approx(scale, 0.1), 0)",
            scales="collect_set(scale)",
            blank="min(if(trim(box.plz) <> '', NULL, box.ordinal))",
        )
        self.first_without_postcode: int | None = metrics["blank"]
        self._boxes = checkpointed.where("scale IS NOT NULL")
        self._size = metrics["size"]
        base_level = metrics["finest"]
        self._level_of_scale = {
            scale: max(base_level, scale - (scale - base_level) % SCALES_PER_GRID)
            for scale in metrics["scales"] or [0]
        }
        self._levels = sorted(set(self._level_of_scale.values()))
        self._crowded_boxes = crowded_boxes

    def first_match(
        self, points: DataFrame, lon_col: str = "lon", lat_col: str = "lat"
    ) -> DataFrame:
        """Add ``box_ordinal`` and ``box_plz`` of the lowest-ordinal box containing each point; null if unmatched.

        Each row of ``points`` is returned exactly once, so no unique key is required. If the index is
        small enough to broadcast, the points are not shuffled.
        """
        if self._cell_lists is None:
            return self._match_by_shuffle(points, lon_col, lat_col)
        cell_lists, has_truncated_lists = self._cell_lists
        matched = self._match_by_broadcast(points, cell_lists, lon_col, lat_col)
        if not has_truncated_lists:
            return matched.drop("in_doubt")
        fallback_matches = self._match_by_shuffle(
            matched.where("in_doubt").select(points.columns), lon_col, lat_col
        )
        return (
            matched.where("NOT in_doubt").drop("in_doubt").unionByName(fallback_matches)
        )

    def all_matches(self, points: DataFrame) -> DataFrame:
        """Return one row per point and containing ``box``."""
        entries = prepare_lookup_table(self._entries(self._boxes))
        return _join_containing_boxes(self._probes(points), entries).select(
            *points.columns, "box"
        )

    def with_holding_boxes(
        self, points: DataFrame, clip_box: Callable[[Column, Column, Column], Column]
    ) -> DataFrame:
        """Add ``boxes``, the array of boxes containing each point. A small index avoids shuffling the points.

        ``clip_box`` takes a box and a cell's south and north edges, and returns only the data needed for that cell.
        """
        south, north = (
            F.expr(f"(grid_y + {offset}) * pow(2, grid_level)") for offset in (0, 1)
        )
        cells = self._entries(self._boxes).groupBy(*CELL_KEYS)
        cell_lists = prepare_lookup_table(
            cells.agg(
                F.collect_list(clip_box(F.col("box"), south, north)).alias("candidates")
            )
        )
        matched = points.withColumn("boxes", F.array())
        for level in self._levels:
            boxes = F.concat(
                "boxes", F.coalesce(_containing_boxes("lon", "lat"), F.array())
            ).alias("boxes")
            matched = (
                _with_grid_cell(matched, F.lit(level))
                .join(cell_lists, CELL_KEYS, "left")
                .select(*points.columns, boxes)
            )
        return matched

    def _match_by_broadcast(
        self, points: DataFrame, cell_lists: DataFrame, lon_col: str, lat_col: str
    ) -> DataFrame:
        """Match points by broadcast join, setting ``in_doubt`` where truncation may have dropped the first match."""
        cutoff_ordinal = F.get("candidates", MAX_LIST_LENGTH)["ordinal"]
        matched = points.withColumns({"box": F.lit(None), "cut_after": F.lit(None)})
        for level in self._levels:
            matched = (
                _with_grid_cell(matched, F.lit(level), lon_col, lat_col)
                .join(F.broadcast(cell_lists), CELL_KEYS, "left")
                .select(
                    *points.columns,
                    F.least("box", F.get(_containing_boxes(lon_col, lat_col), 0)).alias(
                        "box"
                    ),
                    F.least("cut_after", cutoff_ordinal).alias("cut_after"),
                )
            )
        return matched.select(
            *points.columns,
            F.col("box.ordinal").alias("box_ordinal"),
            F.col("box.plz").alias("box_plz"),
            F.expr(
                "cut_after IS NOT NULL AND (box IS NULL OR box.ordinal > cut_after) AS in_doubt"
            ),
        )

    def _match_by_shuffle(
        self, points: DataFrame, lon_col: str, lat_col: str
    ) -> DataFrame:
        """Match each distinct position once, subdividing cells that are dense in both positions and boxes."""
        positions, metrics = checkpoint_with_metrics(
            points.select(lon_col, lat_col)
            .toDF("lon", "lat")
            .groupBy("lon", "lat")
            .count(),
            most="coalesce(max(count), 0)",
        )
        probes = self._probes(positions.drop("count").dropna())
        grid_index = self._contenders
        matches = []
        while (
            dense_cells := self._crowded_cells(probes, grid_index.entries)
        ) is not None:
            matches.append(
                grid_index.holding(probes.join(dense_cells, CELL_KEYS, "left_anti"))
            )
            probes = checkpoint_dataframe(
                _with_grid_cell(
                    probes.join(dense_cells, CELL_KEYS, "left_semi"),
                    F.col("grid_level") - SPLIT_BITS,
                )
            )
            grid_index = grid_index.split(dense_cells)
        matches.append(grid_index.holding(probes))

        first_matches = (
            union(matches)
            .groupBy("lon", "lat")
            .agg(F.min("box.ordinal").alias("box_ordinal"))
        )
        postcodes = self._boxes.selectExpr(
            "box.ordinal AS box_ordinal", "box.plz AS box_plz"
        )
        first_matches = first_matches.join(postcodes, "box_ordinal")
        join_keys = [lon_col, lat_col]
        salted = points
        column_mapping = {"lon": lon_col, "lat": lat_col}
        if metrics["most"] > (
            rows_per_salt := get_max_segment_rows(points.sparkSession)
        ):
            # Salt hot keys, such as (0, 0) or null coordinates, to reduce join skew.
            salt_counts = positions.select(
                "lon", "lat", F.ceil(F.col("count") / rows_per_salt).alias("salts")
            )
            hot_keys = prepare_lookup_table(
                salt_counts.where("salts > 1").toDF("pile_lon", "pile_lat", "salts")
            )
            salted = _with_salt_counts(points, hot_keys, lon_col, lat_col).withColumn(
                "salt", F.spark_partition_id() % F.col("salts")
            )
            first_matches = _with_salt_counts(first_matches, hot_keys).withColumn(
                "salt", F.expr("explode(sequence(0, salts - 1))")
            )
            join_keys.append("salt")
        matched = salted.join(
            prepare_lookup_table(first_matches.withColumnsRenamed(column_mapping)),
            join_keys,
            "left",
        )
        return matched.select(*points.columns, "box_ordinal", "box_plz")

    @cached_property
    def _cell_lists(self) -> tuple[DataFrame, bool] | None:
        """Sorted candidate lists per cell and whether any hit the length limit; None if too large to broadcast."""
        spark = self._boxes.sparkSession
        if not fits_broadcast(spark, self._size * TYPICAL_CELLS_PER_BOX):
            return None
        rank = F.row_number().over(
            Window.partitionBy(*CELL_KEYS).orderBy("box.ordinal")
        )
        top_entries = (
            self._entries(self._boxes)
            .withColumn("place", rank)
            .where(F.col("place") <= MAX_LIST_LENGTH + 1)
        )
        cell_lists = top_entries.groupBy(*CELL_KEYS).agg(
            F.sort_array(F.collect_list("box")).alias("candidates")
        )
        cell_lists, metrics = checkpoint_with_metrics(
            cell_lists,
            size=estimated_bytes_sql(cell_lists),
            longest="coalesce(max(size(candidates)), 0)",
        )
        return (
            (cell_lists, metrics["longest"] > MAX_LIST_LENGTH)
            if fits_broadcast(spark, metrics["size"])
            else None
        )

    @cached_property
    def _contenders(self) -> _GridIndex:
        """Grid index of the boxes deduplicated by bounds, keeping the lowest ordinal and omitting postcodes."""
        grouped_by_bounds = self._boxes.groupBy(
            "scale", *(f"box.{bound}" for bound in BOUNDS)
        )
        deduplicated = grouped_by_bounds.agg(
            F.min("box.ordinal").alias("ordinal")
        ).withColumn("box", F.struct("ordinal", *BOUNDS))
        return _GridIndex(self._entries(deduplicated), self._levels)

    def _crowded_cells(self, probes: DataFrame, entries: DataFrame) -> DataFrame | None:
        dense_box_cells = _find_dense_cells(
            entries.where(F.col("grid_level") > FINEST_LEVEL), self._crowded_boxes
        )
        if dense_box_cells is None:
            return None
        return _find_dense_cells(
            probes.join(dense_box_cells, CELL_KEYS, "left_semi"),
            self._crowded_boxes * 4**SPLIT_BITS,
        )

    def _entries(self, boxes: DataFrame) -> DataFrame:
        """Explode each ``box`` into one row per cell it intersects in the grid for its scale."""
        level_map_args = ", ".join(
            f"{scale}, {level}" for scale, level in self._level_of_scale.items()
        )
        return (
            boxes.selectExpr("box", f"map({level_map_args})[scale] AS grid_level")
            .withColumn(
                "grid_x",
                F.explode(F.sequence(_cell_index("box.xmin"), _cell_index("box.xmax"))),
            )
            .withColumn(
                "grid_y",
                F.explode(F.sequence(_cell_index("box.ymin"), _cell_index("box.ymax"))),
            )
        )

    def _probes(self, points: DataFrame) -> DataFrame:
        """Explode each point into one row per grid level, with its cell at that level."""
        return _with_grid_cell(points, F.explode(F.lit(self._levels)))


class _GridIndex:
    """Checkpointed grid ``entries``, excluding those whose cell is fully covered by a lower-ordinal box."""

    def __init__(self, entries: DataFrame, levels: Sequence[int]):
        covers_cell = F.lit(True)
        for axis in "xy":
            cell = F.col(f"grid_{axis}")
            covers_cell &= (_cell_index(f"box.{axis}min") < cell) & (
                cell < _cell_index(f"box.{axis}max")
            )
        covered_cells = (
            entries.where(covers_cell)
            .groupBy(*CELL_KEYS)
            .agg(F.min("box.ordinal").alias("filled_by"))
        )
        joined = entries.join(prepare_lookup_table(covered_cells), CELL_KEYS, "left")
        candidates = joined.where("filled_by IS NULL OR box.ordinal <= filled_by").drop(
            "filled_by"
        )
        count_exprs = {
            str(level): f"count(if(grid_level = {level}, 1, NULL))" for level in levels
        }
        self.entries, metrics = checkpoint_with_metrics(candidates, **count_exprs)
        self._sizes = {level: metrics[str(level)] * ENTRY_BYTES for level in levels}

    def holding(self, probes: DataFrame) -> DataFrame:
        """Join probes to their containing boxes, deciding separately for each grid level whether to broadcast."""
        matches = []
        for level, size_bytes in self._sizes.items():
            in_grid = F.col("grid_level") == level
            entries = broadcast_if_small(self.entries.where(in_grid), size_bytes)
            matches.append(_join_containing_boxes(probes.where(in_grid), entries))
        return union(matches)

    def split(self, cells: DataFrame) -> _GridIndex:
        """Subdivide ``cells`` into a finer index, assigning each entry to the subcells its box intersects."""
        entries = self.entries.join(cells, CELL_KEYS, "left_semi").withColumn(
            "grid_level", F.col("grid_level") - SPLIT_BITS
        )
        for axis in "xy":
            start = F.col(f"grid_{axis}") * 2**SPLIT_BITS
            first_cell = F.greatest(_cell_index(f"box.{axis}min"), start)
            last_cell = F.least(
                _cell_index(f"box.{axis}max"), start + 2**SPLIT_BITS - 1
            )
            entries = entries.withColumn(
                f"grid_{axis}", F.explode(F.sequence(first_cell, last_cell))
            )
        return _GridIndex(entries, [level - SPLIT_BITS for level in self._sizes])


def _join_containing_boxes(probes: DataFrame, entries: DataFrame) -> DataFrame:
    entries = entries.withColumnsRenamed({name: f"entry_{name}" for name in CELL_KEYS})
    same_cell = [F.col(name) == F.col(f"entry_{name}") for name in CELL_KEYS]
    return probes.join(
        entries, [*same_cell, box_contains(F.col("box"), F.col("lon"), F.col("lat"))]
    )


def _containing_boxes(lon_col: str, lat_col: str) -> Column:
    return F.filter(
        "candidates", lambda box: box_contains(box, F.col(lon_col), F.col(lat_col))
    )


def _with_salt_counts(
    df: DataFrame, hot_keys: DataFrame, lon_col: str = "lon", lat_col: str = "lat"
) -> DataFrame:
    join_condition = F.col(lon_col).eqNullSafe(F.col("pile_lon")) & F.col(
        lat_col
    ).eqNullSafe(F.col("pile_lat"))
    return df.join(hot_keys, join_condition, "left").select(
        *df.columns, F.coalesce("salts", F.lit(1)).alias("salts")
    )


def _find_dense_cells(df: DataFrame, threshold: int) -> DataFrame | None:
    return prepare_lookup_table_or_none(
        df.groupBy(*CELL_KEYS).count().where(F.col("count") > threshold).drop("count")
    )


def _with_grid_cell(
    points: DataFrame, level: Column, lon_col: str = "lon", lat_col: str = "lat"
) -> DataFrame:
    return points.withColumn("grid_level", level).withColumns(
        {"grid_x": _cell_index(lon_col), "grid_y": _cell_index(lat_col)}
    )


def _cell_index(coordinate: str) -> Column:
    return F.expr(f"floor({coordinate} / pow(2, grid_level))")
