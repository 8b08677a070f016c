"""Reports on postcode geometry: bounding box fit, shared borders and differences between editions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poiledger.archive import POSTCODE_LAYER
from poiledger.functions.geometry import (
    BOUNDS,
    EARTH_RADIUS_M,
    envelope,
    great_circle_m,
    is_valid_box,
    ring_edges,
)
from poiledger.operators.areas import (
    bounding_boxes,
    require_postcodes,
    scan_shapefile_layer,
)
from poiledger.operators.box_join import BoxIndex
from poiledger.operators.box_overlaps import (
    find_earlier_overlaps,
    find_overlapping_pairs,
)
from poiledger.operators.history import top_row_per_key
from poiledger.sources.tables import read_table
from poiledger.workspace import checkpoint_dataframe

# Tolerance in degrees. Coordinates are rounded to seven decimals, so a vertex can lie slightly off a diagonal edge.
ON_EDGE_DEGREES = 1e-7


def box_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bounding boxes overlapped or contained by earlier ones, which take precedence under the first-match rule.

    A box with ``hidden_by`` set is fully contained in that earlier box, so no point is ever assigned to it.
    """
    return find_earlier_overlaps(read_table(spark, data_dir, "postcode_boxes"))


def area_box_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each polygon's area and the fraction of its bounding box that it fills.

    The rest of the box matches points that belong to other polygons. Areas are computed on the sphere.
    Outer rings wind clockwise and holes counterclockwise, so the signed sum subtracts holes.
    A polygon without vertices has null areas, and a zero-area box has a null ``fill``.
    """
    radius_squared_km2 = (EARTH_RADIUS_M / 1000) ** 2

    def add_trapezoid_area(acc: Column, edge: Column) -> Column:
        start, end = edge["start"], edge["end"]
        height = (
            F.sin(F.radians(start["lat"])) + F.sin(F.radians(end["lat"]))
        ) / 2 - F.sin(F.radians("ymin"))
        return acc + F.radians(end["lon"] - start["lon"]) * height

    polygon_area = F.abs(
        F.aggregate(ring_edges("rings"), F.lit(0.0), add_trapezoid_area)
    )
    box_area = F.expr(
        "radians(xmax - xmin) * (sin(radians(ymax)) - sin(radians(ymin)))"
    )
    return (
        read_table(spark, data_dir, "postcode_areas")
        .withColumns(envelope("rings"))
        .select(
            "ordinal",
            "plz",
            F.when(box_area.isNotNull(), polygon_area * radius_squared_km2).alias(
                "area_km2"
            ),
            (box_area * radius_squared_km2).alias("box_km2"),
        )
        .withColumn("fill", F.try_divide("area_km2", "box_km2"))
    )


def postcode_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each postcode's neighbours with the length of their shared border in metres.

    Edges are split at every vertex that lies on them, so a long edge can match several short ones. Adjacent areas
    traverse a shared segment in opposite directions. As in point lookups, only the area with the lowest ordinal
    is used on each side, so each segment yields at most one pair.
    """
    edges = read_table(spark, data_dir, "postcode_areas").select(
        "ordinal", "plz", F.inline(ring_edges("rings"))
    )
    segments = _split_edges_at_vertices(edges)
    segment_sides = segments.groupBy(
        F.least("start", "end").alias("a"), F.greatest("start", "end").alias("b")
    ).agg(
        F.expr("min_by(plz, if(start < end, ordinal, NULL)) AS one_side"),
        F.expr("min_by(plz, if(start > end, ordinal, NULL)) AS other_side"),
    )
    return (
        segment_sides.where("one_side <> other_side")
        .selectExpr(
            "a",
            "b",
            "stack(2, one_side, other_side, other_side, one_side) AS (plz, neighbour_plz)",
        )
        .groupBy("plz", "neighbour_plz")
        .agg(
            F.sum(great_circle_m("a.lon", "a.lat", "b.lon", "b.lat")).alias("border_m")
        )
    )


def postcode_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current areas with the newer edition in the shapefile, before any POI is reassigned.

    See :func:`compare_editions` for the output columns.
    """
    current_areas = bounding_boxes(read_table(spark, data_dir, "postcode_areas"))
    new_areas = require_postcodes(
        scan_shapefile_layer(read_table(spark, data_dir, "shape_files"), POSTCODE_LAYER)
    )
    return compare_editions(current_areas, new_areas)


def compare_editions(old_areas: DataFrame, new_areas: DataFrame) -> DataFrame:
    """Return one row per ``plz`` in either edition, with its area and resident counts in both.

    ``change`` is the first of these that applies:

    * ``added`` or ``removed``;
    * ``moved``: its set of bounding boxes differs;
    * ``contested``: its overlaps with earlier boxes of other postcodes differ, due to ordering or geometry;
    * ``unchanged``: no point gains or loses this postcode.

    ``shift_degrees`` is the largest displacement of any edge of the postcode's overall bounding box.
    """

    def summarize_by_postcode(areas: DataFrame, edition: str) -> DataFrame:
        extent = F.struct(
            *(F.expr(f"{bound[1:]}({bound}) AS {bound}") for bound in BOUNDS)
        )
        totals = areas.groupBy("plz").agg(
            F.count("*").alias(f"{edition}_areas"),
            F.sum("residents").alias(f"{edition}_residents"),
            extent.alias(edition),
        )
        boxes = checkpoint_dataframe(
            areas.where(is_valid_box())
            .groupBy("plz", *BOUNDS)
            .agg(F.min("ordinal").alias("ordinal"))
        )
        summary = totals.join(
            _hash_rows_by_postcode(boxes, f"{edition}_boxes"), "plz", "left"
        )
        return summary.join(
            _hash_rows_by_postcode(_overlapped_parts(boxes), f"{edition}_losses"),
            "plz",
            "left",
        )

    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.expr("NOT old_boxes <=> new_boxes"), "moved")
        .when(F.expr("NOT old_losses <=> new_losses"), "contested")
        .otherwise("unchanged")
    )
    joined = summarize_by_postcode(old_areas, "old").join(
        summarize_by_postcode(new_areas, "new"), "plz", "full"
    )
    return joined.select(
        "plz",
        change_type.alias("change"),
        F.greatest(
            *(F.expr(f"abs(new.{bound} - old.{bound})") for bound in BOUNDS)
        ).alias("shift_degrees"),
        F.zeroifnull("old_areas").alias("old_areas"),
        F.zeroifnull("new_areas").alias("new_areas"),
        "old_residents",
        "new_residents",
    )


def _split_edges_at_vertices(edges: DataFrame) -> DataFrame:
    """Deduplicate edges, keeping the lowest ordinal, and split them wherever a vertex of any area lies on them."""
    unique_edges = top_row_per_key(
        edges.where("start <> end").withColumn("rank", -F.col("ordinal")),
        ["start", "end"],
        ["rank"],
    )
    unique_edges = checkpoint_dataframe(unique_edges.drop("rank"))
    bounds = {
        f"{axis}{bound}": bound_fn(f"start.{coordinate}", f"end.{coordinate}") + margin
        for axis, coordinate in (("x", "lon"), ("y", "lat"))
        for bound, bound_fn, margin in (
            ("min", F.least, -ON_EDGE_DEGREES),
            ("max", F.greatest, ON_EDGE_DEGREES),
        )
    }
    vertices = unique_edges.selectExpr("inline(array(start, end))").distinct()
    candidates = (
        BoxIndex(unique_edges.withColumns(bounds), "start", "end")
        .all_matches(vertices)
        .select("box.*", "lon", "lat")
    )
    dx = F.expr("end.lon - start.lon")
    dy = F.expr("end.lat - start.lat")
    x = F.expr("lon - start.lon")
    y = F.expr("lat - start.lat")
    dot_product = x * dx + y * dy
    is_on_line = F.abs(x * dy - y * dx) <= ON_EDGE_DEGREES * F.hypot(dx, dy)
    split_points = candidates.where(
        is_on_line & dot_product.between(0, dx * dx + dy * dy)
    )
    point = F.struct("lon", "lat")
    next_point = F.lead(point).over(
        Window.partitionBy("start", "end").orderBy(dot_product, "lon", "lat")
    )
    segments = split_points.select(
        "ordinal", "plz", point.alias("from"), next_point.alias("to")
    )
    return segments.toDF("ordinal", "plz", "start", "end").dropna()


def _overlapped_parts(boxes: DataFrame) -> DataFrame:
    """Return one row per box and intersection (``part``) with an earlier box of another postcode."""
    first_area = F.min_by(F.struct("ordinal", "plz"), "ordinal").alias("first")
    unique_boxes = checkpoint_dataframe(
        boxes.groupBy(*BOUNDS).agg(first_area).select("first.*", *BOUNDS)
    )
    full_box = F.struct(*BOUNDS)
    duplicates = boxes.join(unique_boxes, "ordinal", "left_anti").select(
        "plz", *BOUNDS, full_box.alias("part")
    )
    earlier_boxes = unique_boxes.select(
        F.col("ordinal").alias("earlier"), F.struct("plz", *BOUNDS).alias("rival")
    )
    pairs = (
        find_overlapping_pairs(unique_boxes)
        .join(earlier_boxes, "earlier")
        .join(unique_boxes, F.expr("later = ordinal"))
    )
    intersection = (
        (F.greatest if "min" in bound else F.least)(bound, f"rival.{bound}").alias(
            bound
        )
        for bound in BOUNDS
    )
    return (
        pairs.where("plz <> rival.plz")
        .select("plz", *BOUNDS, F.struct(*intersection).alias("part"))
        .union(duplicates)
    )


def _hash_rows_by_postcode(df: DataFrame, output_col: str) -> DataFrame:
    """Compute an order-independent hash of the distinct rows per ``plz``, ignoring ``ordinal``."""
    distinct_rows = df.drop("ordinal").distinct()
    return distinct_rows.groupBy("plz").agg(
        F.bit_xor(F.xxhash64(*distinct_rows.columns)).alias(output_col)
    )
