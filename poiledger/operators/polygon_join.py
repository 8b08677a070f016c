"""Exact point-in-polygon join, prefiltered by bounding box.

Each cell of the box index stores only the polygon edges that overlap its grid row, and each point is
tested against them with a row-level expression. Edges are straight lines in unprojected lon/lat coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiledger.functions.geometry import BOUNDS, envelope, is_valid_box, ring_edges
from poiledger.operators.box_join import BoxIndex


def upward_edges(rings: str | Column) -> Column:
    """Orient edges from lower endpoint 0 to upper endpoint 1, so a shared border evaluates identically for both areas."""

    def orient_upward(edge: Column) -> Column:
        start, end = edge["start"], edge["end"]
        is_upward = F.array(start["lat"], start["lon"]) <= F.array(
            end["lat"], end["lon"]
        )
        return F.when(is_upward, _edge(start, end)).otherwise(_edge(end, start))

    return F.transform(ring_edges(rings), orient_upward)


def covers(edges: Column) -> Column:
    """Return whether (``lon``, ``lat``) lies on one of the :func:`upward_edges` or inside them by the even-odd rule."""
    lon, lat = F.col("lon"), F.col("lat")

    def count_crossing(crossings: Column, edge: Column) -> Column:
        # Positive if the point is left of the edge, and 0 if it is collinear.
        cross_product = (edge.x1 - edge.x0) * (lat - edge.y0) - (edge.y1 - edge.y0) * (
            lon - edge.x0
        )
        is_on_edge = (cross_product == 0) & lon.between(
            F.least(edge.x0, edge.x1), F.greatest(edge.x0, edge.x1)
        )
        crosses_ray = ((lat < edge.y1) & (cross_product > 0)).cast("int")
        return F.when(~lat.between(edge.y0, edge.y1), crossings).when(
            ~is_on_edge, crossings + crosses_ray
        )

    # The crossing count is null for a point on an edge, which counts as covered.
    return F.coalesce(
        F.aggregate(edges, F.lit(0), count_crossing) % 2 == 1, F.lit(True)
    )


def locate_in_polygons(
    points: DataFrame, areas: DataFrame, key_column: str
) -> DataFrame:
    """Return one row per point, with its ``key_column`` and:

    * ``boxes``: the number of areas whose bounding box contains the point;
    * ``first_box``: ``ordinal`` and ``plz`` of the first of those areas;
    * ``first_polygon``: the same fields for the first area that covers the point.

    An area covers the points on its rings and those inside an odd number of them, so holes are
    excluded and exclaves included, regardless of winding order.
    """

    def filter_edges_to_grid_row(box: Column, south: Column, north: Column) -> Column:
        return box.withField(
            "edges",
            F.filter(
                box["edges"], lambda edge: (edge.y1 >= south) & (edge.y0 <= north)
            ),
        )

    def first_by_ordinal(boxes: Column) -> Column:
        return F.array_min(
            F.transform(boxes, lambda box: box.dropFields(*BOUNDS, "edges", "copies"))
        )

    index = BoxIndex(
        _deduplicate_shapes(areas).withColumn("edges", upward_edges("rings")),
        "edges",
        "copies",
    )
    return index.with_holding_boxes(
        points.select(key_column, "lon", "lat"), filter_edges_to_grid_row
    ).select(
        key_column,
        F.expr("aggregate(boxes, 0L, (total, box) -> total + box.copies) AS boxes"),
        first_by_ordinal(F.col("boxes")).alias("first_box"),
        first_by_ordinal(F.filter("boxes", lambda box: covers(box["edges"]))).alias(
            "first_polygon"
        ),
    )


def _deduplicate_shapes(areas: DataFrame) -> DataFrame:
    """Keep the lowest-ordinal area per geometry, with its bounds and its occurrence count in ``copies``."""
    areas_with_bounds = areas.withColumns(envelope("rings")).where(is_valid_box())
    return (
        areas_with_bounds.groupBy(F.xxhash64("rings"), *BOUNDS)
        .agg(
            F.min_by(F.struct("ordinal", "plz", "rings"), "ordinal").alias("first"),
            F.count("*").alias("copies"),
        )
        .select("first.*", *BOUNDS, "copies")
    )


def _edge(low: Column, high: Column) -> Column:
    return F.struct(
        low["lon"].alias("x0"),
        low["lat"].alias("y0"),
        high["lon"].alias("x1"),
        high["lat"].alias("y1"),
    )
