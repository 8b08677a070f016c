"""Spatial joins that assign postcodes to points, and accuracy reports for bounding-box matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.functions.tags import tag
from poiledger.operators.areas import HOME_COUNTRY, filter_points_in_areas
from poiledger.operators.box_join import BoxIndex
from poiledger.operators.history import VERSION_KEY
from poiledger.operators.nearest import nearest_boxes
from poiledger.operators.polygon_join import locate_in_polygons
from poiledger.sources.tables import read_table


def first_box_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edit to the first street-level bounding box that contains its node.

    Returns one row per input row, including non-POIs, with nulls if no box matches.
    """
    edits = read_table(spark, data_dir, "node_changes").select(
        *VERSION_KEY, "lon", "lat"
    )
    matched = BoxIndex(read_table(spark, data_dir, "postcode_boxes")).first_match(edits)
    return matched.selectExpr(*VERSION_KEY, "box_ordinal", "box_plz AS plz")


def polygon_postcode_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each POI a postcode using a point-in-polygon join instead of the first bounding box.

    A point on a shared boundary matches the area with the lowest ordinal. Points outside all areas get
    nulls, regardless of their tags.
    """
    return _located_pois(spark, data_dir).selectExpr(
        "node_id", "first_polygon.ordinal AS area_ordinal", "first_polygon.plz"
    )


def box_error_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the bounding-box match disagrees with the polygon match, per assigned postcode.

    Each POI is ``correct``, in another postcode (``other_postcode``), or outside all polygons (``uncovered``).
    ``in_several_boxes`` counts POIs that match multiple boxes, where area order breaks the tie.
    """
    return (
        _located_pois(spark, data_dir)
        .where("boxes > 0")
        .groupBy(F.col("first_box.plz").alias("plz"))
        .agg(
            F.expr("count(*) AS pois"),
            F.expr("count_if(boxes > 1) AS in_several_boxes"),
            F.expr("count_if(first_polygon.plz = first_box.plz) AS correct"),
            F.expr("count_if(first_polygon.plz <> first_box.plz) AS other_postcode"),
            F.expr("count_if(first_polygon IS NULL) AS uncovered"),
        )
    )


def nearest_box_fallback(
    spark: SparkSession, data_dir: str, max_gap_degrees: float = 0.05
) -> DataFrame:
    """Suggest the postcode of the nearest box within ``max_gap_degrees`` for each POI outside all boxes.

    The gap is the planar distance in degrees. POIs with no box in range are returned with nulls.
    """
    boxes = read_table(spark, data_dir, "postcode_boxes")
    pois = MapArchive(spark, data_dir).base_pois("node_id", "lon", "lat")
    return nearest_boxes(
        BoxIndex(boxes).first_match(pois).where("box_ordinal IS NULL"),
        boxes,
        max_gap_degrees,
    )


def postcode_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the bounding-box match overwrites a postcode or country tag, per postcode.

    A postcode tag is ``filled`` if missing, ``confirmed`` if it matches, or ``overwritten`` if it differs.
    ``top_overwritten`` is the most frequently overwritten value, which suggests the neighbouring postcode
    that the box overlaps.
    """
    archive = MapArchive(spark, data_dir)
    pois = archive.base_pois(
        "lon",
        "lat",
        tag("addr:postcode").alias("tagged"),
        tag("addr:country").alias("country"),
    )
    return (
        filter_points_in_areas(pois, archive.areas)
        .groupBy("plz", "tagged")
        .agg(
            F.count("*").alias("nodes"),
            F.count_if(F.col("country") != HOME_COUNTRY).alias("foreign"),
        )
        .groupBy("plz")
        .agg(
            F.expr("sum(nodes) AS pois"),
            F.expr("sum(if(tagged IS NULL, nodes, 0)) AS filled"),
            F.expr("sum(if(tagged = plz, nodes, 0)) AS confirmed"),
            F.expr("sum(if(tagged <> plz, nodes, 0)) AS overwritten"),
            F.sum("foreign").alias("country_overwritten"),
            F.expr(
                "min_by(tagged, struct(-nodes, tagged)) FILTER (WHERE tagged <> plz) AS top_overwritten"
            ),
        )
    )


def _located_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = MapArchive(spark, data_dir)
    return locate_in_polygons(
        archive.base_pois("node_id", "lon", "lat"),
        archive.table("postcode_areas"),
        "node_id",
    )
