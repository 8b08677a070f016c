"""Jobs that load, validate and filter postcode areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.functions.geometry import BOUNDS, intersects_window
from poiledger.operators.areas import bounding_boxes, check_layers, read_areas
from poiledger.sinks.datasets import publish
from poiledger.sources.shapefile import decode_records, read_shape_files
from poiledger.sources.tables import read_table


def load_area_table(spark: SparkSession, shapefile: str, output_path: str) -> DataFrame:
    """Load a postcode shapefile into a table of validated bounding boxes, preserving record order."""
    return publish(read_areas(spark, shapefile), output_path)


def load_shapes(spark: SparkSession, input_dir: str, output_path: str) -> DataFrame:
    """Write the full geometry and attributes of every layer in a directory of shapefiles."""
    return publish(decode_records(read_shape_files(spark, input_dir)), output_path)


def vertices_of(shapes: DataFrame) -> DataFrame:
    """Explode shapes into one row per stored vertex, with zero-based ring (per shape) and vertex (per ring) indexes."""
    rings = shapes.select(
        "layer", "ordinal", F.posexplode("rings").alias("ring_no", "ring")
    )
    vertices = rings.select(
        "layer", "ordinal", "ring_no", F.posexplode("ring").alias("vertex_no", "vertex")
    )
    return vertices.select("layer", "ordinal", "ring_no", "vertex_no", "vertex.*")


def area_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which shapefile layers are usable as postcode areas: every record needs a text postcode.

    ``verdict`` is ``no_key`` if the ``plz`` field is missing, ``not_text`` if it is not a text field,
    ``blank_key`` if it is empty in any record, and ``ok`` otherwise.
    """
    return check_layers(read_table(spark, data_dir, "shape_files"))


def area_filter(
    spark: SparkSession,
    data_dir: str,
    prefixes: Sequence[str] = ("0", "3"),
    window: tuple[float, float, float, float] = (9.0, 48.0, 12.0, 50.0),
) -> DataFrame:
    """Select the areas for a regional extract: those matching any of the postcode ``prefixes`` and intersecting ``window``.

    Ordinals are preserved, so area priority is unchanged. ``window`` is (west, south, east, north).
    """
    boxes = bounding_boxes(read_table(spark, data_dir, "postcode_areas"))
    has_prefix = F.lit(False)
    for prefix in prefixes:
        has_prefix |= F.col("plz").startswith(prefix)
    return boxes.where(has_prefix & intersects_window(*window)).select(
        "ordinal", "plz", *BOUNDS
    )
