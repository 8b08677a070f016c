"""Load and validate postcode areas, and assign their postcodes to points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from poiledger.filesystem import HadoopPath
from poiledger.functions.geometry import envelope
from poiledger.operators.box_join import BoxIndex
from poiledger.sources.shapefile import (
    decode_records,
    describe_layers,
    file_headers,
    layer_files,
    read_shape_files,
)
from poiledger.sources.shapefile_records import DECODING_ERRORS, TEXT_FIELD, field_types
from poiledger.workspace import checkpoint_with_metrics

KEY_FIELD = "plz"
HOME_COUNTRY = "DE"


class InvalidAreasError(ValueError):
    """Raised when area postcodes are missing, unreadable or not stored as text."""


def bounding_boxes(areas: DataFrame) -> DataFrame:
    """Replace ``rings`` with a single bounding box covering all rings, including exclaves."""
    return areas.withColumns(envelope("rings")).drop("rings")


def read_areas(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate area bounding boxes from a ``.shp`` file or a Parquet table with ``rings`` or bounds."""
    return require_postcodes(scan_areas(spark, path))


def scan_areas(spark: SparkSession, path: str) -> DataFrame:
    """Read the same boxes as :func:`read_areas`, validating only the postcode column's type."""
    source = HadoopPath(spark, path)
    layer, _, extension = source.name.rpartition(".")
    if extension.lower() == "shp":
        return scan_shapefile_layer(read_shape_files(spark, source.parent.path), layer)
    areas = spark.read.parquet(source.path)
    if "plz" not in areas.columns or not isinstance(
        areas.schema["plz"].dataType, StringType
    ):
        raise InvalidAreasError("The areas have no text column plz")
    return bounding_boxes(areas) if "rings" in areas.columns else areas


def scan_shapefile_layer(files: DataFrame, layer: str) -> DataFrame:
    """Read ``ordinal``, ``plz``, ``town``, ``residents`` and bounds for each area in a shapefile layer.

    The postcode field must be text, because a numeric field loses leading zeros.
    """
    files = layer_files(files, layer)
    headers = dict(
        file_headers(files).where("extension IN ('shp', 'dbf')").drop("layer").collect()
    )
    for extension in ("shp", "dbf"):
        if extension not in headers:
            raise FileNotFoundError(f"{layer}.{extension}")
    try:
        key_type = field_types(headers["dbf"]).get(KEY_FIELD)
    except DECODING_ERRORS as error:
        raise InvalidAreasError(f"Cannot read {layer}.dbf: {error}") from error
    if key_type != TEXT_FIELD:
        raise InvalidAreasError(f"Layer {layer} has no text field {KEY_FIELD}")
    areas = decode_records(files).selectExpr(
        "ordinal",
        f"fields['{KEY_FIELD}'] AS plz",
        "fields['town'] AS town",
        "try_cast(try_cast(fields['residents'] AS decimal(38, 10)) AS bigint) AS residents",
        "rings",
    )
    return bounding_boxes(areas)


def require_postcodes(areas: DataFrame) -> DataFrame:
    """Checkpoint and return ``areas``, raising an error if any postcode is null or blank."""
    areas, metrics = checkpoint_with_metrics(
        areas, blank="min(if(trim(plz) <> '', NULL, ordinal))"
    )
    _raise_if_missing_postcode(metrics["blank"])
    return areas


def build_postcode_index(areas: DataFrame) -> BoxIndex:
    """Index ``areas`` and validate that each has a postcode, without an extra pass over the data."""
    index = BoxIndex(areas)
    _raise_if_missing_postcode(index.first_without_postcode)
    return index


def check_layers(files: DataFrame) -> DataFrame:
    """Return ``records``, ``blank_keys``, ``null_shapes`` and the postcode validation ``verdict`` per layer."""
    # Blank fields can be detected from the raw bytes, so the layer's text encoding is not needed.
    counts = (
        decode_records(files.where(~F.lower("file_name").endswith(".cpg")))
        .groupBy("layer")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("fields")[KEY_FIELD].isNull()).alias("blank_keys"),
            F.count_if(F.col("rings").isNull()).alias("null_shapes"),
        )
    )
    key_type = F.col("field_types")[KEY_FIELD]
    verdict = (
        F.when(key_type.isNull(), "no_key")
        .when(key_type != TEXT_FIELD, "not_text")
        .when(F.col("blank_keys") > 0, "blank_key")
        .otherwise("ok")
    )
    layers = describe_layers(files).join(counts, "layer", "left").fillna(0)
    return layers.select(*counts.columns, verdict.alias("verdict"))


def overwrite_postcodes(
    points: DataFrame, area_index: BoxIndex, country: str = HOME_COUNTRY
) -> DataFrame:
    """Overwrite ``plz``, and ``country`` if that column exists, for points inside a bounding box.

    The box takes precedence over tagged values. Points outside all boxes keep their values.
    """
    updates = {"plz": F.coalesce("box_plz", "plz")}
    if "country" in points.columns:
        updates["country"] = F.when(F.col("box_plz").isNotNull(), country).otherwise(
            F.col("country")
        )
    return area_index.first_match(points).withColumns(updates).select(points.columns)


def filter_points_in_areas(points: DataFrame, area_index: BoxIndex) -> DataFrame:
    """Return the points inside any bounding box, with the ``plz`` of the first matching box."""
    matched = area_index.first_match(points).select(
        *points.columns, F.col("box_plz").alias("plz")
    )
    return matched.where(F.col("plz").isNotNull())


def _raise_if_missing_postcode(ordinal: int | None) -> None:
    if ordinal is not None:
        raise InvalidAreasError(f"Area {ordinal} has no postcode")
