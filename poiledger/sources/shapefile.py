"""Read ESRI shapefiles into DataFrames without a geometry library.

The input is a DataFrame with ``file_name`` and ``file_bytes`` per file. The files, which the format limits
to 2 GB each, are decoded on executors, and shapes are joined to attributes on record position.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.functions.text import percent_decode
from poiledger.sources import shapefile_records
from poiledger.sources.shapefile_records import (
    DECODING_ERRORS,
    attribute_batches,
    field_types,
    shape_batches,
)
from poiledger.sources.tables import RINGS_TYPE

# Pickle the decoders by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(shapefile_records)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DATA_FILES = "*.{shp,SHP,dbf,DBF,cpg,CPG}"


def read_shape_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shapefile components in a folder as ``file_name`` and ``file_bytes``."""
    files = spark.read.load(str(folder), format="binaryFile", pathGlobFilter=DATA_FILES)
    # Filters on this column are pushed down to the file listing, so each scan opens only the files it needs.
    file_name = percent_decode(F.col("_metadata.file_name"))
    return files.select(
        file_name.alias("file_name"), F.col("content").alias("file_bytes")
    )


def layer_files(files: DataFrame, layer: str) -> DataFrame:
    """Filter ``files`` to one layer. The layer name is the file name without its extension."""
    return (
        _with_layer_and_extension(files)
        .where(F.col("layer") == layer)
        .select(files.columns)
    )


def file_headers(files: DataFrame) -> DataFrame:
    """Return each file's ``layer`` and ``extension``, and for ``.dbf`` files the ``header`` listing the fields."""
    # A dBASE header stores its length in 16 bits, so it always fits in the first 64 kB.
    return _with_layer_and_extension(files).selectExpr(
        "layer",
        "extension",
        "if(extension = 'dbf', substring(file_bytes, 1, 65535), NULL) AS header",
    )


def describe_layers(files: DataFrame) -> DataFrame:
    """Return one row per ``layer`` with ``field_types``, a map from field name to dBASE type code."""
    layers = file_headers(files).groupBy("layer").agg(F.max("header").alias("header"))
    headers = layers.selectExpr("layer", "layer || '.dbf' AS file_name", "header")
    return _decode(headers, _layer_description, "field_types map<string, string>")


def decode_records(files: DataFrame) -> DataFrame:
    """Return ``layer``, ``ordinal``, ``fields`` and ``rings`` for each record not flagged as deleted.

    ``ordinal`` is the 0-based position in the file, counting deleted records. ``fields`` maps
    names to trimmed strings, or to null if blank. ``rings`` is null for a null shape.
    """
    components = _with_layer_and_extension(files)
    code_pages = components.where("extension = 'cpg'").selectExpr(
        "layer", "string(file_bytes) AS code_page"
    )
    shapes = _decode(
        components.where("extension = 'shp'").select(
            "layer", "file_name", "file_bytes"
        ),
        shape_batches,
        f"ordinal bigint, rings {RINGS_TYPE}",
    )
    attributes = _decode(
        components.where("extension = 'dbf'")
        .join(code_pages, "layer", "left")
        .drop("extension"),
        attribute_batches,
        "ordinal bigint, deleted boolean, fields map<string, string>",
    )
    records = shapes.withColumn("has_shape", F.lit(True)).join(
        attributes, ["layer", "ordinal"], "full"
    )
    mismatch_message = F.format_string(
        "The .shp and .dbf files of layer %s differ in their number of records", "layer"
    )
    is_active = F.when(
        F.expr("has_shape AND deleted IS NOT NULL"), ~F.col("deleted")
    ).otherwise(F.raise_error(mismatch_message))
    return records.where(is_active).select("layer", "ordinal", "fields", "rings")


def _with_layer_and_extension(files: DataFrame) -> DataFrame:
    return files.select(
        F.regexp_replace("file_name", r"\.[^.]*\z", "").alias("layer"),
        F.lower(F.substring_index("file_name", ".", -1)).alias("extension"),
        "file_name",
        "file_bytes",
    )


def _decode(
    files: DataFrame, decoder: Callable[..., Iterator[dict[str, pa.Array]]], schema: str
) -> DataFrame:
    """Apply ``decoder`` to each row, passing the columns after ``layer`` and ``file_name`` as arguments."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for layer, file_name, *arguments in zip(*batch.columns):
                try:
                    for columns in decoder(
                        *(argument.as_py() for argument in arguments)
                    ):
                        records = pa.record_batch(columns)
                        yield records.add_column(
                            0, "layer", pa.repeat(layer, records.num_rows)
                        )
                except DECODING_ERRORS as error:
                    raise ValueError(f"Cannot read {file_name}: {error}") from error

    return files.mapInArrow(decode_batches, f"layer string, {schema}")


def _layer_description(header: bytes | None) -> Iterator[dict[str, pa.Array]]:
    types = {} if header is None else field_types(header)
    yield {
        "field_types": pa.array(
            [list(types.items())], pa.map_(pa.string(), pa.string())
        )
    }
