"""The Parquet tables of the map archive, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poiledger.filesystem import HadoopPath

TAGS_TYPE = "array<struct<k: string, v: string>>"
RINGS_TYPE = "array<array<struct<lon: double, lat: double>>>"
FILE_SCHEMA = "file_path string, inbox string, arrived_at timestamp, xml_text string"
BOX_BOUNDS = "xmin double, ymin double, xmax double, ymax double"

SCHEMAS = {
    # One row per delivered change file, with its full text.
    "change_files": FILE_SCHEMA,
    # The same schema for a second feed, which contains ways along with their nodes.
    "way_files": FILE_SCHEMA,
    # One row per delivery of a node version; rows with the same node and version are duplicates.
    "node_changes": (
        "node_id bigint, node_version bigint, datatype string, changeset_id bigint, edited_at timestamp,"
        f" published_at timestamp, lon double, lat double, tags {TAGS_TYPE}"
    ),
    # Initial snapshot: one row per node that was live before the first edit.
    "base_nodes": (
        "node_id bigint, node_version bigint, changeset_id bigint, edited_at timestamp,"
        f" lon double, lat double, tags {TAGS_TYPE}"
    ),
    # Postcode polygons and bounding boxes; the lowest ordinal takes precedence where they overlap.
    "postcode_areas": f"ordinal bigint, plz string, town string, residents bigint, rings {RINGS_TYPE}",
    "postcode_boxes": f"ordinal bigint, plz string, {BOX_BOUNDS}",
    # One row per file of a shapefile layer.
    "shape_files": "file_name string, file_bytes binary",
    # The amenity values that make a node a POI.
    "poi_amenities": "amenity string",
    # Time zones and holiday calendars by bounding box (lowest ordinal first), and each calendar's PH or SH dates.
    "calendar_areas": f"ordinal bigint, time_zone string, calendar_id bigint, {BOX_BOUNDS}",
    "calendar_holidays": "calendar_id bigint, kind string, holiday date",
}

MAX_AMENITIES = 100_000
MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def literal_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python tasks Spark would launch to read a plain list."""
    if not rows:
        return empty_dataframe(spark, schema)
    fields = StructType.fromDDL(schema).fields
    structs = (
        F.struct(
            *(
                F.lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, fields)
            )
        )
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def read_change_texts(
    spark: SparkSession, data_dir: str, table_name: str = "change_files"
) -> DataFrame:
    """Read a table of change files, repartitioning small tables across all cores for parsing.

    XML compresses so well in Parquet that even a single small file can be expensive to parse.
    Larger tables are read as is, without a shuffle.
    """
    files = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        HadoopPath(spark, f"{data_dir}/{table_name}.parquet").size()
        < parallelism * MIN_SPLIT_BYTES
    ):
        return files.repartition(parallelism, "file_path")
    return files


def read_amenities(spark: SparkSession, data_dir: str) -> list[str]:
    """Collect the amenity values to the driver. They are configuration and become a literal in the query plan."""
    rows = (
        read_table(spark, data_dir, "poi_amenities").distinct().take(MAX_AMENITIES + 1)
    )
    if len(rows) > MAX_AMENITIES:
        raise ValueError(
            f"poi_amenities has over {MAX_AMENITIES} different values, which is no list of amenity kinds"
        )
    return sorted(row.amenity for row in rows)
