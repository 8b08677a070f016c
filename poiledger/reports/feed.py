"""Reports on the change file feed: received files, their contents and data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.functions.tags import complete_tags, is_poi
from poiledger.operators.running import previous_row, with_running_aggregates
from poiledger.operators.validation import check_files
from poiledger.sinks.datasets import publish
from poiledger.sources.change_folder import ChangeFolder
from poiledger.sources.change_xml import decode_elements, decode_nodes
from poiledger.sources.file_tasks import COMPRESSED_ENDING
from poiledger.sources.tables import read_table
from poiledger.workspace import (
    prepare_lookup_table,
    new_scratch_path,
    checkpoint_dataframe,
)

NUMBERED_FILE_PATTERN = r"(?s)\A(.*)/(\d{9})\.osc\z"


def file_manifest(spark: SparkSession, pattern: str) -> DataFrame:
    """List each non-empty file's size, checksum and ``first_path`` (the first file with identical content).

    Compressed files are measured after decompression. Extensions such as ``.gz`` are stripped from the path unless
    that would cause a collision. A corrupt archive is flagged as ``unreadable``, with a null size and checksum.
    """
    file_stats = (
        ChangeFolder(spark, pattern)
        .read()
        .where("xml_text IS NULL OR xml_text <> ''")
        .select(
            "file_path",
            F.octet_length("xml_text").cast("bigint").alias("byte_count"),
            F.sha2("xml_text", 256).alias("sha256"),
            F.col("xml_text").isNull().alias("unreadable"),
        )
    )
    decompressed_path = F.regexp_replace("file_path", rf"{COMPRESSED_ENDING}\z", "")
    base_path_window = Window.partitionBy(
        F.regexp_replace("file_path", rf"(?:{COMPRESSED_ENDING})+\z", "")
    )
    paths_are_unique = F.count("*").over(base_path_window) == F.size(
        F.collect_set(decompressed_path).over(base_path_window)
    )
    files = checkpoint_dataframe(
        file_stats.withColumn(
            "file_path",
            F.when(paths_are_unique, decompressed_path).otherwise(F.col("file_path")),
        )
    )
    checksum_groups = files.groupBy("sha256").agg(
        F.min("file_path").alias("first_path"), F.count("*").alias("files")
    )
    return files.join(
        prepare_lookup_table(checksum_groups.where("files > 1")), "sha256", "left"
    ).select(
        "file_path",
        "byte_count",
        "sha256",
        F.coalesce("first_path", "file_path").alias("first_path"),
        "unreadable",
    )


def change_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each change file passes the extract's validation, and the reason if it fails.

    ``verdict`` is ``ok``, ``malformed``, ``missing_attribute`` or ``bad_value``; see
    :mod:`poiledger.operators.validation`. ``node_count`` is null for a malformed file.
    """
    archive = MapArchive(spark, data_dir)
    return check_files(archive.change_texts(), archive.amenities).select(
        "file_path", "verdict", F.array_size("nodes").cast("bigint").alias("node_count")
    )


def change_node_decode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all nodes from the change files without filtering or casting, and return them with their tag counts.

    The output table preserves each node's tag order. It exposes a file's raw contents, even if the
    extract rejects the file. Malformed files produce no rows.
    """
    nodes = decode_nodes(MapArchive(spark, data_dir).change_texts())
    published_nodes = publish(nodes, output or new_scratch_path(spark, "decoded-nodes"))
    return published_nodes.withColumn("tag_count", F.array_size("tags")).drop("tags")


def skipped_element_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nodes, ways and relations per action, to show how many POIs a node-only extract misses.

    ``poi_elements`` counts elements whose own tags qualify them as POIs, and ``file_count`` counts the files
    contributing to the row. All well-formed files are included, even those that fail validation.
    """
    archive = MapArchive(spark, data_dir)
    poi_tag_lists = F.filter(
        F.transform("tag_lists", complete_tags),
        lambda tags: is_poi(archive.amenities, tags),
    )
    return (
        decode_elements(archive.change_texts())
        .groupBy("datatype", "element_type")
        .agg(
            F.sum(F.array_size("tag_lists")).alias("elements"),
            F.sum(F.array_size(poi_tag_lists)).alias("poi_elements"),
            F.count("*").alias("file_count"),
        )
    )


def feed_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the file sequence numbers, which indicate lost edits.

    A ``series`` is a directory of ``.osc`` files with nine-digit names. A gap is only detected once a higher
    sequence number arrives; ``next_arrived_at`` is the arrival time of the first file after the gap.
    """
    numbered_files = (
        read_table(spark, data_dir, "change_files")
        .where(F.col("file_path").rlike(NUMBERED_FILE_PATTERN))
        .select(
            F.regexp_extract("file_path", NUMBERED_FILE_PATTERN, 1).alias("series"),
            F.regexp_extract("file_path", NUMBERED_FILE_PATTERN, 2)
            .try_cast("bigint")
            .alias("number"),
            "arrived_at",
        )
    )
    return (
        with_running_aggregates(
            numbered_files, ["series"], "number", {"before": previous_row("number")}
        )
        .selectExpr(
            "series",
            "before.number + 1 AS first_missing",
            "number - 1 AS last_missing",
            "number - before.number - 1 AS missing_files",
            "arrived_at AS next_arrived_at",
        )
        .where("missing_files > 0")
    )
