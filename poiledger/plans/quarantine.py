"""Extract variant that quarantines invalid nodes instead of rejecting the whole file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.filesystem import HadoopPath
from poiledger.operators.box_join import BoxIndex
from poiledger.operators.change_log import ChangeLogConfig, build_log_rows
from poiledger.operators.validation import check_files, edits_in
from poiledger.sinks.datasets import publishing
from poiledger.workspace import cached, new_scratch_path


def run_with_quarantine(
    change_files: DataFrame,
    areas: BoxIndex,
    output_dir: str,
    rules: ChangeLogConfig = ChangeLogConfig(),
) -> DataFrame:
    """Publish four tables together in the new directory ``output_dir``, and return ``accounts``.

    * ``log``: the valid POIs, each with its ``file_path``;
    * ``bad_nodes``: the invalid nodes with their raw attributes and a ``reason``;
    * ``malformed_files``: files that are not valid XML, with their ``verdict`` and text (or ``raw_bytes`` if there is none);
    * ``accounts``: per-file counts of written, quarantined and skipped nodes.

    The counts are computed from the input files, and the run fails unless they reconcile with the written tables.
    """
    spark = change_files.sparkSession
    if "raw_bytes" not in change_files.columns:
        change_files = change_files.withColumn("raw_bytes", F.lit(None).cast("binary"))
    validated_files = check_files(
        change_files.withColumn("original", F.col("xml_text")), rules.amenities
    ).selectExpr(
        "file_path",
        "nodes IS NULL AS malformed",
        "if(nodes IS NULL, struct(verdict, original AS xml_text, raw_bytes), NULL) AS whole_file",
        "bigint(array_size(pois)) AS written_rows",
        "bigint(array_size(faults)) AS quarantined_nodes",
        "bigint(array_size(nodes) - array_size(pois) - array_size(faults)) AS skipped_nodes",
        "pois",
        "faults",
    )
    with cached(validated_files) as validated_files, publishing(
        HadoopPath(spark, output_dir)
    ) as staging:
        build_log_rows(
            edits_in(validated_files, "pois"), areas, rules, "file_path"
        ).write.parquet(f"{staging}/log")
        bad_nodes = validated_files.select("file_path", F.inline("faults")).select(
            "file_path", "node.*", "reason"
        )
        bad_nodes.write.parquet(f"{staging}/bad_nodes")

        validated_files.where("malformed").select(
            "file_path", "whole_file.*"
        ).write.parquet(f"{staging}/malformed_files")
        node_counts = _check_reconciliation(
            validated_files.drop("whole_file", "pois", "faults").fillna(0), staging
        )
        node_counts.write.parquet(f"{staging}/accounts")
    return spark.read.schema(node_counts.schema).parquet(f"{output_dir}/accounts")


def poi_extract_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all archived change files with node-level validation, and return per-file node counts.

    See :func:`run_with_quarantine` for the output tables.
    """
    archive = MapArchive(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "quarantine")
    return run_with_quarantine(
        archive.change_texts(), archive.shapefile_areas, output_dir, archive.rules
    )


def _check_reconciliation(node_counts: DataFrame, tables_dir: HadoopPath) -> DataFrame:
    joined_counts = node_counts
    for table in ("log", "bad_nodes"):
        written_df = tables_dir.spark.read.schema("file_path string").parquet(
            f"{tables_dir}/{table}"
        )
        joined_counts = joined_counts.join(
            written_df.groupBy("file_path").agg(F.count("*").alias(table)),
            "file_path",
            "full",
        )
    counts_match = F.expr(
        "written_rows = zeroifnull(log) AND quarantined_nodes = zeroifnull(bad_nodes)"
    )
    mismatch_error = F.raise_error(
        F.format_string("The written tables do not match the nodes of %s", "file_path")
    )
    return joined_counts.where(
        F.when(counts_match, True).otherwise(mismatch_error)
    ).select(node_counts.columns)
