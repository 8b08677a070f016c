"""Reports on archived edits: tag statistics, changeset summaries, sampling and version audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.functions.tags import category, deduplicate_tags, preferred_name
from poiledger.operators.history import (
    VERSION_KEY,
    RegularNodes,
    action_counts,
    distinct_edits,
)
from poiledger.operators.running import min_before, previous_row
from poiledger.operators.sets import random_sample
from poiledger.sources.tables import read_table


def node_tag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per node version and tag key, so that tags without a column in the log can be queried.

    ``tag_value`` is the value after deduplication, and ``entries`` counts the key's occurrences in that version.
    """
    edits = distinct_edits(
        read_table(spark, data_dir, "node_changes").where("size(tags) > 0"), "tags"
    )
    return edits.select(
        *VERSION_KEY, F.col("tags.k").alias("keys"), F.inline(deduplicate_tags())
    ).selectExpr(
        *VERSION_KEY,
        "k AS tag_key",
        "v AS tag_value",
        "size(keys) - size(array_remove(keys, k)) AS entries",
    )


def poi_sample(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample ``size`` distinct POI changes for manual review. Duplicate rows do not bias the sample."""
    archive = MapArchive(spark, data_dir)
    changes = archive.table("node_changes")
    pois = changes.where(archive.is_poi).select(
        *VERSION_KEY,
        "datatype",
        "edited_at",
        category().alias("category"),
        preferred_name().alias("name"),
    )
    return random_sample(pois, VERSION_KEY, size, seed, expected_rows=changes.count())


def changeset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each changeset's size, time span, extent and POI edits, to distinguish bulk imports from local edits.

    Edits are deduplicated. The bounding box covers the edits that have both coordinates, and is null
    if there are none.
    """
    archive = MapArchive(spark, data_dir)
    edits = distinct_edits(
        archive.table("node_changes"),
        "changeset_id",
        "datatype",
        "edited_at",
        F.expr("if(lat IS NULL, NULL, lon) AS x"),
        F.expr("if(lon IS NULL, NULL, lat) AS y"),
        archive.is_poi.alias("is_poi"),
    )
    return edits.groupBy("changeset_id").agg(
        *action_counts(),
        F.count_distinct("node_id").alias("nodes"),
        F.count_if("is_poi").alias("poi_edits"),
        F.min("edited_at").alias("first_edit"),
        F.max("edited_at").alias("last_edit"),
        F.min("x").alias("xmin"),
        F.min("y").alias("ymin"),
        F.max("x").alias("xmax"),
        F.max("y").alias("ymax"),
    )


def tag_key_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every tag key on changed POIs, to decide which should become columns in the log.

    For each key, reports the number of ``changes`` and ``nodes`` that use it, its distinct value count, its most
    common value (ties broken by byte order) and its maximum value length.
    """
    tag_entries = (
        MapArchive(spark, data_dir)
        .poi_changes("tags")
        .select("node_id", F.inline(deduplicate_tags()))
    )
    value_stats = (
        tag_entries.groupBy("k", "v")
        .agg(F.count("*").alias("uses"))
        .groupBy("k")
        .agg(
            F.sum("uses").alias("changes"),
            F.count("*").alias("distinct_values"),
            F.expr("min_by(v, struct(-uses, v)) AS top_value"),
            F.max("uses").alias("top_value_changes"),
            F.max(F.length("v")).alias("max_length"),
        )
    )
    node_counts = tag_entries.groupBy("k").agg(
        F.count_distinct("node_id").alias("nodes")
    )
    return value_stats.join(node_counts, "k").selectExpr(
        "k AS tag_key",
        "changes",
        "nodes",
        "distinct_values",
        "top_value",
        "top_value_changes",
        "max_length",
    )


def version_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nodes with missing, duplicate or out-of-order edits in the archive.

    Run this before relying on a node's history. A version is late if a higher version was published before it,
    and a clock reversal if its edit time precedes the previous version's. Nodes without issues are omitted.
    """

    def audit_versions(nodes: RegularNodes) -> DataFrame:
        versions = nodes.along_versions(
            nodes.versions("edited_at", "published_at"),
            backwards=True,
            higher=previous_row("edited_at"),
            higher_published=min_before("published_at"),
        )
        return versions.groupBy("node_id").agg(
            F.expr("count(*) AS versions"),
            F.expr(
                "max(node_version) - min(node_version) + 1 - count(*) AS missing_versions"
            ),
            F.expr("sum(copies) - count(*) AS repeated_rows"),
            F.expr("count_if(published_at > higher_published) AS late_versions"),
            F.expr("count_if(edited_at > higher.edited_at) AS clock_reversals"),
        )

    audit_results = MapArchive(spark, data_dir).edits.per_node(audit_versions)
    return audit_results.where(
        "greatest(missing_versions, repeated_rows, late_versions, clock_reversals) > 0"
    )
