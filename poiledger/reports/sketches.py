"""Approximate aggregations using bounded-size sketches, where exact results would need a row per value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.functions.dates import seconds_between, utc_day
from poiledger.functions.tags import category
from poiledger.operators.history import distinct_edits
from poiledger.sinks.datasets import publish
from poiledger.sources.tables import read_table
from poiledger.workspace import new_scratch_path

# 2**14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14
# Quantile rank error is at most 1/10,000 of the daily edit count.
QUANTILE_ACCURACY = 10_000
# Counters per potential frequent item; keeps the count error to a small fraction of the threshold.
COUNTERS_PER_ITEM = 16
# Merge partial sketches in this many groups first, so that no single task has to merge them all.
MERGE_GROUPS = 256


def daily_node_sketches(changes: DataFrame) -> DataFrame:
    """Count ``changes`` and build a HyperLogLog ``sketch`` of node ids per ``edit_day`` and ``category``."""
    return changes.groupBy("edit_day", "category").agg(
        F.count("*").alias("changes"),
        F.hll_sketch_agg("node_id", SKETCH_REGISTER_BITS).alias("sketch"),
    )


def roll_up_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches per month and over ``all`` time. A null category is the total across categories."""
    merged_sketch = F.hll_union_agg("sketch")
    # A sketch's estimate depends on update order until it is unioned with a populated sketch.
    estimate = F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch))
    return (
        daily_sketches.withColumn(
            "period", F.expr("explode(array(left(string(edit_day), 7), 'all'))")
        )
        .groupingSets([["period", "category"], ["period"]], "period", "category")
        .agg(F.sum("changes").alias("changes"), estimate.alias("nodes_estimate"))
    )


def approx_distinct_edited_nodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct POIs edited per category and period from stored daily sketches.

    ``period`` is a UTC month or ``all``; a null category is the total across categories. ``changes`` is exact.
    Other periods can be computed from the sketches in ``output`` without rescanning the edits.
    """
    changes = MapArchive(spark, data_dir).poi_changes(
        utc_day("edited_at").alias("edit_day"), category().alias("category")
    )
    return roll_up_sketches(
        publish(
            daily_node_sketches(changes),
            output or new_scratch_path(spark, "node-sketches"),
        )
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of publication delay in seconds, to tune how long jobs wait for late data.

    The p50, p90 and p99 delays are observed values at approximately the requested rank.
    ``edits`` and ``max_delay`` are exact.
    """
    edits = distinct_edits(
        read_table(spark, data_dir, "node_changes"),
        utc_day("edited_at").alias("edit_day"),
        seconds_between("edited_at", "published_at").alias("delay"),
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return edits.groupBy("edit_day").agg(
        F.count("*").alias("edits"),
        *(
            quantiles[i].alias(f"p{percentile}_delay")
            for i, percentile in enumerate(percentiles)
        ),
        F.max("delay").alias("max_delay"),
    )


def approx_frequent_tags(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find key-value pairs with at least ``min_share`` of all tag entries, in one pass with bounded memory.

    There are no false negatives, and any false positive has a share of at least half of ``min_share``.
    """
    share_threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    num_counters = COUNTERS_PER_ITEM * top_k
    # Prefix the key length so that ("a", "bc") and ("ab", "c") do not collide.
    entries = (
        read_table(spark, data_dir, "node_changes")
        .select(F.inline("tags"))
        .selectExpr(
            "concat(length(k), ':', k, v) AS pair",
            f"spark_partition_id() % {MERGE_GROUPS} AS merge_group",
        )
    )
    summary = (
        entries.groupBy("merge_group")
        .agg(
            F.expr("count(*) AS entries"),
            F.expr(f"approx_top_k_accumulate(pair, {num_counters}) AS sketch"),
        )
        # Group by a constant: a global aggregation would also combine sketches on empty partitions, which fails.
        .groupBy(F.lit("all"))
        .agg(
            F.expr("sum(entries) AS total_entries"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
    )
    return (
        summary.selectExpr(
            "total_entries", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .where(F.col("count") >= share_threshold * F.col("total_entries"))
        .withColumn("key_length", F.expr("int(substring_index(item, ':', 1))"))
        .withColumn("text", F.expr("substr(item, instr(item, ':') + 1)"))
        .selectExpr(
            "left(text, key_length) AS tag_key",
            "substr(text, key_length + 1) AS tag_value",
            "count AS count_estimate",
            "total_entries",
        )
    )
