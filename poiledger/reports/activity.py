"""Reports on where and when POIs are edited. Duplicate deliveries of a change are counted once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.functions.dates import local_day, utc_day
from poiledger.functions.geometry import mercator_tile
from poiledger.functions.tags import category, tag
from poiledger.operators.areas import filter_points_in_areas, overwrite_postcodes
from poiledger.operators.history import RegularNodes, action_counts
from poiledger.workspace import checkpoint_with_metrics

# Postcode, postal region, postal zone and the whole country.
PREFIX_LENGTHS = (5, 2, 1, 0)
BASELINE_DAYS = 14
SPIKE_FACTOR = 3
SPIKE_MIN_CHANGES = 10


def postcode_daily_changes(
    spark: SparkSession, data_dir: str, timezone: str = "Europe/Berlin"
) -> DataFrame:
    """Count the POIs created, modified and deleted per postcode and local day.

    ``nodes`` and ``changesets`` count distinct ids. A change outside all areas falls back to its tagged
    postcode, or to null. Late-arriving changes are counted on their edit date.
    """
    archive = MapArchive(spark, data_dir)
    changes = archive.poi_changes(
        "changeset_id",
        "datatype",
        "lon",
        "lat",
        tag("addr:postcode").alias("plz"),
        local_day("edited_at", timezone).alias("local_day"),
    )
    return (
        overwrite_postcodes(changes, archive.areas)
        .groupBy("plz", "local_day")
        .agg(
            *action_counts(),
            F.count_distinct("node_id").alias("nodes"),
            F.count_distinct("changeset_id").alias("changesets"),
        )
    )


def postcode_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up POI changes from postcode to country level. A null category is the total across categories.

    ``plz_prefix`` has five, two, one or zero digits. ``nodes`` is an exact distinct count at every level, and
    ``net_created`` is creates minus deletes. Changes outside all areas are excluded.
    """
    archive = MapArchive(spark, data_dir)
    net_change = F.expr(
        "CASE datatype WHEN 'create' THEN 1 WHEN 'delete' THEN -1 ELSE 0 END AS net"
    )
    prefixes = F.array_distinct(
        F.array(*(F.substring("plz", 1, length) for length in PREFIX_LENGTHS))
    )

    def aggregate_per_node(nodes: RegularNodes) -> DataFrame:
        changes = nodes.where(archive.is_poi).versions(
            "lon", "lat", category().alias("own_category"), net_change
        )
        return (
            filter_points_in_areas(changes, archive.areas)
            .withColumn("plz_prefix", F.explode(prefixes))
            .withColumn("category", F.expr("explode(array(own_category, NULL))"))
            .groupBy("node_id", "plz_prefix", "category")
            .agg(F.count("*").alias("changes"), F.sum("net").alias("net"))
        )

    return (
        archive.edits.per_node(aggregate_per_node)
        .groupBy("plz_prefix", "category")
        .agg(
            F.sum("changes").alias("changes"),
            F.count("*").alias("nodes"),
            F.sum("net").alias("net_created"),
        )
    )


def poi_tile_counts(
    spark: SparkSession, data_dir: str, zooms: Sequence[int] = (4, 8, 12, 16)
) -> DataFrame:
    """Count POI changes per Web Mercator tile at several zoom levels, for a heat map of edit activity.

    Parent tiles are derived from the highest zoom level, so ``changes`` totals are consistent across levels.
    ``nodes`` counts distinct ids. Changes without coordinates are excluded.
    """
    archive = MapArchive(spark, data_dir)
    max_zoom = max(zooms)
    parent_tile_cols = {
        name: F.expr(f"shiftright({name}, {max_zoom} - zoom)")
        for name in ("tile_x", "tile_y")
    }

    def aggregate_per_node(nodes: RegularNodes) -> DataFrame:
        changes = (
            nodes.where(archive.is_poi)
            .versions("lon", "lat")
            .dropna()
            .withColumns(mercator_tile(max_zoom))
        )
        tiles = changes.withColumn(
            "zoom", F.explode(F.lit(sorted(set(zooms))))
        ).withColumns(parent_tile_cols)
        return tiles.groupBy("node_id", "zoom", *parent_tile_cols).agg(
            F.count("*").alias("changes")
        )

    return (
        archive.edits.per_node(aggregate_per_node)
        .groupBy("zoom", *parent_tile_cols)
        .agg(F.sum("changes").alias("changes"), F.count("*").alias("nodes"))
    )


def daily_changes(
    archive: MapArchive, prefix_length: int, prefix_col: str
) -> DataFrame:
    """Count ``changes`` per UTC ``edit_day`` and postcode prefix. ``prefix_col`` names the prefix column."""
    changes = archive.poi_changes("lon", "lat", utc_day("edited_at").alias("edit_day"))
    prefix = F.substring("plz", 1, prefix_length).alias(prefix_col)
    return (
        filter_points_in_areas(changes, archive.areas)
        .groupBy(prefix, "edit_day")
        .agg(F.count("*").alias("changes"))
    )


def edit_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a postal region's POI changes far exceed its trailing two-week average.

    Returns one row per region and UTC day with a change. ``baseline`` is the daily mean of the preceding two
    weeks, including days without changes. It is null until the feed has two weeks of history.
    """
    daily_counts = daily_changes(MapArchive(spark, data_dir), 2, "postal_region")
    daily_counts, metrics = checkpoint_with_metrics(
        daily_counts, first_day="coalesce(min(unix_date(edit_day)), 0)"
    )
    epoch_day = F.unix_date("edit_day")
    # Each region has at most one row per calendar day, which bounds the window partition size.
    trailing_sum = F.sum("changes").over(
        Window.partitionBy("postal_region")
        .orderBy(epoch_day)
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    baseline = F.when(
        epoch_day >= metrics["first_day"] + BASELINE_DAYS,
        F.zeroifnull(trailing_sum) / BASELINE_DAYS,
    )
    is_spike = F.expr(
        f"(changes >= {SPIKE_MIN_CHANGES} AND changes > {SPIKE_FACTOR} * baseline) <=> true"
    )
    return daily_counts.withColumn("baseline", baseline).withColumn("spike", is_spike)
