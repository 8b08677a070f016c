"""Reports on POI changes over time.

These reports read the full version history of all nodes. The change log alone is insufficient because
it omits edits that remove a node's POI tags.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.functions.dates import utc_midnight
from poiledger.functions.geometry import great_circle_m
from poiledger.functions.tags import (
    category,
    deduplicate_tags,
    is_cash_point,
    preferred_name,
    tag,
)
from poiledger.operators.areas import overwrite_postcodes
from poiledger.operators.history import VERSION_KEY, RegularNodes, is_delete
from poiledger.operators.running import previous_row, sum_before
from poiledger.sinks.datasets import publish
from poiledger.workspace import new_scratch_path

STOCK_DAYS = (date(2024, 9, 1), date(2024, 10, 1), date(2024, 11, 1), date(2024, 12, 1))


def poi_history_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write validity intervals (SCD Type 2) for each POI's category, name and postcode.

    Only changes to these attributes start a new row. ``valid_to`` is null for the current state.
    Intervals follow version order, so clock skew can put ``valid_to`` before ``valid_from``.
    """
    archive = MapArchive(spark, data_dir)
    tracked_cols = ("category", "name", "plz")
    attributes = F.struct(
        category().alias("category"),
        preferred_name().alias("name"),
        tag("addr:postcode").alias("plz"),
        "lon",
        "lat",
    )

    def find_state_changes(nodes: RegularNodes) -> DataFrame:
        versions = nodes.versions(
            "edited_at", F.when(archive.is_live_poi, attributes).alias("poi")
        )
        with_postcodes = overwrite_postcodes(
            versions.select(*VERSION_KEY, "edited_at", "poi.*"), archive.areas
        )
        changes = nodes.along_versions(
            with_postcodes, old=previous_row(*tracked_cols)
        ).where(~F.struct(*tracked_cols).eqNullSafe(F.col("old")))
        return nodes.along_versions(
            changes, backwards=True, next_turn=previous_row("edited_at")
        )

    intervals = archive.history.per_node(find_state_changes).selectExpr(
        "node_id",
        "node_version AS from_version",
        "edited_at AS valid_from",
        "next_turn.edited_at AS valid_to",
        *tracked_cols,
    )
    return publish(
        intervals.where("category IS NOT NULL"),
        output or new_scratch_path(spark, "poi-history"),
    )


def poi_stock_by_month(
    spark: SparkSession, data_dir: str, days: Sequence[date] = STOCK_DAYS
) -> DataFrame:
    """Count the POIs that existed at the start of each of ``days`` (UTC), per postcode and category.

    Uses each node's highest version edited before the cutoff, regardless of publication time.
    """
    archive = MapArchive(spark, data_dir)
    attributes = F.struct(
        category().alias("category"), tag("addr:postcode").alias("plz"), "lon", "lat"
    )
    as_of_states = [
        F.struct(
            F.lit(day.isoformat()).cast("date").alias("as_of"),
            F.max_by(
                "poi",
                F.when(F.col("edited_at") < utc_midnight(day), F.col("node_version")),
            ).alias("poi"),
        )
        for day in sorted(set(days))
    ]

    def get_as_of_states(nodes: RegularNodes) -> DataFrame:
        versions = nodes.versions(
            "edited_at", F.when(archive.is_live_poi, attributes).alias("poi")
        )
        return (
            versions.groupBy("node_id")
            .agg(F.array(*as_of_states).alias("states"))
            .select(F.inline("states"))
        )

    snapshots = (
        archive.history.per_node(get_as_of_states)
        .where("poi IS NOT NULL")
        .select("as_of", "poi.*")
    )
    return (
        overwrite_postcodes(snapshots, archive.areas)
        .groupBy("as_of", "plz", "category")
        .agg(F.count("*").alias("pois"))
    )


def poi_lifecycle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect POI openings, closures and category changes, including closures that removed all tags.

    ``event`` is ``opened``, ``closed`` or ``retyped``, relative to the previous version. With no previous
    version, only a create counts as an opening. Closures report the POI's last name.
    """
    archive = MapArchive(spark, data_dir)
    attributes = F.struct(category().alias("category"), preferred_name().alias("name"))
    transitions = archive.history.steps(
        "edited_at", "datatype", F.when(archive.is_live_poi, attributes).alias("poi")
    )
    events = transitions.selectExpr(
        *VERSION_KEY,
        "edited_at",
        """CASE WHEN poi.category <> old.poi.category THEN 'retyped'
                WHEN poi IS NULL AND old.poi IS NOT NULL THEN 'closed'
                WHEN poi IS NOT NULL AND old.poi IS NULL AND (old IS NOT NULL OR datatype = 'create') THEN 'opened'
           END AS event""",
        "old.poi.category AS old_category",
        "poi.category AS new_category",
        "coalesce(poi, old.poi).name AS name",
    )
    return events.where("event IS NOT NULL")


def poi_tag_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag-level diff for each POI edit.

    One row per edit and key whose value differs from that in ``previous_version``; null means that the
    key is absent. Deletes and the versions immediately after them are skipped.
    """
    archive = MapArchive(spark, data_dir)
    transitions = archive.history.steps(
        archive.is_poi.alias("is_poi"),
        F.when(~is_delete(), deduplicate_tags()).alias("tags"),
    )
    changed_keys = F.expr(
        "array_union(array_except(tags, old.tags).k, array_except(old.tags, tags).k)"
    )
    return (
        transitions.where("(is_poi OR old.is_poi) AND tags <> old.tags")
        .withColumn("tag_key", F.explode(changed_keys))
        .select(
            *VERSION_KEY,
            "tag_key",
            F.col("old.node_version").alias("previous_version"),
            tag(F.col("tag_key"), "old.tags").alias("old_value"),
            tag(F.col("tag_key")).alias("new_value"),
        )
    )


def poi_moves(
    spark: SparkSession, data_dir: str, min_distance_m: float = 25.0
) -> DataFrame:
    """Find edits that moved a POI more than ``min_distance_m``, with the old and new postcodes.

    Both versions must be POIs with coordinates. The postcode is null for a point outside all areas.
    """
    archive = MapArchive(spark, data_dir)
    coordinates = (
        F.when(archive.is_live_poi, F.col(name)).alias(name) for name in ("lon", "lat")
    )
    moves = (
        archive.history.steps(*coordinates)
        .selectExpr(
            *VERSION_KEY, "lon", "lat", "old.lon AS old_lon", "old.lat AS old_lat"
        )
        .withColumn("distance_m", great_circle_m("old_lon", "old_lat", "lon", "lat"))
        .where(F.col("distance_m") > min_distance_m)
    )
    with_old_postcode = archive.areas.first_match(
        moves, "old_lon", "old_lat"
    ).selectExpr(*moves.columns, "box_plz AS old_plz")
    return archive.areas.first_match(with_old_postcode).selectExpr(
        *VERSION_KEY, "distance_m", "old_plz", "box_plz AS new_plz"
    )


def poi_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits that revert a POI to an earlier state, which can indicate vandalism or edit wars.

    States are compared by coordinates and tags, ignoring tag order. ``restored_version`` is the latest earlier
    version with the same state, and ``undone_versions`` counts the known versions in between.
    """
    archive = MapArchive(spark, data_dir)
    checksum = F.when(archive.is_live_poi, _state_checksum())

    def add_previous_matching_version(nodes: RegularNodes) -> DataFrame:
        versions = nodes.versions("changeset_id", checksum.alias("state"))
        numbered = nodes.along_versions(versions, number=sum_before(F.lit(1))).where(
            "state IS NOT NULL"
        )
        return nodes.along_versions(
            numbered, ["node_id", "state"], same=previous_row("node_version", "number")
        )

    revert_candidates = archive.history.per_node(
        add_previous_matching_version
    ).selectExpr(
        *VERSION_KEY,
        "changeset_id",
        "same.node_version AS restored_version",
        "number - same.number - 1 AS undone_versions",
    )
    return revert_candidates.where("undone_versions > 0")


def stale_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find POIs that appear active in the change log but were removed by an unlogged edit.

    ``reason`` is ``deleted`` or ``no_longer_poi``, based on the node's latest version. ``gone_at`` is the
    timestamp of the first edit after the last logged version.
    """
    archive = MapArchive(spark, data_dir)
    logged_category = F.when(archive.is_poi, category()).alias("category")

    def get_latest_versions(nodes: RegularNodes) -> DataFrame:
        versions = nodes.versions(
            "edited_at", is_delete().alias("deleted"), logged_category
        )
        version = F.struct("node_version", "deleted", "category", "following")
        return (
            nodes.along_versions(
                versions, backwards=True, following=previous_row("edited_at")
            )
            .groupBy("node_id")
            .agg(
                F.max(F.when(F.col("category").isNotNull(), version)).alias("logged"),
                F.max(version).alias("latest"),
            )
        )

    return (
        archive.edits.per_node(get_latest_versions)
        .where("NOT logged.deleted AND logged.node_version < latest.node_version")
        .selectExpr(
            "node_id",
            "logged.node_version AS logged_version",
            "latest.node_version AS latest_version",
            "if(latest.deleted, 'deleted', 'no_longer_poi') AS reason",
            "logged.category",
            "logged.following.edited_at AS gone_at",
        )
    )


def cash_point_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bank and ATM counts per postcode before and after applying all edits.

    A move between postcodes counts as ``lost`` in the old one and ``gained`` in the new one. ``lost_last``
    flags postcodes with no remaining cash points.
    """
    archive = MapArchive(spark, data_dir)
    versions = archive.history.deliveries(
        F.when(is_cash_point() & ~is_delete(), F.col("lon")).alias("lon"), "lat"
    )
    node_postcodes = (
        archive.areas.first_match(versions)
        .groupBy("node_id")
        .agg(
            F.expr("max(if(in_base, box_plz, NULL)) AS before"),
            F.expr("max_by(box_plz, struct(node_version, in_base)) AS after"),
        )
    )
    return (
        node_postcodes.selectExpr(
            "before", "after", "explode(array_distinct(array(before, after))) AS plz"
        )
        .where("plz IS NOT NULL")
        .groupBy("plz")
        .agg(
            F.expr("count_if(before = plz) AS count_before"),
            F.expr("count_if(after = plz) AS count_after"),
            F.expr("count_if(NOT after <=> plz) AS lost"),
            F.expr("count_if(NOT before <=> plz) AS gained"),
        )
        .withColumn("lost_last", F.col("count_after") == 0)
    )


def poi_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all edits into one net change per POI relative to the snapshot, for downstream replicas.

    ``change`` is ``added``, ``removed`` or ``changed``. POIs that were added and then removed, or whose
    edits were all reverted, are omitted. Removed POIs report their snapshot values.
    """
    archive = MapArchive(spark, data_dir)
    attributes = F.struct(
        category().alias("category"),
        preferred_name().alias("name"),
        "lon",
        "lat",
        _state_checksum().alias("state"),
    )
    before_after = (
        archive.history.deliveries(F.when(archive.is_live_poi, attributes).alias("poi"))
        .groupBy("node_id")
        .agg(
            F.max("node_version").alias("node_version"),
            F.expr("max(if(in_base, poi, NULL)) AS before"),
            F.expr("max_by(poi, struct(node_version, in_base)) AS after"),
        )
    )
    return before_after.where("NOT before.state <=> after.state").selectExpr(
        *VERSION_KEY,
        "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END AS change",
        *(
            f"coalesce(after, before).{name} AS {name}"
            for name in ("category", "name", "lon", "lat")
        ),
    )


def _state_checksum() -> Column:
    """Hash a version's coordinates and sorted tags, so states can be compared without shuffling tag arrays."""
    # Adding 0 normalises -0.0 to 0.0.
    state = F.struct(
        F.col("lon") + 0.0, F.col("lat") + 0.0, F.sort_array(deduplicate_tags())
    )
    return F.unhex(F.sha2(F.to_json(state), 256))
