"""Stateful streaming jobs over edits, which may arrive duplicated, late or out of order.

Each job stores its tables, checkpoint and state in ``output_dir`` and resumes from there. Edits and
their duplicates can be arbitrarily late, so no watermark is used to drop rows or evict state: the
state grows with the number of edits, and is stored in RocksDB.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from poiledger.functions.dates import (
    DAY_SECONDS,
    HOUR_SECONDS,
    period_number,
    seconds_between,
    utc_hour,
)
from poiledger.functions.tags import DEFAULT_AMENITIES, category, is_poi, tag
from poiledger.operators.areas import overwrite_postcodes
from poiledger.operators.box_join import BoxIndex
from poiledger.operators.history import (
    DATASET_OF_ACTION,
    VERSION_KEY,
    action_counts,
    is_delete,
)
from poiledger.sinks.datasets import AppendTable
from poiledger.sinks.versioned_table import MergeTable
from poiledger.streaming.batches import start_foreach_batch
from poiledger.streaming.copies import deduplicate_edits


class UniqueChanges:
    """Writes each POI change exactly once, with its postcode, to the ``changes`` table."""

    SCHEMA = "node_id bigint, node_version bigint, datatype string, edited_at timestamp, category string, plz string"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        areas: BoxIndex,
        amenities: Collection[str] = DEFAULT_AMENITIES,
    ):
        self.output_dir = output_dir
        self.areas = areas
        self.amenities = amenities
        self.changes = AppendTable(spark, f"{output_dir}/changes", self.SCHEMA)

    def start(
        self, edits: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        deduplicated = deduplicate_edits(
            _poi_changes(edits, self.amenities).drop("published_at")
        )
        return start_foreach_batch(
            deduplicated, self.output_dir, trigger_interval, self._write
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.changes.append(
            overwrite_postcodes(batch_df, self.areas).drop("lon", "lat"), batch_id
        )


class HourlyCounts:
    """Counts POI changes per postcode and edit hour in ``counts``. Changes published over a day late go to ``late``."""

    SCHEMA = "hour_start timestamp, plz string, created bigint, modified bigint, deleted bigint"
    LATE_SCHEMA = (
        f"{UniqueChanges.SCHEMA}, lon double, lat double, published_at timestamp"
    )

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        areas: BoxIndex,
        amenities: Collection[str] = DEFAULT_AMENITIES,
    ):
        self.output_dir = output_dir
        self.areas = areas
        self.amenities = amenities
        self.counts = MergeTable(
            spark, f"{output_dir}/counts", self.SCHEMA, self._add_up
        )
        self.late = AppendTable(spark, f"{output_dir}/late", self.LATE_SCHEMA)

    def start(
        self, edits: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        deduplicated = deduplicate_edits(_poi_changes(edits, self.amenities))
        return start_foreach_batch(
            deduplicated, self.output_dir, trigger_interval, self._write
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = overwrite_postcodes(batch_df, self.areas)
        is_late = seconds_between("edited_at", "published_at") > DAY_SECONDS
        self.late.append(changes.where(is_late), batch_id)
        hourly_groups = changes.where(~is_late).groupBy(
            utc_hour("edited_at").alias("hour_start"), "plz"
        )
        self.counts.merge(hourly_groups.agg(*action_counts()), f"batch-{batch_id}")

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in DATASET_OF_ACTION.values())
        return counts.groupBy("hour_start", "plz").agg(*totals)


class ChangesetSessions:
    """Sessionizes each changeset's edits into ``sessions``. Inactivity longer than ``gap_seconds`` ends a session.

    Spark's session windows emit a session only after the watermark closes it, and drop later
    events. Here open sessions are visible immediately, and a late edit can still merge two sessions.
    """

    SCHEMA = "changeset_id bigint, first_edit timestamp, last_edit timestamp, edits bigint, deletes bigint"

    def __init__(
        self, spark: SparkSession, output_dir: str, gap_seconds: int = HOUR_SECONDS
    ):
        self.output_dir = output_dir
        self.gap_seconds = gap_seconds
        self.sessions = MergeTable(
            spark, f"{output_dir}/sessions", self.SCHEMA, self._join_up
        )

    def start(
        self, edits: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        sessions = deduplicate_edits(
            edits.select(*VERSION_KEY, "changeset_id", "datatype", "edited_at")
        ).select(
            "changeset_id",
            F.col("edited_at").alias("first_edit"),
            F.col("edited_at").alias("last_edit"),
            F.lit(1).cast("bigint").alias("edits"),
            is_delete().cast("bigint").alias("deletes"),
        )
        return start_foreach_batch(
            sessions,
            self.output_dir,
            trigger_interval,
            lambda df, batch_id: self.sessions.merge(df, f"batch-{batch_id}"),
        )

    def _join_up(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are within ``gap_seconds`` of each other.

        Sessions that start in the same gap-length period always merge. Pre-aggregating them limits
        the window input to one row per period, however many edits a changeset has.
        """
        aggregations = [
            F.min("first_edit").alias("first_edit"),
            F.max("last_edit").alias("last_edit"),
            F.sum("edits").alias("edits"),
            F.sum("deletes").alias("deletes"),
        ]
        period = period_number("first_edit", self.gap_seconds).alias("period")
        window = Window.partitionBy("changeset_id").orderBy("period")
        previous_end = F.max("last_edit").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.groupBy("changeset_id", period)
            .agg(*aggregations)
            .withColumn(
                "after_pause",
                seconds_between(previous_end, "first_edit") > self.gap_seconds,
            )
            .withColumn("session", F.count_if("after_pause").over(window))
            .groupBy("changeset_id", "session")
            .agg(*aggregations)
            .drop("session")
        )


class ShortLivedPois:
    """Writes a row to ``alerts`` for each POI deleted soon after its creation, a sign of spam or a mistake."""

    SCHEMA = "node_id bigint, created_version bigint, deleted_version bigint, category string, lifetime_seconds bigint"
    #: Side length of the salt grid for one node's edits in one period. The checkpointed state depends on this value.
    SPREAD = 3

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        amenities: Collection[str] = DEFAULT_AMENITIES,
        max_lifetime_seconds: int = 7 * DAY_SECONDS,
    ):
        self.output_dir = output_dir
        self.amenities = amenities
        self.max_lifetime_seconds = max_lifetime_seconds
        self.alerts = AppendTable(spark, f"{output_dir}/alerts", self.SCHEMA)

    def start(
        self, edits: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a stream-stream join of creates and deletes, which may arrive in either order.

        A period is as long as the maximum lifetime, so a delete can only match a create from the same or
        the previous period. Adding the period to the join key reduces skew from nodes with a long history.
        Within a period, keys are salted on a square grid: each create is replicated across one row and each
        delete across one column, so every pair joins exactly once and no key receives all of either side.
        """
        salt = F.pmod(F.xxhash64(*VERSION_KEY), F.lit(self.SPREAD))
        all_salts = F.explode(F.lit(list(range(self.SPREAD))).cast("array<bigint>"))
        period = period_number("edited_at", self.max_lifetime_seconds)
        new_pois = edits.where((F.col("datatype") == "create") & is_poi(self.amenities))
        creates = (
            deduplicate_edits(
                new_pois.select(*VERSION_KEY, "edited_at", category().alias("category"))
            )
            .withColumn("period", F.explode(F.array(period, period + 1)))
            .withColumn("row", salt)
            .withColumn("column", all_salts)
            .withColumnsRenamed(
                {"node_version": "created_version", "edited_at": "created_at"}
            )
        )
        deletes = (
            deduplicate_edits(
                edits.where(is_delete()).select(*VERSION_KEY, "edited_at")
            )
            .withColumns({"period": period, "column": salt})
            .withColumn("row", all_salts)
            .withColumnsRenamed(
                {"node_version": "deleted_version", "edited_at": "deleted_at"}
            )
        )
        lifetime = seconds_between("created_at", "deleted_at")
        alerts = (
            creates.join(deletes, ["node_id", "period", "row", "column"])
            .where(
                F.expr("created_version < deleted_version")
                & lifetime.between(0, self.max_lifetime_seconds)
            )
            .select(
                "node_id",
                "created_version",
                "deleted_version",
                "category",
                lifetime.alias("lifetime_seconds"),
            )
        )
        return start_foreach_batch(
            alerts, self.output_dir, trigger_interval, self.alerts.append
        )


def _poi_changes(edits: DataFrame, amenities: Collection[str]) -> DataFrame:
    return edits.where(is_poi(amenities)).select(
        *VERSION_KEY,
        "datatype",
        "edited_at",
        category().alias("category"),
        tag("addr:postcode").alias("plz"),
        "lon",
        "lat",
        "published_at",
    )
