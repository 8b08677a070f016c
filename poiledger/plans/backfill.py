"""Backfill the change log from archived edits, in full or for selected days."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.functions.dates import local_day, utc_midnight
from poiledger.functions.tags import is_poi
from poiledger.operators.box_join import BoxIndex
from poiledger.operators.change_log import (
    DAY_COLUMN,
    LOG_SCHEMA,
    ChangeLogConfig,
    build_log_rows,
)
from poiledger.sinks.day_table import DayTable
from poiledger.sources.tables import SCHEMAS


class ChangeLogBackfill:
    """Backfills two tables in ``output_dir``, both partitioned by day.

    ``log`` is the change log. ``unplaced`` contains the POI edits with a missing coordinate.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        areas: BoxIndex,
        rules: ChangeLogConfig = ChangeLogConfig(),
    ):
        self.log = DayTable(spark, f"{output_dir}/log", LOG_SCHEMA, DAY_COLUMN)
        self.unplaced = DayTable(
            spark,
            f"{output_dir}/unplaced",
            f"{SCHEMAS['node_changes']}, {DAY_COLUMN} string",
            DAY_COLUMN,
        )
        self.areas = areas
        self.rules = rules

    def run(self, changes: DataFrame, days: Collection[date] = ()) -> None:
        """Overwrite the partitions for ``days`` (by default, all days in ``changes``), leaving the others unchanged."""
        edit_day = local_day("edited_at", self.rules.timezone)
        edits = changes.where(is_poi(self.rules.amenities))
        if days:
            # The range filter is pushed down to the Parquet scan and is padded to cover the days in any time zone.
            start = utc_midnight(min(days) - timedelta(1))
            end = utc_midnight(max(days) + timedelta(2))
            edits = edits.where(
                F.col("edited_at").between(start, end) & edit_day.isin(list(days))
            )
        has_coordinates = F.expr("lon IS NOT NULL AND lat IS NOT NULL")
        label = uuid.uuid4().hex
        partition_values = [day.isoformat() for day in days]
        self.unplaced.replace_days(
            edits.where(~has_coordinates).withColumn(
                DAY_COLUMN, edit_day.cast("string")
            ),
            label,
            partition_values,
        )
        self.log.replace_days(
            build_log_rows(edits.where(has_coordinates), self.areas, self.rules),
            label,
            partition_values,
        )
