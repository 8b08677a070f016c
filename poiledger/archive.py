"""Source tables, filters and spatial indexes shared by the reports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from poiledger.functions.tags import is_poi
from poiledger.operators.areas import (
    bounding_boxes,
    build_postcode_index,
    scan_shapefile_layer,
)
from poiledger.operators.box_join import BoxIndex
from poiledger.operators.change_log import ChangeLogConfig
from poiledger.operators.history import History, distinct_edits, is_delete
from poiledger.sources.tables import read_amenities, read_change_texts, read_table

POSTCODE_LAYER = "postcodes"


class MapArchive:
    """Lazy access to the tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def change_texts(self, name: str = "change_files") -> DataFrame:
        return read_change_texts(self.spark, self.data_dir, name).select(
            "file_path", "xml_text"
        )

    @cached_property
    def amenities(self) -> tuple[str, ...]:
        return tuple(read_amenities(self.spark, self.data_dir))

    @cached_property
    def rules(self) -> ChangeLogConfig:
        return ChangeLogConfig(self.amenities)

    @cached_property
    def is_poi(self) -> Column:
        """Whether a row's tags identify a POI. Also true for deletes that retain those tags."""
        return is_poi(self.amenities)

    @cached_property
    def is_live_poi(self) -> Column:
        return self.is_poi & ~is_delete()

    @cached_property
    def areas(self) -> BoxIndex:
        """Bounding box index of ``postcode_areas``."""
        return BoxIndex(bounding_boxes(self.table("postcode_areas")))

    @cached_property
    def shapefile_areas(self) -> BoxIndex:
        """Bounding box index of the postcode layer in ``shape_files``."""
        return build_postcode_index(
            scan_shapefile_layer(self.table("shape_files"), POSTCODE_LAYER)
        )

    @cached_property
    def edits(self) -> History:
        """Node version history from ``node_changes`` only."""
        return History(self.table("node_changes"))

    @cached_property
    def history(self) -> History:
        """Node version history from ``base_nodes`` and ``node_changes``."""
        return History(self.table("node_changes"), self.table("base_nodes"))

    def base_pois(self, *columns: str | Column) -> DataFrame:
        """Select ``columns`` for the POIs in ``base_nodes``."""
        return self.table("base_nodes").where(self.is_poi).select(*columns)

    def poi_changes(self, *columns: str | Column) -> DataFrame:
        """Select node ID, version and ``columns`` for distinct POI edits in ``node_changes``, including deletes."""
        return distinct_edits(self.table("node_changes").where(self.is_poi), *columns)
