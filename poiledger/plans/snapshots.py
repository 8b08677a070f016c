"""Current-state snapshot tables. Each node's latest version is selected before filtering on tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.functions.tags import (
    category,
    is_wheelchair_accessible,
    preferred_name,
    tag,
)
from poiledger.operators.areas import overwrite_postcodes
from poiledger.operators.history import (
    base_as_history_rows,
    top_row_per_key,
    changes_as_history_rows,
    is_delete,
)
from poiledger.sinks.versioned_table import MergeTable, VersionedTable
from poiledger.sources.tables import SCHEMAS
from poiledger.workspace import new_scratch_path


class NodeSnapshot:
    """A persisted table of live nodes, kept up to date by upserting batches of edits.

    The highest version of each node is kept, so batches may arrive out of order or be replayed.
    Deleted nodes remain as tombstones, so a late-arriving older version cannot restore them.
    """

    SCHEMA = f"{SCHEMAS['base_nodes']}, datatype string, in_base boolean"

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeTable(
            spark,
            path,
            self.SCHEMA,
            lambda df: top_row_per_key(df, ["node_id"], ["node_version", "in_base"]),
        )

    def load(self, base_nodes: DataFrame) -> None:
        self.table.replace(base_as_history_rows(base_nodes), "base")

    def merge(self, changes: DataFrame, label: str) -> None:
        self.table.merge(changes_as_history_rows(changes).drop("published_at"), label)

    def live_nodes(self) -> DataFrame:
        return self.table.read().where(~is_delete()).drop("datatype", "in_base")


def poi_current_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a snapshot of the current POIs, fully replacing the previous one.

    Attributes come only from each node's latest version. Postcode and country are assigned as in the change log.
    """
    archive = MapArchive(spark, data_dir)
    poi_struct = F.struct(
        category().alias("category"),
        preferred_name().alias("name"),
        tag("addr:postcode").alias("plz"),
        tag("addr:country").alias("country"),
        "lon",
        "lat",
        is_wheelchair_accessible().alias("wheelchair"),
    )
    latest = archive.history.latest(
        F.when(archive.is_live_poi, poi_struct).alias("poi")
    )
    pois = latest.where("poi IS NOT NULL").select("node_id", "node_version", "poi.*")
    snapshot_table = VersionedTable(
        spark, output or new_scratch_path(spark, "poi-directory"), pois.schema
    )
    snapshot_table.replace(overwrite_postcodes(pois, archive.areas))
    return snapshot_table.read()
