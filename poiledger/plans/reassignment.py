"""Reassign the postcodes of stored POIs using a new edition of the postcode areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.functions.tags import category, preferred_name, tag
from poiledger.operators.areas import overwrite_postcodes
from poiledger.operators.box_join import BoxIndex
from poiledger.operators.history import top_row_per_key
from poiledger.sinks.versioned_table import MergeTable
from poiledger.workspace import new_scratch_path, checkpoint_dataframe


class PostcodedPois:
    """A persisted table of POIs whose postcodes are updated with each edition of the areas.

    The original postcode and country tags are kept as a fallback for POIs that no longer fall in any area.
    """

    SCHEMA = (
        "node_id bigint, category string, name string, lon double, lat double, tagged_plz string,"
        " tagged_country string, plz string, country string, edition int"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeTable(
            spark,
            path,
            self.SCHEMA,
            lambda df: top_row_per_key(df, ["node_id"], ["edition"]),
        )

    def load(self, pois: DataFrame, areas: BoxIndex) -> None:
        """Load ``pois`` as edition 0. Requires the columns ``node_id``, ``lon``, ``lat`` and ``tags``."""
        tagged_pois = pois.select(
            "node_id",
            category().alias("category"),
            preferred_name().alias("name"),
            "lon",
            "lat",
            tag("addr:postcode").alias("tagged_plz"),
            tag("addr:country").alias("tagged_country"),
        )
        self.table.replace(self._assigned(tagged_pois, areas, 0), "edition-0")

    def reassign(self, areas: BoxIndex, edition: int) -> DataFrame:
        """Upsert the POIs whose postcode or country changes in a later edition, and return the changes."""
        current_df = self.table.read().withColumnsRenamed(
            {"plz": "old_plz", "country": "old_country"}
        )
        reassigned_df = self._assigned(current_df, areas, edition)
        changed_df = checkpoint_dataframe(
            reassigned_df.where("NOT (plz <=> old_plz AND country <=> old_country)")
        )
        self.table.merge(
            changed_df.drop("old_plz", "old_country"), f"edition-{edition}"
        )
        return changed_df.selectExpr(
            "node_id",
            "old_plz",
            "plz AS new_plz",
            "old_country",
            "country AS new_country",
        )

    @staticmethod
    def _assigned(pois: DataFrame, areas: BoxIndex, edition: int) -> DataFrame:
        defaults = {
            "plz": F.col("tagged_plz"),
            "country": F.col("tagged_country"),
            "edition": F.lit(edition),
        }
        return overwrite_postcodes(pois.withColumns(defaults), areas)


def postcode_reassignment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the POIs with postcodes from ``postcode_areas``, then reassign them using the newer shapefile edition.

    Returns the POIs whose postcode or country changed, with the old and the new values.
    """
    archive = MapArchive(spark, data_dir)
    pois = PostcodedPois(spark, output or new_scratch_path(spark, "postcoded-pois"))
    pois.load(archive.base_pois("node_id", "lon", "lat", "tags"), archive.areas)
    return pois.reassign(archive.shapefile_areas, edition=1)
