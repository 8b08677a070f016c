"""Predict postcodes from the k nearest tagged nodes, for regions without an area file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.functions.tags import tag
from poiledger.models.holdout import held_out
from poiledger.operators.nearest import nearest_nodes

# Multiple neighbours can outvote one incorrect tag. Neighbours within about NEARBY_M get similar weights.
NUM_NEIGHBOURS = 3
NEARBY_M = 100


def postcode_from_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each POI's postcode from its position alone.

    Training uses all tagged nodes, including non-POIs, except the ``held_out`` rows. Use those rows to
    evaluate ``predicted_plz`` against ``tagged_plz``.
    """
    archive = MapArchive(spark, data_dir)
    columns = [
        "node_id",
        held_out(),
        tag("addr:postcode").alias("tagged_plz"),
        "lon",
        "lat",
    ]
    examples = (
        archive.table("base_nodes")
        .select(columns)
        .where("NOT held_out AND tagged_plz IS NOT NULL")
    )
    return predict_postcodes(archive.base_pois(*columns), examples).drop("lon", "lat")


def predict_postcodes(nodes: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``predicted_plz`` using an inverse-distance-weighted vote on the nearest examples' ``tagged_plz``."""
    predictions = (
        nearest_nodes(
            nodes, examples, NUM_NEIGHBOURS, carry=["tagged_plz"], skip_itself=False
        )
        .groupBy("node_id", "tagged_plz")
        # Integer sums are order-independent, so identical positions get identical predictions.
        .agg(F.expr(f"sum(bigint(1e12 / (distance_m + {NEARBY_M}))) AS votes"))
        .groupBy("node_id")
        .agg(F.expr("min_by(tagged_plz, struct(-votes, tagged_plz)) AS predicted_plz"))
    )
    return nodes.join(predictions, "node_id", "left")
