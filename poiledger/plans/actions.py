"""Write created, modified and deleted POIs as separate datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.filesystem import HadoopPath
from poiledger.functions.tags import category, preferred_name
from poiledger.operators.history import DATASET_OF_ACTION
from poiledger.operators.sets import union
from poiledger.sinks.datasets import publishing
from poiledger.workspace import new_scratch_path


def write_by_action(edits: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write ``created``, ``modified`` and ``deleted`` to a new directory in one pass, and read them back."""
    spark = edits.sparkSession
    output_df = edits.drop("datatype")
    with publishing(HadoopPath(spark, output_dir)) as staging:
        edits.write.partitionBy("datatype").parquet(staging.path)
        for action, name in DATASET_OF_ACTION.items():
            partition_dir = staging / f"datatype={action}"
            if partition_dir.exists():
                partition_dir.move_to(staging / name)
            else:
                output_df.limit(0).write.parquet(f"{staging}/{name}")
    return {
        name: spark.read.schema(output_df.schema).parquet(f"{output_dir}/{name}")
        for name in DATASET_OF_ACTION.values()
    }


def action_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write created, modified and deleted POIs as three datasets, and return their union.

    The ``dataset`` column identifies each row's source dataset. Duplicate deliveries are kept.
    """
    archive = MapArchive(spark, data_dir)
    pois = archive.table("node_changes").where(archive.is_poi)
    enriched_pois = pois.withColumns(
        {"category": category(), "name": preferred_name()}
    ).drop("published_at", "tags")
    datasets = write_by_action(
        enriched_pois, output_dir or new_scratch_path(spark, "actions")
    )
    return union(
        df.select(F.lit(name).alias("dataset"), "*") for name, df in datasets.items()
    )
