"""Compact the datasets of separate runs into one deduplicated log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poiledger.filesystem import HadoopPath
from poiledger.operators.change_log import DAY_COLUMN, LOG_COLUMNS, LOG_SCHEMA
from poiledger.plans.extract import DATASET_NAME_PATTERN
from poiledger.sinks.day_table import DayTable


class NotALogError(ValueError):
    """Raised when a dataset does not match the change log schema."""


class CompactedLog:
    """A deduplicated change log, partitioned by day, with each row's occurrence count in ``copies``.

    A merge reads and rewrites only the partitions for days in the incoming dataset. The table records
    each dataset's name together with its rows, so merges are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = DayTable(spark, path, f"{LOG_SCHEMA}, copies bigint", DAY_COLUMN)

    def read(self) -> DataFrame:
        return self.table.read()

    def merge_all(self, output_dir: str) -> list[str]:
        """Merge all run datasets in ``output_dir``, and return the names of the newly merged ones."""
        names = filter(
            DATASET_NAME_PATTERN.fullmatch, HadoopPath(self.spark, output_dir).names()
        )
        return [name for name in names if self.merge(f"{output_dir}/{name}")]

    def merge(self, dataset_path: str) -> bool:
        """Merge one run's dataset. Return False if it was already merged."""
        label = HadoopPath(self.spark, dataset_path).name
        self.table.finish_updates()
        if self.table.has_applied(label):
            return False
        incoming_df = self.spark.read.parquet(dataset_path)
        if (
            incoming_df.schema.simpleString()
            != StructType.fromDDL(LOG_SCHEMA).simpleString()
        ):
            raise NotALogError(
                f"{dataset_path} is no change log; its columns are {incoming_df.schema.simpleString()}"
            )
        (days,) = incoming_df.agg(F.collect_set(DAY_COLUMN)).first()
        merged_df = (
            self.table.read_days(days)
            .unionByName(incoming_df.withColumn("copies", F.lit(1)))
            .groupBy(LOG_COLUMNS)
            .agg(F.sum("copies").alias("copies"))
        )
        self.table.replace_days(merged_df, label)
        return True
