"""Atomic writes of Parquet datasets."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from poiledger.filesystem import HadoopPath
from poiledger.sources.tables import empty_dataframe


@contextmanager
def publishing(target: HadoopPath) -> Iterator[HadoopPath]:
    """Yield a hidden staging directory and rename it to ``target`` on success.

    ``target`` must not exist. Output from a failed attempt remains in its ``_staging-`` directory,
    which readers ignore.
    """
    if target.exists():
        raise FileExistsError(target.path)
    staging = target.parent / f"_staging-{uuid.uuid4().hex}"
    yield staging
    staging.move_to(target)


def publish(df: DataFrame, path: str | HadoopPath) -> DataFrame:
    """Write ``df`` as a new dataset and read it back. An existing dataset is never overwritten."""
    target = HadoopPath(df.sparkSession, path)
    with publishing(target) as staging:
        df.write.parquet(staging.path)
    return df.sparkSession.read.schema(df.schema).parquet(target.path)


class AppendTable:
    """An append-only Parquet table partitioned by batch, so that replaying a batch is idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.folder = HadoopPath(spark, path)
        self.schema = schema

    def has(self, batch_id: int) -> bool:
        return self._batch(batch_id).exists()

    def append(self, df: DataFrame, batch_id: int) -> None:
        if not self.has(batch_id):
            with publishing(self._batch(batch_id)) as staging:
                df.write.parquet(staging.path)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the whole table, or a single batch if ``batch_id`` is given."""
        folder = self.folder if batch_id is None else self._batch(batch_id)
        if not folder.exists():
            return empty_dataframe(folder.spark, self.schema)
        return folder.spark.read.schema(self.schema).parquet(folder.path).drop("batch")

    def _batch(self, batch_id: int) -> HadoopPath:
        return self.folder / f"batch={batch_id}"
