"""Helpers for reading the corpus, assigning unique row keys and materializing intermediate tables."""

from __future__ import annotations

from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from poiledger.filesystem import HadoopPath
from poiledger.session import get_missing_settings, using_settings
from poiledger.sources.tables import MIN_SPLIT_BYTES
from poiledger.workspace import new_scratch_path, checkpoint_dataframe

BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless a size is already configured."""
    for key, value in get_missing_settings(spark, BATCH_SETTINGS).items():
        spark.conf.set(key, value)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to give every core an input split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        HadoopPath(spark, f"{data_dir}/documents.parquet").size()
        < parallelism * MIN_SPLIT_BYTES
    ):
        return documents.repartition(parallelism, "doc_id")
    return documents


def held_out() -> Column:
    """Return true for the 25% of documents that are held out of training for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents whose 0/1 labels agree. Nulls and other values are ignored."""
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    grouped = int_labels.where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy(
        "doc_id"
    )
    consistent = grouped.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    ).where("label = highest")
    return consistent.drop("highest")


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots are treated literally."""
    return F.col(f"`{name.replace('`', '``')}`")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_row_key(documents: DataFrame, name: str = "key") -> DataFrame:
    """Add a unique bigint key column ``name`` that increases with ``doc_id``, nulls last.

    Uses ``doc_id`` itself if it is unique and non-null. Otherwise the table is checkpointed and given a surrogate key.
    """
    if (
        documents.groupBy("doc_id")
        .count()
        .where("count > 1 OR doc_id IS NULL")
        .isEmpty()
    ):
        return documents.withColumn(name, F.col("doc_id").cast("bigint"))
    keyed = checkpoint_dataframe(
        documents.withColumn(name, F.monotonically_increasing_id())
    )
    ordered = keyed.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"), name)
    return checkpoint_dataframe(
        ordered.withColumn(name, F.monotonically_increasing_id())
    )


class ScratchDirectory:
    """A temporary directory under ``spark.checkpoint.dir`` for intermediate tables, deleted on context exit.

    Unlike checkpoints, these tables are compressed, support column pruning and are cleaned up deterministically.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, name)
        self._tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back. Upstream shuffle files are cleaned up immediately."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        with using_settings(
            self._spark,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            df.write.option("parquet.block.size", 16 * 2**20).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def measured(self, df: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
        """Materialize ``df`` as :meth:`table` does, and evaluate ``aggregate`` in the same pass."""
        observation = Observation()
        return (
            self.table(df.observe(observation, aggregate.alias("value"))),
            observation.get["value"],
        )
