"""Streaming deduplication of redelivered edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiledger.operators.history import VERSION_KEY

SALT_BUCKETS = 1_024


def deduplicate_edits(edits: DataFrame) -> DataFrame:
    """Deduplicate by node and version. There is no watermark, so late rows are processed and state never expires.

    In a stream, Spark shuffles all duplicates of a key to one task. To limit skew, rows are first deduplicated
    with a salt derived from their input partition, which leaves at most ``SALT_BUCKETS`` rows per key.
    """
    salted = edits.withColumn("salt", F.spark_partition_id() % SALT_BUCKETS)
    return (
        salted.dropDuplicates([*VERSION_KEY, "salt"])
        .drop("salt")
        .dropDuplicates(VERSION_KEY)
    )
