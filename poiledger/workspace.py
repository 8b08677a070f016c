"""Helpers for checkpointing intermediate results to shared storage and for size-checked broadcasts.

Results that a job must not recompute are checkpointed under ``spark.checkpoint.dir``, so they survive
executor loss. Metrics are collected in the same pass, and a broadcast always requires a measured size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from poiledger.filesystem import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.poiledger.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            f"{HadoopPath(spark, configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="poiledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for when the caller specifies no output location."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for several writes. Lineage is preserved, so Spark can recompute lost partitions."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint_dataframe`, but also evaluate the SQL aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    checkpointed = checkpoint_dataframe(
        rows.observe(
            observation, *(F.expr(sql).alias(name) for name, sql in metrics.items())
        )
    )
    return checkpointed, observation.get


def estimated_bytes_sql(rows: DataFrame) -> str:
    """Build a SQL aggregate that estimates the in-memory size of ``rows``, for :func:`checkpoint_with_metrics`."""
    row_size_sql = " + ".join(
        _value_bytes_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    return f"coalesce(sum(8L + {row_size_sql}), 0)"


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    return size_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``rows`` if the measured ``size_bytes`` is within the broadcast threshold."""
    return F.broadcast(rows) if fits_broadcast(rows.sparkSession, size_bytes) else rows


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Prepare ``rows`` as the lookup side of a join whose other side may have a hot key.

    A small table is broadcast. A large one uses a shuffle join and still needs the checkpoint:
    Spark splits a skewed join only if no aggregation shares the join's stage.
    """
    checkpointed, metrics = checkpoint_with_metrics(
        rows, size=estimated_bytes_sql(rows)
    )
    return broadcast_if_small(checkpointed, metrics["size"])


def prepare_lookup_table_or_none(rows: DataFrame) -> DataFrame | None:
    """Like :func:`prepare_lookup_table`, but return None if ``rows`` is empty, so the caller can skip a step."""
    checkpointed, metrics = checkpoint_with_metrics(
        rows, size=estimated_bytes_sql(rows)
    )
    return (
        broadcast_if_small(checkpointed, metrics["size"]) if metrics["size"] else None
    )


def _value_bytes_sql(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, (StringType, BinaryType)):
        return f"(16L + coalesce(octet_length({expr}), 0))"
    if isinstance(dtype, StructType):
        return (
            "(16L + "
            + " + ".join(
                _value_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
                for field in dtype
            )
            + ")"
        )
    if isinstance(dtype, ArrayType):
        return f"coalesce(aggregate({expr}, 24L, (size, item) -> size + {_value_bytes_sql('item', dtype.elementType)}), 8L)"
    return "8L"
