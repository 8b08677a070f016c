"""Shared streaming helpers for reading edits and running micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from poiledger.session import get_missing_settings, using_settings
from poiledger.sources.tables import SCHEMAS
from poiledger.workspace import cached

# Use RocksDB because the jobs keep state for every edit they have seen, which does not fit on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_edit_stream(
    spark: SparkSession, folder: str, max_files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files with the ``node_changes`` schema from ``folder`` and its subdirectories."""
    options = {
        "maxFilesPerTrigger": max_files_per_batch,
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.schema(SCHEMAS["node_changes"])
        .options(**options)
        .parquet(str(folder))
    )


def get_checkpoint_location(output_dir: str) -> str:
    """Return a job's checkpoint path, located next to its tables so that state and output stay together."""
    return f"{output_dir}/checkpoint"


def start_foreach_batch(
    stream: DataFrame,
    output_dir: str,
    trigger_interval: str | None,
    write_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call ``write_batch`` with each non-empty micro-batch and its id. The last batch is replayed after a crash.

    Without a ``trigger_interval`` such as ``1 minute``, the query processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            # State is committed only as the batch is computed, so force full evaluation with a count
            # even if ``write_batch`` finds that its output already exists.
            if cached_df.count():
                write_batch(cached_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.option(
        "checkpointLocation", get_checkpoint_location(output_dir)
    ).trigger(**trigger)
    # A streaming query captures the session settings at start, so they can be restored afterwards.
    with using_settings(
        stream.sparkSession, get_missing_settings(stream.sparkSession, STATE_SETTINGS)
    ):
        return writer.foreachBatch(process_batch).start()
