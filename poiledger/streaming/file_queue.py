"""A table-backed queue of a stream's input paths. Spark tracks one Parquet file per batch instead of every path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiledger.filesystem import HadoopPath
from poiledger.sinks.datasets import publishing
from poiledger.sources.change_folder import Listing
from poiledger.workspace import checkpoint_with_metrics

SCHEMA = "file_path string"


class FileQueue:
    """Stores each queue entry's paths in ``paths/<number>``. ``done/<number>`` marks entries up to it as processed."""

    def __init__(self, folder: HadoopPath):
        self._paths = folder / "paths"
        self._done = folder / "done"

    def admit(
        self,
        listing: Listing,
        max_files_per_batch: int,
        bytes_per_batch: int,
        files_stay: bool,
    ) -> None:
        """Enqueue new files, deduplicating against all entries if ``files_stay`` in the inbox, else only pending ones.

        The files are split into evenly sized batches of at most ``bytes_per_batch`` on average.
        """
        entries = self._admissions()
        new_files, file_count, total_bytes = listing
        if file_count and (
            known_entries := entries if files_stay else self._open(entries)
        ):
            queued = self._paths.spark.read.schema(SCHEMA).parquet(
                *(f"{self._paths}/{name}" for name in known_entries)
            )
            new_files = new_files.join(queued, "file_path", "left_anti")
            new_files, metrics = checkpoint_with_metrics(
                new_files, count="count(*)", size="sum(size)"
            )
            file_count = metrics["count"]
            total_bytes = metrics["size"]
        if file_count:
            batch_count = (
                max(file_count // max_files_per_batch, total_bytes // bytes_per_batch)
                + 1
            )
            # Each batch is later partitioned by Spark's default path hash. Reusing it here would leave most tasks idle.
            batches = new_files.select("file_path").repartition(
                batch_count, F.xxhash64("file_path")
            )
            with publishing(
                self._paths / f"{int(max(entries, default=0)) + 1:09d}"
            ) as staging:
                batches.write.option("maxRecordsPerFile", max_files_per_batch).parquet(
                    staging.path
                )

    def read_stream(self) -> DataFrame:
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        options = {
            "maxFilesPerTrigger": 1,
            "recursiveFileLookup": True,
            "maxFileAge": "36500d",
        }
        return (
            self._paths.spark.readStream.schema(SCHEMA)
            .options(**options)
            .parquet(self._paths.path)
        )

    def is_done(self) -> bool:
        return not self._open(self._admissions())

    def mark_done(self) -> None:
        (self._done / self._admissions()[-1]).create()

    def _admissions(self) -> list[str]:
        return [name for name in self._paths.names() if name.isdigit()]

    def _open(self, entries: list[str]) -> list[str]:
        last_done = max(self._done.names(), default="")
        return [name for name in entries if name > last_done]
