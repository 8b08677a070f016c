"""Streaming jobs over change files. Each file is processed exactly once, however late it is, even across restarts."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.filesystem import HadoopPath
from poiledger.functions.tags import category, is_poi, preferred_name, tag
from poiledger.operators.areas import overwrite_postcodes
from poiledger.operators.box_join import BoxIndex
from poiledger.operators.change_log import LOG_SCHEMA, ChangeLogConfig, build_log_rows
from poiledger.operators.history import VERSION_KEY, top_row_per_key, is_delete
from poiledger.operators.validation import (
    FILE_REPORT_SCHEMA,
    OK,
    accepted,
    edits_in,
    screen_files,
)
from poiledger.plans.extract import FIRST_REJECTED, RejectedFileError
from poiledger.sinks.datasets import AppendTable
from poiledger.sinks.file_archive import FileArchive, require_outside_inbox
from poiledger.sinks.versioned_table import MergeTable
from poiledger.sources.change_folder import BYTES_PER_TASK, FILES_PER_TASK, ChangeFolder
from poiledger.streaming.batches import get_checkpoint_location
from poiledger.streaming.file_queue import FileQueue
from poiledger.workspace import cached

logger = logging.getLogger(__name__)

# Work per core in a full batch, sized to amortize the fixed planning and commit overhead during which cores are idle.
FILES_PER_CORE = 4 * FILES_PER_TASK
BYTES_PER_CORE = 2 * BYTES_PER_TASK


class FileJob(ABC):
    """Ingests the inbox ``pattern`` in micro-batches and records each file's validation result in the ``files`` table.

    Invalid files are skipped. A ``strict`` job fails instead, leaving the batch unwritten and its files in the inbox.
    With ``archive_dir``, files are archived once their batch is written, which keeps the inbox small and cheap
    to list. Without it, files stay in place and each path is processed only once.

    A backlog is split into batches by file count and size, in proportion to the cluster's cores.
    ``max_files_per_batch`` sets a fixed limit on the file count instead.
    """

    #: Which of a file's nodes the job needs: ``pois`` or all ``nodes``.
    NODES: str

    def __init__(
        self,
        spark: SparkSession,
        pattern: str,
        output_dir: str,
        areas: BoxIndex,
        config: ChangeLogConfig = ChangeLogConfig(),
        *,
        archive_dir: str | None = None,
        strict: bool = False,
        debug: bool = False,
        max_files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.areas = areas
        self.rules = config
        self.strict = strict
        self.debug = debug
        self.max_files_per_batch = max_files_per_batch
        self.inbox = ChangeFolder(spark, pattern)
        self.archive = FileArchive(self.inbox, archive_dir) if archive_dir else None
        self.files = AppendTable(
            spark, f"{output_dir}/files", f"{FILE_REPORT_SCHEMA}, run string"
        )
        self._queue = FileQueue(
            require_outside_inbox(HadoopPath(spark, output_dir), self.inbox) / "queue"
        )

    def run(self, poll_seconds: float | None = None) -> None:
        """Process all available files. With ``poll_seconds``, keep polling at that interval indefinitely."""
        self._catch_up()
        while poll_seconds is not None:
            time.sleep(poll_seconds)
            self._catch_up()

    def rejected(self) -> DataFrame:
        """Return the ``file_path``, ``verdict`` and ``faulty_node`` of each rejected file."""
        return self.files.read().where(F.col("verdict") != OK).drop("run")

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    @abstractmethod
    def _rows(self, edits: DataFrame) -> DataFrame:
        """Transform the edits from accepted files into output rows."""

    @abstractmethod
    def _write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows idempotently."""

    def _catch_up(self) -> None:
        num_cores = self.spark.sparkContext.defaultParallelism
        max_files = self.max_files_per_batch or num_cores * FILES_PER_CORE
        self._queue.admit(
            self.inbox.list(),
            max_files,
            num_cores * BYTES_PER_CORE,
            files_stay=self.archive is None,
        )
        if self._queue.is_done():
            return
        raw_files = self.inbox.open(
            self._queue.read_stream(), (self.max_files_per_batch or 0) // FILES_PER_TASK
        )
        rejection_errors = []

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                self._run_batch(batch_df, batch_id)
            except RejectedFileError as error:
                rejection_errors.append(error)
                raise

        writer = screen_files(
            raw_files, self.rules.amenities, self.NODES
        ).writeStream.foreachBatch(run_batch)
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=get_checkpoint_location(self.output_dir)
        )
        try:
            query.awaitTermination()
        except StreamingQueryException as query_error:
            raise (rejection_errors[0] if rejection_errors else query_error) from None
        self._queue.mark_done()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Validation results are written last. A batch that has them is not reread, as its files may be archived.
        if not self.files.has(batch_id):
            with cached(batch_df) as validated_df:
                if self.strict:
                    first_rejected, file_count = validated_df.selectExpr(
                        FIRST_REJECTED, "count(*)"
                    ).first()
                    if first_rejected:
                        raise RejectedFileError(first_rejected, file_count)
                output_df = self._rows(edits_in(accepted(validated_df), self.NODES))
                self._write(output_df, batch_id)
                if self.debug:
                    logger.info("Batch %d holds %d rows", batch_id, output_df.count())
                    logger.info("A random row: %s", output_df.orderBy(F.rand()).first())
                run_id = F.lit(f"batch{time.time_ns() // 1_000_000}")
                self.files.append(
                    validated_df.drop(self.NODES).withColumn("run", run_id), batch_id
                )
        if self.archive:
            self.archive.shelve(self.files.read(batch_id))


class ExtractStream(FileJob):
    """Streams the extract into the append-only ``log`` table, recording each row's source ``file_path``."""

    NODES = "pois"

    def read(self) -> DataFrame:
        return self._table().read().drop("file_path")

    def ledger(self) -> DataFrame:
        """Return an audit row for every file moved out of the inbox, built directly from the archive and the log.

        Each row has the file's location (``kept_in``: ``archive`` or ``rejected``), its ``verdict``, its stored
        ``size_bytes`` and the ``rows_written`` for its path.
        """
        if self.archive is None:
            raise ValueError("Only a job with an archive_dir keeps a ledger")
        row_counts = self._table().read().groupBy("file_path").count()
        return (
            self.archive.contents()
            .join(row_counts, "file_path", "left")
            .selectExpr(
                "file_path",
                "verdict",
                f"if(verdict = '{OK}', 'archive', 'rejected') AS kept_in",
                "size AS size_bytes",
                "zeroifnull(count) AS rows_written",
            )
        )

    def _rows(self, edits: DataFrame) -> DataFrame:
        return build_log_rows(edits, self.areas, self.rules, "file_path")

    def _write(self, df: DataFrame, batch_id: int) -> None:
        self._table().append(df, batch_id)

    def _table(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.output_dir}/log", f"{LOG_SCHEMA}, file_path string"
        )


class PoiUpserts(FileJob):
    """Upserts the current POIs into the ``pois`` table, keeping each node's highest version.

    A node that is deleted or is not a POI keeps a tombstone row with a null category, so that a
    late-arriving older version cannot restore it.
    """

    NODES = "nodes"
    SCHEMA = "node_id bigint, node_version bigint, category string, name string, plz string, lon double, lat double"

    def read(self) -> DataFrame:
        return self._table().read().where("category IS NOT NULL")

    def _rows(self, edits: DataFrame) -> DataFrame:
        attributes = (
            category().alias("category"),
            preferred_name().alias("name"),
            tag("addr:postcode").alias("plz"),
        )
        poi = F.when(
            is_poi(self.rules.amenities) & ~is_delete(),
            F.struct(*attributes, "lon", "lat"),
        )
        node_states = (
            edits.dropna(subset=VERSION_KEY)
            .withColumn("poi", poi)
            .select(*VERSION_KEY, "poi.*")
        )
        return overwrite_postcodes(node_states, self.areas)

    def _write(self, df: DataFrame, batch_id: int) -> None:
        self._table().merge(df, f"batch-{batch_id}")

    def _table(self) -> MergeTable:
        path = f"{self.output_dir}/pois"
        return MergeTable(
            self.spark,
            path,
            self.SCHEMA,
            lambda df: top_row_per_key(df, ["node_id"], ["node_version"]),
        )
