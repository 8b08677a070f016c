"""Process each change file in an inbox exactly once, even across reruns and crashes."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from poiledger.filesystem import HadoopPath
from poiledger.operators.box_join import BoxIndex
from poiledger.operators.change_log import ChangeLogConfig
from poiledger.operators.validation import FILE_REPORT_SCHEMA
from poiledger.plans.extract import DATASET_NAME_PATTERN, ExtractRun, run_extract
from poiledger.sinks.file_archive import FileArchive, require_outside_inbox
from poiledger.sources.change_folder import ChangeFolder


class Inbox:
    """A landing directory whose change files are extracted and archived, one run at a time.

    A run records its input files before publishing its dataset, then archives exactly those files.
    Files that arrive mid-run are left for the next run, and a run interrupted after publishing
    is resumed instead of repeated. Nothing is deleted. The archive contains:

    * ``reports/<run>``: the validation result for each file in the run;
    * ``consumed/<run>/<file_path>`` and ``rejected/<run>/<verdict>/<file_path>``: the archived files;
    * ``closed/<run>``: a completion marker, written once no files are left to move.
    """

    def __init__(
        self, spark: SparkSession, pattern: str, output_dir: str, archive_dir: str
    ):
        self.files = ChangeFolder(spark, pattern)
        self.output = require_outside_inbox(HadoopPath(spark, output_dir), self.files)
        self.archive = FileArchive(self.files, archive_dir)
        self._reports, self._closed = (
            self.archive.folder / "reports",
            self.archive.folder / "closed",
        )

    def drain(
        self,
        areas: BoxIndex,
        rules: ChangeLogConfig = ChangeLogConfig(),
        **options: bool,
    ) -> ExtractRun | None:
        """Extract the files in the inbox, then archive them. ``options`` are passed to :func:`run_extract`."""
        run = self.extract(areas, rules, **options)
        self.clear()
        return run

    def extract(
        self,
        areas: BoxIndex,
        rules: ChangeLogConfig = ChangeLogConfig(),
        **options: bool,
    ) -> ExtractRun | None:
        """Run the extract step of :meth:`drain`. Return None if the inbox is empty."""
        self.clear()
        listing = self.files.list()
        if not listing.file_count:
            return None
        change_files = self.files.read(listing)
        return run_extract(
            change_files,
            areas,
            self.output.path,
            rules,
            report_dir=self._reports.path,
            **options,
        )

    def clear(self) -> None:
        """Archive the files of every published run without a completion marker. Files of failed runs stay in the inbox."""
        reported_runs = filter(DATASET_NAME_PATTERN.fullmatch, self._reports.names())
        for run_name in sorted(set(reported_runs) - set(self._closed.names())):
            if (self.output / run_name).exists():
                report = self.files.spark.read.schema(FILE_REPORT_SCHEMA).parquet(
                    f"{self._reports}/{run_name}"
                )
                self.archive.shelve(report.withColumn("run", F.lit(run_name)))
            (self._closed / run_name).create()
