"""Extract job: build a Parquet log of POI changes from change files and postcode areas."""

from __future__ import annotations

import logging
import re
import time
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.filesystem import HadoopPath
from poiledger.operators.box_join import BoxIndex
from poiledger.operators.change_log import ChangeLogConfig, build_log_rows
from poiledger.operators.validation import OK, accepted, edits_in, screen_files
from poiledger.sinks.datasets import publish
from poiledger.sources.change_folder import ChangeFolder
from poiledger.sources.tables import literal_dataframe
from poiledger.workspace import cached, new_scratch_path

logger = logging.getLogger(__name__)

DATASET_NAME_PATTERN = re.compile(r"extracts\d+\.parquet")
ROWS_PER_FILE = 2_000_000
FIRST_REJECTED = (
    f"min(if(verdict = '{OK}', NULL, struct(file_path, verdict, faulty_node)))"
)
OUTCOME_SCHEMA = "inbox string, file_count bigint, succeeded boolean, rows_written bigint, failed_file string"
RUN_REPORT_SCHEMA = (
    "row_count bigint, sample_node_id bigint, sample_version bigint, sample_datatype string,"
    " sample_node_type string, sample_plz string"
)


@dataclass(frozen=True)
class ExtractRun:
    """The outputs and metrics of an extract run."""

    dataset: str
    #: The change log, read back from ``dataset``.
    rows: DataFrame
    #: Each input file with its validation result and, if known, the id of the invalid node.
    files: DataFrame
    row_count: int
    file_count: int
    rejected_count: int
    #: A random log row, sampled in debug mode only.
    sample: Row | None


class RejectedFileError(ValueError):
    """Raised when a file fails validation in strict mode. No change log is published."""

    def __init__(self, rejected: Row, file_count: int):
        node_suffix = (
            "" if rejected.faulty_node is None else f" in node {rejected.faulty_node}"
        )
        super().__init__(
            f"{rejected.file_path} is rejected: {rejected.verdict}{node_suffix}"
        )
        self.file_path = rejected.file_path
        self.file_count = file_count


def run_extract(
    change_files: DataFrame,
    areas: BoxIndex,
    output_dir: str,
    rules: ChangeLogConfig = ChangeLogConfig(),
    *,
    strict: bool = False,
    debug: bool = False,
    report_dir: str | None = None,
) -> ExtractRun:
    """Write the POI changes from valid files to a new ``extracts<epoch milliseconds>.parquet``.

    ``change_files`` has ``file_path`` and ``xml_text``. A per-file validation report is written first, under the
    same name in ``report_dir`` (default ``<output_dir>/_reports``). With ``strict``, any rejected file fails the
    run before the log is written. Each file is parsed once, and its rows are never shuffled.
    """
    output_path = HadoopPath(change_files.sparkSession, output_dir)
    report_path = (
        HadoopPath(output_path.spark, report_dir)
        if report_dir
        else output_path / "_reports"
    )
    name = _unused_dataset_name(output_path, report_path)
    validation_metrics = Observation()
    write_metrics = Observation()

    with cached(screen_files(change_files, rules.amenities, "pois")) as validated_files:
        file_report = publish(
            validated_files.observe(
                validation_metrics,
                F.expr("count(*) AS files"),
                F.expr(f"count(nullif(verdict, '{OK}')) AS rejected"),
                F.expr(f"{FIRST_REJECTED} AS first"),
                F.expr("zeroifnull(sum(array_size(pois))) AS pois"),
            ).drop("pois"),
            report_path / name,
        )
        file_count = validation_metrics.get["files"]
        rejected_count = validation_metrics.get["rejected"]
        if rejected_count:
            logger.warning(
                "%d of %d files are rejected; see %s/%s",
                rejected_count,
                file_count,
                report_path,
                name,
            )
            if strict:
                raise RejectedFileError(validation_metrics.get["first"], file_count)
        # POIs are a small fraction of the input, so coalesce to avoid writing many small files.
        num_partitions = max(
            output_path.spark.sparkContext.defaultParallelism,
            validation_metrics.get["pois"] // ROWS_PER_FILE,
        )
        log_df = build_log_rows(
            edits_in(accepted(validated_files).coalesce(num_partitions), "pois"),
            areas,
            rules,
        )
        published_df = publish(
            log_df.observe(write_metrics, F.count("*").alias("rows")),
            output_path / name,
        )

    sample = None
    if debug:
        sample = published_df.orderBy(F.rand()).first()
        logger.info("%s holds %d rows", name, write_metrics.get["rows"])
        logger.info("A random row: %s", sample)
    return ExtractRun(
        f"{output_path}/{name}",
        published_df,
        file_report,
        write_metrics.get["rows"],
        file_count,
        rejected_count,
        sample,
    )


def extract_inboxes(
    spark: SparkSession,
    root: str,
    areas: BoxIndex,
    output_dir: str,
    rules: ChangeLogConfig = ChangeLogConfig(),
) -> DataFrame:
    """Run a strict extract on each directory in ``root``, writing to ``<output_dir>/<inbox>``, and return the outcomes.

    An invalid file fails only the run for its own inbox.
    """
    root_path = HadoopPath(spark, root)
    outcomes = []
    for inbox in root_path.names():
        change_files = ChangeFolder(spark, root_path / inbox).read()
        try:
            run = run_extract(
                change_files, areas, f"{output_dir}/{inbox}", rules, strict=True
            )
            outcomes.append((inbox, run.file_count, True, run.row_count, None))
        except RejectedFileError as error:
            logger.error("Inbox %s: %s", inbox, error)
            outcomes.append(
                (inbox, error.file_count, False, 0, f"{inbox}/{error.file_path}")
            )
    return literal_dataframe(spark, outcomes, OUTCOME_SCHEMA)


def extract_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all archived change files in debug mode, and return the row count and a sample row."""
    archive = MapArchive(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "extracts")
    run = run_extract(
        archive.change_texts(),
        archive.shapefile_areas,
        output_dir,
        archive.rules,
        debug=True,
    )
    sample_values = (
        run.sample[name] if run.sample else None
        for name in ("nodeId", "version", "datatype", "nodeType", "plz")
    )
    return literal_dataframe(
        spark, [(run.row_count, *sample_values)], RUN_REPORT_SCHEMA
    )


def _unused_dataset_name(*directories: HadoopPath) -> str:
    names = (
        f"extracts{epoch_ms}.parquet" for epoch_ms in count(time.time_ns() // 1_000_000)
    )
    return next(
        name
        for name in names
        if not any((directory / name).exists() for directory in directories)
    )
