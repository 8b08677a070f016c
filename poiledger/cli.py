"""The command line: ``python -m poiledger <command> ...``. A command's docstring is its help text."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from poiledger.archive import MapArchive
from poiledger.catalog import REPORTS
from poiledger.config import ConfigError, ExtractConfig
from poiledger.operators.areas import InvalidAreasError
from poiledger.plans.area_tables import load_area_table, load_shapes
from poiledger.plans.backfill import ChangeLogBackfill
from poiledger.plans.compaction import CompactedLog, NotALogError
from poiledger.plans.extract import RejectedFileError, extract_inboxes, run_extract
from poiledger.plans.inbox import Inbox
from poiledger.plans.quarantine import run_with_quarantine
from poiledger.plans.snapshots import NodeSnapshot
from poiledger.reports.feed import file_manifest
from poiledger.session import build_session
from poiledger.sinks.datasets import publish
from poiledger.sources.change_folder import ChangeFolder
from poiledger.sources.tables import SCHEMAS
from poiledger.streaming.batches import read_edit_stream
from poiledger.streaming.edit_jobs import (
    ChangesetSessions,
    HourlyCounts,
    ShortLivedPois,
    UniqueChanges,
)
from poiledger.streaming.file_jobs import ExtractStream, PoiUpserts

logger = logging.getLogger("poiledger")

# Faults of the input or of a path, which get one line instead of a stack trace.
INPUT_ERRORS = (
    RejectedFileError,
    InvalidAreasError,
    NotALogError,
    FileNotFoundError,
    FileExistsError,
)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit status. Bad settings end it before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if refused := [name for name in options.refuses if getattr(options.config, name)]:
        parser.error(
            f"{options.run.__name__} cannot honour these settings: {', '.join(refused)}"
        )
    try:
        return options.run(spark or build_session(), options) or 0
    except INPUT_ERRORS as error:
        logger.error("%s: %s", type(error).__name__, error)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        logger.error("No such path: %s", error.getMessageParameters()["path"])
    return 1


def extract(spark: SparkSession, options: Namespace) -> None:
    """Write the POI changes of some change files as a new dataset."""
    config = options.config
    areas = config.load_areas(spark)
    modes = {"strict": config.strict, "debug": config.debug}
    if config.archive_dir:
        run = Inbox(spark, config.input, config.output_dir, config.archive_dir).drain(
            areas, config.rules(), **modes
        )
    else:
        run = run_extract(
            ChangeFolder(spark, config.input).read(),
            areas,
            config.output_dir,
            config.rules(),
            **modes,
        )
    logger.info("%s", f"Wrote {run.dataset}" if run else "The inbox is empty")


def inboxes(spark: SparkSession, options: Namespace) -> int:
    """Extract each folder in the input by itself, all or nothing; the status is 1 if any fails."""
    config = options.config
    outcomes = extract_inboxes(
        spark, config.input, config.load_areas(spark), config.output_dir, config.rules()
    )
    _write_or_show(outcomes, options.output)
    return 0 if outcomes.where("NOT succeeded").isEmpty() else 1


def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Extract node by node into a new folder, setting the bad nodes aside."""
    config = options.config
    delivery = ChangeFolder(spark, config.input).read()
    run_with_quarantine(
        delivery, config.load_areas(spark), config.output_dir, config.rules()
    )
    logger.info("Wrote %s", config.output_dir)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Follow an inbox and keep one growing log."""
    config = options.config
    job_type = PoiUpserts if options.current_pois else ExtractStream
    modes = {
        "archive_dir": config.archive_dir,
        "strict": config.strict,
        "debug": config.debug,
    }
    job = job_type(
        spark,
        config.input,
        config.output_dir,
        config.load_areas(spark),
        config.rules(),
        **modes,
    )
    job.run(options.poll)


def follow(spark: SparkSession, options: Namespace) -> None:
    """Run a stateful job on Parquet files of edits as they arrive."""
    archive = MapArchive(spark, options.data_dir)
    output_dir = options.output_dir
    match options.job:
        case "unique-changes":
            job = UniqueChanges(spark, output_dir, archive.areas, archive.amenities)
        case "hourly-counts":
            job = HourlyCounts(spark, output_dir, archive.areas, archive.amenities)
        case "sessions":
            job = ChangesetSessions(spark, output_dir)
        case _:
            job = ShortLivedPois(spark, output_dir, archive.amenities)
    job.start(
        read_edit_stream(spark, options.feed), options.interval
    ).awaitTermination()


def compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the datasets of separate runs into one table."""
    merged = CompactedLog(spark, options.table).merge_all(options.output_dir)
    logger.info("Merged %d new datasets into %s", len(merged), options.table)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the log from the archive of edits."""
    archive = MapArchive(spark, options.data_dir)
    ChangeLogBackfill(spark, options.output_dir, archive.areas, archive.rules).run(
        archive.table("node_changes"), options.day
    )
    logger.info("Wrote %s", options.output_dir)


def snapshot(spark: SparkSession, options: Namespace) -> None:
    """Start a table of live nodes, or merge a batch of edits into it."""
    nodes = NodeSnapshot(spark, options.table)
    if options.load:
        nodes.load(spark.read.schema(SCHEMAS["base_nodes"]).parquet(options.load))
    else:
        changes, label = options.merge
        nodes.merge(spark.read.schema(SCHEMAS["node_changes"]).parquet(changes), label)
    logger.info("Wrote %s", options.table)


def areas(spark: SparkSession, options: Namespace) -> None:
    """Turn a postcode shapefile into a table of checked boxes."""
    load_area_table(spark, options.shapefile, options.output)
    logger.info("Wrote %s", options.output)


def shapes(spark: SparkSession, options: Namespace) -> None:
    """Store the full geometry of a folder of shapefiles."""
    load_shapes(spark, options.folder, options.output)
    logger.info("Wrote %s", options.output)


def manifest(spark: SparkSession, options: Namespace) -> None:
    """List the files of an inbox with their checksums, and show which came twice."""
    _write_or_show(file_manifest(spark, options.input), options.output)


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a report on the archive's tables."""
    _write_or_show(REPORTS[options.name](spark, options.data_dir), options.output)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        publish(rows, output)
        logger.info("Wrote %s", output)
    else:
        rows.show(truncate=40)


def _config_file(path: str) -> ExtractConfig:
    try:
        return ExtractConfig.from_file(path)
    except ConfigError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


_SHARED_ARGUMENTS = {
    "config": {"type": _config_file, "help": "a TOML file with the settings"},
    "data_dir": {"help": "the folder with the archive's tables"},
    "--interval": {
        "help": "such as '1 minute'; without it, stop when all that has arrived is done"
    },
    "--output": {
        "help": "a new Parquet dataset for the result; without it, show its first rows"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="poiledger", description="Track shops and amenities in map change files."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[SparkSession, Namespace], int | None], *shared: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=_get_doc_summary(run), description=_get_doc_summary(run)
        )
        command.set_defaults(run=run, refuses=())
        for name in shared:
            command.add_argument(name, **_SHARED_ARGUMENTS[name])
        return command

    add(extract, "config")
    add(inboxes, "config", "--output").set_defaults(refuses=("archive_dir", "debug"))
    add(quarantine, "config").set_defaults(refuses=("archive_dir", "strict", "debug"))

    command = add(stream, "config")
    command.add_argument(
        "--poll",
        type=float,
        metavar="SECONDS",
        help="look again after each such pause, for ever",
    )
    command.add_argument(
        "--current-pois",
        action="store_true",
        help="keep a table of the current POIs instead",
    )

    command = add(follow, "--interval")
    command.add_argument(
        "job", choices=("unique-changes", "hourly-counts", "sessions", "short-lived")
    )
    command.add_argument("feed", help="the folder in which the edits arrive")
    command.add_argument(
        "data_dir", help="the folder with the postcode areas and the amenity list"
    )
    command.add_argument(
        "output_dir", help="the folder for the job's tables, progress and state"
    )

    command = add(compact)
    command.add_argument("output_dir", help="the folder that the runs wrote to")
    command.add_argument("table", help="the table to merge them into")

    command = add(backfill, "data_dir")
    command.add_argument(
        "output_dir", help="the folder for the log and the edits without a position"
    )
    command.add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        default=[],
        help="only this day",
    )

    command = add(snapshot)
    command.add_argument("table", help="the table of live nodes")
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--load", metavar="NODES", help="Parquet with the nodes to start from"
    )
    source.add_argument(
        "--merge",
        nargs=2,
        metavar=("EDITS", "LABEL"),
        help="Parquet with edits, and a name for them",
    )

    command = add(areas)
    command.add_argument("shapefile", help="the .shp file")
    command.add_argument("output", help="a new Parquet dataset")

    command = add(shapes)
    command.add_argument("folder", help="the folder with the shapefiles")
    command.add_argument("output", help="a new Parquet dataset")

    command = add(manifest, "--output")
    command.add_argument("input", help="a folder of change files, or a wildcard")

    command = add(report, "--output")
    command.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of the reports below"
    )
    command.add_argument("data_dir", **_SHARED_ARGUMENTS["data_dir"])
    command.epilog = "reports:\n" + "\n".join(
        f"  {name}\n      {_get_doc_summary(each)}" for name, each in REPORTS.items()
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    return parser
