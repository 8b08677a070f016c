"""Archiving of change files after their rows are committed. Files are never deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiledger.filesystem import HadoopPath
from poiledger.operators.validation import OK
from poiledger.sources.change_folder import ChangeFolder

ARCHIVED_PATH_PATTERN = r"(?s)\A(?:consumed/[^/]+|rejected/[^/]+/([^/]+))/(.*)"


def require_outside_inbox(folder: HadoopPath, inbox: ChangeFolder) -> HadoopPath:
    """Return ``folder``, or raise if it is inside the inbox, where output would be re-ingested."""
    if f"{folder}/".startswith(f"{inbox.root}/"):
        raise ValueError(f"{folder} must lie outside the inbox {inbox.root}")
    return folder


class FileArchive:
    """Stores files unmodified at ``consumed/<run>/<file_path>`` or ``rejected/<run>/<verdict>/<file_path>``."""

    def __init__(self, inbox: ChangeFolder, path: str):
        self.inbox = inbox
        self.folder = require_outside_inbox(HadoopPath(inbox.spark, path), inbox)

    def shelve(self, files: DataFrame) -> None:
        """Move each ``file_path`` from the inbox to the archive by its ``run`` and ``verdict``. Safe to retry."""
        archive_prefix = F.expr(
            f"if(verdict = '{OK}', 'consumed/' || run, 'rejected/' || run || '/' || verdict)"
        )
        self.inbox.move(
            files.select(
                "file_path",
                F.concat_ws("/", archive_prefix, "file_path").alias("target"),
            ),
            self.folder,
        )

    def contents(self) -> DataFrame:
        """List the ``file_path``, ``verdict`` and ``size`` of each file actually present in the archive."""
        self.folder.create()
        archived_files = (
            ChangeFolder(self.inbox.spark, self.folder)
            .list()
            .files.where(F.col("file_path").rlike(ARCHIVED_PATH_PATTERN))
        )
        verdict, path = (
            F.regexp_extract("file_path", ARCHIVED_PATH_PATTERN, group)
            for group in (1, 2)
        )
        verdict = F.when(verdict == "", OK).otherwise(verdict)
        return archived_files.select(
            path.alias("file_path"), verdict.alias("verdict"), "size"
        )
