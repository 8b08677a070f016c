"""Single-writer Parquet tables that commit each change as a new numbered version directory.

Versions are immutable, so an interrupted write leaves the previous state readable.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from poiledger.filesystem import HadoopPath
from poiledger.sinks.datasets import publishing
from poiledger.sources.tables import empty_dataframe

VERSION_NAME_PATTERN = re.compile(r"(\d{9})-(fresh|full|delta)-([\w.-]+)")
MAX_DELTAS = 256


class Version(NamedTuple):
    number: int
    #: ``fresh`` overwrites the table, ``full`` is a snapshot after a merge, and ``delta`` holds a single batch.
    kind: str
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:09d}-{self.kind}-{self.label}"


class VersionedTable:
    """A table that is fully replaced on each write."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.folder = HadoopPath(spark, path)
        self.schema = schema

    def read(self) -> DataFrame:
        return self._scan(_active_versions(self._versions()))

    def replace(self, df: DataFrame, label: str = "replace") -> None:
        self._publish(df, "fresh", label, self._versions())

    def superseded(self) -> list[str]:
        """List the version directories that new readers no longer need, for the retention job to remove."""
        versions = self._versions()
        return [
            f"{self.folder}/{version.name}"
            for version in versions[: -len(_active_versions(versions))]
        ]

    def _versions(self) -> list[Version]:
        matches = filter(None, map(VERSION_NAME_PATTERN.fullmatch, self.folder.names()))
        return [Version(int(match[1]), match[2], match[3]) for match in matches]

    def _scan(self, versions: list[Version]) -> DataFrame:
        spark = self.folder.spark
        if not versions:
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *(f"{self.folder}/{version.name}" for version in versions)
        )

    def _publish(
        self, df: DataFrame, kind: str, label: str, versions: list[Version]
    ) -> None:
        version = Version(versions[-1].number + 1 if versions else 0, kind, label)
        if not VERSION_NAME_PATTERN.fullmatch(version.name):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        with publishing(self.folder / version.name) as staging:
            df.write.parquet(staging.path)


class MergeTable(VersionedTable):
    """A merge-on-read table that is updated in batches.

    ``merge_fn`` reduces rows with the table's schema to one per key, and must give the same result on
    partially merged input. Each batch is stored as a delta and merged at read time. The table is compacted
    once the deltas reach half its size, so the amortized cost of a merge is proportional to the batch size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self.fold = merge_fn

    def read(self) -> DataFrame:
        active_versions = _active_versions(self._versions())
        return (
            self.fold(self._scan(active_versions))
            if len(active_versions) > 1
            else self._scan(active_versions)
        )

    def merge(self, df: DataFrame, label: str) -> None:
        """Merge a batch, unless one with this label was merged since the table was last replaced."""
        versions = self._versions()
        if any(
            version.label == label for version in _versions_from_last(versions, "fresh")
        ):
            return
        active_versions = _active_versions(versions)
        if not active_versions:
            self._publish(self.fold(df), "full", label, versions)
        elif self._rewrite_is_due(active_versions):
            self._publish(
                self.fold(self._scan(active_versions).unionByName(df)),
                "full",
                label,
                versions,
            )
        else:
            self._publish(self.fold(df), "delta", label, versions)

    def _rewrite_is_due(self, active_versions: list[Version]) -> bool:
        snapshot_size, *delta_sizes = (
            (self.folder / version.name).size() for version in active_versions
        )
        return 2 * sum(delta_sizes) >= snapshot_size or len(delta_sizes) >= MAX_DELTAS


def _active_versions(versions: list[Version]) -> list[Version]:
    """Return the latest snapshot and all subsequent deltas."""
    return _versions_from_last(versions, "fresh", "full")


def _versions_from_last(versions: list[Version], *kinds: str) -> list[Version]:
    return versions[
        max(
            (index for index, version in enumerate(versions) if version.kind in kinds),
            default=0,
        ) :
    ]
