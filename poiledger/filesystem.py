"""Directory operations for readers and sinks on any configured Hadoop file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on the cluster's file system. Use ``directory / name`` to build a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(jvm_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> HadoopPath:
        return HadoopPath(self.spark, self._path.getParent().toString())

    @property
    def uri(self) -> str:
        """The path with special characters percent-encoded."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.create()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to its Arrow equivalent, since Python tasks access files through Arrow."""
    return re.sub(r"\As3[an]:", "s3:", uri)
