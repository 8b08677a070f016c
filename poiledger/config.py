"""Extract job configuration, loaded from a TOML file."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields
from pathlib import Path
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from poiledger.filesystem import to_arrow_uri
from poiledger.functions.tags import DEFAULT_AMENITIES
from poiledger.operators.areas import HOME_COUNTRY, build_postcode_index, scan_areas
from poiledger.operators.box_join import BoxIndex
from poiledger.operators.change_log import ChangeLogConfig


class ConfigError(ValueError):
    """Raised when the configuration is invalid or cannot be read."""


@dataclass(frozen=True)
class ExtractConfig:
    """Extract settings, one field per TOML key. Validated on construction, before any data is read."""

    #: Directory of change files, or a glob pattern.
    input: str = ""
    #: Output directory for per-run datasets or a streaming job's tables.
    output_dir: str = ""
    #: A ``.shp`` file, or a Parquet table of polygons or bounding boxes.
    areas: str = ""
    #: SQL predicate that filters areas on ``plz``, ``town``, ``residents`` and the bounds.
    area_filter: str = ""
    #: Directory that processed files are moved to. If unset, they stay in place.
    archive_dir: str = ""
    amenities: tuple[str, ...] = DEFAULT_AMENITIES
    timezone: str = "UTC"
    country: str = HOME_COUNTRY
    #: Fail the run on an invalid file instead of reporting and skipping it.
    strict: bool = False
    #: Log the output row count and a sample row.
    debug: bool = False

    def __post_init__(self) -> None:
        for field in fields(self):
            if not isinstance(getattr(self, field.name), type(field.default)):
                raise ConfigError(
                    f"{field.name} has the wrong type: {getattr(self, field.name)!r}"
                )
        for name in ("input", "output_dir", "areas"):
            if not getattr(self, name).strip():
                raise ConfigError(f"{name} is not set")
        if not self.amenities or not all(
            isinstance(value, str) for value in self.amenities
        ):
            raise ConfigError("amenities must list at least one value, and only text")
        try:
            self.rules()
        except ValueError as error:
            raise ConfigError(str(error)) from error

    @classmethod
    def from_file(cls, path: str | Path) -> ExtractConfig:
        """Read a local file, or one named by a URI such as ``s3a://bucket/extract.toml``."""
        uri = (
            to_arrow_uri(str(path))
            if urlsplit(str(path)).scheme
            else Path(path).absolute().as_uri()
        )
        try:
            filesystem, file_path = fs.FileSystem.from_uri(uri)
            with filesystem.open_input_file(file_path) as file:
                values = tomllib.load(file)
        except (OSError, ValueError) as error:
            raise ConfigError(f"Cannot read {path}: {error}") from error
        if unknown_keys := values.keys() - {field.name for field in fields(cls)}:
            raise ConfigError(f"Unknown settings: {', '.join(sorted(unknown_keys))}")
        return cls(
            **{
                key: tuple(value) if isinstance(value, list) else value
                for key, value in values.items()
            }
        )

    def rules(self) -> ChangeLogConfig:
        return ChangeLogConfig(self.amenities, self.timezone, self.country)

    def load_areas(self, spark: SparkSession) -> BoxIndex:
        return build_postcode_index(
            scan_areas(spark, self.areas).where(self.area_filter or "true")
        )
