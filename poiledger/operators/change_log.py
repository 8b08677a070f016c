"""Build the POI change log: one flat row per shop or amenity edit, enriched with its postcode."""

from __future__ import annotations

from dataclasses import dataclass
from zoneinfo import available_timezones

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiledger.functions.dates import local_day
from poiledger.functions.tags import (
    DEFAULT_AMENITIES,
    category,
    is_wheelchair_accessible,
    preferred_name,
    tag,
)
from poiledger.operators.areas import HOME_COUNTRY, overwrite_postcodes
from poiledger.operators.box_join import BoxIndex

# Downstream consumers depend on these column names and their order.
LOG_SCHEMA = (
    "streetName string, city string, country string, openingHours string, name string, operator string,"
    " datatype string, nodeType string, plz string, dateAsString string, nodeId bigint, changeSetId bigint,"
    " version bigint, lon double, lat double, timestamp timestamp, wheelchair boolean"
)
LOG_COLUMNS = [field.split()[0] for field in LOG_SCHEMA.split(",")]
DAY_COLUMN = "dateAsString"


@dataclass(frozen=True)
class ChangeLogConfig:
    """Filtering and output settings for the change log."""

    #: Amenity values that qualify a node as a POI. Shops always qualify.
    amenities: tuple[str, ...] = DEFAULT_AMENITIES
    #: Time zone used to derive ``dateAsString``.
    timezone: str = "UTC"
    #: Country of the postcode areas.
    country: str = HOME_COUNTRY

    def __post_init__(self) -> None:
        if self.timezone != "UTC" and self.timezone not in available_timezones():
            raise ValueError(f"Unknown time zone {self.timezone!r}")


def build_log_rows(
    poi_edits: DataFrame, areas: BoxIndex, config: ChangeLogConfig, *extra_cols: str
) -> DataFrame:
    """Return one log row per row of ``poi_edits``, with ``extra_cols`` appended. Does not deduplicate."""
    log_rows = poi_edits.select(
        tag("addr:street").alias("streetName"),
        tag("addr:city").alias("city"),
        tag("addr:country").alias("country"),
        tag("opening_hours").alias("openingHours"),
        preferred_name().alias("name"),
        tag("operator").alias("operator"),
        "datatype",
        category().alias("nodeType"),
        tag("addr:postcode").alias("plz"),
        local_day("edited_at", config.timezone).cast("string").alias(DAY_COLUMN),
        F.col("node_id").alias("nodeId"),
        F.col("changeset_id").alias("changeSetId"),
        F.col("node_version").alias("version"),
        "lon",
        "lat",
        F.col("edited_at").alias("timestamp"),
        is_wheelchair_accessible().alias("wheelchair"),
        *extra_cols,
    )
    return overwrite_postcodes(log_rows, areas, config.country)
