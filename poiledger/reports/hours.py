"""Reports on POI opening hours."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo, available_timezones

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.functions.almanac import MINUTES_PER_DEGREE
from poiledger.functions.opening_rules import MAX_OFFSET_DAYS
from poiledger.functions.tags import category, tag
from poiledger.functions.weekly_hours import DAY_MINUTES, weekly_minutes
from poiledger.operators.box_join import BoxIndex
from poiledger.operators.opening_hours import with_open_state
from poiledger.workspace import prepare_lookup_table

# Upper bound on the difference between civil time and local solar time in any time zone.
MAX_MINUTES_FROM_SUN = 240


def weekly_opening_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minutes open per week for each POI with opening hours; null unless they use the simple weekly syntax.

    See :func:`weekly_minutes` for that syntax. :func:`open_at_instant` supports the full syntax.
    """
    pois = (
        MapArchive(spark, data_dir)
        .base_pois("node_id", tag("opening_hours").alias("text"))
        .dropna()
    )
    # Many POIs share the same few opening hours strings, so evaluate each distinct value only once.
    minutes_lookup = (
        pois.select("text")
        .distinct()
        .withColumn("weekly_minutes", weekly_minutes(F.col("text")))
    )
    return pois.join(prepare_lookup_table(minutes_lookup), "text").drop("text")


def open_at_instant(
    spark: SparkSession,
    data_dir: str,
    at: datetime = datetime(2024, 11, 30, 11, 30, tzinfo=UTC),
) -> DataFrame:
    """Determine whether each POI is open at the instant ``at``; ``is_open`` is null if this is unknown.

    The first ``calendar_areas`` box containing a POI determines its ``time_zone`` and holidays. Without a valid time
    zone, ``local_time`` is null and a definite result requires all UTC offsets plausible for the longitude to agree.
    Holidays of a given type are known only if the calendar lists at least one that year; otherwise a definite
    result must hold whether or not it is a holiday.
    """
    if at.tzinfo is None:
        raise ValueError("at needs a time zone")
    archive, at = MapArchive(spark, data_dir), at.astimezone(UTC)
    minute = timedelta(minutes=1)
    offsets = {
        zone: at.astimezone(ZoneInfo(zone)).utcoffset() // minute
        for zone in available_timezones()
    }
    zones = spark.createDataFrame(
        pa.table({"time_zone": list(offsets), "utc_offset": list(offsets.values())})
    )
    areas = archive.table("calendar_areas")
    calendars = (
        areas.selectExpr("ordinal AS box_ordinal", "time_zone", "calendar_id")
        .join(zones, "time_zone", "left")
        .join(
            _holidays_around(archive.table("calendar_holidays"), at.date()),
            "calendar_id",
            "left",
        )
    )

    def is_near_solar_time(offset: Column) -> Column:
        solar_time_diff = (
            F.pmod(
                offset - F.col("lon") * MINUTES_PER_DEGREE + DAY_MINUTES / 2,
                DAY_MINUTES,
            )
            - DAY_MINUTES / 2
        )
        return F.abs(solar_time_diff) <= MAX_MINUTES_FROM_SUN

    pois = archive.base_pois(
        "node_id",
        "lon",
        "lat",
        category().alias("category"),
        tag("opening_hours").alias("opening_hours"),
    )
    candidate_offsets = F.filter(
        F.lit(sorted(set(offsets.values()))), is_near_solar_time
    )
    enriched_pois = (
        BoxIndex(areas.withColumn("plz", F.lit("")))
        .first_match(pois)
        .join(prepare_lookup_table(calendars), "box_ordinal", "left")
        .withColumn("utc_time", F.expr(f"TIMESTAMP_NTZ '{at:%Y-%m-%d %H:%M:%S}'"))
        .withColumn(
            "utc_offsets",
            F.when(F.col("utc_offset").isNull(), candidate_offsets).otherwise(
                F.array("utc_offset")
            ),
        )
    )
    return with_open_state(enriched_pois).selectExpr(
        "node_id",
        "category",
        "opening_hours",
        "if(utc_offset IS NULL, NULL, time_zone) AS time_zone",
        "string(timestampadd(MINUTE, utc_offset, utc_time)) AS local_time",
        "state",
        "CASE state WHEN 'open' THEN true WHEN 'closed' THEN false END AS is_open",
    )


def _holidays_around(holidays: DataFrame, day: date) -> DataFrame:
    """Collect each calendar's holidays that a rule for ``day`` can reference; null for a type with none that year."""
    in_date_range = f"abs(datediff(holiday, DATE '{day}')) <= {MAX_OFFSET_DAYS + 2}"

    def collect_holidays(kind: str) -> Column:
        holiday_dates = F.expr(
            f"collect_set(holiday) FILTER (WHERE kind = '{kind}' AND {in_date_range})"
        )
        return F.when(
            F.expr(f"any(kind = '{kind}' AND year(holiday) = {day.year})"),
            holiday_dates,
        )

    return holidays.groupBy("calendar_id").agg(
        collect_holidays("PH").alias("public_holidays"),
        collect_holidays("SH").alias("school_holidays"),
    )
