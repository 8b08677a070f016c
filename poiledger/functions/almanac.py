"""Easter dates and solar event times for evaluating opening hours."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SUN_EVENTS = ("dawn", "sunrise", "sunset", "dusk")
# Elevation of the sun's centre in degrees at dawn/dusk and at sunrise/sunset, respectively.
TWILIGHT_ELEVATION_DEG = -6.0
HORIZON_ELEVATION_DEG = -0.833
AXIAL_TILT = 23.45
MINUTES_PER_DEGREE = 4


def easter_sunday(year: Column) -> Column:
    """Return the date of Easter Sunday, using a form of Gauss's algorithm valid from 1900 to 2099."""
    moon_offset = (19 * (year % 19) + 24) % 30
    full_moon = F.date_add(
        F.make_date(year, F.lit(3), F.lit(21)),
        moon_offset - (moon_offset >= 28).cast("int"),
    )
    return F.next_day(full_moon, "Sun")


def sun_event_minute(event: Column, day: Column, lon: Column, lat: Column) -> Column:
    """Return the minutes from UTC midnight on ``day`` to one of ``SUN_EVENTS``, accurate to a few minutes.

    Events are clamped to solar noon during polar night, and to twelve hours before or after it during polar day.
    """
    day_angle = (F.dayofyear(day) - 81) * (2 * math.pi / 365)
    equation_of_time = (
        9.87 * F.sin(2 * day_angle) - 7.53 * F.cos(day_angle) - 1.5 * F.sin(day_angle)
    )
    solar_noon = 720 - MINUTES_PER_DEGREE * lon - equation_of_time

    elevation = F.radians(
        F.when(event.isin("dawn", "dusk"), TWILIGHT_ELEVATION_DEG).otherwise(
            HORIZON_ELEVATION_DEG
        )
    )
    declination = F.radians(AXIAL_TILT * F.sin(day_angle))
    latitude = F.radians(lat)
    cos_hour_angle = (F.sin(elevation) - F.sin(latitude) * F.sin(declination)) / (
        F.cos(latitude) * F.cos(declination)
    )
    minutes_from_noon = MINUTES_PER_DEGREE * F.degrees(
        F.acos(F.greatest(F.lit(-1), F.least(F.lit(1), cos_hour_angle)))
    )
    return (
        solar_noon
        + F.when(event.isin("dawn", "sunrise"), -1).otherwise(1) * minutes_from_noon
    ).cast("int")
