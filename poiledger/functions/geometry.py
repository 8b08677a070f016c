"""Bounding box, distance and map tile expressions. Points are two doubles in WGS84 degrees (x = lon, y = lat)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
BOUNDS = ("xmin", "ymin", "xmax", "ymax")


def envelope(rings: str | Column) -> dict[str, Column]:
    """Return the bounds of all polygon rings as columns keyed by name. Bounds are null if there are no vertices."""
    vertices = F.flatten(rings)
    lon, lat = vertices["lon"], vertices["lat"]
    return dict(
        zip(
            BOUNDS,
            (F.array_min(lon), F.array_min(lat), F.array_max(lon), F.array_max(lat)),
        )
    )


def ring_edges(rings: str | Column) -> Column:
    """Return the ``start`` and ``end`` vertices of every edge, including each ring's closing edge."""

    def build_edges(ring: Column) -> Column:
        next_vertices = F.transform(
            ring, lambda _, index: ring[(index + 1) % F.array_size(ring)]
        )
        return F.zip_with(
            ring,
            next_vertices,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return F.flatten(F.transform(rings, build_edges))


def is_valid_box() -> Column:
    """Whether the row's bounding box is valid, with no inverted or null bounds."""
    return F.expr("xmin <= xmax AND ymin <= ymax")


def box_contains(box: Column, lon: Column, lat: Column) -> Column:
    """Whether a bounding box struct contains the point, boundary included."""
    return lon.between(box["xmin"], box["xmax"]) & lat.between(box["ymin"], box["ymax"])


def intersects_window(xmin: float, ymin: float, xmax: float, ymax: float) -> Column:
    """Whether the row's bounding box intersects the query window, boundary included."""
    return (
        (F.col("xmin") <= xmax)
        & (F.col("xmax") >= xmin)
        & (F.col("ymin") <= ymax)
        & (F.col("ymax") >= ymin)
    )


def great_circle_m(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Return the haversine distance in metres between the points in the named columns."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return F.expr(f"asin(sqrt(if({haversine} > 1, 1, {haversine})))") * (
        2 * EARTH_RADIUS_M
    )


def cartesian_coordinates() -> dict[str, Column]:
    """Convert ``lon`` and ``lat`` to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z`` in metres.

    Euclidean distance in this space gives the same ordering as great-circle distance, with no
    special handling needed at the antimeridian or the poles.
    """
    return {
        "x": F.expr("cos(radians(lat)) * cos(radians(lon))") * EARTH_RADIUS_M,
        "y": F.expr("cos(radians(lat)) * sin(radians(lon))") * EARTH_RADIUS_M,
        "z": F.expr("sin(radians(lat))") * EARTH_RADIUS_M,
    }


def chord_m(arc_m: float) -> float:
    """Convert the great-circle distance ``arc_m`` to a chord length in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def mercator_tile(zoom: int) -> dict[str, Column]:
    """Return the Web Mercator ``tile_x`` and ``tile_y`` for ``lon`` and ``lat``, which must not be null."""
    tiles_per_axis = 2**zoom
    normalized_coords = {
        "tile_x": "(lon + 180) / 360",
        # Web Mercator ends near 85 degrees; clamp the latitude to keep the tangent finite at the poles.
        "tile_y": "(1 - asinh(tan(radians(greatest(-89, least(89, lat))))) / pi()) / 2",
    }
    return {
        name: F.expr(
            f"int(greatest(0, least({tiles_per_axis - 1}, floor({tiles_per_axis} * {coord}))))"
        )
        for name, coord in normalized_coords.items()
    }
