"""Column expressions for node tags, stored as an ``array<struct<k, v>>`` in source order.

Tags are matched exactly, without trimming or case folding. Empty values count as present, and duplicate
keys resolve to the last value. All functions read the ``tags`` column by default.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default amenity values that classify a node as a POI; callers can supply their own.
DEFAULT_AMENITIES = (
    "bank",
    "atm",
    "bar",
    "cafe",
    "fast_food",
    "food_court",
    "pub",
    "restaurant",
    "college",
    "library",
    "school",
    "university",
    "clinic",
    "hospital",
    "pharmacy",
    "arts_center",
    "cinema",
    "theatre",
    "coworking_space",
    "market_place",
    "post_office",
)
CASH_POINT_AMENITIES = ("bank", "atm")


def tag(key: str | Column, tags: str | Column = "tags") -> Column:
    """Return the value of ``key``, or null if it is absent.

    Avoids maps and lambdas so that the expression stays within whole-stage code generation.
    """
    tags = _to_column(tags)
    return F.try_element_at(tags, _last_position(key, tags))["v"]


def deduplicate_tags(tags: str | Column = "tags") -> Column:
    """Deduplicate tags by key, keeping the last entry. Return an empty array for null input."""
    tags = _to_column(tags)
    has_unique_keys = F.array_size(F.array_distinct(tags["k"])) == F.array_size(tags)
    deduplicated = F.filter(
        tags, lambda entry, index: index + 1 == _last_position(entry["k"], tags)
    )
    return F.coalesce(F.when(has_unique_keys, tags).otherwise(deduplicated), F.array())


def complete_tags(tags: str | Column = "tags") -> Column:
    """Drop entries with a null key or value, which only occur in freshly parsed XML."""
    return F.filter(tags, lambda entry: entry["k"].isNotNull() & entry["v"].isNotNull())


def is_shop(tags: str | Column = "tags") -> Column:
    """Whether there is a ``shop`` tag of any value, even ``no``. Never null."""
    return F.array_contains(_to_column(tags)["k"], "shop").eqNullSafe(True)


def has_amenity(amenities: Collection[str], tags: str | Column = "tags") -> Column:
    """Whether the ``amenity`` tag is one of ``amenities``. Never null."""
    return tag("amenity", tags).isin(sorted(amenities)).eqNullSafe(True)


def is_poi(amenities: Collection[str], tags: str | Column = "tags") -> Column:
    """Whether the node is a point of interest: any shop, or one of ``amenities``. Never null."""
    return is_shop(tags) | has_amenity(amenities, tags)


def is_cash_point(tags: str | Column = "tags") -> Column:
    return has_amenity(CASH_POINT_AMENITIES, tags)


def category(tags: str | Column = "tags") -> Column:
    """Return the ``amenity`` value, falling back to ``shop``.

    Even non-POI amenities take precedence: a fuel station with a kiosk is categorized as ``fuel``.
    """
    return F.coalesce(tag("amenity", tags), tag("shop", tags))


def preferred_name(tags: str | Column = "tags") -> Column:
    """Return the English name, falling back to the local name."""
    return F.coalesce(tag("name:en", tags), tag("name", tags))


def is_wheelchair_accessible(tags: str | Column = "tags") -> Column:
    """Whether the ``wheelchair`` tag is exactly ``yes``. Never null."""
    return tag("wheelchair", tags).eqNullSafe("yes")


def _last_position(key: str | Column, tags: Column) -> Column:
    """Return the 1-based index of the last entry for ``key``, or the array size + 1 if it is absent."""
    return (F.array_size(tags) + 1 - F.array_position(F.reverse(tags["k"]), key)).cast(
        "int"
    )


def _to_column(tags: str | Column) -> Column:
    return F.col(tags) if isinstance(tags, str) else tags
