"""Greedy maximum coverage: select the locations that cover the most demand within a radius."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from poiledger.functions.geometry import chord_m
from poiledger.operators.cell_tree import MAX_LEAF_ITEMS
from poiledger.operators.proximity import (
    RadiusSearch,
    build_probes,
    build_radius_tree,
    search_within_radius,
)
from poiledger.sources.tables import literal_dataframe
from poiledger.workspace import checkpoint_dataframe, checkpoint_with_metrics

PICK_SCHEMA = "pick_no int, node_id bigint, newly_served bigint, still_unserved bigint"


def greedy_cover(
    demand: DataFrame,
    candidates: DataFrame,
    radius_m: float,
    max_picks: int,
    leaf_items: int = MAX_LEAF_ITEMS,
) -> DataFrame:
    """Select up to ``max_picks`` candidates, each time choosing the one that covers the most uncovered demand.

    ``demand`` holds sites with a ``weight``, and ``candidates`` has ``node_id``, ``lon`` and ``lat``.
    Returns ``pick_no``, ``node_id``, ``newly_served`` and ``still_unserved``. Ties are broken by
    lowest id. Marginal gains are computed once up front. Each iteration selects a batch of top
    candidates that share no demand, then recomputes gains only near that batch.
    """
    search_radius = chord_m(radius_m)
    demand, metrics = checkpoint_with_metrics(demand, total="coalesce(sum(weight), 0)")
    locations = candidates.groupBy("lon", "lat").agg(F.min("node_id").alias("node_id"))
    search = search_within_radius(
        build_probes(locations, radius_m),
        build_radius_tree(demand, radius_m, leaf_items=leaf_items),
    )
    search = search._replace(ends=checkpoint_dataframe(search.ends))
    gains = checkpoint_dataframe(_coverage_gains(search))
    # Two candidates can share demand only if they are within twice the search radius of each other.
    conflict_distance = 2.001 * search_radius

    selected = []
    result_rows = []
    uncovered_demand = metrics["total"]
    while batch := _take_until_conflict(
        gains.orderBy(F.desc("gain"), "node_id").take(max_picks - len(selected)),
        conflict_distance,
    ):
        for candidate in batch:
            selected.append(candidate)
            uncovered_demand -= candidate.gain
            result_rows.append(
                (len(selected), candidate.node_id, candidate.gain, uncovered_demand)
            )
        if len(selected) == max_picks:
            break
        is_affected = _distance_to_nearest(batch) <= conflict_distance
        is_uncovered_nearby = (
            _distance_to_nearest(batch, "min")
            <= conflict_distance + 1.001 * search_radius
        ) & (_distance_to_nearest(selected, "min") > search_radius)
        updated_gains = _coverage_gains(
            search._replace(ends=search.ends.where(is_affected)), is_uncovered_nearby
        )
        gains = checkpoint_dataframe(
            gains.where(~is_affected).unionByName(updated_gains)
        )
    return literal_dataframe(demand.sparkSession, result_rows, PICK_SCHEMA)


def _take_until_conflict(
    ranked: Sequence[Row], conflict_distance: float
) -> Sequence[Row]:
    """Return the candidates before the first one within ``conflict_distance`` of a higher-ranked one."""
    points = [(row.x, row.y, row.z) for row in ranked]
    for index, point in enumerate(points):
        if any(
            math.dist(point, previous) <= conflict_distance
            for previous in points[:index]
        ):
            return ranked[:index]
    return ranked


def _coverage_gains(
    search: RadiusSearch, item_filter: Column | None = None
) -> DataFrame:
    totals = search.partial_totals(["weight"], only=item_filter)
    return totals.groupBy("node_id", "x", "y", "z").agg(F.sum("weight").alias("gain"))


def _distance_to_nearest(points: Sequence[Row], suffix: str = "") -> Column:
    """Return the Euclidean distance from the row's position to the nearest of ``points``."""
    points_sql = ", ".join(
        f"named_struct('x', {point.x!r}D, 'y', {point.y!r}D, 'z', {point.z!r}D)"
        for point in points
    )
    squared_distance_sql = " + ".join(
        f"({axis}{suffix} - p.{axis}) * ({axis}{suffix} - p.{axis})" for axis in "xyz"
    )
    return F.expr(
        f"array_min(transform(array({points_sql}), p -> sqrt({squared_distance_sql})))"
    )
