"""Tests for bounding-box joins, checked against a brute-force scan of all boxes."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from poiledger.operators.box_join import BoxIndex
from poiledger.operators.box_overlaps import find_earlier_overlaps
from poiledger.operators.nearest import nearest_boxes
from tests.support.brute_force import first_box, sorted_valid_boxes
from tests.support.frames import (
    BOX_SCHEMA,
    NODE_SCHEMA,
    assert_rows_equal,
    create_df,
    physical_plan,
)

# Multiples of 1/8 often coincide with each other and with grid cell boundaries.
COORDINATE = st.one_of(
    st.integers(-16, 16).map(lambda n: n / 8), st.floats(-90, 90), st.none()
)


def make_box_rows(bounds):
    return [(3 * i - 50, f"P{i % 7}", *box) for i, box in enumerate(bounds)]


def make_overlapping_boxes(order: str):
    """Generate a cluster of near-identical boxes, identical boxes and a few of widely varying sizes."""
    rng = random.Random(5)
    similar = [
        tuple(sign * rng.randint(0, 200) / 65_536 for sign in (-1, -1, 1, 1))
        for _ in range(260)
    ]
    identical = [(0.25, 0.0, 0.251, 0.001)] * 60
    mixed_sizes = [
        (-size, 0.003, size, 0.003 + size) for size in (0.0, 1e-6, 0.1, 0.5, 7.0)
    ]
    bounds = (
        similar
        + identical
        + mixed_sizes
        + [(1.0, 1.0, 0.0, 0.0), (None, 0.0, 1.0, 1.0)]
    )
    rng.shuffle(bounds)
    if order == "smallest first":
        bounds.sort(key=lambda box: box[2] - (box[0] or 0))
    return make_box_rows(bounds)


def make_points_around_overlap():
    rng = random.Random(6)
    near = [
        (rng.randint(-300, 300) / 65_536, rng.randint(-300, 300) / 65_536)
        for _ in range(400)
    ]
    far = [(rng.uniform(-0.4, 0.4), rng.uniform(-0.1, 0.1)) for _ in range(100)]
    return [
        (node_id, *position)
        for node_id, position in enumerate([*near, *far, (7.03, 3.5), (7.05, 0.25)])
    ]


def assert_first_matches(spark, boxes, points, **options):
    matched_df = BoxIndex(create_df(spark, boxes, BOX_SCHEMA), **options).first_match(
        create_df(spark, points, NODE_SCHEMA)
    )
    sorted_boxes = sorted_valid_boxes(boxes)
    assert_rows_equal(
        matched_df, [(*point, *first_box(sorted_boxes, *point[1:])) for point in points]
    )


@given(
    st.lists(st.tuples(*[COORDINATE] * 4), min_size=60, max_size=90),
    st.lists(st.tuples(st.just(1), COORDINATE, COORDINATE), min_size=60, max_size=90),
)
def test_matches_each_point_to_first_containing_box(spark, bounds, points):
    assert_first_matches(spark, make_box_rows(bounds), points * 2)


@pytest.mark.parametrize("order", ["random", "smallest first"])
def test_splitting_dense_cells_preserves_matches(spark, no_broadcast, order):
    points = [
        *make_points_around_overlap(),
        (1, None, 0.0),
        (2, -0.0, 0.0),
        (2, 0.0, 0.0),
        (2, 0.0, 0.0),
    ]
    assert_first_matches(spark, make_overlapping_boxes(order), points, crowded_boxes=1)


def test_shuffles_only_points_in_dense_cells(spark, monkeypatch):
    def shuffle_spy(
        index, points_df, *coordinates, original=BoxIndex._match_by_shuffle
    ):
        shuffled_counts.append(points_df.count())
        return original(index, points_df, *coordinates)

    shuffled_counts = []
    monkeypatch.setattr(BoxIndex, "_match_by_shuffle", shuffle_spy)
    boxes = make_box_rows(
        [
            *((0.0, 0.0, 0.6 + step / 1_000, 0.9) for step in range(300)),
            (5.0, 5.0, 5.9, 5.9),
        ]
    )
    assert_first_matches(
        spark,
        boxes,
        [(1, 0.5, 0.5), (2, 0.89, 0.5), (3, 0.95, 0.5), (4, 5.5, 5.5), (5, None, None)],
    )
    assert shuffled_counts == [2]


def test_redistributing_skewed_points_preserves_matches(
    spark, no_broadcast, short_segments
):
    points = (
        [(1, 0.0, 0.0)] * 30
        + [(2, None, None)] * 30
        + [(3, 9.0, 9.0)] * 30
        + [(4, 0.5, 0.5)]
    )
    index = BoxIndex(create_df(spark, [(7, "P", 0.0, 0.0, 1.0, 1.0)], BOX_SCHEMA))
    matched_df = index.first_match(create_df(spark, points, NODE_SCHEMA).repartition(5))
    assert_rows_equal(
        matched_df,
        [
            (*point, *((7, "P") if point[0] in (1, 4) else (None, None)))
            for point in points
        ],
    )


def test_empty_index_matches_no_points(spark):
    assert_first_matches(spark, [], [(1, 0.0, 0.0)])


def test_small_index_uses_broadcast_join_without_shuffle(spark, golden_areas):
    plan = physical_plan(
        golden_areas.first_match(
            spark.range(9).selectExpr("id / 2 AS lon", "id / 3 AS lat")
        )
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("order", ["random", "smallest first"])
def test_finds_overlaps_in_dense_cluster(spark, order):
    boxes = make_overlapping_boxes(order)
    expected = []
    sorted_boxes = sorted_valid_boxes(boxes)
    for i, (ordinal, plz, west, south, east, north) in enumerate(sorted_boxes):
        earlier = [(other, *bounds) for other, _, *bounds in sorted_boxes[:i]]
        overlap_count = sum(
            w <= east and e >= west and s <= north and n >= south
            for _, w, s, e, n in earlier
        )
        containing = [
            other
            for other, w, s, e, n in earlier
            if w <= west and e >= east and s <= south and n >= north
        ]
        expected.append((ordinal, plz, overlap_count, min(containing, default=None)))
    assert_rows_equal(
        find_earlier_overlaps(create_df(spark, boxes, BOX_SCHEMA), leaf_items=4),
        expected,
    )


def test_finds_nearest_box_for_points_outside_dense_cluster(spark):
    boxes = sorted_valid_boxes(make_overlapping_boxes("random"))
    expected = []
    unmatched = [
        point
        for point in make_points_around_overlap()
        if first_box(boxes, *point[1:]) == (None, None)
    ]
    for node_id, lon, lat in unmatched:
        distance, ordinal, plz = min(
            (
                round(
                    math.hypot(max(w - lon, lon - e, 0), max(s - lat, lat - n, 0)), 9
                ),
                ordinal,
                plz,
            )
            for ordinal, plz, w, s, e, n in boxes
        )
        expected.append(
            (node_id, ordinal, plz, distance)
            if distance <= 0.05
            else (node_id, None, None, None)
        )
    nearest_df = nearest_boxes(
        create_df(spark, unmatched, NODE_SCHEMA),
        create_df(spark, boxes, BOX_SCHEMA),
        0.05,
        leaf_items=8,
    )
    assert_rows_equal(nearest_df, expected)
