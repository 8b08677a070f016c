"""Tests that run each report on a small synthetic archive and compare it with hand-calculated rows.

All nodes lie on the equator, where one degree is ``METRES_PER_DEGREE`` metres. From west to east, the areas are a
rectangle for postcode 01067 and a triangle for 30159 whose bounding box also contains the triangle for 30161.
Locations further east have no postcode.
"""

import math
from datetime import date, timedelta

import pytest

from poiledger.catalog import REPORTS
from tests.support.archives import START, make_edit, write_archive
from tests.support.files import rectangle
from tests.support.frames import assert_rows_equal

SECONDS_PER_DAY = 86_400
METRES_PER_DEGREE = math.radians(6_371_000)
RECTANGLE_AREA_KM2 = math.radians(1) * 2 * math.sin(math.radians(1)) * 6_371**2
LONG_NAME, LONGER_NAME = "abcdef", "abcdefg"


def day(offset_days: int):
    return START + timedelta(offset_days)


def make_node_edit(
    node_id,
    version,
    lon,
    on_day=-1,
    datatype="modify",
    changeset_id=1,
    delay=60,
    **tags,
):
    tag_pairs = [(key.replace("addr_", "addr:"), value) for key, value in tags.items()]
    coords = {"lon": lon, "lat": None if lon is None else 0.0}
    return make_edit(
        node_id,
        version,
        datatype,
        on_day * SECONDS_PER_DAY,
        delay,
        changeset_id=changeset_id,
        tags=tag_pairs,
        **coords,
    )


AREAS = [
    (1, "01067", "West", 5_000, [rectangle(0.0, -1.0, 1.0, 1.0)]),
    (2, "30159", "Middle", 0, [[(1.0, -1.0), (1.0, 1.0), (3.0, -1.0), (1.0, -1.0)]]),
    (3, "30161", "East", None, [[(1.0, 1.0), (3.0, 1.0), (3.0, -1.0), (1.0, 1.0)]]),
]
BOXES = [
    (5, "A", 0.0, -1.0, 1.0, 1.0),
    (7, "B", 0.25, 0.0, 0.75, 0.0),
    (9, "C", 1.0, -1.0, 2.46875, 1.0),
]
BASE_NODES = [
    make_node_edit(
        1,
        1,
        0.5,
        amenity="bank",
        operator="Talbank ",
        addr_postcode="01067",
        wheelchair="yes",
    ),
    make_node_edit(
        2,
        1,
        0.501,
        amenity="atm",
        operator="Bergbank",
        addr_postcode="1067",
        addr_country="de",
    ),
    make_node_edit(
        3,
        1,
        0.502,
        shop="bakery",
        name=LONG_NAME,
        opening_hours="Mo-Fr 08:00-10:00; We off",
    ),
    make_node_edit(
        4,
        1,
        0.5022,
        on_day=-2,
        shop="bakery",
        name=LONG_NAME.upper(),
        opening_hours="soon",
    ),
    make_node_edit(5, 1, 2.5, shop="bakery", name=LONGER_NAME),
    make_node_edit(6, 1, 9.0, amenity="Bank"),
]
CHANGES = [
    # The bank moves east and back again; its second version is published last.
    make_node_edit(1, 2, 1.5, on_day=0, delay=30 * SECONDS_PER_DAY, amenity="bank"),
    make_node_edit(1, 3, 0.5, on_day=1, amenity="bank"),
    make_node_edit(1, 5, 1.5, on_day=14, changeset_id=2, amenity="bank"),
    make_node_edit(2, 2, None, on_day=0, datatype="delete"),
    # The kiosk's create event is duplicated, and its shop tag is removed in October.
    *[make_node_edit(7, 1, 0.125, on_day=0, datatype="create", shop="kiosk")] * 2,
    make_node_edit(7, 2, 0.125, on_day=40, changeset_id=2),
]
FILES = [
    (f"in/s/{sequence:09d}.osc", "in", day(sequence), "") for sequence in (3, 4, 8)
]

BANKS = ("bank", 1, 1, 0)
KIOSK = ("kiosk", 1, 1, 1)
POI_COUNTS = {
    9: [("01067", "bank", 1), ("01067", "atm", 1)],
    10: [("30159", "bank", 1), ("01067", "kiosk", 1)],
    11: [("30159", "bank", 1)],
    12: [("30159", "bank", 1)],
}
EXPECTED_ROWS = {
    "action_split": [
        ("modified", 1, 2, 1, day(0), 1.5, 0.0, "bank", None),
        ("modified", 1, 3, 1, day(1), 0.5, 0.0, "bank", None),
        ("modified", 1, 5, 2, day(14), 1.5, 0.0, "bank", None),
        *[("created", 7, 1, 1, day(0), 0.125, 0.0, "kiosk", None)] * 2,
    ],
    "area_filter": [(2, "30159", 1.0, -1.0, 3.0, 1.0)],
    "poi_current_table": [
        (1, 5, "bank", None, "30159", "DE", 1.5, 0.0, False),
        (3, 1, "bakery", LONG_NAME, "01067", "DE", 0.502, 0.0, False),
        (4, 1, "bakery", LONG_NAME.upper(), "01067", "DE", 0.5022, 0.0, False),
        (5, 1, "bakery", LONGER_NAME, "30159", "DE", 2.5, 0.0, False),
    ],
    "postcode_daily_changes": [
        ("30159", date(2024, 9, 1), 0, 1, 0, 1, 1),
        ("01067", date(2024, 9, 1), 1, 0, 0, 1, 1),
        ("01067", date(2024, 9, 2), 0, 1, 0, 1, 1),
        ("30159", date(2024, 9, 15), 0, 1, 0, 1, 1),
    ],
    "postcode_hierarchy_rollup": [
        *(
            (prefix, *totals)
            for prefix in ("01067", "01", "0")
            for totals in (BANKS, KIOSK, (None, 2, 2, 1))
        ),
        *(
            (prefix, category, 2, 1, 0)
            for prefix in ("30159", "30", "3")
            for category in ("bank", None)
        ),
        *(("", *totals) for totals in (("bank", 3, 1, 0), KIOSK, (None, 4, 2, 1))),
    ],
    "poi_tile_counts": [(4, 8, 8, 4, 2), (8, 128, 128, 2, 2), (8, 129, 128, 2, 1)],
    "edit_spikes": [
        ("30", date(2024, 9, 1), 1, None, False),
        ("01", date(2024, 9, 1), 1, None, False),
        ("01", date(2024, 9, 2), 1, None, False),
        ("30", date(2024, 9, 15), 1, 1 / 14, False),
    ],
    "box_overlap_audit": [(5, "A", 0, None), (7, "B", 1, 5), (9, "C", 1, None)],
    "area_box_fit": [
        (1, "01067", RECTANGLE_AREA_KM2, RECTANGLE_AREA_KM2, 1.0),
        (2, "30159", RECTANGLE_AREA_KM2, 2 * RECTANGLE_AREA_KM2, 0.5),
        (3, "30161", RECTANGLE_AREA_KM2, 2 * RECTANGLE_AREA_KM2, 0.5),
    ],
    "node_tag_table": [
        *((1, version, "amenity", "bank", 1) for version in (2, 3, 5)),
        (7, 1, "shop", "kiosk", 1),
    ],
    "changeset_summary": [
        (1, 1, 2, 1, 3, 3, day(0), day(1), 0.125, 0.0, 1.5, 0.0),
        (2, 0, 2, 0, 2, 1, day(14), day(40), 0.125, 0.0, 1.5, 0.0),
    ],
    "tag_key_statistics": [
        ("amenity", 3, 1, 1, "bank", 3, 4),
        ("shop", 1, 1, 1, "kiosk", 1, 5),
    ],
    "version_gap_audit": [(1, 3, 1, 0, 1, 0), (7, 2, 0, 1, 0, 0)],
    "feed_sequence_gaps": [("in/s", 5, 7, 3, day(8))],
    "weekly_opening_minutes": [(3, 480), (4, None)],
    "approx_similar_names": [("bakery", LONG_NAME, LONGER_NAME, 0.8)],
    "nearest_cash_points": [
        (shop_id, rank, cash_point_id, (shop_lon - cash_point_lon) * METRES_PER_DEGREE)
        for shop_id, shop_lon in ((3, 0.502), (4, 0.5022), (5, 2.5))
        for rank, cash_point_id, cash_point_lon in ((1, 2, 0.501), (2, 1, 0.5))
    ],
    "bank_surroundings": [(1, 3, 2, 0, 1, 2)],
    "duplicate_poi_groups": [(3, 3, 2, 3), (4, 3, 2, 3)],
    "shopping_districts": [(3, True, 3), (4, True, 3), (5, False, None)],
    "first_box_join": [
        *[(1, 2, 9, "C"), (1, 3, 5, "A"), (1, 5, 9, "C"), (2, 2, None, None)],
        *[(7, 1, 5, "A"), (7, 1, 5, "A"), (7, 2, 5, "A")],
    ],
    "polygon_postcode_join": [
        *((node_id, 1, "01067") for node_id in (1, 2, 3, 4)),
        (5, 3, "30161"),
    ],
    "box_error_by_postcode": [("01067", 4, 0, 4, 0, 0), ("30159", 1, 1, 0, 1, 0)],
    "nearest_box_fallback": [(5, 9, "C", 0.03125)],
    "postcode_overwrite_audit": [
        ("01067", 4, 2, 1, 1, 1, "1067"),
        ("30159", 1, 1, 0, 0, 0, None),
    ],
    "postcode_supply": [
        ("01067", 5_000, 2, 2, 0, 4.0),
        ("30159", 0, 1, 0, 0, None),
        ("30161", None, 0, 0, 0, None),
    ],
    "top_categories_per_postcode": [
        ("01067", 1, "bakery", 2, 0.5, 5 / 6),
        ("01067", 2, "atm", 1, 0.25, 1.25),
        ("01067", 3, "bank", 1, 0.25, 1.25),
        ("30159", 1, "bakery", 1, 1.0, 5 / 3),
    ],
    "bank_operator_shares": [
        ("01", "talbank", 1, 0.5, 0.5),
        ("01", "bergbank", 1, 0.5, 0.5),
    ],
    "attribute_completeness": [
        ("bank", 1, 0.0, 0.0, 0.0, 1.0, 1.0, 1.0),
        ("atm", 1, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0),
        ("bakery", 3, 1.0, 0.0, 2 / 3, 0.0, 0.0, 0.0),
    ],
    "amenity_list_coverage": [
        ("bank", True, 1, 1, None),
        ("atm", True, 1, 1, None),
        ("pub", True, 0, 0, None),
        ("Bank", False, 1, 0, "bank"),
    ],
    "poi_history_intervals": [
        (1, 1, day(-1), day(0), "bank", None, "01067"),
        (1, 2, day(0), day(1), "bank", None, "30159"),
        (1, 3, day(1), day(14), "bank", None, "01067"),
        (1, 5, day(14), None, "bank", None, "30159"),
        (2, 1, day(-1), day(0), "atm", None, "01067"),
        (3, 1, day(-1), None, "bakery", LONG_NAME, "01067"),
        (4, 1, day(-2), None, "bakery", LONG_NAME.upper(), "01067"),
        (5, 1, day(-1), None, "bakery", LONGER_NAME, "30159"),
        (7, 1, day(0), day(40), "kiosk", None, "01067"),
    ],
    "poi_stock_by_month": [
        (date(2024, month, 1), *count_row)
        for month, count_rows in POI_COUNTS.items()
        for count_row in (*count_rows, ("01067", "bakery", 2), ("30159", "bakery", 1))
    ],
    "poi_lifecycle_events": [
        (2, 2, day(0), "closed", "atm", None, None),
        (7, 1, day(0), "opened", None, "kiosk", None),
        (7, 2, day(40), "closed", "kiosk", None, None),
    ],
    "poi_tag_diffs": [
        (1, 2, "operator", 1, "Talbank ", None),
        (1, 2, "addr:postcode", 1, "01067", None),
        (1, 2, "wheelchair", 1, "yes", None),
        (7, 2, "shop", 1, "kiosk", None),
    ],
    "poi_moves": [
        (1, 2, METRES_PER_DEGREE, "01067", "30159"),
        (1, 3, METRES_PER_DEGREE, "30159", "01067"),
        (1, 5, METRES_PER_DEGREE, "01067", "30159"),
    ],
    "poi_reverts": [(1, 5, 2, 2, 1)],
    "stale_log_entries": [(7, 1, 2, "no_longer_poi", "kiosk", day(40))],
    "cash_point_losses": [("01067", 2, 0, 2, 0, True), ("30159", 0, 1, 0, 1, False)],
    "poi_net_changes": [
        (1, 5, "changed", "bank", None, 1.5, 0.0),
        (2, 2, "removed", "atm", None, 0.501, 0.0),
    ],
}
REPORT_SETTINGS = {
    "area_filter": {"prefixes": ("0", "3015"), "window": (3.0, 1.0, 4.0, 2.0)},
    "poi_tile_counts": {"zooms": (4, 8)},
    "shopping_districts": {"min_shops": 2},
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("tiny"),
        base_nodes=BASE_NODES,
        node_changes=CHANGES,
        change_files=FILES,
        postcode_areas=AREAS,
        postcode_boxes=BOXES,
        poi_amenities=[("bank",), ("atm",), ("pub",)],
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_matches_expected_rows(spark, tiny_dir, name):
    assert_rows_equal(
        REPORTS[name](spark, tiny_dir, **REPORT_SETTINGS.get(name, {})),
        EXPECTED_ROWS[name],
    )
