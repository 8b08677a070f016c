"""Tests for POIs and buildings mapped as ways. The invalid files are synthetic test data."""

import math
from collections import defaultdict
from itertools import pairwise

import pytest

from poiledger.reports.ways import building_tenants, way_poi_extract
from tests.support import brute_force
from tests.support.archives import START, make_edit, read_rows, write_archive
from tests.support.files import change_xml, node_xml, rectangle, way_xml
from tests.support.frames import assert_rows_equal, collect_tuples

NOVEMBER_TIMESTAMP = "2024-11-01T00:00:00Z"


def make_file_rows(*texts):
    return [(str(index), "outline", START, text) for index, text in enumerate(texts)]


def read_valid_edits(data_dir):
    """Return valid way and node edits, each mapping ID and version to (typed attributes, element)."""
    amenities = brute_force.load_amenities(data_dir)
    edits = defaultdict(lambda: defaultdict(dict))
    for file in read_rows(data_dir, "way_files"):
        if brute_force.verdict(file["xml_text"], amenities) == "ok":
            for element in brute_force.parse_elements(file["xml_text"]):
                *metadata, lon, lat = attributes = brute_force.parse_attributes(element)
                has_valid_coords = (
                    None not in (lon, lat) and abs(lon) <= 180 and abs(lat) <= 90
                )
                if None not in metadata and (
                    has_valid_coords
                    or element.kind != "node"
                    or element.action == "delete"
                ):
                    edits[element.kind][metadata[0]][metadata[1]] = (
                        attributes,
                        element,
                    )
    return edits["way"], edits["node"]


def get_position_as_of(versions, as_of=None):
    candidates = [
        version
        for version, (attributes, _) in versions.items()
        if as_of is None or attributes[3] <= as_of
    ]
    return (
        versions[max(candidates)][0][4:]
        if candidates and versions[max(candidates)][1].action != "delete"
        else None
    )


def compute_spherical_centroid(positions):
    angles = [tuple(map(math.radians, position)) for position in positions]
    x = sum(math.cos(lat) * math.cos(lon) for lon, lat in angles)
    y = sum(math.cos(lat) * math.sin(lon) for lon, lat in angles)
    z = sum(math.sin(lat) for _, lat in angles)
    return math.degrees(math.atan2(y, x)), math.degrees(math.atan2(z, math.hypot(x, y)))


def is_point_in_ring(ring, lon, lat):
    reference_lon = ring[0][0] + 360 * round((lon - ring[0][0]) / 360)
    inside = False
    for (x0, y0), (x1, y1) in pairwise(
        (x + 360 * round((reference_lon - x) / 360), y) for x, y in ring
    ):
        in_edge_bbox = min(x0, x1) <= lon <= max(x0, x1) and min(y0, y1) <= lat <= max(
            y0, y1
        )
        if in_edge_bbox and (x1 - x0) * (lat - y0) == (y1 - y0) * (lon - x0):
            return True
        inside ^= (y0 > lat) != (y1 > lat) and lon < x0 + (lat - y0) / (y1 - y0) * (
            x1 - x0
        )
    return inside


def test_way_centroid_uses_node_positions_as_of_edit_time(spark, tmp_path):
    postcode_tags = {"addr:postcode": "tagged"}
    lon_by_node = {1: 10.0, 2: 55.0, 3: 179.9, 4: -179.7}
    initial_xml = change_xml(
        *(
            node_xml(node_id, {}, lon=lon, lat=0)
            for node_id, lon in lon_by_node.items()
        ),
        node_xml(2, {}, version=2, lon=10.002, lat=0),
        way_xml(10, [1, 2, 99, 1], {"shop": "mall", **postcode_tags}, changeset=77),
        way_xml(11, [3, 4], {"shop": "pier", **postcode_tags}),
        way_xml(12, [99], {"shop": "lost", **postcode_tags}),
        way_xml(13, [1, 2], {"building": "yes"}),
    )
    delete_xml = change_xml(
        node_xml(1, {}, version=2, timestamp=NOVEMBER_TIMESTAMP, lon=80, lat=0),
        action="delete",
    )
    rejected_xml = change_xml(
        node_xml(2, {}, version=3, lon=90, lat=0),
        node_xml(5, lat=None),
        action="modify",
    )
    modify_xml = change_xml(
        way_xml(10, [1, 2], {"shop": "mall"}, version=2, timestamp=NOVEMBER_TIMESTAMP),
        action="modify",
    )
    archive = write_archive(
        tmp_path,
        way_files=make_file_rows(
            initial_xml, initial_xml, delete_xml, rejected_xml, modify_xml
        ),
        postcode_areas=[(0, "01067", None, None, [rectangle(9.0, -1.0, 11.0, 1.0)])],
    )
    created_at = START.replace(hour=10)
    expected = [
        (10, 1, "create", 77, created_at, "mall", None, "01067", 3, 2, 10.001, 0.0),
        (
            10,
            2,
            "modify",
            1,
            START.replace(month=11),
            "mall",
            None,
            "01067",
            2,
            1,
            10.002,
            0.0,
        ),
        (11, 1, "create", 1, created_at, "pier", None, "tagged", 2, 2, -179.9, 0.0),
        (12, 1, "create", 1, created_at, "lost", None, "tagged", 1, 0, None, None),
    ]
    assert_rows_equal(way_poi_extract(spark, archive), expected)


def test_way_poi_extract_matches_brute_force(spark, data_dir):
    amenities, (ways, nodes) = brute_force.load_amenities(data_dir), read_valid_edits(
        data_dir
    )
    edits = [edit for versions in ways.values() for edit in versions.values()]
    rows = collect_tuples(way_poi_extract(spark, data_dir))
    boxes = brute_force.area_boxes(data_dir)
    expected_keys = sorted(
        attributes[:2]
        for attributes, way in edits
        if brute_force.is_poi(way.tags, amenities)
    )
    assert rows and sorted(row[:2] for row in rows) == expected_keys
    for (
        way_id,
        version,
        _,
        changeset,
        edited_at,
        category,
        _,
        plz,
        node_count,
        located_count,
        lon,
        lat,
    ) in rows:
        attributes, way = ways[way_id][version]
        node_ids = set(map(brute_force.to_long, way.refs)) - {None}
        positions = list(
            filter(
                None,
                (get_position_as_of(nodes[node_id], edited_at) for node_id in node_ids),
            )
        )
        assert (changeset, edited_at, category) == (
            *attributes[2:4],
            brute_force.category(way.tags),
        )
        assert (node_count, located_count) == (len(node_ids), len(positions))
        assert plz == brute_force.address(boxes, lon, lat, way.tags)[0]
        if positions:
            assert brute_force.haversine_metres(
                lon, lat, *compute_spherical_centroid(positions)
            ) == pytest.approx(0, abs=0.02)


def test_building_tenants_handles_boundaries_overlaps_and_antimeridian(spark, tmp_path):
    corners = [
        *rectangle(0, 0, 2, 2)[:4],
        *rectangle(1, 1, 3, 3)[:4],
        *rectangle(179, 0, -179, 1)[:4],
    ]
    bakery_tags = {"shop": "bakery", "name": "Krume"}
    text = change_xml(
        *(
            node_xml(node_id, {}, lon=lon, lat=lat)
            for node_id, (lon, lat) in enumerate(corners)
        ),
        way_xml(1, [0, 1, 2, 3, 0], {"building": "yes", **bakery_tags}),
        way_xml(2, [4, 5, 6, 7, 4], {"building": "yes"}),
        way_xml(3, [8, 9, 10, 11, 8], {"building": "yes"}),
        way_xml(4, [0, 1, 2, 3], {"building": "open"}),
        way_xml(5, [0, 1, 2, 99, 0], {"building": "incomplete"}),
        way_xml(6, [0, 1, 2, 3, 0], {"building": "no"}),
    )
    positions = {
        20: (0.0, 0.5),
        21: (1.5, 1.5),
        22: (179.5, 0.5),
        23: (-179.0, 1.0),
        24: (100.0, 0.5),
    }
    pois = [
        make_edit(node_id, 1, lon=lon, lat=lat)
        for node_id, (lon, lat) in positions.items()
    ]
    rename_edit = make_edit(20, 2, lon=0.0, lat=0.5, tags=list(bakery_tags.items()))
    archive = write_archive(
        tmp_path,
        way_files=make_file_rows(text, text),
        base_nodes=pois,
        node_changes=[rename_edit],
    )
    expected = [
        (1, 20, 2, True),
        (1, 21, 2, False),
        (2, 21, 1, False),
        (3, 22, 2, False),
        (3, 23, 2, False),
    ]
    assert_rows_equal(building_tenants(spark, archive).drop("category"), expected)


def test_building_tenants_matches_brute_force(spark, data_dir):
    amenities, (ways, nodes) = brute_force.load_amenities(data_dir), read_valid_edits(
        data_dir
    )
    history = brute_force.load_nodes(data_dir, "node_changes") + brute_force.load_nodes(
        data_dir
    )
    latest_nodes = {
        node["node_id"]: node
        for node in sorted(history, key=lambda node: node["node_version"])
    }.values()
    live_nodes = [
        node
        for node in latest_nodes
        if node.get("datatype") != "delete" and None not in (node["lon"], node["lat"])
    ]
    pois = [node for node in live_nodes if brute_force.is_poi(node["tags"], amenities)]

    def get_match_key(tags):
        return (
            brute_force.is_poi(tags, amenities),
            brute_force.category(tags),
            brute_force.name(tags) or object(),
        )

    expected = []
    for way_id, versions in ways.items():
        _, way = versions[max(versions)]
        refs = [ref for ref in map(brute_force.to_long, way.refs) if ref is not None]
        ring = [get_position_as_of(nodes[ref]) for ref in refs]
        is_building = way.action != "delete" and way.tags.get("building", "no") != "no"
        if is_building and len(refs) >= 4 and refs[0] == refs[-1] and None not in ring:
            min_lat, *_, max_lat = sorted(lat for _, lat in ring)
            tenants = [
                poi
                for poi in pois
                if min_lat <= poi["lat"] <= max_lat
                and is_point_in_ring(ring, poi["lon"], poi["lat"])
            ]
            for node_id, tags in ((poi["node_id"], poi["tags"]) for poi in tenants):
                is_same_poi = get_match_key(tags) == get_match_key(way.tags)
                expected.append(
                    (
                        way_id,
                        node_id,
                        brute_force.category(tags),
                        len(tenants),
                        is_same_poi,
                    )
                )
    assert expected
    assert_rows_equal(building_tenants(spark, data_dir), expected)
