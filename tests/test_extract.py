"""Tests for the extract job and its variants. The invalid files are synthetic."""

import logging
import re
from collections import Counter
from pathlib import Path

import pytest
from poiledger.plans.extract import extract_inboxes, extract_run_report
from poiledger.plans.quarantine import poi_extract_quarantine
from tests.support import brute_force, golden
from tests.support.files import change_xml, node_xml, save_files
from tests.support.frames import assert_rows_equal, collect_tuples

INVALID_NUMBER_XML = change_xml(
    node_xml(20), node_xml(21, lon="east"), node_xml(22, {"amenity": "bench"})
)
MIXED_VALIDITY_FILES = {
    "good.osc": golden.CHANGE_XML,
    "bad.osc": INVALID_NUMBER_XML,
    "cut.osc": golden.CHANGE_XML[:-20],
    "empty.osc": "",
}


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def list_extract_datasets(output_dir):
    return sorted(Path(output_dir).glob("extracts*"))


def test_run_report_returns_row_count_and_sample_row(spark, odd_dir):
    xml_by_path = brute_force.load_change_texts(odd_dir)
    boxes = brute_force.shapefile_boxes(odd_dir)
    expected_log = brute_force.log(
        xml_by_path.values(), brute_force.load_amenities(odd_dir), boxes
    )
    ((row_count, *sample),) = collect_tuples(extract_run_report(spark, odd_dir))
    assert row_count == len(expected_log)
    assert sample in [[row[10], row[12], *row[6:9]] for row in expected_log]


def test_failed_inbox_does_not_block_other_inboxes(
    spark, golden_areas, output, tmp_path
):
    files = {
        "a/s/1.osc": golden.CHANGE_XML,
        "a/s/2.osc": "",
        "b/1.osc": golden.CHANGE_XML,
        "c/1.osc": "<osmChange/>",
    }
    results = extract_inboxes(
        spark, save_files(tmp_path / "inboxes", files), golden_areas, output
    )
    assert_rows_equal(
        results,
        [
            ("a", 2, False, 0, "a/s/2.osc"),
            ("b", 1, True, 7, None),
            ("c", 1, True, 0, None),
        ],
    )
    assert [len(list_extract_datasets(f"{output}/{inbox}")) for inbox in "abc"] == [
        0,
        1,
        1,
    ]


def test_quarantine_accounts_for_every_node(spark, data_dir):
    amenities = brute_force.load_amenities(data_dir)
    expected = []
    for path, xml in brute_force.load_change_texts(data_dir).items():
        counts = Counter(
            brute_force.classify_node(node, amenities)
            for node in brute_force.parse_nodes(xml)
        )
        invalid_count = sum(counts[reason] for reason in brute_force.FAULTS)
        expected.append(
            (
                path,
                brute_force.parse_elements(xml) is None,
                counts["kept"],
                invalid_count,
                counts["skipped"],
            )
        )
    assert_rows_equal(poi_extract_quarantine(spark, data_dir), expected)
