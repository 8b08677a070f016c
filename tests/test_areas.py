"""Tests for shapefiles and the postcode areas they contain."""

from collections import defaultdict

import pytest

from poiledger.operators.areas import (
    InvalidAreasError,
    build_postcode_index,
    read_areas,
    scan_areas,
)
from poiledger.plans.area_tables import (
    area_key_check,
    load_area_table,
    load_shapes,
    vertices_of,
)
from poiledger.reports.borders import (
    compare_editions,
    postcode_edition_diff,
    postcode_neighbours,
)
from tests.support import brute_force, golden
from tests.support.archives import read_rows, write_archive
from tests.support.files import rectangle, save_files, shapefile_layer
from tests.support.frames import BOX_SCHEMA, assert_rows_equal, create_df


def test_area_table_preserves_ordinals_encodings_and_leading_zeros(
    spark, data_dir, tmp_path
):
    files = brute_force.load_shape_files(data_dir)
    expected = [
        (
            ordinal,
            fields["plz"],
            fields["town"],
            fields["residents"] and int(fields["residents"]),
        )
        + brute_force.bounds(rings)
        for ordinal, fields, rings in brute_force.read_layer(files, "postcodes")
    ]
    shapefile = f"{save_files(tmp_path / 'shapes', files)}/postcodes.shp"
    assert_rows_equal(load_area_table(spark, shapefile, f"{tmp_path}/areas"), expected)
    assert_rows_equal(read_areas(spark, f"{tmp_path}/areas"), expected)


def test_stores_all_vertices_of_all_layers(spark, data_dir, tmp_path):
    files = brute_force.load_shape_files(data_dir)
    expected = [
        (layer, record.ordinal, ring_no, vertex_no, *vertex)
        for layer in {name.rpartition(".")[0] for name in files}
        for record in brute_force.read_layer(files, layer)
        for ring_no, ring in enumerate(record.rings or [])
        for vertex_no, vertex in enumerate(ring)
    ]
    assert_rows_equal(
        vertices_of(
            load_shapes(spark, save_files(tmp_path / "in", files), f"{tmp_path}/shapes")
        ),
        expected,
    )


def test_preserves_record_order_across_batches(spark, tmp_path):
    ordinals = range(10_050)
    rows = [(f"{ordinal:05d}", "Köln", None) for ordinal in ordinals]
    files = shapefile_layer(
        "points",
        [(ordinal / 128, 1.0) for ordinal in ordinals],
        rows,
        encoding="cp1252",
    )
    areas_df = read_areas(spark, f"{save_files(tmp_path, files)}/points.shp").select(
        "ordinal", "plz", "town", "xmin"
    )
    assert_rows_equal(
        areas_df,
        [(ordinal, f"{ordinal:05d}", "Köln", ordinal / 128) for ordinal in ordinals],
    )


def test_key_check_reports_first_applicable_status_per_layer(spark, odd_dir):
    expected = [
        ("postcodes", 3, 0, 1, "ok"),
        ("old.v1", 1, 0, 0, "not_text"),
        ("depots", 2, 1, 1, "blank_key"),
        ("rivers", 1, 1, 0, "no_key"),
    ]
    assert_rows_equal(area_key_check(spark, odd_dir), expected)


@pytest.mark.parametrize(
    ("row", "field", "message"),
    [
        ((None,), ("plz", "C", 5), "Area 0"),
        ((1067,), ("plz", "N", 5), "no text"),
        (("1",), ("zip", "C", 5), "no text"),
    ],
)
def test_rejects_area_without_string_postcode(spark, tmp_path, row, field, message):
    shapefile_dir = save_files(
        tmp_path, shapefile_layer("areas", [(1.0, 2.0)], [row], [field])
    )
    with pytest.raises(InvalidAreasError, match=message):
        load_area_table(spark, f"{shapefile_dir}/areas.shp", f"{shapefile_dir}/table")
    assert not (tmp_path / "table").exists()
    with pytest.raises(InvalidAreasError, match=message):
        build_postcode_index(scan_areas(spark, f"{shapefile_dir}/areas.shp"))


def test_key_check_tolerates_unknown_encoding(spark, tmp_path):
    files = {
        **shapefile_layer("good", [None], [("1", "", 1)]),
        **shapefile_layer("odd", [None], [(" ", "", 1)]),
    }
    archive = write_archive(
        tmp_path, shape_files=list((files | {"odd.cpg": b"no such code page"}).items())
    )
    assert_rows_equal(
        area_key_check(spark, archive),
        [("good", 1, 0, 1, "ok"), ("odd", 1, 1, 1, "blank_key")],
    )


def test_rejects_table_with_numeric_postcodes(spark, tmp_path):
    numeric_plz_df = create_df(
        spark,
        [(0, 1067, 0.0, 0.0, 1.0, 1.0)],
        BOX_SCHEMA.replace("plz string", "plz int"),
    )
    numeric_plz_df.write.parquet(f"{tmp_path}/areas")
    with pytest.raises(InvalidAreasError):
        read_areas(spark, f"{tmp_path}/areas")


@pytest.mark.parametrize("missing", ["postcodes.shp", "postcodes.dbf"])
def test_missing_shapefile_component_raises(spark, tmp_path, missing):
    files = {
        name: content for name, content in golden.SHAPEFILE.items() if name != missing
    }
    with pytest.raises(FileNotFoundError, match=missing):
        read_areas(spark, f"{save_files(tmp_path, files)}/postcodes.shp")


# These component files are intentionally corrupt.
@pytest.mark.parametrize(
    ("name", "content", "message"),
    [
        (
            "postcodes.shp",
            golden.SHAPEFILE["postcodes.shp"][:-40],
            "Cannot read postcodes.shp",
        ),
        (
            "postcodes.dbf",
            golden.SHAPEFILE["postcodes.dbf"][:-40],
            "Cannot read postcodes.dbf",
        ),
        (
            "postcodes.dbf",
            shapefile_layer("x", [], [("1", "", 1)])["x.dbf"],
            "differ in their number of records",
        ),
    ],
    ids=["cut shapes", "cut attributes", "too few attributes"],
)
def test_corrupt_shapefile_component_raises(spark, tmp_path, name, content, message):
    shapefile_dir = save_files(tmp_path, {**golden.SHAPEFILE, name: content})
    with pytest.raises(Exception, match=message):
        read_areas(spark, f"{shapefile_dir}/postcodes.shp")


def test_editions_are_compared_by_postcode(spark, odd_dir):
    expected = [
        ("01067", "moved", 1.25, 2, 1, 900, 950),
        # Both old areas had the same bounding box as the new one, and no higher-priority box overlaps it.
        ("30159", "unchanged", 0.0, 2, 1, 0, 0),
        ("01070", "removed", None, 1, 0, 1, None),
        ("02222", "added", None, 0, 1, None, None),
        ("30161", "removed", None, 1, 0, None, None),
        ("01069", "removed", None, 1, 0, 40, None),
        ("99999", "removed", None, 1, 0, 5, None),
        ("03000", "removed", None, 1, 0, 5, None),
    ]
    assert_rows_equal(postcode_edition_diff(spark, odd_dir), expected)


def test_edition_diff_counts_all_areas(spark, sample_dir):
    area_counts = defaultdict(lambda: [0, 0])
    for row in read_rows(sample_dir, "postcode_areas"):
        area_counts[row["plz"]][0] += 1
    for record in brute_force.read_layer(
        brute_force.load_shape_files(sample_dir), "postcodes"
    ):
        area_counts[record.fields["plz"]][1] += 1
    diff_df = postcode_edition_diff(spark, sample_dir).select(
        "plz", "old_areas", "new_areas"
    )
    assert_rows_equal(diff_df, [(plz, *counts) for plz, counts in area_counts.items()])


def test_postcode_is_unchanged_only_if_it_matches_same_points(spark):
    a = ("A", 0.0, 0.0, 2.0, 2.0)
    b = ("B", 1.0, 1.0, 3.0, 3.0)
    disjoint = ("C", 8.0, 8.0, 9.0, 9.0)
    parts = [("D", 5.0, 0.0, 5.5, 1.0), ("D", 6.5, 0.0, 7.0, 1.0)]
    merged = ("D", 5.0, 0.0, 7.0, 1.0)
    identical_boxes = [(plz, 20.0, 0.0, 21.0, 1.0) for plz in "EF"]
    old_df, new_df = (
        create_df(
            spark,
            [(ordinal, *box, 0) for ordinal, box in enumerate(boxes)],
            f"{BOX_SCHEMA}, residents bigint",
        )
        for boxes in (
            [a, b, disjoint, *parts, *identical_boxes],
            [disjoint, b, a, merged, *identical_boxes[::-1]],
        )
    )
    expected = [
        *((plz, "contested") for plz in "ABEF"),
        ("C", "unchanged"),
        ("D", "moved"),
    ]
    assert_rows_equal(
        compare_editions(old_df, new_df).select("plz", "change"), expected
    )


def test_finds_neighbours_with_partially_shared_edges(spark, tmp_path):
    bounds = {
        "long": (0.0, 0.0, 1.0, 2.0),
        "south": (1.0, -0.5, 2.0, 1.0),
        "north": (1.0, 1.5, 2.0, 2.0),
    }
    areas = [
        (ordinal, plz, None, None, [rectangle(*box)])
        for ordinal, (plz, box) in enumerate(bounds.items())
    ]
    metres_per_degree = brute_force.haversine_metres(0, 0, 0, 1)
    pairs = [
        ("long", "south", metres_per_degree),
        ("long", "north", metres_per_degree / 2),
    ]
    neighbours_df = postcode_neighbours(
        spark, write_archive(tmp_path, postcode_areas=areas)
    )
    assert_rows_equal(
        neighbours_df,
        pairs + [(neighbour_plz, plz, metres) for plz, neighbour_plz, metres in pairs],
    )
