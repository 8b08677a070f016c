"""Tests for the table maintenance jobs."""

from collections import Counter
from datetime import date

import pytest

from poiledger.operators.change_log import LOG_SCHEMA, ChangeLogConfig
from poiledger.plans.actions import write_by_action
from poiledger.plans.backfill import ChangeLogBackfill
from poiledger.plans.compaction import CompactedLog, NotALogError
from poiledger.plans.reassignment import PostcodedPois, postcode_reassignment
from poiledger.plans.snapshots import NodeSnapshot, poi_current_table
from poiledger.sources.tables import MAX_AMENITIES, SCHEMAS, read_amenities, read_table
from tests.support import brute_force, golden
from tests.support.archives import make_edit, write_archive
from tests.support.files import list_files_recursive
from tests.support.frames import assert_rows_equal, create_df

SECONDS_PER_DAY = 86_400


@pytest.fixture
def edits(spark):
    return lambda *rows: create_df(spark, rows, SCHEMAS["node_changes"])


def test_writes_empty_dataset_for_action_without_edits(spark, edits, tmp_path):
    write_by_action(
        edits(
            make_edit(1, 1, "create"),
            make_edit(1, 1, "create"),
            make_edit(2, 2, "delete"),
        ),
        f"{tmp_path}/split",
    )
    datasets = [
        spark.read.parquet(f"{tmp_path}/split/{name}")
        for name in ("created", "modified", "deleted")
    ]
    assert [dataset.count() for dataset in datasets] == [2, 0, 1]
    assert datasets[0].schema == datasets[1].schema == datasets[2].schema


def test_backfill_overwrites_only_requested_partitions(
    spark, edits, golden_areas, tmp_path
):
    backfill = ChangeLogBackfill(
        spark, str(tmp_path), golden_areas, ChangeLogConfig(timezone="Europe/Berlin")
    )
    end_of_day_edit = make_edit(2, 1, at=SECONDS_PER_DAY - 60)
    backfill.run(
        edits(
            make_edit(1, 1),
            make_edit(1, 1),
            end_of_day_edit,
            make_edit(3, 1, at=2 * SECONDS_PER_DAY),
            make_edit(4, 1, lat=None),
        )
    )
    first_day_files = list_files_recursive(tmp_path / "log/dateAsString=2024-09-01")

    backfill.run(
        edits(make_edit(9, 1), end_of_day_edit, make_edit(5, 1, at=SECONDS_PER_DAY)),
        [date(2024, 9, 2), date(2024, 9, 3)],
    )
    expected = [
        (1, "2024-09-01"),
        (1, "2024-09-01"),
        (2, "2024-09-02"),
        (5, "2024-09-02"),
    ]
    assert_rows_equal(backfill.log.read().select("nodeId", "dateAsString"), expected)
    assert_rows_equal(backfill.unplaced.read().select("node_id"), [(4,)])
    assert (
        list_files_recursive(tmp_path / "log/dateAsString=2024-09-01")
        == first_day_files
    )


def test_compaction_counts_duplicates_and_merges_each_dataset_once(spark, tmp_path):
    runs = [golden.EXPECTED_LOG_ROWS * 2, golden.EXPECTED_LOG_ROWS[:1], []]
    for run_index, rows in enumerate(runs):
        create_df(spark, rows, LOG_SCHEMA).write.parquet(
            f"{tmp_path}/output/extracts{run_index}.parquet"
        )
    log = CompactedLog(spark, f"{tmp_path}/log")

    assert log.merge(f"{tmp_path}/output/extracts1.parquet")
    assert log.merge_all(f"{tmp_path}/output") == [
        "extracts0.parquet",
        "extracts2.parquet",
    ]
    assert CompactedLog(spark, f"{tmp_path}/log").merge_all(f"{tmp_path}/output") == []
    row_counts = Counter(row for rows in runs for row in rows)
    assert_rows_equal(log.read(), [(*row, count) for row, count in row_counts.items()])
    assert log.table.days() == ["2016-12-12", "2016-12-13"]


def test_compaction_rejects_schema_mismatch(spark, tmp_path):
    create_df(spark, golden.EXPECTED_LOG_ROWS, LOG_SCHEMA).drop("city").write.parquet(
        f"{tmp_path}/extracts1.parquet"
    )
    with pytest.raises(NotALogError, match="extracts1"):
        CompactedLog(spark, f"{tmp_path}/log").merge_all(str(tmp_path))


def test_snapshot_retains_tombstones(spark, edits, tmp_path):
    snapshot = NodeSnapshot(spark, str(tmp_path))
    snapshot.load(
        create_df(
            spark,
            [make_edit(node_id, 2, lon=1.0) for node_id in (1, 2, 3)],
            SCHEMAS["base_nodes"],
        )
    )
    snapshot.merge(
        edits(
            make_edit(1, 2, "delete"),
            make_edit(2, 5, "delete"),
            make_edit(3, 5, "delete"),
            make_edit(4, 7),
        ),
        "first",
    )
    snapshot.merge(edits(make_edit(2, 4), make_edit(3, 6, lon=None)), "second")
    live_df = snapshot.live_nodes().select("node_id", "node_version", "lon")
    assert_rows_equal(live_df, [(1, 2, 1.0), (3, 6, None), (4, 7, 13.125)])


def test_snapshot_is_independent_of_batching(spark, odd_dir, tmp_path):
    snapshot = NodeSnapshot(spark, str(tmp_path))
    changes_df = read_table(spark, odd_dir, "node_changes")
    snapshot.load(read_table(spark, odd_dir, "base_nodes"))
    for batch_id, remainder in enumerate([2, 0, 1, 0]):
        snapshot.merge(
            changes_df.where(f"node_version % 3 = {remainder}"), f"batch-{batch_id}"
        )

    versions = brute_force.load_nodes(odd_dir, "node_changes") + brute_force.load_nodes(
        odd_dir
    )
    latest_by_id = {
        node["node_id"]: node
        for node in sorted(versions, key=lambda node: node["node_version"])
    }
    live_df = snapshot.live_nodes().drop("tags")
    expected = [
        tuple(map(node.get, live_df.columns))
        for node in latest_by_id.values()
        if node.get("datatype") != "delete"
    ]
    assert_rows_equal(live_df, expected)


def test_current_poi_table_is_replaced_on_each_run(spark, odd_dir, empty_dir, tmp_path):
    assert poi_current_table(spark, odd_dir, str(tmp_path)).count() > 0
    assert poi_current_table(spark, empty_dir, str(tmp_path)).count() == 0


def test_postcode_reassignment_updates_only_changed_pois(spark, data_dir, tmp_path):
    editions = brute_force.area_boxes(data_dir), brute_force.shapefile_boxes(data_dir)
    expected_changes, expected_table_rows = [], []
    for poi in brute_force.load_pois(data_dir):
        old_address, new_address = (
            brute_force.address(boxes, poi["lon"], poi["lat"], poi["tags"])
            for boxes in editions
        )
        expected_table_rows.append(
            (poi["node_id"], *new_address, int(old_address != new_address))
        )
        if old_address != new_address:
            expected_changes.append(
                (
                    poi["node_id"],
                    old_address[0],
                    new_address[0],
                    old_address[1],
                    new_address[1],
                )
            )

    assert_rows_equal(
        postcode_reassignment(spark, data_dir, str(tmp_path)), expected_changes
    )
    assert_rows_equal(
        PostcodedPois(spark, str(tmp_path))
        .table.read()
        .select("node_id", "plz", "country", "edition"),
        expected_table_rows,
    )


def test_read_amenities_deduplicates_before_size_check(spark, tmp_path):
    assert read_amenities(
        spark, write_archive(tmp_path, poi_amenities=[("bank",)] * (MAX_AMENITIES + 1))
    ) == ["bank"]
