"""Streaming output must match the batch result regardless of arrival order, restarts and crashes."""

import gzip
import logging
import os
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.filesystem import HadoopPath
from poiledger.plans.extract import RejectedFileError
from poiledger.session import using_settings
from poiledger.sinks.file_archive import FileArchive
from poiledger.sources.tables import SCHEMAS
from poiledger.streaming.batches import read_edit_stream
from poiledger.streaming.edit_jobs import (
    ChangesetSessions,
    HourlyCounts,
    ShortLivedPois,
    UniqueChanges,
)
from poiledger.streaming.file_jobs import ExtractStream, PoiUpserts
from tests.support import brute_force
from tests.support.archives import make_edit, read_rows
from tests.support.files import change_xml, list_files_recursive, node_xml, save_files
from tests.support.frames import assert_rows_equal, create_df

ACTIONS = ("create", "modify", "delete")


@pytest.fixture(scope="module")
def archive(spark, odd_dir):
    return MapArchive(spark, odd_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def crash_once(monkeypatch):
    """Run a stream that crashes right after publishing its first table, before committing its progress."""

    def crash(run, allowed_moves=0):
        moves = []

        def move_then_fail(source, target, move=HadoopPath.move_to):
            moves.append(move(source, target))
            if len(moves) > allowed_moves:
                raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(HadoopPath, "move_to", move_then_fail)
            run()

    return crash


@pytest.fixture
def feed_edits(spark, tmp_path, crash_once):
    """Feed batches to a job in order, restarting it for each and injecting a crash on the last."""

    def feed(job, *batches):
        def run():
            job.start(read_edit_stream(spark, f"{tmp_path}/feed")).awaitTermination()

        for batch_number, rows in enumerate(batches, 1):
            create_df(spark, rows, SCHEMAS["node_changes"]).write.parquet(
                f"{tmp_path}/feed/{batch_number}"
            )
            if batch_number == len(batches):
                crash_once(run)
            run()

    return feed


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def feed_files(spark, archive, odd_dir, inbox, output, crash_once):
    def feed(job_type):
        job = job_type(
            spark,
            str(inbox),
            output,
            archive.areas,
            archive.rules,
            max_files_per_batch=12,
        )
        texts = list(brute_force.load_change_texts(odd_dir).items())
        save_files(inbox, dict(texts[::2]))
        job.run()
        save_files(inbox, dict(texts[1::2]))
        os.utime(inbox / texts[1][0], (1e9, 1e9))
        # A run publishes its manifest of new files first, so let that move succeed.
        crash_once(job.run, allowed_moves=1)
        for _ in range(2):
            job.run()
        return job

    return feed


@pytest.fixture
def shuffled_halves(odd_dir):
    rows = read_rows(odd_dir, "node_changes")
    random.Random(2).shuffle(rows)
    return rows[::2], rows[1::2] + rows[:100]


def iter_geocoded_poi_changes(data_dir):
    boxes = brute_force.area_boxes(data_dir)
    for change in brute_force.load_pois(data_dir, "node_changes"):
        yield change, brute_force.address(
            boxes, change["lon"], change["lat"], change["tags"]
        )[0]


def test_streaming_log_matches_batch_extract(archive, odd_dir, feed_files):
    job = feed_files(ExtractStream)
    texts = brute_force.load_change_texts(odd_dir)
    assert_rows_equal(
        job.read(),
        brute_force.log(
            texts.values(), archive.amenities, brute_force.area_boxes(odd_dir)
        ),
    )
    statuses = [
        (path, brute_force.verdict(text, archive.amenities))
        for path, text in texts.items()
    ]
    assert_rows_equal(
        job.rejected().drop("faulty_node"), [row for row in statuses if row[1] != "ok"]
    )


def test_each_batch_is_distributed_across_all_cores(spark, golden_areas, inbox, output):
    save_files(
        inbox,
        {f"{node_id}.osc": change_xml(node_xml(node_id)) for node_id in range(200)},
    )
    job = ExtractStream(
        spark, str(inbox), output, golden_areas, max_files_per_batch=150
    )
    job.run()
    task_counts = [
        job.files.read(batch_id).select(F.input_file_name()).distinct().count()
        for batch_id in (0, 1)
    ]
    assert task_counts == [spark.sparkContext.defaultParallelism] * 2
    assert_rows_equal(
        job.read().select("nodeId"), [(node_id,) for node_id in range(200)]
    )


def test_input_files_are_archived_exactly_once_after_crash(
    spark, golden_areas, inbox, output, monkeypatch
):
    def create_job():
        return ExtractStream(
            spark, str(inbox), output, golden_areas, archive_dir=f"{output}-archive"
        )

    def archive_one_then_fail(archive, files, original_shelve=FileArchive.shelve):
        original_shelve(archive, files.where("file_path = '_1.osc'"))
        raise OSError("power cut")

    text = change_xml(node_xml(1), node_xml(2))
    save_files(inbox, {"_1.osc": text, ".late/2:00.osc": text, "empty.osc": ""})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(FileArchive, "shelve", archive_one_then_fail)
        create_job().run()
    save_files(inbox, {"3.osc": "<osmChange/>"})
    create_job().run()

    assert list_files_recursive(inbox) == []
    archived_rows = [
        (path, "ok", "archive", len(text), 2) for path in ("_1.osc", ".late/2:00.osc")
    ]
    other_rows = [
        ("3.osc", "ok", "archive", 12, 0),
        ("empty.osc", "malformed", "rejected", 0, 0),
    ]
    assert_rows_equal(create_job().ledger(), archived_rows + other_rows)


def test_rejected_file_fails_stream_only_in_strict_mode(
    spark, golden_areas, inbox, output, caplog
):
    def create_job(**options):
        return ExtractStream(
            spark,
            str(inbox),
            output,
            golden_areas,
            archive_dir=f"{output}-archive",
            **options,
        )

    save_files(
        inbox,
        {
            "1.osc": change_xml(node_xml(1)),
            "2.osc": change_xml(node_xml(2, lon="east")),
        },
    )
    with pytest.raises(
        RejectedFileError, match="2.osc is rejected: bad_value in node 2"
    ):
        create_job(strict=True).run()
    assert (
        list_files_recursive(inbox) == ["1.osc", "2.osc"]
        and create_job().read().isEmpty()
    )

    with caplog.at_level(logging.INFO, "poiledger"):
        create_job(debug=True).run()
    assert (
        list_files_recursive(inbox) == []
        and "holds 1 rows" in caplog.text
        and "nodeId=1" in caplog.text
    )


def test_upserts_keep_latest_versions(archive, odd_dir, feed_files):
    job = feed_files(PoiUpserts)
    texts = brute_force.load_change_texts(odd_dir).values()
    assert_rows_equal(
        job.read(),
        brute_force.current_pois(
            texts, archive.amenities, brute_force.area_boxes(odd_dir)
        ),
    )


@pytest.mark.parametrize("limit", ["FILES_PER_CORE", "BYTES_PER_CORE"])
def test_backlog_batch_size_scales_with_core_count(
    spark, golden_areas, inbox, output, monkeypatch, limit
):
    texts = {
        f"{version}.osc": change_xml(node_xml(version % 10, version=version))
        for version in range(100, 200)
    }
    backlog_size = (
        len(texts) if limit == "FILES_PER_CORE" else sum(map(len, texts.values()))
    )
    monkeypatch.setattr(f"poiledger.streaming.file_jobs.{limit}", backlog_size * 2 // 5)
    save_files(inbox, texts)
    for cores, expected_merges in [(2, 2), (4, 1)]:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        job = PoiUpserts(spark, str(inbox), f"{output}/{cores}", golden_areas)
        job.run()
        assert (
            len(HadoopPath(spark, f"{output}/{cores}/pois").names()) == expected_merges
        )
        assert_rows_equal(
            job.read().select("node_id", "node_version"),
            [(node_id, 190 + node_id) for node_id in range(10)],
        )


def test_late_older_version_does_not_restore_removed_poi(
    spark, golden_areas, inbox, output
):
    job = PoiUpserts(spark, str(inbox), output, golden_areas)
    removals = {
        "a.osc.gz": gzip.compress(
            change_xml(node_xml(1, version=3), action="delete").encode()
        ),
        "b.osc": change_xml(node_xml(2, {}, version=3), action="modify"),
    }
    with using_settings(
        spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}
    ):
        for files in (
            removals,
            {"only an empty file": ""},
            {"c.osc": change_xml(*map(node_xml, (1, 2, 3)))},
        ):
            save_files(inbox, files)
            job.run()
    assert_rows_equal(job.read().select("node_id", "plz"), [(3, "10115")])
    assert_rows_equal(job.rejected(), [("only an empty file", "malformed", None)])


def test_unique_changes_removes_duplicates(
    spark, archive, odd_dir, output, feed_edits, shuffled_halves
):
    job = UniqueChanges(spark, output, archive.areas, archive.amenities)
    feed_edits(job, *shuffled_halves)
    expected = [
        (
            row["node_id"],
            row["node_version"],
            row["datatype"],
            row["edited_at"],
            brute_force.category(row["tags"]),
            plz,
        )
        for row, plz in iter_geocoded_poi_changes(odd_dir)
    ]
    assert_rows_equal(job.changes.read(), expected)


@pytest.mark.parametrize(
    "in_order", [True, False], ids=["in published order", "in any order"]
)
def test_hourly_counts_route_late_changes_to_separate_table(
    spark, archive, odd_dir, output, feed_edits, in_order
):
    rows = sorted(
        read_rows(odd_dir, "node_changes"), key=lambda row: row["published_at"]
    )
    job = HourlyCounts(spark, output, archive.areas, archive.amenities)
    feed_edits(
        job,
        *(
            [rows[:600], rows[500:] + rows[:50]]
            if in_order
            else [rows[offset::4] for offset in range(4)]
        ),
    )

    hourly_counts = defaultdict(Counter)
    late_changes = []
    for row, plz in iter_geocoded_poi_changes(odd_dir):
        if row["published_at"] - row["edited_at"] > timedelta(days=1):
            late_changes.append((row["node_id"], row["node_version"]))
        else:
            hourly_counts[row["edited_at"].replace(minute=0, second=0), plz][
                row["datatype"]
            ] += 1
    assert_rows_equal(
        job.counts.read(),
        [
            (*key, *(counts[action] for action in ACTIONS))
            for key, counts in hourly_counts.items()
        ],
    )
    assert_rows_equal(job.late.read().select("node_id", "node_version"), late_changes)


def test_sessions_split_only_when_gap_duration_is_exceeded(
    spark, odd_dir, output, feed_edits, shuffled_halves
):
    job = ChangesetSessions(spark, output)
    feed_edits(job, *shuffled_halves)

    sessions = []
    edits = brute_force.load_nodes(odd_dir, "node_changes")
    for changeset, edited_at, action in sorted(
        (row["changeset_id"], row["edited_at"], row["datatype"]) for row in edits
    ):
        if (
            not sessions
            or sessions[-1][0] != changeset
            or edited_at - sessions[-1][2] > timedelta(hours=1)
        ):
            sessions.append((changeset, edited_at, edited_at, 0, 0))
        _, started_at, _, edit_count, delete_count = sessions.pop()
        sessions.append(
            (
                changeset,
                started_at,
                edited_at,
                edit_count + 1,
                delete_count + (action == "delete"),
            )
        )
    assert_rows_equal(job.sessions.read(), sessions)


def test_uses_rocksdb_state_store(spark, output, tmp_path):
    create_df(spark, [make_edit(1, 1)], SCHEMAS["node_changes"]).write.parquet(
        f"{tmp_path}/feed"
    )
    query = ChangesetSessions(spark, output).start(
        read_edit_stream(spark, f"{tmp_path}/feed")
    )
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )


def test_late_edit_merges_two_sessions(spark, output, feed_edits):
    job = ChangesetSessions(spark, output)
    feed_edits(
        job,
        [make_edit(1, 1), make_edit(2, 1, at=7_200), make_edit(3, 1, at=10_801)],
        [make_edit(4, 1, "delete", at=3_600)],
    )
    assert_rows_equal(job.sessions.read().select("edits", "deletes"), [(3, 1), (1, 0)])


def test_detects_short_lived_pois_in_any_arrival_order(
    spark, archive, odd_dir, output, feed_edits, shuffled_halves
):
    job = ShortLivedPois(spark, output, archive.amenities)
    feed_edits(job, *shuffled_halves)

    creates = [
        row
        for row in brute_force.load_pois(odd_dir, "node_changes")
        if row["datatype"] == "create"
    ]
    deletes = [
        row
        for row in brute_force.load_nodes(odd_dir, "node_changes")
        if row["datatype"] == "delete"
    ]
    expected = [
        (
            created["node_id"],
            created["node_version"],
            deleted["node_version"],
            brute_force.category(created["tags"]),
            seconds,
        )
        for created in creates
        for deleted in deletes
        if deleted["node_id"] == created["node_id"]
        and deleted["node_version"] > created["node_version"]
        if 0
        <= (
            seconds := int(
                (deleted["edited_at"] - created["edited_at"]).total_seconds()
            )
        )
        <= 604_800
    ]
    assert {0, 604_800} <= {alert[-1] for alert in expected}
    assert_rows_equal(job.alerts.read(), expected)


def test_hot_node_is_distributed_across_state_partitions(spark, output, tmp_path):
    rows = [
        make_edit(1, version, "delete" if version % 2 else "create", at=version)
        for version in range(2, 42)
    ]
    create_df(spark, rows, SCHEMAS["node_changes"]).write.parquet(f"{tmp_path}/feed")
    job = ShortLivedPois(spark, output)
    query = job.start(read_edit_stream(spark, f"{tmp_path}/feed"))
    query.awaitTermination()

    alerts_by_task_df = job.alerts.read().groupBy(F.input_file_name()).count()
    assert alerts_by_task_df.count() > 1 and job.alerts.read().count() == 20 * 21 // 2
    assert "Arrow" not in query._jsq.explainInternal(False)
