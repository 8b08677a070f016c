"""Tests for the CLI and its configuration file."""

import json
from pathlib import Path

import pytest

from poiledger.cli import main
from poiledger.config import ExtractConfig
from poiledger.functions.tags import DEFAULT_AMENITIES
from poiledger.plans.snapshots import NodeSnapshot
from poiledger.streaming.edit_jobs import ChangesetSessions
from tests.support import brute_force, golden
from tests.support.files import list_files_recursive, save_files
from tests.support.frames import assert_rows_equal


@pytest.fixture
def config(tmp_path):
    """Return a function that writes a config file for the golden input. Pass None to omit a setting."""
    defaults = {
        "input": save_files(
            tmp_path / "inbox", {"a/1.osc": golden.CHANGE_XML, "a/2.osc.tmp": "half"}
        )
        + "/*/*.osc",
        "output_dir": f"{tmp_path}/output",
        "areas": save_files(tmp_path / "shapes", golden.SHAPEFILE) + "/postcodes.shp",
    }

    def write_config(**overrides):
        lines = (
            f"{key} = {json.dumps(value)}"
            for key, value in (defaults | overrides).items()
            if value is not None
        )
        (tmp_path / "extract.toml").write_text("\n".join(lines))
        return str(tmp_path / "extract.toml")

    return write_config


@pytest.fixture
def run(spark):
    return lambda *args: main(list(map(str, args)), spark)


def test_example_config_matches_defaults():
    example = ExtractConfig.from_file(
        Path(__file__).parents[1] / "examples/extract.toml"
    )
    assert example == ExtractConfig(example.input, example.output_dir, example.areas)
    assert len(set(DEFAULT_AMENITIES)) == 21


@pytest.mark.parametrize(
    ("changed", "message"),
    [
        ({"amenities": []}, "at least one value"),
        ({"output_dir": None}, "output_dir is not set"),
        ({"input": " "}, "input is not set"),
        ({"timezone": "Mars/Olympus"}, "Unknown time zone"),
        ({"debug": "yes"}, "wrong type"),
        ({"ouput_dir": "x"}, "Unknown settings: ouput_dir"),
    ],
)
def test_rejects_invalid_settings_before_starting_spark(
    config, capsys, monkeypatch, changed, message
):
    monkeypatch.setattr("poiledger.cli.build_session", pytest.fail)
    with pytest.raises(SystemExit, match="2"):
        main(["extract", config(**changed)])
    assert message in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "setting"),
    [("inboxes", {"archive_dir": "x"}), ("quarantine", {"strict": True})],
)
def test_command_rejects_unsupported_setting(config, capsys, command, setting):
    with pytest.raises(SystemExit, match="2"):
        main([command, config(**setting)])
    assert "cannot honour" in capsys.readouterr().err


def test_stream_applies_strict_and_archive_settings(run, config, tmp_path):
    settings = {"input": f"{tmp_path}/inbox", "archive_dir": f"{tmp_path}/archive"}
    assert run("stream", config(**settings, strict=True)) == 1
    assert run("stream", config(**settings)) == 0
    assert list_files_recursive(tmp_path / "inbox") == []


def test_extract_applies_config_settings(spark, run, config, tmp_path):
    config_path = config(
        amenities=["bank"], timezone="Europe/Berlin", area_filter="residents < 1000"
    )
    assert run("extract", Path(config_path).as_uri()) == 0
    expected = brute_force.log(
        [golden.CHANGE_XML], ["bank"], golden.POSTCODE_BOXES[1:2], "Europe/Berlin"
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/output/extracts*"), expected)
    assert list_files_recursive(tmp_path / "inbox") == ["a/1.osc", "a/2.osc.tmp"]


def test_extract_drains_inbox_and_compact_merges_runs(spark, run, config, tmp_path):
    config_path = config(archive_dir=f"{tmp_path}/archive")
    assert run("extract", config_path) == run("extract", config_path) == 0
    assert list_files_recursive(tmp_path / "inbox") == ["a/2.osc.tmp"]
    assert run("compact", tmp_path / "output", tmp_path / "log") == 0
    assert spark.read.parquet(f"{tmp_path}/log").count() == len(
        golden.EXPECTED_LOG_ROWS
    )


@pytest.mark.parametrize("command", ["stream", "quarantine"])
def test_stream_and_quarantine_write_expected_log(
    spark, run, config, tmp_path, command
):
    assert run(command, config()) == 0
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/output/log").drop("batch", "file_path"),
        golden.EXPECTED_LOG_ROWS,
    )


def test_invalid_input_logs_error_and_exits_nonzero(run, config, tmp_path, caplog):
    assert run("extract", config(input=f"{tmp_path}/inbox", strict=True)) == 1
    assert run("inboxes", config(input=f"{tmp_path}/inbox")) == 1
    assert run("extract", config(areas=f"{tmp_path}/nowhere")) == 1
    assert (
        "a/2.osc.tmp is rejected: malformed" in caplog.text
        and "No such path" in caplog.text
    )


def test_writes_shapefiles_and_manifests_as_parquet(spark, run, config, tmp_path):
    assert run("areas", tmp_path / "shapes/postcodes.shp", tmp_path / "boxes") == 0
    assert run("shapes", tmp_path / "shapes", tmp_path / "geometry") == 0
    assert run("manifest", tmp_path / "inbox", "--output", tmp_path / "manifest") == 0
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("boxes", "geometry", "manifest")
    ] == [3, 3, 2]


def test_report_prints_or_saves_without_overwriting(run, odd_dir, tmp_path, capsys):
    assert run("report", "area_filter", odd_dir) == 0
    assert "30159" in capsys.readouterr().out
    assert [
        run("report", "area_filter", odd_dir, "--output", tmp_path / "areas")
        for _ in range(2)
    ] == [0, 1]


def test_backfill_snapshot_and_follow_process_archived_edits(
    spark, run, odd_dir, tmp_path
):
    assert run("backfill", odd_dir, tmp_path, "--day", "2024-09-01") == 0
    assert [
        partition_dir.name for partition_dir in (tmp_path / "log").glob("date*")
    ] == ["dateAsString=2024-09-01"]

    edits_path = Path(odd_dir, "node_changes.parquet")
    assert (
        run("snapshot", tmp_path / "nodes", "--load", f"{odd_dir}/base_nodes.parquet")
        == 0
    )
    assert run("snapshot", tmp_path / "nodes", "--merge", edits_path, "autumn") == 0
    assert (
        NodeSnapshot(spark, f"{tmp_path}/nodes")
        .live_nodes()
        .where("node_id IN (0, 1000)")
        .count()
        == 2
    )

    feed_dir = save_files(tmp_path / "feed", {"1.parquet": edits_path.read_bytes()})
    assert run("follow", "sessions", feed_dir, odd_dir, tmp_path / "followed") == 0
    assert ChangesetSessions(spark, f"{tmp_path}/followed").sessions.read().count() > 0
