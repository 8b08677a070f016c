"""Tests for exactly-once processing of inbox files across failures and restarts."""

import pytest

from poiledger.plans.extract import RejectedFileError
from poiledger.plans.inbox import Inbox
from tests.support.files import change_xml, list_files_recursive, node_xml, save_files
from tests.support.frames import assert_rows_equal


class InboxHarness:
    """Inbox, output and archive directories for a test. ``job`` returns a new instance to simulate a restart."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.inbox, self.output, self.archive = (
            folder / name for name in ("in box", "output", "archive")
        )
        self.inbox.mkdir()

    def job(self):
        return Inbox(self.spark, str(self.inbox), str(self.output), str(self.archive))

    def deliver(self, *node_ids):
        save_files(
            self.inbox,
            {f"s/{node_id}.osc": change_xml(node_xml(node_id)) for node_id in node_ids},
        )

    def assert_logged(self, *node_ids):
        log_df = self.spark.read.parquet(f"{self.output}/extracts*")
        assert_rows_equal(log_df.select("nodeId"), [(node_id,) for node_id in node_ids])


@pytest.fixture
def site(spark, tmp_path):
    return InboxHarness(spark, tmp_path)


def test_drain_archives_files_and_groups_rejects_by_reason(site, golden_areas):
    assert site.job().drain(golden_areas) is None
    site.deliver(1)
    save_files(site.inbox, {"s/empty.osc": ""})
    first_run_name = site.job().drain(golden_areas).dataset.rpartition("/")[2]
    assert list_files_recursive(site.archive / "consumed") == [
        f"{first_run_name}/s/1.osc"
    ]
    assert list_files_recursive(site.archive / "rejected") == [
        f"{first_run_name}/malformed/s/empty.osc"
    ]

    site.deliver(1, 2)
    site.job().drain(golden_areas)
    assert site.job().drain(golden_areas) is None
    assert list_files_recursive(site.inbox) == []
    site.assert_logged(1, 1, 2)


def test_file_arriving_mid_run_is_deferred_to_next_run(site, golden_areas):
    site.deliver(1)
    job = site.job()
    job.extract(golden_areas)
    site.deliver(2)
    job.clear()
    assert list_files_recursive(site.inbox) == ["s/2.osc"]
    site.assert_logged(1)


def test_interrupted_archiving_resumes_without_reprocessing(site, golden_areas):
    site.deliver(1, 2)
    interrupted_run_name = site.job().extract(golden_areas).dataset.rpartition("/")[2]
    consumed_dir = site.archive / "consumed" / interrupted_run_name / "s"
    consumed_dir.mkdir(parents=True)
    (site.inbox / "s/1.osc").rename(consumed_dir / "1.osc")

    site.deliver(3)
    site.job().drain(golden_areas)
    assert list_files_recursive(site.inbox) == []
    site.assert_logged(1, 2, 3)


def test_failed_run_leaves_files_in_inbox_for_retry(site, golden_areas):
    site.deliver(1)
    save_files(site.inbox, {"s/2.osc": ""})
    with pytest.raises(RejectedFileError):
        site.job().drain(golden_areas, strict=True)
    assert list_files_recursive(site.inbox) == ["s/1.osc", "s/2.osc"]

    site.deliver(2)
    site.job().drain(golden_areas, strict=True)
    site.assert_logged(1, 2)


def test_rejects_archive_dir_inside_inbox(spark, tmp_path):
    with pytest.raises(ValueError, match="outside the inbox"):
        Inbox(
            spark,
            f"{tmp_path}/inbox",
            f"{tmp_path}/output",
            f"{tmp_path}/inbox/archive",
        )
