"""Tests for the shared checkpoint directory and size-based broadcasting of lookup tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from poiledger.session import using_settings
from poiledger.workspace import (
    BROADCAST_SETTING,
    CHECKPOINT_SETTING,
    prepare_lookup_table,
    prepare_lookup_table_or_none,
    new_scratch_path,
    get_shared_folder,
    checkpoint_dataframe,
)
from tests.support.frames import physical_plan


def make_fake_cluster_session(settings):
    """Return a fake cluster session, since a real session's checkpoint setting cannot change at runtime."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_checkpoint_writes_to_shared_dir_and_truncates_lineage(spark):
    shared_dir = Path(urlsplit(get_shared_folder(spark)).path)
    existing_paths = set(shared_dir.iterdir())
    checkpointed_df = checkpoint_dataframe(spark.range(5))
    assert set(shared_dir.iterdir()) - existing_paths
    assert checkpointed_df.count() == 5 and "Range" not in physical_plan(
        checkpointed_df
    )


def test_cluster_uses_configured_checkpoint_dir():
    assert new_scratch_path(
        make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"}), "log"
    ).startswith("hdfs:///shared/log-")


def test_cluster_does_not_fall_back_to_local_temp_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_fake_cluster_session({}))


@pytest.mark.parametrize(("letters", "is_broadcast"), [(10, True), (1_000, False)])
def test_lookup_broadcast_depends_on_byte_size_not_row_count(
    spark, letters, is_broadcast
):
    lookup_df = spark.range(20).selectExpr(
        "id", f"array(struct(repeat('x', {letters}) AS text)) AS nested"
    )
    with using_settings(spark, {BROADCAST_SETTING: "10000"}):
        plan = physical_plan(
            spark.range(99).join(prepare_lookup_table(lookup_df), "id")
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_empty_lookup_table_returns_none(spark):
    assert prepare_lookup_table_or_none(spark.range(5).where("id > 9")) is None
