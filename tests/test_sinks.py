"""Sink writes must be atomic and safe to retry after a crash."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from poiledger.sinks.datasets import AppendTable, publish
from poiledger.sinks.versioned_table import MergeTable, VersionedTable
from tests.support.frames import assert_rows_equal, create_df

SCHEMA = "day string, total bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, SCHEMA)


@pytest.fixture
def failing_rows(spark):
    return spark.range(9, numPartitions=3).selectExpr(
        "'a' AS day", "if(id = 8, raise_error('lost'), id) AS total"
    )


def add_up(totals_df):
    return totals_df.groupBy("day").agg(F.sum("total").alias("total"))


def test_publish_does_not_overwrite_existing_dataset(rows, spark, tmp_path):
    publish(rows(("a", 1)), f"{tmp_path}/data")
    with pytest.raises(FileExistsError):
        publish(rows(("b", 2)), f"{tmp_path}/data")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/data"), [("a", 1)])


def test_failed_write_publishes_nothing(failing_rows, tmp_path):
    with pytest.raises(PySparkException, match="lost"):
        publish(failing_rows, f"{tmp_path}/data")
    assert not (tmp_path / "data").exists()


def test_append_is_idempotent_per_batch(rows, failing_rows, spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table", SCHEMA)
    assert_rows_equal(table.read(), [])
    table.append(rows(("a", 1)), 0)
    with pytest.raises(PySparkException, match="lost"):
        table.append(failing_rows, 1)
    for _ in range(2):
        table.append(rows(("a", 1), ("b", 2)), 1)
    assert_rows_equal(table.read(), [("a", 1), ("a", 1), ("b", 2)])


def test_table_replace_is_atomic(rows, failing_rows, spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(("a", 1)))
    previous_version_df = table.read()
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_rows)
    assert_rows_equal(table.read(), [("a", 1)])
    table.replace(rows(("b", 2)))
    assert_rows_equal(table.read(), [("b", 2)])
    assert_rows_equal(previous_version_df, [("a", 1)])
    assert_rows_equal(spark.read.parquet(*table.superseded()), [("a", 1)])


def test_merge_aggregates_and_is_idempotent_per_label(rows, spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, add_up)
    for label in ("w", "x", "x", "y", "w", "z"):
        table.merge(rows(("a", 1), ("a", 1), (label, 5)), label)
    assert_rows_equal(table.read(), [("a", 8), *((label, 5) for label in "wxyz")])
    assert len(list(tmp_path.glob("*-delta-*"))) == 2


def test_replace_resets_merged_labels(rows, spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, add_up)
    for _ in range(2):
        table.replace(rows(("a", 1)))
        table.merge(rows(("a", 5)), "batch")
    assert_rows_equal(table.read(), [("a", 6)])
