"""Tests for running aggregates and the partitioning of long node histories."""

import random
import re

import pytest
from pyspark.sql import functions as F

from poiledger.operators.history import History
from poiledger.operators.running import (
    SEGMENT_SETTING,
    min_before,
    previous_row,
    sum_before,
    with_running_aggregates,
)
from poiledger.reports.activity import poi_tile_counts, postcode_hierarchy_rollup
from poiledger.reports.timelines import poi_reverts, poi_tag_diffs
from poiledger.session import using_settings
from poiledger.sources.tables import SCHEMAS
from tests.support.archives import make_edit
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    physical_plan,
    collect_tuples,
)


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_span_segment_boundaries(spark, short_segments, backwards):
    rng, rows, expected = random.Random(4), [], []
    for key in "ab":
        values = []
        for position in sorted(rng.sample(range(-40, 60), 35), reverse=backwards):
            value = rng.choice([None, *range(9)])
            non_null_values = [x for x in values if x is not None]
            rows.append((key, position, value))
            previous = {"value": values[-1]} if values else None
            expected.append(
                (
                    *rows[-1],
                    previous,
                    min(non_null_values, default=None),
                    sum(non_null_values),
                )
            )
            values.append(value)
    aggregates = {
        "old": previous_row("value"),
        "least": min_before("value"),
        "total": sum_before(F.col("value")),
    }
    df = create_df(spark, rows, "key string, position bigint, value int")
    assert_rows_equal(
        with_running_aggregates(
            df, ["key"], "position", aggregates, backwards=backwards
        ),
        expected,
    )


def test_snapshot_takes_precedence_over_edit_with_same_version(spark):
    base_df = create_df(
        spark,
        [make_edit(1, 2, lon=1.0), make_edit(2, 5, lon=1.0)],
        SCHEMAS["base_nodes"],
    )
    changes = [
        make_edit(node_id, version, lon=2.0) for node_id in (1, 2) for version in (2, 4)
    ]
    history = History(create_df(spark, changes * 2, SCHEMAS["node_changes"]), base_df)
    assert_rows_equal(history.latest("lon"), [(1, 4, 2.0), (2, 5, 1.0)])
    steps_df = history.steps("lon").select(
        "node_id", "node_version", "lon", "old.node_version"
    )
    assert_rows_equal(
        steps_df,
        [
            (1, 2, 1.0, None),
            (1, 4, 2.0, 2),
            (2, 2, 2.0, None),
            (2, 4, 2.0, 2),
            (2, 5, 1.0, 4),
        ],
    )


def test_long_histories_and_duplicates_do_not_skew_partitions(spark):
    changes_df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN -2 ELSE id END AS node_id",
        "if(id % 3 = 0, id, 1) AS node_version",
    )
    settings = {
        SEGMENT_SETTING: "500",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.enabled": "false",
    }
    with using_settings(spark, settings):
        steps_df = History(changes_df).steps()
        partition_sizes = [
            count
            for _, count in collect_tuples(
                steps_df.groupBy(F.spark_partition_id()).count()
            )
        ]
        assert (
            steps_df.where(
                "node_id = -1 AND old.node_version = node_version - 3"
            ).count()
            == 29_999
        )
    assert sum(partition_sizes) == 60_001 and max(partition_sizes) < 7_500


@pytest.mark.parametrize(
    "report", [poi_tag_diffs, poi_reverts, postcode_hierarchy_rollup, poi_tile_counts]
)
def test_non_skewed_nodes_are_shuffled_once(spark, odd_dir, report):
    assert (
        len(
            re.findall(
                "Exchange hashpartitioning.*node_id",
                physical_plan(report(spark, odd_dir)),
            )
        )
        == 1
    )
