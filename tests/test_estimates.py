"""Tests that compare samples and sketch estimates with exact counts."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from poiledger.operators.sets import random_sample
from poiledger.reports.edits import poi_sample
from poiledger.reports.sketches import (
    approx_delay_quantiles,
    approx_distinct_edited_nodes,
    approx_frequent_tags,
    daily_node_sketches,
    roll_up_sketches,
)
from tests.support import brute_force
from tests.support.archives import make_edit, read_rows, write_archive
from tests.support.frames import assert_rows_equal, collect_tuples


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory):
    """Write two days of edits whose node, delay and tag cardinalities far exceed the capacity of the sketches."""
    rng = random.Random(7)
    changes = [
        make_edit(
            i // 2,
            1 + i % 2,
            at=i % 2 * 86_400,
            delay=int(rng.lognormvariate(8, 2)) - 50,
            tags=[
                ("shop", f"kind {int(rng.paretovariate(0.7))}"),
                ("name", str(i)),
                ("1:a", ""),
            ],
        )
        for i in range(80_000)
    ]
    return write_archive(tmp_path_factory.mktemp("varied"), node_changes=changes)


@pytest.fixture(params=["sample", "odd", "varied"])
def edits_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_poi_sample_is_distinct_and_representative(spark, data_dir):
    changes = {
        (row["node_id"], row["node_version"], row["datatype"], row["edited_at"])
        + (brute_force.category(row["tags"]), brute_force.name(row["tags"]))
        for row in brute_force.load_pois(data_dir, "node_changes")
    }
    sample = collect_tuples(poi_sample(spark, data_dir))
    assert len(set(sample)) == len(sample) == 200 and set(sample) <= changes
    for key_func in (lambda row: row[2], lambda row: row[3].month):
        sample_counts = Counter(map(key_func, sample))
        for value, count in Counter(map(key_func, changes)).items():
            assert sample_counts[value] / 200 == pytest.approx(
                count / len(changes), abs=0.15
            )


def test_random_sample_depends_only_on_seed(spark):
    df = spark.range(20_000)
    baseline = set(collect_tuples(random_sample(df, ["id"], 20, seed=1)))
    duplicated_df = df.union(df.where("id < 9000")).repartition(3)
    for estimated_row_count in (29_000, 10**12):
        assert (
            set(
                collect_tuples(
                    random_sample(duplicated_df, ["id"], 20, 1, estimated_row_count)
                )
            )
            == baseline
        )
    assert (
        len(baseline) == 20
        and len(baseline & set(collect_tuples(random_sample(df, ["id"], 20, seed=2))))
        <= 1
    )


def test_random_sample_returns_all_rows_when_size_exceeds_input(spark):
    assert_rows_equal(
        random_sample(spark.range(3), ["id"], 20, 0, expected_rows=10**6),
        [(0,), (1,), (2,)],
    )


def test_distinct_node_estimates_are_within_five_percent(spark, edits_dir):
    node_ids_by_group = defaultdict(list)
    for row in brute_force.load_pois(edits_dir, "node_changes"):
        for period in (f"{row['edited_at']:%Y-%m}", "all"):
            for category in (brute_force.category(row["tags"]), None):
                node_ids_by_group[period, category].append(row["node_id"])

    estimates = collect_tuples(approx_distinct_edited_nodes(spark, edits_dir))
    assert_rows_equal(
        [row[:3] for row in estimates],
        [(*group, len(ids)) for group, ids in node_ids_by_group.items()],
    )
    for period, category, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(node_ids_by_group[period, category])), rel=0.05, abs=3
        )


def test_distinct_node_estimates_are_independent_of_row_order(spark):
    changes_df = spark.range(60_000).selectExpr(
        "id AS node_id",
        "string(id % 2) AS category",
        "DATE '2024-09-01' + int(id % 2 * id % 57) AS edit_day",
    )
    first, second = (
        collect_tuples(roll_up_sketches(daily_node_sketches(changes_df.repartition(n))))
        for n in (1, 7)
    )
    assert_rows_equal(first, second)


def test_delay_quantiles_are_within_rank_tolerance(spark, edits_dir):
    delays_by_day = defaultdict(list)
    for row in brute_force.load_nodes(edits_dir, "node_changes"):
        delays_by_day[row["edited_at"].date()].append(
            int((row["published_at"] - row["edited_at"]).total_seconds())
        )

    estimates = collect_tuples(approx_delay_quantiles(spark, edits_dir))
    exact_stats = [
        (day, len(delays), max(delays)) for day, delays in delays_by_day.items()
    ]
    assert_rows_equal([(row[0], row[1], row[-1]) for row in estimates], exact_stats)
    for day, count, *quantiles, _ in estimates:
        delays, tolerance = sorted(delays_by_day[day]), 0.002 * count + 1
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(delays)
        for prob, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                bisect_left(delays, value) + 1 - tolerance
                <= prob * count
                <= bisect_right(delays, value) + tolerance
            )


def test_approx_frequent_tags_includes_frequent_and_excludes_rare_tags(
    spark, edits_dir
):
    counts = Counter(
        (tag["k"], tag["v"])
        for row in read_rows(edits_dir, "node_changes")
        for tag in row["tags"] or []
    )
    total = counts.total()
    estimates = collect_tuples(approx_frequent_tags(spark, edits_dir))
    assert {pair for pair, count in counts.items() if count >= 0.002 * total} <= {
        row[:2] for row in estimates
    }
    for key, value, estimate, total_entries in estimates:
        assert total_entries == total and counts[key, value] >= 0.001 * total
        assert estimate == pytest.approx(counts[key, value], abs=0.001 * total)
