"""Tests for source mixing, checked against word budgets computed with exact fractions."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from poiledger.llm import queries
from poiledger.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    assign_round_robin_weights,
)
from tests.llm import brute_force
from tests.llm.support import (
    ODD_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    random_text,
    with_clashing_columns,
)
from tests.support.archives import read_rows
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    collect_dicts,
    collect_tuples,
)

WEIGHT_SCHEMA = "source string, weight double"
ROWS = [
    *(
        (doc_id, random_text(doc_id, 5 + doc_id % 40), None, "hot")
        for doc_id in range(100, 400)
    ),
    *((doc_id, text, None, None) for doc_id, text in enumerate(ODD_TEXTS)),
    *[(20, "the same row", None, "repeats"), (None, "no id here", None, "repeats")] * 3,
    (21, random_text(1, 60_000), None, "long"),
    (22, None, None, "blank"),
    (23, "not asked for", None, "unweighted"),
]
WEIGHTS = [
    ("hot", 0.5),
    ("hot", 0.5),
    (None, 1.0),
    ("repeats", 0.006),
    ("long", 9.0),
    ("blank", 5.0),
    ("absent", 9.0),
]
RECIPE = MixConfig(volume=0.6, max_epochs=3)


def assert_exact_plan(plan, rows, weights, volume, max_epochs):
    sizes, sampled_words = Counter(), Counter()
    for text, source in rows:
        sizes[source] += len(brute_force.words(text))
    targets = brute_force.mixture_targets(
        sizes, {source: weights.get(source, 0) for source in sizes}, volume, max_epochs
    )
    for row in plan:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert 0 <= row["taken"] <= max_epochs * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert len(plan) == len(rows)
    assert dict(sampled_words) == {
        source: math.floor(target + Fraction(1, 2))
        for source, target in targets.items()
    }
    assert (
        max(
            Counter(
                row["source"]
                for row in plan
                if row["size"] and row["taken"] % row["size"]
            ).values()
        )
        == 1
    )


def test_source_mix_matches_reference_on_sample(spark, sample_dir):
    rows = [(row["text"], row["source"]) for row in read_rows(sample_dir, "documents")]
    weights = {
        source: (3, 1, 2)[i % 3]
        for i, source in enumerate(sorted({source for _, source in rows}))
    }
    assert_exact_plan(
        collect_dicts(queries.source_mix(spark, sample_dir)),
        rows,
        weights,
        Fraction(3, 2),
        2,
    )


def test_edge_case_plan_is_exact_and_independent_of_partitioning(spark, no_broadcast):
    input_df = with_clashing_columns(create_documents_df(spark, ROWS))
    weights = create_df(spark, WEIGHTS, WEIGHT_SCHEMA)
    plan = collect_dicts(plan_mix(input_df, weights, RECIPE))
    exact_weights = {
        "hot": 1,
        None: 1,
        "repeats": Fraction(6, 1_000),
        "long": 9,
        "blank": 5,
    }
    assert_exact_plan(
        plan, [row[1::2] for row in ROWS], exact_weights, Fraction(3, 5), 3
    )
    assert_rows_equal(
        plan_mix(input_df.repartition(7), weights, RECIPE),
        [tuple(row.values()) for row in plan],
    )


def test_mix_word_counts_match_plan(spark):
    input_df = with_clashing_columns(create_documents_df(spark, ROWS))
    weights = create_df(spark, WEIGHTS, WEIGHT_SCHEMA)
    mixed_df = mix_sources(input_df, weights, RECIPE)
    planned_counts = Counter()
    actual_counts = Counter()
    for doc_id, num_words in collect_tuples(
        plan_mix(input_df, weights, RECIPE).select("doc_id", "taken")
    ):
        planned_counts[doc_id] += num_words
    original_texts = {row[0]: row[1] for row in ROWS}
    for doc_id, text in collect_tuples(mixed_df.select("doc_id", "text")):
        assert text.strip() and original_texts[doc_id].startswith(text)
        actual_counts[doc_id] += len(brute_force.words(text))
    assert actual_counts == planned_counts
    assert_columns_preserved(mixed_df, input_df)


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "src10", "src2", "\uffee", "🥨", None]
    input_df = create_documents_df(
        spark, [(0, "", None, source) for source in reversed(sources * 2)]
    )
    assert_rows_equal(
        assign_round_robin_weights(input_df, (3, 1, 2)),
        zip(sources, [3, 1, 2, 3, 1, 2, 3]),
    )


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert_rows_equal(queries.source_mix(spark, empty_corpus), [])
