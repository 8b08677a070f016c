"""Tests for repeated passage removal, compared with a brute-force count of all windows."""

import random
from itertools import islice

import numpy as np
import pytest

from poiledger.llm import queries, repeated_passages
from poiledger.llm.repeated_passages import (
    WINDOW_DTYPE,
    PrefixDoublingConfig,
    name_address,
    remove_repeated_passages,
)
from tests.llm import brute_force
from tests.llm.support import (
    ODD_TEXTS,
    create_documents_df,
    random_text,
    with_clashing_columns,
)
from tests.support.frames import assert_rows_equal, collect_dicts


@pytest.mark.parametrize(
    ("min_words", "lengths"),
    [(35, [9, 18, 35, 70]), (50, [13, 25, 50, 100]), (1, [1, 2, 4, 8])],
)
def test_doubling_window_lengths_include_min_words(min_words, lengths):
    assert list(islice(PrefixDoublingConfig().lengths(min_words), 4)) == lengths


def test_hot_window_sends_only_two_occurrences_per_chunk_to_its_bucket():
    windows = np.array(
        [(7, key, 0) for key in range(1_000)] + [(8, key, 1) for key in range(3)],
        WINDOW_DTYPE,
    )
    first, second = (name_address(windows, chunk_id).tolist() for chunk_id in (1, 2))
    assert first.count(7) == 2 and first.count(8) == 3
    assert len(set(first[2:1_000])) == 1 and first[2] != second[2]


def test_report_matches_brute_force_on_sample(spark, sample_dir, sample_texts):
    results = zip(
        sample_texts, brute_force.remove_repeated_spans(list(sample_texts.values()), 35)
    )
    expected = [
        (doc_id, *counts, brute_force.sha256(" ".join(retained_words)))
        for doc_id, (*counts, retained_words) in results
    ]
    assert_rows_equal(
        queries.repeated_passages(spark, sample_dir).drop("longest_repeat"), expected
    )


def test_multi_stage_shuffle_with_small_buckets_matches_brute_force(
    spark, no_broadcast
):
    rng = random.Random(7)
    shared_passage = random_text(1, 9)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(60)]
    texts += [
        f"{random_text(seed, 5)} {shared_passage} {random_text(-seed - 500, 3)}"
        for seed in range(10, 70)
    ]
    config = PrefixDoublingConfig(
        shortest_window=3, exhaustive=False, bucket_windows=50, fan_out_bits=2
    )
    actual = collect_dicts(
        remove_repeated_passages(
            create_documents_df(spark, texts).repartition(5), 7, config
        ).orderBy("doc_id")
    )
    expected = brute_force.remove_repeated_spans(texts, 7)
    assert [
        (row["n_words"], row["n_removed"], row["text"].split()) for row in actual
    ] == expected


@pytest.mark.parametrize(
    ("exhaustive", "longest"), [(True, [16, 8, 4, 0]), (False, [4, 4, 4, 0])]
)
def test_exact_duplicates_are_emptied_and_still_match_passages_in_other_texts(
    spark, no_broadcast, exhaustive, longest
):
    duplicate_text = random_text(3, 31)
    overlapping_text = " ".join(["before", *duplicate_text.split()[5:14], "after"])
    texts = (
        [duplicate_text] * 40
        + [overlapping_text]
        + ["just four words here", "three words only", "", None] * 2
    )
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, texts),
        4,
        PrefixDoublingConfig(exhaustive=exhaustive),
    )
    expected = [("", 31, longest[0])] * 40 + [("before after", 9, longest[1])]
    expected += [
        ("", 4, longest[2]),
        ("three words only", 0, longest[3]),
        ("", 0, 0),
        (None, 0, 0),
    ] * 2
    assert_rows_equal(
        cleaned_df.select("text", "n_removed", "longest_repeat"), expected
    )


def test_exact_duplicates_skip_prefix_doubling(spark, monkeypatch):
    monkeypatch.setattr(
        repeated_passages,
        "_extended_windows",
        lambda *_: pytest.fail("a copy was extended"),
    )
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, [random_text(4, 5_000)] * 3), 35
    )
    assert_rows_equal(
        cleaned_df.select("n_removed", "longest_repeat"), [(5_000, 4_480)] * 3
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(2, 120_000)
    rows = [
        (20, "  keep\tthis p q r\n\nand  this "),
        (21, f"{long_text} p q r"),
        (22, "P q r"),
        (23, "la la la la"),
        *[(24, "the very same row of words")] * 2,
        (None, "p\nq\nr!"),
    ]
    cleaned_df = remove_repeated_passages(
        with_clashing_columns(create_documents_df(spark, [*ODD_TEXTS, *rows])),
        min_words=3,
    )
    expected = [
        *(
            (doc_id, text, len(brute_force.words(text)), 0, [], 0)
            for doc_id, text in enumerate(ODD_TEXTS)
        ),
        (20, "  keep\tthis and  this ", 7, 3, [{"start": 2, "end": 5}], 3),
        (21, f"{long_text} ", 120_003, 3, [{"start": 120_000, "end": 120_003}], 3),
        (22, "P q r", 3, 0, [], 0),
        (23, "", 4, 4, [{"start": 0, "end": 4}], 3),
        *[(24, "", 6, 6, [{"start": 0, "end": 6}], 6)] * 2,
        (None, "p\nq\nr!", 3, 0, [], 0),
    ]
    assert_rows_equal(cleaned_df, expected)


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert_rows_equal(queries.repeated_passages(spark, empty_corpus), [])
