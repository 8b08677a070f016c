"""Tests for benchmark decontamination, checked against a brute-force n-gram lookup."""

from itertools import product

import pyarrow as pa
import pytest

from poiledger.llm import queries
from poiledger.llm.decontamination import WindowIndex, decontaminate, find_contamination
from poiledger.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from tests.llm import brute_force
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    ODD_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    random_text,
    with_clashing_columns,
)
from tests.support.archives import read_rows
from tests.support.frames import assert_rows_equal, create_df, physical_plan

BENCHMARK_ITEMS = [
    *[(9, "What is the height of the tower?")] * 2,
    (10, "the height of the hill"),
    (2, "Zürich"),
    (3, "seven, eight"),
    (None, "without an id"),
    (4, None),
    (5, "?!"),
]


def test_benchmark_overlap_matches_reference_on_sample(spark, sample_dir, sample_texts):
    items = [
        (item["item_id"], item["text"]) for item in read_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(ids),
            brute_force.sha256(",".join(ids)),
            num_matched > 0,
        )
        for doc_id, (num_words, num_matched, ids) in zip(
            sample_texts, brute_force.contamination(sample_texts.values(), items, 10)
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_overlap(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "max_indexed_bytes", [2**20, 40], ids=["one index", "several parts"]
)
def test_edge_cases_match_reference_without_shuffle(spark, max_indexed_bytes):
    texts = [
        *ODD_TEXTS,
        "WHAT is...the\nheight_of the tower",
        "the height of",
        "the tower seven",
        "eight ZÜRICH zürich's",
        "Without an ID, seven eight",
        f"{random_text(1, 120_000)} height of the hill",
    ]
    rows = [*enumerate(texts), (None, "zürich"), (1, ""), (1, "")]
    expected = brute_force.contamination([text for _, text in rows], BENCHMARK_ITEMS, 4)
    benchmark = with_clashing_columns(
        create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    actual = find_contamination(
        with_clashing_columns(create_documents_df(spark, rows)),
        benchmark,
        4,
        max_indexed_bytes,
    )
    assert_rows_equal(
        actual.drop("spans"),
        [(doc_id, *result) for (doc_id, _), result in zip(rows, expected)],
    )
    assert "Exchange" not in physical_plan(actual)


def test_items_of_varying_length_match_reference_on_two_word_vocabulary(spark):
    texts = [
        " ".join(words)
        for length in range(3, 10)
        for words in product(("ha", "ho"), repeat=length)
    ]
    items = [(item_id, texts[item_id]) for item_id in (1, 11, 30, 77, 150, 400, 900)]
    actual = find_contamination(
        create_documents_df(spark, texts), create_df(spark, items, BENCHMARK_SCHEMA), 8
    )
    expected = brute_force.contamination(texts, items, 8)
    assert_rows_equal(
        actual.drop("spans"),
        [(doc_id, *result) for doc_id, result in enumerate(expected)],
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(TokenizedTexts, "hashes", lambda tokens: tokens.heads(1))
    index = WindowIndex(
        pa.table({"item_id": ["1", "2"], "text": ["red fox", "ripe fig"]}), 2
    )
    tokens = TokenizedTexts(pa.array(["raw fish and a ripe fig"]), ALPHANUMERIC_TABLE)
    assert list(index.occurrences(tokens)) == [([4], 2, {"2"})]


def test_decontaminate_removes_documents_or_spans(spark):
    input_df = with_clashing_columns(
        create_documents_df(spark, ["Größe: Seven, eight! Then more.", "clean", None])
    )
    benchmark = create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    docs_removed, spans_removed = (
        decontaminate(input_df, benchmark, remove=mode)
        for mode in ("documents", "spans")
    )
    assert_rows_equal(docs_removed.select("text"), [("clean",), (None,)])
    assert_rows_equal(
        spans_removed.select("text"), [("Größe: Then more.",), ("clean",), (None,)]
    )
    assert_columns_preserved(docs_removed.union(spans_removed), input_df)


def test_empty_tables(spark, empty_corpus):
    assert_rows_equal(queries.benchmark_overlap(spark, empty_corpus), [])
    assert_rows_equal(
        find_contamination(
            create_documents_df(spark, ["a b"]), create_df(spark, [], BENCHMARK_SCHEMA)
        ),
        [(0, 2, 0, [], [])],
    )
