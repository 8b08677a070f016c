"""End-to-end tests from raw documents to token shards, validating each stage against its input."""

from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from poiledger.llm import queries
from poiledger.llm.token_shards import read_token_shards
from poiledger.llm.tokenizing import resolve_vocabulary_path
from tests.llm import brute_force
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    create_documents_df,
    random_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support.archives import read_rows
from tests.support.frames import assert_rows_equal, create_df, collect_dicts


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, tmp_path):
    docs_df = original_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == original_df.dtypes
        stage(spark, docs_df, sample_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(
            pq.read_table(tmp_path / name).sort_by("doc_id").to_pylist()
        )
    non_toxic, deduplicated, decontaminated = (
        {row["doc_id"]: row["text"] for row in rows} for rows in stage_outputs[:3]
    )
    mixture_rows, token_rows = stage_outputs[3:]

    confusion = Counter(
        (row["toxic"], row["doc_id"] in non_toxic)
        for row in read_rows(sample_dir, "labels")
    )
    assert (
        confusion[0, False] < 0.03 * confusion[0, True]
        and confusion[1, True] < 0.25 * confusion[1, False]
    )
    assert list(deduplicated) == [
        doc_id
        for doc_id, *_, is_retained in brute_force.near_duplicate_groups(non_toxic, 5)
        if is_retained
    ]
    benchmark_items = [
        (item["item_id"], item["text"]) for item in read_rows(sample_dir, "benchmark")
    ]
    overlaps = brute_force.contamination(
        deduplicated.values(), benchmark_items, queries.BENCHMARK_WINDOW_WORDS
    )
    assert list(decontaminated) == [
        doc_id for doc_id, (_, overlap, _) in zip(deduplicated, overlaps) if not overlap
    ]
    assert len(non_toxic) > len(deduplicated) > len(decontaminated)

    words_in, words_out = (
        sum(len(brute_force.words(row["text"])) for row in rows)
        for rows in stage_outputs[2:4]
    )
    assert (
        abs(words_out - 1.5 * words_in)
        <= len({row["source"] for row in mixture_rows}) / 2
    )
    assert all(
        decontaminated[row["doc_id"]].startswith(row["text"])
        and row["n_chars"] == len(row["text"])
        for row in mixture_rows
    )
    token_rows.sort(key=lambda row: row["start"])
    assert [row["doc_id"] for row in token_rows] == [
        row["doc_id"] for row in mixture_rows
    ]
    assert [row["start"] for row in token_rows] == list(
        accumulate((row["n_tokens"] for row in token_rows[:-1]), initial=0)
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    long_text = random_text(1, 30_000)
    short_text = "a short one"
    rows = [
        (1, None),
        (2, " "),
        (3, short_text),
        (3, short_text),
        (None, "no id"),
        (4, "a leaked answer"),
    ]
    rows.append((5, long_text, "xx", "big"))
    corpus = write_corpus(
        spark,
        tmp_path,
        documents=with_clashing_columns(create_documents_df(spark, rows)),
        benchmark=create_df(spark, [(1, "Leaked answer")], BENCHMARK_SCHEMA),
    )
    result_df = corpus_pipeline.run(spark, corpus, f"{tmp_path}/shards")

    assert_rows_equal(result_df.select("doc_id"), [(3,), (5,), (None,)] * 2)
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(queries.TOKENIZER_FILE))
    )
    texts = [
        tokenizer.decode(row["ids"][:-1])
        for row in collect_dicts(read_token_shards(spark, f"{tmp_path}/shards"))
    ]
    assert Counter(texts) == {
        short_text: 2,
        "no id": 2,
        long_text: 1,
        " ".join(long_text.split()[:14_998]): 1,
    }


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert_rows_equal(corpus_pipeline.run(spark, empty_corpus), [])
