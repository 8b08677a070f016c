"""Tests for quality scoring, evaluated by held-out accuracy. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from poiledger.llm import queries
from poiledger.llm.quality import CoTrainingConfig, calibrate, co_train, score_quality
from tests.llm.support import (
    LABEL_SCHEMA,
    ODD_TEXTS,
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


def low_quality_text(seed: int) -> str:
    return f"{random_text(seed, 2).upper()}!!!\n" * 30


def test_held_out_accuracy_on_sample(spark, sample_dir, sample_texts):
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    rows = collect_dicts(queries.quality_scores(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(sample_texts)
    held_out_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    assert (
        np.mean(
            [row["predicted"] == labels_by_id[row["doc_id"]] for row in held_out_rows]
        )
        > 0.95
    )


def test_co_training_learns_features_seen_only_in_unlabelled_data(spark):
    """Bin 1 is positive and bin 0 negative in both views. Other bins co-occur with them only in unlabelled data."""
    schema = pa.schema(
        {
            "content": pa.list_(pa.int32()),
            "page": pa.list_(pa.int32()),
            "label": pa.int32(),
        }
    )
    examples = pa.table(
        {"content": [[0], [1]] * 100, "page": [[0], [1]] * 100, "label": [0, 1] * 100},
        schema,
    )
    unlabelled_rows = [
        (index, *views)
        for index, views in enumerate(
            [([1], [3]), ([0], [2]), ([5], [1]), ([4], [0])] * 30
        )
    ]
    unlabelled_df = create_df(
        spark, unlabelled_rows, "lot bigint, content array<int>, page array<int>"
    )

    baseline, co_trained = (
        co_train(examples, unlabelled_df, CoTrainingConfig(exchanges=rounds))
        for rounds in (0, 2)
    )
    for view, positive_bin, negative_bin in (("page", 3, 2), ("content", 5, 4)):
        assert baseline[view][0, positive_bin] == baseline[view][0, negative_bin]
        assert (
            co_trained[view][0, positive_bin] > 1
            and co_trained[view][0, negative_bin] < -1
        )


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(1)
    true_log_odds = rng.normal(size=20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-true_log_odds))
    assert calibrate(10 * true_log_odds + 5, labels) == pytest.approx(
        (0.1, -0.5), abs=0.05
    )


def test_handles_edge_case_rows(spark):
    texts = [
        low_quality_text(seed) if seed % 3 == 0 else random_text(seed, 60)
        for seed in range(150)
    ]
    rows = [
        (seed, text, None, "spam" if seed % 3 == 0 else None)
        for seed, text in enumerate(texts)
    ]
    rows += [
        *enumerate([*ODD_TEXTS, random_text(1, 120_000)], 200),
        rows[149],
        (None, *rows[149][1:]),
    ]
    labels = [(seed, int(seed % 3 > 0), None) for seed in range(60)]
    labels += [
        *labels[:5],
        (1, 0, None),
        (2, None, None),
        (None, 1, None),
        (999, 0, None),
    ]
    input_df = with_clashing_columns(create_documents_df(spark, rows))
    labels_df = with_clashing_columns(create_df(spark, labels, LABEL_SCHEMA))

    scored_rows = collect_tuples(
        score_quality(
            input_df,
            labels_df,
            ["source", "n_chars", "page", "a.b"],
            CoTrainingConfig(exchanges=1),
        )
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, *scores in scored_rows for score in scores
    )
    scores_by_id = {doc_id: scores for doc_id, *scores in scored_rows}
    assert all(
        (score > 0.5) == (seed % 3 > 0)
        for seed in range(150)
        for score in scores_by_id[seed]
    )
    assert scores_by_id[None] == scores_by_id[149]


def test_handles_empty_tables(spark, empty_corpus):
    assert_rows_equal(queries.quality_scores(spark, empty_corpus), [])
    assert_rows_equal(
        score_quality(
            create_documents_df(spark, ["text"]), create_df(spark, [], LABEL_SCHEMA)
        ),
        [(0, 0.5, 0.5, 0.5)],
    )
