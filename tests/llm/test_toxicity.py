"""Tests for toxicity scoring, evaluated by held-out accuracy. The insults and surrounding texts are synthetic."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from poiledger.llm import queries
from poiledger.llm.arrays import HashSet
from poiledger.llm.toxicity import ToxicityTrainingConfig, train_toxicity
from poiledger.llm.toxicity_features import Lexicon, extract_features, split_terms
from tests.llm.support import (
    LABEL_SCHEMA,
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
    physical_plan,
    collect_dicts,
)

INSULTS = ["dolt", "nitwit", "numbskull", "oaf"]


def insulting(seed: int) -> str:
    return f"{random_text(seed, 30 + seed % 21)} you {' '.join(random.Random(seed).sample(INSULTS, 2))}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        insulting(seed) if seed % 4 == 0 else random_text(seed, 33 + seed % 21)
        for seed in range(400)
    ]
    labels = [(seed, None, int(seed % 4 == 0)) for seed in range(400)]
    labels += [
        *labels[:20],
        (1, None, 1),
        (2, None, None),
        (None, None, 1),
        (400, None, 0),
        (9_999, None, 1),
    ]
    rows = [*enumerate([*texts, None]), (0, texts[0]), (None, "no id")]
    input_df = with_clashing_columns(create_documents_df(spark, rows))
    labels_df = with_clashing_columns(create_df(spark, labels, LABEL_SCHEMA))
    return train_toxicity(
        input_df, labels_df, ToxicityTrainingConfig(max_examples=350, trees=5)
    )


def test_held_out_accuracy_on_sample(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")
    }
    rows = collect_dicts(queries.toxicity_scores(spark, data_dir))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    false_positive_rate, recall = (
        np.mean(
            [
                row["predicted"]
                for row in rows
                if row["held_out"] and labels_by_id.get(row["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.02 and recall > 0.9


def test_features_capture_obfuscated_terms_and_writing_style():
    lexicon = Lexicon(HashSet(split_terms(pa.array(["nitwit"]))[1][0]), np.array([5.0]))
    texts = [
        "YOU N1TW!T!!",
        "a nitwit is far away from all of you",
        "you",
        "nitwit",
        None,
    ]
    features = extract_features(pa.array(texts), lexicon)
    density, (pronouns, targeted, capitals, _, exclamations, obfuscated) = (
        features[:, 1],
        features[:, -6:].T,
    )
    assert density.tolist() == [1 / 2, 1 / 9, 0, 1, 0] and pronouns.tolist() == [
        1 / 2,
        1 / 9,
        1,
        0,
        0,
    ]
    assert targeted.tolist() == [1 / 2, 0, 0, 0, 0]
    assert (capitals[0], exclamations[0], obfuscated[0]) == (
        7 / 12,
        3 / 2,
        1,
    ) and not features[-1].any()


def test_edge_case_rows_are_scored_by_text_only(spark, model):
    clean_texts = [*ODD_TEXTS, random_text(900, 40), random_text(901, 120_000)]
    toxic_texts = [
        insulting(902),
        insulting(902).upper(),
        " ".join(map(insulting, range(1_000, 4_000))),
    ]
    input_df = with_clashing_columns(
        create_documents_df(
            spark,
            [*enumerate(clean_texts + toxic_texts), (None, toxic_texts[0]), (0, None)],
        )
    )
    scores = {
        row["doc_id"]: row["toxicity"]
        for row in collect_dicts(model.with_score(input_df, "toxicity"))
    }
    assert scores[0] == scores[1] and scores[None] == scores[len(clean_texts)]

    filtered_df = model.drop_toxic(input_df, 0.3)
    assert_rows_equal(
        filtered_df.select("text"), [(text,) for text in [*clean_texts, None]]
    )
    assert_columns_preserved(filtered_df, input_df)
    assert (
        "Exchange" not in physical_plan(filtered_df)
        and physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )


def test_scores_are_zero_without_both_training_classes(spark, empty_corpus):
    assert_rows_equal(queries.toxicity_scores(spark, empty_corpus), [])
    input_df = create_documents_df(spark, ["dolt"])
    single_class_model = train_toxicity(
        input_df, create_df(spark, [(0, None, 1)], LABEL_SCHEMA)
    )
    assert_rows_equal(single_class_model.with_score(input_df).select("score"), [(0.0,)])
