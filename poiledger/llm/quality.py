"""Score document quality from a small labelled set using co-training (Blum and Mitchell, COLT 1998).

One classifier uses only content features and the other only page features. In each round, each classifier
pseudo-labels the unlabelled documents it is most confident about, and the other trains on them. Both are then
calibrated on held-out labels, and their log odds are summed.

Feature extraction, selection and scoring run over all documents in Spark. Only a bounded sample is fitted locally.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiledger.llm.quality_views import BINS, content_view, page_view
from poiledger.llm.tables import binary_labels
from poiledger.operators.sets import union
from poiledger.workspace import prepare_lookup_table, checkpoint_dataframe

OTHER_VIEW = {"content": "page", "page": "content"}
CALIBRATE_EVERY = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    #: Maximum number of labelled documents to use, sampled by hash.
    max_examples: int = 50_000
    exchanges: int = 3
    #: Maximum pseudo-labels per view per round, as a fraction of the number of labelled examples.
    pseudo_label_share: float = 0.25
    #: Minimum predicted probability required to assign a pseudo-label.
    confidence: float = 0.9
    #: Sample weight of a pseudo-label. Ground-truth labels have weight 1.
    pseudo_label_weight: float = 0.3
    seed: int = 0


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = (),
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return ``doc_id``, calibrated ``content_score`` and ``page_score``, and the combined ``score`` for each row.

    Each score is the probability that ``labels.quality`` is 1. ``metadata_cols`` lists the columns used as page
    features, such as source or host; other columns are ignored.

    Null, conflicting and unmatched labels are ignored. Unless the training set has both classes, all scores
    fall back to the positive rate, smoothed towards 0.5. Null text is treated as empty, null metadata as a
    separate category, and text is never truncated. Duplicate rows count once in training and get identical
    scores. Empty input returns no rows.
    """
    views = [
        content_view("text").alias("content"),
        page_view(documents, metadata_cols).alias("page"),
    ]
    features = checkpoint_dataframe(documents.select("doc_id", *views))
    valid_labels = prepare_lookup_table(binary_labels(labels, "quality"))
    keyed_features = features.withColumn(
        "lot", F.xxhash64(F.lit(config.seed), "doc_id", "content", "page")
    )
    examples = (
        keyed_features.join(valid_labels, "doc_id")
        .distinct()
        .orderBy("lot")
        .limit(config.max_examples)
        .toArrow()
    )
    is_calibration = np.arange(len(examples)) % CALIBRATE_EVERY == CALIBRATE_EVERY - 1
    train_set = examples.filter(~is_calibration)
    calibration_set = examples.filter(is_calibration)
    prior = (examples["label"].to_numpy().sum() + 1) / (len(examples) + 2)
    if len(train_set["label"].unique()) < 2:
        return features.select(
            "doc_id",
            *(
                F.lit(prior).alias(f"{prefix}score")
                for prefix in ("content_", "page_", "")
            ),
        )

    unlabelled = checkpoint_dataframe(
        keyed_features.join(valid_labels, "doc_id", "left_anti")
        .drop("doc_id")
        .distinct()
    )
    weights = co_train(train_set, unlabelled, config)
    calibration_labels = calibration_set["label"].to_numpy()
    scores = []
    log_odds_sum = 0.0
    log_odds_sum_col = F.lit(0.0)
    for view in OTHER_VIEW:
        log_odds = _log_odds(
            weights[view], _to_bin_matrix(calibration_set, view, len(weights[view]))
        )
        slope, intercept = calibrate(log_odds, calibration_labels)
        calibrated = _log_odds_column(weights[view], view) * slope + intercept
        scores.append(_sigmoid_column(calibrated).alias(f"{view}_score"))
        log_odds_sum = log_odds_sum + log_odds * slope + intercept
        log_odds_sum_col = log_odds_sum_col + calibrated
    # Both views' log odds include the prior, and the views are not fully independent, so calibrate the sum too.
    slope, intercept = calibrate(log_odds_sum - _logit(prior), calibration_labels)
    combined = (log_odds_sum_col - _logit(prior)) * slope + intercept
    return features.select("doc_id", *scores, _sigmoid_column(combined).alias("score"))


def co_train(
    examples: pa.Table, unlabelled: DataFrame, config: CoTrainingConfig
) -> dict[str, np.ndarray]:
    """Co-train the classifiers by exchanging pseudo-labels on ``unlabelled``, and return each view's weights."""
    positive_rate = examples["label"].to_numpy().mean()
    max_pseudo_labels = config.pseudo_label_share * len(examples)
    train_sets = {view: examples.select([view, "label"]) for view in OTHER_VIEW}

    def fit_view(view: str) -> np.ndarray:
        sample_weights = np.where(
            np.arange(len(train_sets[view])) < len(examples),
            1,
            config.pseudo_label_weight,
        )
        return fit_binned_logistic_regression(
            _to_bin_matrix(train_sets[view], view, len(examples[view][0])),
            train_sets[view]["label"].to_numpy(),
            sample_weights,
        )

    weights = {view: fit_view(view) for view in OTHER_VIEW}
    for _ in range(config.exchanges):
        selected = checkpoint_dataframe(
            union(
                _select_pseudo_labels(
                    unlabelled,
                    view,
                    weights[view],
                    label,
                    round(max_pseudo_labels * class_fraction),
                    config.confidence,
                )
                for view in OTHER_VIEW
                for label, class_fraction in (
                    (1, positive_rate),
                    (0, 1 - positive_rate),
                )
            )
        )
        pseudo_labelled = selected.toArrow().sort_by("lot")
        if not len(pseudo_labelled):
            break
        for teacher, student in OTHER_VIEW.items():
            new_examples = pseudo_labelled.filter(
                pc.field("teacher") == teacher
            ).select([student, "label"])
            train_sets[student] = pa.concat_tables(
                [train_sets[student], new_examples], promote_options="default"
            )
            weights[student] = fit_view(student)
        unlabelled = unlabelled.join(
            prepare_lookup_table(selected.select("lot")), "lot", "left_anti"
        )
    return weights


def fit_binned_logistic_regression(
    bins: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    n_iterations: int = 40,
) -> np.ndarray:
    """Fit ridge logistic regression with one weight per feature and bin, using per-feature Newton steps."""
    weights = np.zeros((bins.shape[1], BINS))
    bias = _logit(np.average(labels, weights=sample_weights))
    log_odds = np.full(len(labels), bias)
    for _ in range(n_iterations):
        for feature_weights, feature_bins in zip(weights, bins.T):
            probs = _sigmoid(log_odds)
            gradient = (
                np.bincount(feature_bins, sample_weights * (labels - probs), BINS)
                - feature_weights
            )
            step = np.clip(
                gradient
                / (
                    np.bincount(
                        feature_bins, sample_weights * probs * (1 - probs), BINS
                    )
                    + 1
                ),
                -1,
                1,
            )
            feature_weights += step
            log_odds += step[feature_bins]
    weights[0] += bias
    return weights


def calibrate(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept for Platt scaling (Platt, 1999). With few labels they stay close to 1 and 0."""
    inputs = np.column_stack([log_odds, np.ones(len(labels))])
    coefs = identity_coefs = np.array([1.0, 0.0])
    for _ in range(100):
        probs = _sigmoid(inputs @ coefs)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (labels - probs) + identity_coefs - coefs
        )
        coefs = coefs + step / max(1, 4 * np.abs(step).max())
    return float(coefs[0]), float(coefs[1])


def _select_pseudo_labels(
    unlabelled: DataFrame,
    view: str,
    weights: np.ndarray,
    label: int,
    max_rows: int,
    min_confidence: float,
) -> DataFrame:
    scored = unlabelled.withColumn(
        "sureness", _log_odds_column(weights, view) * (2 * label - 1)
    )
    most_confident = (
        scored.where(F.col("sureness") >= _logit(min_confidence))
        .orderBy(F.desc("sureness"), "lot")
        .limit(max_rows)
    )
    return most_confident.select(
        "lot", *OTHER_VIEW, F.lit(label).alias("label"), F.lit(view).alias("teacher")
    )


def _to_bin_matrix(examples: pa.Table, view: str, n_features: int) -> np.ndarray:
    return examples[view].combine_chunks().flatten().to_numpy().reshape(-1, n_features)


def _log_odds(weights: np.ndarray, bins: np.ndarray) -> np.ndarray:
    return weights[np.arange(len(weights)), bins].sum(axis=1)


def _log_odds_column(weights: np.ndarray, view: str) -> Column:
    terms = (
        f"from_json('{feature_weights.tolist()}', 'array<double>')[{view}[{i}]]"
        for i, feature_weights in enumerate(weights)
    )
    return F.expr(" + ".join(terms))


def _logit(prob: float) -> float:
    return float(np.log(prob / (1 - prob)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _sigmoid_column(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2
