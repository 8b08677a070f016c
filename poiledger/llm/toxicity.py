"""Estimate toxicity probability with gradient-boosted trees over dense features and isotonic calibration.

The lexicons are also learned from the labels, so the model supports any language in the labelled data. To avoid
target leakage, which would make the trees overrate the lexicons, training features are computed out of fold:
the examples are split into folds, and each fold is featurized with lexicons built from the other folds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poiledger.llm.arrays import (
    HashSet,
    list_array,
    mix64,
    release_memory,
    text_chunks,
    make_text_udf,
)
from poiledger.llm.tables import ScratchDirectory, binary_labels, unique_column_name
from poiledger.llm.toxicity_features import (
    LEXICON_WEIGHTS,
    Lexicon,
    extract_features,
    split_terms,
)
from poiledger.llm.words import LOWERCASE_TABLE, TokenizedTexts
from poiledger.sources.tables import literal_dataframe
from poiledger.workspace import prepare_lookup_table, checkpoint_with_metrics

# Fold 0 is held out for calibration; the trees are trained on the others.
FOLDS = 4
EXAMPLES_PER_TASK = 10_000
# Weight of the uncalibrated probability in the score. Preserves ranking where the isotonic curve is flat.
TIE_BREAK = 0.001


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    #: Maximum number of labelled documents to train on, sampled by hash.
    max_examples: int = 30_000
    #: Maximum number of words and stems in the lexicons; the highest-weighted ones are kept.
    max_terms: int = 50_000
    trees: int = 20
    depth: int = 3
    step_size: float = 0.2
    #: Minimum examples per leaf, so that a few mislabelled examples cannot form their own leaf.
    leaf_examples: int = 5
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    #: None if the training data did not contain both classes.
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def with_score(self, documents: DataFrame, score_col: str = "score") -> DataFrame:
        """Set ``score_col`` to the probability (0 to 1) that the full ``text`` is toxic, preserving other columns.

        The score depends only on the text, so identical texts score the same, and null is treated as empty. No
        shuffle is needed. A model without trees scores every row 0, and an empty input returns no rows.
        """
        if self.trees is None:
            return documents.withColumn(score_col, F.lit(0.0))
        reserved = documents.withColumn(score_col, F.lit(0.0))
        vector_col, raw_col, prob_col = (
            unique_column_name(reserved, name) for name in ("vector", "raw", "chance")
        )
        lexicon = self.lexicon
        features_udf = make_text_udf(
            lambda texts: list_array(extract_features(texts, lexicon)), "array<double>"
        )
        trees = self.trees.copy().setFeaturesCol(vector_col).setProbabilityCol(raw_col)
        predictions = trees.transform(
            documents.withColumn(vector_col, array_to_vector(features_udf("text")))
        )
        calibration = (
            self.calibration.copy().setFeaturesCol(raw_col).setPredictionCol(prob_col)
        )
        calibrated = calibration.transform(
            predictions.withColumn(raw_col, vector_to_array(F.col(raw_col))[1])
        )
        score = F.col(prob_col) + TIE_BREAK * (F.col(raw_col) - F.col(prob_col))
        return calibrated.withColumn(score_col, score).drop(
            vector_col, raw_col, prob_col
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        score_col = unique_column_name(documents, "score")
        return (
            self.with_score(documents, score_col)
            .where(F.col(score_col) < threshold)
            .drop(score_col)
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Null, conflicting and unmatched labels are ignored. Exact duplicates and most near-duplicates are removed, as
    the words of one heavily duplicated document would otherwise be learned as toxic terms. The model has no trees
    unless the training data contains both classes.
    """
    sample_key = F.xxhash64(F.lit(config.seed), "doc_id")
    sampled = binary_labels(labels, "toxic").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled = prepare_lookup_table(
        sampled.orderBy(sample_key, "doc_id").limit(config.max_examples)
    )
    labelled = (
        documents.select("doc_id", "text")
        .join(sampled, "doc_id")
        .withColumn("family", _minhash_key("text"))
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy("family", "label").orderBy(F.xxhash64("text"))
        )
        == 1
    )
    fold = F.pmod(F.xxhash64("family"), F.lit(FOLDS)).alias("fold")
    with ScratchDirectory(documents.sparkSession, "toxicity") as scratch:
        examples = scratch.table(
            labelled.withColumn("first", is_first)
            .where("first")
            .select("text", "label", fold)
        )
        lexicon, *fold_lexicons = _build_lexicons(examples, config.max_terms)
        featurized, counts = checkpoint_with_metrics(
            examples.select(
                "label", "fold", _features_by_fold(fold_lexicons).alias("features")
            ),
            rows="count(*)",
            toxic="count_if(fold > 0 AND label = 1)",
            clean="count_if(fold > 0 AND label = 0)",
        )
    if not counts["toxic"] or not counts["clean"]:
        return ToxicityModel(lexicon)

    featurized = featurized.coalesce(counts["rows"] // EXAMPLES_PER_TASK + 1)
    featurized = featurized.withColumn("features", array_to_vector(F.col("features")))
    classifier = GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.step_size,
        minInstancesPerNode=config.leaf_examples,
        maxBins=128,
        seed=config.seed,
    )
    trees = (
        classifier.fit(featurized.where("fold > 0"))
        .setPredictionCol("")
        .setRawPredictionCol("")
    )
    scores = trees.transform(featurized.where("fold = 0")).select(
        vector_to_array(F.col("probability"))[1], "label"
    )
    # Two anchor points make the calibration curve span 0 to 1, however few examples the fold has.
    anchors = literal_dataframe(
        documents.sparkSession, [(0.0, 0), (1.0, 1)], "features double, label int"
    )
    return ToxicityModel(
        lexicon, trees, IsotonicRegression().fit(anchors.union(scores))
    )


def _minhash_key(text_col: str) -> Column:
    """Return the minimum hash over four-word shingles, which near-duplicates usually share."""

    def compute_minhash(texts: pa.Array) -> pa.Array:
        shingles, offsets = TokenizedTexts(texts, LOWERCASE_TABLE).shingles(4)
        minima = np.minimum.reduceat(
            np.append(shingles.view(np.int64), np.iinfo(np.int64).max), offsets[:-1]
        )
        return pa.array(np.where(np.diff(offsets) > 0, minima, 0))

    return make_text_udf(compute_minhash, "bigint")(text_col)


def _build_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return the lexicon built from all examples, followed by the out-of-fold lexicon for each fold."""
    cells = [f"{label}_{fold}" for fold in range(FOLDS) for label in ("clean", "toxic")]
    with_cell = examples.selectExpr("text", "2 * fold + label AS cell")
    sizes = dict.fromkeys(cells, 0) | {
        cells[cell]: size for cell, size in with_cell.groupBy("cell").count().collect()
    }
    partial_counts = with_cell.mapInArrow(
        _count_terms, "term bigint, holders array<int>"
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(F.col("holders")[i]).alias(cell) for i, cell in enumerate(cells))
    )

    def build_weight_expr(excluded_fold: int | None) -> str:
        """Build SQL for the log odds ratio between toxic and clean documents, minus one standard error."""
        log_odds, variance = [], []
        for label in ("toxic", "clean"):
            included = [
                f"{label}_{fold}" for fold in range(FOLDS) if fold != excluded_fold
            ]
            doc_freq = f"({' + '.join(included)} + 0.5D)"
            log_odds.append(
                f"ln({doc_freq} / ({sum(sizes[cell] for cell in included) + 1} - {doc_freq}))"
            )
            variance.append(f"1 / {doc_freq}")
        return f"{' - '.join(log_odds)} - sqrt({' + '.join(variance)})"

    weighted = counts.selectExpr(
        "term",
        f"array({', '.join(map(build_weight_expr, [None, *range(FOLDS)]))}) AS weights",
    )
    informative = weighted.where(F.array_max("weights") >= LEXICON_WEIGHTS[0])
    top_terms = (
        informative.orderBy(F.array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    hashes = top_terms["term"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    terms = HashSet(hashes[order])
    weights = (
        top_terms["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FOLDS + 1)[order]
    )
    return [Lexicon(terms, column.copy()) for column in weights.T]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per chunk, broken down by (fold, label) cell."""
    for batch in batches:
        for chunk in text_chunks(batch["text"], 2 * 2**20):
            words, term_hashes = split_terms(batch["text"][chunk])
            rows = np.repeat(np.arange(len(words.counts)), words.counts)
            for hashes in term_hashes:
                _, first_indices = np.unique(
                    hashes + mix64(rows.view(np.uint64)), return_index=True
                )
                terms, term_indices = np.unique(
                    hashes[first_indices], return_inverse=True
                )
                doc_freqs = np.zeros((len(terms), 2 * FOLDS), np.int32)
                np.add.at(
                    doc_freqs,
                    (
                        term_indices,
                        batch["cell"][chunk].to_numpy()[rows[first_indices]],
                    ),
                    1,
                )
                yield pa.record_batch(
                    {"term": terms.view(np.int64), "holders": list_array(doc_freqs)}
                )
    release_memory()


def _features_by_fold(lexicons: list[Lexicon]) -> Column:
    def featurize(texts: pa.Array, folds: pa.Array) -> pa.Array:
        folds = folds.to_numpy()
        fold_features = [
            extract_features(texts.filter(folds == fold), lexicons[fold])
            for fold in np.unique(folds)
        ]
        return list_array(
            np.concatenate(fold_features)[np.argsort(np.argsort(folds, kind="stable"))]
        )

    return make_text_udf(featurize, "array<double>")("text", "fold")
