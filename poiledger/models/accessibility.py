"""Predict POI wheelchair accessibility using logistic regression on hashed tag features."""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.functions.tags import category, tag
from poiledger.functions.text import normalize_text
from poiledger.models.holdout import held_out
from poiledger.workspace import checkpoint_with_metrics

# Feature hashing keeps the model size fixed regardless of operator and tag key cardinality.
HASHED_FEATURES = 2**15
# L2 regularization strength, expressed as the weight of the prior in training rows.
PRIOR_ROWS = 1.5
MAX_ITERATIONS = 30


def wheelchair_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each POI's accessibility probability; the log's flag treats untagged POIs as inaccessible.

    ``accessible`` is the tagged label, with ``limited`` mapped to false. The ``held_out`` rows are
    excluded from training, so they can be used to evaluate ``probability``.
    """
    return predict_accessibility(
        MapArchive(spark, data_dir).base_pois(
            "node_id", held_out(), "lon", "lat", "tags"
        )
    )


def predict_accessibility(pois: DataFrame) -> DataFrame:
    """Return ``node_id``, ``held_out``, the ``accessible`` label and ``probability`` (0.5 without training rows)."""
    wheelchair_tag = tag("wheelchair")
    accessible = F.when(
        wheelchair_tag.isin("yes", "no", "limited"), wheelchair_tag == "yes"
    ).alias("accessible")
    hasher = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=HASHED_FEATURES,
        binary=True,
    )
    features = hasher.transform(
        pois.select(
            "node_id", "held_out", accessible, _feature_tokens().alias("traits")
        )
    )

    labeled = features.where("NOT held_out AND accessible IS NOT NULL").selectExpr(
        "features", "double(accessible) AS label"
    )
    training, metrics = checkpoint_with_metrics(
        labeled, count="count(*)", accessible="coalesce(sum(label), 0)"
    )
    if 0 < metrics["accessible"] < metrics["count"]:
        regression = LogisticRegression(
            regParam=PRIOR_ROWS / metrics["count"],
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
        )
        probability = _probability(regression.fit(training))
    else:
        probability = F.lit((metrics["accessible"] + 1) / (metrics["count"] + 2))
    return features.select(
        "node_id", "held_out", "accessible", probability.alias("probability")
    )


def _probability(model: LogisticRegressionModel) -> Column:
    """Build a column expression that scores the binary ``features`` with the fitted model.

    ``model.transform`` would send the training summary to the tasks. The summary references the
    Spark session, which cannot be serialised once it has observed a metric.
    """
    weights = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    active_indices = F.unwrap_udt("features")["indices"]
    margin = F.aggregate(
        active_indices, F.lit(model.intercept), lambda acc, index: acc + weights[index]
    )
    return 1 / (1 + F.exp(-margin))


def _feature_tokens() -> Column:
    """Build feature tokens from the POI's category, operator, region and tag keys other than ``wheelchair``."""
    attribute_tokens = F.array(
        F.concat(F.lit("category="), category()),
        F.concat(F.lit("operator="), normalize_text(tag("operator"))),
        F.expr("concat('region=', floor(lon / 4), ',', floor(lat / 4))"),
    )
    key_tokens = F.expr(
        "transform(array_remove(tags.k, 'wheelchair'), key -> 'has=' || key)"
    )
    return F.concat(F.array_compact(attribute_tokens), key_tokens)
