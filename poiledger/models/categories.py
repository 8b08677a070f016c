"""Predict a POI's category from its name.

Each word and character n-gram votes for its top category in the training data. The model is a
table and inference is a join, so neither names nor categories have to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.functions.tags import category, tag
from poiledger.functions.text import character_ngrams, normalize_text, split_words
from poiledger.models.holdout import held_out
from poiledger.workspace import prepare_lookup_table, checkpoint_dataframe

# Character n-grams handle misspellings and compound words. A name has many, so they are down-weighted.
NGRAM_LENGTH = 4
NGRAM_WEIGHT = 0.1
# Pseudocount added to each feature's total to reduce the confidence of rare features.
SMOOTHING = 1


def category_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each named POI's category from its name alone, to suggest corrections for vague categories.

    Compare ``predicted`` with ``category`` on the ``held_out`` rows to evaluate the model's
    accuracy.
    """
    pois = MapArchive(spark, data_dir).base_pois(
        "node_id",
        held_out(),
        category().alias("category"),
        normalize_text(tag("name")).alias("name"),
    )
    return predict_categories(pois.dropna()).drop("name")


def predict_categories(pois: DataFrame) -> DataFrame:
    """Add ``predicted`` to rows with ``name``, ``category`` and ``held_out``; null without training rows."""
    keyed_pois = checkpoint_dataframe(pois.withColumn("name_id", F.xxhash64("name")))
    examples = keyed_pois.where("NOT held_out").groupBy("name_id", "category").count()
    features = checkpoint_dataframe(
        _extract_features(keyed_pois.select("name_id", "name").distinct())
    )
    # Scale counts sublinearly so that chains with many branches add weight without dominating.
    feature_counts = (
        features.join(examples, "name_id")
        .groupBy("feature", "category")
        .agg(F.expr("sum(ceil(sqrt(count))) AS n"))
    )
    votes = feature_counts.groupBy("feature").agg(
        F.expr("min_by(category, struct(-n, category)) AS guess"),
        F.expr(f"pow(max(n) / (sum(n) + {SMOOTHING}), 2) AS confidence"),
    )
    predictions = (
        features.join(prepare_lookup_table(votes), "feature")
        .groupBy("name_id", "guess")
        # Integer sums are order-independent, which keeps tie-breaking deterministic.
        .agg(F.expr("sum(bigint(1e6 * weight * confidence)) AS score"))
        .groupBy("name_id")
        .agg(F.expr("min_by(guess, struct(-score, guess)) AS guess"))
    )
    category_counts = examples.groupBy("category").agg(F.sum("count").alias("n"))
    most_common_category = category_counts.selectExpr(
        "min_by(category, struct(-n, category))"
    )
    return keyed_pois.join(prepare_lookup_table(predictions), "name_id", "left").select(
        *pois.columns,
        F.coalesce("guess", most_common_category.scalar()).alias("predicted"),
    )


def _extract_features(names: DataFrame) -> DataFrame:
    tokens = names.withColumn("words", split_words(F.col("name")))
    ngrams = character_ngrams(
        F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")), NGRAM_LENGTH
    )
    return tokens.withColumn("grams", ngrams).selectExpr(
        "name_id",
        f"""inline(concat(
            transform(array_distinct(words), word -> struct(xxhash64('word', word) AS feature, 1D AS weight)),
            transform(grams, gram -> struct(xxhash64('gram', gram) AS feature, {NGRAM_WEIGHT}D AS weight))))""",
    )
