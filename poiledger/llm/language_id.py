"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as a unit TF-IDF vector of hashed character n-grams. Training examples are clustered
per language, so that different scripts, registers and text lengths get their own centroids. A text is rejected
if it is much further from its nearest centroid than that language's examples of similar length are.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poiledger.llm.arrays import list_array, make_text_udf
from poiledger.workspace import prepare_lookup_table

UNDETERMINED = "und"
# No letter has a higher code point.
MAX_CODE_POINT = 0x3FFFF
LENGTH_BUCKETS = 33
BLANK, MARK, LETTER = range(3)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    longest_gram: int = 3
    hash_bits: int = 15
    centroids: int = 4
    #: Maximum distinct texts to cluster per language, sampled by hash. All other steps use every example.
    max_examples: int = 500
    #: Training fails above this limit. Bounds the model size, which is ``4 * centroids << hash_bits`` bytes per language.
    max_languages: int = 256
    #: Reject a text whose similarity is more than this many standard deviations below 90% of the mean.
    rejection_deviations: float = 4.0
    #: Minimum number of examples needed to fit the similarity threshold of a length bucket.
    min_examples: int = 10


@dataclass(frozen=True)
class Vectoriser:
    longest_gram: int
    hash_bits: int
    #: Character class (``BLANK``, ``MARK`` or ``LETTER``), indexed by code point.
    kinds: np.ndarray
    idf: np.ndarray | None = None

    def grams(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices and counts of a text's hashed n-grams, or empty arrays if it has no letters.

        Each run of characters other than letters and marks is collapsed into a single space.
        """
        codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), "<u4")
        char_classes = self.kinds.take(codes, mode="clip")
        if char_classes.max() < LETTER:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        non_blank = char_classes > BLANK
        codes = np.where(non_blank, codes, np.uint32(ord(" ")))[
            np.append(True, non_blank[1:] | non_blank[:-1])
        ]
        hashes = np.zeros(len(codes) + 1, np.uint32)
        indices = []
        for offset in range(self.longest_gram):
            hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ codes[offset:]) * np.uint32(
                0x9E3779B1
            )
            indices.append(hashes >> (32 - self.hash_bits))
        return np.unique(np.concatenate(indices), return_counts=True)

    def weigh(self, indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Convert the output of :meth:`grams` to a unit TF-IDF vector, using square-root term frequencies."""
        weights = np.sqrt(counts, dtype=np.float32) * self.idf[indices]
        return weights / np.linalg.norm(weights)


@dataclass(frozen=True)
class LanguageModel:
    vectoriser: Vectoriser
    languages: list[str]
    #: One column per centroid. ``owners`` holds the language index of each centroid.
    centroids: np.ndarray
    owners: np.ndarray
    #: Minimum accepted similarity, indexed by language and length bucket.
    floors: np.ndarray

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, the ``nearest`` language, its cosine ``similarity``, ``rejected`` and ``lang`` per row.

        ``lang`` is ``nearest``, or ``und`` if rejected. Both are ``und``, with similarity 0, if the text is null
        or has no letters, or if the model has no languages. Predictions depend only on the full text, so duplicate
        rows get the same result. Ties go to the first language in code point order. Other columns are ignored,
        and empty input returns no rows. No shuffle is required.
        """
        predictions = documents.select(
            "doc_id", self.verdict("text").alias("verdict")
        ).select("doc_id", "verdict.*")
        lang = F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("nearest"))
        return predictions.withColumn("lang", lang).drop("length_class")

    def verdict(self, text: Column | str) -> Column:
        arrow_type = pa.struct(
            {
                "nearest": pa.string(),
                "similarity": pa.float64(),
                "rejected": pa.bool_(),
                "length_class": pa.int32(),
            }
        )
        return make_text_udf(
            lambda texts: pa.array(
                [self._judge(value) for value in texts.to_pylist()], arrow_type
            ),
            "struct<nearest: string, similarity: double, rejected: boolean, length_class: int>",
        )(text)

    def _judge(self, text: str | None) -> tuple[str, float, bool, int]:
        indices, counts = self.vectoriser.grams(text)
        if not len(indices) or not self.languages:
            return UNDETERMINED, 0.0, True, 0
        similarities = self.vectoriser.weigh(indices, counts) @ self.centroids.take(
            indices, axis=0
        )
        nearest = np.argmax(similarities.round(6))
        lang_index = self.owners[nearest]
        similarity = min(float(similarities[nearest]), 1.0)
        length_bucket = int(counts.sum()).bit_length()
        rejected = bool(similarity < self.floors[lang_index, length_bucket])
        return self.languages[lang_index], similarity, rejected, length_bucket


def train_language_model(
    documents: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train on rows with a non-null ``lang`` and a letter in ``text``. Without any, the model has no languages."""
    examples = documents.select("text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_stats = prepare_lookup_table(
        examples.groupBy("lang").agg(
            F.count("*").alias("size"), F.min(_text_hash_fraction()).alias("least_lot")
        )
    )
    n_languages, n_examples = lang_stats.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    if n_languages > config.max_languages:
        raise ValueError(
            f"{n_languages} languages are more than max_languages, {config.max_languages}"
        )

    vectoriser = _fit_idf(
        Vectoriser(config.longest_gram, config.hash_bits, _build_char_class_table()),
        examples,
        n_examples,
    )
    sampled = examples.join(lang_stats, "lang").where(
        _text_hash_fraction()
        <= F.greatest(config.max_examples / F.col("size"), "least_lot")
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(_text_hash_fraction())
    )
    sampled = sampled.select("lang", "text").distinct().withColumn("place", sample_rank)

    def fit_language(key, table):
        texts = table.sort_by("place")["text"].to_pylist()
        centroids = list_array(fit_centroids(texts, vectoriser, config.centroids))
        return pa.table(
            {"lang": pa.repeat(key[0], len(centroids)), "centroid": centroids}
        )

    by_language = sampled.where(F.col("place") <= config.max_examples).groupBy("lang")
    table = (
        by_language.applyInArrow(fit_language, "lang string, centroid array<float>")
        .toArrow()
        .sort_by("lang")
    )
    languages, lang_indices = np.unique(
        np.array(table["lang"].to_pylist(), object), return_inverse=True
    )
    centroids = (
        table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 2**config.hash_bits)
        .T.copy()
    )
    model = LanguageModel(
        vectoriser,
        languages.tolist(),
        centroids,
        lang_indices,
        np.zeros((len(languages), LENGTH_BUCKETS)),
    )
    return replace(model, floors=_fit_similarity_thresholds(model, examples, config))


def fit_centroids(
    texts: list[str], vectoriser: Vectoriser, n_clusters: int, n_iterations: int = 20
) -> np.ndarray:
    """Fit up to ``n_clusters`` unit centroids with spherical k-means, initialised from the first ``texts``."""
    ngrams = [vectoriser.grams(text) for text in texts]
    active_features = np.unique(np.concatenate([indices for indices, _ in ngrams]))
    vectors = np.zeros((len(texts), len(active_features)), np.float32)
    for vector, (indices, counts) in zip(vectors, ngrams):
        vector[np.searchsorted(active_features, indices)] = vectoriser.weigh(
            indices, counts
        )
    centres = vectors[:n_clusters]
    for _ in range(n_iterations):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = (np.unique(nearest)[:, None] == nearest).astype(np.float32) @ vectors
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    centroids = np.zeros((len(centres), 2**vectoriser.hash_bits), np.float32)
    centroids[:, active_features] = centres
    return centroids


def _fit_idf(
    vectoriser: Vectoriser, examples: DataFrame, n_examples: int
) -> Vectoriser:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(2**vectoriser.hash_bits, np.int64)
        for batch in batches:
            for text in batch["text"]:
                doc_freqs[vectoriser.grams(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"slot": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_doc_freqs, "slot bigint, holders bigint"
    )
    totals = (
        partial_counts.groupBy("slot").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.bincount(
        totals["slot"].to_numpy(), totals["holders"].to_numpy(), 2**vectoriser.hash_bits
    )
    return replace(
        vectoriser,
        idf=(np.log((1 + n_examples) / (1 + doc_freqs)) + 1).astype(np.float32),
    )


def _fit_similarity_thresholds(
    model: LanguageModel, examples: DataFrame, config: LanguageTrainingConfig
) -> np.ndarray:
    """Fit a rejection threshold for each language and length bucket.

    A bucket with too few examples inherits the next shorter bucket's threshold, since similarity grows with length.
    """
    predictions = examples.select(
        "lang", model.verdict("text").alias("verdict")
    ).select("lang", "verdict.*")
    by_bucket = predictions.where("lang = nearest").groupBy("lang", "length_class")
    thresholds = np.zeros_like(model.floors)
    bucket_stats = by_bucket.agg(
        F.count("*"), F.avg("similarity"), F.stddev_pop("similarity")
    ).collect()
    for lang, length_bucket, n_examples, mean, stddev in sorted(bucket_stats):
        if n_examples >= config.min_examples:
            thresholds[model.languages.index(lang), length_bucket:] = (
                0.9 * mean - config.rejection_deviations * stddev
            )
    return thresholds


def _text_hash_fraction() -> Column:
    return F.xxhash64("text") / 2.0**64 + 0.5


def _build_char_class_table() -> np.ndarray:
    categories = (
        unicodedata.category(chr(code))[0] for code in range(MAX_CODE_POINT + 1)
    )
    return np.fromiter(
        ({"L": LETTER, "M": MARK}.get(category, BLANK) for category in categories),
        np.uint8,
    )
