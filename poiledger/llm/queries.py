"""Run each operator on a corpus directory with production settings, producing one report per operator.

A corpus directory contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``. For
operators that output text or files, the report includes checksums so that runs can be compared.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.llm.arrays import counts_to_offsets
from poiledger.llm.decontamination import find_contamination
from poiledger.llm.language_id import train_language_model
from poiledger.llm.minmax_hash import MinMaxHash
from poiledger.llm.mixing import MixConfig, plan_mix, assign_round_robin_weights
from poiledger.llm.near_duplicates import near_duplicate_groups
from poiledger.llm.neighbours import nearest_neighbours
from poiledger.llm.quality import score_quality
from poiledger.llm.repeated_passages import remove_repeated_passages
from poiledger.llm.secret_scan import (
    SECRET_PATTERNS,
    TokenEfficiency,
    find_secrets,
    format_secrets,
)
from poiledger.llm.tables import held_out, read_corpus_table, read_documents
from poiledger.llm.token_shards import read_token_shards, write_token_shards
from poiledger.llm.tokenizing import TokenizerSpec, resolve_vocabulary_path
from poiledger.llm.toxicity import train_toxicity
from poiledger.workspace import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 0
PAGE_METADATA = ("source", "lang", "n_chars")
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = MixConfig(volume=1.5, max_epochs=2)
BENCHMARK_WINDOW_WORDS = 10


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(~held_out())


def export_tokens(
    documents: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards (to shared scratch storage by default) and read them back into a per-document summary."""
    spark = documents.sparkSession
    path = path or new_scratch_path(spark, "token-shards")
    tokenizer = TokenizerSpec.from_file(
        resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir), EOS_TOKEN_ID
    )
    write_token_shards(
        documents,
        path,
        tokenizer,
        [name for name in PAGE_METADATA if name in documents.columns],
    )
    checksum = F.arrow_udf(_crc32, "bigint")("ids").alias("ids_crc32")
    shards = read_token_shards(spark, path)
    return shards.select("doc_id", "start", "n_tokens", checksum)


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export token shards and return each document's offset, token count and checksum."""
    return export_tokens(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), MinMaxHash(shingle_words=4)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, combined and per view."""
    scores = score_quality(
        read_documents(spark, data_dir),
        read_training_labels(spark, data_dir),
        PAGE_METADATA,
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted,
        "content_score",
        "page_score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    scores = train_toxicity(
        documents, read_training_labels(spark, data_dir)
    ).with_score(documents)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def secret_findings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's detected secrets, with counts and a checksum of the full matches of known patterns."""
    token_efficiency = TokenEfficiency.from_file(
        resolve_vocabulary_path(RANK_FILE, tokenizer_dir)
    )

    def filter_by_kind(*kinds: str):
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    return find_secrets(
        read_documents(spark, data_dir), token_efficiency, whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_secrets(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_secrets(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix."""
    documents = read_documents(spark, data_dir)
    plan = plan_mix(
        documents, assign_round_robin_weights(documents, SOURCE_WEIGHTS), MIX_CONFIG
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "words_before"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's text overlap with benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_documents(spark, data_dir), benchmark, BENCHMARK_WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 35 words and return per-document word counts and checksums."""
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    cleaned = remove_repeated_passages(read_documents(spark, data_dir), min_words=35)
    checksum = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", checksum, "longest_repeat")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each vector whose id is a multiple of 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag predictions rejected for low similarity."""
    documents = read_documents(spark, data_dir)
    predictions = train_language_model(documents.where(~held_out())).identify(documents)
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        F.col("similarity").alias("score"),
        "rejected",
    )


def _crc32(ids: pa.Array) -> pa.Array:
    values = ids.flatten().to_numpy().astype("<u4")
    offsets = counts_to_offsets(ids.value_lengths().to_numpy()).tolist()
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )
