"""Build token shards from raw documents: filter toxic text, deduplicate, decontaminate, mix and tokenize.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py CORPUS_FOLDER TOKEN_FOLDER

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing the auxiliary
tables. Every stage except the last preserves its input columns, including any extra ones. Null and blank texts
pass the filters but are dropped during mixing because they contribute no words. Duplicate rows are treated as
near duplicates. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.llm import queries
from poiledger.llm.decontamination import decontaminate
from poiledger.llm.mixing import mix_sources, assign_round_robin_weights
from poiledger.llm.near_duplicates import drop_near_duplicates
from poiledger.llm.tables import (
    ScratchDirectory,
    limit_arrow_batch_size,
    read_corpus_table,
    read_documents,
)
from poiledger.llm.toxicity import train_toxicity
from poiledger.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents classified as toxic."""
    model = train_toxicity(docs, queries.read_training_labels(spark, corpus_dir))
    return model.drop_toxic(docs, queries.TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% similarity on five-word shingles)."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return decontaminate(
        docs,
        read_corpus_table(spark, corpus_dir, "benchmark"),
        queries.BENCHMARK_WINDOW_WORDS,
    )


def mixed(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target word share. Return one row per document per epoch."""
    limit_arrow_batch_size(spark)
    mixed_df = mix_sources(
        docs,
        assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS),
        queries.MIX_CONFIG,
    )
    return mixed_df.withColumn("n_chars", F.length("text").cast("bigint"))


def token_shards(
    spark: SparkSession, docs: DataFrame, corpus_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token IDs and return each row's location, length and checksum as read back from the shards."""
    limit_arrow_batch_size(spark)
    return queries.export_tokens(docs, output)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed),
    ("token_shards", token_shards),
]


def run(spark: SparkSession, corpus_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write shards to ``output`` (default: the cluster's shared directory).

    Intermediate results are materialized as Parquet in the shared directory, so losing an executor never
    recomputes a completed stage.
    """
    docs = read_documents(spark, corpus_dir)
    with ScratchDirectory(spark, "corpus-pipeline") as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.table(stage(spark, docs, corpus_dir))
        _, last_stage = STAGES[-1]
        return last_stage(spark, docs, corpus_dir, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token shards")
    arguments = parser.parse_args()
    written = run(build_session("corpus-pipeline"), arguments.corpus, arguments.output)
    written.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()
