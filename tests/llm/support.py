"""Helpers for building synthetic test documents."""

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"

# Names that collide with the operators' internal columns, plus two that need quoting.
CLASHING_NAMES = (
    *(
        "key",
        "KEY_",
        "score",
        "vector",
        "raw",
        "chance",
        "probability",
        "prediction",
        "features",
        "label",
        "found",
    ),
    *(
        "cut",
        "epoch",
        "size",
        "shard",
        "ids",
        "start",
        "offset",
        "origin",
        "spans",
        "lot",
        "place",
        "count",
        "weight",
    ),
    *("content", "page", "verdict", "secrets", "rank", "block", "a.b", "with space"),
)
ODD_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 345 !?",
    "a\0b \x1c\x85\xa0 É İ ß 🥨 中文",
    "ONE two\nOne  Two",
]


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. In practice, texts from different seeds do not overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnprst", k=rng.randint(3, 11)))
        for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None | tuple]
) -> DataFrame:
    """Create one row per text, with IDs starting at 0. A tuple supplies the leading column values directly."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_df(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENT_SCHEMA
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES))


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert {tuple(row[-len(CLASHING_NAMES) :]) for row in result_df.collect()} == {
        ("mine",) * len(CLASHING_NAMES)
    }


def write_corpus(spark: SparkSession, folder: Path, **tables: DataFrame) -> str:
    """Write all corpus tables, using an empty table for any that is not provided."""
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": LABEL_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
        "embeddings": EMBEDDING_SCHEMA,
    }
    for name, schema in schemas.items():
        (
            tables[name] if name in tables else create_df(spark, [], schema)
        ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
