"""Store token ids as Parquet list columns, laid out for data skipping and column pruning.

A dataset has two tables. ``tokens`` has one file per shard, sorted by ``doc_id`` within and across files, so
row group statistics and page indexes narrow a lookup to a few pages. ``manifest`` has one row per shard
with its start offset in the global token stream.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poiledger.filesystem import HadoopPath
from poiledger.llm.arrays import counts_to_offsets, release_memory, text_chunks
from poiledger.llm.tables import named
from poiledger.llm.tokenizing import Encoder, TokenizerSpec
from poiledger.sinks.datasets import publishing
from poiledger.workspace import prepare_lookup_table

ENCODING_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class ShardLayout:
    #: ``dictionary`` bit-packs ids to the width the distinct ids require; ``delta`` stores differences instead.
    encoding: Literal["dictionary", "delta"] = "dictionary"
    #: Approximate bytes of source text per shard file.
    shard_text_bytes: int = 128 * 2**20
    row_group_bytes: int = 16 * 2**20
    #: A page is the smallest unit a reader fetches. It ends at the byte or row limit, whichever is reached first.
    page_bytes: int = 2**20
    page_rows: int = 128
    compression: str = "snappy"

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            # Parquet v2 pages delta-encode integers wherever dictionary encoding is not used.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer: TokenizerSpec,
    metadata: Sequence[str] = (),
    layout: ShardLayout = ShardLayout(),
) -> None:
    """Tokenize each ``text`` in full, append the end-of-document id, and publish a new dataset at ``path``.

    ``tokens`` has the columns ``doc_id``, ``shard``, ``offset`` (token offset within the shard), ``n_tokens``,
    ``ids`` and a ``metadata`` struct of the requested columns. Other columns are dropped, whatever their names.

    A null or empty text produces only the end-of-document id. Rows are not deduplicated: those sharing a
    ``doc_id`` are ordered by text hash, and null ids sort last. An empty input produces an empty dataset.
    Texts are shuffled once; token ids are never shuffled.
    """
    spark = documents.sparkSession
    metadata_cols = (
        [F.struct(*map(named, metadata)).alias("metadata")] if metadata else []
    )
    texts = documents.select("doc_id", "text", *metadata_cols)
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    ordered = (
        texts.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(_shard_count(texts, layout), *sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select(*texts.columns, F.spark_partition_id().alias("shard"))
    )
    # Broadcast the tokenizer so each Python worker loads it only once. The library never frees a tokenizer's
    # word cache, so one instance per task would exhaust the worker's memory.
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer.load())
    encoder_args = (tokenizer.end_id, tokenizer.special_tokens_as_text)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(broadcast_tokenizer.value, *encoder_args)
        next_offset = 0
        for batch in batches:
            for chunk in text_chunks(batch["text"], ENCODING_CHUNK_BYTES):
                ids = encoder.encode(batch["text"][chunk])
                counts = ids.value_lengths().cast(pa.int64())
                offsets = next_offset + counts_to_offsets(counts.to_numpy())
                next_offset = offsets[-1]
                passthrough = batch[chunk].drop_columns("text")
                columns = [*passthrough.columns, pa.array(offsets[:-1]), counts, ids]
                yield pa.record_batch(
                    columns, [*passthrough.schema.names, "offset", "n_tokens", "ids"]
                )
            release_memory()
        del encoder
        release_memory()

    token_schema = StructType.fromDDL("offset bigint, n_tokens bigint, ids array<int>")
    tokens = ordered.mapInArrow(
        encode_partition, StructType([*ordered.drop("text").schema, *token_schema])
    )
    with publishing(HadoopPath(spark, path)) as staging:
        tokens.write.options(**layout.writer_options()).parquet(f"{staging}/tokens")
        _build_manifest(
            spark.read.schema(tokens.schema).parquet(f"{staging}/tokens")
        ).write.parquet(f"{staging}/manifest")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read a token dataset, adding each row's global token offset as ``start``.

    Filters on ``doc_id`` skip files, row groups and pages, and ``ids`` is read only if it is selected.
    """
    return _with_global_offset(
        spark.read.parquet(f"{path}/tokens"), spark.read.parquet(f"{path}/manifest")
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``ids`` for the document slices in the global token range ``[start, end)``."""
    overlaps = (
        (F.col("start") < end)
        & (F.col("start") + F.col("n_tokens") > start)
        & F.lit(start < end)
    )
    shards = spark.read.parquet(f"{path}/manifest").where(overlaps)
    first_shard, last_shard = shards.agg(F.min("shard"), F.max("shard")).first()
    tokens = spark.read.parquet(f"{path}/tokens").where(
        F.col("shard").between(first_shard, last_shard)
    )
    slice_start = F.greatest("start", F.lit(start))
    length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
    ids = F.slice(
        "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
    )
    return (
        _with_global_offset(tokens, shards)
        .where(overlaps)
        .select("doc_id", slice_start.alias("start"), ids.alias("ids"))
    )


def _shard_count(texts: DataFrame, layout: ShardLayout) -> int:
    """Return the number of shards the layout needs, rounded up to a multiple of the default parallelism."""
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    return parallelism * math.ceil(total_bytes / layout.shard_text_bytes / parallelism)


def _build_manifest(tokens: DataFrame) -> DataFrame:
    shards = tokens.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return shards.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    )


def _with_global_offset(tokens: DataFrame, manifest: DataFrame) -> DataFrame:
    joined = tokens.join(
        prepare_lookup_table(manifest.select("shard", "start")), "shard"
    )
    return joined.select(
        *tokens.drop("offset").columns,
        (F.col("start") + F.col("offset")).alias("start"),
    )
