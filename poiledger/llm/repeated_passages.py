"""Find and remove repeated passages in a corpus using prefix doubling.

A window of words can repeat only if both halves do. Short windows are therefore counted first, and only repeated
ones are doubled in length and counted again, until none remain. A longer window's id (its ``name``) is a hash
of its halves' ids (Karp, Miller and Rosenberg, STOC 1972), so later levels never read the text.

Exact duplicate texts would repeat at every level, so they are deduplicated first and only one copy is searched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiledger.llm.arrays import (
    chunks_by_size,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    text_chunks,
)
from poiledger.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    RecordPartitioner,
    rebatch_records,
)
from poiledger.llm.spans import count_covered_words, remove_spans
from poiledger.llm.tables import ScratchDirectory, with_row_key
from poiledger.llm.words import CASE_SENSITIVE_TABLE, TokenizedTexts, word_count
from poiledger.operators.sets import union
from poiledger.workspace import prepare_lookup_table

WINDOW_DTYPE = np.dtype([("name", "<u8"), ("key", "<i8"), ("start", "<i4")])
# A run is a sequence of repeated windows starting at consecutive words of a document, stored with their ids.
RUNS_SCHEMA = "key bigint, start bigint, windows bigint, names binary"
# The first level has one window id per word in the corpus, so its ids are truncated to 48 bits.
INITIAL_WINDOW_ID_SHIFT = np.uint64(16)
# A text is shorter than 2 ** 31 bytes, which bounds the number of times a window can double.
MAX_DOUBLINGS = 31


@dataclass(frozen=True)
class PrefixDoublingConfig:
    #: Minimum window length in words at the first level; shorter windows mostly repeat by chance.
    shortest_window: int = 8
    #: Whether to keep doubling past ``min_words`` until no window repeats. Only affects ``longest_repeat``.
    exhaustive: bool = True
    #: Approximate number of windows a task holds in memory at once.
    bucket_windows: int = 2**19
    #: Number of hash bits to partition by per shuffle, at most 16. More buckets require additional shuffles.
    fan_out_bits: int = 12

    def lengths(self, min_words: int) -> Iterator[int]:
        """Yield window lengths indefinitely, including ``min_words``. Length n is followed by 2n or 2n - 1."""
        halved_lengths = [min_words]
        while (
            halved_lengths[-1] > 1
            and (halved_lengths[-1] + 1) // 2 >= self.shortest_window
        ):
            halved_lengths.append((halved_lengths[-1] + 1) // 2)
        yield from reversed(halved_lengths)
        yield from (min_words << level for level in count(1))


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    config: PrefixDoublingConfig = PrefixDoublingConfig(),
) -> DataFrame:
    """Remove all occurrences of any sequence of ``min_words`` consecutive words that appears more than once.

    Words are split on whitespace and compared without normalization; repeats within a document also count.
    Each output row has ``doc_id``, the remaining ``text``, the input's ``n_words``, ``n_removed``, the removed
    word ``spans``, and ``longest_repeat``: the longest repeated window at any level from ``min_words`` up, or 0.

    Null text stays null and, like empty text, has no words. Text is never truncated. Every row is treated as a
    separate document, even with a null or duplicate ``doc_id``, so duplicate rows count as repeats of each other.
    Other columns are ignored, and empty input returns no rows. Windows are compared by hash, with a collision
    probability of at most 2 ** -48 per pair.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = with_row_key(documents.select("doc_id", "text"))
    with ScratchDirectory(documents.sparkSession, "repeated-passages") as scratch:
        digests = texts.select(
            "key",
            word_count("text").alias("words"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
        digests, n_words = scratch.measured(digests, F.zeroifnull(F.sum("words")))
        duplicates, n_duplicate_words = scratch.measured(
            _find_exact_duplicates(digests),
            F.expr("zeroifnull(sum(if(is_first, 0, words)))"),
        )
        distinct_texts = texts.join(
            prepare_lookup_table(duplicates.where("NOT is_first").select("key")),
            "key",
            "left_anti",
        )
        levels = _levels(
            distinct_texts, n_words - n_duplicate_words, min_words, config, scratch
        )
        runs = union(
            [*levels, _exact_duplicate_runs(duplicates, min_words, config)]
        ).where(F.col("length") >= min_words)
        span = F.struct(
            "start", (F.col("start") + F.col("windows") + min_words - 1).alias("end")
        )
        spans = F.collect_list(F.when(F.col("length") == min_words, span)).alias(
            "spans"
        )
        repeated_spans = prepare_lookup_table(
            runs.groupBy("key").agg(spans, F.max("length").alias("longest_repeat"))
        )
    cleaned = texts.join(repeated_spans, "key", "left").withColumn(
        "cut", remove_spans(F.col("text"), F.col("spans"), CASE_SENSITIVE_TABLE)
    )
    return cleaned.select(
        "doc_id",
        F.coalesce("cut.rest", "text").alias("text"),
        "cut.n_words",
        count_covered_words(F.col("cut.spans")).alias("n_removed"),
        "cut.spans",
        F.zeroifnull("longest_repeat").alias("longest_repeat"),
    )


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return ``key`` and ``words`` for every row with duplicated text. ``is_first`` marks one row per group."""
    groups = (
        digests.groupBy("digest")
        .agg(F.min("key").alias("first"), F.count("*").alias("rows"))
        .where("rows > 1")
    )
    return digests.join(prepare_lookup_table(groups), "digest").selectExpr(
        "key", "words", "key = first AS is_first"
    )


def _exact_duplicate_runs(
    copies: DataFrame, min_words: int, config: PrefixDoublingConfig
) -> DataFrame:
    """Return whole-document runs for ``copies`` at each level from ``min_words`` up, since all their windows repeat."""
    levels = range(MAX_DOUBLINGS if config.exhaustive else 1)
    lengths = F.array(*(F.lit(min_words << level).cast("bigint") for level in levels))
    exploded = copies.withColumn("length", F.explode(lengths)).where("length <= words")
    return exploded.selectExpr(
        "key", "0L AS start", "words - length + 1 AS windows", "length"
    )


def _levels(
    texts: DataFrame,
    n_words: int,
    min_words: int,
    config: PrefixDoublingConfig,
    scratch: ScratchDirectory,
) -> Iterator[DataFrame]:
    """Yield each level's runs of repeated windows, with the window ``length``, until no candidates remain."""
    first_length = next(config.lengths(min_words))
    n_candidates = n_words
    # Sort so that chunks are deterministic across task retries.
    source = texts.select("key", "text").sortWithinPartitions("key")
    extract_windows = _make_window_extractor(first_length)
    for length, next_length in pairwise(config.lengths(min_words)):
        step = next_length - length
        candidate_count_expr = F.sum(F.greatest(F.col("windows") - step, F.lit(0)))
        runs, n_candidates = scratch.measured(
            _find_repeated_runs(source, extract_windows, n_candidates, config),
            candidate_count_expr,
        )
        yield runs.drop("names").withColumn("length", F.lit(length).cast("bigint"))
        if not n_candidates or (length == min_words and not config.exhaustive):
            return
        source = runs.where(F.col("windows") > step)
        extract_windows = _extended_windows(step, config.bucket_windows)


def _find_repeated_runs(
    source: DataFrame,
    extract_windows: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    windows: int,
    config: PrefixDoublingConfig,
) -> DataFrame:
    """Partition windows by id, keep the duplicates, then repartition by document and merge them into runs."""
    n_buckets = max(
        windows // config.bucket_windows,
        2 * source.sparkSession.sparkContext.defaultParallelism,
    )
    window_partitioner = RecordPartitioner(
        WINDOW_DTYPE, name_address, n_buckets.bit_length(), config.fan_out_bits
    )
    document_partitioner = RecordPartitioner(
        WINDOW_DTYPE, _hash_document_keys, n_buckets.bit_length(), config.fan_out_bits
    )

    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_records(
            (part for batch in batches for part in extract_windows(batch)),
            config.bucket_windows,
        ):
            yield from window_partitioner.pack(
                chunk, int(_hash_document_keys(chunk[:1], 0)[0])
            ).to_batches()

    def keep_repeated(bucket: np.ndarray, place: int) -> pa.Table:
        order = np.argsort(bucket["name"])
        group_sizes = np.diff(run_offsets(bucket["name"][order]))
        return document_partitioner.pack(
            bucket.take(np.sort(order[np.repeat(group_sizes > 1, group_sizes)])), place
        )

    repeated = window_partitioner.deliver(
        source.mapInArrow(pack_windows, PACKED_RECORDS_SCHEMA),
        keep_repeated,
        PACKED_RECORDS_SCHEMA,
    )
    return document_partitioner.deliver(repeated, _windows_to_runs, RUNS_SCHEMA)


def name_address(windows: np.ndarray, place: int) -> np.ndarray:
    """Return window ids as partition keys, salting all but two occurrences of any id that appears four or more times.

    The two unsalted records mark the id as repeated in its original bucket. The rest share a salt, so they are
    still detected as duplicates. This avoids skewing one task when a passage appears in, say, a third of all documents.
    """
    partition_keys = windows["name"].copy()
    order = np.argsort(partition_keys)
    offsets = run_offsets(partition_keys[order])
    hot_groups = np.flatnonzero(np.diff(offsets) >= 4)
    group_sizes = offsets[hot_groups + 1] - offsets[hot_groups]
    hot_rows = order[concat_ranges(offsets[hot_groups], group_sizes)]
    hot_rows = hot_rows[np.lexsort((hot_rows, partition_keys[hot_rows]))]
    rows_to_salt = hot_rows[
        concat_ranges(counts_to_offsets(group_sizes)[:-1] + 2, group_sizes - 2)
    ]
    partition_keys[rows_to_salt] = mix64(
        partition_keys[rows_to_salt] + np.uint64(place)
    )
    return partition_keys


def _hash_document_keys(windows: np.ndarray, _: int) -> np.ndarray:
    return mix64(windows["key"].astype(np.uint64))


def _windows_to_runs(windows: np.ndarray, _: int) -> pa.Table:
    windows = windows.take(np.lexsort((windows["start"], windows["key"])))
    offsets = run_offsets(windows["key"], windows["start"] - np.arange(len(windows)))
    first_windows = windows.take(offsets[:-1])
    buffers = [
        None,
        pa.py_buffer((8 * offsets).astype(np.int32)),
        pa.py_buffer(windows["name"].copy()),
    ]
    packed_ids = pa.Array.from_buffers(pa.binary(), len(first_windows), buffers)
    return pa.table(
        {
            "key": first_windows["key"],
            "start": first_windows["start"].astype(np.int64),
            "windows": np.diff(offsets),
            "names": packed_ids,
        }
    )


def _make_window_extractor(
    length: int,
) -> Callable[[pa.RecordBatch], Iterator[np.ndarray]]:
    def extract_windows(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for rows in text_chunks(batch["text"]):
            words = TokenizedTexts(batch["text"][rows], CASE_SENSITIVE_TABLE)
            _, window_ids = words.windows(length, words.hashes())
            counts = np.maximum(words.counts - length + 1, 0)
            yield _windows(
                window_ids >> INITIAL_WINDOW_ID_SHIFT,
                batch["key"][rows].to_numpy(),
                np.zeros_like(counts),
                counts,
            )

    return extract_windows


def _extended_windows(
    step: int, chunk_size: int
) -> Callable[[pa.RecordBatch], Iterator[np.ndarray]]:
    def extract_windows(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for rows in chunks_by_size(batch["windows"].to_numpy(), chunk_size):
            keys, starts, run_lengths = (
                batch[column][rows].to_numpy() for column in ("key", "start", "windows")
            )
            window_ids = np.frombuffer(
                b"".join(batch["names"][rows].to_pylist()), "<u8"
            )
            left_indices = concat_ranges(
                counts_to_offsets(run_lengths)[:-1], run_lengths - step
            )
            yield _windows(
                mix64(
                    mix64(window_ids[left_indices]) + window_ids[left_indices + step]
                ),
                keys,
                starts,
                run_lengths - step,
            )

    return extract_windows


def _windows(
    names: np.ndarray, keys: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Build records for ``counts[i]`` consecutive windows starting at word ``starts[i]`` of document ``keys[i]``."""
    windows = np.empty(len(names), WINDOW_DTYPE)
    windows["name"], windows["key"], windows["start"] = (
        names,
        np.repeat(keys, counts),
        concat_ranges(starts, counts),
    )
    return windows
