"""Detect and remove benchmark contamination in training documents.

The hashes of the benchmark items' word windows (n-grams) are broadcast. Each document's windows are looked up
in this index, and matches are verified word by word to rule out hash collisions. The documents are never shuffled.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiledger.llm.arrays import HashSet, concat_ranges, make_text_udf
from poiledger.llm.spans import (
    SPANS_ARROW_TYPE,
    SPANS_SCHEMA,
    count_covered_words,
    remove_spans,
    merged,
)
from poiledger.llm.tables import unique_column_name
from poiledger.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from poiledger.workspace import checkpoint_dataframe

# Benchmark text per index. The index takes about 7x the size of the text.
MAX_INDEXED_BYTES = 16 * 2**20
FINDINGS_SCHEMA = (
    f"struct<n_words: bigint, spans: {SPANS_SCHEMA}, items: array<string>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    max_indexed_bytes: int = MAX_INDEXED_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the matched word ``spans`` and the matched ``items`` for each row.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window_words``
    consecutive words of an item's ``text``, or the whole text if it is shorter. Every word inside a matched
    window counts as a hit. ``items`` holds the distinct ``item_id`` values as sorted strings.

    In both inputs, null and empty texts have no words and long texts are never truncated. An item with a null
    ID still matches but is not listed. Duplicate items have no effect; duplicate documents produce duplicate
    rows. Other columns are ignored. An empty benchmark matches nothing.

    A benchmark larger than ``max_indexed_bytes`` is split into shards of about that size, with one scan per shard.
    """
    scanned = _with_findings(
        documents.select("doc_id", "text"),
        "found",
        benchmark,
        window_words,
        max_indexed_bytes,
    )
    hit_count = count_covered_words(F.col("found.spans")).alias("n_hit")
    return scanned.select(
        "doc_id", "found.n_words", hit_count, "found.spans", "found.items"
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    remove: Literal["documents", "spans"] = "documents",
    max_indexed_bytes: int = MAX_INDEXED_BYTES,
) -> DataFrame:
    """Remove the documents or word spans matched by :func:`find_contamination`, preserving all columns."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"Cannot remove {remove!r}")
    temp_col = unique_column_name(documents, "found")
    scanned = _with_findings(
        documents, temp_col, benchmark, window_words, max_indexed_bytes
    )
    spans = F.col(temp_col)["spans"]
    if remove == "documents":
        return scanned.where(F.size(spans) == 0).drop(temp_col)
    cleaned = scanned.withColumn(
        temp_col,
        remove_spans(
            F.when(F.size(spans) > 0, F.col("text")), spans, ALPHANUMERIC_TABLE
        ),
    )
    return cleaned.withColumn("text", F.coalesce(F.col(temp_col)["rest"], "text")).drop(
        temp_col
    )


class WindowIndex:
    """Hash index of the word windows in a set of benchmark items."""

    def __init__(self, items: pa.Table, window_words: int):
        self._ids = items["item_id"].to_pylist()
        self._words = words = TokenizedTexts(
            items["text"].combine_chunks(), ALPHANUMERIC_TABLE
        )
        self._lengths = np.minimum(words.counts, window_words)
        hashes, offsets = words.shingles(window_words)
        order = np.argsort(hashes)
        self._hashes = HashSet(hashes[order])
        self._firsts = concat_ranges(words.bounds[:-1], np.diff(offsets))[order]
        self._lengths_in_use = np.unique(self._lengths[self._lengths > 0]).tolist()

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[list[int], int, set[str]]]:
        """Yield the start positions, length and item IDs of each indexed window found in ``words``."""
        word_hashes = words.hashes()
        for length in self._lengths_in_use:
            window_starts, hashes = words.windows(length, word_hashes)
            hits, positions = self._hashes.find(hashes)
            candidates = defaultdict(list)
            for start, position in zip(
                window_starts[hits].tolist(), positions.tolist()
            ):
                candidates[position, *words.between(start, start + length)].append(
                    start
                )
            for (position, *phrase), starts in candidates.items():
                if item_ids := self._holders(phrase, position):
                    yield starts, length, item_ids - {None}

    def _holders(self, phrase: list[bytes], position: int) -> set[str | None]:
        """Return the IDs of items with a window that has the hash at ``position`` and exactly matches ``phrase``."""
        hashes = self._hashes.hashes
        starts = self._firsts[
            position : np.searchsorted(hashes, hashes[position], "right")
        ]
        return {
            self._ids[item_index]
            for start, item_index in zip(
                starts.tolist(), self._words.text_of(starts).tolist()
            )
            if self._words.between(start, start + self._lengths[item_index]) == phrase
        }


class _PickleByValue:
    """Wrapper that unpickles as ``value``. A plain broadcast would not include its class definition."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _with_findings(
    documents: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    window_words: int,
    max_bytes: int,
) -> DataFrame:
    if window_words < 1:
        raise ValueError("window_words must be positive")
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .where("text <> ''")
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_shards = total_bytes // max_bytes + 1
    scanned = documents.withColumn(output_col, F.lit(None).cast(FINDINGS_SCHEMA))
    for shard_id in range(n_shards):
        shard = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        )
        index = documents.sparkSession.sparkContext.broadcast(
            _PickleByValue(WindowIndex(shard.toArrow(), window_words))
        )
        # Checkpoint between shards so that no task needs two indexes at once.
        scanned = (checkpoint_dataframe(scanned) if shard_id else scanned).withColumn(
            output_col, _scan(index, F.col("text"), F.col(output_col))
        )
    return scanned


def _scan(
    index: Broadcast[WindowIndex], text: Column, previous_findings: Column
) -> Column:
    """Match ``text`` against ``index`` and merge the result with the ``previous_findings`` from other shards."""

    def scan_batch(texts: pa.Array, previous: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        findings = [
            finding or {"spans": (), "items": ()} for finding in previous.to_pylist()
        ]
        spans = [
            [(span["start"], span["end"]) for span in finding["spans"]]
            for finding in findings
        ]
        items = [set(finding["items"]) for finding in findings]
        for starts, length, item_ids in index.value.occurrences(words):
            rows = words.text_of(starts)
            for row, start in zip(
                rows.tolist(), (starts - words.bounds[rows]).tolist()
            ):
                spans[row].append((start, start + length))
            for row in set(rows.tolist()):
                items[row] |= item_ids
        columns = [
            pa.array(words.counts),
            pa.array(map(merged, spans), SPANS_ARROW_TYPE),
            pa.array(map(sorted, items), pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "items"])

    return make_text_udf(scan_batch, FINDINGS_SCHEMA)(text, previous_findings)
