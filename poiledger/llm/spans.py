"""Merge, count and remove word spans: zero-based, half-open ranges of word indices in a text."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from poiledger.llm.arrays import make_text_udf
from poiledger.llm.words import TokenizedTexts

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by ``spans``, which must already be :func:`merged`."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(text: Column, spans: Column, translation_table: bytes) -> Column:
    """Return a struct of ``n_words``, the :func:`merged` ``spans``, and ``rest``: the text with the spans removed.

    The separator between a span and the next word is removed too; everything else is preserved. ``rest`` is null
    when there are no spans, to avoid serializing unchanged text back from Python.
    """

    def remove_from_batch(texts: pa.Array, batch_spans: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, translation_table)
        merged_spans = [[] for _ in texts]
        remainders = [None] * len(texts)
        for row in np.flatnonzero(
            pc.list_value_length(batch_spans).fill_null(0).to_numpy()
        ):
            merged_spans[row] = merged(
                (span["start"], span["end"]) for span in batch_spans[row].as_py()
            )
            remainders[row] = _remove_word_ranges(
                texts[row].as_py().encode(), words, row, merged_spans[row]
            )
        columns = [
            pa.array(words.counts),
            pa.array(merged_spans, SPANS_ARROW_TYPE),
            pa.array(remainders, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "rest"])

    return make_text_udf(
        remove_from_batch,
        f"struct<n_words: bigint, spans: {SPANS_SCHEMA}, rest: string>",
    )(text, spans)


def _remove_word_ranges(
    text: bytes, words: TokenizedTexts, row: int, word_ranges: list[tuple[int, int]]
) -> str:
    starts = (
        words.starts[words.bounds[row] : words.bounds[row + 1]] - words.text_starts[row]
    )
    boundaries = [
        0,
        *np.append(starts, len(text))[np.ravel(word_ranges)].tolist(),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    ).decode()
