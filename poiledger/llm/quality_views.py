"""Content and page feature views for the quality classifier. Each view is an array of bin indices."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from poiledger.llm.arrays import group_sums, list_array, raw_bytes, make_text_udf
from poiledger.llm.tables import named
from poiledger.llm.words import LOWERCASE_TABLE, TokenizedTexts

BINS = 256
RATIO_BINS = 16
SHORT_WORD_BYTES = 3


def content_view(text: Column | str) -> Column:
    """Return binned content features: vocabulary size, word lengths, repetition and character class ratios."""
    return make_text_udf(lambda texts: list_array(_content_bins(texts)), "array<int>")(
        text
    )


def page_view(documents: DataFrame, metadata_cols: Sequence[str]) -> Column:
    """Return binned features that do not depend on wording: page size, layout and ``metadata_cols``.

    Numeric values are binned on a log scale and other values by hash. Nulls get a dedicated bin.
    """
    text = F.coalesce("text", F.lit(""))
    n_bytes = F.octet_length(text)
    n_lines, n_words = (
        n_bytes - F.octet_length(F.replace(text, F.lit(delimiter))) + 1
        for delimiter in "\n "
    )
    bins = [
        _log_scale_bin(n_bytes),
        _log_scale_bin(n_lines),
        _log_scale_bin(n_bytes / n_lines),
        _log_scale_bin(n_bytes / n_words, steps=8),
    ]
    for name in metadata_cols:
        value = named(name)
        is_numeric = isinstance(documents.schema[name].dataType, NumericType)
        non_null_bin = (
            _log_scale_bin(value)
            if is_numeric
            else F.pmod(F.xxhash64(value), F.lit(BINS - 1))
        )
        bins.append(F.when(value.isNull(), BINS - 1).otherwise(non_null_bin))
    return F.array(*bins).cast("array<int>")


def _log_scale_bin(value: Column, steps: int = 2) -> Column:
    return F.floor(
        F.least(steps * F.log2(F.abs(value.cast("double")) + 1), F.lit(BINS - 2))
    )


def _content_bins(texts: pa.Array) -> np.ndarray:
    words = TokenizedTexts(texts, LOWERCASE_TABLE)
    data, offsets = raw_bytes(texts)
    word_lengths = words.ends - words.starts
    is_digit = data - np.uint8(ord("0")) < 10
    is_upper = data - np.uint8(ord("A")) < 26
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_symbol = (
        (data > ord(" ")) & (data < 0x80) & ~(is_letter | is_digit | is_period_or_comma)
    )
    n_distinct_words, _ = _diversity_stats(words.hashes(), words.bounds)
    ratios = [
        *(
            _group_fractions(mask, offsets)
            for mask in (is_digit, is_upper, is_period_or_comma, is_symbol)
        ),
        *(
            _group_fractions(mask, words.bounds)
            for mask in (
                word_lengths == 1,
                word_lengths <= SHORT_WORD_BYTES,
                word_lengths > 20,
            )
        ),
        *(_diversity_stats(*words.shingles(length))[1] for length in (2, 5)),
    ]
    return np.column_stack(
        [2 * np.log2(n_distinct_words + 1), *(RATIO_BINS * np.sqrt(ratios))]
    ).astype(np.int32)


def _group_fractions(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return group_sums(mask, offsets, np.int32) / np.maximum(np.diff(offsets), 1)


def _diversity_stats(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct count and duplicate ratio of ``hashes`` for each group."""
    groups = (np.sort(hashes[start:end]) for start, end in pairwise(offsets.tolist()))
    n_duplicates = np.array(
        [np.count_nonzero(group[1:] == group[:-1]) for group in groups]
    )
    return np.diff(offsets) - n_duplicates, n_duplicates / np.maximum(
        np.diff(offsets), 1
    )
