"""Vectorized word splitting and hashing for batches of texts, using flat arrays instead of per-word Python objects."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from poiledger.llm.arrays import (
    group_sums,
    mix64,
    counts_to_offsets,
    concat_ranges,
    raw_bytes,
    make_text_udf,
)

SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"
ASCII_SYMBOLS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def make_translation_table(separators: bytes, *, lower: bool) -> bytes:
    """Build a ``bytes.translate`` table that maps ``separators`` to spaces and, if ``lower``, lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


#: Split on whitespace, either preserving case or lowercasing A-Z.
CASE_SENSITIVE_TABLE = make_translation_table(WHITE_SPACE, lower=False)
LOWERCASE_TABLE = make_translation_table(WHITE_SPACE, lower=True)
#: Treat letters, digits and all non-ASCII characters as word characters, lowercasing A-Z.
ALPHANUMERIC_TABLE = make_translation_table(ASCII_SYMBOLS, lower=True)


class TokenizedTexts:
    """Texts split on the bytes that ``table`` maps to spaces. Words are indexed across all texts; nulls have none."""

    def __init__(self, texts: pa.Array, table: bytes):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", " ", null_handling="replace"
        )
        raw, self.text_starts = raw_bytes(padded)
        #: The translated texts, each followed by a space, plus padding for eight-byte reads.
        self.data = raw.tobytes().translate(table) + b" " * 8
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self.data, np.uint8) != SPACE, prepend=False)
        )
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        #: The index of each text's first word, followed by the total word count.
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the row of the text that contains it."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words in the index range ``[start, end)``."""
        return (
            self.data[self.starts[start] : self.ends[end - 1]].split()
            if end > start
            else []
        )

    def heads(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each word, packed into an integer."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, size))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        sizes = self.ends - self.starts
        hashes = mix64(self.heads(8) + sizes.view(np.uint64) * _GOLDEN_RATIO_64)
        long_words = np.flatnonzero(sizes > 8)
        n_blocks = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_blocks)
        offsets = 8 * concat_ranges(np.ones_like(n_blocks), n_blocks)
        tails = self._load(
            self.starts[word_indices] + offsets,
            np.minimum(sizes[word_indices] - offsets, 8),
        )
        hashes[long_words] += group_sums(
            mix64(tails - offsets.view(np.uint64) * _GOLDEN_RATIO_64),
            counts_to_offsets(n_blocks),
            np.uint64,
        )
        return hashes

    def windows(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each ``length``-word window within a text, given :meth:`hashes`."""
        starts = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - length + 1, 0)
        )
        return starts, window_hashes(hashes, length)[starts]

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and their per-text offsets. A text of 1 to ``length`` words is a single shingle."""
        hashes = self.hashes()
        counts = np.maximum(self.counts - length + 1, np.minimum(self.counts, 1))
        shingle_hashes = np.concatenate(
            [window_hashes(hashes, length), np.zeros(length - 1, np.uint64)]
        )
        for count in np.unique(
            self.counts[(self.counts > 0) & (self.counts < length)]
        ).tolist():
            starts = self.bounds[:-1][self.counts == count]
            shingle_hashes[starts] = window_hashes(
                hashes[starts[:, None] + np.arange(count)].ravel(), count
            )[::count]
        return shingle_hashes[
            concat_ranges(self.bounds[:-1], counts)
        ], counts_to_offsets(counts)

    def _load(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return unaligned_view[starts] & _LOW_BYTE_MASKS[sizes]


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` ``hashes`` by repeatedly combining pairs of shorter windows.

    The size of each pair's overlap is mixed into its hash, since "a b c" and "a b b c" have the same two halves.
    """
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        odd_factor = _GOLDEN_RATIO_64 + np.uint64(2 * (window_size - step))
        hashes = mix64(hashes[:-step] * odd_factor + hashes[step:])
        window_size += step
    return hashes


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return make_text_udf(
        lambda texts: pa.array(TokenizedTexts(texts, CASE_SENSITIVE_TABLE).counts),
        "bigint",
    )(text)
