"""Shingle sets and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang, ICDM 2013).

Under a random permutation, the probability that two sets share a maximum equals their Jaccard similarity, just
as for the minimum. Using both halves the number of permutations. Since one element cannot be both, the
estimate also has lower variance than MinHash with twice as many permutations.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from poiledger.llm.arrays import (
    group_sums,
    list_array,
    mix64,
    counts_to_offsets,
    make_text_udf,
)
from poiledger.llm.words import LOWERCASE_TABLE, TokenizedTexts


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hashing with LSH banding. The default false negative rate at similarity 0.8 is below 1e-6."""

    shingle_words: int = 5
    #: Half of the bands hold minima and half maxima, so ``bands * rows / 2`` permutations are needed.
    bands: int = 36
    rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.rows) < 1 or self.bands % 2:
            raise ValueError(
                "shingle_words and rows must be positive, and bands positive and even"
            )

    def miss_chance(self, similarity: float) -> float:
        """Return an upper bound on the probability that two sets with this similarity share no band."""
        return (1 - similarity**self.rows) ** self.bands

    def shingle_set(self, text: Column | str) -> Column:
        """Return the sorted 64-bit hashes of the text's distinct shingles."""

        def compute_shingles(texts: pa.Array) -> pa.Array:
            shingles, offsets = self.sets(texts)
            return list_array(shingles.view(np.int64), offsets)

        return make_text_udf(compute_shingles, "array<bigint>")(text)

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the shingle set's ``size``, 128-bit digest (``low``, ``high``) and one bucket per band."""

        def compute_sketch(texts: pa.Array) -> pa.Array:
            shingles, offsets = self.sets(texts)
            digest = [
                group_sums(values, offsets, np.uint64).view(np.int64)
                for values in (shingles, mix64(shingles))
            ]
            buckets = list_array(
                self._buckets(self.signatures(shingles, offsets)).view(np.int64)
            )
            return pa.StructArray.from_arrays(
                [np.diff(offsets), *digest, buckets], ["size", "low", "high", "buckets"]
            )

        return make_text_udf(
            compute_sketch,
            "struct<size: bigint, low: bigint, high: bigint, buckets: array<bigint>>",
        )(text)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in one flat array, along with the per-text offsets."""
        shingles, offsets = TokenizedTexts(texts, LOWERCASE_TABLE).shingles(
            self.shingle_words
        )
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        return shingles[is_new[:-1]], counts_to_offsets(
            group_sums(is_new[:-1], offsets, np.int64)
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's per-permutation minima followed by its maxima, or zeros for an empty set."""
        n_permutations = self.bands * self.rows // 2
        factors, shifts = np.random.default_rng(self.seed).integers(
            2**32, size=(2, n_permutations), dtype=np.uint32
        )
        non_empty = offsets[1:] > offsets[:-1]
        starts = offsets[:-1][non_empty]
        values = shingles.astype(np.uint32)
        extrema = np.zeros((2, n_permutations, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for i in range(n_permutations):
            np.multiply(values, factors[i] | 1, out=permuted)
            permuted += shifts[i]
            np.minimum.reduceat(permuted, starts, out=extrema[0, i])
            np.maximum.reduceat(permuted, starts, out=extrema[1, i])
        signatures = np.zeros((len(non_empty), 2 * n_permutations), np.uint32)
        signatures[non_empty] = extrema.reshape(2 * n_permutations, -1).T
        return signatures

    def _buckets(self, signatures: np.ndarray) -> np.ndarray:
        banded = signatures.reshape(len(signatures), self.bands, self.rows)
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            buckets = mix64(buckets + banded[:, :, row])
        return buckets
