"""Small NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# The arrays made from a text take some twenty times its bytes, so tasks work on this much at a time.
CHUNK_BYTES = 2**19


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of unsigned 64-bit values: the finaliser of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of a row of groups starts, and last where they all end."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, in one array."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def group_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sums of ``values`` between neighbouring ``bounds``, which span all of them; 0 for an empty group."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = bounds[1:] > bounds[:-1]
    if filled.any():
        sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The :func:`offsets` of the runs of neighbouring rows that are equal in all ``columns``."""
    differs = np.ones(len(columns[0]) + 1, bool)
    differs[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(differs)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` in a row, and their :func:`offsets`. Null counts as empty."""
    _, bounds, data = (texts := texts.cast(pa.large_string()).fill_null("")).buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def chunks_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose ``sizes`` add up to at most ``limit`` plus one item. No item is ever split."""
    for start, end in pairwise(
        run_offsets(counts_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of ``texts`` with about ``limit`` bytes each."""
    return chunks_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def make_text_udf(
    compute: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """A column function of a text, and any further columns, that hands ``compute`` whole texts in chunks.

    The table's other columns stay in the JVM.
    """

    def in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute(*(column[rows] for column in columns))
                for rows in text_chunks(columns[0])
            ]
        )

    # The flag keeps the optimizer from copying the call into filters, which would run it twice.
    return F.arrow_udf(in_chunks, result_type).asNondeterministic()


def release_memory() -> None:
    """Give freed memory back to the system. A Python worker outlives its task, and would keep its peak for good."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def list_array(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.ListArray:
    """One list for each group of ``values`` between ``bounds``, or without them for each row of a matrix."""
    if bounds is None:
        bounds = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values.ravel())


class HashSet:
    """Sorted 64-bit hashes, behind a table of their leading bits that turns most strangers away unsearched."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        bits = min(len(sorted_hashes).bit_length() + 5, 24)
        self._shift = np.uint64(64 - bits)
        self._seen = np.zeros(2**bits, bool)
        self._seen[sorted_hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``hashes`` of the members among them, and each one's first place in the set."""
        likely = np.flatnonzero(self._seen[(hashes >> self._shift).view(np.int64)])
        places = np.searchsorted(self.hashes, hashes[likely]).clip(
            max=len(self.hashes) - 1
        )
        found = self.hashes[places] == hashes[likely]
        return likely[found], places[found]
