"""Union and sampling helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiledger.workspace import checkpoint_with_metrics

# Oversampling factor. The sampling fraction is multiplied by it again whenever an attempt returns too few rows.
OVERSAMPLE_ROWS = 256


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def random_sample(
    df: DataFrame, keys: Sequence[str], size: int, seed: int, expected_rows: int = 0
) -> DataFrame:
    """Sample ``size`` distinct rows, or all if there are fewer. Rows with equal ``keys`` must be identical.

    Selects the rows with the lowest hash of ``seed`` and ``keys``, so duplicates do not bias the sample
    and the result is independent of row order and task retries. ``expected_rows`` is only a
    performance hint: it allows rows whose hash is too high to be filtered out before the shuffle.
    """
    normalized_hash = F.xxhash64(F.lit(seed).cast("bigint"), *keys) / 2.0**64 + 0.5
    fraction = OVERSAMPLE_ROWS * size / max(expected_rows, 1)
    while True:
        candidates = (
            df.where(normalized_hash <= fraction)
            .distinct()
            .orderBy(normalized_hash, *keys)
            .limit(size)
        )
        sample, metrics = checkpoint_with_metrics(candidates, count="count(*)")
        if metrics["count"] == size or fraction >= 1:
            return sample
        fraction *= OVERSAMPLE_ROWS
