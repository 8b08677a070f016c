"""Skew-resistant running aggregates per key.

A window partitioned by key sorts all rows of a hot key in one task. This module splits them into
segments of consecutive positions instead. Windows run within each segment, and a second pass over
one summary row per segment supplies the aggregate of the preceding segments.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from poiledger.workspace import prepare_lookup_table

SEGMENT_SETTING = "spark.poiledger.segmentRows"
DEFAULT_SEGMENT_ROWS = 65_536


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value`` over the preceding rows."""

    value: Column
    #: Aggregates a value over the rows preceding the current row of a window.
    before: Callable[[Column, WindowSpec], Column]
    #: Aggregates a value over a whole segment, given the sort key.
    overall: Callable[[Column, Column], Column]
    #: Merges two partial aggregates, the one closer to the current row first. Either may be null.
    combine: Callable[[Column, Column], Column]


def previous_row(*columns: str | Column) -> RunningAggregate:
    """Define a struct of ``columns`` from the previous row; null on a key's first row."""
    return RunningAggregate(
        F.struct(*columns),
        lambda value, window: F.lag(value).over(window),
        F.max_by,
        F.coalesce,
    )


def min_before(column: str) -> RunningAggregate:
    """Define a running minimum over the preceding rows; null on a key's first row."""
    return RunningAggregate(
        F.col(column),
        lambda value, window: F.min(value).over(_preceding_rows(window)),
        lambda value, _: F.min(value),
        F.least,
    )


def max_before(column: str) -> RunningAggregate:
    """Define a running maximum over the preceding rows; null on a key's first row."""
    return RunningAggregate(
        F.col(column),
        lambda value, window: F.max(value).over(_preceding_rows(window)),
        lambda value, _: F.max(value),
        F.greatest,
    )


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over the preceding rows; 0 on a key's first row."""
    return RunningAggregate(
        value,
        lambda value, window: F.zeroifnull(F.sum(value).over(_preceding_rows(window))),
        lambda value, _: F.sum(value),
        lambda segment_sum, prefix_sum: segment_sum + F.zeroifnull(prefix_sum),
    )


def get_max_segment_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that one task should sort."""
    return int(spark.conf.get(SEGMENT_SETTING, str(DEFAULT_SEGMENT_ROWS)))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    aggregates: Mapping[str, RunningAggregate],
    *,
    backwards: bool = False,
    min_span: int = 1,
) -> DataFrame:
    """Add a running aggregate column for each entry in ``aggregates``.

    ``keys`` must be non-null. ``order_column`` must be an integer that is unique per key, so a segment's
    span bounds its row count; use ``min_span`` to widen segments when the values are sparse.
    ``backwards`` processes rows in descending order. ``df`` is scanned twice, so checkpoint it
    if it is expensive to compute.
    """
    span = max(min_span, get_max_segment_rows(df.sparkSession))
    sort_key = _sort_key(order_column, backwards)
    segment_keys = [*keys, "segment"]
    segmented = df.withColumn("segment", F.call_function("div", sort_key, F.lit(span)))
    key_window = Window.partitionBy(*keys).orderBy("segment")
    prefix_aggregates = (
        segmented.groupBy(*segment_keys)
        .agg(
            *(
                agg.overall(agg.value, sort_key).alias(name)
                for name, agg in aggregates.items()
            )
        )
        .select(
            *segment_keys,
            *(
                agg.before(F.col(name), key_window).alias(f"far_{name}")
                for name, agg in aggregates.items()
            ),
        )
    )
    segment_window = Window.partitionBy(*segment_keys).orderBy(sort_key)
    results = {
        name: agg.combine(agg.before(agg.value, segment_window), F.col(f"far_{name}"))
        for name, agg in aggregates.items()
    }
    return (
        segmented.join(prepare_lookup_table(prefix_aggregates), segment_keys, "left")
        .withColumns(results)
        .select(*df.columns, *aggregates)
    )


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    aggregates: Mapping[str, RunningAggregate],
    *,
    backwards: bool = False,
) -> DataFrame:
    """Compute :func:`with_running_aggregates` with a single window. The caller must ensure there are no hot keys."""
    window = Window.partitionBy(*keys).orderBy(_sort_key(order_column, backwards))
    return df.withColumns(
        {name: agg.before(agg.value, window) for name, agg in aggregates.items()}
    )


def _sort_key(order_column: str, backwards: bool) -> Column:
    return -F.col(order_column) if backwards else F.col(order_column)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
