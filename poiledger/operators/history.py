"""Node version history, built from a map snapshot and subsequent edits."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiledger.operators.running import (
    RunningAggregate,
    previous_row,
    get_max_segment_rows,
    with_running_aggregates,
    with_window_aggregates,
)
from poiledger.operators.sets import union
from poiledger.workspace import prepare_lookup_table_or_none, checkpoint_dataframe

VERSION_KEY = ["node_id", "node_version"]
DATASET_OF_ACTION = {"create": "created", "modify": "modified", "delete": "deleted"}
# Hot node detection samples rows at a rate that yields about this many for a node that fills one segment.
COUNTED_ROWS_PER_SEGMENT = 32


def is_delete() -> Column:
    return F.col("datatype") == "delete"


def action_counts() -> list[Column]:
    """Return the ``created``, ``modified`` and ``deleted`` count aggregates."""
    return [
        F.count_if(F.col("datatype") == action).alias(name)
        for action, name in DATASET_OF_ACTION.items()
    ]


def distinct_edits(changes: DataFrame, *columns: str | Column) -> DataFrame:
    """Return distinct ``columns`` per node version, projecting and partially deduplicating before the shuffle."""
    return changes.select(*VERSION_KEY, *columns).distinct()


def top_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **extra_aggregates: Column,
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, plus any ``extra_aggregates`` over that key's rows.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    aggregates = {
        "best": F.max_by(F.struct(*value_cols), F.struct(*order_by)),
        **extra_aggregates,
    }
    top_rows = df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return top_rows.select(
        *(name if name in keys else f"best.{name}" for name in df.columns),
        *extra_aggregates,
    )


def base_as_history_rows(base_nodes: DataFrame) -> DataFrame:
    """Convert snapshot rows to the edit schema. ``in_base`` gives them precedence over an edit of the same version."""
    return base_nodes.withColumns({"datatype": F.lit("base"), "in_base": F.lit(True)})


def changes_as_history_rows(changes: DataFrame) -> DataFrame:
    return changes.withColumn("in_base", F.lit(False))


class History:
    """All known versions of all nodes, ordered by version number and never by timestamp.

    Methods take the columns to select, as names or as expressions over a ``node_changes`` row,
    and evaluate them before any shuffle so that tag lists are shuffled only when needed.
    """

    def __init__(self, changes: DataFrame, base_nodes: DataFrame | None = None):
        self._deliveries = changes_as_history_rows(changes)
        if base_nodes is not None:
            self._deliveries = self._deliveries.unionByName(
                base_as_history_rows(base_nodes), allowMissingColumns=True
            )

    def deliveries(self, *columns: str | Column) -> DataFrame:
        """Return all snapshot and edit rows with their ``in_base`` flag. Versions may be duplicated."""
        return self._deliveries.select(*VERSION_KEY, "in_base", *columns)

    def latest(self, *columns: str | Column) -> DataFrame:
        """Return the highest version of each node, even if it is a delete."""
        return top_row_per_key(
            self.deliveries(*columns), ["node_id"], ["node_version", "in_base"]
        ).drop("in_base")

    def steps(self, *columns: str | Column, base_wins: bool = True) -> DataFrame:
        """Return each version with an ``old`` struct holding the previous known version, or null."""

        def with_previous_version(nodes: RegularNodes) -> DataFrame:
            versions = nodes.versions(*columns, base_wins=base_wins).drop("copies")
            return nodes.along_versions(
                versions, old=previous_row(*versions.drop("node_id").columns)
            )

        return self.per_node(with_previous_version)

    def per_node(self, transform: Callable[[RegularNodes], DataFrame]) -> DataFrame:
        """Apply ``transform``, which must process each node independently, to the regular and the hot nodes."""
        if self._hot_nodes is None:
            return transform(RegularNodes(self._deliveries))
        regular_nodes = RegularNodes(
            self._deliveries.join(self._hot_nodes, "node_id", "left_anti")
        )
        hot_nodes = HotNodes(
            self._deliveries.join(self._hot_nodes, "node_id", "left_semi")
        )
        return union([transform(regular_nodes), transform(hot_nodes)])

    @cached_property
    def _hot_nodes(self) -> DataFrame | None:
        """Nodes with more rows than fit in a segment. A sampled count is enough, as it does not affect results."""
        max_segment_rows = get_max_segment_rows(self._deliveries.sparkSession)
        sample = self.deliveries().where(
            F.rand(0) * max_segment_rows < COUNTED_ROWS_PER_SEGMENT
        )
        threshold = min(max_segment_rows, COUNTED_ROWS_PER_SEGMENT)
        return prepare_lookup_table_or_none(
            sample.groupBy("node_id")
            .count()
            .where(F.col("count") > threshold)
            .drop("count")
        )


class RegularNodes:
    """Nodes with few rows each. All steps of a report reuse a single shuffle by node."""

    def __init__(self, records: DataFrame):
        self._deliveries = records

    def where(self, condition: Column) -> RegularNodes:
        """Return a copy containing only the records that match ``condition``."""
        return type(self)(self._deliveries.where(condition))

    def versions(self, *columns: str | Column, base_wins: bool = True) -> DataFrame:
        """Deduplicate to one row per node and version, with the original row count in ``copies``.

        ``base_wins`` controls whether the snapshot or the edit takes precedence when both have a version.
        """
        records = self._deliveries.select(
            *VERSION_KEY, (F.col("in_base") == base_wins).alias("wins"), *columns
        )
        return self._without_copies(records)

    def along_versions(
        self,
        versions: DataFrame,
        keys: Sequence[str] = ("node_id",),
        backwards: bool = False,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add running aggregates to ``versions``, which must hold distinct versions of these nodes."""
        return with_window_aggregates(
            versions, keys, "node_version", aggregates, backwards=backwards
        )

    def _without_copies(self, records: DataFrame) -> DataFrame:
        return _deduplicate_versions(records.repartition("node_id"))


class HotNodes(RegularNodes):
    """Nodes with too many rows for one task. Deduplication starts before the shuffle, and histories are segmented."""

    def along_versions(
        self,
        versions: DataFrame,
        keys: Sequence[str] = ("node_id",),
        backwards: bool = False,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        return with_running_aggregates(
            versions, keys, "node_version", aggregates, backwards=backwards
        )

    def _without_copies(self, records: DataFrame) -> DataFrame:
        return checkpoint_dataframe(_deduplicate_versions(records))


def _deduplicate_versions(records: DataFrame) -> DataFrame:
    return top_row_per_key(records, VERSION_KEY, ["wins"], copies=F.count("*")).drop(
        "wins"
    )
