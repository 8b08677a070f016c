"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiledger.workspace import (
    prepare_lookup_table,
    checkpoint_dataframe,
    checkpoint_with_metrics,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int | None = None
) -> DataFrame:
    """Label each ``vertex`` with its ``component``, the minimum vertex id connected to it.

    ``edges`` has bigint columns ``a`` and ``b``. Each iteration merges every vertex into a neighbour
    chosen by hash, which shrinks the graph by a constant factor regardless of its diameter. Once the
    edge count is small enough, a single task labels the remaining graph. Vertices without an edge to
    another vertex are omitted.
    """
    contractions = []
    max_edges = MAX_EDGES_PER_TASK if max_edges_per_task is None else max_edges_per_task
    edges, edge_count = _checkpoint_distinct_edges(edges)
    while edge_count > max_edges:
        representatives = checkpoint_dataframe(
            _min_hash_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        for endpoint in "ab":
            edges = (
                edges.join(representatives.toDF(endpoint, "leader"), endpoint)
                .withColumn(endpoint, F.col("leader"))
                .drop("leader")
            )
        edges, edge_count = _checkpoint_distinct_edges(edges)

    labels = edges.coalesce(1).mapInArrow(
        _label_small_graph, "vertex bigint, component bigint"
    )
    if not contractions:
        return labels
    for representatives in reversed(contractions):
        joined = representatives.join(
            prepare_lookup_table(labels.toDF("leader", "component")), "leader", "left"
        )
        labels = joined.select(
            "vertex", F.coalesce("component", "leader").alias("component")
        )
    min_vertices = prepare_lookup_table(
        labels.groupBy("component").agg(F.min("vertex").alias("least"))
    )
    return labels.join(min_vertices, "component").select(
        "vertex", F.col("least").alias("component")
    )


def _checkpoint_distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    distinct_edges = (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    checkpointed, metrics = checkpoint_with_metrics(distinct_edges, count="count(*)")
    return checkpointed, metrics["count"]


def _min_hash_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the vertex with the minimum hash among itself and its neighbours."""
    representative_sql = (
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS leader"
    )
    endpoints = edges.selectExpr("explode(array(a, b)) AS vertex", representative_sql)
    return endpoints.groupBy("vertex").agg(
        F.expr(f"min_by(leader, xxhash64({seed}, leader))").alias("leader")
    )


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    vertices, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(vertices))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"vertex": vertices, "component": vertices[root]})
