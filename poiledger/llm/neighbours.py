"""Maximum inner product search using query-aware LSH with collision counting (Huang et al., VLDB 2015).

The index holds one sorted array per random projection. Each query defines a window around its projected value
in each array, and a vector inside that window counts as a collision. Candidates with enough collisions are
scored exactly. Widening the windows increases the search radius without rebuilding the index (virtual rehashing).
The radius grows until it covers the k-th best result, so the number of candidates is never capped.

Vectors are partitioned into shards and queries into blocks. Each task searches one shard for one query block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poiledger.workspace import checkpoint_with_metrics

# Maximum distance between two points on the unit sphere.
DIAMETER = 2.0
# Number of equal-sized segments per sorted array. A window includes every segment it overlaps.
PROJECTION_SEGMENTS = 255
# Number of queries per block that run first to estimate the initial radius for the rest.
PILOT_QUERIES = 32


@dataclass(frozen=True)
class CollisionCountingConfig:
    projections: int = 128
    #: Half-width of the query window, as a multiple of the search radius.
    half_width: float = 1.5
    #: Maximum growth factor of the radius per rehashing round.
    growth: float = 1.25
    #: False negative probability for a vector exactly at the final radius. It is lower for closer vectors.
    miss_chance: float = 0.03
    shard_rows: int = 8192
    block_rows: int = 1024
    seed: int = 0

    def threshold(self) -> int:
        """Return the collision count that a vector at the radius fails to reach with probability ``miss_chance``."""
        collision_prob = 2 * NormalDist().cdf(self.half_width) - 1
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return math.floor(
            NormalDist(self.projections * collision_prob, stddev).inv_cdf(
                self.miss_chance
            )
        )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    config: CollisionCountingConfig = CollisionCountingConfig(),
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k`` vectors.

    Both inputs need ``vec_id`` and ``embedding``. The score is the exact inner product in double precision, with
    ties broken by ascending ``vec_id``. A query never matches its own id, and matches all other vectors if there
    are at most ``k``. Only vectors of the same dimension are compared.

    Rows are dropped if the id or vector is null, or the vector is empty, all zeros, or contains null, NaN or
    infinity. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns are
    ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    (vectors, n_vectors), (query_vectors, n_queries) = _prepare_embeddings(
        embeddings
    ), _prepare_embeddings(queries)
    partition_counts = {
        "shard": n_vectors // config.shard_rows + 1,
        "block": n_queries // config.block_rows + 1,
    }

    def group_by_tile(df: DataFrame, partition_col: str, replica_col: str):
        partition_id = F.pmod(
            F.xxhash64("vec_id"), F.lit(partition_counts[partition_col])
        )
        replica_ids = F.explode(
            F.sequence(
                F.lit(0).cast("bigint"), F.lit(partition_counts[replica_col] - 1)
            )
        )
        tiles = df.withColumns(
            {"length": F.size("vector"), partition_col: partition_id}
        ).withColumn(replica_col, replica_ids)
        return tiles.groupBy("length", "shard", "block")

    def search_tile(shard, block):
        results = (
            SortedProjectionIndex(shard, config).nearest(block, k)
            if len(shard) and len(block)
            else []
        )
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        return (
            pa.table([np.concatenate(column) for column in zip(*results)], schema)
            if results
            else schema.empty_table()
        )

    tiles = group_by_tile(vectors, "shard", "block").cogroup(
        group_by_tile(query_vectors, "block", "shard")
    )
    shard_top_k = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class SortedProjectionIndex:
    """Random projection index for a single shard.

    Vectors are divided by the maximum norm and augmented with one coordinate to map them onto the unit sphere,
    where the distance to a query decreases as the inner product increases (Neyshabur and Srebro, ICML 2015).
    """

    def __init__(self, shard: pa.Table, config: CollisionCountingConfig):
        self._search = config
        self._ids, self._vectors = _to_ids_and_matrix(shard)
        self._longest = np.linalg.norm(self._vectors, axis=1).max()
        scaled = self._vectors / self._longest
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )
        self._centre = scaled.mean(axis=0)
        self._directions = np.random.default_rng(config.seed).standard_normal(
            (config.projections, augmented.shape[1])
        )
        projected = self._directions @ augmented.T
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        #: Segment index of each vector in each sorted array.
        self._stretches = np.empty(order.shape, np.uint8)
        np.put_along_axis(
            self._stretches,
            order,
            np.arange(len(augmented)) * PROJECTION_SEGMENTS // len(augmented),
            axis=1,
        )
        self._work = np.empty_like(self._stretches)
        self._threshold = config.threshold()

    def nearest(
        self, block: pa.Table, k: int
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return each query's top ``k`` results as arrays of the repeated query id, vector ids and scores."""
        ids, queries = _to_ids_and_matrix(block)
        # Any initial radius is valid, but a good estimate skips rehashing rounds that have no collisions.
        typical_distances = np.maximum(
            _cosine_to_distance(
                queries @ self._centre / np.linalg.norm(queries, axis=1)
            ),
            0.02,
        )
        pilot = slice(PILOT_QUERIES)
        rest = slice(PILOT_QUERIES, None)
        top_k, radii = self._rehash(
            ids[pilot], queries[pilot], typical_distances[pilot] / 2, k
        )
        top_k += self._rehash(
            ids[rest],
            queries[rest],
            typical_distances[rest] * np.median(radii / typical_distances[pilot]),
            k,
        )[0]
        return [
            (np.full(len(vec_ids), query_id), vec_ids, scores)
            for query_id, (vec_ids, scores) in zip(ids, top_k)
        ]

    def _rehash(
        self, ids: np.ndarray, queries: np.ndarray, radii: np.ndarray, k: int
    ) -> tuple[list, np.ndarray]:
        """Expand each query's radius until it covers its top ``k`` vectors. Return the results and final radii."""
        norms = np.linalg.norm(queries, axis=1)
        centres = queries / norms[:, None] @ self._directions[:, :-1].T
        verified = ids[:, None] == self._ids
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(ids)
        active = np.arange(len(ids))
        while len(active):
            required_radii = np.full(len(active), DIAMETER)
            for i, (query_idx, low, high) in enumerate(
                zip(active, *self._windows(centres, radii, active))
            ):
                is_candidate = self._frequent(low, high) | (
                    radii[query_idx] >= DIAMETER
                )
                top_k[query_idx] = self._verify(
                    np.flatnonzero(is_candidate & ~verified[query_idx]),
                    queries[query_idx],
                    top_k[query_idx],
                    k,
                )
                verified[query_idx] |= is_candidate
                if len(scores := top_k[query_idx][1]) == k:
                    required_radii[i] = _cosine_to_distance(
                        scores[-1] / norms[query_idx] / self._longest
                    )
            needs_expansion = required_radii > radii[active]
            active = active[needs_expansion]
            radii[active] = np.minimum(
                radii[active] * self._search.growth, required_radii[needs_expansion]
            )
        return top_k, radii

    def _windows(
        self, centres: np.ndarray, radii: np.ndarray, query_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start (inclusive) and end (exclusive) segment, indexed by query and projection."""
        half_widths = self._search.half_width * radii[query_indices]
        edges = [
            np.searchsorted(row, [centre - half_widths, centre + half_widths])
            for row, centre in zip(self._sorted, centres[query_indices].T)
        ]
        low, high = np.stack(edges, axis=-1) * PROJECTION_SEGMENTS / len(self._ids)
        return np.floor(low).astype(np.uint8), np.ceil(high).astype(np.uint8)

    def _frequent(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        # Unsigned subtraction wraps around, so segments before the window also fail the width check.
        np.subtract(self._stretches, low[:, None], out=self._work)
        np.less(self._work, (high - low)[:, None], out=self._work.view(bool))
        return (
            self._work.sum(axis=0, dtype=np.min_scalar_type(len(self._work)))
            >= self._threshold
        )

    def _verify(
        self,
        candidates: np.ndarray,
        query: np.ndarray,
        top_k: tuple[np.ndarray, np.ndarray],
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        # Sum row by row: matrix multiplication could round identical vectors differently and break their tie.
        products = self._vectors.take(candidates, axis=0)
        products *= query
        ids = np.concatenate([top_k[0], self._ids[candidates]])
        scores = np.concatenate([top_k[1], products.sum(axis=1)])
        top_with_ties = (
            np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            if len(ids) > k
            else np.arange(len(ids))
        )
        top_indices = top_with_ties[
            np.lexsort((ids[top_with_ties], -scores[top_with_ties]))[:k]
        ]
        return ids[top_indices], scores[top_indices]


def _prepare_embeddings(embeddings: DataFrame) -> tuple[DataFrame, int]:
    df = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid = df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    deduplicated, metrics = checkpoint_with_metrics(
        valid.groupBy("vec_id").agg(F.min("vector").alias("vector")), count="count(*)"
    )
    return deduplicated, metrics["count"]


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), table[
        "vector"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _cosine_to_distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.clip(2 - 2 * cosine, 0, DIAMETER**2))
