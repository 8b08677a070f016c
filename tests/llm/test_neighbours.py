"""Tests for nearest-neighbour search, checked against brute-force scoring of all vectors."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from poiledger.llm import queries
from poiledger.llm.neighbours import (
    CollisionCountingConfig,
    SortedProjectionIndex,
    nearest_neighbours,
)
from tests.llm import brute_force
from tests.llm.support import EMBEDDING_SCHEMA, with_clashing_columns
from tests.support.archives import read_rows
from tests.support.frames import assert_rows_equal, create_df, collect_tuples


def recall(result_df, vectors, query_ids, k):
    """Return recall@k, asserting that each query has ``k`` rows in rank order with exact scores."""
    neighbours_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in sorted(collect_tuples(result_df)):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
        assert score == pytest.approx(np.dot(vectors[query_id], vectors[vec_id]), 1e-12)
    assert sorted(neighbours_by_query) == sorted(query_ids)
    for query_id, rows in neighbours_by_query.items():
        assert len(rows) == k and rows == sorted(rows)
        hits += len(
            {vec_id for _, vec_id in rows}
            & dict(brute_force.nearest(vectors, query_id, k)).keys()
        )
    return hits / (k * len(neighbours_by_query))


def test_embedding_neighbours_recall_on_sample(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_dir, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        recall(queries.embedding_neighbours(spark, sample_dir), vectors, query_ids, 20)
        >= 0.95
    )


def test_recall_with_varying_norms_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1_500, 16)) * rng.lognormal(size=(1_500, 1))
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    df = create_df(spark, vectors.items(), EMBEDDING_SCHEMA)
    actual = nearest_neighbours(
        df,
        df.where("vec_id < 60"),
        10,
        CollisionCountingConfig(shard_rows=400, block_rows=25),
    )
    assert recall(actual, vectors, range(60), 10) >= 0.95


def test_verifies_few_candidates_for_clustered_vectors(monkeypatch):
    def verify_spy(
        index, candidates, *args, original_verify=SortedProjectionIndex._verify
    ):
        candidate_counts.append(len(candidates))
        return original_verify(index, candidates, *args)

    rng = np.random.default_rng(2)
    candidate_counts = []
    monkeypatch.setattr(SortedProjectionIndex, "_verify", verify_spy)
    vectors = rng.normal(size=(50, 32)).repeat(40, axis=0) + 0.1 * rng.normal(
        size=(2_000, 32)
    )
    table = pa.table(
        {
            "vec_id": range(2_000),
            "vector": list(vectors / np.linalg.norm(vectors, axis=1)[:, None]),
        }
    )
    actual = SortedProjectionIndex(table, CollisionCountingConfig()).nearest(
        table[:40], 5
    )
    assert (
        all(ids.max() < 40 for _, ids, _ in actual)
        and sum(candidate_counts) < 0.05 * 40 * 2_000
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (7, [2.0, 1.0]),
        (7, [2.0, 1.0]),
        (-3, [2.0, 5.0]),
        (5, [-4.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(8, [1.0, 2.0, 3.0]), *enumerate(invalid_vectors, 20)]
    df = with_clashing_columns(create_df(spark, rows, EMBEDDING_SCHEMA))
    actual = nearest_neighbours(df, df.where("vec_id IN (0, 8) OR vec_id >= 20"), k=5)
    assert_rows_equal(actual, [(0, 1, -3, 2.0), (0, 2, 7, 2.0), (0, 3, 5, -4.0)])


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert_rows_equal(queries.embedding_neighbours(spark, empty_corpus), [])
