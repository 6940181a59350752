"""Tests for graph-based approximate nearest neighbour search against brute-force k-NN."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starloom.llm import jobs
from starloom.llm.neighbours import build_index
from tests.llm.corpus import documents
from tests.support import assert_same_rows, stored_rows, collect_sorted_rows

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_knn(
    vectors: dict[int, list[float]], query_ids: list[int], k: int = 10
) -> list[tuple]:
    return [
        (query_id, rank, neighbour_id, distance)
        for query_id in query_ids
        for rank, (distance, neighbour_id) in enumerate(
            sorted(
                (math.dist(vectors[query_id], vectors[neighbour_id]), neighbour_id)
                for neighbour_id in vectors
                if neighbour_id != query_id
            )[:k],
            1,
        )
    ]


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_recall_with_dense_cluster_and_duplicate_vectors(spark):
    points = np.random.default_rng(1).normal(size=(3_000, 32))
    points[1::3] = points[1] + 0.01 * points[1::3]
    points[2::6] = points[2]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = documents(spark, list(vectors.items()), VECTOR_SCHEMA)
    index = build_index(vectors_df, shard_rows=1_000, degree=24)
    actual = collect_sorted_rows(
        index.search(vectors_df.where("vec_id % 20 = 0"), width=40, block_rows=60)
    )
    expected = brute_force_knn(vectors, list(range(0, 3_000, 20)))
    assert index.shards == 3 and index.table.count() == 3_000
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.95
    assert [row for row in actual if row[0] == 20] == [
        row for row in expected if row[0] == 20
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [math.dist(vectors[a], vectors[b]) for a, _, b, _ in actual]
    )


def test_recall_on_sample_embeddings(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in stored_rows(large_dir, "embeddings")
    }
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert (
        compute_recall(
            collect_sorted_rows(jobs.nearest_neighbours(spark, large_dir)), expected
        )
        >= 0.98
    )


def test_invalid_rows_are_excluded(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [0.0, -1.0],
        4: [1.0, 0.0],
        5: [1e30, 1e-30],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    invalid_id_rows = [(None, [1.0, 1.0]), (1, [1.0, 0.0]), (2, [7.0, 7.0])]
    vectors_df = documents(
        spark,
        [*valid_vectors.items(), *enumerate(invalid_vectors, 10), *invalid_id_rows],
        VECTOR_SCHEMA,
    )
    assert_same_rows(
        collect_sorted_rows(build_index(vectors_df).search(vectors_df)),
        brute_force_knn(valid_vectors, list(valid_vectors)),
    )


def test_empty_input(spark):
    vectors_df = documents(spark, [], VECTOR_SCHEMA)
    assert build_index(vectors_df).search(vectors_df).isEmpty()
