"""Tests that clustering links exactly the matching pairs in each bucket, with little overhead when buckets overlap."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from starloom.llm.frames import CheckpointFn, checkpoint_to_parquet
from starloom.llm.linking import cluster_bucket_members
from tests.llm.corpus import compute_component_ids
from tests.support import create_df, collect_sorted_rows


def measure_linking_cost(
    spark,
    values: list[int],
    buckets: list[list[int]],
    tile_bytes: int,
    save: CheckpointFn = checkpoint_to_parquet,
) -> tuple[int, int]:
    """Cluster values that differ by at most 1, verify the result, and count items shuffled and pairs compared."""
    items_shuffled = spark.sparkContext.accumulator(0)
    pairs_compared = spark.sparkContext.accumulator(0)

    def build_matcher(items):
        batch_values = np.asarray(items)
        items_shuffled.add(len(batch_values))

        def match_pairs(left_indices, right_indices):
            pairs_compared.add(len(right_indices))
            return abs(batch_values[right_indices] - batch_values[left_indices]) <= 1

        return match_pairs

    members = [
        (bucket, node, 10, 0.0)
        for bucket, nodes in enumerate(buckets)
        for node in nodes
    ]
    components_df = cluster_bucket_members(
        create_df(spark, "node LONG, item LONG", list(enumerate(values))),
        create_df(spark, "bucket LONG, node LONG, size LONG, slack DOUBLE", members),
        build_matcher,
        save,
        tile_bytes,
    )
    edges = {
        (a, b)
        for nodes in buckets
        for a, b in combinations(nodes, 2)
        if abs(values[a] - values[b]) <= 1
    }
    nodes = list(range(len(values)))
    assert edges and compute_component_ids(
        nodes, collect_sorted_rows(components_df)
    ) == compute_component_ids(nodes, list(edges))
    return items_shuffled.value, pairs_compared.value


def test_overlapping_buckets_avoid_redundant_shuffles_and_comparisons(
    spark, as_if_large
):
    rng = random.Random(1)
    buckets = [[0, *rng.sample(range(1, 119), 100), 119] for _ in range(30)]
    items_shuffled, pairs_compared = measure_linking_cost(
        spark, rng.sample(range(600), 120), buckets, tile_bytes=400
    )
    assert items_shuffled <= 5 * 120 and pairs_compared <= 120 * 119 // 2


def test_multi_tile_cluster_skips_intra_cluster_comparisons(spark):
    values = [2, 3, 50, 51, 70] + [1] * 100 + [0]
    _, pairs_compared = measure_linking_cost(
        spark, values, [list(range(len(values)))], tile_bytes=200
    )
    assert pairs_compared <= 6 * len(values)


def test_packing_small_buckets_creates_no_cross_bucket_edges(spark):
    values = [value for bucket in range(20) for value in (7, 8, 20, 100 + 5 * bucket)]
    measure_linking_cost(
        spark,
        values,
        [list(range(start, start + 4)) for start in range(0, 80, 4)],
        tile_bytes=300,
    )


@pytest.mark.parametrize("step", [0, 5], ids=["copies", "unlike"])
def test_checkpoint_row_count_is_bounded_by_item_count_despite_bucket_overlap(
    spark, step
):
    rng, checkpoints = random.Random(2), []

    def record_checkpoint(df):
        checkpoints.append(checkpoint_to_parquet(df))
        return checkpoints[-1]

    values = [-10, -9] + [step * node for node in range(198)]
    buckets = [[0, 1, *rng.sample(range(2, 199), 150), 199] for _ in range(40)]
    measure_linking_cost(spark, values, buckets, tile_bytes=500, save=record_checkpoint)
    assert max(df.count() for df in checkpoints) <= len(values)


def test_buckets_sharing_a_representative_are_not_merged(spark):
    values = [7, 8, 20] * 150 + [100]
    measure_linking_cost(
        spark,
        values,
        [[start, start + 1, start + 2, 450] for start in range(0, 450, 3)],
        tile_bytes=500,
    )
