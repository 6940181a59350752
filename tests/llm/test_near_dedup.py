"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starloom.llm.arrays import mix64
from starloom.llm.frames import checkpoint_to_parquet
from starloom.llm.linking import cluster_bucket_members
from starloom.llm.near_dedup import NearDedupConfig, WeightedMinHashSampler
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    compute_component_ids,
    generate_text,
    tokens,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def find_similar_pairs(weighted_sets: list[Counter]) -> list[tuple]:
    totals = [weights.total() for weights in weighted_sets]
    return [
        (a, b)
        for a, b in combinations(range(len(weighted_sets)), 2)
        if (
            intersection := (
                min(weighted_sets[a], weighted_sets[b], key=len)
                & max(weighted_sets[b], weighted_sets[a], key=len)
            ).total()
        )
        >= 0.8 * (totals[a] + totals[b] - intersection)
    ]


def brute_force_near_dedup(rows: list[tuple]) -> list[tuple]:
    shingle_counts = [
        Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for words in (tokens(text) for _, text in rows)
    ]
    doc_frequencies = Counter(
        shingle for doc_shingles in shingle_counts for shingle in doc_shingles
    )
    tfidf_weights = [
        Counter(
            {
                shingle: count
                * (1 + math.log((1 + len(rows)) / (1 + doc_frequencies[shingle])))
                for shingle, count in doc_shingles.items()
            }
        )
        for doc_shingles in shingle_counts
    ]
    edges = find_similar_pairs(tfidf_weights) + find_similar_pairs(shingle_counts)
    ids = [doc_id for doc_id, _ in rows]
    return list(zip(ids, compute_component_ids(ids, edges)))


def test_clusters_match_brute_force(spark, as_if_large):
    rng, texts = random.Random(8), []
    for num_copies in (1, 1, 2, 3, 8, 60):
        original = generate_text(rng, 150)
        texts += [
            replace_random_words(rng, original, rng.randint(0, 4))
            for _ in range(num_copies)
        ]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 2))
    texts += [
        texts[0].upper(),
        LONG_TEXT[:-300],
        LONG_TEXT[:60_000],
        "la " * 100,
        "la " * 90,
        "la " * 50,
    ]
    rows = list(enumerate(texts)) + EDGE_CASE_ROWS
    expected = brute_force_near_dedup(rows)
    assert 20 < len({class_id for _, class_id in expected}) < len(rows) - 40
    clusters_df = NearDedupConfig(block_bytes=20_000, tile_bytes=10_000).classes(
        documents(spark, rows)
    )
    assert_same_rows(collect_sorted_rows(clusters_df), expected)


def test_large_group_of_near_duplicates_forms_one_cluster(spark):
    rng = random.Random(4)
    original = generate_text(rng, 150)
    near_duplicates = [original] + [
        replace_random_words(rng, original, 2) for _ in range(200)
    ]
    extended_texts = [f"{original} {generate_text(rng, 100)}" for _ in range(5)]
    clusters_df = NearDedupConfig().classes(
        documents(spark, list(enumerate(near_duplicates + extended_texts)))
    )
    assert_same_rows(
        collect_sorted_rows(clusters_df),
        [(n, 0 if n < len(near_duplicates) else n) for n in range(206)],
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(random.Random(1), 200)
    expected = [(1, text + " more"), (4, None), (7, "twice"), (None, "alone")]
    rows = [
        *expected,
        (2, text),
        (3, text),
        (None, text),
        (5, " "),
        (7, "twice"),
        (7, "Twice"),
    ]
    actual = collect_sorted_rows(NearDedupConfig().keep_one(documents(spark, rows)))
    lowercased_rows = [
        (doc_id, text and text.lower(), *extra) for doc_id, text, *extra in actual
    ]
    assert_same_rows(
        lowercased_rows, [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected]
    )


def test_empty_input(spark):
    assert NearDedupConfig().keep_one(documents(spark, [])).isEmpty()


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(2)
    sampler = WeightedMinHashSampler(1_000)
    keys = mix64(np.arange(1, 701, dtype=np.uint64))
    weights = rng.exponential(3, 700)
    for noise in (0.1, 0.5, 2):
        noisy_weights = weights * rng.lognormal(0, noise, 700)
        jaccard = (
            np.minimum(weights, noisy_weights).sum()
            / np.maximum(weights, noisy_weights).sum()
        )
        collisions = sampler.sample(keys, weights) == sampler.sample(
            keys[::-1], noisy_weights[::-1]
        )
        assert collisions.mean() == pytest.approx(jaccard, abs=0.045)


def test_clusters_all_matching_pairs_within_each_bucket(spark):
    rng = random.Random(3)
    values = rng.sample(range(600), 200)
    members = [
        (bucket, node, 10, 0.0)
        for node in range(200)
        for bucket in rng.sample(range(5), 2)
    ]

    def build_matcher(items):
        batch_values = np.asarray(items)
        return (
            lambda left_indices, right_indices: abs(
                batch_values[right_indices] - batch_values[left_indices]
            )
            <= 3
        )

    candidates = [(a[1], b[1]) for a, b in combinations(members, 2) if a[0] == b[0]]
    edges = [(a, b) for a, b in candidates if abs(values[a] - values[b]) <= 3]
    components_df = cluster_bucket_members(
        create_df(spark, "node LONG, item LONG", list(enumerate(values))),
        create_df(spark, "bucket LONG, node LONG, size LONG, slack DOUBLE", members),
        build_matcher,
        checkpoint_to_parquet,
        tile_bytes=200,
    )
    nodes = list(range(200))
    assert compute_component_ids(
        nodes, collect_sorted_rows(components_df)
    ) == compute_component_ids(nodes, edges)
