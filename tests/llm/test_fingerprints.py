"""Tests that fingerprint similarity tracks edit distance and clustering matches an all-pairs comparison."""

from __future__ import annotations

import random
import tracemalloc
from statistics import median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starloom.llm.edits import _distance, build_edit_distance_matcher
from starloom.llm.fingerprints import (
    _compute_lsh_bands,
    _compute_fingerprints,
    _find_shared_bands,
    count_edits,
    fingerprint,
    cluster_by_fingerprint,
    fingerprint_similarity,
)
from starloom.llm.frames import checkpoint_to_parquet
from starloom.llm.linking import cluster_bucket_members
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    compute_component_ids,
    generate_text,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    pairs_df = create_df(
        spark, "n INT, a STRING, b STRING", [(n, *pair) for n, pair in enumerate(pairs)]
    ).coalesce(2)
    fingerprints_df = pairs_df.select(
        "n", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    return [
        value
        for _, value in collect_sorted_rows(
            fingerprints_df.select("n", fingerprint_similarity("a", "b"))
        )
    ]


def find_pairs_within_edit_distance(
    spark, texts: list[str | None], max_edit_ratio: float = 0.1
) -> list[tuple]:
    """Return index pairs whose normalised edit distance is at most `max_edit_ratio`, using Spark's levenshtein."""
    texts_df = create_df(
        spark, "n INT, text STRING", [(n, text or "") for n, text in enumerate(texts)]
    )
    pairs_df = texts_df.toDF("a", "one").crossJoin(texts_df.toDF("b", "other"))
    max_edits = f"floor({max_edit_ratio}D * greatest(length(one), length(other)))"
    is_match = f"if(a < b AND abs(length(one) - length(other)) <= {max_edits}, levenshtein(one, other) <= {max_edits}, false)"
    return collect_sorted_rows(pairs_df.where(is_match), "a", "b")


def test_similarity_tolerates_shifts_and_decreases_with_edit_distance(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(100, 600)) for _ in range(40)]
    shifted = compute_similarities(
        spark, [(text, "😀" + text[:50] + text[52:]) for text in texts]
    )
    half_reversed = compute_similarities(
        spark,
        [
            (text, text[: len(text) // 2] + text[len(text) // 2 :][::-1])
            for text in texts
        ],
    )
    unrelated = compute_similarities(spark, list(zip(texts, texts[1:])))
    assert (
        min(shifted) > 0.9
        and 0.5 < median(half_reversed) < 0.7
        and max(unrelated) < min(half_reversed)
    )


def test_fingerprint_covers_entire_text_at_any_length(spark):
    same_prefix_text = LONG_TEXT[:20_000] + LONG_TEXT[:19_999:-1]
    similarities = compute_similarities(
        spark,
        [
            (None, ""),
            ("a", "a"),
            ("a", "b"),
            ("", "\x00"),
            (LONG_TEXT, same_prefix_text),
        ],
    )
    assert similarities[:2] == [1, 1] and max(similarities[2:]) < 0.35


def test_clusters_match_brute_force(spark):
    rng, texts = random.Random(5), []
    for num_copies in (1, 1, 2, 5, 50):
        original = generate_text(rng, 200)
        texts += [
            replace_random_words(rng, original, rng.randint(0, 3))
            for _ in range(num_copies)
        ]
    rows = list(enumerate(texts)) + EDGE_CASE_ROWS
    docs = documents(spark, rows)
    fingerprints_df = docs.withColumn("fingerprint", fingerprint("text")).checkpoint()
    ids, texts, fingerprints = zip(
        *collect_sorted_rows(fingerprints_df, "doc_id", "text", "fingerprint")
    )
    assert sorted(fingerprints) == [
        value
        for (value,) in collect_sorted_rows(
            docs.coalesce(1).select(fingerprint("text"))
        )
    ]

    edges = find_pairs_within_edit_distance(spark, texts)
    clusters_df = cluster_by_fingerprint(fingerprints_df)
    assert_same_rows(
        collect_sorted_rows(clusters_df, "doc_id", "class_id"),
        list(zip(ids, compute_component_ids(ids, edges))),
    )
    num_copies, min_edits, max_edits = (
        count_edits(docs, clusters_df, 60)
        .select(count("*"), F.min("edits"), F.max("edits"))
        .first()
    )
    assert num_copies >= 45 and min_edits == 0 < max_edits


def test_clustering_tolerates_scattered_edits_and_prefixes_but_ignores_shared_header(
    spark, as_if_large
):
    rng = random.Random(8)
    header = generate_text(rng, 25)
    texts = [f"{header} {generate_text(rng, 200)}" for _ in range(70)]
    texts += [replace_random_words(rng, text, 10) for text in texts[:20]] + [
        f"{generate_text(rng, 18)} {texts[20]}"
    ]
    docs = documents(spark, list(enumerate(texts))).withColumn(
        "fingerprint", fingerprint("text")
    )
    assert_same_rows(
        collect_sorted_rows(cluster_by_fingerprint(docs), "doc_id", "class_id"),
        [(n, n % 70) for n in range(91)],
    )


def test_clusters_near_duplicates_sharing_only_one_hot_band(spark):
    rng = random.Random(6)
    texts = [generate_text(rng, 400)[:size] for size in [200] * 70 + [450, 900]]
    texts += [text + "x" * (len(text) // 9) for text in texts[-4:]] + [
        generate_text(rng, 400)[:200]
    ]
    rows = [
        (node, len(text.encode()), len(text), [7]) for node, text in enumerate(texts)
    ]
    members_df = _find_shared_bands(
        create_df(spark, "node LONG, size INT, chars INT, bands ARRAY<LONG>", rows),
        0.1,
        checkpoint_to_parquet,
    )
    items_df = create_df(spark, "node LONG, item STRING", list(enumerate(texts)))
    components_df = cluster_bucket_members(
        items_df,
        checkpoint_to_parquet(members_df),
        lambda batch: build_edit_distance_matcher(batch.to_pylist(), 0.1),
        checkpoint_to_parquet,
    )
    nodes = list(range(len(texts)))
    edges = find_pairs_within_edit_distance(spark, texts)
    assert len(edges) == 4 and compute_component_ids(
        nodes, collect_sorted_rows(components_df)
    ) == compute_component_ids(nodes, edges)


@pytest.mark.parametrize("share", [0.0, 0.1, 0.3])
def test_edit_distance_matcher_agrees_with_spark_levenshtein(spark, share):
    rng, texts = random.Random(3), ["", "", "a"]
    for letters, size in [
        ("ab", 9),
        ("ab", 150),
        ("abcdefgé😀 ", 40),
        ("abcdefgé😀 ", 300),
    ]:
        text = rng.choices(letters, k=size)
        for _ in range(40):
            for _ in range(1 + size // 80):
                offset = rng.randint(0, len(text))
                text[offset : offset + rng.randint(0, 2)] = rng.choices(
                    letters, k=rng.randint(0, 2)
                )
            texts.append("".join(text))
    matcher = build_edit_distance_matcher(texts, share)
    indices = np.arange(len(texts))
    actual = {
        (left, right)
        for left in range(len(texts))
        for right in indices[matcher(left, indices)].tolist()
        if left != right
    }
    assert actual == {
        pair
        for a, b in find_pairs_within_edit_distance(spark, texts, share)
        for pair in ((a, b), (b, a))
    }


def test_edit_distance_memory_scales_with_limit_not_text_length():
    # Synthetic data: random CJK ideographs. The edited copy drops every 500th and prepends two characters.
    text = "".join(map(chr, random.Random(4).choices(range(0x4E00, 0x5E00), k=20_000)))
    edited_text = "ab" + "".join(
        char for position, char in enumerate(text, start=1) if position % 500
    )
    tracemalloc.start()
    try:
        assert (
            _distance(text, edited_text, 42) == 42
            and _distance(text, edited_text, 41) > 41
        )
        assert tracemalloc.get_traced_memory()[1] < 1_000_000
    finally:
        tracemalloc.stop()


def test_empty_input(spark):
    assert cluster_by_fingerprint(
        documents(spark, []).withColumn("fingerprint", fingerprint("text"))
    ).isEmpty()


@pytest.mark.parametrize(
    "letters",
    ["ab \x00", "".join(map(chr, range(0x4E00, 0x5200)))],
    ids=["few", "many"],
)
def test_expensive_pairs_are_aligned_in_batches(spark, monkeypatch, letters):
    # Synthetic data: random letters between a shared prefix and suffix, with edits accumulating across texts.
    rng = random.Random(7)
    texts = []
    scalar_calls = []
    prefix, text, suffix = (rng.choices(letters, k=size) for size in (130, 300, 70))
    for _ in range(50):
        offset = rng.randint(0, len(text))
        max_edit_length = rng.choice([2, 10, 90])
        text[offset : offset + rng.randint(0, max_edit_length)] = rng.choices(
            letters, k=rng.randint(0, max_edit_length)
        )
        texts.append("".join(prefix + text + suffix))
    monkeypatch.setattr(
        "starloom.llm.edits._distance",
        lambda *args: scalar_calls.append(args) or _distance(*args),
    )
    left_indices, right_indices = np.triu_indices(len(texts), 1)
    is_match = build_edit_distance_matcher(texts, 0.2)(left_indices, right_indices)
    assert_same_rows(
        list(zip(left_indices[is_match].tolist(), right_indices[is_match].tolist())),
        find_pairs_within_edit_distance(spark, texts, 0.2),
    )
    assert len(scalar_calls) <= 20 and 100 < is_match.sum() < len(is_match) - 100


def test_fingerprint_is_independent_of_other_texts_in_batch():
    texts = [LONG_TEXT[:size] for size in (0, 1, 63, 64, 65, 128, 5_000, 70_000)]
    for batch_fn in (_compute_fingerprints, _compute_lsh_bands):
        assert np.array_equal(
            batch_fn(pa.array(texts)), [batch_fn(pa.array([text]))[0] for text in texts]
        )
