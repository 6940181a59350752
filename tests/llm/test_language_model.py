"""Tests for the Bloom filter language model against a reference implementation with exact counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from starloom.llm.language_model import train_language_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    tokens,
)
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows

RNG = random.Random(7)
PHRASES = [generate_text(RNG, 6) for _ in range(40)]
TRAINING_ROWS = [
    (n, " ".join(RNG.choices(PHRASES, k=12)).title()) for n in range(150)
] + EDGE_CASE_ROWS
HELD_OUT_ROWS = [
    (500 + n, replace_random_words(RNG, " ".join(RNG.choices(PHRASES, k=12)), 9))
    for n in range(20)
]


def padded(text: str | None, order: int) -> list:
    return [0] * order + tokens(text) + [1]


def compute_exact_scores(order: int) -> list[tuple]:
    counts = Counter(
        tuple(sequence[end - length : end])
        for sequence in (padded(text, order) for _, text in TRAINING_ROWS)
        for end in range(order, len(sequence) + 1)
        for length in range(1, order + 1)
    )
    unigram_counts = [
        count for ngram, count in counts.items() if len(ngram) == 1 and ngram != (0,)
    ]
    total = sum(unigram_counts) + len(unigram_counts) + 1

    def get_quantised_count(ngram: list) -> float:
        level = counts[tuple(ngram)].bit_length()
        return level and (2 ** (level - 1) + 2**level - 1) / 2

    def compute_probability(ngram: list) -> float:
        if len(ngram) == 1:
            return (get_quantised_count(ngram) + 1) / total
        estimated_successors = 8 * max(get_quantised_count(ngram[:-1]), 1) ** 0.75
        return (
            get_quantised_count(ngram)
            + estimated_successors * compute_probability(ngram[1:])
        ) / (get_quantised_count(ngram[:-1]) + estimated_successors)

    rows = []
    for doc_id, text in TRAINING_ROWS + HELD_OUT_ROWS:
        sequence = padded(text, order)
        token_counts = [counts[token,] for token in sequence[order:]]
        baseline_score = sum(math.log10((count + 1) / total) for count in token_counts)
        score = sum(
            math.log10(compute_probability(sequence[start : start + order]))
            for start in range(1, len(token_counts) + 1)
        )
        rows.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                baseline_score,
                score,
            )
        )
    return sort_rows(rows)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_counts_are_exact_and_scores_within_tolerance_with_and_without_broadcast(
    spark, order
):
    model = train_language_model(
        documents(spark, TRAINING_ROWS), order, block_bytes=20_000
    )
    docs = documents(spark, TRAINING_ROWS + HELD_OUT_ROWS)
    actual = collect_sorted_rows(model.score(docs))
    expected = compute_exact_scores(order)
    assert model.shards > 10
    assert_same_rows([row[:4] for row in actual], [row[:4] for row in expected])
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=0.06, abs=1
    )
    assert sum(row[4] for row in actual) == pytest.approx(
        sum(row[4] for row in expected), rel=0.005
    )
    assert_same_rows(collect_sorted_rows(model.score(docs, broadcast_bytes=0)), actual)


def test_word_order_affects_model_score_but_not_baseline(spark):
    text = HELD_OUT_ROWS[0][1]
    docs = documents(spark, [(1, text), (2, " ".join(reversed(text.split())))])
    original_row, reversed_row = collect_sorted_rows(
        train_language_model(documents(spark, TRAINING_ROWS)).score(docs)
    )
    assert original_row[3] == pytest.approx(reversed_row[3])
    assert original_row[4] > original_row[3] > reversed_row[4]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_empty_input(spark, broadcast_bytes):
    model = train_language_model(documents(spark, []))
    assert model.score(documents(spark, []), broadcast_bytes=broadcast_bytes).isEmpty()
    scored_df = model.score(
        documents(spark, [(1, "two words")]), broadcast_bytes=broadcast_bytes
    )
    assert collect_sorted_rows(scored_df) == [(1, 3, 0, 0.0, 0.0)]
