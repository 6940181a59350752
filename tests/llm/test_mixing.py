"""Tests that each source contributes exactly its token budget to both the report and the mixed documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starloom.llm.mixing import assign_cyclic_weights, plan_mix
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    generate_text,
    tokens,
)
from tests.support import create_df, collect_sorted_rows

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
RNG = random.Random(5)
SOURCES = ["hot"] * 300 + ["a", "B", "", "é", "😀", "￿", None] * 12 + ["rare"]
ROWS = [
    (n, generate_text(RNG, RNG.randint(1, 60)), source)
    for n, source in enumerate(SOURCES)
]
ROWS += [(1_000, None, "silent"), (1_001, " \n", "silent"), (1_002, "", "a")]


def compute_target_sizes(source_sizes: Counter) -> dict:
    names = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped_sizes = {
        source: index % 3 + 1 for index, source in enumerate(names)
    }, {}
    while True:
        tokens_per_weight = (source_sizes.total() - sum(capped_sizes.values())) / sum(
            weights[name] for name in names if name not in capped_sizes
        )
        newly_capped = {
            name: 3 * source_sizes[name]
            for name in names
            if name not in capped_sizes
            and tokens_per_weight * weights[name] > 3 * source_sizes[name]
        }
        if not newly_capped:
            return {
                name: capped_sizes.get(name, tokens_per_weight * weights[name])
                for name in names
            }
        capped_sizes |= newly_capped


def test_sources_meet_token_targets(spark, as_if_large):
    docs = documents(spark, ROWS, SCHEMA)
    mix = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    texts, sources = ({row[0]: row[column] for row in ROWS} for column in (1, 2))
    source_sizes = Counter()
    sampled_by_source = Counter()
    for _, text, source in ROWS:
        source_sizes[source] += len(tokens(text))
    report = collect_sorted_rows(mix.report())
    target_sizes = compute_target_sizes(source_sizes)
    for doc_id, size, source_size, target, sampled_tokens in report:
        assert (size, source_size) == (
            len(tokens(texts[doc_id])),
            source_sizes[sources[doc_id]],
        )
        assert (
            target == pytest.approx(target_sizes[sources[doc_id]])
            and 0 <= sampled_tokens <= 3 * size
        )
        sampled_by_source[sources[doc_id]] += sampled_tokens
    assert len(report) == len(ROWS) and all(
        abs(sampled_by_source[name] - target_sizes[name]) <= 0.5
        for name in target_sizes
    )

    mixed_df = mix.documents()
    output_token_counts = Counter()
    for doc_id, text, _, *extra, _ in collect_sorted_rows(mixed_df):
        assert (
            tokens(text)
            and texts[doc_id].startswith(text)
            and extra == CONFLICTING_COLUMN_NAMES
        )
        output_token_counts[doc_id] += len(tokens(text))
    assert output_token_counts == Counter({row[0]: row[4] for row in report})
    assert_no_python_udfs(mixed_df)

    weights_df = assign_cyclic_weights(docs, (1, 2, 3))
    assert (
        collect_sorted_rows(plan_mix(docs.repartition(7), weights_df).report())
        == report
    )
    assert collect_sorted_rows(plan_mix(docs, weights_df, seed=1).report()) != report


def test_handles_edge_case_rows_and_excludes_unweighted_source(spark):
    rows = [(*row, "odd") for row in EDGE_CASE_ROWS] + [(1, "left out", "other")]
    mix = plan_mix(
        documents(spark, rows, SCHEMA),
        create_df(spark, "source STRING, weight INT", [("odd", 1)]),
        share=9,
    )
    report = collect_sorted_rows(mix.report())
    assert len(report) == len(rows)
    assert all(
        sampled_tokens == (0 if doc_id == 1 else 3 * size)
        for doc_id, size, _, _, sampled_tokens in report
    )
    assert mix.documents().count() == 3 * sum(
        bool(tokens(text)) for _, text in EDGE_CASE_ROWS
    )


def test_duplicate_rows_are_truncated_equally(spark):
    docs = documents(spark, [(1, " one  two\nthree four ", "s")] * 4, SCHEMA)
    assert (
        collect_sorted_rows(
            plan_mix(docs, assign_cyclic_weights(docs, [1]), share=0.5).documents(),
            "text",
        )
        == [(" one  two",)] * 4
    )


def test_empty_input(spark):
    docs = documents(spark, [], SCHEMA)
    mix = plan_mix(docs, assign_cyclic_weights(docs, [1]))
    assert mix.report().isEmpty() and mix.documents().isEmpty()
