"""Tests for suffix array construction and line deduplication against brute-force references."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from starloom.llm.frames import checkpoint_to_parquet
from starloom.llm.line_dedup import dedup_lines
from starloom.llm.suffixes import build_suffix_array
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def test_suffix_ranks_and_lcp_match_brute_force(spark):
    rng = random.Random(6)
    sequences = [
        rng.choices([-(2**63), 5, 2**63 - 1], k=rng.randint(1, 15)) for _ in range(30)
    ]
    sequences += [[5] * 16, [5] * 13 + [7], sequences[0], sequences[1][2:] + [7]]
    rows, suffixes = [], {}
    for index, sequence in enumerate(sequences):
        for offset, symbol in enumerate(sequence):
            rows.append(
                (20 * index + offset, symbol, 20 * index, 20 * index + len(sequence))
            )
            suffixes[20 * index + offset] = sequence[offset:]
    sorted_suffixes = sorted(suffixes.values())
    suffix_array = build_suffix_array(
        create_df(spark, "position LONG, symbol LONG, start LONG, end LONG", rows),
        checkpoint_to_parquet,
    )
    assert dict(collect_sorted_rows(suffix_array.ranks)) == {
        position: sorted_suffixes.index(suffix) for position, suffix in suffixes.items()
    }
    assert dict(collect_sorted_rows(suffix_array.entries, "rank", "lcp")) == {
        rank: rank and len(os.path.commonprefix(sorted_suffixes[rank - 1 : rank + 1]))
        for rank in map(sorted_suffixes.index, sorted_suffixes)
    }


def brute_force_line_dedup(
    rows: list[tuple], min_lines: int, min_chars: int, min_copies: int
) -> list[tuple]:
    seen, results = set(), []
    line_counts = Counter(line.strip() for _, text in rows for line in text.split("\n"))
    for doc_id, text in sorted(rows):
        lines = [line.strip() for line in text.split("\n")]
        non_blank_indices = [index for index, line in enumerate(lines) if line]
        removed_indices = set()
        for size in {1, min_lines}:
            for window in zip(*(non_blank_indices[shift:] for shift in range(size))):
                content = tuple(lines[index] for index in window)
                is_long_or_frequent = (
                    len(content[0]) >= min_chars
                    or line_counts[content[0]] >= min_copies
                )
                if content in seen and (size == min_lines or is_long_or_frequent):
                    removed_indices.update(window)
                seen.add(content)
        for prev_index, next_index in zip(non_blank_indices, non_blank_indices[1:]):
            if {prev_index, next_index} <= removed_indices:
                removed_indices.update(range(prev_index, next_index))
        retained_lines = [
            line
            for index, line in enumerate(text.split("\n"))
            if index not in removed_indices
        ]
        results.append((doc_id, "\n".join(retained_lines), len(removed_indices)))
    return results


@pytest.mark.parametrize(("min_lines", "min_copies"), [(2, 1_000), (3, 1_000), (3, 42)])
def test_removes_duplicate_lines_and_keeps_first_occurrence(
    spark, as_if_large, min_lines, min_copies
):
    rng = random.Random(min_lines)
    line_pool = [
        generate_text(rng, num_words) for num_words in (1, 1, 2, 2, 3, 3, 4, 30)
    ] + ["", " \r"]
    lines = [
        [*rng.choices(line_pool, k=rng.randint(0, 7)), f"own {n}"] for n in range(120)
    ]
    rows = [
        (7 * n % 61, "\n".join(lines[2 * n] + lines[2 * n + 1][:-1])) for n in range(60)
    ]
    rows += [(100 + n, "all\nof\n\nit") for n in range(30)] + [
        (200, " all\r\nof\r\nit\r"),
        (201, "echo\n" * 7),
    ]
    deduped_df = dedup_lines(
        documents(spark, rows), min_lines, min_chars=60, min_copies=min_copies
    )
    assert_same_rows(
        collect_sorted_rows(deduped_df, "doc_id", "text", "lines_removed"),
        brute_force_line_dedup(rows, min_lines, 60, min_copies),
    )
    assert_no_python_udfs(deduped_df)


@pytest.mark.parametrize("count", [5, 40])
def test_removes_frequent_short_footer_and_keeps_rare_short_duplicates(spark, count):
    bodies = [f"Notes\nown {n}" if n < 4 else f"own {n}" for n in range(count)]
    rows = [(n, f"{body}\nBack to top") for n, body in enumerate(bodies)]
    expected = [(*rows[0], 0)] + [(n, bodies[n], 1) for n in range(1, count)]
    assert_same_rows(
        collect_sorted_rows(
            dedup_lines(documents(spark, rows)), "doc_id", "text", "lines_removed"
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_without_duplicates_are_unchanged(spark, rows):
    assert_same_rows(
        collect_sorted_rows(dedup_lines(documents(spark, rows))),
        [(*row, *CONFLICTING_COLUMN_NAMES, 0) for row in rows],
    )


def test_null_id_sorts_first_and_duplicate_rows_count_as_one_document(spark):
    rows = [(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "a\nb\nx\na\nb")]
    expected = [(None, "a\nb\nx"), (1, "c"), (1, "c")]
    assert (
        collect_sorted_rows(dedup_lines(documents(spark, rows)), "doc_id", "text")
        == expected
    )
