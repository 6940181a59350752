"""Test that the sketch-based jobs stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from starloom.quality.jobs import approx_feed_profile
from starloom.quality.sql import EXACT_FEED_PROFILE
from starloom.reports.jobs import approx_monthly_buyers, approx_order_value_quantiles
from starloom.reports.sql import EXACT_MONTHLY_BUYERS, SORTED_ORDER_VALUES
from tests.support import run_sql, collect_sorted_rows


def assert_close_counts(
    actual: list[tuple], expected: list[tuple], estimates: int
) -> None:
    """Assert that rows match, allowing the last `estimates` columns an error of 5% or 2, whichever is larger."""
    assert [row[:-estimates] for row in actual] == [
        row[:-estimates] for row in expected
    ]
    for row, expected_row in zip(actual, expected):
        for estimate, exact_count in zip(row[-estimates:], expected_row[-estimates:]):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_monthly_buyers(spark, data_dir):
    expected = collect_sorted_rows(run_sql(EXACT_MONTHLY_BUYERS, data_dir))
    assert_close_counts(
        collect_sorted_rows(approx_monthly_buyers(spark, data_dir)),
        expected,
        estimates=2,
    )


def test_feed_profile(spark, data_dir):
    actual = collect_sorted_rows(approx_feed_profile(spark, data_dir))
    empty_profile = [(*row[:2], 0, 0, 0, 0, None, 0) for row in actual]
    assert len(actual) == 23
    assert_close_counts(
        actual,
        collect_sorted_rows(run_sql(EXACT_FEED_PROFILE, data_dir)) or empty_profile,
        1,
    )


def test_order_value_quantiles(spark, data_dir):
    actual = collect_sorted_rows(approx_order_value_quantiles(spark, data_dir))
    groups = collect_sorted_rows(run_sql(SORTED_ORDER_VALUES, data_dir))
    assert [row[:3] for row in actual] == [
        (*group, len(amounts)) for *group, amounts in groups
    ]
    for row, (*_, amounts) in zip(actual, groups):
        tolerance = 0.002 * len(amounts) + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )
