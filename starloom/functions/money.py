"""Exact monetary sums and spend segmentation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnan, when

# Exclusive lower bound of each spend segment.
SPEND_SEGMENTS = {"Bronze": 0, "Silver": 100, "Gold": 500, "Platinum": 1000}


def money_sum(amount: str) -> Column:
    """Sum the SQL expression `amount` as an exact DECIMAL, rounding each value to four decimal places.

    A sum of doubles would depend on how the rows are partitioned. Ties in the decimal representation,
    such as 2.00005, round away from zero. Infinite amounts are skipped.
    """
    return expr(f"sum(try_cast({amount} AS DECIMAL(24, 4)))")


def spend_segment(spend: str, segments: Mapping[str, float] = SPEND_SEGMENTS) -> Column:
    """Map `spend` to a segment, using inclusive upper bounds. Return null if it exceeds no threshold."""
    amount = col(spend)
    segment = when(isnan(amount), None)
    for name in sorted(segments, key=segments.get, reverse=True):
        segment = segment.when(amount > segments[name], name)
    return segment
