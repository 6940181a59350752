"""Distributed surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from starloom.operators.ordered import OrderedRows, running_sum_scan

_NUM_KEY_BUCKETS = 1 << 16


def fill_surrogate_keys(
    df: DataFrame, key: str, identity_columns: Sequence[str], last_key: int
) -> DataFrame:
    """Assign a unique `key` greater than `last_key` to every row that lacks one.

    Rows are hashed by `identity_columns` into n buckets, and bucket i assigns offsets i, i + n,
    i + 2n and so on. Buckets are independent, so one pass is enough, and keys are deterministic
    across retries and clusters. Uneven bucket sizes leave gaps in the sequence; use
    `assign_sequential_keys` for consecutive keys.
    """
    identity_sql = ", ".join(identity_columns)
    existing_key = key if key in df.columns else "bigint(NULL)"
    row_number = f"row_number() OVER (PARTITION BY _lane ORDER BY {existing_key} NULLS FIRST, {identity_sql})"
    return (
        df.withColumn(
            "_lane", expr(f"pmod(xxhash64({identity_sql}), {_NUM_KEY_BUCKETS})")
        )
        .withColumn(
            key,
            expr(
                f"coalesce({existing_key}, {last_key + 1}L + _lane + ({row_number} - 1L) * {_NUM_KEY_BUCKETS})"
            ),
        )
        .drop("_lane")
    )


def assign_sequential_keys(
    df: DataFrame, key: str, order_by: Sequence[str], last_key: Column | int = 0
) -> DataFrame:
    """Assign consecutive keys starting at `last_key` + 1, ascending by the `order_by` columns."""
    numbered_df = (
        OrderedRows.sliced(df, [], order_by)
        .add(**{key: running_sum_scan(lit(1))})
        .rows()
    )
    return numbered_df.withColumn(key, col(key) + last_key)
