"""Skew-resistant lag, lead and running sums per key.

A window sorts all rows for a key in a single task, so only non-hot keys use a plain window. Hot
keys are range-partitioned into slices, each with its own window. Values that cross slice
boundaries come from a summary table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starloom.operators.skew import split_hot_keys
from starloom.storage.checkpoints import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WindowScan:
    """A window `function` over `value`, with the SQL templates to evaluate it across slices.

    `summary` aggregates a slice to one value. The function runs over the rows within each slice and
    over the summaries across slices, and `combine` merges the two results.
    """

    value: Column
    function: str
    summary: str
    combine: str = "coalesce({within}, {across})"


def previous(value: Column) -> WindowScan:
    """Build a scan for the last non-null `value` before the current row within its key."""
    return WindowScan(
        value,
        function=f"last({{value}}, true) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        summary="max_by({value}, if({value} IS NULL, NULL, struct({order})))",
    )


def lead_scan(value: Column) -> WindowScan:
    """Build a scan for the next row's `value` within each key. `value` must not be null."""
    return WindowScan(
        value,
        function="lead({value}) OVER ({window})",
        summary="min_by({value}, struct({order}))",
    )


def running_sum_scan(value: Column) -> WindowScan:
    """Build a scan for the running sum per key, including the current row. `value` must not be null."""
    return WindowScan(
        value,
        function=f"sum({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        summary="sum({value})",
        combine="{value} + coalesce({within}, 0) + coalesce({across}, 0)",
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending `order` within each `key`. The ordering must have no ties within a key."""

    key: Sequence[str]
    order: Sequence[str]
    whole: DataFrame | None
    in_slices: DataFrame | None

    @classmethod
    def by_key(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> OrderedRows:
        """Partition by key, slicing only hot keys. Runs one job, over `sized_by` if given, to detect them."""
        regular_df, hot_df = split_hot_keys(df, key, sized_by)
        # Repartition first, since the window's own shuffle would also include the computed scan inputs.
        unsliced_df = regular_df.repartition(*key)
        return (
            cls(key, order_by, unsliced_df, None)
            if hot_df is None
            else replace(cls.sliced(hot_df, key, order_by), whole=unsliced_df)
        )

    @classmethod
    def sliced(
        cls, df: DataFrame, key: Sequence[str], order_by: Sequence[str]
    ) -> OrderedRows:
        """Range-partition all rows. Use for a few hot keys, or with an empty `key` for a global ordering."""
        key_struct = f"struct({', '.join(key) or 0})"
        slice_id = expr(
            f"named_struct('number', spark_partition_id(), 'owner', {key_struct})"
        )
        # Range boundaries are sampled, so materialize the result to keep them stable across reads.
        sliced_df = materialize(
            df.repartitionByRange(*key, *order_by).withColumn("_slice", slice_id)
        )
        return cls(key, order_by, None, sliced_df)

    def add(self, **scans: WindowScan) -> OrderedRows:
        """Add a column for each keyword argument, built with `previous`, `lead_scan` or `running_sum_scan`."""
        order_sql = ", ".join(self.order)
        inputs = {f"_value_{name}": scan.value for name, scan in scans.items()}
        boundary_columns = [f"_across_{name}" for name in scans]

        def build_window_exprs(partition_by: str, order_by: str) -> list[str]:
            window = f"PARTITION BY {partition_by} ORDER BY {order_by}"
            pairs = zip(scans.values(), inputs)
            return [
                scan.function.format(value=value, window=window)
                for scan, value in pairs
            ]

        def build_result_columns(
            partition_by: str, boundary_exprs: Sequence[str]
        ) -> dict[str, Column]:
            parts = zip(
                scans,
                inputs,
                build_window_exprs(partition_by, order_sql),
                boundary_exprs,
            )
            return {
                name: expr(
                    scans[name].combine.format(
                        value=value, within=within, across=across
                    )
                )
                for name, value, within, across in parts
            }

        def transform_unsliced(df: DataFrame) -> DataFrame:
            result_columns = build_result_columns(
                ", ".join(self.key), ["NULL"] * len(scans)
            )
            return df.withColumns(inputs).withColumns(result_columns).drop(*inputs)

        def transform_sliced(df: DataFrame) -> DataFrame:
            df = df.withColumns(inputs)
            summaries = [
                expr(scan.summary.format(value=value, order=order_sql)).alias(value)
                for scan, value in zip(scans.values(), inputs)
            ]
            # One row per slice: at most the number of hot keys plus the number of shuffle partitions.
            boundaries_df = (
                df.groupBy("_slice")
                .agg(*summaries)
                .selectExpr(
                    "_slice", *build_window_exprs("_slice.owner", "_slice.number")
                )
                .toDF("_slice", *boundary_columns)
            )
            joined_df = df.join(boundaries_df, "_slice")
            return joined_df.withColumns(
                build_result_columns("_slice", boundary_columns)
            ).drop(*inputs, *boundary_columns)

        return self._apply(transform_unsliced, transform_sliced)

    def where(self, condition: Column | str) -> OrderedRows:
        """Filter by `condition`; subsequent scans see only the matching rows."""
        return self._apply(
            lambda df: df.where(condition), lambda df: df.where(condition)
        )

    def rows(self) -> DataFrame:
        """Return all rows with the added columns, in no particular order."""
        if self.in_slices is None:
            return self.whole
        sliced_df = self.in_slices.drop("_slice")
        return sliced_df if self.whole is None else self.whole.unionByName(sliced_df)

    def _apply(
        self, transform_unsliced: Callable, transform_sliced: Callable
    ) -> OrderedRows:
        return replace(
            self,
            whole=None if self.whole is None else transform_unsliced(self.whole),
            in_slices=(
                None if self.in_slices is None else transform_sliced(self.in_slices)
            ),
        )
