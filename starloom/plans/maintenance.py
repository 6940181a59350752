"""Maintenance operations that repair or rewrite warehouse tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, max_by, min_by

from starloom.functions.dates import to_utc_timestamp_ntz
from starloom.model import FACT_ORDER, FACT_SALES, Dimension, Table
from starloom.operators.columns import (
    cast_to_string,
    bundle,
    require_columns,
    standardize_columns,
)
from starloom.operators.dedupe import last_per_key
from starloom.operators.scd import with_version_runs
from starloom.session import run_concurrently
from starloom.sources.tables import Feed
from starloom.storage.checkpoints import materialize, materialize_to_parquet
from starloom.storage.warehouse import Transaction, WriteTarget
from starloom.transforms.orders import ORDER_COLUMN_MAPPING

STATUS_CHANGES = Table("order_status_changes")


def merge_order_statuses(target: WriteTarget, feed: Feed) -> DataFrame:
    """Update each existing order with its latest non-null status from `feed`.

    The changes (`order_id`, `previous_status`, `new_status`) are appended to
    `order_status_changes` and returned. Only the affected month partitions are rewritten.
    """
    source_df = require_columns(
        standardize_columns(feed.rows, ORDER_COLUMN_MAPPING),
        ORDER_COLUMN_MAPPING.values(),
    )
    source_df = cast_to_string(source_df, ["order_id"]).where(
        "order_id IS NOT NULL AND order_status IS NOT NULL"
    )
    latest_df = last_per_key(source_df, ["order_id"], feed.order).selectExpr(
        "order_id", "order_status AS new_status"
    )
    with target.change() as txn:
        existing_keys_df = txn.stored_keys(FACT_ORDER, ["order_id"])
        matched_df, _ = materialize_to_parquet(
            latest_df.join(existing_keys_df, "order_id")
        )
        changed_df = (
            txn.read(FACT_ORDER, _collect_months(matched_df))
            .selectExpr("order_id", "order_status AS previous_status")
            .join(matched_df, "order_id")
            .where("previous_status IS DISTINCT FROM new_status")
        )
        append_result = txn.append(STATUS_CHANGES, changed_df)
        if append_result.count:
            statuses_df = append_result.rows.select("order_id", "new_status")
            _update_column(
                txn,
                FACT_ORDER,
                "order_status",
                statuses_df,
                _collect_months(append_result.rows),
            )
    return append_result.rows.drop("date_key")


def collapse_versions(target: WriteTarget, dimension: Dimension) -> DataFrame:
    """Merge consecutive versions with identical tracked attributes and remap fact foreign keys.

    Each merged version keeps the first version's attributes and the last version's end date, and
    versions are renumbered from 1. The dimension and both fact tables are committed atomically.
    Returns the repaired dimension with `merged_versions`, the number of original rows per version.
    """
    business_key = dimension.business_key
    surrogate_key = dimension.surrogate_key
    last_version_cols = ["end_date", "is_current", "updated_at"]
    first_version_cols = [
        name
        for name in dimension.columns
        if name not in (business_key, "version", *last_version_cols)
    ]
    with target.change() as txn:
        version_runs_df = materialize(with_version_runs(txn.read(dimension), dimension))
        merged_df = materialize(
            version_runs_df.groupBy(business_key, "run")
            .agg(
                min_by(bundle(first_version_cols), "version").alias("opening"),
                max_by(bundle(last_version_cols), "version").alias("closing"),
                expr("count(*) AS merged_versions"),
            )
            .selectExpr(
                business_key,
                "int(run) AS version",
                "opening.*",
                "closing.*",
                "merged_versions",
            )
        )
        retained_keys_df = merged_df.where("merged_versions > 1").selectExpr(
            business_key, "bigint(version) AS run", f"{surrogate_key} AS survivor"
        )
        key_mapping_df = materialize(
            version_runs_df.join(retained_keys_df, [business_key, "run"]).select(
                surrogate_key, "survivor"
            )
        )
        remap_tasks = [
            partial(_update_column, txn, table, surrogate_key, key_mapping_df)
            for table in filter(txn.holds_rows, (FACT_ORDER, FACT_SALES))
        ]
        run_concurrently(
            txn.spark, partial(txn.replace, dimension, merged_df), *remap_tasks
        )
    return merged_df


def compact(target: WriteTarget, table: Table) -> None:
    """Compact the small files left by repeated appends, range-partitioning by the table's sort order."""
    with target.change() as txn:
        txn.rewrite(table, txn.read(table))


def truncate(target: WriteTarget, table: Table) -> None:
    """Delete all rows from `table`, preserving its schema.

    The next batch load reprocesses the table's feed from the beginning. A streaming load does not,
    because its checkpoint tracks the files already read.
    """
    with target.change() as txn:
        txn.truncate(table)


def created_since(cutoff: datetime) -> Column:
    """Return a predicate for rows created at or after `cutoff`; false if `created_at` is null."""
    return col("created_at").isNotNull() & (
        col("created_at") >= to_utc_timestamp_ntz(cutoff)
    )


def delete_created_since(change: Transaction, table: Table, cutoff: datetime) -> int:
    """Delete rows created at or after `cutoff` and return the count. Only affected months are rewritten."""
    if not change.holds_rows(table):
        return 0
    to_delete_df = change.read(table).where(created_since(cutoff))
    if deleted_count := to_delete_df.count():
        months = _collect_months(to_delete_df) if table.by_month else None
        change.rewrite(
            table,
            change.read(table, months).where(~created_since(cutoff)),
            months,
            deleted_count,
        )
    return deleted_count


def _collect_months(facts_df: DataFrame) -> set[int]:
    return {
        month
        for (month,) in facts_df.selectExpr("date_key DIV 100").distinct().collect()
    }


def _update_column(
    change: Transaction,
    table: Table,
    column: str,
    corrections: DataFrame,
    months: set[int] | None = None,
) -> None:
    """Update `column` from `corrections`, whose two columns are the join key and the new value."""
    join_key, value_col = corrections.columns
    joined_df = change.read(table, months).join(corrections, join_key, "left")
    change.rewrite(
        table, joined_df.withColumn(column, coalesce(value_col, column)), months
    )
