"""Slowly changing dimension (SCD) operators that apply a batch to a table and return the result.

Inserted rows have a null surrogate key; the warehouse assigns keys on write. Version 0 is an
inferred member: a placeholder for a late-arriving record that an order already references. In both
SCD types, the first real row overwrites it as version 1 and keeps its key, so its facts stay linked.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, expr

from starloom.functions.dates import to_utc_timestamp_ntz
from starloom.model import LOAD_TIME_COLUMNS, Dimension
from starloom.operators.columns import bundle, conform_to_schema
from starloom.operators.dedupe import last_per_key, new_rows
from starloom.operators.ordered import (
    OrderedRows,
    lead_scan,
    previous,
    running_sum_scan,
)
from starloom.operators.skew import prepare_for_skew_join


def get_current_keys(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each business key with the surrogate key of its current version."""
    return versions.where("is_current").select(
        dimension.business_key, dimension.surrogate_key
    )


def _filter_by_business_keys(
    versions: DataFrame, dimension: Dimension, business_keys: DataFrame | str | int
) -> DataFrame:
    key = dimension.business_key
    if isinstance(business_keys, DataFrame):
        matched_df = versions.join(
            prepare_for_skew_join(business_keys.select(key).distinct()),
            key,
            "left_semi",
        )
        return matched_df.selectExpr(*versions.columns)
    return versions.where(col(key) == str(business_keys))


def get_current_records(
    versions: DataFrame, dimension: Dimension, business_keys: DataFrame | str | int
) -> DataFrame:
    """Return the current version for a single business key, or for each key in a DataFrame."""
    return _filter_by_business_keys(
        versions.where("is_current"), dimension, business_keys
    )


def get_record_history(
    versions: DataFrame, dimension: Dimension, business_keys: DataFrame | str | int
) -> DataFrame:
    """Return all current and historical versions of `business_keys`, ordered by key and version."""
    return _filter_by_business_keys(versions, dimension, business_keys).orderBy(
        *dimension.identity
    )


def with_previous_version(
    versions: DataFrame, dimension: Dimension, columns: Sequence[str]
) -> OrderedRows:
    """Add a `previous` struct holding `columns` from the preceding version of the same business key."""
    ordered_rows = OrderedRows.by_key(versions, [dimension.business_key], ["version"])
    return ordered_rows.add(previous=previous(bundle(columns)))


def _resolve_tracked_columns(
    dimension: Dimension, columns: Sequence[str] | None
) -> list[str]:
    return [
        name for name in columns or dimension.tracked if name in dimension.attributes
    ]


def detect_changes(
    existing_df: DataFrame,
    batch_df: DataFrame,
    dimension: Dimension,
    order_by: Sequence[str],
    tracked_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Compare the latest row for each business key in `batch_df` with its current version.

    `change_type` is 'new', 'tracked', 'untracked' or 'unchanged', and `changed_columns` lists the
    attributes that differ. Comparisons are null-safe.
    """
    key = dimension.business_key
    surrogate_key = dimension.surrogate_key
    current_df = existing_df.where("is_current").select(
        key, surrogate_key, bundle(dimension.attributes).alias("old")
    )
    change_conditions = {
        name: f"{name} IS DISTINCT FROM old.{name}" for name in dimension.attributes
    }
    any_tracked_changed = (
        " OR ".join(
            change_conditions[name]
            for name in _resolve_tracked_columns(dimension, tracked_columns)
        )
        or "false"
    )
    changed_columns_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in change_conditions.items()
    )
    return (
        last_per_key(batch_df, [key], order_by)
        .join(current_df, key, "left")
        .selectExpr(
            key,
            surrogate_key,
            f"""CASE WHEN {surrogate_key} IS NULL THEN 'new'
                     WHEN {any_tracked_changed} THEN 'tracked'
                     WHEN {" OR ".join(change_conditions.values())} THEN 'untracked'
                     ELSE 'unchanged' END AS change_type""",
            f"if({surrogate_key} IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
        )
    )


def scd1_upsert(
    existing_df: DataFrame,
    batch_df: DataFrame,
    dimension: Dimension,
    order_by: Sequence[str],
    load_time: datetime,
) -> DataFrame:
    """SCD Type 1: upsert the latest row for each business key in `batch_df` as its current version.

    Every attribute present in the batch is overwritten, even with null. Other attributes, closed
    versions and keys absent from the batch are left unchanged.
    """
    key = dimension.business_key
    batch_attributes = [
        name for name in dimension.attributes if name in batch_df.columns
    ]
    latest_df = last_per_key(batch_df, [key], order_by).selectExpr(
        key, *batch_attributes
    )
    current_df = existing_df.where("is_current")
    incoming_df = latest_df.withColumn("updated_at", to_utc_timestamp_ntz(load_time))
    update_columns = [*batch_attributes, "updated_at"]
    updated_df = (
        current_df.join(
            incoming_df.select(key, bundle(update_columns).alias("new")), key, "left"
        )
        .withColumns(
            {name: expr(f"nvl2(new, new.{name}, {name})") for name in update_columns}
        )
        .withColumn("version", expr("if(new IS NOT NULL AND version = 0, 1, version)"))
        .drop("new")
    )
    inserted_df = conform_to_schema(
        new_rows(latest_df, current_df, [key]), dimension, load_time
    )
    closed_df = existing_df.where("NOT is_current")
    return closed_df.unionByName(updated_df).unionByName(
        inserted_df, allowMissingColumns=True
    )


def scd2_merge(
    existing_df: DataFrame,
    batch_df: DataFrame,
    dimension: Dimension,
    order_by: Sequence[str],
    tracked_columns: Sequence[str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """SCD Type 2: apply `batch_df` in `order_by` order, adding a version whenever a tracked attribute changes.

    A new version takes all its values from its batch row, including `effective_date`, `created_at`
    and `updated_at`. Rows that change no tracked attribute are ignored, and A, B, A produces three
    versions. Any `tracked_columns` not in the dimension are skipped. Batch columns listed in `carry`
    are passed through to the result, and are null for existing versions.

    No iteration is needed: an ignored row matches the version in effect, so comparing each row with
    its predecessor identifies exactly the rows that start a new version.
    """
    key = dimension.business_key
    surrogate_key = dimension.surrogate_key
    incoming_df = batch_df.selectExpr(
        key,
        *dimension.attributes,
        *LOAD_TIME_COLUMNS,
        *carry,
        f"struct({', '.join(order_by) or 0}) AS _arrival",
    )
    # The existing version has a null `_arrival`, so it sorts first and numbering continues from it.
    timeline = existing_df.where("is_current").unionByName(
        incoming_df, allowMissingColumns=True
    )
    timeline = timeline.withColumn(
        "_placeholder", expr(f"if(version = 0, {surrogate_key}, NULL)")
    )
    tracked_state = bundle(
        [key, "_placeholder", *_resolve_tracked_columns(dimension, tracked_columns)]
    )
    versions = (
        OrderedRows.by_key(timeline, [key], ["_arrival"], sized_by=batch_df)
        .add(_before=previous(tracked_state))
        .where(~equal_null(tracked_state, "_before"))
        .add(
            version=running_sum_scan(expr("coalesce(version, 1)")),
            _next=lead_scan(bundle(["effective_date", "created_at"])),
        )
        .rows()
        .where("_placeholder IS NULL OR _next IS NULL")
        .withColumns(
            {
                surrogate_key: coalesce(surrogate_key, "_before._placeholder"),
                "version": expr("int(version)"),
                "end_date": expr("_next.effective_date"),
                "is_current": expr("_next IS NULL"),
                "updated_at": expr("coalesce(_next.created_at, updated_at)"),
            }
        )
    )
    closed_df = existing_df.where("NOT is_current")
    return closed_df.unionByName(
        versions.selectExpr(*existing_df.columns, *carry), allowMissingColumns=True
    )


def with_version_runs(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Add `run`, which numbers each key's groups of consecutive versions with equal tracked attributes."""
    is_run_start = ~equal_null(bundle(dimension.tracked), "previous")
    ordered_rows = with_previous_version(versions, dimension, dimension.tracked)
    return (
        ordered_rows.add(run=running_sum_scan(is_run_start.cast("int")))
        .rows()
        .drop("previous")
    )
