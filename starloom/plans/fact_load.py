"""Validate raw orders and append batches to fact tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starloom.functions.dates import to_utc_timestamp_ntz
from starloom.functions.numbers import is_integral
from starloom.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER,
    FACT_SALES,
    Table,
    define_lineage_table,
)
from starloom.operators.columns import conform_to_schema, require_columns
from starloom.operators.dedupe import (
    POSSIBLE_DUPLICATE_COLUMN,
    deduplicate_new_rows,
    first_per_key,
    flag_possible_duplicates,
    new_rows,
    prefilter_by_keys,
)
from starloom.operators.scd import get_current_keys
from starloom.operators.skew import skew_join, get_popular_lookup_rows
from starloom.session import run_concurrently
from starloom.sources.tables import Feed
from starloom.storage.checkpoints import materialize, materialize_with_metrics
from starloom.storage.warehouse import Transaction, WriteTarget, WriteResult
from starloom.transforms.orders import (
    KEYS_RESOLVED_CONDITION,
    STANDARD_CHARGES,
    Charges,
    build_source_struct,
    derive_sales,
    order_total,
    parse_orders,
    resolve_keys,
    standardize_orders,
)

# Fact columns taken from the order row; the rest are derived at write time.
ORDER_MEASURES = (
    "order_id",
    "customer_key",
    "product_key",
    "date_key",
    "quantity",
    "unit_price",
    "order_status",
)

# A resend of a stored order is ignored, not rejected.
REJECTED = "reason != 'already_stored'"

_SALES_MARK = "sales/derived_through"


@dataclass(frozen=True)
class OrderLoadResult:
    """The facts added by a load, and the number of feed rows whose customer and product keys resolved."""

    facts: WriteResult
    resolved_rows: int


@dataclass(frozen=True)
class OrderValidationResult:
    """Order feed rows grouped by validation outcome.

    `loading` holds the first valid row of each new order. `rejected` holds the rows to quarantine,
    with `raw` and `reason`. `corrections` includes every valid row of an order that has a rejected row.
    """

    loading: DataFrame
    rejected: DataFrame
    corrections: DataFrame
    resolved_rows: int


def append_facts(
    target: WriteTarget,
    table: Table,
    batch_df: DataFrame,
    load_time: datetime | Column,
    only_new: bool | str | Sequence[str] = False,
) -> WriteResult:
    """Append `batch_df` to `table`, matching columns by name and filling in defaults.

    A null in a required column or a duplicate id fails the whole batch with `ConstraintError`.
    So does an id that already exists, unless `only_new` is set to skip such rows. `only_new` can
    also name other columns to match existing rows on, such as `date_key` to load only new days.
    """
    key = (
        table.identity
        if isinstance(only_new, bool)
        else [only_new] if isinstance(only_new, str) else only_new
    )
    df = conform_to_schema(
        require_columns(batch_df, [*table.identity, *key]), table, load_time
    )
    df = df.drop(table.surrogate_key) if table.surrogate_key else df
    with target.change() as txn:
        return txn.append_unseen(table, df, key) if only_new else txn.append(table, df)


def get_new_order_first_arrivals(feed: Feed, facts_df: DataFrame) -> DataFrame:
    """Return the first row, valid or not, for each order id in `feed` that is not in `facts_df`."""
    key = ["order_id"]
    orders_df = standardize_orders(feed.rows).where("order_id IS NOT NULL")
    return new_rows(first_per_key(orders_df, key, feed.order), facts_df, key)


def validate_orders(
    tables: Transaction, resolved_df: DataFrame, raw: DataFrame
) -> DataFrame:
    """Parse `resolved_df` (the `raw` rows with dimension keys) and set `reason` to the first failed check.

    Also adds the `stored` and `whole` flags and a `raw` struct holding the original source row. All
    joins run before parsing, to avoid shuffling both the raw and the parsed copy of each value.
    """
    existing_keys = tables.stored_keys(FACT_ORDER, ["order_id"])
    flagged_df = resolved_df.join(
        existing_keys.selectExpr("order_id", "true AS stored"), "order_id", "left"
    )
    reason = """CASE WHEN order_id IS NULL THEN 'null_id'
                     WHEN stored THEN 'already_stored'
                     WHEN date_key IS NULL THEN 'bad_date'
                     WHEN NOT whole THEN 'bad_quantity'
                     WHEN customer_key IS NULL THEN 'unknown_customer'
                     WHEN product_key IS NULL THEN 'unknown_product' END"""
    return (
        parse_orders(flagged_df.withColumn("raw", build_source_struct(raw)))
        .withColumns(
            {"stored": expr("stored IS NOT NULL"), "whole": is_integral("quantity")}
        )
        .withColumn("reason", expr(reason))
    )


def validate_against_current_dimensions(
    tables: Transaction, raw: DataFrame
) -> DataFrame:
    """Run `validate_orders` against the current dimension versions in `tables`."""
    return validate_orders(
        tables, _resolve_current_keys(tables, standardize_orders(raw)), raw
    )


def _resolve_current_keys(
    tables: Transaction, orders: DataFrame, hot_products_df: DataFrame | None = None
) -> DataFrame:
    return resolve_keys(
        orders, tables.read(DIM_CUSTOMER), tables.read(DIM_PRODUCT), hot_products_df
    )


def classify_orders(
    tables: Transaction,
    feed: Feed,
    key_resolver: Callable[[DataFrame], DataFrame],
    extra_columns: Mapping[str, Column] | None = None,
) -> OrderValidationResult:
    """Validate `feed` after adding `extra_columns` and the customer and product keys from `key_resolver`.

    The joins carry only the parsed values needed for the facts, plus the arrival order for possible
    duplicates. Orders with an invalid row are then reread and validated in their raw form, so raw
    text is shuffled only for those orders.
    """
    extra_columns = dict(extra_columns or {})
    existing_keys = tables.stored_keys(FACT_ORDER, ["order_id"])
    output_columns = [*feed.origin, *extra_columns, *ORDER_MEASURES]
    tiebreak_columns = [
        name
        for name in feed.order
        if name not in (*output_columns, "customer_id", "product_id")
    ]
    required_columns = dict.fromkeys(
        [*feed.order, *output_columns, POSSIBLE_DUPLICATE_COLUMN]
    )
    parsed_df = parse_orders(feed.rows).withColumns(
        {"whole": is_integral("quantity"), **extra_columns}
    )
    flagged_df = flag_possible_duplicates(
        parsed_df, existing_keys, "order_id", tiebreak_columns
    )
    is_valid_expr = f"(order_id IS NOT NULL AND date_key IS NOT NULL AND whole AND {KEYS_RESOLVED_CONDITION}) IS TRUE AS sound"
    materialized_df, metrics = materialize_with_metrics(
        key_resolver(flagged_df).selectExpr(*required_columns, is_valid_expr),
        resolved=f"count_if({KEYS_RESOLVED_CONDITION})",
    )
    valid_df = materialized_df.where("sound")
    invalid_df = materialized_df.where("NOT sound")
    reject_candidates_df = prefilter_by_keys(
        standardize_orders(feed.rows), invalid_df, "order_id"
    ).withColumns(extra_columns)
    return OrderValidationResult(
        loading=deduplicate_new_rows(
            valid_df, existing_keys, "order_id", feed.order or ORDER_MEASURES
        ),
        rejected=validate_orders(
            tables, key_resolver(reject_candidates_df), feed.rows
        ).where(REJECTED),
        corrections=prefilter_by_keys(valid_df, invalid_df, "order_id"),
        resolved_rows=metrics["resolved"],
    )


def get_first_valid_orders(validated_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the first valid row per order id, sorting by `ORDER_MEASURES` if there is no arrival order."""
    return first_per_key(
        validated_df.where("reason IS NULL"), ["order_id"], order or ORDER_MEASURES
    )


def write_orders(
    txn: Transaction,
    feed: Feed,
    loading: DataFrame,
    rejected: DataFrame,
    load_time: datetime | Column,
    charges: Charges,
    key: str = "order_id",
) -> WriteResult:
    """Append the valid, deduplicated orders in `loading` whose `key` is new, and quarantine `rejected`."""
    total = order_total()
    amounts = {"total_amount": total, **charges.on(total)}
    timestamped_df = loading.withColumn("created_at", to_utc_timestamp_ntz(load_time))
    facts_df = require_columns(
        conform_to_schema(timestamped_df.withColumns(amounts), FACT_ORDER, load_time),
        [key],
    )
    is_business_key = (key,) == FACT_ORDER.identity

    def append() -> WriteResult:
        if is_business_key:
            return txn.append(FACT_ORDER, facts_df, known_new=True, derived=amounts)
        return txn.append_unseen(FACT_ORDER, facts_df, [key], known_new=True)

    write_result, _ = run_concurrently(
        txn.spark,
        append,
        lambda: feed.quarantine(txn, rejected.selectExpr("raw.*", "reason")),
    )
    if feed.traced:
        txn.append(
            define_lineage_table(FACT_ORDER),
            (
                timestamped_df
                if is_business_key
                else timestamped_df.join(write_result.rows, "order_id", "left_semi")
            ),
        )
    return write_result


def load_orders(
    target: WriteTarget,
    feed: Feed,
    load_time: datetime,
    charges: Charges = STANDARD_CHARGES,
    key: str = "order_id",
) -> OrderLoadResult:
    """Append the first valid row of each new order in `feed`.

    Facts reference the current customer and product versions. Rows with a null id, an unparseable
    date, a fractional quantity or an unknown customer or product are written to the feed's rejects
    table. Existing orders are never updated, so the load is idempotent.

    If the incremental `key` is another fact column, an order is also skipped when its value in that
    column existed before this load. For example, `date_key` skips days that are already loaded.
    """
    with target.change() as txn:
        products_df = get_current_keys(txn.read(DIM_PRODUCT), DIM_PRODUCT)
        hot_products_df = get_popular_lookup_rows(
            products_df,
            txn.row_count(DIM_PRODUCT),
            standardize_orders(feed.rows),
            "product_id",
        )
        validation = classify_orders(
            txn,
            feed,
            lambda orders: _resolve_current_keys(txn, orders, hot_products_df),
        )
        write_result = write_orders(
            txn, feed, validation.loading, validation.rejected, load_time, charges, key
        )
    return OrderLoadResult(write_result, validation.resolved_rows)


def find_unloadable_orders(tables: Transaction, feed: Feed) -> DataFrame:
    """Return the raw rows of `feed` that `load_orders` would not append, each with its `reason`.

    Exact duplicates count once. The result includes resends as well as rejects: 'already_stored'
    for an existing order, and 'repeated_id' for one loaded from an earlier row of the feed.
    """
    arrival_columns = list(feed.order)
    validated_df = materialize(
        validate_against_current_dimensions(tables, feed.rows).select(
            *arrival_columns, "order_id", "raw", "reason"
        )
    )
    deduplicated_df = first_per_key(validated_df, arrival_columns, arrival_columns)
    unloadable_df = new_rows(
        deduplicated_df,
        get_first_valid_orders(validated_df, arrival_columns),
        arrival_columns,
    )
    return unloadable_df.selectExpr(
        "raw.*", "coalesce(reason, 'repeated_id') AS reason"
    )


def load_sales(target: WriteTarget, load_time: datetime) -> WriteResult:
    """Append a row to `fact_sales` for each order stored since the last call."""
    with target.change() as txn:
        watermark = txn.mark(_SALES_MARK)
        last_key = txn.last_key(FACT_ORDER)
        orders_df = (
            txn.read_after(FACT_ORDER, watermark["order_key"])
            if watermark
            else txn.read(FACT_ORDER)
        )
        sales_df = derive_sales(orders_df, txn.read(DIM_PRODUCT))
        if not watermark or watermark["order_key"] != last_key:
            txn.set_mark(_SALES_MARK, {"table": FACT_SALES.name, "order_key": last_key})
        return append_facts(txn, FACT_SALES, sales_df, load_time, only_new=True)
