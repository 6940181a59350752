"""Staging steps before the fact load: batch validation and handling of late-arriving dimensions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starloom.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER, Dimension, Table
from starloom.operators.columns import bundle, conform_to_schema
from starloom.operators.dedupe import first_per_key, new_rows, prefilter_by_keys
from starloom.operators.skew import prepare_for_skew_join
from starloom.plans.fact_load import validate_against_current_dimensions
from starloom.quality.feeds import suggest_id_repairs
from starloom.session import run_concurrently
from starloom.sources.tables import Feed, Feeds
from starloom.storage.checkpoints import materialize
from starloom.storage.warehouse import Snapshot, WriteTarget
from starloom.transforms.entities import get_valid_entities
from starloom.transforms.orders import (
    KEYS_RESOLVED_CONDITION,
    parse_orders,
    standardize_orders,
    well_formed,
)

BATCH_VALIDATION_RESULTS = Table("order_batch_verdicts")
ACCEPTED_ORDERS = Table("accepted_orders")
PARKED_ORDERS = Table("parked_orders")
RELEASED_ORDERS = Table("released_orders")

PLACEHOLDER_NAME = "Unknown"


def validate_batches(
    target: WriteTarget, feed: Feed, batch_col: str = "batch_id"
) -> DataFrame:
    """Accept or reject each batch as a whole and return the validation results.

    A batch is rejected if any row has an unparseable date, or if its new rows contain a null id,
    a fractional quantity or a duplicate id. New rows are those not yet loaded that have a known
    customer and product. The raw new rows of accepted batches overwrite the staging table
    `accepted_orders`.
    """
    with target.change() as txn:
        validated_df = materialize(
            validate_against_current_dimensions(txn, feed.rows).selectExpr(
                batch_col,
                "order_id",
                "date_key",
                "whole",
                "raw",
                f"{KEYS_RESOLVED_CONDITION} AND NOT stored AS is_new",
            )
        )
        metric_conditions = {
            "total_rows": "true",
            "bad_dates": "date_key IS NULL",
            "new_rows": "is_new",
            "null_ids": "is_new AND order_id IS NULL",
            "bad_quantities": "is_new AND NOT whole",
        }
        results_df = (
            validated_df.groupBy(batch_col, "order_id")
            .agg(
                *(
                    expr(f"count_if({condition}) AS {name}")
                    for name, condition in metric_conditions.items()
                )
            )
            .withColumn("repeated", expr("order_id IS NOT NULL AND new_rows > 1"))
            .groupBy(batch_col)
            .agg(
                *(expr(f"sum({name}) AS {name}") for name in metric_conditions),
                expr("count_if(repeated) AS repeated_ids"),
            )
            .selectExpr(
                "*",
                "bad_dates + null_ids + bad_quantities + repeated_ids = 0 AS accepted",
            )
        )
        saved_results_df = txn.replace(BATCH_VALIDATION_RESULTS, results_df).rows
        accepted_df = validated_df.where("is_new").join(
            saved_results_df.where("accepted"), batch_col, "left_semi"
        )
        txn.replace(ACCEPTED_ORDERS, accepted_df.select("raw.*"))
    return saved_results_df


def stage_orphan_orders(target: WriteTarget, feeds: Feeds) -> None:
    """Stage new orders that arrived before their customer or product and would otherwise be rejected.

    Orders whose customer and product are now both known go to `released_orders`, ready for the fact
    load; the rest go to `parked_orders`. Both tables store the source record in the `raw` struct,
    with `parked_on`, `waiting_for`, `released_on` and `days_waited`. Previously staged orders are
    re-evaluated on each call and remain in these tables until they are loaded.
    """
    arrival_cols = feeds.orders.order
    waiting_for_expr = """CASE WHEN customer_since <= parked_on AND product_since <= parked_on THEN NULL
                          WHEN product_since <= parked_on THEN 'customer'
                          WHEN customer_since <= parked_on THEN 'product'
                          ELSE 'both' END"""
    released_on_expr = """CASE WHEN customer_since IS NOT NULL AND product_since IS NOT NULL
                          THEN greatest(customer_since, product_since, parked_on) END"""
    with target.change() as txn:
        orders_df = _union_staged_orders(txn, feeds.orders.rows)
        deduplicated_df = first_per_key(
            well_formed(parse_orders(orders_df)),
            ["order_id"],
            [*arrival_cols, "held NULLS LAST"],
        )
        staged_df = materialize(
            new_rows(
                deduplicated_df, txn.stored_keys(FACT_ORDER, ["order_id"]), ["order_id"]
            )
            .join(
                _get_first_seen_dates(txn, DIM_CUSTOMER, feeds.customers),
                "customer_id",
                "left",
            )
            .withColumnRenamed("since", "customer_since")
            .join(
                _get_first_seen_dates(txn, DIM_PRODUCT, feeds.products),
                "product_id",
                "left",
            )
            .withColumnRenamed("since", "product_since")
            .withColumn("parked_on", expr(f"date({arrival_cols[0]})"))
            .selectExpr(
                "order_id",
                "parked_on",
                f"coalesce(held.waiting_for, {waiting_for_expr}) AS waiting_for",
                f"coalesce(held.released_on, {released_on_expr}) AS released_on",
                "raw",
            )
            .where("waiting_for IS NOT NULL")
            .withColumn("days_waited", expr("datediff(released_on, parked_on)"))
        )
        run_concurrently(
            txn.spark,
            lambda: txn.replace(
                RELEASED_ORDERS, staged_df.where("released_on IS NOT NULL")
            ),
            lambda: txn.replace(PARKED_ORDERS, staged_df.where("released_on IS NULL")),
        )


def get_released_feed(snapshot: Snapshot, order_feed: Feed) -> Feed:
    """Return a feed of the orders released by `stage_orphan_orders`, for use with `load_orders`."""
    return order_feed.with_rows(snapshot.read(RELEASED_ORDERS).select("raw.*"))


def add_inferred_members(target: WriteTarget, feed: Feed, load_time: datetime) -> None:
    """Insert an inferred member for each unknown customer and product of an otherwise valid order.

    Unlike staging orphan orders, this lets them load immediately. An inferred member is a placeholder
    with version 0. Its first real record replaces it under the same key in an SCD Type 1 or Type 2
    load. Malformed variants of existing ids are skipped, so their orders are rejected for repair.
    """
    with target.change() as txn:
        orders_df = standardize_orders(feed.rows)
        candidates_df = _find_orphan_candidates(txn, DIM_CUSTOMER, orders_df).union(
            _find_orphan_candidates(txn, DIM_PRODUCT, orders_df)
        )
        valid_df = well_formed(parse_orders(candidates_df)).dropna(
            subset=["customer_id", "product_id"]
        )
        new_orders_df = new_rows(
            valid_df, txn.stored_keys(FACT_ORDER, ["order_id"]), ["order_id"]
        )
        for dimension in (DIM_CUSTOMER, DIM_PRODUCT):
            id_repairs_df = suggest_id_repairs(
                feed.rows, txn.read(dimension), dimension
            )
            new_orders_df = new_orders_df.join(
                id_repairs_df, expr(f"{dimension.business_key} = sent_id"), "left_anti"
            )
        referenced_keys_df = materialize(
            new_orders_df.select("customer_id", "product_id")
        )

        def add_placeholders(dimension: Dimension) -> None:
            business_key = dimension.business_key
            current_df = txn.read(dimension).where("is_current")
            missing_keys_df = materialize(
                new_rows(
                    referenced_keys_df.select(business_key).distinct(),
                    current_df,
                    [business_key],
                )
            )
            placeholders_df = missing_keys_df.withColumns(
                {dimension.label: lit(PLACEHOLDER_NAME), "version": lit(0)}
            )
            txn.revise(
                dimension,
                business_key,
                missing_keys_df,
                lambda _: conform_to_schema(placeholders_df, dimension, load_time),
            )

        run_concurrently(
            txn.spark,
            lambda: add_placeholders(DIM_CUSTOMER),
            lambda: add_placeholders(DIM_PRODUCT),
        )


def _find_orphan_candidates(
    snapshot: Snapshot, dimension: Dimension, orders_df: DataFrame
) -> DataFrame:
    """Return a superset of the orders whose id has no current version in `dimension`. Only ids are shuffled."""
    business_key = dimension.business_key
    current_keys_df = (
        snapshot.read(dimension)
        .where("is_current")
        .selectExpr(business_key, "true AS known")
    )
    keys_df = (
        orders_df.selectExpr(business_key, "false AS known")
        .union(current_keys_df)
        .groupBy(business_key)
        .agg(expr("bool_or(known) AS known"))
    )
    return prefilter_by_keys(orders_df, keys_df.where("NOT known"), business_key)


def _union_staged_orders(snapshot: Snapshot, raw_df: DataFrame) -> DataFrame:
    """Union `raw_df` with previously staged orders, whose staging state is in the `held` struct."""
    orders_df = raw_df.withColumns(
        {
            "raw": bundle(raw_df.columns),
            "held": lit(None).cast("STRUCT<waiting_for STRING, released_on DATE>"),
        }
    )
    for table in filter(snapshot.holds_rows, (PARKED_ORDERS, RELEASED_ORDERS)):
        staged_df = snapshot.read(table).selectExpr(
            "raw.*", "raw", "struct(waiting_for, released_on) AS held"
        )
        orders_df = orders_df.unionByName(staged_df, allowMissingColumns=True)
    return orders_df


def _get_first_seen_dates(
    snapshot: Snapshot, dimension: Dimension, feed: Feed
) -> DataFrame:
    """Return each id's first-seen date as `since`. Ids already in the dimension get the minimum date."""
    business_key = dimension.business_key
    existing_df = (
        snapshot.read(dimension)
        .where("is_current")
        .selectExpr(business_key, "DATE '0001-01-01' AS day")
    )
    incoming_df = get_valid_entities(feed.rows, dimension).selectExpr(
        business_key, f"date({feed.order[0]})"
    )
    return prepare_for_skew_join(
        existing_df.union(incoming_df)
        .groupBy(business_key)
        .agg(expr("min(day) AS since"))
    )
