"""Streaming loads. Each call processes all available data and stops; call again for new data.

All state lives in warehouse tables rather than in a state store, and there is no watermark: an
order must load exactly once however late or often it arrives, so state must never expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.dates import utc_now
from starloom.model import DIM_CUSTOMER, DIM_PRODUCT, Dimension, Table
from starloom.operators.dedupe import first_per_key, last_per_key, new_rows
from starloom.plans.dimension_load import TYPE_2, load_dimension
from starloom.plans.fact_load import load_orders
from starloom.plans.monthly_summary import add_to_summary, define_summary_table
from starloom.session import run_concurrently
from starloom.sources import csv_files
from starloom.sources.deliveries import OVERLONG_ORDER_RECORDS, extract_order_records
from starloom.sources.tables import Feed
from starloom.storage.checkpoints import materialize
from starloom.storage.warehouse import Transaction, Warehouse
from starloom.streaming.landing import LandingZone, process_available_batches
from starloom.transforms.calendar import DEFAULT_CALENDAR, Calendar
from starloom.transforms.entities import get_valid_entities
from starloom.transforms.orders import (
    KEYS_RESOLVED_CONDITION,
    parse_orders,
    resolve_keys,
    well_formed,
)

RUNNING_SALES = define_summary_table("running_sales")
COUNTED_ORDERS = Table(
    "counted_orders",
    {
        "order_id": "STRING",
        "date_key": "INT",
        "quantity": "BIGINT",
        "total_amount": "DOUBLE",
    },
    indexed=("order_id",),
)
LATEST_PRODUCTS = Table(
    "latest_products",
    {
        "product_id": "STRING",
        **{name: DIM_PRODUCT.columns[name] for name in DIM_PRODUCT.attributes},
        "updated_at": "TIMESTAMP_NTZ",
        "feed_id": "BIGINT",
    },
)
STAGED_ORDER_RECORDS = Table("staged_order_records")
ORDER_FILE_AUDIT = Table(
    "order_file_audit",
    {
        "file_id": "BIGINT",
        "file_name": "STRING",
        "readable": "BOOLEAN",
        "staged_records": "BIGINT",
        "quarantined_records": "BIGINT",
    },
)


def stream_scd2_dimension(
    warehouse: Warehouse, dimension: Dimension, landing: LandingZone
) -> None:
    """Maintain the SCD Type 2 history of `dimension`, using arrival time as the effective date."""

    def load_batch(txn: Transaction, feed: Feed) -> None:
        load_dimension(
            txn, dimension, feed, utc_now(), TYPE_2, effective_from=feed.order[0]
        )

    process_available_batches(
        warehouse, f"{landing.name}-{dimension.name}", landing, load_batch
    )


def stream_orders(warehouse: Warehouse, landing: LandingZone) -> None:
    """Append each streamed order to the fact table exactly once."""

    def load_batch(txn: Transaction, feed: Feed) -> None:
        load_orders(txn, feed, utc_now())

    process_available_batches(warehouse, f"{landing.name}-facts", landing, load_batch)


def stream_warehouse(
    warehouse: Warehouse,
    customers: LandingZone,
    products: LandingZone,
    orders: LandingZone,
) -> None:
    """Load both dimension feeds before the orders, so key lookups see newly arrived records."""
    run_concurrently(
        warehouse.spark,
        lambda: stream_scd2_dimension(warehouse, DIM_CUSTOMER, customers),
        lambda: stream_scd2_dimension(warehouse, DIM_PRODUCT, products),
    )
    stream_orders(warehouse, orders)


def stream_latest_products(warehouse: Warehouse, landing: LandingZone) -> None:
    """Upsert each product's latest values into `latest_products`, handling out-of-order rows.

    The table stores each row's arrival time, so an older row read later cannot overwrite it.
    """

    def load_batch(txn: Transaction, feed: Feed) -> None:
        received_at_col, sequence_col = feed.order[:2]
        products = get_valid_entities(feed.rows, DIM_PRODUCT)
        updates_df = products.selectExpr(
            "product_id", *DIM_PRODUCT.attributes, received_at_col, sequence_col
        )

        def merge(existing_df: DataFrame) -> DataFrame:
            return last_per_key(
                existing_df.union(updates_df), ["product_id"], ["updated_at", "feed_id"]
            )

        txn.revise(LATEST_PRODUCTS, "product_id", updates_df, merge)

    process_available_batches(
        warehouse, f"{landing.name}-{LATEST_PRODUCTS.name}", landing, load_batch
    )


def stream_sales_totals(
    warehouse: Warehouse, landing: LandingZone, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Maintain monthly totals of streamed orders in `running_sales`, counting each order once."""

    def load_batch(txn: Transaction, feed: Feed) -> None:
        orders = parse_orders(feed.rows)
        key_columns = ["order_id"]
        customers = txn.read(DIM_CUSTOMER)
        products = txn.read(DIM_PRODUCT)
        valid_df = resolve_keys(well_formed(orders), customers, products).where(
            KEYS_RESOLVED_CONDITION
        )
        existing_keys = txn.stored_keys(COUNTED_ORDERS, key_columns)
        new_orders = new_rows(
            first_per_key(valid_df, key_columns, feed.order), existing_keys, key_columns
        )
        appended = txn.append(COUNTED_ORDERS, new_orders)
        add_to_summary(txn, RUNNING_SALES, calendar.dated(appended.rows))

    process_available_batches(
        warehouse, f"{landing.name}-{RUNNING_SALES.name}", landing, load_batch
    )


def stream_order_files(warehouse: Warehouse, landing: LandingZone) -> None:
    """Stage the records of each landed CSV file, with one row per file in `order_file_audit`."""

    def load_batch(txn: Transaction, feed: Feed) -> None:
        files = materialize(csv_files.split_files(feed.rows))
        records = extract_order_records(files)
        record_counts = records.groupBy("file_id").agg(
            expr("count_if(NOT overlong) AS staged_records"),
            expr("count_if(overlong) AS quarantined_records"),
        )
        audit_df = files.selectExpr(
            "file_id", "file_name", "problem IS NULL AS readable"
        )
        run_concurrently(
            txn.spark,
            lambda: txn.append(
                STAGED_ORDER_RECORDS, csv_files.filter_valid_records(records)
            ),
            lambda: txn.append(
                OVERLONG_ORDER_RECORDS, csv_files.get_overlong_records(records)
            ),
            lambda: txn.append(
                ORDER_FILE_AUDIT,
                audit_df.join(record_counts, "file_id", "left").fillna(0),
            ),
        )

    process_available_batches(
        warehouse, f"{landing.name}-{STAGED_ORDER_RECORDS.name}", landing, load_batch
    )
