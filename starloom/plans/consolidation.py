"""Load the warehouse from multiple source channels per entity, with a single shared history.

Progress is tracked per delivery, so responses and files loaded by an earlier run are not parsed
again. The `<table>_lineage` tables record which delivery each added row came from.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starloom.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER, Dimension, Table
from starloom.plans.dimension_load import TYPE_2, load_dimension
from starloom.plans.fact_load import load_orders
from starloom.plans.progress import find_backlog
from starloom.session import run_concurrently
from starloom.sources.deliveries import (
    customers_from_responses,
    orders_from_files,
    products_from_files,
)
from starloom.sources.tables import Feed, Inputs
from starloom.storage.warehouse import Transaction, WriteTarget, Warehouse
from starloom.transforms.entities import standardize_entities
from starloom.transforms.orders import STANDARD_CHARGES, Charges, standardize_orders

_ARRIVAL_ORDER_COLUMNS = ("received_at", "source_rank", "source_id", "position")


@dataclass(frozen=True)
class SourceChannel:
    """A source for one entity. `deliveries` holds raw rows, or responses or files to read with `parse`."""

    deliveries: Feed
    parse: Callable[[WriteTarget, DataFrame], Feed] | None = None


def build_default_channels(inputs: Inputs) -> list[list[SourceChannel]]:
    """Return the customer, product and order channels, each with the feed before the responses or files."""
    return [
        [
            SourceChannel(inputs.feed(feed_name)),
            SourceChannel(
                Feed(source_name, inputs.read(source_name), ("received_at", id_column)),
                parse,
            ),
        ]
        for feed_name, source_name, id_column, parse in (
            (
                "customer_feed",
                "customer_responses",
                "response_id",
                customers_from_responses,
            ),
            ("product_feed", "product_files", "file_id", products_from_files),
            ("order_feed", "order_files", "file_id", orders_from_files),
        )
    ]


def run_multi_source_load(
    warehouse: Warehouse,
    customers: Sequence[SourceChannel],
    products: Sequence[SourceChannel],
    orders: Sequence[SourceChannel],
    load_time: datetime,
    charges: Charges = STANDARD_CHARGES,
) -> dict[str, int]:
    """Load new records from every channel, dimensions first, and return the added row count per table.

    Rows are applied by receipt time, with ties broken by channel order, delivery and position.
    Rejects are written to `<table>_rejects` with their source. Each table is committed together with
    the progress of all its channels, so an interrupted load can be resumed by rerunning it.
    """

    def load_table(table: Table, channels: Sequence[SourceChannel]) -> int:
        with warehouse.change() as txn:
            feed = _read_unprocessed_records(txn, table, channels, load_time)
            if feed is None:
                return 0
            if isinstance(table, Dimension):
                return load_dimension(txn, table, feed, load_time, TYPE_2).added
            return load_orders(txn, feed, load_time, charges).facts.added

    channel_names = [
        channel.deliveries.name for channel in (*customers, *products, *orders)
    ]
    if len(set(channel_names)) < len(channel_names):
        raise ValueError(
            f"Progress is kept by name, so every channel needs its own: {channel_names}"
        )
    dimension_counts = run_concurrently(
        warehouse.spark,
        lambda: load_table(DIM_CUSTOMER, customers),
        lambda: load_table(DIM_PRODUCT, products),
    )
    added_counts = dict(zip((DIM_CUSTOMER.name, DIM_PRODUCT.name), dimension_counts))
    return added_counts | {FACT_ORDER.name: load_table(FACT_ORDER, orders)}


def _read_unprocessed_records(
    txn: Transaction,
    table: Table,
    channels: Sequence[SourceChannel],
    load_time: datetime,
) -> Feed | None:
    """Union any unprocessed records from `channels` into one feed, and mark them as processed in `txn`."""

    def read_channel(rank: int, channel: SourceChannel) -> Feed | None:
        backlog = find_backlog(txn, channel.deliveries)
        if not backlog.count:
            return None
        records, _ = run_concurrently(
            txn.spark,
            lambda: (
                channel.parse(txn, backlog.feed.rows) if channel.parse else backlog.feed
            ),
            lambda: backlog.mark_done(txn, table, load_time),
        )
        return backlog.feed.with_rows(
            _normalize_records(records, table, channel.deliveries.name, rank)
        )

    channel_feeds = run_concurrently(
        txn.spark,
        *(
            partial(read_channel, *ranked_channel)
            for ranked_channel in enumerate(channels)
        ),
    )
    feeds = [feed for feed in channel_feeds if feed]
    if not feeds:
        return None
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (feed.rows for feed in feeds),
    )
    return Feed(
        table.name,
        combined_df,
        _ARRIVAL_ORDER_COLUMNS,
        unread=all(feed.unread for feed in feeds),
        traced=True,
    )


def _normalize_records(
    records: Feed, table: Table, source_name: str, rank: int
) -> DataFrame:
    """Standardize column names, cast values to strings, and prepend the source and arrival order columns."""
    is_dimension = isinstance(table, Dimension)
    df = (
        standardize_entities(records.rows, table)
        if is_dimension
        else standardize_orders(records.rows)
    )
    received_column, delivery_column, *position_columns = records.order
    if len(position_columns) > 1:
        raise ValueError(
            f"Order {source_name} by a receipt time, a delivery number and at most a position"
        )
    return df.select(
        lit(source_name).alias("source_table"),
        col(received_column).alias("received_at"),
        lit(rank).alias("source_rank"),
        col(delivery_column).cast("bigint").alias("source_id"),
        (col(*position_columns) if position_columns else lit(0))
        .cast("bigint")
        .alias("position"),
        *(
            col(f"`{name}`").cast("string")
            for name in df.columns
            if name not in records.order
        ),
    )
