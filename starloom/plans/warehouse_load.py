"""Full and incremental warehouse loads: both dimensions first, then the facts.

Each table is committed separately, together with the watermark that tracks progress through its feed.
Loads are therefore resumable and idempotent: rerunning an interrupted load completes it, and
rerunning a completed load changes nothing.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ORDER,
    STAR_SCHEMA,
    Dimension,
)
from starloom.plans.dimension_load import TYPE_2, load_dimension
from starloom.plans.fact_load import append_facts, load_orders
from starloom.plans.progress import Backlog, find_backlog
from starloom.session import run_concurrently
from starloom.sources.tables import Feed, Feeds
from starloom.storage.warehouse import WriteTarget, Warehouse
from starloom.transforms.calendar import DEFAULT_CALENDAR, Calendar
from starloom.transforms.entities import standardize_entities
from starloom.transforms.orders import STANDARD_CHARGES, Charges, standardize_orders

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowCounts:
    """Row counts for the extract, transform and load stages of one feed."""

    extracted: int = 0
    transformed: int = 0
    loaded: int = 0


def create_star_schema(target: WriteTarget) -> None:
    """Create any missing star schema tables. Existing tables keep their rows."""
    with target.change() as transaction:
        for table in STAR_SCHEMA:
            transaction.create(table)


def load_calendar(target: WriteTarget, calendar: Calendar, load_time: datetime) -> None:
    """Insert the dates in `calendar` that are missing from `dim_date`."""
    append_facts(
        target, DIM_DATE, calendar.dimension(target.spark), load_time, only_new=True
    )


def check_source_columns(feeds: Feeds) -> None:
    """Raise, before anything is written, if a feed is missing a required column."""
    standardize_entities(feeds.customers.rows, DIM_CUSTOMER)
    standardize_entities(feeds.products.rows, DIM_PRODUCT)
    standardize_orders(feeds.orders.rows)


def run_full_load(
    warehouse: Warehouse,
    feeds: Feeds,
    load_time: datetime,
    calendar: Calendar = DEFAULT_CALENDAR,
    charges: Charges = STANDARD_CHARGES,
) -> dict[str, RowCounts]:
    """Create the tables, populate the date dimension and load all unprocessed feed rows."""
    check_source_columns(feeds)
    create_star_schema(warehouse)
    return _run_load(warehouse, feeds, load_time, None, charges, calendar)


def run_incremental_load(
    warehouse: Warehouse,
    feeds: Feeds,
    load_time: datetime,
    before: datetime | None = None,
    charges: Charges = STANDARD_CHARGES,
) -> dict[str, RowCounts]:
    """Load the rows received since the last run, with `before` as an optional exclusive cutoff."""
    check_source_columns(feeds)
    return _run_load(warehouse, feeds, load_time, before, charges, None)


def row_counts_to_df(spark: SparkSession, counts: dict[str, RowCounts]) -> DataFrame:
    """Convert a load's row counts to a DataFrame of `entity`, `stage` and `row_count`."""
    rows = [
        f"('{entity}', '{stage}', {count}L)"
        for entity, stage_counts in counts.items()
        for stage, count in asdict(stage_counts).items()
    ]
    return spark.sql(f"VALUES {', '.join(rows)} AS counts(entity, stage, row_count)")


def _run_load(
    warehouse: Warehouse,
    feeds: Feeds,
    load_time: datetime,
    before: datetime | None,
    charges: Charges,
    calendar: Calendar | None,
) -> dict[str, RowCounts]:
    def load_dimension_backlog(dimension: Dimension, feed: Feed) -> RowCounts:
        backlog = find_backlog(warehouse, feed, before)
        if not backlog.count:
            return RowCounts()
        with warehouse.change() as transaction:
            write_result, _ = run_concurrently(
                transaction.spark,
                lambda: load_dimension(
                    transaction, dimension, backlog.feed, load_time, TYPE_2
                ),
                lambda: backlog.mark_done(transaction, dimension, load_time),
            )
        return RowCounts(backlog.count, backlog.count, write_result.added)

    def load_order_backlog(backlog: Backlog) -> RowCounts:
        if not backlog.count:
            return RowCounts()
        with warehouse.change() as transaction:
            load_result, _ = run_concurrently(
                transaction.spark,
                lambda: load_orders(transaction, backlog.feed, load_time, charges),
                lambda: backlog.mark_done(transaction, FACT_ORDER, load_time),
            )
        return RowCounts(
            backlog.count, load_result.resolved_rows, load_result.facts.added
        )

    customer_counts, product_counts, order_backlog, _ = run_concurrently(
        warehouse.spark,
        lambda: load_dimension_backlog(DIM_CUSTOMER, feeds.customers),
        lambda: load_dimension_backlog(DIM_PRODUCT, feeds.products),
        lambda: find_backlog(warehouse, feeds.orders, before),
        lambda: calendar and load_calendar(warehouse, calendar, load_time),
    )
    counts = {
        "customers": customer_counts,
        "products": product_counts,
        "orders": load_order_backlog(order_backlog),
    }
    for entity, stage_counts in counts.items():
        logger.info("%s: %s", entity, stage_counts)
    return counts
