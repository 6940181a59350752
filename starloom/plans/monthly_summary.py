"""A materialized monthly sales summary, refreshed incrementally from new facts.

Counts and exact sums are additive, so a load does not need to rescan existing facts. Each month
affected by a load gets a new row with the next `edition`; earlier editions are kept as history.

Orders drop out of the summary when their customer or product gets a new version. The summary
therefore records its source table sizes and is fully recomputed if another operation changes them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER, Table
from starloom.operators.dedupe import last_per_key
from starloom.plans.fact_load import load_orders
from starloom.reports.star import StarSchema, aggregate_orders
from starloom.sources.tables import Feed
from starloom.storage.warehouse import Snapshot, WriteTarget
from starloom.transforms.calendar import DEFAULT_CALENDAR, Calendar

MONTH_COLUMNS = ["year", "month"]

_SOURCE_STATE_KEY = "summary/basis"


def define_summary_table(name: str) -> Table:
    """Return the table definition for a materialized summary."""
    return Table(
        name,
        {
            "year": "INT",
            "month": "INT",
            "edition": "INT",
            "total_orders": "BIGINT",
            "revenue": "DECIMAL(35, 4)",
            "total_quantity_sold": "BIGINT",
            "added_orders": "BIGINT",
        },
    )


MONTHLY_SALES = define_summary_table("monthly_sales")


def read_summary(snapshot: Snapshot, table: Table = MONTHLY_SALES) -> DataFrame:
    """Return the latest edition of each month's summary."""
    return last_per_key(snapshot.read(table), MONTH_COLUMNS, ["edition"])


def save_summary(target: WriteTarget, calendar: Calendar = DEFAULT_CALENDAR) -> None:
    """Rebuild the summary from all stored facts."""
    with target.change() as txn:
        monthly_df = aggregate_orders(
            StarSchema(txn, calendar).current_orders(), *MONTH_COLUMNS
        )
        txn.replace(
            MONTHLY_SALES,
            monthly_df.selectExpr("*", "1 AS edition", "0 AS added_orders"),
        )
        txn.set_mark(_SOURCE_STATE_KEY, _get_source_state(txn, calendar))


def add_to_summary(target: WriteTarget, table: Table, orders_df: DataFrame) -> None:
    """Add `orders_df` to the monthly totals. Orders must have calendar columns and not be counted already."""
    with target.change() as txn:
        increment_df = aggregate_orders(orders_df, *MONTH_COLUMNS).withColumn(
            "added_orders", expr("total_orders")
        )
        existing_df = read_summary(txn, table).selectExpr(
            *MONTH_COLUMNS, "struct(*) AS saved"
        )
        updated_df = increment_df.join(existing_df, MONTH_COLUMNS, "left").withColumns(
            {
                "edition": expr("coalesce(saved.edition, 0) + 1"),
                **{
                    measure: expr(f"{measure} + coalesce(saved.{measure}, 0)")
                    for measure in ("total_orders", "revenue", "total_quantity_sold")
                },
            }
        )
        txn.append(table, updated_df)


def load_orders_and_refresh(
    target: WriteTarget,
    feed: Feed,
    load_time: datetime,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Load orders and refresh the affected months, committing the facts and the summary atomically."""
    with target.change() as txn:
        if txn.mark(_SOURCE_STATE_KEY) != _get_source_state(txn, calendar):
            save_summary(txn, calendar)
        new_facts = load_orders(txn, feed, load_time).facts
        # New facts reference current dimension versions, so only their dates need checking.
        add_to_summary(txn, MONTHLY_SALES, calendar.dated(new_facts.rows))
        txn.set_mark(_SOURCE_STATE_KEY, _get_source_state(txn, calendar))


def _get_source_state(snapshot: Snapshot, calendar: Calendar) -> dict:
    table_stats = [
        [snapshot.row_count(table), snapshot.last_key(table)]
        for table in (DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER)
    ]
    return {
        "table": MONTHLY_SALES.name,
        "sizes": table_stats,
        "days": f"{calendar.start}/{calendar.end}",
    }
