"""Access to the order fact table and its dimensions, plus the aggregations that reports share.

Reports aggregate facts by surrogate key first and join the dimension afterwards. The join then
processes one row per version, however many orders a single customer or product has.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.functions.money import money_sum
from starloom.model import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT_ORDER
from starloom.sources.tables import Inputs
from starloom.storage.warehouse import Snapshot
from starloom.transforms.calendar import DEFAULT_CALENDAR, Calendar

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StarSchema:
    """The star schema in a warehouse or in a folder of Parquet tables."""

    tables: Snapshot | Inputs
    calendar: Calendar = DEFAULT_CALENDAR

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> StarSchema:
        return cls(Inputs(spark, data_dir))

    @classmethod
    def in_warehouse(cls, warehouse: Snapshot) -> StarSchema:
        """Return a warehouse's star schema, using the `dim_date` range as the calendar if populated.

        Logs a warning if orders were loaded for other months, since date-based reports exclude them.
        """
        calendar = DEFAULT_CALENDAR
        if warehouse.holds_rows(DIM_DATE):
            calendar = Calendar(
                *warehouse.read(DIM_DATE).selectExpr("min(date)", "max(date)").first()
            )
        if out_of_range_months := [
            month
            for month in warehouse.months(FACT_ORDER)
            if month not in calendar.months
        ]:
            logger.warning(
                "Orders of the months %s lie outside the calendar, %s to %s; extend it to report on them",
                out_of_range_months,
                calendar.start,
                calendar.end,
            )
        return cls(warehouse, calendar)

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    @cached_property
    def orders(self) -> DataFrame:
        return self.tables.read(FACT_ORDER)

    @cached_property
    def customers(self) -> DataFrame:
        return self.tables.read(DIM_CUSTOMER)

    @cached_property
    def products(self) -> DataFrame:
        return self.tables.read(DIM_PRODUCT)

    def between(self, start: date | str | None, end: date | str | None) -> StarSchema:
        """Return a copy with the calendar restricted to the date range, if both bounds are given."""
        return replace(self, calendar=self.calendar.between(start, end))

    def dated_orders(self) -> DataFrame:
        """Return the orders within the calendar range, with `date`, `year` and `month` columns."""
        if isinstance(self.tables, Snapshot):
            return self.calendar.dated(
                self.tables.read(FACT_ORDER, self.calendar.months)
            )
        return self.calendar.dated(self.orders)

    def current_orders(self) -> DataFrame:
        """Return the dated orders whose customer and product versions are both current."""
        return (
            self.dated_orders()
            .join(self.products.where("is_current"), "product_key", "left_semi")
            .join(self.customers.where("is_current"), "customer_key", "left_semi")
        )

    def with_customer(
        self, df: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join `columns` from the customer version that each row references, current or historical."""
        return df.join(
            self.customers.selectExpr("customer_key", *columns), "customer_key", how
        )

    def with_product(
        self, df: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join `columns` from the product version that each row references, current or historical."""
        return df.join(
            self.products.selectExpr("product_key", *columns), "product_key", how
        )

    def totals_per_customer(self, orders: DataFrame, *group_cols: str) -> DataFrame:
        """Aggregate orders by `customer_id` and `group_cols`, across all customer versions."""
        version_totals = self.with_customer(
            aggregate_orders(orders, "customer_key", *group_cols), "customer_id"
        )
        return roll_up(version_totals, "customer_id", *group_cols)

    def totals_per_product(self, orders: DataFrame, *group_cols: str) -> DataFrame:
        """Aggregate orders by `product_id` and `group_cols`, across all product versions."""
        version_totals = self.with_product(
            aggregate_orders(orders, "product_key", *group_cols), "product_id"
        )
        return roll_up(version_totals, "product_id", *group_cols)


def aggregate_orders(orders: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the standard order measures per group; Spark prunes any that a report does not use.

    Loads keep `order_id` unique, so the row count gives distinct orders without a second shuffle.
    `revenue` is an exact decimal.
    """
    return orders.groupBy(*group_cols).agg(
        expr("count(*) AS total_orders"),
        money_sum("total_amount").alias("revenue"),
        expr("sum(quantity) AS total_quantity_sold"),
        expr("min(date_key) AS first_date_key"),
        expr("max(date_key) AS last_date_key"),
    )


def roll_up(
    totals: DataFrame, *group_cols: str, also: tuple[str, ...] = ()
) -> DataFrame:
    """Roll up `aggregate_orders` output to a coarser grain. `also` lists extra SQL aggregates."""
    measures = (
        "sum(total_orders) AS total_orders",
        "CAST(sum(revenue) AS DECIMAL(34, 4)) AS revenue",
        "sum(total_quantity_sold) AS total_quantity_sold",
        "min(first_date_key) AS first_date_key",
        "max(last_date_key) AS last_date_key",
    )
    return totals.groupBy(*group_cols).agg(*map(expr, measures + also))
