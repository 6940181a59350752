"""Transforms from raw orders to order facts, and from order facts to sales facts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from starloom.functions.dates import (
    COMPACT,
    ISO,
    US,
    DateFormat,
    date_key,
    parse_iso_date,
    to_utc_timestamp_ntz,
)
from starloom.functions.numbers import is_integral, to_number
from starloom.model import DIM_CUSTOMER, DIM_PRODUCT
from starloom.operators.columns import (
    cast_to_string,
    require_columns,
    standardize_columns,
    filter_without_pushdown,
)
from starloom.operators.scd import get_current_keys
from starloom.operators.skew import skew_join

ORDER_COLUMN_MAPPING = {"id": "order_id", "status": "order_status"}
REQUIRED_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "order_date",
)
KEYS_RESOLVED_CONDITION = "customer_key IS NOT NULL AND product_key IS NOT NULL"


@dataclass(frozen=True)
class Charges:
    """Settings for the tax, shipping and discount recorded alongside each order's total."""

    tax_rate: float = 0.1
    shipping: float = 5.0
    discount: float = 0.0

    def on(self, total: Column) -> dict[str, Column]:
        """Return the charge amounts for an order `total`, keyed by column name."""
        return {
            "discount_amount": lit(float(self.discount)),
            "tax_amount": total * self.tax_rate,
            "shipping_amount": lit(float(self.shipping)),
        }


STANDARD_CHARGES = Charges()


def standardize_orders(raw_df: DataFrame) -> DataFrame:
    """Apply warehouse column names and cast to string. Raises if a required column is missing."""
    df = require_columns(
        standardize_columns(raw_df, ORDER_COLUMN_MAPPING), REQUIRED_ORDER_COLUMNS
    )
    return cast_to_string(df, [*REQUIRED_ORDER_COLUMNS, "order_status"])


def build_source_struct(raw_df: DataFrame) -> Column:
    """Build a struct of the standardized columns, aliased to their source names in `raw_df`."""
    standard_names = standardize_columns(raw_df, ORDER_COLUMN_MAPPING).columns
    fields = ", ".join(
        f"`{name}` AS `{source_name}`"
        for name, source_name in zip(standard_names, raw_df.columns)
    )
    return expr(f"struct({fields})")


def order_total() -> Column:
    """Compute the total of a parsed order, excluding charges."""
    return expr("quantity * unit_price")


def parse_orders(raw_df: DataFrame) -> DataFrame:
    """Parse the numeric and date columns of raw orders without dropping any rows.

    A non-numeric quantity defaults to 1 and a non-numeric price to 0. `order_day` and `date_key`
    are null where the date cannot be parsed.
    """
    return (
        standardize_orders(raw_df)
        .withColumns(
            {
                "quantity": to_number("quantity", default=1.0),
                "unit_price": to_number("unit_price", default=0.0),
                "order_day": parse_iso_date("order_date"),
            }
        )
        .withColumns({"date_key": date_key("order_day"), "total_amount": order_total()})
    )


def well_formed(orders: DataFrame) -> DataFrame:
    """Return the parsed `orders` that have an ID, a valid date and an integer quantity."""
    is_valid = isnotnull("order_day") & is_integral("quantity")
    return filter_without_pushdown(orders.where("order_id IS NOT NULL"), is_valid)


def add_charges(orders: DataFrame, charges: Charges = STANDARD_CHARGES) -> DataFrame:
    """Add discount, tax and shipping. The total excludes them, and nothing is rounded."""
    return orders.withColumns(charges.on(col("total_amount")))


def resolve_keys(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    hot_products: DataFrame | None = None,
) -> DataFrame:
    """Add surrogate keys for the current customer and product versions; null for unknown IDs.

    No join hints are used: Spark broadcasts a dimension that it measures as small, and otherwise
    splits skewed partitions. Orders for `hot_products`, the result of `get_popular_lookup_rows` on
    the current product keys, avoid the shuffle by product.
    """
    customers = get_current_keys(customers, DIM_CUSTOMER)
    products = get_current_keys(products, DIM_PRODUCT)
    if hot_products is None:
        return orders.join(customers, "customer_id", "left").join(
            products, "product_id", "left"
        )
    with_products = skew_join(orders, products, hot_products, "product_id", "left")
    return with_products.join(customers, "customer_id", "left")


def build_order_facts(
    raw_df: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    load_time: datetime,
    charges: Charges = STANDARD_CHARGES,
) -> DataFrame:
    """Add amounts, a date key and current surrogate keys to raw orders. Only orphans are dropped.

    Passing the result to `append_facts` gives a strict load: one invalid row fails the whole load.
    """
    matched_df = resolve_keys(standardize_orders(raw_df), customers, products).where(
        KEYS_RESOLVED_CONDITION
    )
    return add_charges(parse_orders(matched_df), charges).withColumn(
        "created_at", to_utc_timestamp_ntz(load_time)
    )


def parse_dates(
    df: DataFrame, column: str, formats: Sequence[DateFormat] = (ISO, US, COMPACT)
) -> DataFrame:
    """Add `matched_format`, `order_time` and `date_key` using the first match in `formats`."""
    df = df.withColumns({"matched_format": lit(None), "order_time": lit(None)})
    for date_format in formats:
        df = df.withColumn(
            "order_time", coalesce("order_time", date_format.parse(column))
        )
        format_name = when(isnotnull("order_time"), date_format.name)
        df = df.withColumn("matched_format", coalesce("matched_format", format_name))
    return df.withColumn("date_key", date_key("order_time"))


def derive_sales(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Derive one sale per order fact, using the cost of the product version it was loaded with."""
    return (
        facts.join(products.select("product_key", "cost"), "product_key", "left")
        .selectExpr(
            "order_id AS sale_id",
            "customer_key",
            "product_key",
            "date_key",
            "quantity AS quantity_sold",
            "unit_price",
            "total_amount AS total_revenue",
            "quantity * cost AS cost_of_goods",
            "total_amount - quantity * cost AS gross_profit",
        )
        .withColumn("profit_margin", expr("try_divide(gross_profit, total_revenue)"))
    )
