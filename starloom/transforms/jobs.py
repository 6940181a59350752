"""Jobs that clean the raw feeds in a data directory without loading them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER, Dimension
from starloom.sources.tables import LOAD_TIME, Inputs
from starloom.transforms import entities, orders


def _transform_entities(
    raw_df: DataFrame, dimension: Dimension, load_time: datetime
) -> DataFrame:
    columns = [
        name
        for name in dimension.columns
        if name not in (dimension.surrogate_key, "end_date")
    ]
    cleaned_df = entities.clean_entities(raw_df, dimension)
    return entities.add_version_columns(cleaned_df, load_time).selectExpr(
        "feed_id", "received_at", *columns
    )


def transform_customers(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Clean every row of the customer feed and add the version columns for loading."""
    return _transform_entities(
        Inputs(spark, data_dir).read("customer_feed"), DIM_CUSTOMER, load_time
    )


def transform_products(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Clean every row of the product feed, parse prices and add the version columns for loading."""
    return _transform_entities(
        Inputs(spark, data_dir).read("product_feed"), DIM_PRODUCT, load_time
    )


def transform_orders(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Build facts from the order feed, dropping only rows with an unknown customer or product."""
    inputs = Inputs(spark, data_dir)
    customers = inputs.read(DIM_CUSTOMER)
    products = inputs.read(DIM_PRODUCT)
    facts = orders.build_order_facts(
        inputs.read("order_feed"), customers, products, load_time
    )
    fact_columns = [
        name for name in FACT_ORDER.columns if name not in ("order_key", "order_id")
    ]
    return facts.selectExpr(
        "feed_id", "order_id", "customer_id", "product_id", *fact_columns
    )


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw order date in ISO, US or compact format, to recover rejected rows."""
    dates = (
        Inputs(spark, data_dir)
        .read("order_feed")
        .select("feed_id", "order_date")
        .distinct()
    )
    return orders.parse_dates(dates, "order_date").drop("order_date")


def custom_transform_step(
    spark: SparkSession,
    data_dir: str,
    step: entities.TransformStep = entities.add_contact_columns,
) -> DataFrame:
    """Apply a custom `step` after standard customer cleaning, keeping the columns it adds."""
    cleaned_df = entities.clean_entities(
        Inputs(spark, data_dir).read("customer_feed"), DIM_CUSTOMER
    )
    transformed_df = cleaned_df.transform(step)
    added_columns = [
        name for name in transformed_df.columns if name not in cleaned_df.columns
    ]
    return transformed_df.select(
        "feed_id", "customer_id", "customer_name", "email", *added_columns
    )
