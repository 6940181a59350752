"""Data quality jobs for the feeds and warehouse tables in a data directory."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from starloom.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER
from starloom.quality import arrivals, duplicates, feeds, warehouse
from starloom.reports.star import StarSchema
from starloom.session import run_concurrently
from starloom.sources.tables import FEED_NAMES, Inputs
from starloom.transforms.entities import standardize_entities
from starloom.transforms.orders import parse_orders, resolve_keys


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls that the three feeds would write to each NOT NULL warehouse column."""
    inputs = Inputs(spark, data_dir)
    orders = parse_orders(inputs.read("order_feed"))
    incoming_by_table = {
        DIM_CUSTOMER: standardize_entities(inputs.read("customer_feed"), DIM_CUSTOMER),
        DIM_PRODUCT: standardize_entities(inputs.read("product_feed"), DIM_PRODUCT),
        FACT_ORDER: resolve_keys(
            orders, inputs.read(DIM_CUSTOMER), inputs.read(DIM_PRODUCT)
        ),
    }
    null_counts = [
        feeds.count_nulls(df, table) for table, df in incoming_by_table.items()
    ]
    return reduce(DataFrame.union, null_counts)


def check_unique_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order ids that would violate the unique key if the feed were appended as is."""
    inputs = Inputs(spark, data_dir)
    return feeds.find_duplicate_order_ids(
        inputs.read("order_feed"), inputs.read(FACT_ORDER)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and product ids that each account for at least 1% of the order feed."""
    return feeds.find_hot_keys(
        Inputs(spark, data_dir).read("order_feed"), ["customer_id", "product_id"]
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the three feeds."""
    inputs = Inputs(spark, data_dir)
    profiles = [
        feeds.profile_text_columns(inputs.read(name), name) for name in FEED_NAMES
    ]
    return reduce(DataFrame.union, profiles)


def resent_order_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored orders that have changed in the source since they were loaded."""
    inputs = Inputs(spark, data_dir)
    return arrivals.detect_resend_drift(
        inputs.feed("order_feed"), inputs.read(FACT_ORDER)
    )


def order_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of new orders, which shows how long past months keep changing."""
    inputs = Inputs(spark, data_dir)
    return arrivals.compute_arrival_lag(
        inputs.feed("order_feed"), inputs.read(FACT_ORDER)
    )


def feed_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts for each feed, flagging unusually low or high volumes."""
    inputs = Inputs(spark, data_dir)
    return reduce(
        DataFrame.union,
        [arrivals.monitor_daily_volume(inputs.feed(name)) for name in FEED_NAMES],
    )


def mangled_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map malformed customer and product ids in the order feed to their stored ids."""
    inputs = Inputs(spark, data_dir)
    raw_orders = inputs.read("order_feed")
    customer_repairs = feeds.suggest_id_repairs(
        raw_orders, inputs.read(DIM_CUSTOMER), DIM_CUSTOMER
    )
    return customer_repairs.union(
        feeds.suggest_id_repairs(raw_orders, inputs.read(DIM_PRODUCT), DIM_PRODUCT)
    )


def scd_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all integrity violations in the SCD history of both dimensions."""
    inputs = Inputs(spark, data_dir)
    audits = [
        partial(warehouse.audit_history, inputs.read(dimension), dimension)
        for dimension in (DIM_CUSTOMER, DIM_PRODUCT)
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *audits))


def fact_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored facts with a foreign key that matches no dimension row."""
    return warehouse.find_orphan_facts(StarSchema.in_folder(spark, data_dir))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the differing totals of the sales, customer and product reports."""
    return warehouse.reconcile_reports(StarSchema.in_folder(spark, data_dir))


def point_in_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the customer and product surrogate keys as of each fact's order date."""
    return warehouse.resolve_point_in_time_keys(StarSchema.in_folder(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are transitively linked by shared emails or phone numbers."""
    return duplicates.find_identity_clusters(Inputs(spark, data_dir).read(DIM_CUSTOMER))


def similar_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers by fuzzy matching names within a postal code."""
    return duplicates.find_similar_customers(Inputs(spark, data_dir).read(DIM_CUSTOMER))
