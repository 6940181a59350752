"""Jobs that report on the stored tables in a data folder."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.model import DIM_CUSTOMER, DIM_PRODUCT, Dimension
from starloom.operators import scd
from starloom.reports import customers, history, products, sales
from starloom.reports.export import export_report
from starloom.reports.star import StarSchema
from starloom.session import run_concurrently
from starloom.sources.tables import Inputs
from starloom.storage.checkpoints import new_scratch_path


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, average order value and quantity sold per month."""
    return sales.sales_summary(StarSchema.in_folder(spark, data_dir))


def sales_summary_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date | str | None = date(2023, 11, 15),
    end: date | str | None = date(2024, 3, 10),
) -> DataFrame:
    """Return the sales summary for dates from `start` to `end`, inclusive."""
    return sales.sales_summary(
        StarSchema.in_folder(spark, data_dir).between(start, end)
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly revenue time series."""
    return sales.revenue_trend(StarSchema.in_folder(spark, data_dir))


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order count and revenue by trimmed, lowercased order status."""
    return sales.compute_revenue_by_status(StarSchema.in_folder(spark, data_dir))


def daily_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for every calendar date, with a 7-day moving average and year-to-date total."""
    return sales.compute_daily_revenue(StarSchema.in_folder(spark, data_dir))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per country, with month-over-month and year-over-year growth."""
    return sales.compute_revenue_growth(StarSchema.in_folder(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by year, country and category, with all subtotals."""
    return sales.build_sales_cube(StarSchema.in_folder(spark, data_dir))


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross margin per category and quarter."""
    return sales.compute_category_margin(StarSchema.in_folder(spark, data_dir))


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month and over the trailing twelve months."""
    return sales.estimate_monthly_buyers(StarSchema.in_folder(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per category and year."""
    return sales.estimate_order_value_quantiles(StarSchema.in_folder(spark, data_dir))


def customer_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and spend per current customer, sorted by spend descending."""
    return customers.customer_analysis(StarSchema.in_folder(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of customers in each spending segment."""
    return customers.customer_segments(StarSchema.in_folder(spark, data_dir))


def customer_lifetime_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total spend across all versions."""
    return customers.compute_lifetime_spend(StarSchema.in_folder(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by first-order month."""
    return customers.compute_cohort_retention(StarSchema.in_folder(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year customer transitions between spending segments."""
    return customers.compute_segment_migration(StarSchema.in_folder(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(StarSchema.in_folder(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals and average price per current product, sorted by revenue descending."""
    return products.product_performance(StarSchema.in_folder(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per category and year."""
    return products.rank_top_products(StarSchema.in_folder(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.assign_abc_classes(StarSchema.in_folder(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that at least two customers each ordered on a single day."""
    return products.find_copurchased_products(StarSchema.in_folder(spark, data_dir))


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare units sold and revenue in the four weeks before and after each list price change."""
    return products.compute_price_change_impact(StarSchema.in_folder(spark, data_dir))


def order_list_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incoming order's unit price with the list price as of its arrival time."""
    inputs = Inputs(spark, data_dir)
    return products.compute_markdowns(
        inputs.feed("order_feed"), inputs.feed("product_feed")
    )


def scd_analysis(
    spark: SparkSession, data_dir: str, dimension: Dimension = DIM_CUSTOMER
) -> DataFrame:
    """Return every version in a dimension with its validity period and record status."""
    return history.scd_analysis(Inputs(spark, data_dir).read(dimension), dimension)


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed attributes of each customer version, with their old and new values."""
    return history.build_change_log(
        Inputs(spark, data_dir).read(DIM_CUSTOMER), DIM_CUSTOMER
    )


def month_end_catalog_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of the product catalog, aggregated by category."""
    return history.build_catalog_snapshots(Inputs(spark, data_dir).read(DIM_PRODUCT))


def current_record_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record of each customer referenced in the order feed."""
    inputs = Inputs(spark, data_dir)
    return scd.get_current_records(
        inputs.read(DIM_CUSTOMER), DIM_CUSTOMER, inputs.read("order_feed")
    )


def record_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each product referenced in the order feed."""
    inputs = Inputs(spark, data_dir)
    return scd.get_record_history(
        inputs.read(DIM_PRODUCT), DIM_PRODUCT, inputs.read("order_feed")
    )


def export_report_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the four standard reports as CSV, and return the product report read back from CSV."""
    star = StarSchema.in_folder(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "exports")
    report_names = (
        "product_performance",
        "sales_summary",
        "customer_analysis",
        "scd_analysis",
    )
    export_tasks = [
        partial(export_report, star, name, f"{output_dir}/{name}")
        for name in report_names
    ]
    return run_concurrently(spark, *export_tasks)[0]
