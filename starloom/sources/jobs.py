"""Jobs that read and inspect the raw deliveries in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.sources import csv_files, deliveries, staging
from starloom.sources.tables import Inputs
from starloom.storage.checkpoints import new_scratch_path
from starloom.transforms.orders import ORDER_COLUMN_MAPPING, REQUIRED_ORDER_COLUMNS


def read_customer_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw customers from the recorded REST responses, quarantining failed responses."""
    inputs = Inputs(spark, data_dir)
    responses_df = inputs.read("customer_responses")
    feed = deliveries.customers_from_responses(inputs.working_copy(), responses_df)
    return feed.rows.drop("received_at")


def read_product_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw products from the JSON catalogue files, quarantining unreadable files."""
    inputs = Inputs(spark, data_dir)
    feed = deliveries.products_from_files(
        inputs.working_copy(), inputs.read("product_files")
    )
    return feed.rows.drop("received_at")


def read_order_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw orders from the CSV files, quarantining unreadable files and overlong records."""
    inputs = Inputs(spark, data_dir)
    files_df = inputs.read("order_files")
    feed = deliveries.orders_from_files(
        inputs.working_copy(), files_df, require_columns=False
    )
    return feed.rows.drop("received_at")


def stage_typed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each REST endpoint and the JSON files as typed tables, and describe their fields."""
    inputs = Inputs(spark, data_dir)
    responses_df = inputs.read("customer_responses")
    files_df = inputs.read("product_files")
    return staging.stage_json(
        responses_df, files_df, new_scratch_path(spark, "staging")
    ).fields


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each order file to show schema drift between deliveries."""
    return csv_files.infer_types(
        csv_files.split_files(Inputs(spark, data_dir).read("order_files"))
    )


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order file's standardized column names and first missing required column."""
    split_df = csv_files.split_files(Inputs(spark, data_dir).read("order_files"))
    return csv_files.check_headers(
        split_df, ORDER_COLUMN_MAPPING, REQUIRED_ORDER_COLUMNS
    ).selectExpr(
        "file_id",
        "problem IS NULL AS readable",
        "array_join(column_names, ',') AS column_names",
        "first_missing",
        "problem IS NULL AND first_missing IS NULL AS accepted",
    )


def failed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each response or file that yields no rows, with the reason, so it can be requested again."""
    inputs = Inputs(spark, data_dir)
    tables = map(inputs.read, ("customer_responses", "product_files", "order_files"))
    return deliveries.find_failed_deliveries(*tables)
