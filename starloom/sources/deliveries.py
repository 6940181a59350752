"""Parse the three raw delivery channels into feeds, quarantining unreadable input in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, when

from starloom.functions.numbers import to_number
from starloom.model import Table
from starloom.operators.columns import filter_without_pushdown
from starloom.session import run_concurrently
from starloom.sources import csv_files, json_documents, rest
from starloom.sources.tables import Feed
from starloom.storage.checkpoints import materialize
from starloom.storage.warehouse import WriteTarget
from starloom.transforms.orders import ORDER_COLUMN_MAPPING, REQUIRED_ORDER_COLUMNS

FAILED_RESPONSES = Table("failed_responses")
UNREADABLE_PRODUCT_FILES = Table("unreadable_product_files")
REFUSED_ORDER_FILES = Table("refused_order_files")
OVERLONG_ORDER_RECORDS = Table("overlong_order_records")

CUSTOMER_ENDPOINT = "/users"

PRODUCT_FIELDS = ("id", "name", "category", "subcategory", "brand", "price", "cost")
ORDER_FIELDS = ("id", *REQUIRED_ORDER_COLUMNS[1:], "status", "note")

# Alternative field names used by some senders.
PRODUCT_ALIASES = {"id": "product_id", "name": "product_name"}
ORDER_ALIASES = ORDER_COLUMN_MAPPING

_FILE_ORDER_COLUMNS = ("received_at", "file_id")
_RECORD_ORDER_COLUMNS = (*_FILE_ORDER_COLUMNS, "position")


def parse_customer_responses(responses: DataFrame) -> DataFrame:
    """Parse the recorded responses of the customer endpoint with the declared record schema."""
    return rest.parse_responses(responses, CUSTOMER_ENDPOINT, rest.CUSTOMER_RECORD)


def customers_from_responses(target: WriteTarget, responses: DataFrame) -> Feed:
    """Build the customer feed from recorded REST `responses`, appending failures to `failed_responses`."""
    parsed_df = materialize(parse_customer_responses(responses))
    with target.change() as transaction:
        transaction.append_unseen(
            FAILED_RESPONSES,
            rest.failed_responses(parsed_df),
            ["response_id", "received_at"],
        )
    customers_df = rest.flatten_addresses(rest.extract_response_records(parsed_df))
    return Feed(
        "customer_api", customers_df, ("received_at", "response_id", "position")
    )


def products_from_files(target: WriteTarget, files: DataFrame) -> Feed:
    """Build the product feed from JSON `files`, appending unreadable files to `unreadable_product_files`."""
    parsed_df = json_documents.parse_layouts(files)
    tabulated_df = materialize(
        json_documents.tabulate(parsed_df, PRODUCT_FIELDS, PRODUCT_ALIASES)
    )
    unreadable_df = json_documents.filter_unreadable_documents(tabulated_df)
    with target.change() as transaction:
        transaction.append_unseen(UNREADABLE_PRODUCT_FILES, unreadable_df, ["file_id"])
    records_df = json_documents.extract_json_records(
        tabulated_df, PRODUCT_FIELDS, keep=_FILE_ORDER_COLUMNS
    )
    products_df = records_df.withColumns(
        {"price": to_number("price"), "cost": to_number("cost")}
    )
    return Feed("product_files", products_df, _RECORD_ORDER_COLUMNS)


def extract_order_records(split_df: DataFrame) -> DataFrame:
    """Extract one row per record from split order files, using `extract_csv_records`."""
    return csv_files.extract_csv_records(
        split_df, ORDER_FIELDS, ORDER_ALIASES, keep=_FILE_ORDER_COLUMNS
    )


def orders_from_files(
    target: WriteTarget, files: DataFrame, require_columns: bool = True
) -> Feed:
    """Build the order feed from CSV `files`.

    Unreadable files are quarantined in `refused_order_files`, as are files missing a required column
    if `require_columns` is true. Records with too many fields go to `overlong_order_records`.
    """
    split_df = csv_files.split_files(files)
    split_df = materialize(
        _flag_missing_columns(split_df) if require_columns else split_df
    )
    rejected_df = csv_files.filter_unreadable_files(split_df)
    records_df = extract_order_records(split_df.where("problem IS NULL"))
    overlong_df = csv_files.get_overlong_records(records_df)
    with target.change() as transaction:
        run_concurrently(
            transaction.spark,
            lambda: transaction.append_unseen(
                REFUSED_ORDER_FILES, rejected_df, ["file_id"]
            ),
            lambda: transaction.append_unseen(
                OVERLONG_ORDER_RECORDS, overlong_df, ["file_id"]
            ),
        )
    return Feed(
        "order_files", csv_files.filter_valid_records(records_df), _RECORD_ORDER_COLUMNS
    )


def find_failed_deliveries(
    responses: DataFrame, product_files: DataFrame, order_files: DataFrame
) -> DataFrame:
    """Return the `channel`, `delivery_id` and `problem` of each delivery with no loadable records."""
    customers_df = parse_customer_responses(responses).selectExpr(
        "'customer_responses' AS channel",
        "response_id AS delivery_id",
        f"CASE WHEN records IS NULL THEN {rest.PROBLEM} WHEN size(records) = 0 THEN 'no_records' END AS problem",
    )
    products_df = json_documents.parse_layouts(product_files).selectExpr(
        "'product_files'",
        "file_id",
        "CASE WHEN positions IS NULL THEN 'not_a_table' WHEN size(positions) = 0 THEN 'no_records' END",
    )
    orders_df = _flag_missing_columns(csv_files.split_files(order_files)).select(
        lit("order_files"),
        "file_id",
        coalesce("problem", when(~csv_files.has_valid_record(), "no_records")),
    )
    return filter_without_pushdown(
        customers_df.union(products_df).union(orders_df), "problem IS NOT NULL"
    )


def _flag_missing_columns(split_df: DataFrame) -> DataFrame:
    return csv_files.check_headers(
        split_df, ORDER_COLUMN_MAPPING, REQUIRED_ORDER_COLUMNS
    ).selectExpr(
        "* EXCEPT (problem, column_names, first_missing)",
        "coalesce(problem, 'missing_' || first_missing) AS problem",
    )
