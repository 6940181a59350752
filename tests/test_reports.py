"""Tests for the standard reports, using a star schema small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from starloom.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER
from starloom.operators.columns import conform_to_schema
from starloom.reports.customers import customer_segments
from starloom.reports.export import build_report
from starloom.reports.history import scd_analysis
from starloom.reports.star import StarSchema
from starloom.storage.warehouse import Warehouse
from tests.support import create_df, collect_sorted_rows

LOADED_AT = datetime(2024, 1, 1)
JANUARY_SUMMARY = (2023, 1, "January", 2, 300.0, 150.0, 3)
FEBRUARY_SUMMARY = (2023, 2, "February", 1, 30.0, 30.0, 3)


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory) -> StarSchema:
    """Build a star schema with five orders totaling 730. Key 2 is an expired version in both dimensions."""

    def create_dimension_df(
        entity: str, first_entity_name: str, second_entity_name: str
    ):
        schema = f"""{entity}_key INT, {entity}_id STRING, {entity}_name STRING, version INT,
                     is_current BOOLEAN, end_date TIMESTAMP_NTZ"""
        rows = [
            (1, "2", first_entity_name, 1, True, None),
            (2, "10", second_entity_name, 1, False, LOADED_AT),
        ]
        return create_df(
            spark, schema, [*rows, (3, "10", second_entity_name, 2, True, None)]
        )

    orders_df = create_df(
        spark,
        """order_id STRING, customer_key INT, product_key INT, date_key INT, quantity INT,
           unit_price INT, total_amount INT, order_status STRING""",
        [
            ("a", 1, 1, 20230105, 2, 50, 100, "Completed"),
            ("b", 1, 3, 20230131, 1, 200, 200, "Cancelled"),
            ("c", 2, 1, 20230110, 4, 25, 100, "Completed"),
            ("d", 3, 1, 20230201, 3, 10, 30, "Pending"),
            ("e", 1, 2, 20230215, 5, 60, 300, "Completed"),
        ],
    )
    tables = {
        DIM_CUSTOMER: create_dimension_df("customer", "Ann", "Bo"),
        DIM_PRODUCT: create_dimension_df("product", "Pen", "Ink"),
        FACT_ORDER: orders_df,
    }
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("star")))
    with warehouse.change() as change:
        for table, df in tables.items():
            change.append(table, conform_to_schema(df, table, LOADED_AT))
    return StarSchema(warehouse)


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (None, None, [JANUARY_SUMMARY, FEBRUARY_SUMMARY]),
        ("2023-01-05", "2023-01-31", [JANUARY_SUMMARY]),
        ("2023-02-01", None, [JANUARY_SUMMARY, FEBRUARY_SUMMARY]),
        (None, "2023-01-31", [JANUARY_SUMMARY, FEBRUARY_SUMMARY]),
        ("2023-02-28", "2023-01-01", []),
    ],
)
def test_sales_summary_uses_current_versions_and_ignores_partial_date_ranges(
    star, start, end, expected
):
    assert (
        collect_sorted_rows(build_report(star, "sales_summary", start, end)) == expected
    )


def test_customer_analysis_requires_only_current_customer_version(star):
    assert collect_sorted_rows(build_report(star, "customer_analysis")) == [
        ("Ann", None, None, 3, 600.0, 200.0, LOADED_AT),
        ("Bo", None, None, 1, 30.0, 30.0, LOADED_AT),
    ]


def test_product_performance_requires_only_current_product_version(star):
    assert collect_sorted_rows(build_report(star, "product_performance")) == [
        ("Ink", None, None, 1, 1, 200.0, 200.0),
        ("Pen", None, None, 3, 9, 230.0, 85 / 3),
    ]


def test_customer_segments_includes_empty_segments(star):
    assert collect_sorted_rows(customer_segments(star)) == [
        ("Bronze", 1, 50.0),
        ("Gold", 1, 50.0),
        ("Platinum", 0, 0.0),
        ("Silver", 0, 0.0),
    ]
    assert collect_sorted_rows(customer_segments(star, {"Whale": 10_000})) == [
        ("Whale", 0, None)
    ]


def test_scd_analysis_supports_any_dimension(star):
    report_df = scd_analysis(star.products, DIM_PRODUCT)
    assert report_df.select(
        "product_id", "product_name", "record_status"
    ).collect() == [
        ("10", "Ink", "Historical"),
        ("10", "Ink", "Current"),
        ("2", "Pen", "Current"),
    ]
