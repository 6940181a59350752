"""Unit tests for column functions, the calendar and entity transforms, using hand-picked values."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starloom.functions.dates import (
    date_key,
    parse_iso_date,
    extract_date_key_fields,
    to_date_key,
    to_utc_timestamp_ntz,
)
from starloom.functions.money import money_sum, spend_segment
from starloom.functions.numbers import is_integral, to_number
from starloom.functions.text import WHITESPACE, normalize_text, strip_text
from starloom.model import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT
from starloom.transforms.calendar import Calendar
from starloom.transforms.entities import clean_entities
from starloom.transforms.orders import Charges, add_charges, parse_dates, parse_orders
from tests.support import create_df, collect_sorted_rows

ORDER_SCHEMA = """id INT, customer_id INT, product_id INT, quantity STRING, unit_price DOUBLE,
            order_date DATE"""


def assert_expression_results(spark, sql_type: str, expression, expected: dict) -> None:
    df = create_df(spark, f"value {sql_type}", [(value,) for value in expected])
    assert [row[0] for row in df.select(expression).collect()] == list(
        expected.values()
    )


def test_strip_text_trims_only_unicode_whitespace(spark):
    assert len(WHITESPACE) == 29
    cases = {
        f"{WHITESPACE}a b{WHITESPACE}": "a b",
        "\u200ba": "\u200ba",
        " \t": "",
        None: None,
    }
    assert_expression_results(spark, "STRING", strip_text("value"), cases)


def test_normalize_text_lowercases_unicode(spark):
    cases = {" Ann@Example.COM\xa0": "ann@example.com", "ÉØŠЖ": "éøšж", None: None}
    assert_expression_results(spark, "STRING", normalize_text("value"), cases)


def test_to_number_accepts_only_finite_decimal_notation(spark):
    valid_cases = {
        "1.5": 1.5,
        " 2\n": 2.0,
        "1e3": 1000.0,
        "+.5": 0.5,
        "5.": 5.0,
        "-2": -2.0,
        "0": 0.0,
    }
    invalid_inputs = [
        "",
        ".",
        "abc",
        "NaN",
        "inf",
        "1,000",
        "$5",
        "2f",
        "1d",
        "1e",
        "1e999",
        "1 2",
        "٣",
        None,
    ]
    assert_expression_results(
        spark,
        "STRING",
        to_number("value", 1.0),
        valid_cases | dict.fromkeys(invalid_inputs, 1.0),
    )


def test_is_integral_requires_integer_in_bigint_range(spark):
    cases = {
        2.0: True,
        -0.0: True,
        2.5: False,
        -(2.0**63): True,
        2.0**63: False,
        math.nan: False,
    }
    assert_expression_results(spark, "DOUBLE", is_integral("value"), cases)


def test_parse_iso_date_ignores_utc_offset_and_rejects_invalid_input(spark):
    day = date(2023, 1, 5)
    valid_inputs = [
        "2023-01-05",
        " 2023-01-05 00:00:00Z\n",
        "2023-01-05T23:30:00-05:00",
    ]
    invalid_inputs = [
        "2023-02-30",
        "2023-1-5",
        "2023-01-05T24:00:00",
        "2023-01-05Z",
        "01/05/2023",
        None,
    ]
    cases = dict.fromkeys(valid_inputs, day) | dict.fromkeys(invalid_inputs)
    assert_expression_results(spark, "STRING", parse_iso_date("value"), cases)


def test_parse_dates_preserves_time_in_session_timezone_dst_gap(spark):
    date_strings = ["2025-03-09 02:30:00+09:30", "03/09/2025", "20250309", "13/09/2025"]
    parsed_df = parse_dates(
        create_df(spark, "text STRING", [(text,) for text in date_strings]), "text"
    )
    assert [tuple(row)[1:] for row in parsed_df.collect()] == [
        ("iso", datetime(2025, 3, 9, 2, 30), 20250309),
        ("us", datetime(2025, 3, 9), 20250309),
        ("compact", datetime(2025, 3, 9), 20250309),
        (None, None, None),
    ]


def test_timezone_aware_load_time_is_converted_to_utc(spark):
    noon = datetime(2025, 6, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(to_utc_timestamp_ntz(noon)).first()[0] == datetime(
        2025, 6, 1, 10
    )


@pytest.mark.parametrize("year", [1900, 2000, 2023, 2024])
def test_only_valid_date_keys_convert_to_dates(spark, year):
    keys_df = spark.range(year * 10000, (year + 1) * 10000).withColumns(
        extract_date_key_fields("id")
    )
    valid_df = keys_df.where("date IS NOT NULL").select("id", "date", date_key("date"))
    days = [date(year, 1, 1) + timedelta(offset) for offset in range(366)]
    assert collect_sorted_rows(valid_df) == [
        (to_date_key(day), day, to_date_key(day)) for day in days if day.year == year
    ]


def test_money_sum_matches_decimal_arithmetic(spark):
    rng = random.Random(3)
    amounts = [rng.randint(-9, 99) * (rng.randint(0, 10**5) / 100) for _ in range(3000)]
    amounts += [rng.randint(-(10**8), 10**8) / 10**5 for _ in range(3000)]
    amounts += [
        1e15,
        1e15,
        -999_999_999_999_999.5,
        0.00005,
        2.00005,
        -2.00005,
        0.99999,
        0.00004,
    ]
    expected = sum(
        Decimal(repr(x)).quantize(Decimal("0.0001"), ROUND_HALF_UP) for x in amounts
    )
    df = create_df(
        spark, "amount DOUBLE", [(amount,) for amount in [*amounts, None, math.inf]]
    )
    assert df.repartition(5).agg(money_sum("amount")).first()[0] == expected


@pytest.mark.parametrize(
    ("amount", "copies"), [(0.00004999995, 1), (20000000.00015, 1), (1e15, 10_000)]
)
def test_money_sum_edge_cases(spark, amount, copies):
    expected = copies * Decimal(repr(amount)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    assert (
        create_df(spark, "amount DOUBLE", [(amount,)] * copies)
        .agg(money_sum("amount"))
        .first()[0]
        == expected
    )


def test_spend_segment_upper_bounds_are_inclusive(spark):
    cases = dict.fromkeys([-5.0, 0.0, math.nan, None]) | {
        0.01: "Bronze",
        100.0: "Bronze",
        100.01: "Silver",
        500.0: "Silver",
        500.01: "Gold",
        1000.0: "Gold",
        1000.01: "Platinum",
    }
    assert_expression_results(spark, "DOUBLE", spend_segment("value"), cases)


def test_date_dimension_matches_python_datetime(spark):
    new_year = date(2021, 1, 1)
    dim_date_df = Calendar(holidays=(new_year,)).dimension(spark)
    assert [(name, dtype.upper()) for name, dtype in dim_date_df.dtypes] == list(
        DIM_DATE.columns.items()
    )
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(2192)]
    assert collect_sorted_rows(dim_date_df) == [
        (
            to_date_key(day),
            day,
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%B}",
            day.day,
        )
        + (day.weekday(), f"{day:%A}", day.weekday() > 4, day == new_year)
        for day in days
    ]


def test_calendar_bounds(spark):
    assert Calendar().between("2023-01-01", None) == Calendar()
    assert Calendar().between("2019-01-01", "2020-01-02").spine(spark).count() == 2
    assert Calendar().between("2023-01-02", "2023-01-01").spine(spark).count() == 0


def test_missing_optional_columns_are_treated_as_null_and_extra_columns_pass_through(
    spark,
):
    raw_df = create_df(spark, "id INT, name STRING, tier INT", [(7, " Ann ", 3)])
    cleaned_df = clean_entities(raw_df, DIM_CUSTOMER)
    assert collect_sorted_rows(cleaned_df) == [
        ("7", "Ann", 3, None, "", "", "", "", "", "")
    ]
    assert collect_sorted_rows(
        clean_entities(cleaned_df, DIM_CUSTOMER)
    ) == collect_sorted_rows(cleaned_df)
    assert clean_entities(raw_df, DIM_PRODUCT, partial=True).columns == [
        "product_id",
        "product_name",
        "tier",
    ]


def test_error_reports_first_missing_required_column(spark):
    with pytest.raises(ValueError, match="'product_name'"):
        clean_entities(create_df(spark, "id INT", []), DIM_PRODUCT)
    with pytest.raises(ValueError, match="'quantity'"):
        parse_orders(create_df(spark, ORDER_SCHEMA, []).drop("quantity", "order_date"))


def test_derives_amounts_and_date_key_from_typed_orders(spark):
    parsed_df = parse_orders(
        create_df(spark, ORDER_SCHEMA, [(1, 7, 8, "2", 50.0, date(2023, 1, 5))])
    )
    columns = (
        "customer_id",
        "date_key",
        "total_amount",
        "discount_amount",
        "tax_amount",
        "shipping_amount",
    )
    assert collect_sorted_rows(add_charges(parsed_df), *columns) == [
        ("7", 20230105, 100.0, 0.0, 10.0, 5.0)
    ]
    assert collect_sorted_rows(
        add_charges(parsed_df, Charges(0.25, 0, 1)), *columns[3:]
    ) == [(1.0, 25.0, 0.0)]
