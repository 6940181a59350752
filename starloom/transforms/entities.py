"""Cleaning of raw customers and products. Extra columns pass through."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from starloom.functions.dates import to_utc_timestamp_ntz
from starloom.functions.numbers import to_number
from starloom.functions.text import (
    extract_digits,
    normalize_text,
    strip_text,
    text_or_empty,
)
from starloom.model import DIM_CUSTOMER, DIM_PRODUCT, LOAD_TIME_COLUMNS, Dimension
from starloom.operators.columns import (
    cast_to_string,
    require_columns,
    standardize_columns,
)

# A custom DataFrame transform that a caller chains after cleaning.
TransformStep = Callable[[DataFrame], DataFrame]


def _parse_amount(text: str) -> Column:
    return to_number(text, default=0.0)


# The cleaning function for each attribute, by dimension.
CLEANERS = {
    DIM_CUSTOMER.name: {
        "customer_name": strip_text,
        "email": normalize_text,
        **dict.fromkeys(
            ("phone", "address", "city", "state", "country", "postal_code"),
            text_or_empty,
        ),
    },
    DIM_PRODUCT.name: {
        "product_name": strip_text,
        "category": strip_text,
        "subcategory": text_or_empty,
        "brand": strip_text,
        "price": _parse_amount,
        "cost": _parse_amount,
    },
}


def standardize_entities(raw_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Rename `id` and `name` to the dimension's column names. Raises if either is missing."""
    column_mapping = {"id": dimension.business_key, "name": dimension.label}
    return require_columns(
        standardize_columns(raw_df, column_mapping), column_mapping.values()
    )


def clean_entities(
    raw_df: DataFrame, dimension: Dimension, partial: bool = False
) -> DataFrame:
    """Clean raw rows for `dimension` without dropping any. IDs are only cast to string.

    An attribute missing from `raw_df` is treated as null. With `partial` it stays absent, so
    that an SCD Type 1 load preserves its stored values.
    """
    df = standardize_entities(raw_df, dimension)
    cleaners = {
        name: cleaner
        for name, cleaner in CLEANERS.get(
            dimension.name, {dimension.label: strip_text}
        ).items()
        if not partial or name in df.columns
    }
    df = cast_to_string(df, [dimension.business_key, *cleaners])
    return df.withColumns({name: cleaner(name) for name, cleaner in cleaners.items()})


def get_valid_entities(
    raw_df: DataFrame, dimension: Dimension, partial: bool = False
) -> DataFrame:
    """Apply `clean_entities` to the rows with a non-null ID and name."""
    valid_condition = (
        f"{dimension.business_key} IS NOT NULL AND {dimension.label} IS NOT NULL"
    )
    return clean_entities(
        standardize_entities(raw_df, dimension).where(valid_condition),
        dimension,
        partial,
    )


def get_rejected_entities(raw_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the raw rows with a null ID or name, adding the rejection `reason`."""
    key = dimension.business_key
    label = dimension.label
    return (
        standardize_entities(raw_df, dimension)
        .where(f"{key} IS NULL OR {label} IS NULL")
        .selectExpr("*", f"if({key} IS NULL, 'null_id', 'null_name')")
        .toDF(*raw_df.columns, "reason")
    )


def add_version_columns(df: DataFrame, load_time: datetime | Column) -> DataFrame:
    """Add SCD columns that mark each row as current, version 1 and loaded at `load_time`."""
    timestamp_columns = dict.fromkeys(
        LOAD_TIME_COLUMNS, to_utc_timestamp_ntz(load_time)
    )
    return df.withColumns(
        {**timestamp_columns, "is_current": lit(True), "version": lit(1)}
    )


def add_contact_columns(customers: DataFrame) -> DataFrame:
    """Add `email_domain` and `phone_digits`. An example of a step to chain after cleaning."""
    domain = expr("if(contains(email, '@'), substring_index(email, '@', -1), NULL)")
    return customers.withColumns(
        {"email_domain": domain, "phone_digits": extract_digits("phone")}
    )
