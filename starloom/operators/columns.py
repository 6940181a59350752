"""Column renaming, validation, schema conformance and filtering. None of these triggers a Spark job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, lit, when

from starloom.functions.dates import to_utc_timestamp_ntz
from starloom.functions.numbers import is_integral
from starloom.model import LOAD_TIME_COLUMNS, Table


def standardize_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename source columns to their warehouse names, unless the target column already exists."""
    existing_columns = set(df.columns)
    return df.withColumnsRenamed(
        {old: new for old, new in column_mapping.items() if new not in existing_columns}
    )


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return `df` unchanged, or raise `ValueError` naming the first missing `required` column."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"The source lacks the required column '{missing[0]}'")
    return df


def cast_to_string(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast `columns` to STRING, adding any missing ones as null."""
    dtypes = dict(df.dtypes)
    casts = {
        name: expr(f"CAST({name if name in dtypes else 'NULL'} AS STRING)")
        for name in columns
        if dtypes.get(name) != "string"
    }
    return df.withColumns(casts) if casts else df


def conform_to_schema(
    df: DataFrame, table: Table, load_time: datetime | Column, keep: Iterable[str] = ()
) -> DataFrame:
    """Select and cast the columns of `table` by name, dropping any others not listed in `keep`.

    Missing columns get their default, or null; a missing surrogate key is assigned on write.
    NaN, and fractional values in integer columns, become null rather than an incorrect number, so
    that a NOT NULL constraint rejects them.
    """
    dtypes = dict(df.dtypes)

    def conform_column(name: str, sql_type: str) -> Column:
        if name not in dtypes:
            if name in LOAD_TIME_COLUMNS:
                return to_utc_timestamp_ntz(load_time).alias(name)
            return lit(table.defaults.get(name)).cast(sql_type).alias(name)
        if sql_type in ("INT", "BIGINT") and dtypes[name].startswith(
            ("double", "float", "decimal")
        ):
            return when(
                is_integral(name), expr(f"try_cast({name} AS {sql_type})")
            ).alias(name)
        if sql_type == "DOUBLE":
            return expr(f"nanvl(CAST({name} AS DOUBLE), NULL) AS {name}")
        return expr(f"CAST({name} AS {sql_type}) AS {name}")

    return df.select(
        *(
            conform_column(name, sql_type)
            for name, sql_type in table.columns.items()
            if name in dtypes or name != table.surrogate_key
        ),
        *keep,
    )


def filter_without_pushdown(df: DataFrame, condition: Column | str) -> DataFrame:
    """Filter `df` without predicate pushdown, for conditions on columns that are expensive to compute.

    Spark pushes a filter below the projection it depends on, which recomputes each column for
    every reference in the condition. It cannot push a filter through a generator.
    """
    condition = expr(condition) if isinstance(condition, str) else condition
    return (
        df.withColumn("_kept", explode(array(condition))).where("_kept").drop("_kept")
    )


def bundle(columns: Iterable[str]) -> Column:
    """Pack `columns` into a struct. Structs sort field by field and treat nulls as equal."""
    return expr("struct(" + ", ".join(f"`{name}`" for name in columns) + ")")
