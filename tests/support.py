"""Helpers for running the SQL statements in DuckDB and comparing tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame through Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def collect_sorted_rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in a canonical order."""
    if columns:
        data = data.select(list(columns))
    return sort_rows(
        zip(*(column.to_pylist() for column in to_arrow_table(data).columns))
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, treating floats that differ only by rounding as equal."""

    def sort_key(value):
        if isinstance(value, float):
            return (True, float(f"{value:.9g}"))
        return (value is not None, 0 if value is None else value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run `statement` in DuckDB with each Parquet dataset in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
        return left == right

    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    """Assert that `result` has the same column names, types and rows as the output of `statement`."""
    actual = to_arrow_table(result)
    expected = run_sql(statement, data_dir)
    actual_schema, expected_schema = (
        list(zip(t.schema.names, t.schema.types)) for t in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def mask_new_surrogate_keys(
    result: DataFrame | pa.Table, max_existing_key: int
) -> pa.Table:
    """Assert that the first column holds unique, non-null keys, then null out those above `max_existing_key`."""
    table = to_arrow_table(result)
    keys = table.column(0)
    assert keys.null_count == 0 and len(pc.unique(keys)) == len(keys)
    masked_keys = pc.if_else(pc.greater(keys, max_existing_key), None, keys)
    return table.set_column(0, table.schema.names[0], masked_keys)


def last_key(data_dir: str, table_name: str) -> int:
    return (
        pc.max(pq.read_table(f"{data_dir}/{table_name}.parquet").column(0)).as_py() or 0
    )
