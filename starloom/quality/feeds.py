"""Pre-load data quality checks and profiling for raw feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
)

from starloom.functions.text import strip_text
from starloom.model import Dimension, Table
from starloom.operators.dedupe import new_rows
from starloom.storage.checkpoints import materialize
from starloom.transforms.orders import REQUIRED_ORDER_COLUMNS, standardize_orders


def count_nulls(df: DataFrame, table: Table) -> DataFrame:
    """Count the nulls in each column of `df` that `table` declares NOT NULL."""
    columns = [name for name in table.not_null if name in df.columns]
    null_counts_sql = ", ".join(
        f"'{name}', count_if({name} IS NULL)" for name in columns
    )
    return (
        df.selectExpr("count(*) AS row_count", f"map({null_counts_sql}) AS nulls")
        .selectExpr("row_count", "explode(nulls) AS (column_name, null_count)")
        .selectExpr(
            f"'{table.name}' AS table_name",
            "column_name",
            "row_count",
            "null_count",
            "null_count = 0 AS passed",
        )
    )


def find_duplicate_order_ids(raw_orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Return order ids that would be duplicated if `raw_orders` were appended to `facts` as is."""
    payload_columns = ", ".join([*REQUIRED_ORDER_COLUMNS[1:], "order_status"])
    feed_orders = standardize_orders(raw_orders).where("order_id IS NOT NULL")
    # Most ids are unique, so count by id first and compare full rows only for the duplicates.
    duplicate_ids = materialize(
        facts.selectExpr("order_id", "true AS stored")
        .union(feed_orders.selectExpr("order_id", "false"))
        .groupBy("order_id")
        .agg(
            expr("count_if(stored) AS stored_rows"),
            expr("count_if(NOT stored) AS feed_rows"),
        )
        .where("stored_rows + feed_rows > 1")
    )
    variant_counts = (
        feed_orders.join(duplicate_ids, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(
            expr(f"count(DISTINCT struct({payload_columns})) AS feed_variants"),
            expr("count(DISTINCT batch_id) AS batches"),
        )
    )
    return duplicate_ids.join(variant_counts, "order_id", "left").fillna(0)


def suggest_id_repairs(
    raw_orders: DataFrame, versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return unmatched ids in `raw_orders` that match exactly one stored id after normalization.

    Spreadsheets pad an id, or treat it as a number and add leading zeros or a trailing '.0'. Loads
    match exactly and reject such rows; this lists each correction and how many rows it recovers.
    """
    key = dimension.business_key
    normalized_id = regexp_replace(
        strip_text(key), r"\A0*([0-9]+?)(?:\.0*)?\z", "$1"
    ).alias("plain")
    stored_ids = versions.where("is_current").select(key)
    id_lookup = stored_ids.groupBy(normalized_id).agg(
        expr(f"min({key}) AS stored_id"), expr("count(*) AS ids")
    )
    feed_id_counts = (
        standardize_orders(raw_orders).groupBy(key).agg(expr("count(*) AS feed_rows"))
    )
    return (
        new_rows(feed_id_counts, stored_ids, [key])
        .select("*", normalized_id)
        .join(id_lookup.where("ids = 1"), "plain")
        .selectExpr(
            f"'{key}' AS key_column", f"{key} AS sent_id", "stored_id", "feed_rows"
        )
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values in each of `columns` that account for at least `min_share` of the rows.

    A fixed-size frequent-items sketch yields at most 2 / `min_share` candidates per column, and a
    second scan counts only those. The long tail of rare values is never shuffled.
    """
    candidates = df.stat.freqItems(list(columns), min_share / 2).first()
    entries = [
        struct(
            lit(name).alias("key_column"),
            when(col(name).isin(values or []), col(name).cast("string")).alias(
                "key_value"
            ),
        )
        for name, values in zip(columns, candidates)
    ]
    return (
        df.select(inline(array(*entries)))
        .groupBy("key_column", "key_value")
        .agg(expr("count(*) AS estimated_rows"))
        .selectExpr(
            "*", "sum(estimated_rows) OVER (PARTITION BY key_column) AS total_rows"
        )
        .where(
            f"key_value IS NOT NULL AND estimated_rows >= total_rows * {min_share:f}"
        )
    )


def profile_text_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Profile each string column: nulls, blanks, padding, max length and approximate distinct count.

    Runs in one scan, with each task emitting a single row of counters and HyperLogLog sketches.
    """
    string_columns = [name for name, sql_type in df.dtypes if sql_type == "string"]

    def build_profile_expr(name: str) -> str:
        value = f"`{name}`"
        stripped = f"`_stripped_{name}`"
        sketch = f"hll_sketch_agg(nvl2({value}, xxhash64({value}), NULL), 14)"
        return f"""named_struct(
            'column_name', '{name}',
            'row_count', count(*),
            'null_count', count(*) - count({value}),
            'blank_count', count_if({stripped} = ''),
            'padded_count', count_if({stripped} != {value}),
            'max_length', max(length({value})),
            'distinct_values', hll_sketch_estimate({sketch}))"""

    return (
        df.withColumns(
            {f"_stripped_{name}": strip_text(f"`{name}`") for name in string_columns}
        )
        .selectExpr(
            f"array({', '.join(map(build_profile_expr, string_columns))}) AS profiles"
        )
        .select(lit(table_name).alias("table_name"), inline("profiles"))
    )
