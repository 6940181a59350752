"""Point-in-time (as-of) joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starloom.operators.columns import bundle
from starloom.operators.ordered import OrderedRows, previous
from starloom.operators.skew import prepare_for_skew_join


def as_of_join(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    time_column: str,
    tiebreaker: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Add `value_columns` from the latest row in `changes` at or before each row's `time_column`.

    Both inputs must have the `key`, `time_column` and `tiebreaker` columns. They are unioned into one
    timeline and the values are forward-filled, so no row matches more than one change. The values
    are null if no change precedes the row or its key is null.
    """
    updates = changes.where(f"{key} IS NOT NULL AND {time_column} IS NOT NULL").select(
        key,
        time_column,
        tiebreaker,
        expr("0 AS _side"),
        bundle(value_columns).alias("_change"),
    )
    timeline = df.withColumn("_side", lit(1)).unionByName(
        updates, allowMissingColumns=True
    )
    return (
        OrderedRows.by_key(timeline, [key], [time_column, "_side", tiebreaker])
        .add(_in_force=previous(expr("_change")))
        .rows()
        .where("_side = 1")
        .selectExpr(
            *df.columns, *(f"_in_force.{name} AS {name}" for name in value_columns)
        )
    )


def join_version_as_of_date(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    date_column: str,
    value_column: str,
    date_range: tuple[date, date],
    backfill: bool = False,
) -> DataFrame:
    """Add `value_column` from the highest version of each row's key that starts on or before `date_column`.

    `versions` must have `key`, `version`, `value_column` and the date `valid_from` (null means no
    lower bound). All dates in `df` must fall within `date_range`. Rows before a key's first version
    get null, or the value of its lowest version if `backfill` is set.

    Unlike `as_of_join`, this never sorts `df`. Each key's versions are collected into a sorted array
    with at most one entry per day in the range, and each row looks up its date by binary search.
    """
    start_date, end_date = (f"DATE '{bound.isoformat()}'" for bound in date_range)
    start_exprs = [
        f"(greatest(valid_from, {start_date}) AS _from, bigint(version) AS _rank)"
    ]
    if backfill:
        # Add each version as a fallback from the start date, below all real ranks, preferring the lowest version.
        start_exprs.append(f"({start_date} AS _from, {-(2**33)} - version AS _rank)")
    effective_value = f"max_by(_value, _top) OVER (PARTITION BY {key} ORDER BY _from)"
    histories = (
        versions.selectExpr(
            key, value_column, f"inline(array({', '.join(start_exprs)}))"
        )
        .where(f"_from <= {end_date}")
        .groupBy(key, "_from")
        .agg(
            expr(f"max_by({value_column}, _rank) AS _value"), expr("max(_rank) AS _top")
        )
        .selectExpr(f"{key} AS _owner", "_from", f"{effective_value} AS _value")
        .groupBy("_owner")
        .agg(expr("sort_array(collect_list(struct(_from, _value))) AS _periods"))
        .selectExpr("_owner", "_periods._from AS _starts", "_periods._value AS _values")
    )
    num_days = (date_range[1] - date_range[0]).days + 1
    step_sizes = ", ".join(
        str(1 << bit) for bit in reversed(range(max(num_days, 1).bit_length()))
    )
    search_step = f"if(get(_starts, _at + _step) <= {date_column}, _at + _step, _at)"
    match_index = f"aggregate(array({step_sizes}), -1, (_at, _step) -> {search_step})"
    # Spark's size estimate assumes one element per array, so force a shuffle hash join to prevent a broadcast.
    return (
        df.join(
            prepare_for_skew_join(histories).hint("shuffle_hash"),
            expr(f"{key} = _owner"),
            "left",
        )
        .withColumn(value_column, expr(f"get(_values, {match_index})"))
        .drop("_owner", "_starts", "_values")
    )
