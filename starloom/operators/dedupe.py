"""Deduplication by key, anti-joins against existing keys, and Bloom filter prefiltering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, equal_null, expr, isnotnull, when

_BLOOM_FILTER_WORDS = 1 << 19

POSSIBLE_DUPLICATE_COLUMN = "_contested"


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the SQL sort expressions in `order_by`.

    Spark also applies the rank filter before the shuffle, so a hot key shuffles one row per task.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order_by or key)})"
    return df.withColumn("_place", expr(row_number)).where("_place = 1").drop("_place")


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the `order_by` columns."""
    return first_per_key(df, key, [f"{name} DESC" for name in order_by])


def new_rows(
    batch_df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Return batch rows whose key is not in `existing_df`. Keys with nulls count as new unless `nulls_match` is set."""
    if not nulls_match:
        return batch_df.join(existing_df.select(*key), list(key), "left_anti")
    existing_keys = existing_df.select(
        *(col(name).alias(f"_stored_{name}") for name in key)
    ).distinct()
    return batch_df.join(
        existing_keys,
        [equal_null(name, f"_stored_{name}") for name in key],
        "left_anti",
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` may be in `keys_df`, including null. An exact filter must follow.

    `df` is not shuffled. The keys, which must have the same type on both sides, are broadcast as a
    single-hash Bloom filter of bounded size, so the false positive rate grows with the key count.
    """
    return df.join(*_build_bloom_filter(keys_df, key), "left_semi")


def flag_possible_duplicates(
    batch_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add `POSSIBLE_DUPLICATE_COLUMN`, set where `key` is duplicated in the batch or is in `existing_df`.

    False positives are possible. Only keys are shuffled. Unflagged rows have no duplicates, so their
    `tiebreakers` are set to null to reduce the size of later shuffles.
    """
    existing_keys = existing_df.selectExpr(key, "true AS _stored")
    duplicate_keys = (
        batch_df.groupBy(key)
        .count()
        .join(existing_keys, key, "left")
        .where("count > 1 OR _stored")
    )
    return (
        batch_df.join(*_build_bloom_filter(duplicate_keys, key), "left")
        .withColumn(POSSIBLE_DUPLICATE_COLUMN, isnotnull("_word"))
        .withColumns(
            {
                name: when(col(POSSIBLE_DUPLICATE_COLUMN), col(name))
                for name in tiebreakers
            }
        )
        .drop("_word", "_bits")
    )


def deduplicate_new_rows(
    batch_df: DataFrame, existing_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key not in `existing_df`. `batch_df` should be cheap to rescan.

    Most keys are new and unique. This is detected from the keys alone, so their rows skip the shuffle.
    If the batch has already been through `flag_possible_duplicates`, its flags are reused.
    """
    flagged_df = (
        batch_df
        if POSSIBLE_DUPLICATE_COLUMN in batch_df.columns
        else flag_possible_duplicates(batch_df, existing_df, key)
    )
    deduplicated_df = first_per_key(
        new_rows(flagged_df.where(POSSIBLE_DUPLICATE_COLUMN), existing_df, [key]),
        [key],
        order_by,
    )
    return (
        flagged_df.where(f"NOT {POSSIBLE_DUPLICATE_COLUMN}")
        .unionByName(deduplicated_df)
        .drop(POSSIBLE_DUPLICATE_COLUMN)
    )


def _build_bloom_filter(keys_df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter table for `keys_df` and the join condition that tests membership."""
    word_index = f"pmod(xxhash64({key}), {_BLOOM_FILTER_WORDS})"
    bit_mask = f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key}), 58)))"
    bloom_filter = keys_df.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    return broadcast(bloom_filter), expr(
        f"{word_index} = _word AND (_bits & {bit_mask}) != 0"
    )
