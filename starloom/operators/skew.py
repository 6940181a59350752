"""Hot key detection and skew handling for joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from starloom.storage.checkpoints import materialize_to_parquet

HOT_KEY_ROWS_SETTING = "spark.starloom.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 25_000
_MAX_BROADCAST_KEYS = 2_000_000

POPULAR_KEYS_SETTING = "spark.starloom.popularKeys"
_DEFAULT_POPULAR_KEYS = 200_000
_POPULARITY_SAMPLE_FRACTION = 0.05


def split_hot_keys(
    df: DataFrame, key: Sequence[str], sized_by: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows with regular keys and rows with hot keys (None if there are no hot keys).

    A key is hot if it has more than `spark.starloom.hotKeyRows` rows in `df`, or in the cheaper proxy
    `sized_by` if given. Up to two million hot keys are broadcast as hashes; more use a shuffle join.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    key_hash = xxhash64(*key)
    key_counts = (
        (df if sized_by is None else sized_by).groupBy(key_hash.alias("_hot")).count()
    )
    hot_keys, hot_count = materialize_to_parquet(
        key_counts.where(f"count > {threshold}").select("_hot")
    )
    if not hot_count:
        return df, None
    hot_keys = broadcast(hot_keys) if hot_count <= _MAX_BROADCAST_KEYS else hot_keys
    is_hot = key_hash == col("_hot")
    return df.join(hot_keys, is_hot, "left_anti"), df.join(
        hot_keys, is_hot, "left_semi"
    )


def get_popular_lookup_rows(
    lookup_df: DataFrame, lookup_row_count: int, df: DataFrame, key: str
) -> DataFrame | None:
    """Return the rows of `lookup_df` for the most frequent keys in a sample of `df`.

    At most `spark.starloom.popularKeys` keys are selected. Returns None if `lookup_row_count` is
    within that limit, since Spark can broadcast the entire table.
    """
    max_keys = int(
        lookup_df.sparkSession.conf.get(
            POPULAR_KEYS_SETTING, str(_DEFAULT_POPULAR_KEYS)
        )
    )
    if lookup_row_count <= max_keys:
        return None
    key_counts = (
        df.select(key).sample(_POPULARITY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    top_keys = key_counts.orderBy(desc("count"), key).limit(max_keys).select(key)
    return materialize_to_parquet(
        lookup_df.join(broadcast(top_keys), key, "left_semi")
    )[0]


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    popular_df: DataFrame | None,
    key: str,
    how: str,
) -> DataFrame:
    """Inner or left join `df` to `lookup_df`, broadcasting `popular_df` so rows matching it skip the shuffle.

    `popular_df` comes from `get_popular_lookup_rows`. Its keys affect only performance, never the result.
    """
    if popular_df is None:
        return df.join(lookup_df, key, how)
    popular_df = broadcast(popular_df)
    return df.join(popular_df, key).unionByName(
        df.join(popular_df, key, "left_anti").join(lookup_df, key, how)
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores if it has too few partitions. Use before expensive per-row work.

    Files compress so well that a single Parquet split can represent a lot of work. Large inputs
    already have enough partitions and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping key to a potentially skewed DataFrame.

    Adaptive query execution splits a skewed partition only when both sides of the join come directly
    from a shuffle, and an aggregate would reuse its existing partitioning. Rebalancing restores that
    shuffle and gives Spark runtime size statistics, so a small aggregate is still broadcast.
    """
    return df.hint("rebalance")
