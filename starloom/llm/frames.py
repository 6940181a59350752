"""Shared DataFrame helpers for the corpus operators: checkpointing, row numbering and prefix sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from starloom.storage.checkpoints import new_scratch_path, get_checkpoint_dir
from starloom.storage.files import Folder

CheckpointFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BITS = 33

# A single row can be megabytes, so keep row groups small and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 1 << 24,
    "parquet.page.size.row.check.min": 1,
}


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet on shared storage and read them back, so the result survives executor loss."""
    return _write(rows, new_scratch_path(rows.sparkSession, "result"))


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function like `checkpoint_to_parquet` whose checkpoints are deleted when the context exits.

    The checkpointed DataFrames must not be read after that.
    """
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    checkpoint_names = []

    def checkpoint(rows: DataFrame) -> DataFrame:
        checkpoint_names.append(checkpoint_dir.reserve("starloom-step-"))
        return _write(rows, checkpoint_dir.resolve(checkpoint_names[-1]))

    try:
        yield checkpoint
    finally:
        for name in checkpoint_names:
            checkpoint_dir.discard(name)


def _write(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to Parquet at `path` and read them back.

    Shuffle cleanup is enabled for the write, since the output makes the upstream shuffle files redundant.
    """
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, str(1 << 23))


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def coalesce_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def wrap(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `temp_cols` alongside it, avoiding name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unwrap(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the `row` struct created by `wrap`, adding `result_cols` or replacing columns of the same name."""
    row_struct = col("row")
    for name, column in result_cols.items():
        row_struct = row_struct.withField(name, column)
    return rows.select(row_struct.alias("row")).select("row.*")


def add_prefix_sums(
    rows: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` within each group, ordered by `order_col`.

    The input needs a `part` column that range-partitions `order_col`. Each range is sorted and summed
    independently, then offset by the totals of the preceding ranges, so no task processes a whole group.
    """

    def exclusive_sum(partition_cols: Sequence[str], sort_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_col)
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(value_col)

    range_keys = [*group_cols, "part"]
    range_totals = rows.groupBy(*range_keys).agg(F.sum(value_col).alias(value_col))
    offsets = range_totals.select(
        *range_keys, exclusive_sum(group_cols, "part").alias("before")
    )
    return rows.join(offsets, range_keys).withColumn(
        "before", col("before") + exclusive_sum(range_keys, order_col)
    )


def add_row_numbers(
    rows: DataFrame,
    order_cols: Sequence[str],
    checkpoint: CheckpointFn = checkpoint_to_parquet,
) -> tuple[DataFrame, int]:
    """Add `number`, a consecutive zero-based row number ascending by `order_cols`. Also return the row count.

    The rows are shuffled once. Ties are broken by source partition id, so skewed sort keys still
    spread across tasks. Only one count per range partition is collected to the driver.
    """
    sorted_rows = checkpoint(
        rows.withColumn("place", spark_partition_id())
        .repartitionByRange(*order_cols, "place")
        .sortWithinPartitions(*order_cols)
        .withColumn("place", monotonically_increasing_id())
    ).withColumn("range", shiftright("place", _ROW_BITS))
    partition_counts = dict(sorted(sorted_rows.groupBy("range").count().collect()))
    offsets, row_count = [], 0
    for partition_id in range(max(partition_counts, default=0) + 1):
        offsets.append(row_count - (partition_id << _ROW_BITS))
        row_count += partition_counts.get(partition_id, 0)
    offset_col = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[range]")
    return (
        sorted_rows.withColumn("number", col("place") + offset_col).drop(
            "place", "range"
        ),
        row_count,
    )
