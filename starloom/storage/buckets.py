"""Parquet datasets bucketed by a join key, so that a join on that key shuffles only the other side.

Spark stores bucketing metadata in its catalog. Each read and write registers a temporary external
table and drops it once resolved. Dropping an external table does not delete its files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(
    df: DataFrame, path: str, key_cols: Sequence[str], num_buckets: int
) -> None:
    """Write `df` as bucketed Parquet to a new `path`. Each task writes one file per bucket it has rows for."""
    with _temporary_table(df.sparkSession) as table_name:
        df.write.bucketBy(num_buckets, *key_cols).saveAsTable(
            table_name, format="parquet", path=path
        )


def read_bucketed(
    spark: SparkSession,
    base_path: str,
    dir_names: Sequence[str],
    schema: str,
    key_cols: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read the directories `dir_names` under `base_path`. All must have been written with this bucket spec."""
    location = f"{base_path}/{{{','.join(dir_names)}}}".replace("'", r"\'")
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet"
            f" CLUSTERED BY ({', '.join(key_cols)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"starloom_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
