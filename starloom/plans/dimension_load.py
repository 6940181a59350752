"""Load a feed into a dimension: clean, quarantine, merge, validate and commit."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame

from starloom.model import VERSION_COLUMNS, Dimension, define_lineage_table
from starloom.operators.columns import bundle, conform_to_schema
from starloom.operators.scd import scd1_upsert, scd2_merge
from starloom.session import run_concurrently
from starloom.sources.tables import Feed
from starloom.storage.checkpoints import materialize_to_parquet
from starloom.storage.warehouse import WriteTarget, WriteResult
from starloom.transforms.entities import (
    TransformStep,
    get_valid_entities,
    get_rejected_entities,
)

TYPE_1, TYPE_2 = "type_1", "type_2"


def load_dimension(
    target: WriteTarget,
    dimension: Dimension,
    feed: Feed,
    load_time: datetime | Column,
    mode: str = TYPE_1,
    *,
    tracked: Sequence[str] | None = None,
    effective_from: str | None = None,
    partial: bool = False,
    steps: Sequence[TransformStep] = (),
) -> WriteResult:
    """Atomically merge `feed` into `dimension`.

    Rows missing an id or a name are written to the feed's rejects table. Valid rows are cleaned,
    transformed by `steps`, and applied in arrival order:

    * SCD Type 1 overwrites the current version. With `partial`, columns missing from the feed keep
      their existing values.
    * SCD Type 2 adds a version when a `tracked` column changes (by default, the dimension's tracked
      columns). It is effective from `load_time`, or from the row's `effective_from` column if given.
    """
    if mode not in (TYPE_1, TYPE_2):
        raise ValueError(f"The mode must be '{TYPE_1}' or '{TYPE_2}', not '{mode}'")
    rejected_df = get_rejected_entities(feed.rows, dimension)
    valid_df = get_valid_entities(feed.rows, dimension, partial)
    for step in steps:
        valid_df = valid_df.transform(step)
    if not feed.order:
        _check_unique_key(valid_df, dimension.business_key)

    def merge(existing_df: DataFrame) -> DataFrame:
        if mode == TYPE_1:
            return scd1_upsert(existing_df, valid_df, dimension, feed.order, load_time)
        versions_df = _prepare_versions(
            feed.with_rows(valid_df), dimension, load_time, effective_from
        )
        merged_df = scd2_merge(
            existing_df,
            versions_df,
            dimension,
            ["_sequence"],
            tracked,
            carry=feed.origin,
        )
        if feed.traced:
            merged_df, _ = materialize_to_parquet(merged_df)
            txn.append(
                define_lineage_table(dimension),
                merged_df.where("source_table IS NOT NULL"),
            )
        return merged_df

    with target.change() as txn:
        write_result, _ = run_concurrently(
            txn.spark,
            lambda: txn.revise(dimension, dimension.business_key, valid_df, merge),
            lambda: feed.quarantine(txn, rejected_df),
        )
    return write_result


def _prepare_versions(
    batch: Feed,
    dimension: Dimension,
    load_time: datetime | Column,
    effective_from: str | None,
) -> DataFrame:
    """Conform `batch` to the dimension schema, dropping untrusted version columns sent by the source."""
    df = batch.rows.withColumn(
        "_sequence", bundle(batch.order or [dimension.business_key])
    )
    generated_columns = set(VERSION_COLUMNS)
    if effective_from:
        df = df.withColumn("effective_date", df[effective_from])
        generated_columns.remove("effective_date")
    return conform_to_schema(
        df.drop(*generated_columns),
        dimension,
        load_time,
        keep=["_sequence", *batch.origin],
    )


def _check_unique_key(df: DataFrame, key: str) -> None:
    duplicate = df.groupBy(key).count().where("count > 1").first()
    if duplicate:
        raise ValueError(
            f"{key} '{duplicate[key]}' repeats, so the feed must name an arrival order"
        )
