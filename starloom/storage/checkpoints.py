"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import os
import re
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one.

    It then uses `STARLOOM_SCRATCH_DIR` from the environment, or a folder in `spark.sql.warehouse.dir`.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = (
            os.environ.get("STARLOOM_SCRATCH_DIR")
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/starloom-{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the named SQL aggregates during the next action, with no extra scan."""
    observation = Observation()
    metric_cols = [
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return rows.observe(observation, *metric_cols), observation


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Checkpoint `rows` and return the result with the values of the named SQL aggregates."""
    rows, observation = observe_metrics(rows, **aggregates)
    return materialize(rows), observation.get


def materialize_to_parquet(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write `rows` to a scratch path as Parquet and return the reloaded DataFrame and its row count.

    Loops must use this instead of `materialize`. A checkpoint retains its plan's size estimate and joins
    multiply estimates, so after a dozen iterations query planning stalls on million-digit numbers.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    observed_df, observation = observe_metrics(rows, total="count(*)")
    observed_df.write.parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        observation.get["total"],
    )
