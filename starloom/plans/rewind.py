"""Roll back all loads since a restore point so that their input can be reprocessed.

Rows to roll back are identified by `created_at` only. Values overwritten in place (SCD Type 1
attributes, statuses, inferred members) have no history and cannot be restored. Rejected records are
retained for auditing, and surrogate keys are never reused.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starloom.functions.dates import to_utc_timestamp_ntz
from starloom.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER,
    FACT_SALES,
    Dimension,
    Table,
    define_lineage_table,
)
from starloom.plans.daily_load import reset_daily_watermark
from starloom.plans.maintenance import created_since, delete_created_since
from starloom.plans.progress import rewind_watermarks
from starloom.session import run_concurrently
from starloom.storage.checkpoints import materialize_to_parquet
from starloom.storage.warehouse import Transaction, WriteTarget

_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER, FACT_SALES)


@dataclass(frozen=True)
class RollbackResult:
    """The number of rows deleted from a table and, for a dimension, the id and version of each reopened row."""

    removed: int
    reopened: DataFrame | None = None


def rewind(target: WriteTarget, restore_point: datetime) -> dict[str, RollbackResult]:
    """Delete facts and dimension versions created at or after `restore_point` and return per-table results.

    If an id's current version is deleted, its latest remaining version becomes current. Unaffected
    tables and fact month partitions are not rewritten. All tables are committed atomically with
    their feed watermarks, so the next batch load reprocesses only the rolled-back rows. A streaming
    load does not reprocess them, because its checkpoint tracks the files already read.
    """

    def roll_back_table(txn: Transaction, table: Table) -> RollbackResult:
        if isinstance(table, Dimension):
            result = _restore_versions(txn, table, restore_point)
        else:
            result = RollbackResult(delete_created_since(txn, table, restore_point))
        delete_created_since(txn, define_lineage_table(table), restore_point)
        rewind_watermarks(txn, table, restore_point, lost_rows=result.removed > 0)
        return result

    with target.change() as txn:
        results = run_concurrently(
            txn.spark, *(partial(roll_back_table, txn, table) for table in _TABLES)
        )
        reset_daily_watermark(txn, restore_point)
    return {table.name: result for table, result in zip(_TABLES, results)}


def _restore_versions(
    txn: Transaction, dimension: Dimension, restore_point: datetime
) -> RollbackResult:
    versions_df = txn.read(dimension)
    business_key = dimension.business_key
    should_delete = created_since(restore_point)
    deleted_count = versions_df.where(should_delete).count()
    if not deleted_count:
        return RollbackResult(0, versions_df.select(*dimension.identity).where("false"))
    remaining_df = versions_df.where(~should_delete)
    reopened_df, _ = materialize_to_parquet(
        remaining_df.groupBy(business_key)
        .agg(F.max("version").alias("version"))
        .join(
            versions_df.where(should_delete & col("is_current")).select(business_key),
            business_key,
            "left_semi",
        )
    )
    flagged_df = remaining_df.join(
        reopened_df.withColumn("_reopened", lit(True)), list(dimension.identity), "left"
    )
    reopened_values = {
        "is_current": lit(True),
        "end_date": lit(None),
        "updated_at": to_utc_timestamp_ntz(restore_point),
    }
    update_exprs = {
        name: when(col("_reopened"), value).otherwise(col(name))
        for name, value in reopened_values.items()
    }
    txn.replace(dimension, flagged_df.withColumns(update_exprs))
    return RollbackResult(deleted_count, reopened_df)
