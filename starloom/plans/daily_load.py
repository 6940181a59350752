"""Daily midnight load that backfills any number of missed days in a single pass.

Running the load once per missed day would rewrite the dimensions and scan the facts once per day.
Instead, each row is assigned its scheduled run time, the dimensions are merged once using those
timestamps, and each order is joined to the dimension versions current as of its scheduled run.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starloom.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER, Dimension
from starloom.operators.skew import prepare_for_skew_join
from starloom.operators.temporal import join_version_as_of_date
from starloom.plans import fact_load
from starloom.plans.dimension_load import TYPE_2, load_dimension
from starloom.plans.progress import Backlog, find_backlog
from starloom.plans.warehouse_load import check_source_columns
from starloom.session import run_concurrently
from starloom.sources.tables import Feed, Feeds
from starloom.storage.warehouse import Transaction, Snapshot, Warehouse
from starloom.transforms.orders import STANDARD_CHARGES, Charges

_LAST_COMPLETED_DAY_KEY = "daily/last_completed_day"
_ONE_DAY = timedelta(days=1)


def last_completed_day(warehouse: Snapshot) -> date | None:
    """Return the latest day processed by the daily load, if any."""
    day = warehouse.mark(_LAST_COMPLETED_DAY_KEY)
    return date.fromisoformat(day) if day else None


def reset_daily_watermark(txn: Transaction, restore_point: datetime) -> None:
    """Roll back the watermark so that days whose midnight load ran at or after `restore_point` are reloaded."""
    restore_point = (
        restore_point.astimezone(UTC) if restore_point.tzinfo else restore_point
    )
    watermark = last_completed_day(txn)
    new_watermark = (restore_point - timedelta.resolution).date() - _ONE_DAY
    if watermark and new_watermark < watermark:
        txn.set_mark(_LAST_COMPLETED_DAY_KEY, new_watermark.isoformat())


def run_daily_loads(
    warehouse: Warehouse,
    feeds: Feeds,
    through: date | None = None,
    charges: Charges = STANDARD_CHARGES,
) -> date | None:
    """Backfill the warehouse as if a run at each midnight had loaded the rows received the day before.

    Resumes after the last completed day and runs up to and including `through`, which defaults to
    the last day with data. Late-arriving rows for a completed day are assigned to the next pending
    day. All tables are committed atomically. Returns the last completed day.
    """
    check_source_columns(feeds)
    watermark = last_completed_day(warehouse)
    if watermark and through and through <= watermark:
        return watermark
    first_pending_day = watermark + _ONE_DAY if watermark else date.min
    cutoff = datetime.combine(through + _ONE_DAY, time()) if through else None
    customer_backlog, product_backlog, order_backlog = backlogs = run_concurrently(
        warehouse.spark,
        lambda: find_backlog(warehouse, feeds.customers, cutoff),
        lambda: find_backlog(warehouse, feeds.products, cutoff),
        lambda: find_backlog(warehouse, feeds.orders, cutoff),
    )
    backlog_end_days = [
        max(backlog.days[1], first_pending_day) for backlog in backlogs if backlog.count
    ]
    last_day = through or max(backlog_end_days, default=None)
    if last_day is None:
        return watermark

    with warehouse.change() as txn:
        customer_versions, product_versions = run_concurrently(
            txn.spark,
            lambda: _merge_dimension_backlog(
                txn, DIM_CUSTOMER, customer_backlog, first_pending_day
            ),
            lambda: _merge_dimension_backlog(
                txn, DIM_PRODUCT, product_backlog, first_pending_day
            ),
        )
        if order_backlog.count:
            versions = {
                DIM_CUSTOMER.name: customer_versions,
                DIM_PRODUCT.name: product_versions,
            }
            _append_orders(txn, order_backlog, versions, first_pending_day, charges)
        for backlog, table in zip(backlogs, (DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER)):
            backlog.mark_done(
                txn,
                table,
                _scheduled_run_date(backlog.feed, first_pending_day).cast(
                    "timestamp_ntz"
                ),
            )
        txn.set_mark(_LAST_COMPLETED_DAY_KEY, last_day.isoformat())
    return last_day


def _scheduled_run_date(feed: Feed, first_pending_day: date) -> Column:
    return expr(
        f"date_add(greatest(date({feed.order[0]}), DATE '{first_pending_day}'), 1)"
    )


def _merge_dimension_backlog(
    txn: Transaction, dimension: Dimension, backlog: Backlog, first_pending_day: date
) -> DataFrame:
    """Merge `backlog` into `dimension`, and return the previously current and new versions with `valid_from`."""
    columns = [dimension.business_key, "version", dimension.surrogate_key]
    current_df = txn.read(dimension).where("is_current")
    existing_versions = current_df.selectExpr(*columns, "date(NULL) AS valid_from")
    if not backlog.count:
        return existing_versions
    last_key = txn.last_key(dimension)
    load_time = _scheduled_run_date(backlog.feed, first_pending_day).cast(
        "timestamp_ntz"
    )
    write_result = load_dimension(txn, dimension, backlog.feed, load_time, TYPE_2)
    new_versions = write_result.rows.where(f"{dimension.surrogate_key} > {last_key}")
    return existing_versions.union(
        new_versions.selectExpr(*columns, "date(effective_date)")
    )


def _append_orders(
    txn: Transaction,
    backlog: Backlog,
    versions: dict[str, DataFrame],
    first_pending_day: date,
    charges: Charges,
) -> None:
    run_day = col("run_day")
    run_day_range = tuple(
        max(day, first_pending_day) + _ONE_DAY for day in backlog.days
    )

    def resolve_keys_as_of_run_day(df: DataFrame) -> DataFrame:
        for dimension in (DIM_CUSTOMER, DIM_PRODUCT):
            business_key = dimension.business_key
            surrogate_key = dimension.surrogate_key
            df = join_version_as_of_date(
                df,
                versions[dimension.name],
                business_key,
                "run_day",
                surrogate_key,
                run_day_range,
            )
        return df

    validation = fact_load.classify_orders(
        txn,
        backlog.feed,
        resolve_keys_as_of_run_day,
        {"run_day": _scheduled_run_date(backlog.feed, first_pending_day)},
    )
    # Drop rejects from runs after the order was loaded: those runs would have ignored them as resends.
    load_dates_df = prepare_for_skew_join(
        validation.corrections.groupBy("order_id").agg(
            F.min(run_day).alias("loaded_on")
        )
    )
    rejected_df = validation.rejected.join(load_dates_df, "order_id", "left").where(
        "loaded_on IS NULL OR run_day <= loaded_on"
    )
    fact_load.write_orders(
        txn,
        backlog.feed,
        validation.loading,
        rejected_df,
        run_day.cast("timestamp_ntz"),
        charges,
    )
