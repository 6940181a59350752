"""Tests that streaming results are unaffected by batch boundaries, restarts and batch replays."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.functions.sql import CALENDAR
from starloom.model import DIM_CUSTOMER, FACT_ORDER
from starloom.plans.jobs import STORED_TABLES, FACT_LINEAGE_COLUMNS, get_fact_lineage
from starloom.plans.monthly_summary import read_summary
from starloom.plans.sql import (
    TRACED,
    appended_facts_sql,
    scd2_history_sql,
    loaded_facts_sql,
)
from starloom.reports.sales import format_monthly_summary
from starloom.reports.sql import monthly_sales
from starloom.sources.tables import Inputs
from starloom.storage.warehouse import Warehouse
from starloom.streaming import loads
from starloom.streaming.landing import process_available_batches, get_landing_zone
from starloom.transforms.sql import CLEAN_PRODUCTS
from tests.mishaps import CrashBeforePublishWarehouse, simulate_deliveries
from tests.support import assert_matches_sql, last_key, mask_new_surrogate_keys


class CrashAfterPublishWarehouse(Warehouse):
    """Warehouse that fails after publishing a batch but before Spark commits it, forcing a replay."""

    def publish(self, change):
        super().publish(change)
        raise OSError("crash made up for the test")


def test_each_run_reads_only_new_files_in_arrival_order(
    spark, sample_dir, warehouse, tmp_path
):
    landing_zone = get_landing_zone("order_feed", str(tmp_path))
    batch_stats = []

    def record_batch_stats(change, feed):
        batch_stats.append(
            feed.rows.selectExpr(
                "count(*)", "min(received_at)", "max(received_at)"
            ).first()
        )

    feed_df = Inputs(spark, sample_dir).read("order_feed")
    for _ in simulate_deliveries(sample_dir, landing_zone, deliveries=4):
        process_available_batches(warehouse, "notes", landing_zone, record_batch_stats)
    process_available_batches(warehouse, "notes", landing_zone, record_batch_stats)
    assert (
        len(batch_stats) == 4
        and sum(stats[0] for stats in batch_stats) == feed_df.count()
    )
    assert all(prev[2] <= curr[1] for prev, curr in zip(batch_stats, batch_stats[1:]))


def run_with_replays(
    warehouse: Warehouse, data_dir: str, feed_name: str, landing_root: Path, run_stream
) -> Warehouse:
    spark = warehouse.spark
    path = warehouse.folder.path
    landing_zone = get_landing_zone(feed_name, str(landing_root))
    for _ in simulate_deliveries(data_dir, landing_zone, deliveries=2):
        with pytest.raises(StreamingQueryException):
            run_stream(CrashAfterPublishWarehouse(spark, path), landing_zone)
        run_stream(Warehouse(spark, path), landing_zone)
    return Warehouse(spark, path)


def test_replayed_batch_does_not_duplicate_scd2_versions(spark, awkward_dir, tmp_path):
    warehouse = run_with_replays(
        Inputs(spark, awkward_dir).working_copy(DIM_CUSTOMER),
        awkward_dir,
        "customer_feed",
        tmp_path,
        lambda target, landing_zone: loads.stream_scd2_dimension(
            target, DIM_CUSTOMER, landing_zone
        ),
    )
    versions_df = warehouse.read(DIM_CUSTOMER).drop("created_at", "updated_at")
    masked_df = mask_new_surrogate_keys(
        versions_df, last_key(awkward_dir, "dim_customer")
    )
    single_batch_sql = scd2_history_sql(DIM_CUSTOMER, effective="received_at")
    assert_matches_sql(
        masked_df,
        f"SELECT * EXCLUDE (created_at, updated_at) FROM {single_batch_sql}",
        awkward_dir,
    )


def test_replayed_batch_is_not_double_counted(spark, awkward_dir, tmp_path):
    initial_warehouse = Inputs(spark, awkward_dir).working_copy(*STORED_TABLES)
    warehouse = run_with_replays(
        initial_warehouse,
        awkward_dir,
        "order_feed",
        tmp_path,
        loads.stream_sales_totals,
    )
    summary_df = format_monthly_summary(read_summary(warehouse, loads.RUNNING_SALES))
    expected_facts_sql = (
        f"{appended_facts_sql(unseen='true')} JOIN {CALENDAR} USING (date_key)"
    )
    assert_matches_sql(summary_df, monthly_sales(expected_facts_sql), awkward_dir)


def test_restart_loads_batch_that_failed_before_publish(spark, awkward_dir, tmp_path):
    path = Inputs(spark, awkward_dir).working_copy(*STORED_TABLES).folder.path
    feed_names = ("customer_feed", "product_feed", "order_feed")
    for feed_name in feed_names:
        (tmp_path / feed_name).mkdir()
        shutil.copy(f"{awkward_dir}/{feed_name}.parquet", tmp_path / feed_name)
    landing_zones = [
        get_landing_zone(feed_name, str(tmp_path)) for feed_name in feed_names
    ]
    with pytest.raises(StreamingQueryException):
        loads.stream_warehouse(
            CrashBeforePublishWarehouse(spark, path, FACT_ORDER), *landing_zones
        )
    loads.stream_warehouse(Warehouse(spark, path), *landing_zones)
    facts_df = get_fact_lineage(Warehouse(spark, path)).select(*FACT_LINEAGE_COLUMNS)
    assert_matches_sql(
        facts_df, f"SELECT {TRACED} FROM {loaded_facts_sql()}", awkward_dir
    )


def test_out_of_order_record_does_not_overwrite_newer_record(
    awkward_dir, warehouse, tmp_path
):
    unordered_feed = pq.read_table(f"{awkward_dir}/product_feed.parquet")
    (tmp_path / "product_feed").mkdir()
    for offset in range(0, len(unordered_feed), 45):
        pq.write_table(
            unordered_feed.slice(offset, 45),
            tmp_path / "product_feed" / f"{offset}.parquet",
        )
    landing_zone = replace(
        get_landing_zone("product_feed", str(tmp_path)), files_per_batch=1
    )
    loads.stream_latest_products(warehouse, landing_zone)
    assert warehouse.revision == 4
    latest_df = warehouse.read(loads.LATEST_PRODUCTS).drop("feed_id")
    expected_sql = f"""
        SELECT * EXCLUDE (feed_id, received_at), received_at AS updated_at
        FROM {CLEAN_PRODUCTS} WHERE product_id IS NOT NULL AND product_name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_at DESC, feed_id DESC) = 1"""
    assert_matches_sql(latest_df, expected_sql, awkward_dir)
