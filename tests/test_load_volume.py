"""Test that loads shuffle raw source columns only for rejected orders, which are still quarantined in full."""

from __future__ import annotations

import random
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from starloom.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDER
from starloom.operators.ordered import OrderedRows, previous
from starloom.operators.skew import (
    POPULAR_KEYS_SETTING,
    skew_join,
    get_popular_lookup_rows,
)
from starloom.plans.consolidation import SourceChannel, run_multi_source_load
from starloom.plans.daily_load import run_daily_loads
from starloom.plans.dimension_load import load_dimension
from starloom.plans.fact_load import load_orders
from starloom.plans.jobs import get_fact_lineage
from starloom.plans.order_staging import add_inferred_members
from starloom.plans.progress import find_backlog
from starloom.plans.warehouse_load import run_incremental_load
from starloom.sources.tables import LOAD_TIME, Feed, Feeds
from starloom.storage.warehouse import Warehouse
from starloom.streaming.landing import LandingZone
from starloom.streaming.loads import stream_orders
from tests.conftest import override_spark_conf
from tests.mishaps import SimulatedLoadFailure, CrashBeforePublishWarehouse
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tests.test_loads import ENTITY_SCHEMA, ORDER_SCHEMA, noon

# Synthetic notes, one per order. They are random so that they compress poorly.
NOTES = [random.Random(seed).randbytes(2_000).hex() for seed in range(500)]


@pytest.fixture
def feeds(spark, as_if_large) -> Feeds:
    orders = [
        (
            i,
            noon(1 + i % 2),
            f"o{i}",
            "c",
            "p",
            "2",
            "5",
            "2025-01-01" if i else "soon",
            note,
        )
        for i, note in enumerate(NOTES)
    ]
    return Feeds(
        Feed("customers", create_df(spark, ENTITY_SCHEMA, [(1, noon(1), "c", "Ann")])),
        Feed("products", create_df(spark, ENTITY_SCHEMA, [(1, noon(1), "p", "Pen")])),
        Feed("orders", create_df(spark, f"{ORDER_SCHEMA}, note STRING", orders)),
    )


def measure_shuffle_bytes(spark, action: Callable[[], object]) -> int:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    action()
    shuffle_bytes = 0
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += path.stat().st_size
    return shuffle_bytes


def assert_low_shuffle_volume(
    warehouse: Warehouse,
    load: Callable[[], object],
    rejects_table: str = "orders_rejects",
) -> None:
    spark = warehouse.spark
    assert measure_shuffle_bytes(spark, load) < sum(map(len, NOTES)) / 2
    reopened_warehouse = Warehouse(spark, warehouse.folder.path)
    assert collect_sorted_rows(
        reopened_warehouse.read(FACT_ORDER), "total_amount", "tax_amount"
    ) == [(10.0, 1.0)] * (len(NOTES) - 1)
    assert collect_sorted_rows(
        reopened_warehouse.read(rejects_table), "note", "reason"
    ) == [(NOTES[0], "bad_date")]


def test_resumed_load_has_low_shuffle_volume(spark, warehouse, feeds):
    def load() -> None:
        with pytest.raises(SimulatedLoadFailure):
            run_incremental_load(
                CrashBeforePublishWarehouse(spark, warehouse.folder.path, FACT_ORDER),
                feeds,
                LOAD_TIME,
            )
        run_incremental_load(Warehouse(spark, warehouse.folder.path), feeds, LOAD_TIME)

    assert_low_shuffle_volume(warehouse, load)


def test_daily_loads_have_low_shuffle_volume(warehouse, feeds):
    assert_low_shuffle_volume(warehouse, lambda: run_daily_loads(warehouse, feeds))


def test_multi_source_load_has_low_shuffle_volume(warehouse, feeds):
    channels = [
        [SourceChannel(feed)]
        for feed in (feeds.customers, feeds.products, feeds.orders)
    ]
    assert_low_shuffle_volume(
        warehouse,
        lambda: run_multi_source_load(warehouse, *channels, LOAD_TIME),
        "fact_order_rejects",
    )


def test_load_with_inferred_members_has_low_shuffle_volume(warehouse, feeds):
    def load() -> None:
        add_inferred_members(warehouse, feeds.orders, LOAD_TIME)
        load_orders(warehouse, feeds.orders, LOAD_TIME)

    assert_low_shuffle_volume(warehouse, load)


def test_streaming_load_has_low_shuffle_volume(warehouse, feeds, tmp_path):
    landing_zone = LandingZone(
        "orders", str(tmp_path / "orders"), f"{ORDER_SCHEMA}, note STRING"
    )
    feeds.orders.rows.write.parquet(landing_zone.path)
    load_dimension(warehouse, DIM_CUSTOMER, feeds.customers, LOAD_TIME)
    load_dimension(warehouse, DIM_PRODUCT, feeds.products, LOAD_TIME)
    assert_low_shuffle_volume(warehouse, lambda: stream_orders(warehouse, landing_zone))


def test_second_incremental_load_has_low_shuffle_volume(warehouse, feeds):
    run_incremental_load(warehouse, feeds, noon(2), before=noon(2))
    assert_low_shuffle_volume(
        warehouse, lambda: run_incremental_load(warehouse, feeds, LOAD_TIME)
    )


def test_arrival_order_columns_are_not_shuffled_for_unique_orders(warehouse, feeds):
    order_feed = Feed("orders", feeds.orders.rows, (*feeds.orders.order, "note"))
    assert_low_shuffle_volume(
        warehouse,
        lambda: run_daily_loads(
            warehouse, Feeds(feeds.customers, feeds.products, order_feed)
        ),
    )


def test_lag_expressions_are_evaluated_after_shuffle(spark, as_if_large):
    row_count = 20_000
    ordered = OrderedRows.by_key(
        spark.range(row_count).selectExpr("id", "id DIV 2 AS key"), ["key"], ["id"]
    )
    lagged_df = ordered.add(before=previous(expr("sha2(string(id), 512)"))).rows()
    assert 0 < measure_shuffle_bytes(spark, lagged_df.toArrow) < 64 * row_count
    assert (
        lagged_df.where("before = sha2(string(id - 1), 512)").count() == row_count / 2
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_does_not_shuffle_hot_key_rows(spark, as_if_large, how):
    keys = [None, "rare", "unknown"] + ["popular"] * (len(NOTES) - 3)
    skewed_df = create_df(spark, "key STRING, note STRING", list(zip(keys, NOTES)))
    lookup_df = create_df(
        spark,
        "key STRING, value INT",
        [("popular", 1), ("popular", 2), ("rare", 3), (None, 4)],
    )
    with override_spark_conf(spark, {POPULAR_KEYS_SETTING: "1"}):
        joined_df = skew_join(
            skewed_df,
            lookup_df,
            get_popular_lookup_rows(lookup_df, 4, skewed_df, "key"),
            "key",
            how,
        )
    assert measure_shuffle_bytes(spark, joined_df.toArrow) < sum(map(len, NOTES)) / 20
    assert_same_rows(
        collect_sorted_rows(joined_df),
        collect_sorted_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_streaming_load_handles_skewed_product_keys(spark, warehouse, feeds, tmp_path):
    product_ids = ["unknown", None, "q"] + ["p"] * 200
    orders = [
        (i, noon(1), f"o{i}", "c", product_id, "2", "5", "2025-01-01")
        for i, product_id in enumerate(product_ids)
    ]
    landing_zone = LandingZone("orders", str(tmp_path / "orders"), ORDER_SCHEMA)
    create_df(spark, ORDER_SCHEMA, orders).write.parquet(landing_zone.path)
    products_df = create_df(
        spark, ENTITY_SCHEMA, [(1, noon(1), "p", "Pen"), (2, noon(1), "q", "Quill")]
    )
    load_dimension(warehouse, DIM_CUSTOMER, feeds.customers, LOAD_TIME)
    load_dimension(warehouse, DIM_PRODUCT, Feed("products", products_df), LOAD_TIME)
    with override_spark_conf(spark, {POPULAR_KEYS_SETTING: "1"}):
        stream_orders(warehouse, landing_zone)
        assert_same_rows(
            collect_sorted_rows(get_fact_lineage(warehouse), "order_id", "product_id"),
            [row[2:5:2] for row in orders[2:]],
        )
    assert (
        collect_sorted_rows(warehouse.read("orders_rejects"), "reason")
        == [("unknown_product",)] * 2
    )


def test_finds_out_of_order_row_without_shuffling_processed_rows(
    spark, warehouse, feeds
):
    with warehouse.change() as change:
        partial_feed = feeds.orders.with_rows(feeds.orders.rows.where("feed_id != 7"))
        find_backlog(change, partial_feed).mark_done(change, FACT_ORDER, LOAD_TIME)

    def check_backlog() -> None:
        assert collect_sorted_rows(
            find_backlog(warehouse, feeds.orders).feed.rows, "feed_id", "note"
        ) == [(7, NOTES[7])]

    assert measure_shuffle_bytes(spark, check_backlog) < sum(map(len, NOTES)) / 20
