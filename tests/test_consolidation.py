"""Tests for multi-source loads, custom deduplication keys and reloading after a rewind."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER,
    FACT_SALES,
    define_lineage_table,
)
from starloom.plans import jobs, sql
from starloom.plans.consolidation import SourceChannel, run_multi_source_load
from starloom.plans.daily_load import last_completed_day, run_daily_loads
from starloom.plans.fact_load import load_orders, load_sales
from starloom.plans.rewind import rewind
from starloom.plans.warehouse_load import run_incremental_load
from starloom.sources.deliveries import FAILED_RESPONSES, customers_from_responses
from starloom.sources.tables import LOAD_TIME, Feed
from tests import row_by_row as model
from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    stored_rows,
    collect_sorted_rows,
)
from tests.test_deliveries import (
    REQUIRED_COLUMNS,
    read_in_arrival_order,
    get_standardized_header,
)
from tests.test_loads import ORDER_ROWS, ORDER_SCHEMA, snapshot_tables, make_feeds, noon

RESPONSE_SCHEMA = """response_id BIGINT, received_at TIMESTAMP_NTZ, endpoint STRING, params STRING,
               http_status INT, body STRING"""


def accepted_orders(file: dict) -> list[dict]:
    return (
        model.parse_csv_orders(file)
        if set(REQUIRED_COLUMNS) <= set(get_standardized_header(file) or [])
        else []
    )


def test_multi_source_load_matches_single_merged_feed(spark, data_dir, tmp_path):
    lineage_by_table = {}
    for table, feed, channel, parse_records in (
        (
            DIM_CUSTOMER,
            "customer_feed",
            "customer_responses",
            model.parse_api_customers,
        ),
        (DIM_PRODUCT, "product_feed", "product_files", model.parse_json_products),
        (FACT_ORDER, "order_feed", "order_files", accepted_orders),
    ):
        rows = [
            (row["received_at"], feed, row["feed_id"], row)
            for row in read_in_arrival_order(data_dir, feed)
        ]
        for delivery in read_in_arrival_order(data_dir, channel):
            records = [
                {name: model.text(value) for name, value in row.items()}
                for row in parse_records(delivery) or []
            ]
            rows += [
                (delivery["received_at"], channel, next(iter(delivery.values())), row)
                for row in records
            ]
        rows.sort(key=lambda row: row[0])
        lineage_by_table[table.name] = {
            (row["id"], source, source_id) for _, source, source_id, row in rows
        }
        merged = [
            row | {"feed_id": i, "received_at": received_at}
            for i, (received_at, *_, row) in enumerate(rows)
        ]
        schema = pq.read_schema(f"{data_dir}/{feed}.parquet")
        pq.write_table(
            pa.Table.from_pylist(merged, schema), tmp_path / f"{feed}.parquet"
        )
        pq.write_table(
            pq.read_table(f"{data_dir}/{table.name}.parquet"),
            tmp_path / f"{table.name}.parquet",
        )

    dimension_queries = [
        f"""SELECT '{table.name}', {table.business_key}, version, {table.label}, is_current, NULL, NULL, NULL
            FROM {sql.scd2_history_sql(table)} WHERE {table.surrogate_key} IS NULL"""
        for table in (DIM_CUSTOMER, DIM_PRODUCT)
    ]
    fact_query = f"""SELECT 'fact_order', order_id, 1, NULL, NULL, total_amount, customer_version, product_version
                FROM {sql.loaded_facts_sql()}"""
    expected = run_sql(
        " UNION ALL ".join([*dimension_queries, fact_query]), str(tmp_path)
    )
    actual = jobs.multi_source_warehouse_load(spark, data_dir).toArrow()
    assert_same_rows(
        collect_sorted_rows(actual.drop_columns(["source_table", "source_id"])),
        collect_sorted_rows(expected),
    )
    for name, *lineage in collect_sorted_rows(
        actual, "table_name", "business_id", "source_table", "source_id"
    ):
        assert tuple(lineage) in lineage_by_table[name]


def test_channels_share_scd2_history_and_load_idempotently(spark, warehouse):
    feeds = make_feeds(spark)
    responses = [
        (1, noon(1), [{"id": "c", "name": "Eve"}, {"id": "f"}]),
        (2, noon(1), "<html>"),
    ]

    def load(load_time: datetime) -> dict[str, int]:
        rows = [
            (response_id, ts, "/users", "", 200, json.dumps(body))
            for response_id, ts, body in responses
        ]
        api_feed = Feed(
            "api",
            create_df(spark, RESPONSE_SCHEMA, rows),
            ("received_at", "response_id"),
        )
        customers = [
            SourceChannel(feeds.customers),
            SourceChannel(api_feed, customers_from_responses),
        ]
        return run_multi_source_load(
            warehouse,
            customers,
            [SourceChannel(feeds.products)],
            [SourceChannel(feeds.orders)],
            load_time,
        )

    def get_lineage() -> list[tuple]:
        lineage_df = warehouse.read(define_lineage_table(DIM_CUSTOMER)).where(
            "customer_id = 'c'"
        )
        return collect_sorted_rows(lineage_df, "version", "source_table", "source_id")

    assert load(noon(5)) == {"dim_customer": 5, "dim_product": 2, "fact_order": 3}
    initial_lineage = [
        (1, "customers", 1),
        (2, "api", 1),
        (3, "customers", 2),
        (4, "customers", 3),
    ]
    assert get_lineage() == initial_lineage
    assert collect_sorted_rows(warehouse.read(FAILED_RESPONSES), "response_id") == [
        (2,)
    ]
    rejects = collect_sorted_rows(
        warehouse.read("dim_customer_rejects"), "source_table", "source_id", "reason"
    )
    assert rejects == [
        ("api", 1, "null_name"),
        ("customers", 5, "null_id"),
        ("customers", 6, "null_name"),
    ]

    revision = warehouse.revision
    assert not any(load(noon(6)).values()) and warehouse.revision == revision

    responses.append((3, noon(7), [{"id": "c", "name": "Gus"}]))
    load(noon(8))
    rewind(warehouse, noon(8))
    assert get_lineage() == initial_lineage
    assert load(noon(9))["dim_customer"] == 1 and get_lineage() == [
        *initial_lineage,
        (5, "api", 3),
    ]


def test_custom_dedup_key_skips_existing_values_and_is_null_safe(spark, warehouse):
    def load(key: str, *orders: tuple) -> list[tuple]:
        rows = [
            (1, noon(5), order_id, "c", "p", "1", "5", day, status)
            for order_id, day, status in orders
        ]
        feed = Feed("later", create_df(spark, f"{ORDER_SCHEMA}, status STRING", rows))
        return collect_sorted_rows(
            load_orders(warehouse, feed, LOAD_TIME, key=key).facts.rows, "order_id"
        )

    run_incremental_load(warehouse, make_feeds(spark), LOAD_TIME)
    batch = [
        ("late", "2025-01-01", None),
        ("x", "2025-02-01", None),
        ("y", "2025-02-01", None),
    ]
    assert load("date_key", *batch, ("a", "2025-03-01", None)) == [("x",), ("y",)]
    assert load("date_key", *batch, ("z", "2025-02-01", None)) == []
    assert load("order_status", ("m", "2025-01-01", None), ("n", "2025-01-01", "")) == [
        ("n",)
    ]
    with pytest.raises(ValueError, match="order_key"):
        load("order_key", *batch)


def test_load_after_rewind_reprocesses_only_rolled_back_input(spark, warehouse):
    feeds = make_feeds(spark)
    december_order = (9, noon(1), "old", "c", "p", "1", "5", "2024-12-01")
    feeds = replace(
        feeds,
        orders=feeds.orders.with_rows(
            create_df(spark, ORDER_SCHEMA, [*ORDER_ROWS, december_order])
        ),
    )

    def load(load_time: datetime) -> dict[str, list[tuple]]:
        run_incremental_load(warehouse, feeds, load_time, before=load_time)
        load_sales(warehouse, load_time)
        return snapshot_tables(warehouse) | {
            "fact_sales": collect_sorted_rows(
                warehouse.read(FACT_SALES), "sale_id", "created_at"
            )
        }

    initial_snapshot = load(noon(2))
    full_snapshot = load(noon(5))
    december_files = warehouse.read(FACT_ORDER, [202412]).inputFiles()
    rewind_results = rewind(warehouse, noon(5))
    assert [result.removed for result in rewind_results.values()] == [3, 1, 2, 2]
    assert collect_sorted_rows(rewind_results["dim_customer"].reopened) == [("c", 1)]
    assert collect_sorted_rows(
        warehouse.read(DIM_CUSTOMER), "version", "is_current", "end_date"
    ) == [(1, True, None)]
    assert (
        snapshot_tables(warehouse)["fact_order"] == initial_snapshot["fact_order"]
        and warehouse.row_count(FACT_ORDER) == 2
    )
    assert warehouse.read(FACT_ORDER, [202412]).inputFiles() == december_files

    revision = warehouse.revision
    rewind(warehouse, noon(5))
    assert warehouse.revision == revision
    assert load(noon(5)) == full_snapshot


@pytest.mark.parametrize(
    ("point", "completed"),
    [(datetime(2025, 1, 3), date(2025, 1, 1)), (noon(1), date(2024, 12, 31))],
)
def test_daily_backfill_can_be_rewound_to_any_day(spark, warehouse, point, completed):
    run_daily_loads(warehouse, make_feeds(spark))
    full_snapshot = snapshot_tables(warehouse)
    rewind(warehouse, point)
    assert last_completed_day(warehouse) == completed
    run_daily_loads(warehouse, make_feeds(spark))
    assert snapshot_tables(warehouse) == full_snapshot
