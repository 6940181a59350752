"""Test the jobs that ingest raw API responses and files against Python's CSV and JSON parsers."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.model import DIM_CUSTOMER, DIM_PRODUCT
from starloom.plans import jobs as loads
from starloom.plans.sql import appended_facts_sql
from starloom.sources import deliveries, jobs
from starloom.sources.tables import LOAD_TIME, Inputs
from starloom.streaming.landing import get_landing_zone
from starloom.streaming.loads import ORDER_FILE_AUDIT, stream_order_files
from tests import row_by_row as model
from tests.mishaps import simulate_deliveries
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    last_key,
    stored_rows,
    collect_sorted_rows,
    mask_new_surrogate_keys,
)

REQUIRED_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "order_date",
]
FILE_SCHEMA = (
    "file_id BIGINT, received_at TIMESTAMP_NTZ, file_name STRING, content BINARY"
)


def read_in_arrival_order(data_dir: str, table_name: str) -> list[dict]:
    rows = [
        row
        for row in stored_rows(data_dir, table_name)
        if row.get("endpoint", "/users") == "/users"
    ]
    return sorted(rows, key=lambda row: (row["received_at"], next(iter(row.values()))))


def values(rows) -> list[tuple]:
    return [tuple(row.values()) for row in rows]


def customers(data_dir: str) -> list[dict]:
    responses = read_in_arrival_order(data_dir, "customer_responses")
    return [
        row
        for response in responses
        for row in model.parse_api_customers(response) or []
    ]


def products(data_dir: str) -> list[dict]:
    return [
        row
        for file in read_in_arrival_order(data_dir, "product_files")
        for row in model.parse_json_products(file)
    ]


def filter_valid_entities(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["id"] is not None and row["name"] is not None]


def get_standardized_header(file: dict) -> list[str] | None:
    lines = model.parse_csv_rows(file)
    renames = {"id": "order_id", "status": "order_status"}
    return [renames.get(name, name) for name in lines[0]] if lines else None


def test_read_customer_api(spark, data_dir):
    assert_same_rows(
        collect_sorted_rows(jobs.read_customer_api(spark, data_dir)),
        values(customers(data_dir)),
    )


def test_read_product_json(spark, data_dir):
    assert_same_rows(
        collect_sorted_rows(jobs.read_product_json(spark, data_dir)),
        values(products(data_dir)),
    )


def test_read_order_csv(spark, data_dir):
    expected = [
        row
        for file in read_in_arrival_order(data_dir, "order_files")
        for row in model.parse_csv_orders(file)
    ]
    assert_same_rows(
        collect_sorted_rows(jobs.read_order_csv(spark, data_dir)), values(expected)
    )


def test_check_required_columns(spark, data_dir):
    expected = []
    for file in stored_rows(data_dir, "order_files"):
        header = get_standardized_header(file)
        if header is None:
            expected.append((file["file_id"], False, None, None, False))
        else:
            missing = next(
                (name for name in REQUIRED_COLUMNS if name not in header), None
            )
            expected.append(
                (file["file_id"], True, ",".join(header), missing, missing is None)
            )
    assert_same_rows(
        collect_sorted_rows(jobs.check_required_columns(spark, data_dir)), expected
    )


def test_infer_csv_types(spark, data_dir):
    def is_bigint(cell: str) -> bool:
        return (
            bool(re.fullmatch("[+-]?[0-9]+", cell.strip()))
            and -(2**63) <= int(cell) < 2**63
        )

    def infer_type(cells: list[str]) -> str:
        if all(map(is_bigint, cells)):
            return "bigint" if cells else "empty"
        return "string" if None in map(model.number, cells) else "double"

    expected = []
    for file in stored_rows(data_dir, "order_files"):
        header, *records = model.parse_csv_rows(file) or [[]]
        records = [record for record in records if len(record) <= len(header)]
        for index, name in enumerate(header):
            cells = [
                cell
                for record in records
                if (cell := model.get_csv_field(record, index))
            ]
            counts = (len(cells), len(records) - len(cells))
            expected.append((file["file_id"], index, name, infer_type(cells), *counts))
    assert_same_rows(
        collect_sorted_rows(jobs.infer_csv_types(spark, data_dir)), expected
    )


def test_failed_deliveries(spark, data_dir):
    failure_predicates = {
        "customer_responses": lambda row: not model.parse_api_customers(row),
        "product_files": lambda row: not model.parse_json_products(row),
        "order_files": lambda row: not (
            model.parse_csv_orders(row)
            and set(REQUIRED_COLUMNS) <= set(get_standardized_header(row))
        ),
    }
    expected = [
        (channel, next(iter(row.values())))
        for channel, has_failed in failure_predicates.items()
        for row in filter(has_failed, read_in_arrival_order(data_dir, channel))
    ]
    actual = collect_sorted_rows(
        jobs.failed_deliveries(spark, data_dir), "channel", "delivery_id"
    )
    assert_same_rows(actual, expected)


def test_streamed_csv_files_are_audited(warehouse, data_dir, tmp_path):
    landing_zone = get_landing_zone("order_files", str(tmp_path))
    for _ in simulate_deliveries(data_dir, landing_zone, deliveries=2):
        stream_order_files(warehouse, landing_zone)
    expected = []
    for file in stored_rows(data_dir, "order_files"):
        lines = model.parse_csv_rows(file)
        staged_count = len(model.parse_csv_orders(file))
        counts = (staged_count, len(lines[1:]) - staged_count)
        expected.append((file["file_id"], file["file_name"], bool(lines), *counts))
    assert_same_rows(collect_sorted_rows(warehouse.read(ORDER_FILE_AUDIT)), expected)


def test_customer_api_load(spark, data_dir):
    batch = list(map(model.clean_customer, filter_valid_entities(customers(data_dir))))
    existing_rows = stored_rows(data_dir, "dim_customer")
    loaded_df = loads.customer_api_load(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(
            mask_new_surrogate_keys(loaded_df, last_key(data_dir, "dim_customer"))
        ),
        model.upsert_dimension_rows(
            DIM_CUSTOMER, existing_rows, batch, LOAD_TIME, keep_history=True
        ),
    )


def test_product_json_load(spark, data_dir):
    batch = list(map(model.clean_product, filter_valid_entities(products(data_dir))))
    existing_rows = stored_rows(data_dir, "dim_product")
    loaded_df = loads.product_json_load(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(
            mask_new_surrogate_keys(loaded_df, last_key(data_dir, "dim_product"))
        ),
        model.upsert_dimension_rows(
            DIM_PRODUCT, existing_rows, batch, LOAD_TIME, keep_history=False
        ),
    )


def test_order_csv_load_matches_equivalent_feed_load(spark, data_dir, tmp_path):
    records = [
        record
        for file in read_in_arrival_order(data_dir, "order_files")
        if set(REQUIRED_COLUMNS) <= set(get_standardized_header(file) or [])
        for record in model.parse_csv_orders(file)
    ]
    feed = [record | {"feed_id": feed_id} for feed_id, record in enumerate(records)]
    schema = pq.read_schema(f"{data_dir}/order_feed.parquet")
    pq.write_table(pa.Table.from_pylist(feed, schema), tmp_path / "order_feed.parquet")
    for name in ("dim_customer", "dim_product", "fact_order"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    new_facts = mask_new_surrogate_keys(
        loads.order_csv_load(spark, data_dir), last_key(data_dir, "fact_order")
    )
    assert_matches_sql(new_facts, f"FROM {appended_facts_sql()}", str(tmp_path))


def test_unreadable_input_is_quarantined(spark, awkward_dir, warehouse):
    inputs = Inputs(spark, awkward_dir)
    deliveries.customers_from_responses(warehouse, inputs.read("customer_responses"))
    deliveries.products_from_files(warehouse, inputs.read("product_files"))
    deliveries.orders_from_files(warehouse, inputs.read("order_files"))

    failures = set(
        collect_sorted_rows(
            warehouse.read(deliveries.FAILED_RESPONSES), "http_status", "problem"
        )
    )
    http_errors = {(status, "http_error") for status in (199, 300, 503)}
    assert failures == {(None, "no_answer"), (200, "bad_body"), *http_errors}
    unreadable = [
        (file["file_id"],)
        for file in stored_rows(awkward_dir, "product_files")
        if model.parse_json_records(file["content"]) is None
    ]
    assert_same_rows(
        collect_sorted_rows(
            warehouse.read(deliveries.UNREADABLE_PRODUCT_FILES), "file_id"
        ),
        unreadable,
    )
    assert collect_sorted_rows(
        warehouse.read(deliveries.REFUSED_ORDER_FILES), "file_id", "problem"
    ) == [
        *((file_id, "empty") for file_id in range(4)),
        (7, "undecodable"),
        (8, "badly_quoted"),
        (9, "badly_quoted"),
        (11, "missing_customer_id"),
        (13, "missing_order_id"),
    ]
    malformed_df = warehouse.read(deliveries.OVERLONG_ORDER_RECORDS)
    assert collect_sorted_rows(malformed_df, "file_id", "position", "reason") == [
        (10, 0, "too_many_fields")
    ]


def test_reads_large_csv_without_truncation(spark, warehouse):
    note = 'say ""hi"",\n' * 50_000
    lines = [f'"{order_id}","a"' for order_id in range(100_000)]
    content = "\n".join(["id,note", *lines, f'last,"{note}"']).encode()
    files_df = create_df(spark, FILE_SCHEMA, [(1, LOAD_TIME, "large.csv", content)])
    orders_df = deliveries.orders_from_files(
        warehouse, files_df, require_columns=False
    ).rows
    assert orders_df.count() == 100_001
    assert orders_df.where("id = 'last'").first().note == note.replace('""', '"')


def test_reads_large_indexed_json_without_truncation(spark, warehouse):
    cells = ", ".join(f'"{index}": {index}' for index in reversed(range(100_000)))
    content = (
        f'{{"id": {{{cells}}}, "price": {{{cells}}}, "name": {{"5": "Pen"}}}}'.encode()
    )
    files_df = create_df(spark, FILE_SCHEMA, [(1, LOAD_TIME, "large.json", content)])
    products_df = deliveries.products_from_files(warehouse, files_df).rows
    assert products_df.where("id = position AND price = position").count() == 100_000


def test_json_with_trailing_data_yields_no_rows(spark, warehouse):
    # Every body except the last is intentionally malformed.
    suffixes = [',"next":2', ',"closed":true} <html>', "]", "}", ",[]"]
    bodies = ['[{"id":1}]' + suffix for suffix in suffixes] + [
        '[{"id":2,"address":{"city":"Oslo","x":1,"x":2}}]'
    ]
    responses_df = create_df(
        spark,
        "response_id BIGINT, received_at TIMESTAMP_NTZ, endpoint STRING, params STRING, http_status INT, body STRING",
        [(i, LOAD_TIME, "/users", "", 200, body) for i, body in enumerate(bodies)],
    )
    assert collect_sorted_rows(
        deliveries.customers_from_responses(warehouse, responses_df).rows, "id", "city"
    ) == [("2", "Oslo")]
    files_df = create_df(
        spark,
        FILE_SCHEMA,
        [(i, LOAD_TIME, "a.json", body.encode()) for i, body in enumerate(bodies)],
    )
    assert collect_sorted_rows(
        deliveries.products_from_files(warehouse, files_df).rows, "id"
    ) == [("2",)]
